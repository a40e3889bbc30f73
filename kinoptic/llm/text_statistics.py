"""Text quality statistics that distinguish prose from noise in any language with space-delimited words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinoptic.llm.text import (
    RaggedArray,
    to_numpy_mask,
    lengths_to_offsets,
    split_words,
)

# RE2 patterns for word categories. Each yields one statistic: the fraction of a text's words that match.
_WORD_PATTERNS = {
    "plain": r"^\pL+[.,;:?!]?$",
    "shouted": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised": r"^\p{Lu}",
    "letterless": r"^\PL+$",
    "with_digits": r"\pN",
    "with_symbols": r"[\pS#%&*@\\_]|[!?.]{2}",
    "sentence_ends": r"[.!?]$",
    "commas": r"[,;]$",
}
_MAX_SHORT_WORD_LENGTH = 3
STATISTIC_NAMES = (
    *_WORD_PATTERNS,
    "short",
    "word_length",
    "log_words",
    "distinct_words",
    "commonest_word",
    "stutter",
    "distinct_triples",
    "distinct_lines",
    "log_line_words",
)


def describe(texts: pa.Array) -> np.ndarray:
    """Return one row of statistics per text, in :data:`STATISTIC_NAMES` order. Texts without words yield zeros."""
    words, vocabulary = split_words(texts)
    n_words = np.maximum(words.lengths, 1)
    distinct, counts = words.distinct()

    def mean(word_values: np.ndarray) -> np.ndarray:
        return distinct.sums(word_values[distinct.values] * counts) / n_words

    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, distinct.owners, counts)
    positions = np.arange(len(words.values)) - words.offsets[words.owners]
    consecutive_repeats = words.sums(
        (words.values == np.roll(words.values, 1)) & (positions >= 1)
    )
    lines = _encode_lines(texts)
    return np.column_stack(
        [
            *(
                mean(to_numpy_mask(pc.match_substring_regex(vocabulary, pattern)))
                for pattern in _WORD_PATTERNS.values()
            ),
            mean(word_lengths <= _MAX_SHORT_WORD_LENGTH),
            np.log1p(mean(word_lengths)),
            np.log1p(words.lengths),
            distinct.lengths / n_words,
            top_word_counts / n_words,
            consecutive_repeats / n_words,
            _distinct_ratio(_encode_trigrams(words, positions)),
            _distinct_ratio(lines),
            np.log1p(words.lengths / np.maximum(lines.lengths, 1)),
        ]
    )


def _encode_trigrams(words: RaggedArray, positions: np.ndarray) -> RaggedArray:
    """Dictionary-encode the trigram ending at each word, padding at the start of each text."""
    ngram_ids = words.values
    for lag in (1, 2):
        lagged_words = np.where(positions >= lag, np.roll(words.values, lag) + 1, 0)
        ngram_ids = (
            pa.array(ngram_ids.astype(np.int64) << 32 | lagged_words)
            .dictionary_encode()
            .indices.to_numpy()
        )
    return RaggedArray(ngram_ids, words.offsets)


def _encode_lines(texts: pa.Array) -> RaggedArray:
    """Dictionary-encode the trimmed, non-blank lines of each text."""
    parts = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(parts.flatten())
    line_ids = RaggedArray(
        lines.dictionary_encode().indices.to_numpy(),
        lengths_to_offsets(parts.value_lengths().to_numpy()),
    )
    return line_ids.where(pc.binary_length(lines).to_numpy() > 0)


def _distinct_ratio(rows: RaggedArray) -> np.ndarray:
    return rows.distinct()[0].lengths / np.maximum(rows.lengths, 1)
