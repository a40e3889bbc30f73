"""Restore obfuscated words with a noisy-channel model.

The channel model defines what each observed character may represent: a digit or symbol may replace a letter,
and a repeated letter or a separator may be noise. This yields a lattice of candidates for every word. Viterbi
decoding selects the most likely candidate under the channel model and a character 4-gram model of the corpus, so
``1d10t``, ``i.d.i.o.t``, ``i d i o t`` and ``idiooot`` all decode to ``idiot``. Restored text is lowercase
and contains only alphabetic words. :mod:`kinoptic.llm.spacing` then rejoins split words such as ``id iot``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoptic.llm.frames import column
from kinoptic.llm.spacing import MEMORY, N_STATES, SYMBOLS, find_word_continuations
from kinoptic.llm.text import (
    RaggedArray,
    to_numpy_mask,
    slice_batches,
    map_texts,
    lengths_to_offsets,
    split_words,
)
from kinoptic.tasks import ship_package

# Maps leetspeak digits and symbols to the letters they may represent.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "<": "c",
    "@": "a",
    "|": "il",
    "¢": "c",
    "£": "l",
    "€": "e",
}
# Maps Cyrillic and Greek letters to their Latin lookalikes.
HOMOGLYPHS = dict(zip("авекмнорстухѕіјԁαεικνορτυχ", "abekmhopctyxsijdaeikvoptux"))

_NGRAM_ORDER = MEMORY + 1
_END, _SPACE = "\n", " "
_MIN_SPELLED_OUT_LENGTH = 3
_LEG_STEPS = 128
_SEGMENTS_AT_ONCE = 1 << 13
_MOST_HYPOTHESES = 1 << 19


@dataclass(frozen=True)
class CharacterModel:
    """Character 4-gram language model.

    ``costs[state * 40 + symbol]`` is the negative log probability of a symbol given the previous three in a word.
    Symbol 0 is the word boundary, 1 to 26 are a to z, and all other letters share the remaining 13.
    """

    costs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> CharacterModel:
        """Build a model from the 4-gram counts of :func:`count_ngrams`, with Witten-Bell smoothing."""
        probabilities = np.full((1, SYMBOLS), 1 / SYMBOLS)
        for order in range(1, _NGRAM_ORDER + 1):
            ngram_counts = (
                counts.reshape(-1, SYMBOLS**order).sum(axis=0).reshape(-1, SYMBOLS)
            )
            n_distinct = np.maximum((ngram_counts > 0).sum(axis=1, keepdims=True), 1)
            backoff_probs = np.tile(
                probabilities, (len(ngram_counts) // len(probabilities), 1)
            )
            probabilities = (ngram_counts + n_distinct * backoff_probs) / (
                ngram_counts.sum(axis=1, keepdims=True) + n_distinct
            )
        return cls(np.abs(np.log(probabilities)).astype(np.float32).ravel())

    def restore_words(self, texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
        """Return the restored words of each text, in the same format as :func:`split_words`."""
        raw_words, raw_vocabulary = _join_spelled_out(*split_words(texts))
        normalized = _normalize_words(raw_vocabulary).dictionary_encode()
        decoded, vocabulary = split_words(self._decode(normalized.dictionary))
        words = RaggedArray(
            normalized.indices.to_numpy()[raw_words.values], raw_words.offsets
        ).expand(decoded)
        code_points, offsets = _to_code_points(vocabulary)
        letters = RaggedArray(_to_symbols(code_points), offsets).where(
            code_points != ord(_END)
        )
        words, vocabulary = _merge_continuations(
            words, vocabulary, find_word_continuations(words, letters, self.costs), ""
        )
        merged = vocabulary.dictionary_encode()
        return (
            RaggedArray(merged.indices.to_numpy()[words.values], words.offsets),
            merged.dictionary,
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the restored words of each text, joined by spaces."""
        words, vocabulary = self.restore_words(texts)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, vocabulary.take(words.values)),
            _SPACE,
        )

    def _decode(self, tokens: pa.Array) -> pa.Array:
        """Return the most likely decoding of each token, regardless of its length.

        Tokens are split into segments only where all paths converge, which is after three unambiguous letters.
        """
        code_points, offsets = _to_code_points(tokens)
        lattice = _Lattice(code_points)
        best_arcs = lattice.first_arcs.copy()
        unambiguous_symbols = np.maximum(lattice.symbols[best_arcs], 0) * (
            lattice.n_arcs == 1
        )
        context = [np.roll(unambiguous_symbols, lag + 1) for lag in range(MEMORY)]
        is_start = np.logical_and.reduce(context)
        entry_states = is_start * sum(
            symbols * SYMBOLS**lag for lag, symbols in enumerate(context)
        )
        is_start[offsets[:-1]] = True
        segments = RaggedArray(
            code_points, np.append(np.flatnonzero(is_start), len(code_points))
        )
        # A segment with one arc at every position has a single path and needs no search.
        ambiguous = np.flatnonzero(segments.sums(lattice.n_arcs > 1))
        for batch in np.array_split(ambiguous, len(ambiguous) // _SEGMENTS_AT_ONCE + 1):
            starts = segments.offsets[batch]
            self._viterbi(
                lattice,
                starts,
                segments.lengths[batch],
                entry_states[starts],
                best_arcs,
            )
        outputs = lattice.outputs[best_arcs]
        text = outputs[outputs > 0].astype("<u4").tobytes().decode("utf-32-le")
        return pc.split_pattern(pa.array([text]), _END).flatten()[:-1]

    def _viterbi(
        self,
        lattice: _Lattice,
        starts: np.ndarray,
        lengths: np.ndarray,
        entry_states: np.ndarray,
        best_arcs: np.ndarray,
    ) -> None:
        """Write the arcs of each segment's best path to ``best_arcs``. All segments are decoded in lockstep.

        To limit memory, backpointers are stored for one chunk of steps at a time. Backtracking recomputes each
        earlier chunk from a checkpoint of the paths that were active at its start.
        """

        def run_forward(
            steps: range, paths: tuple[np.ndarray, ...]
        ) -> tuple[tuple[np.ndarray, ...] | None, list]:
            backpointers, n_hypotheses = [], 0
            for step in steps:
                paths, arcs, parents = self._advance(
                    lattice, starts + step, lengths - step, *paths
                )
                backpointers.append((step, paths[0], arcs, parents))
                if (
                    n_hypotheses := n_hypotheses + len(arcs)
                ) > _MOST_HYPOTHESES and len(starts) > 1:
                    return None, []
            return paths, backpointers

        active, chunks, backpointers = (
            (np.arange(len(starts)), entry_states, np.zeros(len(starts), np.float32)),
            [],
            [],
        )
        for first_step in range(0, max_length := lengths.max(initial=0), _LEG_STEPS):
            # Subtract each segment's minimum path cost to preserve float32 precision.
            min_costs = np.full(len(starts), np.inf, np.float32)
            np.minimum.at(min_costs, active[0], active[2])
            chunks.append(
                (
                    range(first_step, min(first_step + _LEG_STEPS, max_length)),
                    (*active[:2], active[2] - min_costs[active[0]]),
                )
            )
            active, backpointers = run_forward(*chunks[-1])
            if active is None:
                for half in zip(
                    *(
                        np.array_split(values, 2)
                        for values in (starts, lengths, entry_states)
                    )
                ):
                    self._viterbi(lattice, *half, best_arcs)
                return
        path = np.zeros(0, np.int64)
        for chunk in reversed(chunks):
            for step, segments, arcs, parents in reversed(
                backpointers if chunk is chunks[-1] else run_forward(*chunk)[1]
            ):
                path = np.append(path, np.flatnonzero(lengths[segments] == step + 1))
                best_arcs[starts[segments[path]] + step] = arcs[path]
                path = parents[path]

    def _advance(
        self,
        lattice: _Lattice,
        segment_positions: np.ndarray,
        n_remaining: np.ndarray,
        segments: np.ndarray,
        states: np.ndarray,
        costs: np.ndarray,
    ) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
        """Extend paths by one character and return the lowest-cost path per state, with its last arc and parent."""
        active = np.flatnonzero(n_remaining[segments] > 0)
        positions = segment_positions[segments[active]]
        out_degrees = lattice.n_arcs[positions]
        parents = np.repeat(active, out_degrees)
        arcs = np.repeat(
            lattice.first_arcs[positions] - lengths_to_offsets(out_degrees)[:-1],
            out_degrees,
        ) + np.arange(len(parents))
        segments = segments[parents]
        states = states[parents]
        symbols = lattice.symbols[arcs]
        ngrams = states * SYMBOLS + symbols
        emits = (symbols >= 0) & (ngrams > 0)
        costs = costs[parents] + lattice.costs[arcs] + emits * self.costs[ngrams]
        states = np.where(emits, ngrams % N_STATES, states) * (
            (symbols != 0) & (n_remaining[segments] > 1)
        )
        # Non-negative floats sort in the same order as their bit patterns, so each state's lowest-cost path is first.
        keys = segments * N_STATES + states
        order = np.argsort(keys << 32 | costs.view(np.uint32), kind="stable")
        best = order[np.diff(keys[order], prepend=-1) != 0]
        return (segments[best], states[best], costs[best]), arcs[best], parents[best]


def fit_character_model(docs: DataFrame, *, text_col: str = "text") -> CharacterModel:
    """Fit a 4-gram model on the unobfuscated words of all texts. If there are none, the model is uniform."""
    ship_package(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_STATES * SYMBOLS)
        for batch in slice_batches(batches, "text"):
            counts += count_ngrams(batch["text"].fill_null(""))
        yield pa.record_batch(
            {"gram": (ngrams := np.flatnonzero(counts)), "count": counts[ngrams]}
        )

    partial_counts = docs.select(column(text_col).alias("text")).mapInArrow(
        count_partition, "gram long, count double"
    )
    ngrams, counts = (
        partial_counts.groupBy("gram").agg(F.sum("count")).toArrow().columns
    )
    return CharacterModel.from_counts(
        np.bincount(ngrams.to_numpy(), counts.to_numpy(), N_STATES * SYMBOLS)
    )


def deobfuscate_texts(
    docs: DataFrame, model: CharacterModel, *, text_col: str = "text"
) -> DataFrame:
    """Replace the text column with ``restored``, which is empty for a null text. Other columns pass through."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs,
        lambda texts: [broadcast_model.value.restore(texts)],
        "restored string",
        text_col=text_col,
    )


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count the 4-grams in alphabetic words. Each word counts once per text, so spam cannot skew the counts."""
    words, vocabulary = split_words(texts)
    normalized = _normalize_words(vocabulary)
    is_alpha = to_numpy_mask(pc.utf8_is_alpha(normalized))
    code_points, offsets = _to_code_points(normalized.filter(is_alpha))
    symbols = np.where(code_points == ord(_END), 0, _to_symbols(code_points))
    lengths = np.diff(offsets)
    positions = np.arange(len(code_points)) - np.repeat(offsets[:-1], lengths)
    ngrams = sum(
        np.roll(symbols, lag) * (positions >= lag) * SYMBOLS**lag
        for lag in range(_NGRAM_ORDER)
    )
    doc_freqs = np.bincount(words.distinct()[0].values, minlength=len(vocabulary))[
        is_alpha
    ]
    return np.bincount(ngrams, np.repeat(doc_freqs, lengths), N_STATES * SYMBOLS)


class _Lattice:
    """The outgoing arcs at each position of a string, each with an output character, symbol and channel cost."""

    def __init__(self, code_points: np.ndarray):
        repeats = code_points == np.roll(code_points, 1)
        ends_triple = repeats & np.roll(repeats, 1)
        stretched = ends_triple | np.roll(ends_triple, -1) | np.roll(ends_triple, -2)
        is_letter = (code_points >= ord("a")) & (
            (code_points <= ord("z")) | (code_points >= ord("À"))
        )
        enclosed = np.roll(is_letter, 1) & np.roll(is_letter, -1)
        alternates = (code_points == np.roll(code_points, 2)) & (
            np.roll(code_points, 1) != ord(_END)
        )
        alternates |= np.roll(alternates, -2)
        keys = pa.array(
            code_points << 4 | repeats * 8 | stretched * 4 | enclosed * 2 | alternates
        ).dictionary_encode()
        tables = [
            _channel_costs(chr(k >> 4), *(k & bit > 0 for bit in (8, 4, 2, 1)))
            for k in keys.dictionary.to_pylist()
        ]
        offsets = lengths_to_offsets(list(map(len, tables)))
        table_ids = keys.indices.to_numpy()
        self.first_arcs = offsets[table_ids]
        self.n_arcs = np.diff(offsets)[table_ids]
        self.outputs = np.array(
            [ord(output or "\0") for table in tables for output in table], np.int64
        )
        self.costs = np.array(
            [cost for table in tables for cost in table.values()], np.float32
        )
        self.symbols = np.select(
            [self.outputs == 0, self.outputs <= ord(_SPACE)],
            [-1, 0],
            _to_symbols(self.outputs),
        )


@lru_cache(maxsize=1 << 14)
def _channel_costs(
    written: str, repeats: bool, stretched: bool, enclosed: bool, alternates: bool
) -> dict[str, float]:
    """Map each candidate for an observed character to the negative log probability of it being written that way.

    The flags indicate whether the character repeats the previous one, is in a run of three or more, is between
    two letters, and recurs two positions away (as the separators in a spelled-out word do).
    """
    category = unicodedata.category(written)
    if written == _END:
        return {_END: 0}
    if category == "Cf":
        return {"": 0}
    if category[0] in "LM":
        base_char = (
            unicodedata.normalize("NFD", written)[0] if category[0] == "L" else ""
        )
        candidates = {base_char: 7, HOMOGLYPHS.get(written, written): 2, written: 0}
    else:
        candidates = {
            _SPACE: 4 if written.isdigit() else 1,
            "": 6 if written in LEET else 2.5,
        }
        if alternates and not (stretched or written.isdigit()):
            candidates = {_SPACE: 3.5, "": 0.2}
        candidates |= dict.fromkeys(
            LEET.get(written, ""), 1.5 if written.isdigit() else 2.5
        )
        if written in "*#" and enclosed:
            candidates |= dict.fromkeys("aeiou", 3.5)
    if repeats:
        candidates[""] = 1 if stretched or category[0] != "L" else 6
    return candidates


def _join_spelled_out(
    words: RaggedArray, vocabulary: pa.Array
) -> tuple[RaggedArray, pa.Array]:
    """Merge each run of single-character words into one token, whose spaces the decoder may keep or drop."""
    is_single_char = to_numpy_mask(
        pc.match_substring_regex(vocabulary, r"^[\"'(\[]?.[[:punct:]]*$")
    )[words.values]
    is_continuation = is_single_char & np.roll(is_single_char, 1)
    is_continuation[words.offsets[:-1][words.lengths > 0]] = False
    lengths = np.diff(np.flatnonzero(~is_continuation), append=len(is_single_char))
    return _merge_continuations(
        words,
        vocabulary,
        is_continuation & np.repeat(lengths >= _MIN_SPELLED_OUT_LENGTH, lengths),
        _SPACE,
    )


def _merge_continuations(
    words: RaggedArray,
    vocabulary: pa.Array,
    is_continuation: np.ndarray,
    separator: str,
) -> tuple[RaggedArray, pa.Array]:
    """Append each word flagged in ``is_continuation`` to the previous word, and add the results to the vocabulary."""
    is_run_start = np.roll(is_continuation, -1) & ~is_continuation
    in_run = is_run_start | is_continuation
    offsets = np.append(np.flatnonzero(is_run_start[in_run]), in_run.sum())
    runs = pa.ListArray.from_arrays(offsets, vocabulary.take(words.values[in_run]))
    values = words.values.copy()
    values[is_run_start] = len(vocabulary) + np.arange(len(runs))
    extended_vocabulary = pa.concat_arrays(
        [vocabulary, pc.binary_join(runs, pa.scalar(separator, vocabulary.type))]
    )
    return (
        RaggedArray(values, words.offsets).where(~is_continuation),
        extended_vocabulary,
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Apply NFKC normalization, lowercase, and strip trailing punctuation that cannot represent a letter."""
    lines = pc.utf8_lower(
        pa.array([unicodedata.normalize("NFKC", _join_as_lines(words))])
    )
    return pc.ascii_rtrim(pc.split_pattern(lines, _END).flatten()[:-1], ".,;:?")


def _join_as_lines(words: pa.Array) -> str:
    terminated = pc.binary_join_element_wise(words.cast(pa.string()), "", _END)
    return RaggedArray.from_binary(terminated, np.uint8).values.tobytes().decode()


def _to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all words, with an end marker after each word, and the word offsets."""
    code_points = np.frombuffer(
        _join_as_lines(words).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    return code_points, lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)


def _to_symbols(letters: np.ndarray) -> np.ndarray:
    return np.where(
        (letters >= ord("a")) & (letters <= ord("z")),
        letters - ord("a") + 1,
        27 + letters % 13,
    )
