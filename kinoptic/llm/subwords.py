"""Subword tokenization with a public tokenizer file, encoding each distinct word only once."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kinoptic.llm.text import (
    RaggedArray,
    to_numpy_mask,
    lookup_indices,
    lengths_to_offsets,
    split_words,
)
from kinoptic.sources.storage import read_bytes

DEFAULT_TOKENIZER = "word_bpe_49k.json"
_MAX_FILE_BYTES = 64 << 20
_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 256
_TRAILING_PUNCTUATION_PATTERN = r"([A-Za-z])([!#$%&*,.:;?]+)$"
_PROBE_TEXT = "Two  words,\tit's\n\n12 more?! unheardofword. \r\n"


class SubwordTokenizer:
    """A tokenizer for use on executors. The file is read on the driver and broadcast.

    ``tokenizer_file`` is a local path or a URI, and defaults to ``word_bpe_49k.json`` in the directory named
    by ``TOKENIZER_DIR``. Texts are encoded word by word, so the tokenizer must discard whitespace and split
    trailing punctuation from letters.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str | None = None):
        path = tokenizer_file or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
        )
        uri = path if "://" in path else f"file://{os.path.abspath(path)}"
        definition = read_bytes(spark, uri, most=_MAX_FILE_BYTES).decode()
        tokenizer = _load_tokenizer(definition)
        words, vocabulary = split_words(pa.array([_PROBE_TEXT]))
        probe_ids = words.expand(_WordCache(tokenizer).spell(vocabulary))
        if (
            probe_ids.values.tolist()
            != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"{path} encodes white space, so its ids cannot be computed word by word"
            )
        self.n_ids = tokenizer.get_vocab_size()
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the 32-bit token ids of each text, followed by ``end_id``."""
        return self.encode_words(*split_words(texts), end_id)

    def encode_words(
        self, words: RaggedArray, vocabulary: pa.Array, end_id: int
    ) -> RaggedArray:
        """Like :meth:`encode`, for texts that are already split into words."""
        ids = words.expand(_get_word_cache(self._definition.value).spell(vocabulary))
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], end_id),
            lengths_to_offsets(ids.lengths + 1),
        )


class _WordCache:
    """A per-worker cache of each word's token ids. It is cleared when it exceeds ``_CACHE_BYTES``."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def spell(self, vocabulary: pa.Array) -> RaggedArray:
        """Return the token ids of each word. Trailing punctuation is cached separately to reduce the number of entries."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        parts, distinct_parts = split_words(
            pc.replace_substring_regex(
                vocabulary, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
            )
        )
        cache_indices = lookup_indices(distinct_parts, self._words)
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = to_numpy_mask(
            pc.match_substring_regex(distinct_parts.take(misses), "^[a-z]+$")
        )
        for uncached, encode in (
            (misses[is_plain], self._encode_plain),
            (misses[~is_plain], self._encode_any),
        ):
            cache_indices[uncached] = len(self._words) + np.arange(len(uncached))
            self._learn(distinct_parts.take(uncached), encode)
        return RaggedArray(cache_indices[parts.values], parts.offsets).expand(
            RaggedArray(self._ids, self._offsets)
        )

    def _learn(
        self,
        words: pa.Array,
        encode: Callable[[list[str]], tuple[Sequence[int], Sequence[int]]],
    ) -> None:
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch_ids, batch_lengths = encode(
                words.slice(start, _WORDS_PER_CALL).to_pylist()
            )
            ids.append(np.array(batch_ids, "<u4"))
            lengths.extend(batch_lengths)
        self._words = pa.concat_arrays([self._words, words.cast(pa.string())])
        self._offsets = np.append(
            self._offsets, len(self._ids) + lengths_to_offsets(lengths)[1:]
        )
        self._ids = np.concatenate([self._ids, *ids])

    def _encode_plain(self, words: list[str]) -> tuple[list[int], list[int]]:
        """Encode words of only a-z, skipping normalization and pre-tokenization, which dominate tokenizer run time."""
        tokens = list(map(self._tokenizer.model.tokenize, words))
        return [token.id for word_tokens in tokens for token in word_tokens], list(
            map(len, tokens)
        )

    def _encode_any(self, words: list[str]) -> tuple[list[int], list[int]]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return (
            encoding.ids,
            np.bincount(
                np.array(encoding.word_ids, int), minlength=len(words)
            ).tolist(),
        )

    def _forget(self) -> None:
        self._words, self._ids, self._offsets = (
            pa.array([], pa.string()),
            np.zeros(0, "<u4"),
            lengths_to_offsets([]),
        )


@lru_cache(maxsize=1)
def _get_word_cache(definition: str) -> _WordCache:
    return _WordCache(_load_tokenizer(definition))


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
