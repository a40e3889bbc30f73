"""Word splitting and case folding helpers, as Spark expressions and as array operations inside tasks.

Throughout the package, a word is a run of characters other than ASCII whitespace, and null text
is treated as an empty string.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from kinoptic.llm.frames import column, columns_except
from kinoptic.tasks import split_batches, ship_package

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SLICE_BYTES = 2 << 20
_SLICE_ROWS = 1 << 13
_MAX_KEY_LENGTH = 64


def text_or_empty(name: str) -> Column:
    """Return the text column ``name``, with nulls replaced by empty strings."""
    return F.coalesce(column(name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Uses the much faster ``lower`` for pure ASCII texts, where it is equivalent."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(f"[^{_WHITESPACE_CHARS}]+")).cast("long")


def first_words(text: Column, n_words: Column) -> Column:
    """Truncate a text after its first ``n_words`` words, preserving whitespace."""
    n_words = n_words.cast("int")
    return F.array_join(
        F.slice(
            F.split(
                text,
                f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])",
                n_words + 1,
            ),
            1,
            n_words,
        ),
        "",
    )


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_schema: str,
    *,
    text_col: str,
) -> DataFrame:
    """Replace the text column with the columns in the DDL ``result_schema``, overwriting any with the same names.

    ``func`` receives a few megabytes of complete, non-null texts at a time, and returns one
    Arrow array or sequence per new column.
    """
    arrow_types = [
        to_arrow_type(field.dataType) for field in StructType.fromDDL(result_schema)
    ]

    def map_batch(texts: pa.Array) -> tuple[None, list[pa.Array]]:
        return None, [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(func(texts.fill_null("")), arrow_types)
        ]

    return flat_map_texts(docs, map_batch, result_schema, text_col=text_col)


def flat_map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], tuple[np.ndarray | None, Sequence]],
    result_schema: str,
    *,
    text_col: str,
) -> DataFrame:
    """Like :func:`map_texts`, but allows any number of output rows per text.

    ``func`` also receives nulls, and returns the index of each output row's source text along with the new columns.
    """
    ship_package(docs.sparkSession)
    new_fields = StructType.fromDDL(result_schema)
    inputs = docs.select(
        *columns_except(docs, [*new_fields.names, text_col]), column(text_col)
    )
    output_names = [*inputs.columns[:-1], *new_fields.names]
    # mapInArrow does not support every column name, so use positional names and restore the originals afterwards.
    inputs = inputs.toDF(*[f"_{i}" for i in range(len(inputs.columns) - 1)], "text")
    schema = StructType([*inputs.schema[:-1], *new_fields])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            source_indices, results = func(batch["text"])
            passthrough_columns = [
                values if source_indices is None else values.take(source_indices)
                for values in batch.columns[:-1]
            ]
            yield pa.record_batch([*passthrough_columns, *results], schema.names)

    return inputs.mapInArrow(process_partition, schema).toDF(*output_names)


def slice_batches(
    batches: Iterable[pa.RecordBatch], name: str
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that the column ``name`` holds at most ``_SLICE_BYTES`` bytes, or a single larger value."""
    for batch in split_batches(batches, _SLICE_ROWS):
        offsets = lengths_to_offsets(
            pc.binary_length(batch[name]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + _SLICE_BYTES, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end
        # Otherwise an idle Python worker retains its peak memory, competing with the JVM.
        pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, rows: pa.Array, dtype: type | str) -> RaggedArray:
        """View a binary or string column without nulls as rows of ``dtype`` values."""
        offsets = lengths_to_offsets(pc.binary_length(rows).to_numpy())
        _, offsets_buffer, data_buffer = rows.cast(pa.large_binary()).buffers()
        start = np.frombuffer(offsets_buffer, np.int64)[
            rows.cast(pa.large_binary()).offset
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            start : start + offsets[-1]
        ].view(dtype)
        return cls(values, offsets // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Return a binary column with the bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-value ``weights`` by row."""
        return np.bincount(self.owners, weights, len(self))

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values of each row by a boolean mask."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def expand(self, table: RaggedArray) -> RaggedArray:
        """Replace each value with the contents of the row of ``table`` that it indexes."""
        lengths = table.lengths[self.values]
        offsets = lengths_to_offsets(lengths)
        indices = np.repeat(table.offsets[self.values] - offsets[:-1], lengths)
        indices += np.arange(len(indices))
        return RaggedArray(table.values[indices], offsets[self.offsets])

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the distinct values of each row and their counts. Values must be below 2**40."""
        keys, counts = np.unique(self.owners << 40 | self.values, return_counts=True)
        return (
            RaggedArray(
                keys & (1 << 40) - 1,
                np.searchsorted(keys, np.arange(len(self) + 1) << 40),
            ),
            counts,
        )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths, dtype=np.int64)
    return offsets


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split texts into dictionary-encoded words, returning the indices per text and the vocabulary.

    This lets callers process each word once per slice instead of once per occurrence. The vocabulary
    may contain the empty string, but no index refers to it.
    """
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    words = RaggedArray(
        encoded.indices.to_numpy(), lengths_to_offsets(parts.value_lengths().to_numpy())
    )
    return (
        words.where(words.values != encoded.dictionary.index("").as_py()),
        encoded.dictionary,
    )


def lookup_indices(
    words: pa.Array, vocabulary: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each of the distinct ``words`` in ``vocabulary``, or -1. The hash table is built on ``words`` only."""
    matches = pc.index_in(vocabulary, value_set=words).fill_null(len(words)).to_numpy()
    indices = np.full(len(words) + 1, -1)
    indices[matches] = np.arange(len(vocabulary))
    return indices[:-1]


def hash_long_keys(vocabulary: pa.Array) -> pa.Array:
    """Bound key size by replacing long words with their SHA-256 digest. A leading space prevents collisions with real words."""
    is_long = pc.greater(pc.binary_length(vocabulary), _MAX_KEY_LENGTH)
    digests = [
        " " + hashlib.sha256(word.encode()).hexdigest()
        for word in vocabulary.filter(is_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(vocabulary, is_long, pa.array(digests, vocabulary.type))
        if digests
        else vocabulary
    )


def to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    """Convert a boolean Arrow array to a NumPy mask."""
    return booleans.to_numpy(zero_copy_only=False)
