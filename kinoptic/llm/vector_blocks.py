"""Labelled vectors, stored in Parquet as blocks of nearby vectors with a zone map per block.

Vectors are quantised to integers, so that scores are exact, and sorted along a Hilbert curve. Each block is one
row holding up to ``block_rows`` consecutive vectors, with separate columns for the min and max of every dimension
and of the label. These bound the inner product of any vector with the block's vectors without reading them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinoptic.functions.values import all_finite
from kinoptic.llm.frames import column
from kinoptic.llm.hilbert import hilbert_keys
from kinoptic.llm.text import RaggedArray, to_numpy_mask
from kinoptic.session import new_scratch_path, get_shuffle_partitions
from kinoptic.sources.parquet import write_and_read
from kinoptic.tasks import BYTES_PER_TASK, map_batches

ZONE_MAP_COLUMNS = ("lows", "highs", "low_label", "high_label")
CONTENT_COLUMNS = ("ids", "labels", "vectors")
_BLOCK_SCHEMA = """
    block long, lows array<long>, highs array<long>, low_label long, high_label long,
    ids array<long>, labels array<long>, vectors binary, marked array<int>"""
_CURVE_BITS = 4
_CHUNK_ROWS = 4096
_MAX_SQUARED_NORM = 2.0**56


class Block(NamedTuple):
    """The ids, labels and vectors of a stored block."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def at(cls, batch: pa.RecordBatch, index: int) -> Block:
        """Read the block at row ``index`` of a batch that contains :data:`CONTENT_COLUMNS` and ``lows``."""
        ids, labels = (
            batch[name][index].values.to_numpy() for name in ("ids", "labels")
        )
        return cls(
            ids,
            labels,
            unpack_matrix(
                batch["vectors"][index].as_buffer(), len(ids), len(batch["lows"][index])
            ),
        )


@dataclass(frozen=True)
class VectorBlocks:
    """The stored ``blocks`` of ``n_rows`` vectors with ``width`` dimensions.

    Row numbers increase along the Hilbert curve and are consecutive within a block. The ``block`` column
    holds the row number of the block's first vector.
    """

    blocks: DataFrame
    n_rows: int
    width: int


def write_blocks(
    vectors: DataFrame,
    marked: Column,
    *,
    scale: float = 256,
    block_rows: int = 256,
    path: str | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> VectorBlocks:
    """Write ``floor(scale * vector)`` with its integer id and label, and record which rows are ``marked``.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Shorter vectors
    are zero-padded. Identical vectors are ordered by id, so duplicates are spread across blocks and tasks.
    Raises ``ValueError`` if the vectors are large enough that a score could exceed 2**56.
    """
    spark = vectors.sparkSession
    df = vectors.select(
        column(id_col).cast("long").alias("id"),
        column(label_col).cast("long").alias("label"),
        column(vector_col).alias("vector"),
        F.coalesce(marked, F.lit(False)).alias("marked"),
    )
    df = df.dropna().where(all_finite("vector") | (F.size("vector") == 0))
    min_max_exprs = (
        F.min(F.array_min("vector")).cast("double"),
        F.max(F.array_max("vector")).cast("double"),
    )
    n_rows, width, *bounds = df.agg(
        F.count("*"), F.max(F.size("vector")), *min_max_exprs
    ).first()
    width, (low, high) = width or 1, np.floor(
        scale * np.array([value or 0 for value in bounds])
    )
    if max(-low, high) > (_MAX_SQUARED_NORM / width) ** 0.5:
        raise ValueError(
            f"components from {bounds[0]} to {bounds[1]} are too large for exact scores at scale {scale}"
        )
    storage_dtype = np.result_type(
        np.int8, np.min_scalar_type(-int(max(-low, high)) - 1)
    )

    def quantise(batch: pa.RecordBatch) -> list[pa.Array]:
        lengths = batch["vector"].value_lengths().to_numpy()
        matrix = np.zeros((batch.num_rows, width))
        matrix[np.arange(width) < lengths[:, None]] = np.floor(
            batch["vector"].flatten().to_numpy() * np.float64(scale)
        )
        cells = (matrix.clip(low, high) - low) * 2**_CURVE_BITS // (high - low + 1)
        return [
            pack_matrix(hilbert_keys(cells, _CURVE_BITS)),
            pack_matrix(matrix.astype(storage_dtype)),
        ]

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches, block_rows):
            matrix = RaggedArray.from_binary(
                batch["whole"], storage_dtype
            ).values.reshape(-1, width)
            labels = batch["label"].to_numpy()
            zone_map = dict(
                zip(
                    ZONE_MAP_COLUMNS,
                    (
                        matrix.min(axis=0),
                        matrix.max(axis=0),
                        labels.min(),
                        labels.max(),
                    ),
                )
            )
            content = dict(
                zip(CONTENT_COLUMNS, (batch["id"].to_numpy(), labels, matrix.tobytes()))
            )
            metadata = {
                "block": batch["number"][0].as_py(),
                "marked": np.flatnonzero(to_numpy_mask(batch["marked"])),
            }
            yield pa.RecordBatch.from_pylist([zone_map | content | metadata], schema)

    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))
    keyed = map_batches(
        df,
        quantise,
        consumes=["vector"],
        produces="key binary, whole binary",
        batch_rows=_CHUNK_ROWS,
    )
    n_tasks = max(
        min(get_shuffle_partitions(spark), n_rows // block_rows + 1),
        n_rows * width // BYTES_PER_TASK,
    )
    ordered = (
        keyed.repartitionByRange(n_tasks, "key", "id")
        .sortWithinPartitions("key", "id")
        .drop("key")
    )
    blocks = ordered.withColumn("number", F.monotonically_increasing_id()).mapInArrow(
        build_blocks, _BLOCK_SCHEMA
    )
    return VectorBlocks(
        write_and_read(blocks, path or new_scratch_path(spark, "vector-blocks")),
        n_rows,
        width,
    )


def score_bounds(
    vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum inner product of each vector with any point in a bounding box."""
    centre = inner_products(vectors, (highs + lows)[None])[:, 0]
    radius = inner_products(np.abs(vectors), (highs - lows)[None])[:, 0]
    return (centre - radius) // 2, (centre + radius) // 2


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the result of :func:`exact_matmul` as int64."""
    return exact_matmul(left, right).astype(np.int64)


def exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` exactly for integer matrices, in the fastest dtype that rounds no partial sum."""
    max_sum = (
        left.shape[1]
        * float(np.abs(left).max(initial=0))
        * float(np.abs(right).max(initial=0))
    )
    dtype = (
        np.float32 if max_sum < 2**24 else np.float64 if max_sum < 2**53 else np.int64
    )
    return left.astype(dtype) @ right.astype(dtype).T


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Return a binary column with the bytes of each row."""
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def unpack_matrix(
    buffer: pa.Buffer | np.ndarray, n_rows: int, width: int
) -> np.ndarray:
    """View bytes as a signed integer matrix, inferring the item size from the buffer length and shape."""
    return np.frombuffer(buffer, f"<i{len(buffer) // (n_rows * width)}").reshape(
        n_rows, width
    )


def _rebatch(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a partition into batches of ``n_rows`` rows. Only the last batch may be smaller."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        cutoff = combined.num_rows - combined.num_rows % n_rows
        yield from (combined.slice(start, n_rows) for start in range(0, cutoff, n_rows))
        remainder = [combined.slice(cutoff)]
    yield from (batch for batch in remainder if batch.num_rows)
