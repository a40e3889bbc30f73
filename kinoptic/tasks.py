"""Utilities for running NumPy code inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from kinoptic.session import new_scratch_path, get_task_slots
from kinoptic.sources.storage import write_archive

BYTES_PER_TASK = 128 << 20
_PACKAGE_DIR = Path(__file__).resolve().parent
_OUTPUT_BATCH_BYTES = 1 << 20
_REUSED_BYTES = 31 << 20
_SPARSE_BATCH_ROWS = 10_000
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    modules = {
        path.relative_to(_PACKAGE_DIR.parent).as_posix(): path.read_bytes()
        for path in _PACKAGE_DIR.rglob("*.py")
    }
    spark.sparkContext.addPyFile(
        write_archive(spark, f"{new_scratch_path(spark, 'package')}.zip", modules)
    )
    _contexts_with_package.add(spark.sparkContext)


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``df``."""
    return sum(
        leaf.relation().sizeInBytes()
        for leaf in _find_plan_leaves(df, "LogicalRelation")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores to parallelize expensive per-row work.

    File sources with at least ``BYTES_PER_TASK`` per core and RDD-backed sources with at least one
    partition per core are not shuffled.
    """
    if df.isStreaming:
        return df
    n_slots = get_task_slots(df.sparkSession)
    n_rdd_partitions = sum(
        leaf.rdd().getNumPartitions() for leaf in _find_plan_leaves(df, "LogicalRDD")
    )
    n_bytes = get_input_bytes(df) or n_rdd_partitions * BYTES_PER_TASK
    return df if n_bytes >= n_slots * BYTES_PER_TASK else df.repartition(n_slots)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    *,
    consumes: Sequence[str],
    produces: str,
    batch_rows: int,
) -> DataFrame:
    """Replace the ``consumes`` columns with those in the DDL schema ``produces``; other columns pass through.

    ``func`` receives at most ``batch_rows`` rows at a time, which bounds task memory when outputs
    are much larger than inputs. It must return one Arrow array or sequence per new column.
    """
    return _map_batch_slices(
        df, lambda batch: [(batch, func(batch))], consumes, produces, batch_rows
    )


def map_large_rows(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[Sequence]],
    *,
    consumes: Sequence[str],
    produces: str,
    batch_rows: int,
) -> DataFrame:
    """Like :func:`map_batches`, but ``func`` yields the new column values one row at a time.

    Output is flushed as soon as the buffered bytes and NumPy arrays reach 1 MiB. Transferring a batch to the JVM
    creates several off-heap copies, which Spark neither tracks nor spills.
    """

    def compute_slices(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[pa.RecordBatch, Sequence]]:
        buffer, n_bytes = [], 0
        for end, values in enumerate(func(batch), 1):
            buffer.append(values)
            n_bytes += sum(
                memoryview(value).nbytes
                for value in values
                if isinstance(value, bytes | np.ndarray)
            )
            if n_bytes >= _OUTPUT_BATCH_BYTES or end == batch.num_rows:
                yield batch[end - len(buffer) : end], list(zip(*buffer))
                buffer, n_bytes = [], 0

    return _map_batch_slices(df, compute_slices, consumes, produces, batch_rows)


def thin_repeats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys`` within each batch of 10,000 rows, without a shuffle.

    Stateful streaming operators have no map-side combine, so without this step all copies of a
    heavily duplicated row would be shuffled to one task, causing skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _SPARSE_BATCH_ROWS):
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(batch.num_rows)]
            )
            yield batch.take(
                indexed_keys.group_by(keys, use_threads=False)
                .aggregate([("row", "min")])["row_min"]
                .to_numpy()
            )

    ship_package(df.sparkSession)
    return df.mapInArrow(deduplicate_batches, df.schema)


def split_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split a task's Arrow batches into slices of at most ``n_rows`` rows."""
    # Freeing one large block raises glibc's mmap threshold, so smaller blocks are kept for reuse. Without
    # this, each image's temporary arrays are returned to the kernel, which nearly doubles the run time.
    np.empty(_REUSED_BYTES, np.uint8)
    for batch in batches:
        for start in range(0, batch.num_rows, n_rows):
            yield batch.slice(start, n_rows)


def rebatch(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.RecordBatch]:
    """Split and concatenate a task's Arrow batches so that all but the last have exactly ``n_rows`` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= n_rows:
            combined, n_buffered = pa.concat_batches(buffer), n_buffered % n_rows
            yield from (
                combined.slice(start, n_rows)
                for start in range(0, combined.num_rows - n_buffered, n_rows)
            )
            buffer = [combined.slice(combined.num_rows - n_buffered)]
    if n_buffered:
        yield pa.concat_batches(buffer)


def to_ndarray(column: pa.Array, dtype: type, fill_value: float = 0) -> np.ndarray:
    """Convert an Arrow column of numbers, or of equally shaped nested lists, to a NumPy array.

    Nulls, NaN and infinities are replaced with ``fill_value``.
    """
    shape = [len(column)]
    while pa.types.is_list(column.type):
        flattened = column.flatten()
        shape.append(len(flattened) // max(len(column), 1))
        column = flattened
    values = column.to_numpy(zero_copy_only=False)
    return (
        np.where(np.isfinite(values), values, fill_value)
        .astype(dtype, copy=False)
        .reshape(shape)
    )


def from_ndarray(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column of nested lists, with one row per index of the first axis."""
    column = pa.array(values.ravel())
    for width in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, width, dtype=np.int32), column
        )
    return column


def _map_batch_slices(
    df: DataFrame,
    compute_slices: Callable[
        [pa.RecordBatch], Iterable[tuple[pa.RecordBatch, Sequence]]
    ],
    consumes: Sequence[str],
    produces: str,
    batch_rows: int,
) -> DataFrame:
    """Emit one Arrow batch for each (input slice, new columns) pair returned by ``compute_slices``."""
    ship_package(df.sparkSession)
    passthrough_fields = [field for field in df.schema if field.name not in consumes]
    new_fields = StructType.fromDDL(produces)
    schema = StructType([*passthrough_fields, *new_fields])
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, batch_rows):
            for batch_slice, columns in compute_slices(chunk):
                new_arrays = [
                    pa.array(values, arrow_type)
                    for values, arrow_type in zip(columns, arrow_types)
                ]
                yield pa.record_batch(
                    [
                        *(batch_slice[field.name] for field in passthrough_fields),
                        *new_arrays,
                    ],
                    schema.names,
                )

    return df.mapInArrow(process_partition, schema)


def _find_plan_leaves(df: DataFrame, node_name: str) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == node_name
    ]
