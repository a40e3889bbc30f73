"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoptic.session import checkpoint, get_shuffle_partitions
from kinoptic.tasks import ship_package

CHUNK_SCHEMA = "start long, values binary"
_CHUNK_SIZE = 1 << 11
_FAN_IN = 1 << 10


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Collection[str]) -> list[Column]:
    """Return all columns of ``df`` except ``names``, matched case-insensitively as in Spark."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def pack_row(df: DataFrame, exclude: Collection[str] = ()) -> Column:
    """Pack the input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*columns_except(df, exclude)).alias("row")


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` to every row, and checkpoint so that it stays stable across task retries."""
    return checkpoint(df.withColumn("row_no", F.monotonically_increasing_id()))


def deduplicate_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``id``, dropping other labels, null ids and ids with conflicting labels."""
    rows = labels.select(
        column(id_col).alias("id"), column(label_col).cast("double").alias("label")
    )
    valid_rows = rows.where("id is not null and label in (0, 1)")
    return (
        valid_rows.groupBy("id")
        .agg(F.avg("label").alias("label"))
        .where("label in (0, 1)")
    )


def to_chunks(values: np.ndarray) -> pa.RecordBatch:
    """Split a task's array into :data:`CHUNK_SCHEMA` rows for :func:`tree_sum_chunks`, skipping all-zero chunks."""
    flat = values.astype(np.float64).ravel()
    starts = [
        start
        for start in range(0, len(flat), _CHUNK_SIZE)
        if flat[start : start + _CHUNK_SIZE].any()
    ]
    chunks = [flat[start : start + _CHUNK_SIZE].tobytes() for start in starts]
    return pa.record_batch(
        {"start": pa.array(starts, pa.int64()), "values": pa.array(chunks, pa.binary())}
    )


def tree_sum_chunks(
    chunks: DataFrame, shape: int | tuple[int, ...], n_arrays: int
) -> np.ndarray:
    """Sum roughly ``n_arrays`` arrays by tree aggregation on the executors, so only one array is collected."""

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total = sum(
                (np.frombuffer(values.as_buffer()) for values in batch["values"]), total
            )
        yield pa.record_batch(
            {"start": batch["start"][:1], "values": [total.tobytes()]}
        )

    while (n_arrays := n_arrays // _FAN_IN) > 1:
        branches = chunks.withColumn(
            "branch", F.pmod(F.xxhash64("values"), F.lit(n_arrays))
        )
        chunks = branches.groupBy("start", "branch").applyInArrow(
            sum_chunks, CHUNK_SCHEMA
        )
    result = np.zeros(shape)
    for start, values in (
        chunks.groupBy("start").applyInArrow(sum_chunks, CHUNK_SCHEMA).collect()
    ):
        result.reshape(-1)[start : start + _CHUNK_SIZE] = np.frombuffer(values)
    return result


def sum_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_fn`` over all Arrow batches of ``df``, first within each partition and then across partitions."""
    ship_package(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_chunks(sum(map(batch_fn, batches), np.zeros(shape)))

    return tree_sum_chunks(
        df.mapInArrow(sum_partition, CHUNK_SCHEMA),
        shape,
        get_shuffle_partitions(df.sparkSession),
    )
