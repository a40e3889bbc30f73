"""Parquet I/O for tables, and for training examples partitioned by split."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinoptic.session import run_concurrently, with_defaults

# A task buffers a whole row group of images or windows, both when writing and reading. Parquet schedules its next
# size check from the rows seen so far, so after one row without an image it would not check for another 10,000 rows.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
}
# An Arrow batch is copied several times off-heap when it is sent to Python. By default it can be up to 64 MB.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def limit_arrow_batch_size(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context for actions on ``df`` that caps Arrow batches at a few megabytes if it has binary columns."""
    return with_defaults(
        df.sparkSession, _SMALL_ARROW_BATCH_CONF if _binary_columns(df) else {}
    )


def create_bounded_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer whose memory use stays bounded, even with large or unevenly sized rows."""
    # Each row group's min/max statistics, here two whole images, would stay in memory until the file is closed.
    options = {
        f"parquet.column.statistics.enabled#{name}": False
        for name in _binary_columns(df)
    }
    if options:
        # Snappy has no entropy coding, and leaves tensors up to twice as large.
        options["compression"] = "zstd"
    return df.write.format("parquet").options(**SMALL_ROW_GROUP_OPTIONS, **options)


def write_examples(
    examples: DataFrame, path: str, order_by: Sequence[str] = ()
) -> None:
    """Write ``examples`` to a new directory, partitioned by ``split``.

    Each file is sorted by ``order_by``, so filters on these columns can skip row groups using min/max
    statistics. If the input is range-partitioned by the same columns, they skip non-matching files too.
    """
    if order_by:
        examples = examples.sortWithinPartitions("split", *order_by)
    create_bounded_writer(examples).partitionBy("split").save(path)


def read_examples(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read stored examples with an explicit schema. Filtering on ``split`` prunes the other partitions."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    examples = spark.read.schema(schema).parquet(path)
    # Spark reads an empty-string partition value back as null.
    return examples.withColumn("split", F.coalesce("split", F.lit(""))).select(
        *schema.names
    )


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory and read it back."""
    with limit_arrow_batch_size(df):
        create_bounded_writer(df).save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables_concurrently(folder: str, **tables: DataFrame) -> None:
    """Write independent tables concurrently, each to a new subdirectory named after the table."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        *[
            partial(table.write.parquet, f"{folder}/{name}")
            for name, table in tables.items()
        ],
    )


def _binary_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "binary"]
