"""Parquet directories bucketed by a key, so that a join on that key shuffles only the other side.

Spark stores a table's bucket spec in its catalog. Here it is stored in the directory itself, and a catalog entry
exists only while the table is being written or opened. Any later session can thus use the buckets without a metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinoptic.sources.parquet import create_bounded_writer
from kinoptic.sources.storage import (
    exists,
    is_folder,
    qualify_path,
    read_json,
    write_json,
)

# Spark's default limit, which a session can raise.
MAX_BUCKETS = 100_000
_BUCKET_SPEC_FILE = "_buckets.json"


class BucketSpec(NamedTuple):
    """A layout that hashes rows into ``n_buckets`` buckets by the column ``key``."""

    key: str
    n_buckets: int


def read_bucket_spec(spark: SparkSession, path: str) -> BucketSpec | None:
    """Return the bucket spec of the table at ``path``, or None if the table is not bucketed or does not exist."""
    has_spec = (
        exists(spark, path)
        and is_folder(spark, path)
        and exists(spark, f"{path}/{_BUCKET_SPEC_FILE}")
    )
    return (
        BucketSpec(**read_json(spark, f"{path}/{_BUCKET_SPEC_FILE}"))
        if has_spec
        else None
    )


def write_bucketed(df: DataFrame, path: str, bucket_spec: BucketSpec | None) -> None:
    """Write ``df`` to a new directory, bucketed according to ``bucket_spec`` if given.

    This does not shuffle. Each task writes one file per bucket it holds, so ``df`` should be partitioned to match.
    """
    spark = df.sparkSession
    writer = create_bounded_writer(df)
    if bucket_spec is None:
        writer.save(path)
        return
    with _temp_table_name(spark) as table_name:
        bucketed_writer = writer.bucketBy(
            bucket_spec.n_buckets, bucket_spec.key
        ).sortBy(bucket_spec.key)
        bucketed_writer.saveAsTable(table_name, path=qualify_path(spark, path))
    write_json(spark, f"{path}/{_BUCKET_SPEC_FILE}", bucket_spec._asdict())


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table, exposing its bucket spec to the query planner if it has one."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    bucket_spec = read_bucket_spec(spark, path)
    if bucket_spec is None:
        return df
    bucket_clause = f"CLUSTERED BY ({bucket_spec.key}) SORTED BY ({bucket_spec.key}) INTO {bucket_spec.n_buckets} BUCKETS"
    with _temp_table_name(spark) as table_name:
        statement = f"CREATE TABLE {table_name} ({df.schema.toDDL()}) USING parquet {bucket_clause} LOCATION {{folder}}"
        spark.sql(statement, folder=qualify_path(spark, path))
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. The table is external, so its files are preserved."""
    table_name = f"kinoptic_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
