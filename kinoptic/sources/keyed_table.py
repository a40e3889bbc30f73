"""Upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinoptic.sources.storage import VersionedFolder, exists, write_bytes

_SNAPSHOT = "_SNAPSHOT"


class KeyedTable:
    """A merge-on-read table with one row per key and last-write-wins upserts.

    An upsert writes only the given rows, as a new version, and reads deduplicate to the latest row
    per key. Write cost therefore scales with the change rather than the table, and retrying after a
    failure is idempotent. Every ``compact_every``-th upsert compacts the table into a full snapshot
    instead, which bounds the number of versions that a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 32,
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._compact_every = compact_every

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._revisions(self._live_versions()))

    def upsert(self, updates: DataFrame) -> None:
        """Insert or replace rows by key. ``updates`` must contain at most one row per key."""
        live_paths = self._live_versions()
        with self._folder.new_version() as path:
            revision = F.lit(path.rsplit("/", 1)[1]).alias("revision")
            updates = updates.select(*self._schema.names, revision)
            if len(live_paths) < self._compact_every:
                updates.write.parquet(path)
            else:
                merged = self._newest(self._revisions(live_paths).unionByName(updates))
                merged.select("*", revision).write.parquet(path)
                write_bytes(self._spark, f"{path}/{_SNAPSHOT}", b"")

    def _live_versions(self) -> list[str]:
        live_paths = []
        for path in self._folder.newest_first():
            live_paths.append(path)
            if exists(self._spark, f"{path}/{_SNAPSHOT}"):
                break
        return live_paths

    def _revisions(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(list(self._schema)).add("revision", "string")
        return self._spark.read.schema(schema).parquet(*paths)

    def _newest(self, revisions: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self._schema.names), "revision")
        return (
            revisions.groupBy(*self._keys).agg(latest_row.alias("row")).select("row.*")
        )
