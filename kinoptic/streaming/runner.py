"""Sources and sinks for restartable streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from kinoptic.session import new_scratch_path, get_task_slots, with_defaults
from kinoptic.sources.keyed_table import KeyedTable
from kinoptic.sources.raw_files import as_raw_files
from kinoptic.sources.storage import (
    exists,
    is_folder,
    glob_exists,
    get_or_create_version,
)
from kinoptic.sources.tables import DEDUP_KEYS, SCHEMAS, read_table, table_path
from kinoptic.tasks import BYTES_PER_TASK, get_input_bytes, thin_repeats

N_BATCHES = 3
_REPLAY_FILES_PER_BATCH = 2
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamRun:
    """Manage a streaming query's checkpoint (``progress``) and output (``table``) directories.

    A run processes all available input and then terminates. Rerunning with the same directory
    resumes from the checkpoint, whether the previous run finished or was interrupted. No watermark
    is used, so late rows are never dropped. The resulting state is stored off-heap in RocksDB,
    unless the session configures another state store provider.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, job_name: str):
        self.spark = spark
        self.folder = output_dir or new_scratch_path(spark, job_name)

    def read(
        self,
        data_dir: str,
        table_name: str,
        prune: Callable[[DataFrame], DataFrame] = lambda df: df,
        n_batches: int = N_BATCHES,
        spread: bool = False,
    ) -> DataFrame:
        """Read a table as a stream, splitting its current backlog into at least ``n_batches`` micro-batches.

        Regardless of the backlog, a micro-batch is capped at ``BYTES_PER_TASK`` per core, or one file.
        A directory table is monitored for new files. A single-file table cannot grow, so it is
        replayed from a multi-file copy. ``spread`` repartitions small micro-batches across all cores
        for expensive per-row work. ``prune`` drops unneeded rows and columns at the scan.
        """
        path = table_path(data_dir, table_name)
        if not is_folder(self.spark, path):
            df = read_table(self.spark, data_dir, table_name)
            path = get_or_create_version(
                self.spark,
                f"{self.folder}/replay",
                lambda replay_path: _write_batch_files(df, replay_path, n_batches),
            )
        stream, batch_bytes = self._follow(
            path, n_batches, format="parquet", schema=SCHEMAS[table_name]
        )
        stream = prune(stream)
        if table_name in DEDUP_KEYS:
            stream = thin_repeats(stream, DEDUP_KEYS[table_name])
        n_slots = get_task_slots(self.spark)
        return (
            stream.repartition(n_slots)
            if spread and batch_bytes < n_slots * BYTES_PER_TASK
            else stream
        )

    def read_raw_files(
        self, data_dir: str, glob: str, n_batches: int = N_BATCHES
    ) -> DataFrame:
        """Stream the ``raw_files`` table if it exists, otherwise the files under ``data_dir`` matching ``glob``."""
        if exists(self.spark, table_path(data_dir, "raw_files")):
            return self.read(data_dir, "raw_files", n_batches=n_batches)
        stream, _ = self._follow(
            f"{data_dir}/{glob}",
            n_batches,
            format="binaryFile",
            schema=_BINARY_FILE_SCHEMA,
        )
        return as_raw_files(stream, data_dir)

    def append(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        settings: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Append the stream to the output table with exactly-once semantics and return the table.

        ``settings`` are Spark config defaults for the query; values set on the session take precedence.
        """
        path = f"{self.folder}/table"
        self._work_off(
            df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by),
            settings,
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def upsert(self, agg_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert each micro-batch's updated rows into the output table and return the table."""
        table = KeyedTable(self.spark, f"{self.folder}/table", agg_df.schema, keys)
        self._work_off(
            agg_df.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: table.upsert(batch_df)
            )
        )
        return table.read()

    def _follow(
        self, path: str, n_batches: int, **source_options
    ) -> tuple[DataFrame, int]:
        """Return a file stream for ``path`` and its maximum micro-batch size in bytes."""
        backlog_bytes = (
            get_input_bytes(self.spark.read.load(path, **source_options))
            if glob_exists(self.spark, path)
            else 0
        )
        # A micro-batch stops before the file that would exceed the limit, so add some headroom.
        batch_bytes = min(
            int(backlog_bytes / (n_batches - 0.5)) + 1,
            get_task_slots(self.spark) * BYTES_PER_TASK,
        )
        # The default maxFileAge would skip files more than a week older than the newest one.
        options = source_options | {
            "maxBytesPerTrigger": batch_bytes,
            "maxFileAge": "36500d",
        }
        return self.spark.readStream.load(path, **options), batch_bytes

    def _work_off(
        self, writer: DataStreamWriter, settings: Mapping[str, str] | None = None
    ) -> None:
        # A query copies the session config when it starts, so the config can be restored immediately.
        # Each partition opens a state store per micro-batch and streams never coalesce partitions, so use one per core.
        default_conf = _ROCKSDB_CONF | {
            "spark.sql.shuffle.partitions": str(get_task_slots(self.spark))
        }
        with with_defaults(self.spark, {**default_conf, **(settings or {})}):
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=f"{self.folder}/progress"
            )
        query.awaitTermination()


def _write_batch_files(df: DataFrame, path: str, n_batches: int) -> None:
    rows_per_file = math.ceil(df.count() / (n_batches * _REPLAY_FILES_PER_BATCH))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
