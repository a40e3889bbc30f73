"""Spark session setup, and the shared directory that jobs use for checkpoints and scratch output."""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share long chains of stages, whose generated code overflows the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Highly compressed sensor files fit a million rows into the default minimum split size of 4 MB.
    "spark.sql.files.openCostInBytes": "512k",
    # Every task that sorts or aggregates zero-fills a memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "8m",
    # Capturing the Python call site of every column costs about a millisecond per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Config keys for the maximum row counts at which a narrow table may be broadcast, sorted in a single task, or cached
# for model fitting, and for the maximum size of a text file read by a single task. Session values override the defaults.
BROADCAST_ROWS_KEY = "spark.kinoptic.broadcastRows"
SINGLE_TASK_ROWS_KEY = "spark.kinoptic.singleTaskRows"
CACHED_ROWS_KEY = "spark.kinoptic.cachedRows"
WHOLE_FILE_BYTES_KEY = "spark.kinoptic.wholeFileBytes"
_DEFAULT_LIMITS = {
    BROADCAST_ROWS_KEY: 500_000,
    SINGLE_TASK_ROWS_KEY: 32_768,
    CACHED_ROWS_KEY: 1 << 19,
    WHOLE_FILE_BYTES_KEY: 8 << 20,
}
_conf_ref_counts: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()
_conf_lock = Lock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for this library. The jobs also run on any other session.

    ``settings``, ``spark-submit`` options and the cluster configuration take precedence over the defaults.
    """
    overrides = {**(settings or {}), **({"spark.master": master} if master else {})}
    # The cluster configuration is only readable once the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides.items()))
    conf = SparkConf().setAll(overrides.items())
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName("kinoptic").getOrCreate()


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Contexts may overlap, including across threads. Each setting is reference counted and is unset when the last
    context using it exits.
    """
    with _conf_lock:
        ref_counts = _conf_ref_counts.setdefault(spark, Counter())
        applied_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
        ref_counts.update(applied_keys)
    try:
        yield
    finally:
        with _conf_lock:
            ref_counts.subtract(applied_keys)
            for key in applied_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="kinoptic-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for a job with no explicit output directory."""
    return f"{get_shared_dir(spark)}/kinoptic/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return a partition count for shuffling rows that are small but expensive to process.

    Adaptive execution sizes partitions by bytes and would coalesce them unless the count is explicit.
    """
    return max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def get_limit(spark: SparkSession, conf_key: str) -> int:
    """Return the limit configured for a key such as :data:`BROADCAST_ROWS_KEY` or :data:`WHOLE_FILE_BYTES_KEY`."""
    return int(spark.conf.get(conf_key, str(_DEFAULT_LIMITS[conf_key])))


def is_within_limit(spark: SparkSession, conf_key: str, n_rows: int) -> bool:
    """Return whether ``n_rows`` is within the limit configured for ``conf_key``.

    The key is one of :data:`BROADCAST_ROWS_KEY`, :data:`SINGLE_TASK_ROWS_KEY` or :data:`CACHED_ROWS_KEY`.
    """
    return n_rows <= get_limit(spark, conf_key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small jobs can use otherwise idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
