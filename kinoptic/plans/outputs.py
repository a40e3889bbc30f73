"""Versioned output directories for jobs."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from kinoptic.session import new_scratch_path
from kinoptic.sources.storage import VersionedFolder


def open_output_version(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> AbstractContextManager[str]:
    """Open a new version of ``output_dir``, which supersedes earlier versions once it is committed.

    If ``output_dir`` is not given, the job writes to a new scratch path in the shared directory.
    """
    return VersionedFolder(
        spark, output_dir or new_scratch_path(spark, job_name)
    ).new_version()


def get_latest_output_path(spark: SparkSession, output_dir: str) -> str:
    """Return the path of the latest committed output version in ``output_dir``."""
    path = VersionedFolder(spark, output_dir).latest()
    if path is None:
        raise FileNotFoundError(f"{output_dir} holds no complete output")
    return path
