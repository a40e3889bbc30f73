"""File helpers and atomically committed output directories for any Hadoop file system."""

from __future__ import annotations

import io
import json
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, glob: str) -> bool:
    """Return whether any file or directory matches ``glob``."""
    fs, hadoop_path = _get_fs_and_path(spark, glob)
    return bool(fs.globStatus(hadoop_path))


def glob_files(spark: SparkSession, glob: str) -> Iterator[tuple[str, int, datetime]]:
    """Yield the URI, size and modification time of each file that matches ``glob``."""
    fs, hadoop_path = _get_fs_and_path(spark, glob)
    for status in fs.globStatus(hadoop_path) or ():
        if status.isFile():
            modified_at = datetime.fromtimestamp(
                status.getModificationTime() / 1000, UTC
            )
            yield status.getPath().toUri().toString(), status.getLen(), modified_at


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, which must exist, is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str, most: int = 256 << 20) -> bytes:
    """Return the content of a small file. Raises ``ValueError`` before reading if it exceeds ``most`` bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if (size := fs.getFileStatus(hadoop_path).getLen()) > most:
        raise ValueError(
            f"{path} has {size} bytes, but at most {most} may be read in one piece"
        )
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_archive(spark: SparkSession, path: str, members: Mapping[str, bytes]) -> str:
    """Create a small ZIP or JAR file and return its fully qualified path, as executors require."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    write_bytes(spark, path, buffer.getvalue())
    return qualify_path(spark, path)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a small JSON file, such as the parameters of a run."""
    write_bytes(spark, path, json.dumps(value, indent=1, sort_keys=True).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))


class VersionedFolder:
    """A directory of numbered versions, each visible to readers only once it has a commit marker.

    A writer creates the marker last, so after a failure at any point readers still see the previous
    version. Nothing is renamed or overwritten, so this is also safe on object stores.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[str] = []

    def newest_first(self) -> Iterator[str]:
        """Yield the paths of the committed versions, from newest to oldest."""
        for name in reversed(self._names()):
            if exists(self.spark, f"{self.root}/{name}/{_COMPLETE}"):
                yield f"{self.root}/{name}"

    def latest(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        return next(self.newest_first(), None)

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield the path of a new version, which is committed if the block succeeds and deleted if it fails."""
        names = self._names()
        version_number = int(names[-1].split("-")[1]) + 1 if names else 1
        path = f"{self.root}/version-{version_number:08d}-{uuid.uuid4().hex[:8]}"
        try:
            yield path
        except BaseException:
            self._remove(path)
            raise
        write_bytes(self.spark, f"{path}/{_COMPLETE}", b"")
        self._written.append(path)

    def prune(self, keep: int) -> None:
        """Delete all but the latest ``keep`` versions written by this instance.

        Versions from earlier runs are never deleted.
        """
        while len(self._written) > keep:
            self._remove(self._written.pop(0))

    def _names(self) -> list[str]:
        fs, hadoop_path = _get_fs_and_path(self.spark, self.root)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if name.startswith("version-"))

    def _remove(self, version_path: str) -> None:
        fs, hadoop_path = _get_fs_and_path(self.spark, version_path)
        fs.delete(hadoop_path, True)


def get_or_create_version(
    spark: SparkSession, root: str, write_fn: Callable[[str], object]
) -> str:
    """Return the path of the latest committed version of ``root``, calling ``write_fn`` to create one if needed."""
    folder = VersionedFolder(spark, root)
    path = folder.latest()
    if path is None:
        with folder.new_version() as path:
            write_fn(path)
    return path
