"""Raw file sources for a data directory, stored either as a directory tree or packed into ``raw_files.parquet``.

Both provide a table of ``path`` (relative), ``modified_at`` and ``content``, and the lines of their text files. A tree
is read with Spark's built-in file sources. Its ``path`` comes from the file listing, so any filter on it prunes files
without opening them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.operators.joins import lookup_join
from kinoptic.session import WHOLE_FILE_BYTES_KEY, get_limit, get_shuffle_partitions
from kinoptic.sources.buckets import read_bucketed
from kinoptic.sources.lines import LinePredicate, segment_text_scan, segment_whole_files
from kinoptic.sources.storage import exists, glob_files, glob_exists, qualify_path
from kinoptic.sources.tables import (
    SCHEMAS,
    compute_content_fingerprint,
    hash_json_values,
    create_small_df,
    table_path,
)
from kinoptic.tasks import map_batches

# URIs in file listings have either one or three slashes after the scheme.
_URI_SCHEME_PATTERN = "^[^:/]+:/+"
_HIDDEN_FILES_PER_BATCH = 16


@dataclass(frozen=True)
class TableFileSource:
    """A file source backed by a batch or streaming DataFrame with one row per file."""

    rows: DataFrame

    def table(self) -> DataFrame:
        """Return one row per file."""
        return self.rows

    def only(self, paths: DataFrame) -> TableFileSource:
        """Filter to the files whose ``path`` is in ``paths``, which must not contain duplicates."""
        return TableFileSource(
            lookup_join(self.rows, paths, ["path"], spread_by=["path"])
        )

    def pieces(
        self, line_filter: LinePredicate, pattern: str, *group_names: str
    ) -> DataFrame:
        """Return the line segments of files matching ``pattern``, with its capture groups as columns ``group_names``."""
        return filter_by_path_pattern(
            segment_whole_files(self.rows, line_filter), pattern, *group_names
        )


@dataclass(frozen=True)
class DirectoryFileSource:
    """A file source for the files at or below ``globs``, which are relative to ``root`` and must each have a match.

    ``hidden`` is an additional glob for including files whose names start with a dot or an underscore.
    """

    spark: SparkSession
    root: str
    globs: Sequence[str]
    hidden: str | None = None

    def table(self) -> DataFrame:
        """Return one row per file, including the empty and hidden files that Spark's file sources skip."""
        return self._completed(self._files)

    def only(self, paths: DataFrame) -> DirectoryFileSource:
        """Filter to the files whose ``path`` is in the distinct ``paths``. Other files are never opened.

        The collected paths replace the file listing that Spark holds for any file source, and never exceed its size.
        """
        matched_paths = self.table().select("path").join(paths, "path", "left_semi")
        return replace(
            self,
            globs=sorted(_escape_glob(row.path) for row in matched_paths.collect()),
            hidden=None,
        )

    def pieces(
        self, line_filter: LinePredicate, pattern: str, *group_names: str
    ) -> DataFrame:
        """Like :meth:`TableFileSource.pieces`, but files over the :data:`WHOLE_FILE_BYTES_KEY` limit are split across tasks."""
        path = _relative_path(self.spark, self.root)
        is_large = path.rlike(_whole(pattern)) & (
            F.col("_metadata.file_size") > get_limit(self.spark, WHOLE_FILE_BYTES_KEY)
        )
        segments = segment_whole_files(
            self._completed(self._files.where(~is_large)), line_filter
        )
        if not self._files.where(is_large).select("path").isEmpty():
            segments = segments.union(
                segment_text_scan(
                    self._scan("text", lineSep="\n").where(is_large), path, line_filter
                )
            )
        return filter_by_path_pattern(segments, pattern, *group_names)

    def key(self) -> str:
        """Return a fingerprint that changes with the path, size or modification time of any file."""
        skipped_files = sorted(
            (file["path"], str(file["modified_at"])) for file in self._passed_over
        )
        return hash_json_values(
            compute_content_fingerprint(
                self._files.select("path", "length", "modificationTime")
            ),
            skipped_files,
        )

    @cached_property
    def _files(self) -> DataFrame:
        return self._scan("binaryFile")

    @cached_property
    def _passed_over(self) -> list[dict]:
        """The files that Spark skips: empty files (listed but not scanned) and hidden files (not listed)."""
        listed_paths = [
            {"path": self._relative(uri)} for uri in self._files.inputFiles()
        ]
        scanned_paths = as_raw_files(self._files, self.root).select("path")
        empty_files = (
            create_small_df(self.spark, listed_paths, "path string")
            .join(scanned_paths, "path", "left_anti")
            .collect()
        )
        return [
            {
                "path": self._relative(uri),
                "modified_at": modified_at,
                "uri": uri if size else None,
            }
            for glob in filter(
                None, [self.hidden, *(_escape_glob(row.path) for row in empty_files)]
            )
            for uri, size, modified_at in glob_files(
                self.spark, f"{_escape_glob(self.root)}/{glob}"
            )
        ]

    def _completed(self, scan: DataFrame) -> DataFrame:
        files = as_raw_files(scan, self.root)
        skipped_files = create_small_df(
            self.spark,
            self._passed_over,
            "path string, modified_at timestamp, uri string",
        )
        if any(file["uri"] for file in self._passed_over):
            repartitioned = skipped_files.repartition(
                get_shuffle_partitions(self.spark)
            )
            column_kwargs = {"consumes": ["uri"], "produces": "content binary"}
            return files.union(
                map_batches(
                    repartitioned,
                    _read_hidden_files,
                    **column_kwargs,
                    batch_rows=_HIDDEN_FILES_PER_BATCH,
                )
            )
        return (
            files.union(skipped_files.select("path", "modified_at", F.lit(b"")))
            if self._passed_over
            else files
        )

    def _scan(self, file_format: str, **options: str) -> DataFrame:
        paths = [f"{_escape_glob(self.root)}/{glob}" for glob in self.globs]
        return self.spark.read.format(file_format).load(
            paths, recursiveFileLookup=True, **options
        )

    def _relative(self, uri: str) -> str:
        return unquote(re.sub(_URI_SCHEME_PATTERN, "", uri))[
            len(re.sub(_URI_SCHEME_PATTERN, "", self.root)) + 1 :
        ]


RawFileSource = TableFileSource | DirectoryFileSource


def open_raw_files(
    spark: SparkSession, data_dir: str, glob: str = "*", hidden: str | None = None
) -> RawFileSource:
    """Open the raw files in ``data_dir``. The globs apply only to a directory tree; see :class:`DirectoryFileSource`."""
    packed_path = table_path(data_dir, "raw_files")
    root = qualify_path(spark, data_dir)
    if exists(spark, packed_path):
        return TableFileSource(read_bucketed(spark, packed_path, SCHEMAS["raw_files"]))
    if not exists(spark, root):
        raise FileNotFoundError(f"there is no folder {data_dir}")
    return DirectoryFileSource(
        spark,
        root,
        [glob] if glob_exists(spark, f"{_escape_glob(root)}/{glob}") else [],
        hidden,
    )


def as_raw_files(binary_files: DataFrame, root: str) -> DataFrame:
    """Project a batch or streaming ``binaryFile`` DataFrame to the ``raw_files`` schema."""
    path = _relative_path(binary_files.sparkSession, root).alias("path")
    return binary_files.select(
        path, F.col("modificationTime").alias("modified_at"), "content"
    )


def filter_by_path_pattern(
    files: DataFrame, pattern: str, *group_names: str
) -> DataFrame:
    """Filter to files whose full path matches ``pattern``, and extract its capture groups as columns ``group_names``."""
    group_columns = {
        name: F.regexp_extract("path", _whole(pattern), index)
        for index, name in enumerate(group_names, 1)
    }
    return files.where(F.col("path").rlike(_whole(pattern))).withColumns(group_columns)


def _whole(pattern: str) -> str:
    return rf"^{pattern}\z"


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _relative_path(spark: SparkSession, root: str) -> Column:
    """Return a scanned file's path relative to ``root``. Spark reports a URI, so ``+`` must not decode to a space."""
    decoded_uri = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    root_length = len(re.sub(_URI_SCHEME_PATTERN, "", qualify_path(spark, root)))
    return F.substr(
        F.regexp_replace(decoded_uri, _URI_SCHEME_PATTERN, ""), F.lit(root_length + 2)
    )


def _read_hidden_files(rows: pa.RecordBatch) -> list[list[bytes]]:
    """Read hidden files with PyArrow. Spark's sources skip them, but cameras do write names like ``_DSC0001.jpg``."""

    def read_file(uri: str) -> bytes:
        fs, path = pyarrow.fs.FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", uri), safe="%/:@")
        )
        with fs.open_input_file(path) as stream:
            return stream.read()

    return [[read_file(uri) if uri else b"" for uri in rows["uri"].to_pylist()]]
