"""Parsing of the CSV manifests in which clinics list their photos and grades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoptic.functions import text
from kinoptic.sources.lines import csv_lines, explode_numbered_lines
from kinoptic.sources.raw_files import RawFileSource

# The path layout of a clinic's manifests, and their two required columns.
MANIFEST_FILE_PATTERN = r"([^/]+)/labels/(train|test)\.csv"
MANIFEST_GLOB = "*/labels"
NAME_COLUMN = "Image name"
GRADE_COLUMN = "Retinopathy grade"


def parse_manifests(files: RawFileSource) -> DataFrame:
    """Return ``clinic``, ``folder``, ``row_ord``, ``image_name`` and ``grade`` for each data line.

    Column order varies between files, which Spark's CSV reader does not support, so the two required
    columns are looked up in each file's header.
    """
    passthrough_cols = ("clinic", "folder", "name_at", "grade_at")
    valid_segments = _with_column_positions(files).where("name_at > 0 and grade_at > 0")
    data_lines = explode_numbered_lines(valid_segments, *passthrough_cols).where(
        "line_no > 0"
    )
    return data_lines.withColumn("fields", text.split_csv_line(F.col("line"))).select(
        "clinic",
        "folder",
        (F.col("line_no") - 1).alias("row_ord"),
        F.nullif(F.try_element_at("fields", "name_at"), F.lit("")).alias("image_name"),
        text.parse_signed_int(F.try_element_at("fields", "grade_at")).alias("grade"),
    )


def find_invalid_manifests(files: RawFileSource) -> DataFrame:
    """Return the ``path`` and ``missing_columns`` of manifests that are skipped for lacking a required column."""
    missing_columns = F.array(
        F.when(F.expr("name_at = 0"), NAME_COLUMN),
        F.when(F.expr("grade_at = 0"), GRADE_COLUMN),
    )
    return (
        _with_column_positions(files)
        .where("name_at = 0 or grade_at = 0")
        .select("path", F.array_compact(missing_columns).alias("missing_columns"))
        .distinct()
    )


def _with_column_positions(files: RawFileSource) -> DataFrame:
    """Return line segments with the 1-based header position of each required column, or 0 if it is missing."""
    header = text.split_csv_line(F.coalesce("first_line", F.lit("")))
    return (
        files.pieces(csv_lines, MANIFEST_FILE_PATTERN, "clinic", "folder")
        .withColumn("name_at", F.array_position(header, NAME_COLUMN).cast("int"))
        .withColumn("grade_at", F.array_position(header, GRADE_COLUMN).cast("int"))
    )
