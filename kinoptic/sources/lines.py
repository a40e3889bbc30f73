"""Line numbering for text files of any size.

Readers split files into *segments*: rows holding consecutive ``lines``, their ``start`` line number, and the file's
``n_lines`` and ``first_line``. A small file is a single segment. A large file is read by many tasks, each from its
own byte offset, and each segment's start is then computed as a running total of the segment line counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoptic.functions import text
from kinoptic.functions.values import pushdown_barrier
from kinoptic.operators.joins import lookup_join
from kinoptic.operators.ordering import with_running_total
from kinoptic.session import checkpoint, new_scratch_path, get_shuffle_partitions
from kinoptic.sources.parquet import write_and_read
from kinoptic.tasks import repartition_if_small

# Takes a segment's text and whether it is the start of the file, and returns the array of lines to keep.
LinePredicate = Callable[[Column, Column], Column]

_LINES_PER_PIECE, _LINES_PER_CHUNK = 16_384, 4096
_SEGMENT_KEY = ["path", "split", "run"]
_SEGMENT_COLUMNS = ["path", "modified_at", "lines", "start", "n_lines", "first_line"]


def lines_with_fields(content: Column, is_beginning: Column) -> Column:
    """Return the lines that contain anything other than spaces and tabs."""
    return F.filter(text.split_lines(content), text.has_field)


def csv_lines(content: Column, is_beginning: Column) -> Column:
    """Return the non-empty lines, with the file's byte order mark (BOM) stripped."""
    without_bom = F.when(
        is_beginning, F.regexp_replace(content, "^\N{BYTE ORDER MARK}", "")
    ).otherwise(content)
    return F.array_remove(text.split_lines(without_bom), "")


def segment_whole_files(files: DataFrame, line_filter: LinePredicate) -> DataFrame:
    """Convert each row of ``path``, ``modified_at`` and ``content`` to a single segment, in batch or streaming mode."""
    with_lines = files.withColumn(
        "lines",
        pushdown_barrier(line_filter(text.decode_utf8(F.col("content")), F.lit(True))),
    )
    metadata_columns = {
        "start": F.lit(0).cast("bigint"),
        "n_lines": F.size("lines"),
        "first_line": F.get("lines", 0),
    }
    return with_lines.withColumns(metadata_columns).select(*_SEGMENT_COLUMNS)


def segment_text_scan(
    scan: DataFrame, path: Column, line_filter: LinePredicate
) -> DataFrame:
    """Build segments from a scan of Spark's text source that uses LF as the line separator.

    Split boundaries depend on the cluster, so the scan runs only once and its segments are materialized.
    """
    spark = scan.sparkSession
    lines = scan.select(
        path.alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size"),
        F.struct(F.monotonically_increasing_id().alias("order"), "value").alias("line"),
    ).withColumn("run", F.expr(f"line.order div {_LINES_PER_PIECE}"))
    content = F.expr(
        r"binary(array_join(sort_array(collect_list(line)).value, '\n') || '\n') as content"
    )
    grouped = (
        lines.repartition(get_shuffle_partitions(spark), *_SEGMENT_KEY)
        .groupBy(*_SEGMENT_KEY, "modified_at", "size")
        .agg(content)
    )
    raw_segments = write_and_read(
        grouped.withColumn("n_bytes", F.length("content")),
        new_scratch_path(spark, "text-pieces"),
    )
    n_segments = raw_segments.count()

    def add_offsets(
        df: DataFrame, value_col: str, offset_col: str, total_col: str
    ) -> DataFrame:
        window_kwargs = {
            "partition_by": ["path"],
            "order_by": ["split", "run"],
            "n_rows": n_segments,
        }
        return with_running_total(
            df, F.col(value_col), offset_col, total=total_col, **window_kwargs
        )

    def join_metadata(df: DataFrame, metadata: DataFrame) -> DataFrame:
        return lookup_join(
            df, metadata, _SEGMENT_KEY, spread_by=["run"], n_lookup_rows=n_segments
        )

    # The text source strips the BOM and hides whether the file ends with a newline. Infer both from the file size.
    boundaries = add_offsets(
        raw_segments.select(*_SEGMENT_KEY, "size", "n_bytes"),
        "n_bytes",
        "earlier",
        "total",
    ).selectExpr(
        *_SEGMENT_KEY,
        "earlier = 0 as is_beginning",
        "if(earlier = 0 and size - total >= 2, X'EFBBBF', X'') as mark",
        "n_bytes - int(earlier + n_bytes = total and size - total in (-1, 2)) as n_kept",
    )
    original_text = text.decode_utf8(
        F.expr("concat(mark, substring(content, 1, n_kept))")
    )
    segments = join_metadata(raw_segments, boundaries).withColumn(
        "lines", pushdown_barrier(line_filter(original_text, F.col("is_beginning")))
    )
    line_counts = checkpoint(
        segments.selectExpr(
            *_SEGMENT_KEY, "size(lines) as n", "get(lines, 0) as first_line"
        )
    )
    line_offsets = checkpoint(add_offsets(line_counts, "n", "start", "n_lines"))
    first_lines = line_offsets.where("start = 0 and n > 0").select("path", "first_line")
    numbered = join_metadata(
        segments, line_offsets.select(*_SEGMENT_KEY, "start", "n_lines")
    )
    return lookup_join(
        numbered, first_lines, ["path"], spread_by=["run"], how="left"
    ).select(*_SEGMENT_COLUMNS)


def explode_numbered_lines(segments: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols``, a 0-based ``line_no`` and ``line`` for every line in ``segments``.

    Lines are repartitioned in chunks, so that a long segment can be parsed by several tasks.
    """
    chunks = (
        segments.select(*passthrough_cols, "start", "lines")
        .withColumn(
            "_skipped",
            F.explode(F.sequence(F.lit(0), F.size("lines"), F.lit(_LINES_PER_CHUNK))),
        )
        .withColumn("lines", F.slice("lines", F.col("_skipped") + 1, _LINES_PER_CHUNK))
    )
    lines = repartition_if_small(chunks).select(
        "*", F.posexplode("lines").alias("_offset", "line")
    )
    return lines.select(
        *passthrough_cols, F.expr("start + _skipped + _offset as line_no"), "line"
    )
