"""Reading photo files, storing them bucketed by path, and decoding them in the JVM.

Spark's image source can decode files but not a binary column, so a small Java UDF applies the
same JDK decoder to the column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.functions.values import pushdown_barrier
from kinoptic.session import get_task_slots
from kinoptic.sources.buckets import MAX_BUCKETS, BucketSpec, write_bucketed
from kinoptic.sources.java_functions import call_java
from kinoptic.sources.raw_files import (
    DirectoryFileSource,
    RawFileSource,
    filter_by_path_pattern,
    open_raw_files,
)
from kinoptic.sources.tables import fingerprint, table_path
from kinoptic.tasks import BYTES_PER_TASK, get_input_bytes, repartition_if_small

# The path layout of a source's photos, and the source whose photos are listed in the fundus_grades table.
PHOTO_FILE_PATTERN = r"([^/]+)/images/([^/]+)/([^/]+)\.jpg"
CENTRAL_SOURCE = "central"
IMAGE_SCHEMA = "height int, width int, channels int, pixels binary"


def open_photos(spark: SparkSession, data_dir: str, source: str = "*") -> RawFileSource:
    """Open the raw files in ``data_dir``. For a directory tree, only the photo directories of ``source`` are listed."""
    return open_raw_files(
        spark, data_dir, f"{source}/images/*", hidden=f"{source}/images/*/[._]*.jpg"
    )


def fingerprint_photos(spark: SparkSession, data_dir: str, source: str) -> str:
    """Return a fingerprint that changes when the photos of ``source`` change, without reading their content."""
    files = open_photos(spark, data_dir, source)
    return (
        files.key()
        if isinstance(files, DirectoryFileSource)
        else fingerprint(spark, [table_path(data_dir, "raw_files")], {})
    )


def write_photo_store(files: DataFrame, data_dir: str) -> None:
    """Write ``files`` as the ``raw_files`` table in ``data_dir``, bucketed by path.

    This is the only time the photos are shuffled. Later joins shuffle only the manifest side, whatever its size.
    """
    n_buckets = max(
        get_task_slots(files.sparkSession),
        min(get_input_bytes(files) // BYTES_PER_TASK, MAX_BUCKETS),
    )
    write_bucketed(
        files.repartition(n_buckets, "path"),
        table_path(data_dir, "raw_files"),
        BucketSpec("path", n_buckets),
    )


def photo_path(
    source: Column, folder: Column | str, image_name: Column | str
) -> Column:
    """Return the expected path of a photo listed in a manifest."""
    return F.concat(
        source, F.lit("/images/"), folder, F.lit("/"), image_name, F.lit(".jpg")
    )


def select_photo_files(files: DataFrame) -> DataFrame:
    """Return ``path``, ``source``, ``folder``, ``image_name`` and the undecoded ``content`` of each photo file."""
    group_names = ("source", "folder", "image_name")
    return filter_by_path_pattern(files, PHOTO_FILE_PATTERN, *group_names).select(
        "path", *group_names, "content"
    )


def content_summary_columns() -> tuple[Column, Column]:
    """Return the ``n_bytes`` and ``sha256`` expressions for the ``content`` column."""
    return F.length("content").cast("bigint").alias("n_bytes"), F.sha2(
        "content", 256
    ).alias("sha256")


def decode_photos(photos: DataFrame) -> DataFrame:
    """Decode ``content`` and replace it with ``height``, ``width``, ``channels`` and ``pixels``.

    Pixels are unsigned bytes in row, column, channel order, either greyscale or RGB; the image
    operators expand greyscale to three channels. All four columns are null unless the content is a complete JPEG.
    """
    passthrough_cols = [name for name in photos.columns if name != "content"]
    image = pushdown_barrier(
        call_java(photos.sparkSession, "DecodeJpeg", IMAGE_SCHEMA, "content")
    )
    return (
        repartition_if_small(photos)
        .select(*passthrough_cols, image.alias("image"))
        .select(*passthrough_cols, "image.*")
    )
