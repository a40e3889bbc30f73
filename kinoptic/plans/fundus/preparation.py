"""Build and write examples from photo manifests and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.functions.labels import is_valid_grade
from kinoptic.plans.fundus import dataset
from kinoptic.plans.outputs import open_output_version
from kinoptic.session import checkpoint, run_concurrently
from kinoptic.sources import manifests
from kinoptic.sources.parquet import read_examples, write_examples
from kinoptic.sources.photos import (
    CENTRAL_SOURCE,
    content_summary_columns,
    open_photos,
    photo_path,
    write_photo_store,
)
from kinoptic.sources.raw_files import open_raw_files
from kinoptic.sources.storage import exists
from kinoptic.sources.tables import read_table, table_path, write_tables

EXAMPLE_SCHEMA = "row_ord bigint, split string, image_name string, grade int, label int, content binary"
CLINIC_EXAMPLE_SCHEMA = f"clinic string, folder string, {EXAMPLE_SCHEMA}"


def attach_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each manifest row to its photo file, and set ``problem`` on invalid rows."""
    manifest_df = read_table(spark, data_dir, "fundus_grades")
    manifest_df = manifest_df.withColumn(
        "path", photo_path(F.lit(CENTRAL_SOURCE), "folder", "image_name")
    )
    files = dataset.load_central_files(spark, data_dir).select(
        "path", *content_summary_columns()
    )
    return dataset.join_files(manifest_df, files).select(
        "row_ord", "path", "grade", "n_bytes", "sha256", "problem"
    )


def fundus_store_photos(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the central photos to a store bucketed by path, and join each manifest row to its stored photo.

    The output is a data directory that also contains the manifests and any saved model weights. With it as ``data_dir``,
    the photo jobs can join manifests of any size without shuffling the photos. Returns the result of :func:`attach_images`.
    """
    files = (
        open_photos(spark, data_dir, CENTRAL_SOURCE)
        .table()
        .where(F.col("path").startswith(dataset.CENTRAL_PHOTOS_PREFIX))
    )
    tables_to_copy = ["fundus_grades"] + ["model_weights"] * exists(
        spark, table_path(data_dir, "model_weights")
    )
    with open_output_version(spark, output_dir, "photo-store") as output:
        write_photo_store(files, output)
        write_tables(
            output,
            **{name: read_table(spark, data_dir, name) for name in tables_to_copy},
        )
    return attach_images(spark, output)


def fundus_prepare_examples(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    val_fraction: float = dataset.VAL_FRACTION,
) -> DataFrame:
    """Split the central manifests, join each photo's bytes, write the examples and read them back.

    Writes ``examples`` partitioned by split, and ``skipped`` with the reason each row was excluded.
    """
    manifest_df = dataset.load_central_list(spark, data_dir, val_fraction)
    with open_output_version(spark, output_dir, "photo-examples") as output:
        return _write_examples_and_skipped(
            manifest_df,
            dataset.load_central_files(spark, data_dir),
            EXAMPLE_SCHEMA,
            output,
        )


def fundus_prepare_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    val_fraction: float = dataset.VAL_FRACTION,
) -> DataFrame:
    """Like :func:`fundus_prepare_examples`, but read per-clinic directories and split each clinic independently."""
    files = open_raw_files(spark, data_dir, manifests.MANIFEST_GLOB)
    manifest_df = checkpoint(manifests.parse_manifests(files))
    split_df = checkpoint(
        dataset.assign_list_splits(
            manifest_df, F.col("clinic"), val_fraction, ["clinic"]
        )
    )
    photos = (
        open_photos(spark, data_dir)
        .table()
        .where(F.col("path").endswith(".jpg"))
        .select("path", "content")
    )
    with open_output_version(spark, output_dir, "clinic-examples") as output:
        manifests.find_invalid_manifests(files).write.parquet(
            f"{output}/unreadable_lists"
        )
        return _write_examples_and_skipped(
            split_df, photos, CLINIC_EXAMPLE_SCHEMA, output
        )


def _write_examples_and_skipped(
    manifest_df: DataFrame, files: DataFrame, schema: str, output: str
) -> DataFrame:
    """Write the examples and the skipped rows; return the stored examples with their checksums."""

    def write_valid() -> None:
        write_examples(
            dataset.join_photos(
                manifest_df.where(is_valid_grade(F.col("grade"))), files
            ),
            f"{output}/examples",
        )

    def write_skipped() -> None:
        dataset.join_files(manifest_df, files.select("path")).where(
            "problem is not null"
        ).write.parquet(f"{output}/skipped")

    run_concurrently(manifest_df.sparkSession, write_valid, write_skipped)
    examples = read_examples(manifest_df.sparkSession, f"{output}/examples", schema)
    return examples.select("*", *content_summary_columns()).drop("content")
