"""Ingest directories of raw files into a data directory for the training jobs.

Each job publishes a version of ``output_dir`` that contains the input tables; pass that version, as
returned by ``get_latest_output_path``, to the other jobs as their ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.operators.joins import lookup_join
from kinoptic.operators.ordering import with_position
from kinoptic.plans.activity.dataset import DEFAULT_WINDOWS
from kinoptic.plans.outputs import open_output_version
from kinoptic.session import checkpoint
from kinoptic.sources import manifests, photos, studies
from kinoptic.sources.raw_files import filter_by_path_pattern, open_raw_files
from kinoptic.sources.tables import read_table, table_path, write_tables

# Source IDs are below one billion. The stride is a multiple of the split cycle, so each experiment keeps its split.
ID_STRIDE = DEFAULT_WINDOWS.cycle * 10**8


def import_studies(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge all studies into the ``sensor_samples`` and ``activity_intervals`` tables.

    Experiment and user IDs are only unique within a study, so they are offset for every study but the
    first in name order. Returns each imported recording with its ``study`` and its number of readings.
    """
    files = open_raw_files(spark, data_dir, studies.DATA_GLOB)
    offsets = _assign_id_offsets(
        filter_by_path_pattern(files.table(), "([^/]+)/RawData/[^/]+", "study"), "study"
    )
    n_studies = offsets.count()

    def apply_id_offsets(df: DataFrame, salt_col: str, *id_cols: str) -> DataFrame:
        df = lookup_join(
            df, offsets, ["study"], spread_by=[salt_col], n_lookup_rows=n_studies
        )
        return df.withColumns(
            {name: F.col(name) + F.col("offset") for name in id_cols}
        ).drop("position", "offset")

    readings = studies.parse_recordings(files, "modified_at").withColumnRenamed(
        "modified_at", "uploaded_at"
    )
    intervals = (
        studies.parse_intervals(files)
        .where("well_formed")
        .withColumn("act_id", F.col("label") + 1)
    )
    with open_output_version(spark, output_dir, "imported-studies") as output:
        write_tables(
            output,
            sensor_samples=apply_id_offsets(readings, "pos", "exp_id", "user_id"),
            activity_intervals=apply_id_offsets(
                intervals.drop("well_formed", "label"),
                "seg_ord",
                "exp_id",
                "user_id",
                "seg_ord",
            ),
        )
    samples = spark.read.parquet(table_path(output, "sensor_samples"))
    return samples.groupBy("study", "exp_id", "user_id").agg(
        F.count("*").alias("n_readings")
    )


def import_clinics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the manifests and photos of all clinics into the central ``fundus_grades`` and ``raw_files``.

    Rows are ordered by clinic name, so the validation tail holds out whole clinics. Photo names are
    prefixed to avoid collisions across clinics. Returns the central manifest, with the clinic as ``remark``.
    Rows without an image name are excluded and written to ``skipped``. Photos are bucketed by path.
    """
    files = open_raw_files(spark, data_dir, manifests.MANIFEST_GLOB)
    photo_files = photos.open_photos(spark, data_dir)
    offsets = _assign_id_offsets(
        filter_by_path_pattern(
            files.table(), manifests.MANIFEST_FILE_PATTERN, "clinic"
        ),
        "clinic",
    )
    n_clinics = offsets.count()

    def prefix_image_names(df: DataFrame, salt_col: str) -> DataFrame:
        df = lookup_join(
            df, offsets, ["clinic"], spread_by=[salt_col], n_lookup_rows=n_clinics
        )
        return df.withColumn("image_name", F.concat_ws("-", "position", "image_name"))

    # A clinic's train and test manifests both number rows from 0, so each gets half of the clinic's ID range.
    row_ord = (
        F.col("row_ord")
        + F.col("offset")
        + F.when(F.col("folder") == "test", ID_STRIDE // 2).otherwise(0)
    )
    manifest_df = checkpoint(manifests.parse_manifests(files))
    grades_df = prefix_image_names(
        manifest_df.where("image_name is not null"), "row_ord"
    ).select(
        row_ord.alias("row_ord"),
        "folder",
        "image_name",
        "grade",
        F.col("clinic").alias("remark"),
    )
    photos_df = prefix_image_names(
        filter_by_path_pattern(
            photo_files.table(),
            photos.PHOTO_FILE_PATTERN,
            "clinic",
            "folder",
            "image_name",
        ),
        "path",
    ).select(
        photos.photo_path(F.lit(photos.CENTRAL_SOURCE), "folder", "image_name").alias(
            "path"
        ),
        "modified_at",
        "content",
    )
    with open_output_version(spark, output_dir, "imported-clinics") as output:
        write_tables(output, fundus_grades=grades_df)
        photos.write_photo_store(photos_df, output)
        manifest_df.where("image_name is null").withColumn(
            "problem", F.lit("no_name")
        ).write.parquet(f"{output}/skipped")
    return read_table(spark, output, "fundus_grades")


def _assign_id_offsets(files: DataFrame, source_col: str) -> DataFrame:
    """Number the distinct values of ``source_col`` in sorted order and assign each an ID ``offset``."""
    numbered = with_position(
        checkpoint(files.select(source_col).distinct()), order_by=[source_col]
    )
    return checkpoint(numbered.withColumn("offset", F.col("position") * ID_STRIDE))
