"""Data quality checks and statistics for the central photo manifests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.functions import labels
from kinoptic.operators import datasets
from kinoptic.operators.ordering import with_position
from kinoptic.plans.fundus.dataset import (
    VAL_FRACTION,
    join_files,
    load_central_files,
    load_central_list,
)
from kinoptic.sources.photos import select_photo_files
from kinoptic.sources.tables import read_table


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each manifest row as referable or not based on its grade; the label is null if the grade is."""
    manifest_df = read_table(spark, data_dir, "fundus_grades")
    return manifest_df.select(
        "row_ord", "grade", labels.binarize_label(F.col("grade")).alias("label")
    )


def split_by_position(
    spark: SparkSession,
    data_dir: str,
    *,
    tail_fraction: float = VAL_FRACTION,
    head_fraction: float = 0.2,
) -> DataFrame:
    """Compute two ``train``/``val`` splits of the training manifest, holding out its tail and its head respectively."""
    train_df = (
        read_table(spark, data_dir, "fundus_grades")
        .where("folder = 'train'")
        .select("row_ord")
    )
    position, size = F.col("position"), F.col("size")
    return with_position(train_df, order_by=["row_ord"], size="size").select(
        "row_ord",
        "position",
        datasets.positional_split(position, size, tail_fraction, "tail").alias(
            "tail_split"
        ),
        datasets.positional_split(position, size, head_fraction, "head").alias(
            "head_split"
        ),
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate manifest rows by folder, image name and grade, keeping the first row and the count per key."""
    manifest_df = read_table(spark, data_dir, "fundus_grades")
    return datasets.distinct_rows(
        manifest_df, ["folder", "image_name", "grade"], "row_ord"
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of each folder, by grade and by binary label."""
    schemes = F.create_map(
        F.lit("grades"), "grade", F.lit("binary"), labels.binarize_label(F.col("grade"))
    )
    graded = read_table(spark, data_dir, "fundus_grades").where("grade is not null")
    return datasets.class_distribution(
        graded.select("folder", F.explode(schemes).alias("scheme", "label")),
        ["folder", "scheme"],
    )


def class_log_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each folder's log ratio of healthy to referable eyes, used as the initial bias of a binary model."""
    label = labels.binarize_label(F.col("grade"))
    return (
        read_table(spark, data_dir, "fundus_grades")
        .where(labels.is_valid_grade(F.col("grade")))
        .groupBy("folder")
        .agg(
            F.count_if(label == 0).alias("n_healthy"),
            F.count_if(label == 1).alias("n_referable"),
        )
        .withColumn(
            "log_ratio",
            labels.class_log_ratio(F.col("n_healthy"), F.col("n_referable")),
        )
    )


def missing_image_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifests with the photo directory, reporting missing files and unlisted files."""
    key_cols = ["folder", "image_name"]
    manifest_df = read_table(spark, data_dir, "fundus_grades").select(
        *key_cols, "row_ord"
    )
    files = select_photo_files(load_central_files(spark, data_dir)).select(
        *key_cols, "path"
    )
    problem = F.when(F.count("path") == 0, "missing_file").when(
        F.count("row_ord") == 0, "unlisted_file"
    )
    return (
        manifest_df.unionByName(files, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            problem.alias("problem"),
            F.count("row_ord").alias("n_rows"),
            F.min("row_ord").alias("first_row_ord"),
        )
        .where("problem is not null")
    )


def dataset_profile(
    spark: SparkSession, data_dir: str, *, val_fraction: float = VAL_FRACTION
) -> DataFrame:
    """Profile each split under both labelling schemes: sizes, class counts and derived statistics.

    ``resampled_size`` is the size of ``train`` after oversampling, and ``log_ratio`` the initial
    output bias. Photo contents are not read.
    """
    df = join_files(
        load_central_list(spark, data_dir, val_fraction),
        load_central_files(spark, data_dir).select("path"),
    )

    def count_per_class(column: str, n_classes: int) -> Column:
        return datasets.class_counts(
            F.when(F.col("problem").isNull(), F.col(column)), n_classes
        )

    schemes = F.create_map(
        F.lit("grades"),
        count_per_class("grade", labels.N_GRADES),
        F.lit("binary"),
        count_per_class("label", 2),
    )
    class_counts = F.col("class_counts")
    n_classes = F.size(F.array_remove(class_counts, 0))
    return (
        datasets.pad_missing_splits(df)
        .groupBy("split")
        .agg(F.count("row_ord").alias("n_listed"), schemes.alias("schemes"))
        .select(
            "split", "n_listed", F.explode("schemes").alias("scheme", "class_counts")
        )
        .select(
            "split",
            "scheme",
            "n_listed",
            F.aggregate(
                class_counts, F.lit(0).cast("bigint"), lambda total, n: total + n
            ).alias("n_examples"),
            class_counts,
            n_classes.alias("n_classes"),
            F.when(
                F.col("split") == "train", n_classes * F.array_max(class_counts)
            ).alias("resampled_size"),
            labels.class_log_ratio(class_counts[0], class_counts[1]).alias("log_ratio"),
        )
    )
