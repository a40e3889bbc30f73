"""Load and combine the catalog's named image datasets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.operators import datasets
from kinoptic.operators.ordering import with_position
from kinoptic.sources.photos import CENTRAL_SOURCE
from kinoptic.sources.tables import read_table

EYE_DATASETS = ("eye_survey", "eye_mobile")
DATASETS = (*EYE_DATASETS, "glyphs")
# For datasets without a validation split: the fraction of the stored training split kept for training.
_TRAIN_FRACTIONS = {"glyphs": 0.9}


def load_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return a dataset's images and labels, with ``split`` set to ``train``, ``val`` or ``test``."""
    if name not in DATASETS:
        raise ValueError(
            f"unknown data set {name!r}; choose from {', '.join(DATASETS)}"
        )
    examples = read_table(spark, data_dir, "catalog_images").where(
        F.col("dataset") == name
    )
    if name not in _TRAIN_FRACTIONS:
        filtered = examples.where(F.col("split").isin("train", "validation", "test"))
        return filtered.replace("validation", "val", "split")
    # Compute the split boundary from the IDs alone and apply it as a comparison to avoid shuffling pixel data.
    ranked = with_position(
        examples.where("split = 'train'").select("image_id"),
        order_by=["image_id"],
        size="size",
    )
    held_out = ranked.where(
        F.col("position")
        >= datasets.fraction_to_count(F.col("size"), _TRAIN_FRACTIONS[name])
    )
    first_val_id = held_out.agg(F.min("image_id")).first()[0]
    is_val = (F.col("split") == "train") & (F.col("image_id") >= F.lit(first_val_id))
    filtered = examples.where(F.col("split").isin("train", "test"))
    return filtered.withColumn("split", F.when(is_val, "val").otherwise(F.col("split")))


def load_splits(spark: SparkSession, data_dir: str, name: str) -> dict[str, DataFrame]:
    """Return one DataFrame per split of a dataset, with ``image`` and ``label`` columns."""
    examples = load_dataset(spark, data_dir, name)
    image = F.struct("height", "width", "channels", "pixels").alias("image")
    return {
        split: examples.where(F.col("split") == split).select(image, "label")
        for split in datasets.SPLITS
    }


def filter_eye_images(catalog: DataFrame) -> DataFrame:
    """Filter the catalog to the eye image datasets."""
    return catalog.where(F.col("dataset").isin(*EYE_DATASETS))


def scan_dataset(
    spark: SparkSession, data_dir: str, *, names: Sequence[str] = DATASETS
) -> DataFrame:
    """List the named datasets' examples with their split, holding out ``val`` from ``train`` if none is stored."""
    examples = reduce(
        DataFrame.unionByName, [load_dataset(spark, data_dir, name) for name in names]
    )
    return examples.select(
        "image_id",
        "dataset",
        "split",
        "label",
        F.length("pixels").cast("bigint").alias("n_bytes"),
    )


def first_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each dataset's image shape from its first training example and count training images that differ."""
    shape_cols = ["height", "width", "channels"]
    distinct_shapes = (
        read_table(spark, data_dir, "catalog_images")
        .where("split = 'train'")
        .select("dataset", "image_id", "label", *shape_cols)
        .transform(datasets.distinct_rows, ["dataset", *shape_cols], "image_id")
    )
    return distinct_shapes.groupBy("dataset").agg(
        *[
            F.min_by(name, "image_id").alias(name)
            for name in ("image_id", "label", *shape_cols)
        ],
        (F.sum("n_rows") - F.min_by("n_rows", "image_id")).alias("n_other_shapes"),
    )


def union_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the central training set with the catalog's eye training sets, without deduplicating."""
    central_train = read_table(spark, data_dir, "fundus_grades").where(
        "folder = 'train'"
    )
    catalog_train = read_table(spark, data_dir, "catalog_images").where(
        "split = 'train'"
    )
    sources = {
        CENTRAL_SOURCE: central_train.selectExpr("row_ord as source_id", "grade")
    }
    for name in EYE_DATASETS:
        sources[name] = catalog_train.where(F.col("dataset") == name).selectExpr(
            "image_id as source_id", "label as grade"
        )
    return datasets.union_datasets(sources, "source_id").select(
        "position", "source", "source_id", "grade"
    )
