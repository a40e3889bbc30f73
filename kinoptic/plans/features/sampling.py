"""Shuffle, batch and rebalance the examples in ``image_features``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.functions.labels import N_GRADES, binarize_label, is_valid_grade
from kinoptic.operators import datasets, sampling
from kinoptic.plans.fundus.dataset import SEED
from kinoptic.sources.tables import read_table

BATCH_SIZE = 32


def oversample_classes(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Oversample each grade in the training set, with replacement, to exactly the majority class size."""
    sampled = sampling.oversample_classes(
        _ids(spark, data_dir, "train"), "grade", N_GRADES, "example_id", seed
    )
    return sampled.select("grade", "draw_no", "example_id")


def approx_oversample_classes(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Balance the training set in expectation by replicating each example a random number of times."""
    return sampling.approx_oversample_classes(
        _ids(spark, data_dir, "train"), "grade", N_GRADES, "example_id", seed
    )


def seeded_shuffle(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Shuffle the full training set into a reproducible random order."""
    return sampling.seeded_shuffle(_ids(spark, data_dir, "train"), "example_id", seed)


def repeat_epochs(
    spark: SparkSession,
    data_dir: str,
    *,
    total_steps: int | None = None,
    epochs: float = 2.5,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Assign an example to each batch slot of each training step, reshuffling every epoch."""
    ids = _ids(spark, data_dir, "train").drop("grade")
    schedule = sampling.repeat_epochs(
        ids, "example_id", seed, batch_size, epochs=epochs, total_steps=total_steps
    )
    return schedule.select("step", "slot", "epoch", "example_id")


def assign_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Group the examples of each split into batches, ordered by ``example_id``."""
    examples = read_table(spark, data_dir, "image_features").drop("features")
    array_cols = {"example_ids": "example_id", "grades": "grade"}
    return datasets.assign_batches(
        examples,
        array_cols,
        batch_size,
        order_by=["example_id"],
        partition_by=["split"],
    )


def nth_per_class(
    spark: SparkSession, data_dir: str, *, nth: Sequence[int] = (3, 22)
) -> DataFrame:
    """Select the test example at 1-based position ``nth[label]`` in each binary class for inspection."""
    valid_examples = _ids(spark, data_dir, "test").where(is_valid_grade(F.col("grade")))
    labelled = valid_examples.withColumn("label", binarize_label(F.col("grade")))
    selected = datasets.nth_per_class(labelled, dict(enumerate(nth)), "example_id")
    return selected.select("label", "nth", "example_id", "grade")


def _ids(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "image_features")
        .where(F.col("split") == split)
        .select("example_id", "grade")
    )
