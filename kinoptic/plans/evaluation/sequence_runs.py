"""Evaluation metrics and timelines for past sequence runs, computed from their scored windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.functions.labels import argmax_label, cross_entropy_from_probability
from kinoptic.functions.values import all_finite, finite_or_null
from kinoptic.operators import metrics, windows
from kinoptic.operators.alignment import CHANNELS
from kinoptic.operators.runs import find_runs
from kinoptic.plans.activity.dataset import (
    DEFAULT_WINDOWS,
    N_ACTIVITIES,
    is_known_activity,
)
from kinoptic.sources.tables import DEDUP_KEYS, read_table

WINDOW_KEY = DEDUP_KEYS["scored_windows"]
_LENGTH = DEFAULT_WINDOWS.length
_SHIFT = DEFAULT_WINDOWS.shift


def flatten_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode scored windows into one row per timestep, with the label, prediction and their scores."""
    return _load_valid_timesteps(spark, data_dir, "p_label", "p_top")


def confusion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run, normalized by true activity."""
    counts = metrics.compute_confusion_counts(
        _load_valid_timesteps(spark, data_dir), ["run_id"]
    )
    return metrics.confusion_rates(
        metrics.confusion_matrix(counts, ["run_id"]), ["run_id"]
    ).drop("support")


def sequence_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-timestep accuracy, balanced accuracy and loss for each run.

    Overlapping windows count most samples twice; ``accuracy_once`` uses only disjoint windows.
    """
    counts = (
        _load_valid_timesteps(spark, data_dir, "p_label")
        .groupBy(
            "run_id", "label", "prediction", _is_tumbling_window().alias("disjoint")
        )
        .agg(
            F.count("*").alias("n"),
            F.sum(cross_entropy_from_probability(F.col("p_label"))).alias("loss"),
        )
    )
    return (
        metrics.confusion_rates(counts.repartition("run_id"), ["run_id"])
        .groupBy("run_id")
        .agg(
            F.sum("n").alias("n"),
            metrics.accuracy().alias("accuracy"),
            metrics.balanced_accuracy().alias("balanced_accuracy"),
            (F.sum("loss") / F.sum("n")).alias("loss"),
            metrics.accuracy(F.col("disjoint")).alias("accuracy_once"),
        )
    )


def prediction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each scored recording as a time series of signals, labels and predictions."""
    signals = F.when(F.array_size("signals") == len(CHANNELS), F.col("signals"))
    channels = [
        finite_or_null(signals[index]).alias(name)
        for index, name in enumerate(CHANNELS)
    ]
    timesteps = _load_valid_timesteps(spark, data_dir, "signals").where(
        _is_tumbling_window()
    )
    return timesteps.select("run_id", "rec_id", "seq", *channels, "label", "prediction")


def prediction_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-length encode each predicted timeline and count the correct predictions in each span."""
    is_correct = (F.col("label") == F.col("prediction")).cast("int")
    timesteps = (
        _load_valid_timesteps(spark, data_dir)
        .where(_is_tumbling_window())
        .withColumn("n_correct", is_correct)
    )
    spans = find_runs(
        timesteps,
        ["run_id", "rec_id", "prediction"],
        position="seq",
        chunk="win_id",
        sums=["n_correct"],
    )
    return spans.select(
        "run_id",
        "rec_id",
        F.col("first").alias("first_seq"),
        F.col("last").alias("last_seq"),
        "prediction",
        F.col("length").alias("n_steps"),
        "n_correct",
    )


def _is_tumbling_window() -> Column:
    """Return a predicate that selects the windows covering a recording without overlap."""
    return F.col("win_id") % (_LENGTH // _SHIFT) == 0


def _load_valid_timesteps(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Return ``label``, ``prediction`` and the requested ``extra_cols`` for each valid timestep.

    Each window is projected to these fields before deduplication, so the full score arrays are
    never shuffled.
    """

    def build_timestep_struct(scores: Column, t: Column) -> Column:
        label = F.col("labels")[t]
        optional_fields = {
            "p_label": scores[label],
            "p_top": F.array_max(scores),
            "signals": F.when(
                F.array_size("features") == _LENGTH, F.col("features")[t]
            ),
        }
        fields = [label.alias("label"), argmax_label(scores).alias("prediction")]
        fields += [optional_fields[name].alias(name) for name in extra_cols]
        is_valid = (
            is_known_activity(label)
            & (F.array_size(scores) == N_ACTIVITIES)
            & all_finite(scores)
        )
        return F.when(is_valid, F.struct(*fields))

    deduplicated_windows = (
        read_table(spark, data_dir, "scored_windows")
        .where(
            (F.array_size("labels") == _LENGTH) & (F.array_size("scores") == _LENGTH)
        )
        .select(
            *WINDOW_KEY, F.transform("scores", build_timestep_struct).alias("steps")
        )
        .dropDuplicates(WINDOW_KEY)
    )
    timesteps = windows.flatten_windows(deduplicated_windows, {"steps": "step"}, _SHIFT)
    return timesteps.where("step is not null").select(*WINDOW_KEY, "t", "seq", "step.*")
