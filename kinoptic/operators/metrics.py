"""Grouped classification and regression metrics.

Predictions are rows with ``label`` and ``prediction``; ``by`` lists the grouping columns, such as
model or split. A single aggregation reduces them to confusion counts, a few rows per group, from
which all count-based metrics are derived.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoptic.functions.values import ratio_or_zero
from kinoptic.operators.ordering import with_running_total
from kinoptic.session import checkpoint


def compute_confusion_counts(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` for each observed pair of ``label`` and ``prediction``."""
    return predictions.groupBy(*by, "label", "prediction").agg(F.count("*").alias("n"))


def confusion_matrix(
    counts: DataFrame, by: Sequence[str] = (), n_classes: Column | int | None = None
) -> DataFrame:
    """Expand sparse confusion counts into a dense confusion matrix, filling missing cells with zero.

    The classes are 0 to ``n_classes - 1`` or, by default, all labels and predictions observed in the group.
    """
    cell_key = F.struct("label", "prediction")
    if n_classes is None:
        classes = F.array_union(F.collect_set("label"), F.collect_set("prediction"))
    else:
        classes = F.sequence(F.lit(0), F.lit(n_classes) - 1)
    counts_by_cell = F.map_from_entries(F.collect_list(F.struct(cell_key, "n")))
    return (
        counts.groupBy(*by)
        .agg(counts_by_cell.alias("_cells"), classes.alias("_classes"))
        .withColumn("label", F.explode("_classes"))
        .withColumn("prediction", F.explode("_classes"))
        .select(
            *by,
            "label",
            "prediction",
            F.coalesce(F.col("_cells")[cell_key], F.lit(0)).alias("n"),
        )
    )


def confusion_rates(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``support`` (the total count of the cell's true class) and ``rate`` (``n / support``, null if support is 0)."""
    support = F.sum("n").over(Window.partitionBy(*by, "label"))
    return matrix.withColumn("support", support).withColumn(
        "rate", F.try_divide("n", "support")
    )


def compute_class_metrics(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``support``, ``n_predicted``, ``recall``, ``precision`` and ``f1`` per ``label``.

    A metric with a zero denominator is reported as 0.
    """
    target_class = F.col("_class")
    return (
        matrix.withColumn(
            "_class", F.explode(F.array_distinct(F.array("label", "prediction")))
        )
        .groupBy(*by, "_class")
        .agg(
            _count_where(F.col("label") == target_class).alias("support"),
            _count_where(F.col("prediction") == target_class).alias("n_predicted"),
            recall(target_class).alias("recall"),
            precision(target_class).alias("precision"),
            f1(target_class).alias("f1"),
        )
        .withColumnRenamed("_class", "label")
    )


def accuracy(condition: Column | None = None) -> Column:
    """Aggregate confusion counts into the accuracy of the rows matching ``condition``; null if there are none."""
    condition = F.lit(True) if condition is None else condition
    return F.try_divide(
        _count_where(condition & (F.col("label") == F.col("prediction"))),
        _count_where(condition),
    )


def recall(target_class: Column | int) -> Column:
    """Aggregate confusion counts into a class's recall, TP / (TP + FN)."""
    return ratio_or_zero(
        _true_positives(target_class), _count_where(F.col("label") == target_class)
    )


def precision(target_class: Column | int) -> Column:
    """Aggregate confusion counts into a class's precision, TP / (TP + FP)."""
    return ratio_or_zero(
        _true_positives(target_class), _count_where(F.col("prediction") == target_class)
    )


def f1(target_class: Column | int) -> Column:
    """Aggregate confusion counts into a class's F1 score, the harmonic mean of precision and recall."""
    denominator = _count_where(F.col("label") == target_class) + _count_where(
        F.col("prediction") == target_class
    )
    return ratio_or_zero(2 * _true_positives(target_class), denominator)


def balanced_accuracy() -> Column:
    """Aggregate :func:`confusion_rates` into the mean recall of the classes with non-zero support."""
    recall_sum = F.sum(
        F.when(F.col("label") == F.col("prediction"), F.col("rate")).otherwise(0.0)
    )
    return F.try_divide(
        recall_sum, F.size(F.collect_set(F.when(F.col("support") > 0, F.col("label"))))
    )


def build_accuracy_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n``, ``accuracy`` and ``balanced_accuracy`` per group of confusion counts."""
    return (
        confusion_rates(counts, by)
        .groupBy(*by)
        .agg(
            _count_where(F.lit(True)).alias("n"),
            accuracy().alias("accuracy"),
            balanced_accuracy().alias("balanced_accuracy"),
        )
    )


def roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_pos``, ``n_neg`` and the exact ``auc`` from ``label`` (0 or 1) and ``score``.

    AUC is the fraction of concordant (positive, negative) pairs, with ties counting half, or 0 if either
    class is empty. A running count of the negatives below each distinct score avoids materialising the pairs.
    """
    score_counts = predictions.groupBy(*by, "score").agg(*_binary_class_counts())
    cumulative_counts = with_running_total(
        checkpoint(score_counts),
        F.col("n_neg"),
        "_lower",
        partition_by=by,
        order_by=["score"],
    )
    n_concordant = F.sum(F.col("n_pos") * (F.col("_lower") + F.col("n_neg") / 2))
    n_pairs = F.sum("n_pos").cast("double") * F.sum("n_neg")
    return cumulative_counts.groupBy(*by).agg(
        F.sum("n_pos").alias("n_pos"),
        F.sum("n_neg").alias("n_neg"),
        ratio_or_zero(n_concordant, n_pairs).alias("auc"),
    )


def approx_roc_auc(
    predictions: DataFrame, by: Sequence[str] = (), error: float = 0.005
) -> DataFrame:
    """Approximate :func:`roc_auc` to within ``error`` in a single pass, without sorting the rows.

    A mergeable sketch reduces each class to evenly spaced quantiles, and AUC is computed from the two
    sets of quantiles. Per class, quantile spacing contributes a quarter of ``error`` and the sketch
    an eighth. This is a rank error bound, so it holds regardless of score scale or ties.
    """
    n_quantiles = int(2 / error) + 1
    sketch_size = int(8 / error) + 1
    probabilities = F.lit((np.arange(n_quantiles) + 0.5) / n_quantiles)

    def compute_quantiles(label: int) -> Column:
        return F.percentile_approx(
            F.when(F.col("label") == label, F.col("score")), probabilities, sketch_size
        )

    def tag_scores(scores: str, tag: int) -> Column:
        return F.transform(
            scores,
            lambda score: F.struct(score.alias("score"), F.lit(tag).alias("tag")),
        )

    def accumulate_pairs(acc: Column, entry: Column) -> Column:
        is_positive = entry["tag"] == 1
        return F.struct(
            (acc["lower"] + F.when(is_positive, 0.0).otherwise(0.5)).alias("lower"),
            (acc["won"] + F.when(is_positive, acc["lower"]).otherwise(0.0)).alias(
                "won"
            ),
        )

    # Add each negative twice with weight 0.5, sorted before and after any tied positives, so ties count half.
    sorted_scores = F.sort_array(
        F.concat(tag_scores("_neg", 0), tag_scores("_pos", 1), tag_scores("_neg", 2))
    )
    n_concordant = F.aggregate(
        sorted_scores,
        F.struct(F.lit(0.0).alias("lower"), F.lit(0.0).alias("won")),
        accumulate_pairs,
    )["won"]
    return (
        predictions.groupBy(*by)
        .agg(
            *_binary_class_counts(),
            compute_quantiles(1).alias("_pos"),
            compute_quantiles(0).alias("_neg"),
        )
        .select(
            *by,
            "n_pos",
            "n_neg",
            F.coalesce(n_concordant / n_quantiles**2, F.lit(0.0)).alias("auc"),
        )
    )


def evaluation_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return metrics per group and ``task``; metrics that do not apply to a task are null.

    Every task has ``n`` and ``accuracy``. ``binary`` adds ``sensitivity``, ``specificity``, ``f1``
    and the ``auc`` of ``score``. ``regression`` adds ``mae``, with ``score`` as the predicted value.
    """
    group_keys = [*by, "task"]
    is_binary = F.col("task") == "binary"
    counts = predictions.groupBy(*group_keys, "label", "prediction").agg(
        F.count("*").alias("n"),
        F.sum(F.abs(F.col("score") - F.col("label"))).alias("_error"),
    )
    report_df = counts.groupBy(*group_keys).agg(
        F.sum("n").alias("n"),
        accuracy().alias("accuracy"),
        F.when(is_binary, recall(1)).alias("sensitivity"),
        F.when(is_binary, recall(0)).alias("specificity"),
        F.when(is_binary, f1(1)).alias("f1"),
        F.when(F.col("task") == "regression", F.sum("_error") / F.sum("n")).alias(
            "mae"
        ),
    )
    auc_df = roc_auc(predictions.where(is_binary), group_keys)
    return report_df.join(auc_df, group_keys, "left").select(
        *group_keys, "n", "accuracy", "sensitivity", "specificity", "auc", "f1", "mae"
    )


def _count_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))


def _true_positives(target_class: Column | int) -> Column:
    return _count_where(
        (F.col("label") == target_class) & (F.col("prediction") == target_class)
    )


def _binary_class_counts() -> tuple[Column, Column]:
    return F.count_if(F.col("label") == 1).alias("n_pos"), F.count_if(
        F.col("label") == 0
    ).alias("n_neg")
