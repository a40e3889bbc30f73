"""Evaluation metrics for past image runs, computed from their logged outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.functions import labels
from kinoptic.functions.values import all_finite
from kinoptic.operators import metrics
from kinoptic.operators.curves import max_by_score
from kinoptic.sources.tables import read_table

GROUP_KEY = ["run_id", "split", "task"]
_LOSS_EPSILON = 1e-9


def filter_valid_outputs(outputs: DataFrame, **derived_cols: Column) -> DataFrame:
    """Return the deduplicated outputs (batch or streaming) that are valid for some task.

    ``task`` is inferred from the number of scores. :func:`filter_known_runs` checks it against the
    run's task after aggregation, which avoids joining the raw rows of a large run. The score
    array is dropped in favour of the ``derived_cols`` computed from it.
    """
    task = F.coalesce(
        *[
            F.when(F.array_size("scores") == n, name)
            for name, n in labels.OUTPUTS_PER_TASK.items()
        ]
    )
    is_valid_label = F.col("label").between(
        0, labels.n_classes_for_task(F.col("task")) - 1
    )
    return (
        outputs.withColumn("task", task)
        .where(F.col("task").isNotNull() & all_finite("scores") & is_valid_label)
        .select(
            "example_id",
            *GROUP_KEY,
            "label",
            *[column.alias(name) for name, column in derived_cols.items()],
        )
        .distinct()
    )


def count_predictions(outputs: DataFrame) -> DataFrame:
    """Return the confusion counts of the valid outputs per run, split and task."""
    predictions = filter_valid_outputs(
        outputs, prediction=labels.predicted_label(F.col("scores"))
    )
    return metrics.compute_confusion_counts(predictions, GROUP_KEY)


def filter_known_runs(results: DataFrame, data_dir: str) -> DataFrame:
    """Keep the results whose run is in ``train_runs`` with the same ``task``."""
    runs = read_table(results.sparkSession, data_dir, "train_runs")
    return results.join(runs, ["run_id", "task"], "left_semi").select(*results.columns)


def predicted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged output to a class: the argmax of the logits, or the nearest grade.

    ``prediction`` rounds half to even, matching evaluation. ``prediction_half_up`` rounds half
    up, matching the training logs.
    """
    scores = F.col("scores")
    predictions = [
        F.when(all_finite(scores), labels.predicted_label(scores, half_up)).alias(name)
        for name, half_up in (("prediction", False), ("prediction_half_up", True))
    ]
    return (
        _read_outputs(spark, data_dir)
        .select("run_id", "example_id", *predictions)
        .distinct()
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run and split, including zero counts."""
    return _build_confusion_matrix(spark, data_dir).drop("task")


def class_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class recall, precision and F1 for each run and split."""
    return metrics.compute_class_metrics(
        _build_confusion_matrix(spark, data_dir), GROUP_KEY
    ).drop("task")


def balanced_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and mean recall, which is robust to class imbalance, for each run and split."""
    report = metrics.build_accuracy_report(
        count_predictions(_read_outputs(spark, data_dir)), GROUP_KEY
    )
    return filter_known_runs(report, data_dir).drop("task")


def mean_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE between unrounded outputs and true grades for each regression run and split."""
    outputs = _read_outputs(spark, data_dir).where(F.array_size("scores") == 1)
    errors = filter_valid_outputs(
        outputs, error=F.abs(labels.task_score(F.col("scores")) - F.col("label"))
    )
    report = errors.groupBy(*GROUP_KEY).agg(
        F.count("*").alias("n"), F.avg("error").alias("mae")
    )
    return filter_known_runs(report, data_dir).drop("task")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each binary run and split."""
    return filter_known_runs(
        metrics.roc_auc(_load_binary_scores(spark, data_dir), GROUP_KEY), data_dir
    ).drop("task")


def approx_roc_auc(
    spark: SparkSession, data_dir: str, *, error: float = 0.005
) -> DataFrame:
    """Estimate the area under the ROC curve to within ``error``, using bounded-size sketches."""
    auc_df = metrics.approx_roc_auc(
        _load_binary_scores(spark, data_dir), GROUP_KEY, error
    )
    return filter_known_runs(auc_df, data_dir).drop("task")


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cross-entropy from logits for each classification run and split."""
    logits = _read_outputs(spark, data_dir).where(F.array_size("scores") > 1)
    mean_loss = F.avg("loss")
    report = (
        filter_valid_outputs(
            logits,
            loss=labels.cross_entropy_from_logits(F.col("scores"), F.col("label")),
        )
        .groupBy(*GROUP_KEY)
        .agg(
            F.count("*").alias("n"),
            F.when(mean_loss < _LOSS_EPSILON, 0.0).otherwise(mean_loss).alias("loss"),
        )
    )
    return filter_known_runs(report, data_dir).drop("task")


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all metrics that apply to the run's task, for each run and split."""
    predictions = filter_valid_outputs(
        _read_outputs(spark, data_dir),
        prediction=labels.predicted_label(F.col("scores")),
        score=labels.task_score(F.col("scores")),
    )
    return filter_known_runs(
        metrics.evaluation_report(predictions, ["run_id", "split"]), data_dir
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model families for each task by best and mean test accuracy."""
    accuracies = (
        count_predictions(_read_outputs(spark, data_dir).where("split = 'test'"))
        .groupBy("run_id", "task")
        .agg(metrics.accuracy().alias("accuracy"), F.sum("n").alias("n"))
    )
    best_run = max_by_score("accuracy", "run_id", ["n"])
    return (
        accuracies.join(read_table(spark, data_dir, "train_runs"), ["run_id", "task"])
        .groupBy("task", "model")
        .agg(
            F.count("*").alias("n_runs"),
            F.avg("accuracy").alias("mean_accuracy"),
            *[
                best_run[name].alias(f"best_{name}")
                for name in ("accuracy", "run_id", "n")
            ],
        )
    )


def _read_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_scores")


def _load_binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    logits = _read_outputs(spark, data_dir).where(F.array_size("scores") == 2)
    return filter_valid_outputs(logits, score=labels.task_score(F.col("scores")))


def _build_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = filter_known_runs(
        count_predictions(_read_outputs(spark, data_dir)), data_dir
    )
    return metrics.confusion_matrix(
        counts, GROUP_KEY, labels.n_classes_for_task(F.col("task"))
    )
