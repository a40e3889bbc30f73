"""Learning curves and run evaluation from per-batch training logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoptic.functions.values import finite_or_null, integer_div
from kinoptic.operators.joins import lookup_join

BATCH_KEY = ("run_id", "launch_no", "step", "phase", "batch_no")
CURVE_KEY = ("run_id", "launch_no", "step")
CURVE_METRICS = ("train_loss", "train_acc", "val_loss", "val_acc")


def deduplicate_batches(batch_logs: DataFrame) -> DataFrame:
    """Deduplicate batch logs on ``BATCH_KEY``, including across streaming micro-batches."""
    return batch_logs.select(
        *BATCH_KEY, "loss", "n_correct", "n_examples"
    ).dropDuplicates(list(BATCH_KEY))


def accuracy_percent(condition: Column) -> Column:
    """Aggregate the batches matching ``condition`` into an accuracy percentage, weighting examples equally."""
    n_correct, n_examples = (
        F.sum(F.when(condition, F.col(name))) for name in ("n_correct", "n_examples")
    )
    return F.try_divide(100 * n_correct, n_examples)


def compute_learning_curves(batch_logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate static or streaming batch logs to one row per launch and complete log interval.

    An interval is complete once each of its steps has a training batch, and is keyed by its last step.
    Training metrics cover the whole interval and validation metrics only its last step. Losses are
    unweighted means of the finite batch losses.
    """
    step = F.col("step")
    interval = F.col("log_interval")
    phase = F.col("phase")
    # Streaming does not support distinct counts. Each training batch therefore also emits a marker row
    # with a null batch number, and deduplication leaves exactly one marker per trained step.
    batch_numbers = F.when(
        phase == "train", F.array("batch_no", F.lit(None))
    ).otherwise(F.array("batch_no"))
    batches = deduplicate_batches(
        batch_logs.where(step > 0).withColumn("batch_no", F.explode(batch_numbers))
    )
    is_marker = F.col("batch_no").isNull()
    is_train = (phase == "train") & ~is_marker
    is_val = (phase == "val") & (step % interval == 0)
    loss = finite_or_null(F.col("loss"))
    return (
        lookup_join(
            batches,
            runs.where(interval > 0).select("run_id", interval),
            ["run_id"],
            spread_by=["step"],
        )
        .groupBy(
            "run_id",
            "launch_no",
            interval,
            integer_div(step - 1, interval).alias("_earlier"),
        )
        .agg(
            F.count_if(is_marker).alias("_n_trained"),
            F.avg(F.when(is_train, loss)).alias("train_loss"),
            accuracy_percent(is_train).alias("train_acc"),
            F.avg(F.when(is_val, loss)).alias("val_loss"),
            accuracy_percent(is_val).alias("val_acc"),
        )
        .where(F.col("_n_trained") == interval)
        .withColumn("step", (F.col("_earlier") + 1) * interval)
        .select(*CURVE_KEY, *CURVE_METRICS)
    )


def unpivot_metrics(curves: DataFrame) -> DataFrame:
    """Unpivot learning curves into ``metric`` and ``value`` rows, dropping missing values."""
    return curves.unpivot(
        list(CURVE_KEY), list(CURVE_METRICS), "metric", "value"
    ).dropna(subset="value")


def explode_run_parameters(runs: DataFrame) -> DataFrame:
    """Explode each run's ``bindings``, a comma-separated list of ``name=value`` pairs, into rows."""
    pairs = runs.select(
        "run_id", F.explode(F.split("bindings", ",")).alias("pair")
    ).where("pair != ''")
    parts = F.split("pair", "=", 2)
    return pairs.select(
        "run_id", F.get(parts, 0).alias("name"), F.get(parts, 1).alias("value")
    )


def max_by_score(score: str, tie_break: str, columns: Sequence[str] = ()) -> Column:
    """Aggregate to a struct of the row with the highest ``score``, breaking ties by the smallest ``tie_break``."""
    return F.min(F.struct((-F.col(score)).alias("_rank"), tie_break, score, *columns))
