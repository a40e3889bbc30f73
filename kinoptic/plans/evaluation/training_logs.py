"""Learning curves, best trials and resume points, computed from the batch logs of past runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinoptic.models.checkpoints import MAX_IMAGE_CHECKPOINTS, MAX_SEQUENCE_CHECKPOINTS
from kinoptic.operators import curves
from kinoptic.operators.joins import lookup_join
from kinoptic.plans.outputs import open_output_version
from kinoptic.session import checkpoint, new_scratch_path
from kinoptic.sources.keyed_table import KeyedTable
from kinoptic.sources.tables import read_table

METRIC_KEY = ["run_id", "step", "metric"]
METRIC_SCHEMA = "run_id bigint, step bigint, metric string, value double, launch_no int"


def interval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the batch logs into learning curves: loss and accuracy per log interval."""
    return curves.compute_learning_curves(
        read_table(spark, data_dir, "train_steps"),
        read_table(spark, data_dir, "train_runs"),
    )


def open_metric_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the metrics table, keyed by run, step and metric name."""
    return KeyedTable(spark, path, StructType.fromDDL(METRIC_SCHEMA), METRIC_KEY)


def upsert_metrics(table: KeyedTable, records: DataFrame) -> None:
    """Upsert the latest record per key, unless ``table`` has one from the same or a later launch."""
    latest = records.groupBy(*METRIC_KEY).agg(
        F.max_by("value", "launch_no").alias("value"),
        F.max("launch_no").alias("launch_no"),
    )
    existing = table.read().select(
        *METRIC_KEY, F.col("launch_no").alias("stored_launch")
    )
    table.upsert(
        latest.join(existing, METRIC_KEY, "left").where(
            "stored_launch is null or stored_launch < launch_no"
        )
    )


def write_run_metrics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert run metrics into the ``metrics`` table, so that a restart overwrites earlier values.

    First launches are loaded before restarts. Also writes each run's ``parameters``.
    """
    base_dir = output_dir or new_scratch_path(spark, "run-metrics")
    table = open_metric_table(spark, f"{base_dir}/metrics")
    records = curves.unpivot_metrics(checkpoint(interval_metrics(spark, data_dir)))
    upsert_metrics(table, records.where("launch_no = 1"))
    upsert_metrics(table, records.where("launch_no != 1"))
    with open_output_version(
        spark, f"{base_dir}/parameters", "run-parameters"
    ) as version_dir:
        curves.explode_run_parameters(
            read_table(spark, data_dir, "train_runs")
        ).write.parquet(version_dir)
    return table.read()


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trial with the highest final validation accuracy in each hyperparameter sweep."""
    val_accuracies = (
        curves.deduplicate_batches(
            read_table(spark, data_dir, "train_steps").where("phase = 'val'")
        )
        .groupBy(*curves.CURVE_KEY)
        .agg(curves.accuracy_percent(F.lit(True)).alias("val_acc"))
    )
    final_val_acc = F.max_by("val_acc", F.struct("launch_no", "step"))
    trials = read_table(spark, data_dir, "train_runs").where("sweep_id is not null")
    best_run = curves.max_by_score("val_acc", "run_id", ["bindings"])
    return (
        val_accuracies.groupBy("run_id")
        .agg(final_val_acc.alias("val_acc"))
        .where("val_acc is not null")
        .join(trials, "run_id")
        .groupBy("sweep_id")
        .agg(
            F.count("*").alias("n_trials"),
            *[best_run[name].alias(name) for name in ("run_id", "val_acc", "bindings")],
        )
    )


def run_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's status and the checkpoint that a restart would resume from."""
    runs = read_table(spark, data_dir, "train_runs")
    train_steps = read_table(spark, data_dir, "train_steps").where(
        "phase = 'train' and step > 0"
    )
    schedules = runs.select("run_id", "total_steps", "ckpt_interval")
    steps = lookup_join(
        train_steps.select(*curves.CURVE_KEY), schedules, ["run_id"], spread_by=["step"]
    )
    is_checkpoint = F.expr(
        "step = total_steps or (ckpt_interval > 0 and try_mod(step, ckpt_interval) = 0)"
    )
    # Non-checkpoint steps aggregate to one row per launch, so only checkpoints need deduplicating.
    grouped_steps = steps.groupBy(
        "run_id", "launch_no", F.when(is_checkpoint, F.col("step")).alias("saved_step")
    ).agg(F.max("step").alias("step"))
    order_key = F.struct("launch_no", "step")
    progress = grouped_steps.groupBy("run_id").agg(
        F.max(order_key)["step"].alias("last_step"),
        F.max(F.when(F.col("saved_step").isNotNull(), order_key)).alias("resume"),
        F.count("saved_step").alias("n_saved"),
    )
    status = (
        F.when(F.col("last_step").isNull(), "not_started")
        .when(F.col("last_step") >= F.col("total_steps"), "finished")
        .otherwise("stopped")
    )
    max_checkpoints = F.when(
        F.col("task") == "sequence", MAX_SEQUENCE_CHECKPOINTS
    ).otherwise(MAX_IMAGE_CHECKPOINTS)
    return runs.join(progress, "run_id", "left").select(
        "run_id",
        status.alias("status"),
        F.col("resume.launch_no").alias("resume_launch_no"),
        F.col("resume.step").alias("resume_step"),
        F.least(F.coalesce("n_saved", F.lit(0)), max_checkpoints)
        .cast("int")
        .alias("n_kept"),
    )
