"""Train new model heads and record the runs in the run tables that the evaluation jobs read."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinoptic.functions import labels
from kinoptic.models import architectures, scoring
from kinoptic.models.network import Model
from kinoptic.models.schedule import Schedule
from kinoptic.models.training import Recipe, Trainer, vector_encoding
from kinoptic.models.weights import save_tensors
from kinoptic.operators.ordering import with_position
from kinoptic.plans.evaluation import evaluation_report, interval_metrics
from kinoptic.plans.features.fitting import N_FEATURES, load_valid_examples
from kinoptic.plans.fundus.dataset import SEED
from kinoptic.plans.outputs import open_output_version
from kinoptic.session import checkpoint, run_concurrently, new_scratch_path
from kinoptic.sources.tables import SCHEMAS, read_table, create_small_df, write_tables

_RUN_TABLES = ("train_runs", "train_steps", "image_scores")


def track_training_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    dense_units: int = 1024,
    dropout_rate: float = 0.5,
    epochs: int = 5,
    batch_size: int = 32,
    schedule: Schedule = Schedule(),
    seed: int = SEED,
) -> DataFrame:
    """Train a head for each task, append the runs to the run history, and rank them by test accuracy.

    The output is a data directory for the evaluation jobs: ``train_runs``, ``train_steps`` and
    ``image_scores`` with the existing rows unchanged and the new ones appended. It also contains the ``heads``.
    """
    examples = checkpoint(load_valid_examples(spark, data_dir))
    history = {name: read_table(spark, data_dir, name) for name in _RUN_TABLES}
    tasks = (
        []
        if examples.where("split = 'train'").isEmpty()
        else list(labels.OUTPUTS_PER_TASK)
    )
    run_ids = _find_unused_run_ids(history.values(), len(tasks))
    hyperparams = {
        "dense_units": dense_units,
        "dropout_rate": dropout_rate,
        "batch_size": batch_size,
        "seed": seed,
    }

    def train_heads(output: str) -> list[dict[str, DataFrame]]:
        label_cols = [
            labels.grade_to_label(F.lit(task), F.col("grade")) for task in tasks
        ]
        encoding = replace(
            vector_encoding(["example_id"], batch_size),
            labels_for=lambda targets, task: targets[:, task],
        )
        train_df = examples.where("split = 'train'").select(
            "example_id", "features", F.array(label_cols).alias("label")
        )
        trainer = Trainer(train_df, encoding, seed, schedule)
        bindings = hyperparams | {
            "n_shards": trainer.steps.n_shards,
            "local_steps": schedule.local_steps,
        }
        run_metadata = {
            "model": "transfer",
            "bindings": ",".join(f"{name}={value}" for name, value in bindings.items()),
            "total_steps": trainer.steps.last(epochs),
            "log_interval": trainer.steps.log_interval,
            "ckpt_interval": trainer.steps.last(epochs),
            "started_at": datetime.datetime.now(datetime.UTC),
        }

        def record_run(
            task: str, run_id: int, df: DataFrame, model: Model, steps_df: DataFrame
        ) -> dict[str, DataFrame]:
            save_tensors(
                spark, f"{output}/heads/{task}", model.network.name, model.tensors
            )
            holdout_df = df.where("split in ('val', 'test')")
            scores_df = scoring.score_vectors(holdout_df, model).withColumnRenamed(
                "outputs", "scores"
            )
            run_df = create_small_df(
                spark, [run_metadata | {"task": task}], SCHEMAS["train_runs"]
            )
            tables = zip(_RUN_TABLES, (run_df, steps_df, scores_df))
            return {
                name: table.withColumn("run_id", F.lit(run_id)).to(history[name].schema)
                for name, table in tables
            }

        build_head = partial(
            architectures.perceptron,
            N_FEATURES,
            dense_units=dense_units,
            dropout_rate=dropout_rate,
        )
        recipes = [
            Recipe(build_head(labels.OUTPUTS_PER_TASK[task]), batch_size=batch_size)
            for task in tasks
        ]
        task_dfs = [examples.withColumn("label", label_col) for label_col in label_cols]
        models, logs = _train_with_logging(
            trainer, recipes, [df.where("split = 'val'") for df in task_dfs], epochs
        )
        return run_concurrently(
            spark,
            *[
                partial(record_run, *args)
                for args in zip(tasks, run_ids, task_dfs, models, logs)
            ],
        )

    with open_output_version(spark, output_dir, "tracked-runs") as output:
        new_runs = train_heads(output) if tasks else []
        updated_tables = {
            name: reduce(
                DataFrame.union, [run[name] for run in new_runs], history[name]
            )
            for name in history
        }
        write_tables(output, **updated_tables)
    return _read_run_metrics(spark, output, run_ids)


def _find_unused_run_ids(tables: Iterable[DataFrame], n_ids: int) -> list[int]:
    """Return the ``n_ids`` smallest positive run IDs that occur in none of the tables."""
    used_ids = checkpoint(
        reduce(DataFrame.union, [table.select("run_id") for table in tables]).distinct()
    )
    candidates = used_ids.sparkSession.range(1, used_ids.count() + n_ids + 1).toDF(
        "run_id"
    )
    return [
        row.run_id
        for row in candidates.join(used_ids, "run_id", "left_anti")
        .orderBy("run_id")
        .take(n_ids)
    ]


def _train_with_logging(
    trainer: Trainer,
    recipes: Sequence[Recipe],
    val_dfs: Sequence[DataFrame],
    epochs: int,
) -> tuple[list[Model], list[DataFrame]]:
    """Train all recipes from random weights in shared passes over the data, each with its own validation set.

    Returns the models and a log for each, with one row per training or validation batch.
    """
    spark = val_dfs[0].sparkSession
    schema = StructType.fromDDL(SCHEMAS["train_steps"])
    log_dirs = [new_scratch_path(spark, "batch-log") for _ in recipes]

    def assign_batches(recipe: Recipe, val_df: DataFrame) -> DataFrame:
        batch_no = F.expr(f"position div {recipe.batch_size}")
        return checkpoint(
            with_position(val_df, order_by=["example_id"]).withColumn(
                "batch_no", batch_no
            )
        )

    def write_log(
        steps: range,
        model: Model,
        batch_stats: np.ndarray,
        val_df: DataFrame,
        log_dir: str,
    ) -> None:
        n, loss_sum, n_correct = batch_stats.T
        step_metrics = pa.table(
            {
                "step": pa.array(steps),
                "loss": loss_sum / n,
                "n_correct": n_correct,
                "n_examples": n,
            }
        )
        log = (
            spark.createDataFrame(step_metrics)
            .coalesce(1)
            .selectExpr("*", "'train' as phase", "0 as batch_no")
            .to(schema)
        )
        if steps[-1] % trainer.steps.val_interval == 0:
            val_metrics = _compute_batch_metrics(val_df, model).withColumn(
                "step", F.lit(steps[-1])
            )
            log = log.unionByName(val_metrics, allowMissingColumns=True).to(schema)
        log.withColumns(
            {"launch_no": F.lit(1), "logged_at": F.current_timestamp()}
        ).write.parquet(f"{log_dir}/{steps[0]}")

    val_dfs = run_concurrently(
        spark, *[partial(assign_batches, *args) for args in zip(recipes, val_dfs)]
    )
    for steps, states, batch_stats in trainer.run(
        recipes, [recipe.untrained(trainer.seed) for recipe in recipes], epochs
    ):
        models = [recipe.model_at(state) for recipe, state in zip(recipes, states)]
        run_concurrently(
            spark,
            *[
                partial(write_log, steps, *args)
                for args in zip(models, batch_stats, val_dfs, log_dirs)
            ],
        )
    return models, [
        spark.read.option("recursiveFileLookup", True).parquet(log_dir)
        for log_dir in log_dirs
    ]


def _compute_batch_metrics(val_df: DataFrame, model: Model) -> DataFrame:
    outputs, label = F.col("outputs"), F.col("label")
    loss = F.when(F.size(outputs) == 1, F.abs(outputs[0] - label)).otherwise(
        labels.cross_entropy_from_logits(outputs, label)
    )
    batches = scoring.score_vectors(val_df, model).groupBy(
        F.lit("val").alias("phase"), "batch_no"
    )
    return batches.agg(
        F.avg(loss).alias("loss"),
        F.count_if(labels.predicted_label(outputs, half_up=True) == label).alias(
            "n_correct"
        ),
        F.count("*").alias("n_examples"),
    )


def _read_run_metrics(
    spark: SparkSession, tables_dir: str, run_ids: list[int]
) -> DataFrame:
    """Read summary metrics for a small set of runs from the run tables."""
    is_new = F.col("run_id").isin(run_ids)
    batches = read_table(spark, tables_dir, "train_steps").where(
        is_new & (F.col("phase") == "train")
    )
    train_counts = batches.groupBy("run_id").agg(
        F.count("*").alias("n_steps"), F.sum("n_examples").alias("n_trained")
    )
    learning_curves = interval_metrics(spark, tables_dir).where(is_new)
    val_metrics = learning_curves.groupBy("run_id").agg(
        F.max_by("val_acc", "step").alias("val_acc")
    )
    test_metrics = evaluation_report(spark, tables_dir).where("split = 'test'")
    test_metrics = checkpoint(
        test_metrics.selectExpr("run_id", "task", "n as n_test", "accuracy")
    )
    run_pairs = test_metrics.selectExpr("task", "accuracy as rival").join(
        F.broadcast(test_metrics.where(is_new)), "task"
    )
    ranked = run_pairs.groupBy("run_id", "n_test", "accuracy").agg(
        F.expr("1 + count_if(rival > accuracy) as rank")
    )
    runs = read_table(spark, tables_dir, "train_runs").where(is_new)
    run_metrics = (
        runs.join(train_counts, "run_id")
        .join(val_metrics, "run_id", "left")
        .join(ranked, "run_id", "left")
    )
    return run_metrics.select(
        "task",
        "run_id",
        "n_steps",
        "n_trained",
        "val_acc",
        "n_test",
        "accuracy",
        "rank",
    )
