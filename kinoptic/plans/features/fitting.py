"""Fit classification and regression heads on the feature vectors in ``image_features``.

Only rows with a grade from 0 to 4 and a complete vector of finite values are used. If there are
no valid training rows, a job returns an empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.functions import labels
from kinoptic.functions.values import all_finite
from kinoptic.models import architectures, linear
from kinoptic.models.checkpoints import MAX_IMAGE_CHECKPOINTS, CheckpointManager
from kinoptic.models.full_batch import train_full_batch
from kinoptic.models.training import Recipe
from kinoptic.operators import sampling
from kinoptic.plans.fundus.training import L2_LAMBDA
from kinoptic.plans.outputs import open_output_version
from kinoptic.session import checkpoint, new_scratch_path
from kinoptic.sources.parquet import write_and_read
from kinoptic.sources.storage import write_json
from kinoptic.sources.tables import read_table, create_small_df

N_FEATURES = 32
L2_GRID = tuple(step / 1000 for step in range(1, 11))


def fit_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    l2_lambda: float = L2_LAMBDA,
) -> DataFrame:
    """Fit a five-class softmax head with an L2 penalty, save it, and score ``val`` and ``test``.

    A grade that never occurs in ``train`` gets no logit and probability 0.
    """
    examples = load_valid_examples(spark, data_dir)
    train = examples.where("split = 'train'")
    grades = list(sampling.count_rows_by_class(train, "grade", labels.N_GRADES))
    if not grades:
        return create_small_df(
            spark,
            [],
            "example_id bigint, split string, grade int, probabilities array<double>, prediction int",
        )
    with open_output_version(spark, output_dir, "classifier") as version_dir:
        model = _fit_grade_classifier(train, grades, version_dir, l2_lambda, tol=1e-6)
    scored = _predict_grades(
        model, grades, examples.where(F.col("split").isin("val", "test"))
    )
    return scored.select("example_id", "split", "grade", "probabilities", "prediction")


def fit_balanced_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    l2_lambda: float = 0.01,
) -> DataFrame:
    """Fit a five-class head with each grade weighted to match the majority class, and score ``test``.

    Writes the ``model`` and the ``class_counts`` before and after weighting.
    """
    examples = load_valid_examples(spark, data_dir)
    train = sampling.with_class_weight(
        examples.where("split = 'train'"), "grade", labels.N_GRADES, "weight"
    )
    weighted_count = F.rint(F.sum("weight")).cast("bigint")
    counts = train.groupBy("grade").agg(
        F.count("*").alias("before"), weighted_count.alias("after")
    )
    with open_output_version(spark, output_dir, "balanced-classifier") as version_dir:
        grades = sorted(
            row.grade
            for row in write_and_read(counts, f"{version_dir}/class_counts").collect()
        )
        if not grades:
            return create_small_df(
                spark, [], "example_id bigint, grade int, prediction int"
            )
        model = _fit_grade_classifier(
            train, grades, version_dir, l2_lambda, tol=1e-5, weightCol="weight"
        )
    return _predict_grades(model, grades, examples.where("split = 'test'")).select(
        "example_id", "grade", "prediction"
    )


def fit_ordinal_regressor(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit a regressor on the grade and return the estimate and nearest grade for each test example.

    Writes the ``model`` and its mean absolute ``errors`` on ``train`` and ``val``.
    """
    examples = linear.with_feature_vectors(
        load_valid_examples(spark, data_dir)
    ).withColumn("label", F.col("grade"))
    train = examples.where("split = 'train'")
    if train.isEmpty():
        return create_small_df(
            spark, [], "example_id bigint, grade int, estimate double, prediction int"
        )
    model = linear.build_huber_regressor().fit(train)
    scored = model.transform(examples)
    with open_output_version(spark, output_dir, "ordinal-regressor") as version_dir:
        model.save(f"{version_dir}/model")
        train_val = scored.where(F.col("split").isin("train", "val"))
        train_val.groupBy("split").agg(
            F.expr("avg(abs(estimate - grade)) as mae")
        ).write.parquet(f"{version_dir}/errors")
    prediction = labels.ordinal_label(F.col("estimate")).alias("prediction")
    return scored.where("split = 'test'").select(
        "example_id", "grade", "estimate", prediction
    )


def search_parameters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    l2_lambdas: Sequence[float] = L2_GRID,
) -> DataFrame:
    """Grid-search the L2 penalty of a binary head and flag the best trial by validation accuracy.

    Uses the existing train/validation split and evaluates all models in a single pass. Writes the
    ``trials`` and the ``best_model``. Returns no rows unless ``train`` contains both classes.
    """
    schema = "trial_id int, l2_lambda double, objective double, n_val bigint, val_acc double, is_best boolean"
    examples = _load_binary_examples(spark, data_dir)
    train = examples.where("split = 'train'")
    if len(sampling.count_rows_by_class(train, "label", 2)) < 2:
        return create_small_df(spark, [], schema)
    models = linear.fit_l2_grid(linear.with_feature_vectors(train), l2_lambdas)
    metric_rows = linear.evaluate_binary_models(examples, models, "split").collect()
    metrics = {(row.model, row.split): row for row in metric_rows}
    trials = []
    for index, (l2_lambda, model) in enumerate(zip(l2_lambdas, models)):
        val_metrics = metrics.get((index, "val"))
        trials.append(
            {
                "trial_id": index + 1,
                "l2_lambda": l2_lambda,
                "objective": metrics[index, "train"].loss
                + l2_lambda * np.sum(model.coefficients.toArray() ** 2),
                "n_val": val_metrics.n if val_metrics else 0,
                "val_acc": val_metrics.accuracy if val_metrics else None,
                "is_best": False,
            }
        )
    with open_output_version(spark, output_dir, "penalty-search") as version_dir:
        if trials[0]["n_val"]:
            best_trial = max(trials, key=lambda trial: trial["val_acc"])
            best_trial["is_best"] = True
            models[best_trial["trial_id"] - 1].save(f"{version_dir}/best_model")
        return write_and_read(
            create_small_df(spark, trials, schema), f"{version_dir}/trials"
        )


def resume_training(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    launches: Sequence[int] = (15, 30),
    save_every: int = 10,
    l2_lambda: float = L2_LAMBDA,
) -> DataFrame:
    """Train a binary head with full-batch Adam across restarts and return its learning curve.

    ``launches`` lists the step at which each launch stops. The next launch resumes from the latest
    checkpoint alone, and the resulting ``curve`` matches that of an uninterrupted run.
    """
    base_dir = output_dir or new_scratch_path(spark, "stepwise-run")
    examples = _load_binary_examples(spark, data_dir)
    recipe = Recipe(architectures.linear(N_FEATURES, 2), l2_lambda)
    checkpoints = CheckpointManager(
        spark, f"{base_dir}/checkpoints", recipe.network, MAX_IMAGE_CHECKPOINTS
    )
    history = []
    for last_step in launches:
        history = train_full_batch(
            examples, recipe, checkpoints, until_step=last_step, save_every=save_every
        )
    with open_output_version(spark, f"{base_dir}/curve", "curve") as version_dir:
        return write_and_read(
            create_small_df(
                spark, history, "step int, train_loss double, val_loss double"
            ),
            version_dir,
        )


def load_valid_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of ``image_features`` with a valid grade and a complete, finite feature vector."""
    has_valid_features = (F.array_size("features") == N_FEATURES) & all_finite(
        "features"
    )
    return read_table(spark, data_dir, "image_features").where(
        labels.is_valid_grade(F.col("grade")) & has_valid_features
    )


def _load_binary_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    train_val = load_valid_examples(spark, data_dir).where(
        F.col("split").isin("train", "val")
    )
    return checkpoint(
        train_val.select(
            "split", "features", labels.binarize_label(F.col("grade")).alias("label")
        )
    )


def _fit_grade_classifier(
    train: DataFrame,
    grades: list[int],
    output_dir: str,
    l2_lambda: float,
    **estimator_params,
) -> LogisticRegressionModel:
    """Fit a multinomial classifier over ``grades``, save it, and return the reloaded model."""
    indexed = linear.with_feature_vectors(train).withColumn(
        "label", F.array_position(F.lit(grades), F.col("grade")) - 1
    )
    estimator = linear.build_l2_classifier(l2_lambda, "multinomial", **estimator_params)
    linear.fit_to_optimum(estimator, indexed).save(f"{output_dir}/model")
    write_json(train.sparkSession, f"{output_dir}/grades.json", grades)
    return LogisticRegressionModel.load(f"{output_dir}/model")


def _predict_grades(
    model: LogisticRegressionModel, grades: list[int], examples: DataFrame
) -> DataFrame:
    model_probs = F.col("probabilities")
    grade_probs = [
        model_probs[grades.index(grade)] if grade in grades else F.lit(0.0)
        for grade in range(labels.N_GRADES)
    ]
    return (
        linear.with_probabilities(model, linear.with_feature_vectors(examples))
        .withColumn("probabilities", F.array(*grade_probs))
        .withColumn("prediction", labels.argmax_label("probabilities"))
    )
