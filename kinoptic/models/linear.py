"""Linear heads on feature vectors, fitted with MLlib or jointly over stored blocks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoptic.models import lbfgs
from kinoptic.models.blocks import Blocks, Layers, loss_and_gradient, standardizing
from kinoptic.session import run_concurrently

MAX_ITERATIONS = 2000


def with_feature_vectors(examples: DataFrame) -> DataFrame:
    """Convert the ``features`` array column to an MLlib vector."""
    return examples.withColumn(
        "features", array_to_vector(F.col("features").cast("array<double>"))
    )


def build_l2_classifier(
    l2_lambda: float, family: str, **settings
) -> LogisticRegression:
    """Return an estimator that minimises mean cross-entropy plus ``l2_lambda`` times the sum of squared weights.

    The penalty applies to the weights of the unstandardised features, and not to the biases.
    """
    return LogisticRegression(
        family=family,
        regParam=_to_reg_param(l2_lambda),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        **settings,
    )


def fit_to_optimum(
    estimator: LogisticRegression, train: DataFrame
) -> LogisticRegressionModel:
    """Fit the estimator, raising ``RuntimeError`` if the solver reaches its iteration limit."""
    model = estimator.fit(train)
    if model.summary.totalIterations >= estimator.getMaxIter():
        raise RuntimeError(
            f"the fit has not converged in {estimator.getMaxIter()} iterations"
        )
    return model


def build_huber_regressor() -> LinearRegression:
    """Return a regressor with Huber loss, which behaves like absolute error for all but small residuals."""
    return LinearRegression(
        loss="huber", epsilon=1.1, tol=1e-5, predictionCol="estimate"
    )


def fit_l2_grid(
    train: DataFrame, l2_lambdas: Sequence[float]
) -> list[LogisticRegressionModel]:
    """Fit one binary classifier per L2 penalty. The fits are distributed and run concurrently."""
    estimators = [
        build_l2_classifier(l2_lambda, "binomial", tol=1e-9) for l2_lambda in l2_lambdas
    ]
    fit_fns = [partial(fit_to_optimum, estimator, train) for estimator in estimators]
    return run_concurrently(train.sparkSession, *fit_fns)


def fit_estimators_jointly(
    train: Blocks, estimators: Sequence[LogisticRegression]
) -> Iterator[tuple[int, Layers]]:
    """Fit all estimators with shared passes over ``train``, yielding ``(index, model)`` in completion order.

    Each model matches what its estimator would fit. Only ``regParam``, ``maxIter`` and ``standardization``
    may differ from the defaults.
    """
    n_classes = max(train.n_classes, 2)
    width = train.width
    sums = train.total(
        lambda inputs, labels: np.append(
            inputs.sum(axis=0), np.bincount(labels, minlength=n_classes)
        )
    )
    means = sums[:width] / train.n_rows
    counts = sums[width:]
    sum_squares = train.total(lambda inputs, _: ((inputs - means) ** 2).sum(axis=0))
    stddevs = np.sqrt(sum_squares / max(train.n_rows - 1, 1))
    # Zero the standard deviation of constant features, where it is only rounding error from the mean.
    scaler = standardizing(means, stddevs * (stddevs > 1e-10 * np.abs(means)))
    # In the binary case, only the positive class has weights.
    is_binary = n_classes == 2 and counts.all()
    biases = (
        np.diff(np.log(counts))
        if is_binary
        else np.log1p(counts) - np.log1p(counts).mean()
    )
    initial_params = np.append(np.zeros(width * len(biases)), biases)

    def to_layers(params: np.ndarray) -> Layers:
        return [
            np.pad(
                scaler @ params.reshape(width + 1, -1),
                [(0, 0), (n_classes - len(biases), 0)],
            )
        ]

    def compute_l2_penalties(estimator: LogisticRegression) -> np.ndarray:
        feature_scales = (
            np.ones(width)
            if estimator.getStandardization()
            else scaler.diagonal()[:-1] ** 2
        )
        return estimator.getRegParam() * np.append(feature_scales, 0).repeat(
            len(biases)
        )

    def evaluate(candidates: dict[int, np.ndarray]) -> list[lbfgs.Objective]:
        models = list(map(to_layers, candidates.values()))
        objectives = []
        sums = train.total(
            lambda *block: np.concatenate(
                [loss_and_gradient(layers, *block) for layers in models]
            )
        )
        for (index, params), loss_and_grad in zip(
            candidates.items(), np.split(sums / train.n_rows, len(candidates))
        ):
            gradient = (scaler.T @ loss_and_grad[1:].reshape(width + 1, -1))[
                :, -len(biases) :
            ].ravel()
            l2_gradient = compute_l2_penalties(estimators[index]) * params
            objectives.append(
                (loss_and_grad[0] + l2_gradient @ params / 2, gradient + l2_gradient)
            )
        return objectives

    optimizers = [
        lbfgs.search(initial_params, estimator.getMaxIter()) for estimator in estimators
    ]
    return (
        (index, to_layers(params))
        for index, params in lbfgs.run_together(optimizers, evaluate)
    )


def with_probabilities(
    model: LogisticRegressionModel, df: DataFrame, output_col: str = "probabilities"
) -> DataFrame:
    """Replace ``features`` with an array of the model's class probabilities."""
    passthrough_cols = [name for name in df.columns if name != "features"]
    return model.transform(df).select(
        *passthrough_cols, vector_to_array("probability").alias(output_col)
    )


def evaluate_binary_models(
    examples: DataFrame, models: Sequence[LogisticRegressionModel], *keys: str
) -> DataFrame:
    """Return ``n``, mean ``loss`` and ``accuracy`` in percent, grouped by ``model`` (its index) and ``keys``.

    All models are evaluated in a single pass over ``examples``, whose ``features`` must be an array column.
    """

    def build_margin_sql(model: LogisticRegressionModel) -> str:
        weights = model.coefficients.toArray().tolist()
        terms = [
            f"features[{index}] * {weight!r}D" for index, weight in enumerate(weights)
        ]
        return " + ".join([*terms, f"{model.intercept!r}D"])

    margins = F.array(*[F.expr(build_margin_sql(model)) for model in models])
    margin, label = F.col("margin"), F.col("label")
    return (
        examples.select(*keys, label, F.posexplode(margins).alias("model", "margin"))
        .groupBy("model", *keys)
        .agg(
            F.count("*").alias("n"),
            F.avg(logistic_loss(margin, label)).alias("loss"),
            (100 * F.count_if((margin > 0) == (label == 1)) / F.count("*")).alias(
                "accuracy"
            ),
        )
    )


def logistic_loss(margin: Column, label: Column) -> Column:
    """Compute numerically stable binary cross-entropy from the logit of class 1."""
    return (
        F.greatest(margin, F.lit(0.0)) - margin * label + F.log1p(F.exp(-F.abs(margin)))
    )


def _to_reg_param(l2_lambda: float) -> float:
    """Convert ``l2_lambda`` to MLlib's ``regParam``, which multiplies half the sum of squared weights."""
    return 2 * l2_lambda
