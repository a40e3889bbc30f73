"""A quality classifier: kernel ridge regression on document statistics, with calibrated scores.

Random Fourier features approximate a Gaussian kernel. Each partition sums its normal equations, so
training uses every labelled row and only a fixed-size matrix is collected. The equations are accumulated
per fold, which gives every labelled row an out-of-fold prediction. Isotonic regression on those
predictions calibrates the ridge outputs to probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoptic.llm.frames import column, deduplicate_labels, sum_batches, pack_row
from kinoptic.llm.text import map_texts
from kinoptic.llm.text_statistics import STATISTIC_NAMES, describe
from kinoptic.session import checkpoint, new_scratch_path
from kinoptic.sources.parquet import write_and_read
from kinoptic.tasks import from_ndarray, map_batches, to_ndarray

_STATISTICS_SCHEMA = "statistics array<double>"
_N_FOLDS = 5
_ROWS_PER_TASK = 1 << 14
_MAX_Z_SCORE = 6
_SCORE_BIN_EDGES = np.linspace(-0.5, 1.5, 1025)


@dataclass(frozen=True)
class KernelConfig:
    """The number of random features, the kernel bandwidth per standardised statistic, and the ridge penalty."""

    n_features: int = 256
    bandwidth: float = 1.0
    penalty: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """A random Fourier feature map whose dot products approximate a Gaussian kernel, plus an intercept term."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, stddev: np.ndarray, kernel: KernelConfig
    ) -> FourierFeatures:
        """Sample the frequencies from the kernel's spectral density."""
        scale = 1 / (kernel.bandwidth * np.sqrt(len(mean)))
        frequencies = np.random.default_rng(kernel.seed).normal(
            0, scale, (len(mean), kernel.n_features // 2)
        )
        return cls(mean, stddev, frequencies)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        standardised = ((statistics - self.mean) / self.deviation).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = standardised @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights on Fourier features, and the monotonic calibration curve from ridge output to probability."""

    features: FourierFeatures
    weights: np.ndarray
    outputs: np.ndarray
    probabilities: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights, self.outputs, self.probabilities
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    kernel: KernelConfig = KernelConfig(),
) -> DataFrame:
    """Train on ``labels`` and return each row's id and ``score``, the probability of label 1.

    A score depends only on the full text, so duplicate texts get the same score. Null and empty texts are
    scored as having no words. Labels that are not 0 or 1, have a null id, or conflict with another label for
    the same id are ignored; if none remain, every score is 0.5. Other columns are ignored, and empty input
    gives empty output. The texts are read once and never shuffled.
    """
    stats_df = checkpoint(_extract_statistics(docs, id_col, text_col))
    model = _fit_model(stats_df, deduplicate_labels(labels, id_col, label_col), kernel)
    return _score_statistics(stats_df, model).toDF(id_col, "score")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    kernel: KernelConfig = KernelConfig(),
) -> QualityModel:
    """Fit the model used by :func:`score_quality`, to apply to any corpus with :func:`filter_by_quality`."""
    return _fit_model(
        _extract_statistics(docs, id_col, text_col),
        deduplicate_labels(labels, id_col, label_col),
        kernel,
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns regardless of their names.

    Null and empty texts are scored as having no words, and long texts are not truncated. Duplicates score the same.
    """
    packed_df = docs.select(pack_row(docs), column(text_col).alias("text"))
    scored_df = map_texts(
        packed_df,
        lambda texts: [model(describe(texts))],
        "score double",
        text_col="text",
    )
    return scored_df.where(F.col("score") >= threshold).select("row.*")


def fit_and_filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    kernel: KernelConfig = KernelConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the result of :func:`fit_quality` followed by :func:`filter_by_quality` on the same ``docs``.

    Statistics are computed once per text and written with the rows to shared scratch storage, where training reads
    only the narrow columns. Edge cases are handled as in :func:`score_quality` and :func:`filter_by_quality`.
    """
    packed_df = docs.select(
        pack_row(docs), column(id_col).alias("id"), column(text_col).alias("text")
    )
    stats_df = write_and_read(
        _with_statistics(packed_df),
        new_scratch_path(docs.sparkSession, "described-texts"),
    )
    model = _fit_model(
        stats_df.drop("row"), deduplicate_labels(labels, id_col, label_col), kernel
    )
    return (
        _score_statistics(stats_df.drop("id"), model)
        .where(F.col("score") >= threshold)
        .select("row.*")
    )


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing sequence closest to ``values``, using the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []
    for value, weight in zip(values, weights):
        pool = np.array([value * weight, weight, 1])
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    totals, pool_weights, sizes = np.reshape(pools, (-1, 3)).T
    return np.repeat(totals / pool_weights, sizes.astype(int))


def _extract_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return _with_statistics(
        docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    )


def _with_statistics(df: DataFrame) -> DataFrame:
    return map_texts(
        df,
        lambda texts: [from_ndarray(describe(texts))],
        _STATISTICS_SCHEMA,
        text_col="text",
    )


def _score_statistics(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    return map_batches(
        stats_df,
        lambda batch: [model(_statistics_matrix(batch))],
        consumes=["statistics"],
        produces="score double",
        batch_rows=_ROWS_PER_TASK,
    )


def _statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return to_ndarray(batch["statistics"], np.float64)


def _fit_model(
    stats_df: DataFrame, labels: DataFrame, kernel: KernelConfig
) -> QualityModel:
    # Assign duplicate texts to the same fold to prevent leakage into the out-of-fold predictions.
    fold = F.pmod(F.xxhash64("statistics"), F.lit(_N_FOLDS)).alias("fold")
    train_df = checkpoint(
        stats_df.join(labels, "id").select("statistics", "label", fold)
    )
    stat_cols = [F.col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
    moments = [F.array(*map(agg_func, stat_cols)) for agg_func in (F.avg, F.stddev_pop)]
    n_examples, mean, stddev = train_df.agg(F.count("*"), *moments).first()
    mean, stddev = (np.nan_to_num(np.array(moment, float)) for moment in (mean, stddev))
    # Floor the standard deviation so that standardising a near-constant statistic does not amplify noise.
    features = FourierFeatures.draw(mean, np.maximum(stddev, 0.05), kernel)
    n_weights = 2 * features.frequencies.shape[1] + 1
    if not n_examples:
        return QualityModel(features, np.zeros(n_weights), np.zeros(1), np.full(1, 0.5))
    train_df = train_df.coalesce(n_examples // _ROWS_PER_TASK + 1)

    def build_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        system = np.column_stack(
            [features(_statistics_matrix(batch)), batch["label"].to_numpy()]
        )
        fold_matrices = (
            system[batch["fold"].to_numpy() == fold] for fold in range(_N_FOLDS)
        )
        return np.stack([(matrix.T @ matrix)[:-1] for matrix in fold_matrices])

    def solve_ridge(system: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            system[:, :-1] + kernel.penalty * np.eye(n_weights), system[:, -1]
        )

    fold_systems = sum_batches(
        train_df, build_normal_equations, (_N_FOLDS, n_weights, n_weights + 1)
    )
    out_of_fold_weights = np.stack(
        [solve_ridge(fold_systems.sum(axis=0) - system) for system in fold_systems]
    )

    def bin_outputs(batch: pa.RecordBatch) -> np.ndarray:
        outputs = np.einsum(
            "ij,ij->i",
            features(_statistics_matrix(batch)),
            out_of_fold_weights[batch["fold"].to_numpy()],
        )
        bins = np.searchsorted(_SCORE_BIN_EDGES, outputs)
        bincount_weights = None, outputs, batch["label"].to_numpy()
        return np.stack(
            [
                np.bincount(bins, weights, len(_SCORE_BIN_EDGES) + 1)
                for weights in bincount_weights
            ]
        )

    bin_totals = sum_batches(train_df, bin_outputs, (3, len(_SCORE_BIN_EDGES) + 1))
    counts, output_sums, positives = bin_totals[:, bin_totals[0] > 0]
    return QualityModel(
        features,
        solve_ridge(fold_systems.sum(axis=0)),
        output_sums / counts,
        isotonic_regression(positives / counts, counts),
    )
