import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinoptic.llm import queries
from kinoptic.llm.quality import (
    FourierFeatures,
    KernelConfig,
    fit_and_filter_by_quality,
    fit_quality,
    isotonic_regression,
    filter_by_quality,
    score_quality,
)
from kinoptic.llm.text_statistics import STATISTIC_NAMES, describe
from tests.llm.corpus import make_edge_case_rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_known_values_regardless_of_adjacent_rows():
    text = "Buy NOW!!\nBuy NOW!!\n\ngo go go go | 42."
    empty_stats, text_stats, _ = describe(pa.array(["", text, "42. go"]))
    expected = {
        "plain": 0.6,
        "shouted": 0.2,
        "letterless": 0.2,
        "with_symbols": 0.3,
        "distinct_words": 0.5,
    }
    expected |= {
        "commonest_word": 0.4,
        "stutter": 0.3,
        "distinct_triples": 0.9,
        "distinct_lines": 2 / 3,
    }
    assert {
        name: text_stats[STATISTIC_NAMES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert (
        not empty_stats.any()
        and text_stats.tolist() == describe(pa.array([text]))[0].tolist()
    )


def test_random_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 4))
    features = FourierFeatures.draw(
        np.zeros(4), np.ones(4), KernelConfig(n_features=20_000)
    )(points)[:, :-1]
    exact_kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    np.testing.assert_allclose(features @ features.T, exact_kernel, atol=0.03)


@settings(deadline=None)
@given(st.lists(st.tuples(st.floats(0, 1), st.integers(1, 5)), min_size=1, max_size=8))
def test_isotonic_regression_matches_max_min_formula(points):
    values, weights = np.array(points).T
    n = len(values)
    means = {
        (a, b): np.average(values[a:b], weights=weights[a:b])
        for a in range(n)
        for b in range(a + 1, n + 1)
    }
    expected = [
        max(min(means[a, b] for b in range(i + 1, n + 1)) for a in range(i + 1))
        for i in range(n)
    ]
    np.testing.assert_allclose(
        isotonic_regression(values, weights), expected, atol=1e-12
    )


def test_aggregated_normal_equations_match_ridge_solution(spark, tiny_dir):
    docs, labels = (
        queries.read_table(spark, tiny_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality(docs.repartition(3), labels)
    texts, targets = (
        docs.join(labels, "doc_id").select("text", "quality").toArrow().columns
    )
    features = model.features(describe(texts.combine_chunks()))
    expected = np.linalg.solve(
        features.T @ features + KernelConfig().penalty * np.eye(features.shape[1]),
        features.T @ targets.to_numpy(),
    )
    np.testing.assert_allclose(model.weights, expected, atol=1e-8)
    assert (np.diff(model.probabilities) >= 0).all()


def test_scores_use_isotonic_calibration_on_out_of_fold_predictions(spark, tiny_dir):
    docs = queries.read_table(spark, tiny_dir, "documents")
    labels = docs.selectExpr(
        "doc_id", "int((n_chars > 1000) != (doc_id % 4 = 0)) as quality"
    )
    ids, texts, targets = (
        docs.join(labels, "doc_id")
        .select("doc_id", "text", "quality")
        .toArrow()
        .columns
    )
    statistics, targets = describe(texts.combine_chunks()), targets.to_numpy()
    folds_df = spark.createDataFrame(pa.table({"values": list(statistics)})).selectExpr(
        "pmod(xxhash64(values), 5)"
    )
    folds = folds_df.toArrow()[0].to_numpy()
    features = FourierFeatures.draw(
        statistics.mean(axis=0), statistics.std(axis=0).clip(0.05), KernelConfig()
    )(statistics)

    def fit_predict_ridge(train_mask):
        gram = features[train_mask].T @ features[
            train_mask
        ] + KernelConfig().penalty * np.eye(features.shape[1])
        return features @ np.linalg.solve(
            gram, features[train_mask].T @ targets[train_mask]
        )

    oof_predictions = np.choose(
        folds, [fit_predict_ridge(folds != fold) for fold in range(5)]
    )
    _, bins, bin_sizes = np.unique(
        np.ceil(512 * oof_predictions).clip(-256, 769),
        return_inverse=True,
        return_counts=True,
    )
    mean_predictions, positive_rates = (
        np.bincount(bins, values) / bin_sizes for values in (oof_predictions, targets)
    )
    expected = np.interp(
        fit_predict_ridge(folds >= 0),
        mean_predictions,
        isotonic_regression(positive_rates, bin_sizes),
    )
    scores = dict(score_quality(docs, labels).collect())
    assert [scores[doc_id] for doc_id in ids.to_pylist()] == pytest.approx(
        expected, abs=1e-6
    ) and expected.std() > 0.1


def test_query_is_accurate_on_held_out_labels_without_leakage(
    spark, data_dir, tmp_path
):
    scored_df = queries.classify_quality(spark, data_dir)
    labels = queries.read_table(spark, data_dir, "labels")
    labelled_df = scored_df.join(labels, "doc_id")
    recalls = (
        labelled_df.where("held_out")
        .groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
    )
    assert [recall >= 0.9 for _, recall in recalls.collect()] == [True, True]

    flipped_labels = labelled_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) as quality"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    rerun_scores = dict(
        queries.classify_quality(spark, str(tmp_path))
        .select("doc_id", "score")
        .collect()
    )
    assert rerun_scores == pytest.approx(
        dict(scored_df.select("doc_id", "score").collect())
    )


def test_scores_and_filters_edge_case_rows_preserving_columns(spark, odd_docs):
    labels = [
        *((doc_id, 1) for doc_id in range(12)),
        (20, 0),
        (21, 0),
        (24, 0),
        (25, 0),
        (1, 1),
        (None, 0),
        (2, None),
    ]
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    rows = score_quality(odd_docs, labels).collect()
    scores = dict(rows)
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert scores[20] == scores[21] == scores[22] < 0.5 < scores[9]
    filtered_df = filter_by_quality(odd_docs, fit_quality(odd_docs, labels))
    assert filtered_df.dtypes == odd_docs.dtypes
    assert filtered_df.where("score = 'mine'").count() == sum(
        row.score >= 0.5 for row in rows
    )
    single_step_df = fit_and_filter_by_quality(odd_docs, labels)
    assert single_step_df.dtypes == odd_docs.dtypes
    assert sorted(map(repr, single_step_df.collect())) == sorted(
        map(repr, filtered_df.collect())
    )


def test_rejects_no_rows_without_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], LABEL_SCHEMA)
    assert {row.score for row in score_quality(odd_docs, labels).collect()} == {0.5}
    assert (
        score_quality(no_docs, labels).collect()
        == fit_and_filter_by_quality(no_docs, labels).collect()
        == []
    )
