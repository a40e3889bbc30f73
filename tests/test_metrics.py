"""Tests for labels and metrics, using hand-computed examples and brute-force checks."""

import math
import random

import pytest
from pyspark.sql import functions as F

from kinoptic.functions import labels
from kinoptic.functions.values import all_finite
from kinoptic.operators import metrics
from kinoptic.operators.curves import explode_run_parameters
from kinoptic.plans import evaluation
from kinoptic.plans.evaluation.sql import ROC_AREAS
from tests.support import INF, NAN, assert_same_rows, run_sql


def evaluate_expression(spark, expression, values, data_type):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        row[0]
        for row in df.orderBy("place").select(expression(F.col("value"))).collect()
    ]


def pairwise_auc(rows):
    positives, negatives = (
        [score for label, score in rows if label == target_label]
        for target_label in (1, 0)
    )
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return (
        concordant_pairs / (len(positives) * len(negatives))
        if positives and negatives
        else 0
    )


def test_grades_above_one_are_referable(spark):
    assert evaluate_expression(
        spark, labels.binarize_label, [0, 1, 2, 3, 4, None], "int"
    ) == [0, 0, 1, 1, 1, None]


def test_argmax_label_returns_first_index_on_ties(spark):
    assert evaluate_expression(
        spark, labels.argmax_label, [[1.0, 3.0, 3.0], [-0.0, 0.0]], "array<double>"
    ) == [1, 0]


def test_ordinal_label_rounds_to_nearest_grade(spark):
    estimates = [-0.7, 0.5, 1.5, 2.5, 4.6, 1e300, None]
    assert evaluate_expression(spark, labels.ordinal_label, estimates, "double") == [
        0,
        0,
        2,
        2,
        4,
        4,
        None,
    ]
    half_up = evaluate_expression(
        spark,
        lambda value: labels.ordinal_label(value, half_up=True),
        estimates,
        "double",
    )
    assert half_up == [0, 1, 2, 3, 4, 4, None]


def test_all_finite_rejects_nulls_nans_infinities_and_empty_arrays(spark):
    arrays = [[1.0, -2.0], [1.0, None], [NAN], [INF], [1.0, -INF], [], None]
    assert (
        evaluate_expression(spark, all_finite, arrays, "array<double>")
        == [True] + [False] * 6
    )


def test_cross_entropy_is_numerically_stable_for_large_logits(spark):
    logits = [[0.0, 0.0], [5000.0, -5000.0], [-5000.0, 5000.0]]
    losses = evaluate_expression(
        spark,
        lambda value: labels.cross_entropy_from_logits(value, F.lit(0)),
        logits,
        "array<double>",
    )
    assert losses == pytest.approx([math.log(2), 0, 10000])


def test_binary_metrics_match_hand_computed_values(spark):
    rows = zip([1, 1, 1, 0, 0, 0, 0], [0.9, 0.6, 0.4, 0.7, 0.6, 0.2, 0.1])
    predictions_df = spark.createDataFrame(rows, "label int, score double").selectExpr(
        "*", "'binary' as task", "int(score > 0.5) as prediction"
    )
    counts_df = metrics.compute_confusion_counts(predictions_df)
    assert_same_rows(
        metrics.confusion_matrix(counts_df).collect(),
        [(0, 0, 2), (0, 1, 2), (1, 0, 1), (1, 1, 2)],
    )
    assert_same_rows(
        metrics.build_accuracy_report(counts_df).collect(), [(7, 4 / 7, 7 / 12)]
    )
    expected = ("binary", 7, 4 / 7, 2 / 3, 1 / 2, 17 / 24, 4 / 7, None)
    assert_same_rows(metrics.evaluation_report(predictions_df).collect(), [expected])


def test_exact_and_approx_auc_match_pairwise_auc(spark, as_if_large):
    rng = random.Random(3)
    scorers = {
        "smooth": lambda label: rng.gauss(label, 1),
        "tied": lambda label: float(round(rng.gauss(label, 1))),
        "narrow": lambda label: 1000 + 1e-9 * rng.gauss(label, 1),
        "wide": lambda label: math.exp(100 * rng.gauss(label, 1)),
        "constant": lambda label: 1.0,
    }
    groups = {
        name: [(label, scorer(label)) for label in rng.choices([0, 0, 1], k=1500)]
        for name, scorer in scorers.items()
    }
    groups |= {
        "one class": [(1, 0.3), (1, 0.4)],
        "tiny": [(1, 0.3), (0, 0.4), (0, 0.1), (0, 0.3)],
    }
    rows = [(name, *row) for name, group in groups.items() for row in group]
    predictions_df = spark.createDataFrame(rows, "name string, label int, score double")
    expected = {name: pairwise_auc(group) for name, group in groups.items()}
    for auc_fn, tolerance in (
        (metrics.roc_auc, 1e-12),
        (metrics.approx_roc_auc, 0.005),
    ):
        auc_by_group = {
            row.name: row.auc for row in auc_fn(predictions_df, ["name"]).collect()
        }
        assert auc_by_group == pytest.approx(expected, abs=tolerance)


def test_approx_auc_stays_within_error_bound_when_sketch_compresses(spark):
    predictions_df = spark.range(0, 400_000, 1, 16).selectExpr(
        "int(id % 7 = 0) as label", "randn(1) + (id % 7 = 0)::int as score"
    )
    exact_auc, approx_auc = (
        auc_fn(predictions_df).first().auc
        for auc_fn in (metrics.roc_auc, metrics.approx_roc_auc)
    )
    assert exact_auc == pytest.approx(0.5 * (1 + math.erf(0.5)), abs=0.01)
    assert approx_auc == pytest.approx(exact_auc, abs=0.005)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_approx_roc_auc_is_close_to_exact_auc(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [row.values() for row in run_sql(ROC_AREAS, data_dir).to_pylist()]
    assert_same_rows(
        evaluation.approx_roc_auc(spark, data_dir).collect(), expected, tolerance=0.005
    )


def test_explodes_bindings_into_name_value_rows(spark):
    runs_df = spark.createDataFrame(
        [(1, "a=1,b=x=y,c"), (2, None), (3, "")], "run_id bigint, bindings string"
    )
    assert_same_rows(
        explode_run_parameters(runs_df).collect(),
        [(1, "a", "1"), (1, "b", "x=y"), (1, "c", None)],
    )
