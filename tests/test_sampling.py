"""Tests for dataset splits, seeded shuffles, class rebalancing and hyperparameter sampling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinoptic.functions.draws import RandomColumns
from kinoptic.operators import sampling
from kinoptic.operators.datasets import split_by_position
from kinoptic.plans import catalog, evaluation, features
from kinoptic.plans.catalog.datasets import load_splits
from tests.support import assert_same_rows, stored_table, write_tables

RANDOM_JOBS = [
    features.seeded_shuffle,
    features.repeat_epochs,
    features.oversample_classes,
    features.approx_oversample_classes,
]


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_training_grades(data_dir):
    rows = stored_table(data_dir, "image_features").to_pylist()
    return {row["example_id"]: row["grade"] for row in rows if row["split"] == "train"}


@pytest.mark.parametrize(
    ("n_rows", "fraction", "n_val"),
    [(70, 0.142857, 10), (10, 0.25, 2), (10, 0.35, 4), (1, 0.5, 0)],
)
def test_split_sizes_round_half_to_even(spark, n_rows, fraction, n_val):
    for side, expected in (
        ("tail", range(n_rows - n_val, n_rows)),
        ("head", range(n_val)),
    ):
        split_df = split_by_position(
            spark.range(n_rows), fraction, order_by=["id"], side=side
        )
        assert sorted(
            row.id for row in split_df.where("split = 'val'").collect()
        ) == list(expected)


def test_unknown_dataset_raises(spark, data_dir):
    with pytest.raises(ValueError, match="unknown data set"):
        catalog.scan_dataset(spark, data_dir, names=["Glyphs"])


def test_load_splits_returns_image_label_pairs(spark, awkward_dir):
    splits = load_splits(spark, awkward_dir, "glyphs")
    assert {name: split_df.count() for name, split_df in splits.items()} == {
        "train": 22,
        "val": 3,
        "test": 0,
    }
    assert splits["train"].columns == ["image", "label"]


@pytest.mark.parametrize("job", RANDOM_JOBS, ids=lambda job: job.__name__)
def test_sampling_depends_on_seed_but_not_data_layout(
    spark, awkward_dir, tmp_path, request, job
):
    baseline = sorted(job(spark, awkward_dir).collect())
    assert sorted(job(spark, awkward_dir, seed=1).collect()) != baseline
    request.getfixturevalue("as_if_large")
    reordered_dir = write_tables(
        tmp_path,
        image_features=stored_table(awkward_dir, "image_features").sort_by("grade"),
    )
    assert sorted(job(spark, reordered_dir).collect()) == baseline


def test_seeded_shuffle_is_a_global_permutation(spark, folder):
    grades = load_training_grades(folder)
    rows = features.seeded_shuffle(spark, folder).orderBy("example_id").collect()
    positions = [row.position for row in rows]
    assert {row.example_id: row.grade for row in rows} == grades
    assert sorted(positions) == list(range(len(grades)))
    assert abs(np.corrcoef(positions, range(len(rows)))[0, 1]) < 5 / math.sqrt(
        len(rows)
    )


def test_repeat_epochs_reshuffles_each_epoch_and_stops_at_step_limit(spark, folder):
    ids = sorted(load_training_grades(folder))
    n_batches = math.ceil(len(ids) / 32)
    rows = features.repeat_epochs(spark, folder).orderBy("step", "slot").collect()
    full_schedule = [
        (epoch * n_batches + i // 32 + 1, i % 32, epoch + 1)
        for epoch in range(3)
        for i in range(len(ids))
    ]
    assert [row[:3] for row in rows] == [
        entry for entry in full_schedule if entry[0] <= math.ceil(2.5 * n_batches)
    ]
    epoch1_ids, epoch2_ids, epoch3_ids = (
        [row.example_id for row in rows if row.epoch == epoch] for epoch in (1, 2, 3)
    )
    assert sorted(epoch1_ids) == sorted(epoch2_ids) == ids and epoch1_ids != epoch2_ids
    assert len(set(epoch3_ids)) == len(epoch3_ids)
    assert features.repeat_epochs(spark, folder, total_steps=2).count() == 64


def test_oversamples_every_grade_to_majority_class_size(spark, folder):
    grades = load_training_grades(folder)
    class_sizes = Counter(grade for grade in grades.values() if grade in range(5))
    target_size = max(class_sizes.values())
    rows = features.oversample_classes(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (grade, draw) for grade in sorted(class_sizes) for draw in range(target_size)
    ]
    assert all(grades[row.example_id] == row.grade for row in rows)
    for grade, n in class_sizes.items():
        n_distinct = len({row.example_id for row in rows if row.grade == grade})
        assert abs(n_distinct - n * (1 - (1 - 1 / n) ** target_size)) <= 3 * math.sqrt(
            n
        )


def test_oversampling_repeats_single_row_class(spark):
    examples_df = spark.range(5001).selectExpr("id", "int(id = 0) as label")
    sampled_df = sampling.oversample_classes(
        examples_df, "label", 2, "id", seed=1
    ).where("label = 1")
    assert_same_rows(
        sampled_df.select("id", "draw_no").collect(),
        [(0, draw) for draw in range(5000)],
    )


def test_approx_oversampling_balances_grades_in_expectation(spark, folder):
    class_sizes = Counter(
        grade for grade in load_training_grades(folder).values() if grade in range(5)
    )
    target_size = max(class_sizes.values())
    rows = features.approx_oversample_classes(spark, folder).collect()
    assert Counter(row.grade for row in rows) == class_sizes
    assert all(
        row.expected_copies == target_size / class_sizes[row.grade] and row.copies >= 0
        for row in rows
    )
    for grade in class_sizes:
        copies = [row.copies for row in rows if row.grade == grade]
        assert (
            abs(sum(copies) - target_size) <= 5 * math.sqrt(target_size)
            and len(set(copies)) > 1
        )


@pytest.mark.parametrize("mean", [1.0, 7.5, 64.0, 5000.0])
def test_poisson_samples_have_expected_mean_and_variance(spark, mean):
    counts_df = spark.range(20_000).select(
        RandomColumns(1, "id").poisson("copies", F.lit(mean)).alias("n")
    )
    sample_mean, sample_variance = counts_df.agg(F.avg("n"), F.variance("n")).first()
    assert sample_mean == pytest.approx(mean, abs=4 * math.sqrt(mean / 20_000))
    assert sample_variance == pytest.approx(mean, rel=0.06)


@pytest.mark.parametrize("mean", [0.5, 64.0, 65.0, 900.0])
def test_poisson_samples_match_exact_inverse_cdf(spark, mean):
    def probability_below(count):
        return sum(
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(count)
        )

    random_columns = RandomColumns(1, "id")
    for uniform, count in (
        spark.range(300)
        .select(
            random_columns.uniform("copies"),
            random_columns.poisson("copies", F.lit(mean)),
        )
        .collect()
    ):
        assert probability_below(count) <= uniform < probability_below(count + 1)


def test_sampled_trials_follow_search_space_distributions(spark, awkward_dir):
    trials = evaluation.sample_trials(spark, awkward_dir, n_trials=1000).toPandas()
    assert len(trials) == 4000 and trials.l2_lambda.is_unique
    frequencies = {
        name: trials[name].value_counts(normalize=True).to_dict()
        for name in ("batch_size", "num_blocks")
    }
    assert frequencies["batch_size"] == pytest.approx(
        {16: 1 / 3, 32: 1 / 3, 64: 1 / 3}, abs=0.03
    )
    assert frequencies["num_blocks"] == pytest.approx(
        {2: 0.25, 3: 0.5, 4: 0.25}, abs=0.03
    )
    assert trials.filters.between(
        8, 128
    ).all() and trials.filters.median() == pytest.approx(32, abs=2)
    assert (
        trials.dropout_rate.between(0.2, 0.8).all()
        and abs(trials.dropout_rate.corr(trials.l2_lambda)) < 0.06
    )
    first_trial = trials.iloc[0]
    pairs = [pair.split("=") for pair in first_trial.bindings.split(",")]
    assert [(name, float(value)) for name, value in pairs] == list(
        first_trial.iloc[2:9].items()
    )
