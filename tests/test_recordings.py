"""Example-based tests for sensor alignment, labelling, standardization and windowing."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from kinoptic.operators.alignment import align_sensors
from kinoptic.operators.intervals import annotate_samples, label_runs, label_samples
from kinoptic.operators.windows import flatten_windows, require_shape, sliding_windows
from kinoptic.plans.activity.dataset import WindowSpec
from tests.support import NAN, assert_same_rows

INTERVAL_SCHEMA = "rec int, seg_ord bigint, label int, start_pos bigint, end_pos bigint"


@pytest.fixture
def samples(spark):
    return spark.range(10).selectExpr("1 as rec", "id as pos")


@pytest.fixture
def intervals(spark):
    return spark.createDataFrame([(1, 0, 4, 1, 4), (1, 1, 6, 6, 9)], INTERVAL_SCHEMA)


def column(df, name, order_by):
    return [row[name] for row in df.orderBy(order_by).collect()]


def test_align_sensors_pads_shorter_signal_with_nulls(spark):
    rows = [(1, "acc", pos, 1.0, 2.0, NAN) for pos in (0, 1, 1)] + [
        (1, "gyro", 0, 4.0, 5.0, 6.0)
    ]
    readings_df = spark.createDataFrame(
        rows, "rec int, sensor string, pos bigint, x double, y double, z double"
    )
    expected = [
        (1, 0, 1.0, 2.0, None, 4.0, 5.0, 6.0),
        (1, 1, 1.0, 2.0, None, None, None, None),
    ]
    assert_same_rows(align_sensors(readings_df, ["rec"]).collect(), expected)


def test_label_samples_is_end_exclusive_and_renumbers_without_gaps(samples, intervals):
    labelled_df = label_samples(samples, intervals, ["rec"]).select(
        "seq", "pos", "label"
    )
    assert_same_rows(
        labelled_df.collect(), zip(range(6), [1, 2, 3, 6, 7, 8], [4, 4, 4, 6, 6, 6])
    )


def test_annotate_samples_is_end_inclusive_and_keeps_all_samples(samples, intervals):
    assert column(annotate_samples(samples, intervals, ["rec"]), "label", "pos") == [
        -1,
        4,
        4,
        4,
        4,
        -1,
        6,
        6,
        6,
        6,
    ]
    assert_same_rows(
        label_runs(samples, intervals, ["rec"]).collect(),
        [(1, 4, 1, 4, 4), (1, 6, 6, 9, 4)],
    )


def test_zscore_is_null_for_constant_channel(spark):
    signals = {1: [1.0, 2.0, 3.0, 99.0], 2: [0.1, 0.1, 0.1], 3: [7.0]}
    rows = [
        (rec, pos, value)
        for rec, values in signals.items()
        for pos, value in enumerate(values)
    ]
    samples_df = spark.createDataFrame(rows, "rec int, pos bigint, value double")
    intervals_df = spark.createDataFrame(
        [(rec, rec, 0, 0, 3) for rec in signals], INTERVAL_SCHEMA
    )
    scaled_df = label_samples(samples_df, intervals_df, ["rec"], standardize=["value"])
    assert column(scaled_df, "value", ["rec", "seq"]) == [
        -1,
        0,
        1,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("length", "shift"),
    [(4, 2), (2, 3), (1, 1), (7, 5), (250, 125), (3000, 700), (5, 2500), (9999, 1)],
)
def test_sliding_windows_match_recording_slices(spark, length, shift):
    sizes = {1: 4700, 2: 6}
    samples_df = spark.createDataFrame(
        [(rec, seq) for rec, n in sizes.items() for seq in range(n)],
        "rec int, seq bigint",
    )
    windows_df = sliding_windows(
        samples_df, ["rec"], {"held": F.col("seq")}, length, shift
    )
    expected = [
        (rec, win_id, list(range(start, start + length)))
        for rec, n in sizes.items()
        for win_id, start in enumerate(range(0, n - length + 1, shift))
    ]
    assert_same_rows(windows_df.collect(), expected)
    assert (
        flatten_windows(windows_df, {"held": "original"}, shift)
        .where("seq != original")
        .isEmpty()
    )


def test_window_sizes_must_be_positive(samples):
    with pytest.raises(ValueError, match="positive"):
        sliding_windows(samples, ["rec"], {}, 4, 0)


def test_shape_validation_runs_on_count(spark):
    windows_df = spark.createDataFrame(
        [([[1.0], [2.0, 3.0]], [0, 0])],
        "features array<array<double>>, labels array<int>",
    )
    with pytest.raises(SparkRuntimeException, match="channel_count"):
        require_shape(windows_df, 2, 1).count()


@pytest.mark.parametrize(("cycle", "last"), [(61, "train"), (None, "val")])
def test_splits_are_assigned_by_experiment_id(spark, cycle, last):
    experiments_df = spark.createDataFrame(
        [(exp_id,) for exp_id in (0, 1, 43, 44, 55, 56, 62)], "exp_id bigint"
    )
    splits = column(
        experiments_df.withColumn("split", WindowSpec(cycle=cycle).split()),
        "split",
        "exp_id",
    )
    assert splits == ["val", "train", "train", "test", "test", "val", last]
