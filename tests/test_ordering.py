"""Tests for running totals, ranking and skew-resistant joins."""

import itertools
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinoptic.operators.joins import lookup_join, range_join, salted_join
from kinoptic.operators.ordering import with_running_total, with_position
from tests.support import assert_same_rows

fast_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so that tests can measure partition skew."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def max_partition_size(df):
    return max(len(rows) for rows in df.rdd.glom().collect())


@fast_settings
@given(
    st.dictionaries(
        st.tuples(
            st.sampled_from(["hot", "hot", "cold", None]),
            st.integers(-(2**63), 2**63 - 1),
        ),
        st.integers(-5, 5),
        min_size=80,
    )
)
def test_running_total_matches_brute_force(spark, as_if_large, values):
    rows = [(*key, value) for key, value in values.items()]
    df = spark.createDataFrame(rows, "team string, place bigint, value int")
    result_df = with_running_total(
        df,
        F.col("value"),
        "before",
        order_by=["place"],
        partition_by=["team"],
        total="total",
    )
    expected = [
        (
            *row,
            sum(v for t, p, v in rows if t == row[0] and p < row[1]),
            sum(v for t, _, v in rows if t == row[0]),
        )
        for row in rows
    ]
    assert_same_rows(result_df.collect(), expected)


def test_ranking_spreads_single_large_group_across_partitions(spark, fixed_partitions):
    ranked_df = with_position(
        spark.range(100_000).withColumn("team", F.lit(1)),
        order_by=["id"],
        partition_by=["team"],
    )
    assert ranked_df.where("position != id").isEmpty()
    assert max_partition_size(ranked_df) < 35_000


def test_ranking_balances_partitions_with_hot_key(spark, fixed_partitions):
    skewed_df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 2000) as team"
    )
    ranked_df = with_position(skewed_df, order_by=["id"], partition_by=["team"])
    assert ranked_df.where("team = -1 and position != id div 3").isEmpty()
    assert (
        max_partition_size(ranked_df)
        < 1.4 * 90_000 / spark.sparkContext.defaultParallelism
    )


def test_ranking_is_correct_with_large_cluster_range_count(spark, monkeypatch):
    monkeypatch.setattr("kinoptic.operators.ordering._RANGES_PER_TASK", 1000)
    ranked_df = with_position(spark.range(40_000), order_by=["id"])
    assert ranked_df.selectExpr("count_if(position = id)").first()[0] == 40_000


def test_ranking_handles_empty_input(spark, as_if_large):
    assert with_position(spark.range(0), order_by=["id"], size="size").isEmpty()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_and_matches_plain_join(
    spark, as_if_large, fixed_partitions, how
):
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 500)
    )
    lookup_df = spark.range(400).selectExpr("id as key", "id * 2 as value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], spread_by=["id"], how=how)
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
    )
    assert max_partition_size(joined_df) < 10_000


def test_lookup_join_broadcasts_only_small_tables(spark):
    df = spark.range(10)
    for lookup_size, expect_broadcast in ((10, True), (600_000, False)):
        joined_df = lookup_join(df, spark.range(lookup_size), ["id"], spread_by=["id"])
        assert (
            "broadcast" in joined_df._jdf.queryExecution().analyzed().toString()
        ) == expect_broadcast


def test_range_join_spreads_skewed_ranges_across_partitions(
    spark, as_if_large, fixed_partitions
):
    points_df = spark.range(100).selectExpr("id as key", "5 + id % 2 as point")
    keys_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id % 100) as key")
    ranges_df = keys_df.selectExpr("*", "5 + key % 2 as low", "5 + key % 2 as high")
    joined_df = range_join(
        points_df, ranges_df, ["key"], point="point", first="low", last="high"
    )
    assert joined_df.count() == 30_000 and max_partition_size(joined_df) < 6_000


def test_range_join_handles_ranges_of_any_length(spark):
    rng = random.Random(1)
    points = [
        (rng.randrange(2), rng.randint(-(10**scale), 10**scale))
        for scale in range(17)
        for _ in range(12)
    ]
    ranges = [
        (key, start, start + length)
        for key, start in points[::7]
        for length in (-1, 0, 63, 64, 4096, 10**17)
    ]
    joined_df = range_join(
        spark.createDataFrame(points, "key int, point bigint"),
        spark.createDataFrame(ranges, "key int, low bigint, high bigint"),
        ["key"],
        point="point",
        first="low",
        last="high",
    )
    expected = [
        (key, p, low, high)
        for key, p in points
        for k, low, high in ranges
        if k == key and low <= p <= high
    ]
    assert_same_rows(joined_df.collect(), expected)
