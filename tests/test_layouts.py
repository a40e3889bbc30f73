"""Tests for storage layouts that reduce shuffles and scans: bucketed photos, range-partitioned windows and feeds."""

import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from kinoptic.operators import images
from kinoptic.plans import activity, fundus
from kinoptic.plans.activity import sql as activity_sql
from kinoptic.plans.activity.dataset import Recordings
from kinoptic.plans.fundus import dataset
from kinoptic.plans.fundus import sql as fundus_sql
from kinoptic.plans.outputs import get_latest_output_path
from tests.support import BASE_TIMESTAMP, assert_matches_sql, write_tables


def collect_plan_nodes(df):
    """Execute ``df`` and return the nodes of its final physical plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += map(node.children().apply, range(node.children().size()))
    return nodes


def get_shuffled_columns(df):
    return " ".join(
        node.output().toString()
        for node in collect_plan_nodes(df)
        if node.nodeName().endswith("Exchange")
    )


def count_scanned_rows(df):
    scans = [
        node
        for node in collect_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def read_row_group_ranges(table_dir, column_name):
    for path in sorted(Path(table_dir).rglob("*.parquet")):
        metadata = pq.read_metadata(path)
        for row_group in map(metadata.row_group, range(metadata.num_row_groups)):
            statistics = row_group.column(
                metadata.schema.names.index(column_name)
            ).statistics
            yield statistics.min, statistics.max


def test_large_join_does_not_shuffle_bucketed_photos(
    spark, tiny_dir, as_if_large, tmp_path
):
    fundus.fundus_store_photos(spark, tiny_dir, output_dir=f"{tmp_path}/photo store")
    store_dir = get_latest_output_path(spark, f"{tmp_path}/photo store")
    grades_df = dataset.load_central_list(spark, tiny_dir)
    assert "content" in get_shuffled_columns(
        dataset.join_photos(grades_df, dataset.load_central_files(spark, tiny_dir))
    )
    shuffled_columns = get_shuffled_columns(
        dataset.join_photos(grades_df, dataset.load_central_files(spark, store_dir))
    )
    assert "row_ord" in shuffled_columns and "content" not in shuffled_columns
    resized_df = dataset.join_photos(
        *dataset.load_or_encode_examples(
            spark, store_dir, f"{tmp_path}/run", images.resize_images
        )
    )
    assert "pixels" not in get_shuffled_columns(resized_df) and not resized_df.isEmpty()
    assert_matches_sql(
        fundus.fundus_prepare_examples(spark, store_dir),
        fundus_sql.CENTRAL_EXAMPLES,
        tiny_dir,
    )
    assert spark.catalog.listTables() == []


def test_large_interval_join_shuffles_sensor_values_once(spark, as_if_large, tmp_path):
    readings = [
        (1, 1, sensor, pos, pos / 7, 2.0, -pos, BASE_TIMESTAMP)
        for sensor in ("acc", "gyro")
        for pos in range(300)
    ]
    intervals = [(0, 1, 1, 2, 10, 150), (1, 1, 1, 3, 140, 290)]
    data_dir = write_tables(
        tmp_path, sensor_samples=readings + readings[::9], activity_intervals=intervals
    )
    shuffled_columns = get_shuffled_columns(
        Recordings.from_tables(spark, data_dir).labelled()
    )
    assert " x#" in shuffled_columns and "acc_x" not in shuffled_columns
    assert (
        assert_matches_sql(
            activity.zscore(spark, data_dir), activity_sql.NORMALISED_SAMPLES, data_dir
        )
        == 290
    )
