"""Tests for physical plan properties and empty input handling."""

import re

import pytest
from kinoptic.operators.joins import fan_out_join, lookup_join
from kinoptic.plans import activity, catalog, evaluation, features, fundus
from kinoptic.tasks import repartition_if_small


def explain_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", explain_plan(df), re.MULTILINE))


def get_read_schemas(df):
    return " ".join(re.findall(r"ReadSchema: (.*)", explain_plan(df)))


def test_align_sensors_shuffles_once_with_column_pruning_and_filter_pushdown(
    spark, tiny_dir
):
    aligned_df = activity.align_sensors(spark, tiny_dir)
    assert count_shuffles(aligned_df) == 1 and "uploaded_at" not in get_read_schemas(
        aligned_df
    )
    assert "PushedFilters: [In(sensor, [acc,gyro])]" in explain_plan(aligned_df)


def test_zscore_reuses_samples_exchange(spark, tiny_dir):
    scaled_df = activity.zscore(spark, tiny_dir)
    scaled_df.collect()
    final_plan = (
        scaled_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan parquet") == 1


def test_fan_out_join_repartitions_only_hot_keys(spark):
    photos_df = spark.range(0, 1000, 1, 4).selectExpr(
        "id as path", "id div 250 as home"
    )
    skewed_df = spark.range(1000).selectExpr(
        "id as row_ord", "if(id < 300, 0, id) as path"
    )
    joined_df = fan_out_join(skewed_df, photos_df, ["path"], spread_by=["row_ord"])
    assignments = joined_df.rdd.mapPartitionsWithIndex(
        lambda partition_id, rows: [(row.path, row.home, partition_id) for row in rows]
    ).collect()
    assert len(assignments) == 1000 and all(
        source_partition_id == partition_id
        for path, source_partition_id, partition_id in assignments
        if path
    )
    assert len({partition_id for path, _, partition_id in assignments if not path}) == 2


def test_lookup_join_does_not_broadcast_few_rows_with_large_strings(spark):
    def get_analyzed_plan(string_length):
        lookup_df = spark.range(100).selectExpr(
            "id", f"repeat(string(id % 10), {string_length}) as name"
        )
        joined_df = lookup_join(spark.range(10), lookup_df, ["id"], spread_by=["id"])
        return joined_df._jdf.queryExecution().analyzed().toString()

    assert "broadcast" in get_analyzed_plan(
        10
    ) and "broadcast" not in get_analyzed_plan(1_000_000)


def test_repartitions_only_sources_too_small_to_use_all_cores(
    spark, tiny_dir, monkeypatch
):
    single_file_df = spark.read.parquet(f"{tiny_dir}/sensor_samples.parquet")
    assert count_shuffles(repartition_if_small(single_file_df)) == 1
    monkeypatch.setattr("kinoptic.tasks.BYTES_PER_TASK", 10)
    assert count_shuffles(repartition_if_small(single_file_df)) == 0


def test_repeat_epochs_does_not_sort_or_shuffle_after_explode(
    spark, tiny_dir, as_if_large
):
    plan = (
        features.repeat_epochs(spark, tiny_dir, epochs=50)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    post_explode_plan = plan[: re.search(r"Generate explode.*\[epoch#", plan).start()]
    assert "Exchange" in plan and not re.search(
        "Exchange|Sort|Window", post_explode_plan
    )


def test_approx_oversampling_does_not_shuffle(spark, tiny_dir):
    assert count_shuffles(features.approx_oversample_classes(spark, tiny_dir)) == 0


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (activity.activity_dataset_profile, "x:double"),
        (activity.annotate_intervals, "x:double"),
        (fundus.dataset_profile, "content"),
        (fundus.missing_image_report, "content"),
        (catalog.first_examples, "pixels"),
        (features.seeded_shuffle, "features"),
        (evaluation.confusion_rates, "features"),
    ],
)
def test_unused_large_columns_are_pruned(spark, tiny_dir, job, unread):
    schemas = get_read_schemas(job(spark, tiny_dir))
    assert schemas and unread not in schemas
