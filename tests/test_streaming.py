"""Tests for streaming jobs: checkpoint recovery with late-arriving data, and limits on state and batch size."""

import os
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from kinoptic import streaming
from kinoptic.plans.evaluation import sql as evaluation_sql
from kinoptic.sources.tables import table_path
from kinoptic.streaming import sql as streaming_sql
from kinoptic.tasks import thin_repeats
from tests.support import (
    BASE_TIMESTAMP,
    assert_matches_sql,
    assert_same_rows,
    stored_table,
    write_tables,
)

STREAMING_JOBS = {
    streaming.stream_ingest_recordings: ("raw_files", streaming_sql.INGESTED_FILES),
    streaming.stream_align_sensors: ("sensor_samples", streaming_sql.PAIRED_SAMPLES),
    streaming.stream_sliding_windows: (
        "sensor_samples",
        streaming_sql.COMPLETE_WINDOWS,
    ),
    streaming.stream_channel_statistics: (
        "sensor_samples",
        streaming_sql.CHANNEL_STATISTICS,
    ),
    streaming.stream_confusion_matrix: (
        "image_scores",
        evaluation_sql.CONFUSION_COUNTS,
    ),
    streaming.stream_interval_metrics: ("train_steps", evaluation_sql.LEARNING_CURVES),
    streaming.stream_score_images: ("catalog_images", None),
    streaming.stream_recognize_activity: ("sensor_samples", None),
}


def check_stop_and_restart(spark, awkward_dir, tmp_path, job):
    def assert_matches_reference(result_df, reference_dir):
        if expected_sql:
            assert_matches_sql(result_df, expected_sql, reference_dir)
        else:
            assert_same_rows(result_df.collect(), job(spark, reference_dir).collect())

    source_name, expected_sql = STREAMING_JOBS[job]
    static_tables = {
        name: stored_table(awkward_dir, name)
        for name in ("train_runs", "activity_intervals", "model_weights")
    }
    data_dir = write_tables(tmp_path / "data", **static_tables)
    output_dir = tmp_path / "output"
    landing_dir = Path(table_path(data_dir, source_name))
    landing_dir.mkdir()
    source_table = stored_table(awkward_dir, source_name)
    n_late = min(len(source_table) // 2, 40)
    if job is streaming.stream_recognize_activity:
        # Entire recordings arrive late and must be normalized using their own statistics.
        source_table, n_late = source_table.sort_by("exp_id"), len(
            source_table.filter(pc.field("exp_id") < 50)
        )

    pq.write_table(source_table.slice(n_late), landing_dir / "early.parquet")
    assert_matches_reference(job(spark, data_dir, output_dir=str(output_dir)), data_dir)
    # Simulate a stop between the sink write and the checkpoint commit, so the micro-batch is replayed on restart.
    for commit_file in (output_dir / "progress" / "commits").iterdir():
        commit_file.unlink()
    pq.write_table(source_table.slice(0, n_late), landing_dir / "late.parquet")
    os.utime(
        landing_dir / "late.parquet",
        (BASE_TIMESTAMP.timestamp(), BASE_TIMESTAMP.timestamp()),
    )
    assert_matches_reference(
        job(spark, data_dir, output_dir=str(output_dir)), awkward_dir
    )


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_restart_does_not_drop_or_duplicate_rows(
    spark, awkward_dir, tmp_path, side_by_side, job
):
    side_by_side(
        lambda job: check_stop_and_restart(
            spark, awkward_dir, tmp_path / job.__name__, job
        ),
        job,
    )


def test_completed_window_values_are_evicted_from_state(spark, tmp_path):
    readings = [
        (1, 1, sensor, pos, 1.0, 2.0, 3.0, BASE_TIMESTAMP)
        for sensor in ("acc", "gyro")
        for pos in range(1010)
    ]
    data_dir = write_tables(tmp_path / "data", sensor_samples=readings)
    assert (
        streaming.stream_sliding_windows(
            spark, data_dir, output_dir=str(tmp_path), shift=250
        ).count()
        == 4
    )
    state = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/progress")
        .first()
        .value.groupState
    )
    assert len(state["values"]) == 10 * 6 * 8


def test_micro_batch_size_is_bounded_and_state_is_off_heap(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("kinoptic.streaming.runner.BYTES_PER_TASK", 1)
    counts_df = streaming.stream_confusion_matrix(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    assert_matches_sql(counts_df, evaluation_sql.CONFUSION_COUNTS, awkward_dir)
    assert (
        len(list(tmp_path.glob("progress/commits/[0-9]*")))
        == len(list(tmp_path.glob("replay/*/*.parquet")))
        > 3
    )
    assert any(tmp_path.rglob("*.changelog")) and not any(tmp_path.rglob("*.delta"))


@pytest.fixture
def short_batches_only(monkeypatch):
    """Fail the stream if an Arrow batch exceeds 500 rows, since it could then hold state for more than 500 spans."""

    def validate_batch_sizes(batches):
        for batch in batches:
            if batch.num_rows > 500:
                raise ValueError(f"{batch.num_rows} rows in one batch")
            yield batch

    def thin_repeats_with_size_check(df, key):
        return thin_repeats(df.mapInArrow(validate_batch_sizes, df.schema), key)

    monkeypatch.setattr(
        "kinoptic.streaming.runner.thin_repeats", thin_repeats_with_size_check
    )


@pytest.fixture
def steady_dir(tiny_dir, tmp_path):
    readings = [
        (1, 1, sensor, pos, 1.0, 2.0, 3.0, BASE_TIMESTAMP)
        for sensor in ("acc", "gyro")
        for pos in range(2000)
    ]
    weights = stored_table(tiny_dir, "model_weights")
    return write_tables(
        tmp_path / "data", sensor_samples=readings, model_weights=weights
    )


def test_sliding_windows_limits_arrow_batch_size(spark, steady_dir, short_batches_only):
    assert streaming.stream_sliding_windows(spark, steady_dir).count() == 15


def test_align_sensors_limits_arrow_batch_size(spark, steady_dir, short_batches_only):
    assert streaming.stream_align_sensors(spark, steady_dir).count() == 2000


def test_recognize_activity_limits_arrow_batch_size(
    spark, steady_dir, short_batches_only
):
    assert streaming.stream_recognize_activity(spark, steady_dir).count() == 8
