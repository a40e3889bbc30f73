"""Streaming jobs. Each processes all available input and returns its output table.

Reuse the same ``output_dir`` to resume from the checkpoint or to ingest new files. Results do
not depend on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.functions.labels import argmax_label, softmax
from kinoptic.functions.values import is_finite
from kinoptic.models import scoring
from kinoptic.models.weights import load_model
from kinoptic.operators import alignment, curves, images, scaling
from kinoptic.operators.alignment import AXES, CHANNELS, motion_readings
from kinoptic.operators.intervals import join_intervals
from kinoptic.operators.joins import lookup_join
from kinoptic.plans.activity.dataset import DEFAULT_WINDOWS, RECORDING_KEY, Recordings
from kinoptic.plans.activity.scoring import GRU
from kinoptic.plans.catalog.datasets import filter_eye_images
from kinoptic.plans.evaluation import image_runs
from kinoptic.plans.fundus.scoring import BINARY_CNN
from kinoptic.sources.parquet import write_and_read
from kinoptic.sources.raw_files import TableFileSource
from kinoptic.sources.storage import VersionedFolder
from kinoptic.sources.studies import parse_recordings
from kinoptic.sources.tables import read_table
from kinoptic.streaming import state
from kinoptic.streaming.runner import StreamRun


def stream_ingest_recordings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming sensor text files into a typed sample table and return a per-file summary."""
    run = StreamRun(spark, output_dir, "ingest")
    samples = run.append(
        parse_recordings(
            TableFileSource(run.read_raw_files(data_dir, "*/RawData/{acc,gyro}_*.txt"))
        )
    )
    return samples.groupBy("study", *RECORDING_KEY, "sensor").agg(
        F.count("*").alias("n_lines"),
        F.max("pos").alias("last_pos"),
        F.count_if(F.expr(" or ".join(f"{axis} is null" for axis in AXES))).alias(
            "n_incomplete"
        ),
        F.sum(sum(F.coalesce(F.abs(axis), F.lit(0.0)) for axis in AXES)).alias(
            "abs_sum"
        ),
    )


def stream_align_sensors(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Pair incoming accelerometer and gyroscope readings, handling late and duplicate uploads."""
    run = StreamRun(spark, output_dir, "live-samples")
    return run.append(
        state.pair_sensors(_read_sensor_readings(run, data_dir), RECORDING_KEY),
        settings=state.SMALL_ARROW_BATCH_CONF,
    )


def stream_sliding_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    length: int = DEFAULT_WINDOWS.length,
    shift: int = DEFAULT_WINDOWS.shift,
) -> DataFrame:
    """Assemble sliding windows from streaming readings. Windows with a missing reading are never emitted."""
    run = StreamRun(spark, output_dir, "live-windows")
    windows = state.assemble_windows(
        _read_sensor_readings(run, data_dir), RECORDING_KEY, length, shift
    )
    return run.append(windows, settings=state.SMALL_ARROW_BATCH_CONF)


def stream_channel_statistics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain the running mean and standard deviation of labelled values per recording and channel."""
    run = StreamRun(spark, output_dir, "live-statistics")
    raw_readings = run.read(
        data_dir, "sensor_samples", lambda df: motion_readings(df).drop("uploaded_at")
    )
    readings = state.deduplicate_readings(raw_readings, RECORDING_KEY)
    labelled_df = join_intervals(
        readings, Recordings.from_tables(spark, data_dir).intervals, RECORDING_KEY
    )
    stddev = F.when(scaling.is_non_constant("value"), F.stddev_samp("value")).when(
        F.count("*") > 1, 0.0
    )
    stats_df = (
        labelled_df.unpivot([*RECORDING_KEY, "sensor"], list(AXES), "axis", "value")
        .where(is_finite("value"))
        .groupBy(*RECORDING_KEY, "sensor", "axis")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            stddev.alias("deviation"),
        )
        .select(
            *RECORDING_KEY,
            F.concat_ws("_", "sensor", "axis").alias("channel"),
            "n",
            "mean",
            "deviation",
        )
    )
    return run.upsert(stats_df, [*RECORDING_KEY, "channel"])


def stream_recognize_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    weights_dir: str | None = None,
) -> DataFrame:
    """Classify each complete tumbling window of streaming readings with the saved GRU.

    Values are standardized with per-recording ``statistics``. A channel's statistics are frozen by the first run that
    finds it non-constant, so recordings that arrive between runs get their own. Until then the channel is scaled to 0.
    """
    run = StreamRun(spark, output_dir, "live-activity")
    model = load_model(spark, weights_dir or data_dir, GRU)
    frozen_stats_df = _freeze_statistics(
        read_table(spark, data_dir, "sensor_samples"), f"{run.folder}/statistics"
    )

    length = DEFAULT_WINDOWS.length
    windows = state.assemble_windows(
        _read_sensor_readings(run, data_dir), RECORDING_KEY, length, length
    )
    scaled_features = F.transform(
        "features",
        lambda step: F.array(
            *[scaling.z_score(step[index], name) for index, name in enumerate(CHANNELS)]
        ),
    )
    input_df = lookup_join(
        windows, frozen_stats_df, RECORDING_KEY, spread_by=["win_id"], how="left"
    )
    scored_df = scoring.classify_sequences(
        input_df.select(*RECORDING_KEY, "win_id", scaled_features.alias("features")),
        model,
    )
    return run.append(
        scored_df.withColumn("prediction", argmax_label("probabilities")),
        settings=state.SMALL_ARROW_BATCH_CONF,
    )


def stream_score_images(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    weights_dir: str | None = None,
) -> DataFrame:
    """Score incoming eye images with the saved CNN.

    The output table is partitioned by ``status``. Invalid images are quarantined intact in the
    ``rejected`` partition for inspection; they never fail the stream.
    """
    run = StreamRun(spark, output_dir, "screening")
    model = load_model(spark, weights_dir or data_dir, BINARY_CNN)
    is_valid = images.is_valid_image()
    validated_df = filter_eye_images(
        run.read(data_dir, "catalog_images", spread=True)
    ).withColumns(
        {
            "status": F.when(is_valid, "scored").otherwise("rejected"),
            "quarantined": F.when(~is_valid, F.struct(*images.PIXEL_COLUMNS)),
            "pixels": F.when(is_valid, F.col("pixels")),
        }
    )
    scored_df = scoring.score_images(validated_df, model).withColumn(
        "p_referable", softmax(F.col("outputs"))[1]
    )
    return run.append(scored_df, partition_by=["status"]).select(
        "image_id", "status", "p_referable"
    )


def stream_confusion_matrix(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the confusion matrix of each image run, counting duplicate predictions once."""
    run = StreamRun(spark, output_dir, "live-confusion")
    counts_df = image_runs.filter_known_runs(
        image_runs.count_predictions(run.read(data_dir, "image_scores")), data_dir
    )
    return run.upsert(
        counts_df.drop("task"), ["run_id", "split", "label", "prediction"]
    )


def stream_interval_metrics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the learning curves of active training runs, handling late and duplicate batch logs."""
    run = StreamRun(spark, output_dir, "live-curves")
    curves_df = curves.compute_learning_curves(
        run.read(data_dir, "train_steps"), read_table(spark, data_dir, "train_runs")
    )
    return run.upsert(curves_df, curves.CURVE_KEY)


def _read_sensor_readings(run: StreamRun, data_dir: str) -> DataFrame:
    return run.read(data_dir, "sensor_samples", motion_readings)


def _freeze_statistics(readings: DataFrame, path: str) -> DataFrame:
    """Write channel statistics for all recordings, preserving those frozen by a previous run."""
    folder = VersionedFolder(readings.sparkSession, path)
    stats_df = scaling.compute_channel_statistics(
        alignment.align_sensors(readings, RECORDING_KEY), RECORDING_KEY, CHANNELS
    )
    if latest_path := folder.latest():
        previous_df = readings.sparkSession.read.parquet(latest_path).select(
            *RECORDING_KEY, F.struct("*").alias("earlier")
        )
        merged_columns = {
            name: F.nvl2(f"earlier.{channel}_deviation", f"earlier.{name}", name)
            for channel in CHANNELS
            for name in (f"{channel}_mean", f"{channel}_deviation")
        }
        stats_df = (
            stats_df.join(previous_df, list(RECORDING_KEY), "full")
            .withColumns(merged_columns)
            .drop("earlier")
        )
    with folder.new_version() as version_path:
        return write_and_read(stats_df, version_path)
