"""Preprocessing steps from sensor readings to windows, each exposed as a standalone job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.operators import alignment, intervals, windows
from kinoptic.operators.alignment import CHANNELS
from kinoptic.operators.datasets import class_counts, pad_missing_splits
from kinoptic.operators.ordering import with_running_total
from kinoptic.plans.activity.dataset import (
    DEFAULT_WINDOWS,
    N_ACTIVITIES,
    RECORDING_KEY,
    Recordings,
    WindowSpec,
)
from kinoptic.session import checkpoint


def referenced_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recordings that have labelled intervals and flag those with missing sensor data."""
    return Recordings.from_tables(spark, data_dir).coverage()


def align_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align accelerometer and gyroscope readings by position into six-channel samples."""
    return Recordings.from_tables(spark, data_dir).samples()


def pack_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample as a feature vector, in the channel order the networks expect."""
    samples = Recordings.from_tables(spark, data_dir).samples()
    return samples.select(
        *RECORDING_KEY, "pos", alignment.pack_features().alias("features")
    )


def split_by_key_range(
    spark: SparkSession, data_dir: str, *, spec: WindowSpec = DEFAULT_WINDOWS
) -> DataFrame:
    """Assign every recording to ``train``, ``val`` or ``test`` by its experiment ID."""
    recording_keys = (
        Recordings.from_tables(spark, data_dir)
        .readings.select(*RECORDING_KEY)
        .distinct()
    )
    return recording_keys.withColumn("split", spec.split())


def inspect_recordings(
    spark: SparkSession, data_dir: str, *, exp_id: int | None = None
) -> DataFrame:
    """Return all raw samples with their label (-1 outside the intervals), optionally filtered by ``exp_id``."""
    recordings = Recordings.from_tables(spark, data_dir)
    if exp_id is not None:
        recordings = recordings.where(F.col("exp_id") == exp_id)
    labels = intervals.annotate_samples(
        recordings.readings, recordings.intervals, RECORDING_KEY
    ).drop("seg_ord")
    return recordings.samples().join(labels, [*RECORDING_KEY, "pos"])


def label_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples inside intervals, labelled and numbered in label file order."""
    return Recordings.from_tables(spark, data_dir).labelled()


def resequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interval's sample count and starting ``seq`` after unlabelled gaps are removed.

    Use this to trace a ``seq``, and therefore a window, back to its line in the label file.
    """
    recordings = Recordings.from_tables(spark, data_dir)
    bitmaps = intervals.build_interval_bitmaps(
        recordings.readings, recordings.intervals, RECORDING_KEY
    )
    interval_sizes = bitmaps.groupBy(*RECORDING_KEY, "seg_ord", "label").agg(
        F.sum(F.bit_count("mask")).alias("n_samples")
    )
    return with_running_total(
        checkpoint(interval_sizes),
        F.col("n_samples"),
        "first_seq",
        partition_by=RECORDING_KEY,
        order_by=["seg_ord"],
    )


def annotate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every sample, using -1 outside all intervals. Later intervals take precedence on overlap."""
    recordings = Recordings.from_tables(spark, data_dir)
    return intervals.annotate_samples(
        recordings.readings, recordings.intervals, RECORDING_KEY
    )


def label_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximal runs of consecutive samples with the same activity in each annotated recording."""
    recordings = Recordings.from_tables(spark, data_dir)
    return intervals.label_runs(
        recordings.readings, recordings.intervals, RECORDING_KEY
    ).select(
        *RECORDING_KEY,
        F.col("first").alias("first_pos"),
        F.col("last").alias("last_pos"),
        "label",
        F.col("length").alias("n_samples"),
    )


def zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each channel by the mean and standard deviation of its recording's labelled samples."""
    return (
        Recordings.from_tables(spark, data_dir)
        .normalised()
        .select(*RECORDING_KEY, "seq", "pos", "label", *CHANNELS)
    )


def sliding_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = DEFAULT_WINDOWS.length,
    shift: int = DEFAULT_WINDOWS.shift,
) -> DataFrame:
    """Segment the labelled, unscaled samples into overlapping windows with one label per timestep.

    A window may span gaps and activities, but never two recordings.
    """
    values = {
        "positions": F.col("pos"),
        "features": alignment.pack_features(),
        "labels": F.col("label"),
    }
    labelled = Recordings.from_tables(spark, data_dir).labelled()
    return windows.sliding_windows(
        labelled, RECORDING_KEY, values, length, shift
    ).select(
        *RECORDING_KEY,
        "win_id",
        F.col("positions")[0].alias("first_pos"),
        F.col("positions")[length - 1].alias("last_pos"),
        "features",
        "labels",
    )


def tumbling_windows(
    spark: SparkSession, data_dir: str, *, length: int = DEFAULT_WINDOWS.length
) -> DataFrame:
    """Segment the labelled, unscaled samples into non-overlapping windows."""
    return sliding_windows(spark, data_dir, length=length, shift=length)


def single_activity_windows(
    spark: SparkSession, data_dir: str, *, length: int = DEFAULT_WINDOWS.length
) -> DataFrame:
    """Build non-overlapping windows within each interval, so that every window has a single label."""
    recordings = Recordings.from_tables(spark, data_dir)
    labelled = intervals.label_samples(
        recordings.samples(),
        recordings.intervals,
        RECORDING_KEY,
        number_per_interval=True,
    )
    values = {"positions": F.col("pos"), "features": alignment.pack_features()}
    return windows.sliding_windows(
        labelled, ["seg_ord", *RECORDING_KEY, "label"], values, length, length
    ).select(
        "seg_ord",
        "win_id",
        *RECORDING_KEY,
        "label",
        F.col("positions")[0].alias("first_pos"),
        "features",
    )


def activity_dataset_profile(
    spark: SparkSession, data_dir: str, *, spec: WindowSpec = DEFAULT_WINDOWS
) -> DataFrame:
    """Report the size and class balance of each split without reading the sensor value columns."""
    recordings = Recordings.from_tables(spark, data_dir)
    sample_count = F.bit_count("mask")
    recording_stats = (
        intervals.build_interval_bitmaps(
            recordings.readings, recordings.intervals, RECORDING_KEY
        )
        .groupBy(*RECORDING_KEY)
        .agg(
            F.sum(sample_count).alias("n"),
            class_counts(F.col("label"), N_ACTIVITIES, sample_count).alias("counts"),
        )
        .withColumn("split", spec.split())
    )
    class_totals = [
        F.coalesce(F.sum(F.col("counts")[label]), F.lit(0))
        for label in range(N_ACTIVITIES)
    ]
    return (
        pad_missing_splits(recording_stats)
        .groupBy("split")
        .agg(
            F.count("exp_id").alias("n_recordings"),
            F.count_distinct("user_id").alias("n_users"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_samples"),
            F.sum(windows.window_count(F.col("n"), spec.length, spec.shift)).alias(
                "n_windows"
            ),
            F.array(*class_totals).alias("class_counts"),
        )
    )
