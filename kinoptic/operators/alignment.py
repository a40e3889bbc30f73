"""Aligning accelerometer and gyroscope readings into six-channel samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoptic.functions import bitmaps
from kinoptic.functions.values import is_finite
from kinoptic.operators.joins import has_hot_keys

SENSORS = ("acc", "gyro")
AXES = ("x", "y", "z")
CHANNELS = tuple(f"{sensor}_{axis}" for sensor in SENSORS for axis in AXES)


def motion_readings(readings: DataFrame) -> DataFrame:
    """Filter to the accelerometer and gyroscope rows."""
    return readings.where(F.col("sensor").isin(*SENSORS))


def align_sensors(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per recording and ``pos`` with the six channels.

    Missing readings and non-finite values become null. This is a full outer join expressed as a
    single aggregation, which scans the input once and merges duplicates before the shuffle.
    """

    def aggregate_channel(sensor: str, axis: str) -> Column:
        value = F.when((F.col("sensor") == sensor) & is_finite(axis), F.col(axis))
        return F.max(value).alias(f"{sensor}_{axis}")

    channels = [aggregate_channel(sensor, axis) for sensor in SENSORS for axis in AXES]
    return motion_readings(readings).groupBy(*keys, "pos").agg(*channels)


def align_by_block(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`align_sensors`, but add ``block`` and repartition so a join on keys and block needs no reshuffle.

    The repartition precedes deduplication, so it is skipped if heavily duplicated readings would skew a partition.
    """
    df = motion_readings(readings).withColumn("block", bitmaps.block_index("pos"))
    keys = [*keys, "block"]
    return align_sensors(df if has_hot_keys(df, keys) else df.repartition(*keys), keys)


def pack_features(channels: Sequence[str] = CHANNELS) -> Column:
    """Pack the channel columns, in order, into an array of doubles."""
    return F.array(*channels).cast("array<double>")


def build_sensor_bitmaps(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return bitmaps of the positions read by ``acc``, ``gyro`` and either (``mask``), per 64-position ``block``."""
    bit = bitmaps.bit_mask(F.col("pos"))
    sensor_masks = [
        F.bit_or(F.when(F.col("sensor") == name, bit)).alias(name) for name in SENSORS
    ]
    grouped = motion_readings(readings).groupBy(
        *keys, bitmaps.block_index("pos").alias("block")
    )
    return grouped.agg(*sensor_masks, F.bit_or(bit).alias("mask"))


def compute_sensor_coverage(
    sensor_bitmaps: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the intervals and each sensor's readings per labelled recording.

    ``sensor_bitmaps`` is the output of :func:`build_sensor_bitmaps`.
    ``status`` is ``missing``, ``no_acc``, ``no_gyro``, ``unequal`` or ``ok``.
    """
    counts = sensor_bitmaps.groupBy(*keys).agg(
        *[F.sum(F.bit_count(name)).alias(f"n_{name}") for name in SENSORS]
    )
    status = (
        F.when(F.expr("n_acc = 0 and n_gyro = 0"), "missing")
        .when(F.expr("n_acc = 0"), "no_acc")
        .when(F.expr("n_gyro = 0"), "no_gyro")
        .when(F.expr("n_acc != n_gyro"), "unequal")
        .otherwise("ok")
    )
    return (
        intervals.groupBy(*keys)
        .agg(F.count("*").alias("n_intervals"))
        .join(counts, list(keys), "left")
        .fillna(0, ["n_acc", "n_gyro"])
        .withColumn("status", status)
    )
