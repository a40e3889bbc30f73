"""Z-score normalisation per recording and channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_non_constant(value: Column | str) -> Column:
    """Return an aggregate expression that is true if a group has at least two distinct values.

    Comparing min and max is exact, whereas floating-point error can give a constant column a
    non-zero standard deviation.
    """
    return F.min(value) < F.max(value)


def compute_channel_statistics(
    samples: DataFrame, keys: Sequence[str], channels: Sequence[str]
) -> DataFrame:
    """Return ``<channel>_mean`` and ``<channel>_deviation`` per recording, ignoring nulls.

    The deviation is the sample standard deviation (divisor n - 1), or null for a constant channel.
    """
    means = [F.avg(channel).alias(f"{channel}_mean") for channel in channels]
    stddevs = [
        F.when(is_non_constant(channel), F.stddev_samp(channel)).alias(
            f"{channel}_deviation"
        )
        for channel in channels
    ]
    return samples.groupBy(*keys).agg(*means, *stddevs)


def z_score(value: Column, channel: str) -> Column:
    """Standardise ``value`` using the statistics columns of ``channel``, which must be present on the row."""
    return F.try_divide(value - F.col(f"{channel}_mean"), F.col(f"{channel}_deviation"))


def z_score_columns(channels: Sequence[str]) -> dict[str, Column]:
    """Map each channel to its z-score expression, for use with ``withColumns``."""
    return {channel: z_score(F.col(channel), channel) for channel in channels}
