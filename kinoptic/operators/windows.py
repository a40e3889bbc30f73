"""Fixed-length windows over sequentially numbered samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoptic.functions.values import integer_div

SHAPE_OK = "ok"
_SAMPLES_PER_SPAN = 2000


def sliding_windows(
    samples: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    length: int,
    shift: int,
    range_partition: bool = False,
) -> DataFrame:
    """Return one row per window: the keys, ``win_id`` and an array of ``length`` elements per entry in ``values``.

    ``samples`` must have a contiguous ``seq`` per key. Window ``win_id`` starts at
    ``seq = win_id * shift``, and partial windows are dropped. Samples are collected into spans of
    several windows and then sliced, so overlapping windows do not multiply the shuffle size.
    With ``range_partition``, the same shuffle also range-partitions the output by key and window.
    """
    if length < 1 or shift < 1:
        raise ValueError(
            f"window length and shift must be positive, not {length} and {shift}"
        )
    windows_per_span = max(1, _SAMPLES_PER_SPAN // shift)
    spans = _collect_spans(
        samples,
        keys,
        values,
        (windows_per_span - 1) * shift + length,
        windows_per_span * shift,
        range_partition,
    )
    window_indices = F.sequence(
        F.lit(0), window_count(F.col("n_samples"), length, shift).cast("int") - 1
    )
    return (
        spans.where(F.col("n_samples") >= length)
        .withColumn("_place", F.explode(window_indices))
        .select(
            *keys,
            (F.col("span") * windows_per_span + F.col("_place")).alias("win_id"),
            *[
                F.slice(name, F.col("_place") * shift + 1, length).alias(name)
                for name in values
            ],
        )
    )


def _collect_spans(
    samples: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    length: int,
    shift: int,
    range_partition: bool,
) -> DataFrame:
    """Collect spans of up to ``length`` samples starting at each multiple of ``shift``, including partial spans.

    Returns the keys, ``span``, ``n_samples`` and one array per entry in ``values``, ordered by ``seq``.
    """
    seq = F.col("seq")
    first_span = F.when(seq < length, 0).otherwise(integer_div(seq - length, shift) + 1)
    last_span = integer_div(seq, shift)
    timestep = F.struct(
        seq, *[value.alias(name) for name, value in values.items()]
    ).alias("_step")
    exploded = samples.select(
        *keys,
        F.explode(
            F.when(first_span <= last_span, F.sequence(first_span, last_span))
        ).alias("span"),
        timestep,
    )
    return (
        (exploded.repartitionByRange(*keys, "span") if range_partition else exploded)
        .groupBy(*keys, "span")
        .agg(F.sort_array(F.collect_list("_step")).alias("_steps"))
        .select(
            *keys,
            "span",
            F.size("_steps").alias("n_samples"),
            *[F.col("_steps")[name].alias(name) for name in values],
        )
    )


def window_count(n_samples: Column, length: int, shift: int) -> Column:
    """Return the number of full windows in ``n_samples`` samples."""
    return F.when(
        n_samples >= length, integer_div(n_samples - length, shift) + 1
    ).otherwise(0)


def flatten_windows(
    windows: DataFrame, array_cols: Mapping[str, str], shift: int
) -> DataFrame:
    """Explode windows into one row per timestep, adding its index ``t`` within the window and its ``seq``.

    ``array_cols`` maps each array column to the output column for its elements. Other columns are repeated.
    """
    passthrough_cols = [name for name in windows.columns if name not in array_cols]
    timesteps = windows.select(
        *passthrough_cols, F.posexplode(F.arrays_zip(*array_cols)).alias("t", "_step")
    )
    return timesteps.select(
        *passthrough_cols,
        "t",
        (F.col("win_id") * shift + F.col("t")).alias("seq"),
        *[
            F.col("_step")[array_col].alias(output_col)
            for array_col, output_col in array_cols.items()
        ],
    )


def has_feature_shape(length: int, n_channels: int) -> Column:
    """Return whether ``features`` has shape ``(length, n_channels)``."""
    return F.array_size("features").eqNullSafe(length) & _has_channel_count(n_channels)


def shape_status(length: int, n_channels: int) -> Column:
    """Return the first shape check that ``features`` or ``labels`` fails, or ``ok`` if all pass."""
    return (
        F.when(F.col("features").isNull(), "no_features")
        .when(F.array_size("features") != length, "feature_length")
        .when(~_has_channel_count(n_channels), "channel_count")
        .when(~F.array_size("labels").eqNullSafe(length), "label_length")
        .otherwise(SHAPE_OK)
    )


def require_shape(windows: DataFrame, length: int, n_channels: int) -> DataFrame:
    """Return ``windows`` unchanged, raising an error at execution time if a window has an invalid shape.

    The check is a filter, so it still runs when the array columns are not selected.
    """
    status = shape_status(length, n_channels)
    shape_error = F.raise_error(F.concat(F.lit("misshapen window: "), status))
    return windows.where(F.when(status == SHAPE_OK, True).otherwise(shape_error))


def _has_channel_count(n_channels: int) -> Column:
    return F.forall(
        "features", lambda timestep: F.array_size(timestep).eqNullSafe(n_channels)
    )
