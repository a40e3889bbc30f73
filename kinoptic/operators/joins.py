"""Skew-tolerant joins that use broadcasting and salting to handle hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoptic.session import (
    BROADCAST_ROWS_KEY,
    SINGLE_TASK_ROWS_KEY,
    checkpoint,
    get_shuffle_partitions,
    get_task_slots,
    is_within_limit,
)

_SALTS_PER_SLOT = 4
_MIN_ROWS_PER_SALT = 256
_STREAM_SALT_COUNT = 16
_NARROW_ROW_BYTES = 128
_BIN_FAN_OUT_BITS = 6


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows``, an upper bound on the row count, is within the limit. Assumes narrow rows."""
    return (
        F.broadcast(df)
        if is_within_limit(df.sparkSession, BROADCAST_ROWS_KEY, n_rows)
        else df
    )


def lookup_join(
    left_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    n_lookup_rows: int | None = None,
) -> DataFrame:
    """Join a narrow lookup table with one row per key, using a broadcast join if it is small, else a salted join.

    ``n_lookup_rows`` is a known upper bound that avoids estimating the size of ``lookup_df``.
    """
    n_rows = (
        _estimate_weighted_row_count(lookup_df)
        if n_lookup_rows is None
        else n_lookup_rows
    )
    if is_within_limit(lookup_df.sparkSession, BROADCAST_ROWS_KEY, n_rows):
        return left_df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(left_df, lookup_df, keys, spread_by=spread_by, how=how)


def salted_join(
    left_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with one row per key, salting hot keys with a hash of ``spread_by``.

    A hot key gets one salt per target partition's worth of rows, and only the lookup rows of hot keys
    are replicated. The key distribution of a stream is not known in advance, so all its keys are salted.
    """
    keys = list(keys)
    if left_df.isStreaming:
        left_df, lookup_df = (
            df.withColumn("_salts", F.lit(_STREAM_SALT_COUNT))
            for df in (left_df, lookup_df)
        )
    elif (hot_keys := _find_hot_keys(left_df, keys)) is not None:
        left_df, lookup_df = (
            df.join(F.broadcast(hot_keys), keys, "left").fillna({"_salts": 1})
            for df in (left_df, lookup_df)
        )
    else:
        return left_df.join(lookup_df, keys, how)
    return _join_with_salts(left_df, lookup_df, keys, spread_by, how)


def fan_out_join(
    narrow_df: DataFrame,
    wide_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join narrow rows to a table with one wide row per key, shuffling as few wide rows as possible.

    If ``narrow_df`` can be broadcast, only the wide rows of hot keys are shuffled, to balance their fan-out across tasks.
    """
    keys, hot_keys = list(keys), _find_hot_keys(narrow_df, keys)
    unskewed_df = (
        narrow_df
        if hot_keys is None
        else narrow_df.join(F.broadcast(hot_keys), keys, "left_anti")
    )
    unskewed_joined_df = broadcast_if_small(
        unskewed_df, _estimate_weighted_row_count(unskewed_df)
    ).join(wide_df, keys)
    if hot_keys is None:
        return unskewed_joined_df
    narrow_df, wide_df = (
        df.join(F.broadcast(hot_keys), keys) for df in (narrow_df, wide_df)
    )
    return unskewed_joined_df.unionByName(
        _join_with_salts(narrow_df, wide_df, keys, spread_by, "inner")
    )


def with_group_values(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    spread_by: Sequence[str],
    largest_group: int,
) -> DataFrame:
    """Add per-group aggregates to each row. ``largest_group`` is an upper bound on the rows per group.

    Small groups use a window function. Large groups use ``groupBy`` (with partial aggregation) and are joined back.
    """
    if is_within_limit(df.sparkSession, SINGLE_TASK_ROWS_KEY, largest_group):
        return df.withColumns(
            {
                name: agg_expr.over(Window.partitionBy(*keys))
                for name, agg_expr in aggregates.items()
            }
        )
    checkpointed_df = checkpoint(df)
    aggregated_df = checkpoint(
        checkpointed_df.groupBy(*keys).agg(
            *[agg_expr.alias(name) for name, agg_expr in aggregates.items()]
        )
    )
    return lookup_join(checkpointed_df, aggregated_df, keys, spread_by=spread_by)


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    *,
    point: str,
    first: str,
    last: str,
) -> DataFrame:
    """Join each row of ``points`` to the ``ranges`` with the same key where ``first <= point <= last``.

    This is an equi-join on (key, bin), so a point is only compared with nearby ranges. Each range uses a
    power-of-64 bin width that splits it into at most 65 bins regardless of its length, and each point is
    probed once per bin width in use. Bins with many overlapping ranges are salted. ``points`` may be streaming.
    """
    bits = _BIN_FAN_OUT_BITS
    shift_sql = (
        f"cast(floor(log2(greatest({last} - {first}, 1)) / {bits}) * {bits} as int)"
    )
    bins_sql = f"sequence(shiftright({first}, _shift), shiftright({last}, _shift))"
    binned_ranges = (
        ranges.where(F.col(first) <= F.col(last))
        .withColumn("_shift", F.expr(shift_sql))
        .withColumn("_bin", F.explode(F.expr(bins_sql)))
    )
    shifts, n_bins = binned_ranges.agg(F.collect_set("_shift"), F.count("*")).first()
    probes = points.withColumn("_shift", F.explode(F.lit(sorted(shifts) or [0])))
    probes = probes.withColumn("_bin", F.expr(f"shiftright({point}, _shift)"))
    join_keys = [*keys, "_shift", "_bin"]
    if is_within_limit(points.sparkSession, BROADCAST_ROWS_KEY, n_bins):
        candidates = probes.join(F.broadcast(binned_ranges), join_keys)
    else:
        candidates = salted_join(
            binned_ranges, probes, join_keys, spread_by=ranges.columns
        )
    return candidates.where(F.col(point).between(F.col(first), F.col(last))).drop(
        "_shift", "_bin"
    )


def has_hot_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has more rows than the target partition size."""
    return _find_hot_keys(df, keys) is not None


def _estimate_weighted_row_count(df: DataFrame) -> int:
    """Return the row count, with rows containing long string or binary values counted as several rows."""
    byte_lengths = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return (
        df.agg(
            F.sum(1 + F.floor(sum(byte_lengths, F.lit(0)) / _NARROW_ROW_BYTES))
        ).first()[0]
        or 0
    )


def _max_salt_count(df: DataFrame) -> int:
    return max(
        _SALTS_PER_SLOT * get_task_slots(df.sparkSession),
        get_shuffle_partitions(df.sparkSession),
    )


def _join_with_salts(
    left_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Join on the keys plus a salt. Both sides must have a ``_salts`` column with the salt count per key."""
    left_df = left_df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), "_salts"))
    lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.expr("sequence(0L, _salts - 1)"))
    )
    left_df, lookup_df = (
        df.drop("_salts").repartition(_max_salt_count(df), *keys, "_salt")
        for df in (left_df, lookup_df)
    )
    return left_df.join(lookup_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys exceeding the target partition size (fewer than one per partition) with their ``_salts``, or None."""
    key_counts = df.groupBy(*keys).count()
    n_rows, max_count = key_counts.agg(F.sum("count"), F.max("count")).first()
    rows_per_salt = max((n_rows or 0) // _max_salt_count(df), _MIN_ROWS_PER_SALT)
    if (max_count or 0) <= rows_per_salt:
        return None
    hot_keys = key_counts.where(F.col("count") > rows_per_salt)
    return checkpoint(
        hot_keys.select(*keys, F.ceil(F.col("count") / rows_per_salt).alias("_salts"))
    )
