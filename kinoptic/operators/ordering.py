"""Running totals and ranks over groups of any size.

A window function processes a whole group in one task. Here the rows are instead range-partitioned
at sampled quantiles of the sort key, and the roughly equal ranges are assigned to tasks round-robin.
Each range is summed independently and then offset by the total of the preceding ranges, so the rows
are shuffled once and large groups are split across tasks.
A plain window is used only when the row count is within the single-task limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoptic.session import SINGLE_TASK_ROWS_KEY, get_task_slots, is_within_limit

_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 32
_MAX_SAMPLES = 1 << 18
_ROWS_PER_TASK = 1 << 22
_MAX_TASKS = 1 << 14
_UNROLLED_BITS = 7


def with_running_total(
    df: DataFrame,
    value: Column,
    output_column: str,
    *,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    total: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``output_column``, the sum of ``value`` over the preceding rows of each group (an exclusive prefix sum).

    ``order_by`` must be unique within a group. ``total`` names an optional column for the group
    total. Passing ``n_rows``, an estimated row count, avoids a count action. ``df`` is
    read several times, so checkpoint it first if it is expensive to compute.
    """
    n_rows = df.count() if n_rows is None else n_rows
    if is_within_limit(df.sparkSession, SINGLE_TASK_ROWS_KEY, n_rows):
        sums = _window_sums(value, partition_by, order_by)
        return df.withColumns(
            dict(zip([output_column, total] if total else [output_column], sums))
        )

    n_tasks = min(
        max(get_task_slots(df.sparkSession), n_rows // _ROWS_PER_TASK), _MAX_TASKS
    )
    ranged_df = _with_range_id(
        df, [*partition_by, *order_by], n_rows, n_tasks * _RANGES_PER_TASK
    )
    ranged_df = ranged_df.withColumns(
        {"_group": F.struct(*partition_by), "_value": value}
    )

    subtotals_df = ranged_df.groupBy("_group", "_range").agg(
        F.sum("_value").alias("_subtotal")
    )
    group_window = Window.partitionBy("_group")
    # Each range boundary splits at most one group, so at most two rows per range are broadcast.
    offsets_df = subtotals_df.select(
        "_group",
        "_range",
        (
            F.sum("_subtotal").over(group_window.orderBy("_range")) - F.col("_subtotal")
        ).alias("_before"),
        (F.sum("_subtotal").over(group_window) - F.col("_subtotal")).alias(
            "_elsewhere"
        ),
        F.count("*").over(group_window).alias("_n_ranges"),
    ).where("_n_ranges > 1")

    local_sums = dict(
        zip(
            ["_earlier", "_here"],
            _window_sums(F.col("_value"), ["_group", "_range"], order_by),
        )
    )
    summed_df = ranged_df.repartitionById(n_tasks, "_range").withColumns(local_sums)
    summed_df = summed_df.join(F.broadcast(offsets_df), ["_group", "_range"], "left")
    global_sums = [F.expr("_earlier + coalesce(_before, 0)").alias(output_column)]
    if total:
        global_sums.append(F.expr("_here + coalesce(_elsewhere, 0)").alias(total))
    return summed_df.select(*df.columns, *global_sums)


def with_position(
    df: DataFrame,
    *,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    size: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``position``, the row's 0-based rank in its group, and optionally the group's ``size``."""
    return with_running_total(
        df,
        F.lit(1),
        "position",
        order_by=order_by,
        partition_by=partition_by,
        total=size,
        n_rows=n_rows,
    )


def _window_sums(
    value: Column, partition_by: Sequence[str], order_by: Sequence[str]
) -> tuple[Column, Column]:
    """Return the exclusive prefix sum and the total of ``value`` per window partition, which must be bounded in size."""
    partition_window = Window.partitionBy(*partition_by)
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(value).over(running_window) - value, F.sum(value).over(
        partition_window
    )


def _with_range_id(
    df: DataFrame, sort_key: Sequence[str], n_rows: int, n_ranges: int
) -> DataFrame:
    """Add ``_range``, an ID that is non-decreasing in ``sort_key``, by binary search over the range boundaries."""
    keyed_df = df.withColumn("_key", F.struct(*sort_key))
    ranged_df = keyed_df.withColumns(
        {"_borders": _borders(keyed_df, n_rows, n_ranges).scalar(), "_range": F.lit(0)}
    )
    n_bits = (n_ranges - 1).bit_length()
    # Unrolled steps run fastest, but each multiplies query planning time, so the coarse steps run in a loop.
    if coarse_steps := [1 << bit for bit in reversed(range(_UNROLLED_BITS, n_bits))]:
        search_step_sql = "(found, step) -> if(try_element_at(_borders, found + step) <= _key, found + step, found)"
        coarse_range_id = F.expr(
            f"aggregate(array({', '.join(map(str, coarse_steps))}), 0, {search_step_sql})"
        )
        ranged_df = ranged_df.withColumn("_range", coarse_range_id)
    for bit in reversed(range(min(n_bits, _UNROLLED_BITS))):
        candidate_sql = f"_range + {1 << bit}"
        ranged_df = ranged_df.withColumn(
            "_range",
            F.expr(
                f"if(try_element_at(_borders, {candidate_sql}) <= _key, {candidate_sql}, _range)"
            ),
        )
    return ranged_df.drop("_borders", "_key")


def _borders(keyed_df: DataFrame, n_rows: int, n_ranges: int) -> DataFrame:
    """Return one sorted array of fewer than ``n_ranges`` boundaries: evenly spaced ``_key`` values from a bounded sample."""
    n_samples = min(n_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    # Hash-based sampling keeps the boundaries deterministic across retries and branches of the query plan.
    sampled_df = keyed_df.where(F.xxhash64("_key") % (n_rows // n_samples + 1) == 0)
    is_boundary_sql = f"(key, at) -> (at + 1L) * {n_ranges} div n_gaps > bigint(at) * {n_ranges} div n_gaps"
    sampled_keys_df = sampled_df.agg(F.collect_set("_key").alias("keys")).withColumn(
        "n_gaps", F.size("keys") + 1
    )
    return sampled_keys_df.selectExpr(f"filter(sort_array(keys), {is_boundary_sql})")
