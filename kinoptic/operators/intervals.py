"""Labelling samples from intervals.

Interval coverage and output order depend only on sample positions, so both are computed on
*interval bitmaps*: one row per interval and block of 64 positions, with a bitmask of the samples
present. Sensor values are joined to the bitmaps last, and only when needed. No step has to hold
an entire recording in memory.

Intervals have the recording's keys, ``seg_ord`` (their order), ``label``, ``start_pos`` and
``end_pos``. Samples have the recording's keys and ``pos``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinoptic.functions import bitmaps
from kinoptic.operators.joins import broadcast_if_small, lookup_join, range_join
from kinoptic.operators.ordering import with_running_total
from kinoptic.operators.runs import merge_runs
from kinoptic.operators.scaling import compute_channel_statistics, z_score_columns
from kinoptic.session import (
    BROADCAST_ROWS_KEY,
    checkpoint,
    get_shuffle_partitions,
    is_within_limit,
)

UNLABELLED = -1


def build_interval_bitmaps(
    samples: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return keys, ``block``, ``seg_ord``, ``label`` and the ``mask`` of the samples covered.

    An interval covers ``start_pos <= pos < end_pos``. Duplicate samples count once.
    """
    return _intersect_blocks(
        _build_sample_bitmaps(samples, keys), _with_inclusive_end(intervals), keys
    )


def join_intervals(
    df: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to every interval with ``start_pos <= pos < end_pos``. ``df`` may be streaming."""
    blocks = df.withColumn("block", bitmaps.block_index("pos"))
    return (
        _join_blocks_to_intervals(blocks, _with_inclusive_end(intervals), keys)
        .where("pos between start_pos and last_pos")
        .select(*df.columns, "seg_ord", "label")
    )


def label_samples(
    samples: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    standardize: Sequence[str] = (),
    number_per_interval: bool = False,
    blocks: DataFrame | None = None,
    by_block: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per matching interval and sample, with ``seg_ord``, ``label`` and ``seq``.

    Intervals are half-open. Unlabelled samples are dropped and overlapping intervals duplicate samples.
    ``seq`` is the 0-based row number within a recording, ordered by ``seg_ord``, then ``pos``; with
    ``number_per_interval`` it restarts in each interval. The channels listed in ``standardize``
    are converted to z-scores using the statistics of their recording's labelled rows. Passing ``blocks``,
    the precomputed sample ``mask`` per ``block``, avoids a scan of the samples. ``by_block``
    returns the samples partitioned by keys and ``block``, which avoids a shuffle when the interval
    bitmaps are too large to broadcast.
    """
    blocks = _build_sample_bitmaps(samples, keys) if blocks is None else blocks
    interval_bitmaps = checkpoint(
        _intersect_blocks(blocks, _with_inclusive_end(intervals), keys)
    )
    n_bitmaps = interval_bitmaps.count()
    needs_shuffle = not is_within_limit(
        samples.sparkSession, BROADCAST_ROWS_KEY, n_bitmaps
    )
    samples_with_block = (
        by_block()
        if by_block and needs_shuffle
        else samples.withColumn("block", bitmaps.block_index("pos"))
    )

    def join_covered_samples(bitmaps_df: DataFrame) -> DataFrame:
        joined_df = samples_with_block.join(
            broadcast_if_small(bitmaps_df, n_bitmaps), [*keys, "block"]
        )
        return joined_df.where(bitmaps.holds(F.col("mask"), F.col("pos")))

    numbered_bitmaps = with_running_total(
        interval_bitmaps,
        F.bit_count("mask"),
        "first_seq",
        partition_by=[*keys, "seg_ord"] if number_per_interval else keys,
        order_by=["block"] if number_per_interval else ["seg_ord", "block"],
        n_rows=n_bitmaps,
    )
    if standardize:
        # Join the statistics to the bitmaps to avoid shuffling the samples by recording.
        statistics = compute_channel_statistics(
            join_covered_samples(interval_bitmaps), keys, standardize
        )
        numbered_bitmaps = lookup_join(
            numbered_bitmaps,
            statistics,
            keys,
            spread_by=["block"],
            n_lookup_rows=n_bitmaps,
        )
    seq = F.col("first_seq") + bitmaps.rank_in_block(F.col("mask"), F.col("pos"))
    value_columns = [name for name in samples.columns if name not in (*keys, "pos")]
    return (
        join_covered_samples(numbered_bitmaps)
        .withColumns({"seq": seq, **z_score_columns(standardize)})
        .select(*keys, "seq", "seg_ord", "pos", "label", *value_columns)
    )


def annotate_samples(
    samples: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return keys, ``pos``, ``label`` and ``seg_ord`` for every distinct sample.

    Here ``end_pos`` is inclusive, and the highest ``seg_ord`` takes precedence where intervals overlap.
    Samples outside every interval get label -1 and a null ``seg_ord``.
    """
    return (
        _resolve_overlaps(samples, intervals, keys)
        .withColumn("pos", F.explode(bitmaps.block_positions(F.col("block"))))
        .where(bitmaps.holds(F.col("mask"), F.col("pos")))
        .select(*keys, "pos", "label", "seg_ord")
    )


def label_runs(
    samples: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the maximal runs of consecutive samples with the same :func:`annotate_samples` label.

    Columns: keys, ``label``, ``first``, ``last`` and ``length``. Unlabelled samples are excluded.
    """
    partial_runs = (
        _resolve_overlaps(samples, intervals, keys)
        .where(F.col("label") != UNLABELLED)
        .select(
            *keys,
            "label",
            F.inline(bitmaps.mask_to_ranges(F.col("block"), F.col("mask"))),
        )
    )
    return merge_runs(partial_runs, [*keys, "label"])


def _build_sample_bitmaps(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    sample_mask = F.bit_or(bitmaps.bit_mask(F.col("pos")))
    return samples.groupBy(*keys, bitmaps.block_index("pos").alias("block")).agg(
        sample_mask.alias("mask")
    )


def _with_inclusive_end(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn("last_pos", F.try_subtract("end_pos", F.lit(1)))


def _join_blocks_to_intervals(
    blocks: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    block_ranges = intervals.where("start_pos <= last_pos").select(
        *keys,
        "seg_ord",
        "label",
        "start_pos",
        "last_pos",
        bitmaps.block_index("start_pos").alias("first_block"),
        bitmaps.block_index("last_pos").alias("last_block"),
    )
    return range_join(
        blocks,
        block_ranges,
        keys,
        point="block",
        first="first_block",
        last="last_block",
    )


def _intersect_blocks(
    blocks: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    interval_mask = bitmaps.range_mask(
        F.col("block"), F.col("start_pos"), F.col("last_pos")
    )
    return (
        _join_blocks_to_intervals(blocks, intervals, keys)
        .select(
            *keys,
            "block",
            "seg_ord",
            "label",
            interval_mask.bitwiseAND(F.col("mask")).alias("mask"),
        )
        .where("mask != 0")
    )


def _resolve_overlaps(
    samples: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return disjoint bitmaps covering all samples, assigning each to its interval with the highest ``seg_ord``."""
    blocks = _build_sample_bitmaps(samples, keys)
    interval_bitmaps = _intersect_blocks(
        blocks, intervals.withColumn("last_pos", F.col("end_pos")), keys
    )
    fallback_bitmaps = blocks.withColumn("label", F.lit(UNLABELLED))
    # Deduplicate identical masks first, so a block has at most 2,080 rows regardless of how many
    # intervals overlap it.
    distinct_bitmaps = (
        interval_bitmaps.unionByName(fallback_bitmaps, allowMissingColumns=True)
        .groupBy(*keys, "block", "mask")
        .agg(
            F.max("seg_ord").alias("seg_ord"),
            F.coalesce(F.max_by("label", "seg_ord"), F.lit(UNLABELLED)).alias("label"),
        )
        .repartition(get_shuffle_partitions(samples.sparkSession), *keys, "block")
    )
    higher_priority_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(F.desc_nulls_last("seg_ord"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assigned_mask = F.coalesce(F.bit_or("mask").over(higher_priority_window), F.lit(0))
    return distinct_bitmaps.withColumn(
        "mask", F.col("mask").bitwiseAND(F.bitwise_not(assigned_mask))
    ).where("mask != 0")
