"""Splitting, concatenating, deduplicating and batching ordered datasets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoptic.functions.values import integer_div
from kinoptic.operators.ordering import with_position

SPLITS = ("train", "val", "test")


def fraction_to_count(size: Column, fraction: float) -> Column:
    """Return ``fraction * size`` as an integer, using exact decimal arithmetic and half-even rounding."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    return F.bround(size * F.lit(Decimal(str(fraction)))).cast("bigint")


def positional_split(
    position: Column, size: Column, fraction: float, side: str = "tail"
) -> Column:
    """Return ``val`` for the given fraction of rows at the ``tail`` or ``head``, and ``train`` for the rest."""
    if side not in ("tail", "head"):
        raise ValueError(f"side must be 'tail' or 'head', not {side!r}")
    offset = position if side == "head" else size - 1 - position
    return F.when(offset < fraction_to_count(size, fraction), "val").otherwise("train")


def split_by_position(
    df: DataFrame,
    fraction: float,
    *,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    side: str = "tail",
) -> DataFrame:
    """Add ``split``, dividing each ordered group into ``train`` and ``val`` without randomising the order."""
    ranked = with_position(
        df, order_by=order_by, partition_by=partition_by, size="_size"
    )
    split = positional_split(F.col("position"), F.col("_size"), fraction, side)
    return ranked.select(*df.columns, split.alias("split"))


def separate_splits(examples: DataFrame) -> list[DataFrame]:
    """Return the ``train``, ``val`` and ``test`` rows as separate DataFrames."""
    return [examples.where(F.col("split") == split) for split in SPLITS]


def distinct_rows(df: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on ``columns``, keeping the first row by ``order_by`` and adding the group size as ``n_rows``."""
    non_key_cols = [name for name in df.columns if name not in columns]
    first_values = [F.min_by(name, order_by).alias(name) for name in non_key_cols]
    return (
        df.groupBy(*columns)
        .agg(*first_values, F.count("*").alias("n_rows"))
        .select(*df.columns, "n_rows")
    )


def union_datasets(sources: Mapping[str, DataFrame], order_by: str) -> DataFrame:
    """Union datasets in the given order, adding ``source`` and a global ``position``."""
    tagged_dfs = [
        df.withColumns({"source": F.lit(name), "_source_no": F.lit(index)})
        for index, (name, df) in enumerate(sources.items())
    ]
    combined = reduce(DataFrame.unionByName, tagged_dfs)
    return with_position(combined, order_by=["_source_no", order_by]).drop("_source_no")


def assign_batches(
    df: DataFrame,
    value_cols: Mapping[str, str],
    batch_size: int,
    *,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Group consecutive rows into batches; only the last batch of each dataset may be partial.

    Returns ``batch_id``, ``n_examples`` and an array column for each ``name: column`` in ``value_cols``.
    """
    ranked = with_position(df, order_by=order_by, partition_by=partition_by)
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("position", *value_cols.values()))
    )
    return (
        ranked.groupBy(
            *partition_by, integer_div(F.col("position"), batch_size).alias("batch_id")
        )
        .agg(sorted_rows.alias("_rows"))
        .select(
            *partition_by,
            "batch_id",
            F.size("_rows").alias("n_examples"),
            *[
                F.col("_rows")[column].alias(name)
                for name, column in value_cols.items()
            ],
        )
    )


def nth_per_class(
    df: DataFrame, rank_by_label: Mapping[int, int], order_by: str
) -> DataFrame:
    """For each ``label: n`` in ``rank_by_label``, return the n-th row (1-based) with that label.

    Each lookup is a top-n query, so every task keeps only its own first n rows.
    """
    nth_rows = [
        df.where(F.col("label") == label)
        .orderBy(order_by)
        .offset(n - 1)
        .limit(1)
        .withColumn("nth", F.lit(n))
        for label, n in rank_by_label.items()
    ]
    return reduce(DataFrame.unionByName, nth_rows)


def class_distribution(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` and ``percent`` of each ``label`` within each group of ``keys``."""
    counts = df.groupBy(*keys, "label").agg(F.count("*").alias("n"))
    return counts.withColumn(
        "percent", 100 * F.col("n") / F.sum("n").over(Window.partitionBy(*keys))
    )


def class_counts(label: Column, n_classes: int, weight: Column | int = 1) -> Column:
    """Aggregate to an array of weighted row counts indexed by class, with 0 for absent classes."""
    counts = [F.sum(F.when(label == k, weight)) for k in range(n_classes)]
    return F.array(*[F.coalesce(count, F.lit(0)) for count in counts])


def pad_missing_splits(df: DataFrame) -> DataFrame:
    """Add a row of nulls for each split, so that grouping by ``split`` also reports empty splits."""
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(SPLITS))).alias("split")
    )
    return df.unionByName(placeholders, allowMissingColumns=True)
