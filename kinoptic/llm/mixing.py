"""Mix the sources of a corpus to target weights, using only DataFrame operations.

Each source gets a word budget and is repeated for as many full epochs as fit. To fill the remainder, its
documents are ordered by a seeded hash and cut off where their running total reaches the budget.
The running total is aggregated over hash ranges, so no task processes an entire source. The result is one
cutoff key per source, against which each document is compared without a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoptic.llm.frames import column, with_row_id, pack_row
from kinoptic.llm.text import first_words, text_or_empty, word_count
from kinoptic.operators.joins import lookup_join
from kinoptic.operators.ordering import with_running_total, with_position
from kinoptic.session import checkpoint

_ROWS_PER_RANGE = 1 << 16
_MIN_RANGES = 64


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3), *, source_col: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in code point order, null last."""
    sources = checkpoint(docs.select(column(source_col).alias("source")).distinct())
    ranked = with_position(
        sources.withColumn("is_null", F.isnull("source")),
        order_by=["is_null", "source"],
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        (F.col("position") % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def allocate_budget(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Compute how much of each row to sample, given its ``size`` and a (``source``, ``weight``) table.

    The budget, ``share`` of the total size, is split across sources by weight. Each source is capped at
    ``max_epochs`` times its own size, and the excess is redistributed to the others by weight. The output has the
    input columns in a ``row`` struct, to avoid name collisions; ``size``, ``source_size`` and ``target``; ``copies``,
    the number of full copies; ``part``, the size of one extra truncated copy; and ``taken``, the total size sampled.
    Per source, ``taken`` sums to exactly the rounded target, and at most one row has a non-zero ``part``.

    Null is treated as a regular source, a source without a positive weight gets no budget, and a null size counts
    as 0. Rows with duplicate or null ids are adjacent in the sampling order and are counted individually. The result
    does not depend on partitioning, and empty input gives empty output.
    """
    source = column(source_col)
    rows = docs.select(
        pack_row(docs),
        _source_key(source).alias("key"),
        F.xxhash64(F.lit(seed), column(id_col)).alias("draw"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
    )
    sizes = checkpoint(rows.drop("row"))
    budgets = checkpoint(_compute_source_budgets(sizes, weights, share, max_epochs))
    n_sources = budgets.count()

    def join_by_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return lookup_join(
            df, lookup_df, ["key"], spread_by=["draw"], n_lookup_rows=n_sources
        )

    cutoffs = _compute_cutoffs(
        join_by_source(
            sizes, budgets.where("rest > 0").select("key", "n_ranges", "rest")
        ),
        n_sources,
    )
    with_cutoffs = join_by_source(
        rows, checkpoint(budgets.join(cutoffs, "key", "left"))
    )
    at_cutoff = F.col("draw").eqNullSafe(F.col("cut_draw"))
    untied = with_cutoffs.where(~at_cutoff).withColumns(
        {"more": F.expr("(draw < cut_draw) is true"), "part": F.lit(0)}
    )

    tied = with_row_id(
        with_cutoffs.where(at_cutoff).withColumn(
            "content", F.xxhash64(F.col("row").cast("string"))
        )
    )
    tied = with_running_total(
        tied,
        F.col("size"),
        "before",
        order_by=["content", "row_no"],
        partition_by=["key"],
    )
    remaining = F.col("room") - F.col("before")
    partial_size = F.when(
        (remaining > 0) & (remaining < F.col("size")), remaining
    ).otherwise(0)
    tied = tied.withColumns(
        {"more": remaining >= F.greatest("size", F.lit(1)), "part": partial_size}
    )

    copies = F.col("epochs") + F.col("more").cast("long")
    sampled_size = copies * F.col("size") + F.col("part")
    output_cols = [
        "row",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "part",
        sampled_size.alias("taken"),
    ]
    return untied.select(*output_cols).union(tied.select(*output_cols))


def mix_corpus(
    docs: DataFrame,
    weights: DataFrame,
    *,
    text_col: str = "text",
    length_col: str | None = None,
    **options,
) -> DataFrame:
    """Resample the corpus by word count, repeating each row with all its columns as set by :func:`allocate_budget`.

    At most one text per source is truncated to meet the budget, and its ``length_col`` is updated to the new length.
    A null or empty text has no words, and long texts are counted in full. Ties, duplicate rows and
    empty input are handled as in :func:`allocate_budget`.
    """
    allocations = allocate_budget(
        docs, weights, word_count(text_or_empty(text_col)), **options
    )
    word_limits = (
        "concat(array_repeat(0L, cast(copies as int)), array_remove(array(part), 0L))"
    )
    copies = allocations.select("row", F.explode(F.expr(word_limits)).alias("limit"))
    truncated_text = first_words(F.col("row")[text_col], F.col("limit"))
    output_cols = {name: F.col("row")[name] for name in docs.columns}
    for name, replacement in {
        text_col: truncated_text,
        length_col: F.length(truncated_text),
    }.items():
        if name in output_cols:
            output_cols[name] = F.when(F.col("limit") > 0, replacement).otherwise(
                output_cols[name]
            )
    return copies.select(*[value.alias(name) for name, value in output_cols.items()])


def _source_key(source: Column) -> Column:
    """Return a non-null, fixed-width join key, so that the source count bounds the lookup table's size in bytes."""
    return F.coalesce(F.unhex(F.sha2(source.cast("string"), 224)), F.lit(b""))


def _compute_source_budgets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return each source's ``target`` size, split into full ``epochs`` and a remainder, ``rest``."""
    weights = weights.groupBy(_source_key(F.col("source")).alias("key")).agg(
        F.max("weight").alias("weight")
    )
    sources = sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    sources = sources.join(weights, "key", "left").withColumn(
        "weight", F.expr("greatest(nanvl(weight, 0D), 0D)")
    )
    sources = checkpoint(sources.withColumn("cap", max_epochs * F.col("source_size")))
    total_size, n_sources = sources.agg(F.sum("source_size"), F.count("*")).first()

    # Water-filling: sources hit their caps in order of cap / weight. Assuming any number of them are capped
    # gives a lower bound on the level (budget per unit weight) of the others, so the true level is the maximum.
    weighted = sources.where("weight > 0").withColumn(
        "full_at", F.col("cap") / F.col("weight")
    )
    order_options = {"order_by": ["full_at", "key"], "n_rows": n_sources}
    weighted = with_running_total(
        weighted, F.col("cap"), "capped_size", **order_options
    )
    weighted = with_running_total(
        weighted, F.col("weight"), "capped_weight", total="all_weight", **order_options
    )
    levels = (share * (total_size or 0) - F.col("capped_size")) / F.expr(
        "greatest(all_weight - capped_weight, weight)"
    )
    level = weighted.agg(F.max(levels)).first()[0] or 0.0

    target = F.least(F.col("cap").cast("double"), level * F.col("weight"))
    return sources.withColumn("target", target).selectExpr(
        "key",
        "source_size",
        "target",
        "cast(round(target) as long) div greatest(source_size, 1) as epochs",
        "cast(round(target) as long) % greatest(source_size, 1) as rest",
        f"{_MIN_RANGES} + n_rows div {_ROWS_PER_RANGE} as n_ranges",
    )


def _compute_cutoffs(sizes: DataFrame, n_sources: int) -> DataFrame:
    """Return ``cut_draw``, the hash where a source's running total reaches ``rest``, and ``room``, the budget left."""
    with_ranges = sizes.withColumn(
        "range", F.floor((F.col("draw") / 2.0**64 + 0.5) * F.col("n_ranges"))
    )
    cutoff_ranges = _find_budget_crossing(
        with_ranges.withColumnRenamed("rest", "room"), "range"
    )
    candidates = lookup_join(
        with_ranges,
        cutoff_ranges,
        ["key", "range"],
        spread_by=["draw"],
        n_lookup_rows=n_sources,
    )
    return _find_budget_crossing(candidates, "draw").withColumnRenamed(
        "draw", "cut_draw"
    )


def _find_budget_crossing(sizes: DataFrame, order_col: str) -> DataFrame:
    """Return each source's ``order_col`` value at which cumulative size reaches ``room``, and the budget left before it."""
    totals = sizes.groupBy("key", "room", order_col).agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy(order_col)
    ) - F.col("size")
    return (
        totals.withColumn("room", F.col("room") - preceding_size)
        .where("room between 1 and size")
        .drop("size")
    )
