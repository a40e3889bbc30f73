"""Shuffling and rebalancing. Results depend on the seed and the rows, never on their layout."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoptic.functions.draws import RandomColumns
from kinoptic.functions.permutations import permuted
from kinoptic.functions.values import pushdown_barrier, integer_div
from kinoptic.operators.ordering import with_position

_DRAWS_PER_COPY = 1024


def seeded_shuffle(
    df: DataFrame, key: str, seed: int, n_rows: int | None = None
) -> DataFrame:
    """Add ``position``, a uniformly random order of all rows. ``key`` identifies a row."""
    drawn = df.withColumn("_draw", RandomColumns(seed, key).bits("shuffle"))
    return with_position(drawn, order_by=["_draw", key], n_rows=n_rows).drop("_draw")


def repeat_epochs(
    df: DataFrame,
    key: str,
    seed: int,
    batch_size: int,
    *,
    epochs: float = 1,
    total_steps: int | None = None,
) -> DataFrame:
    """Lay out a training schedule: all rows once per epoch, freshly shuffled and cut into batches.

    Adds ``epoch`` and ``step`` (from 1), and ``position`` in the epoch and ``slot`` in the batch
    (from 0). Batches never span epochs. The schedule ends after ``total_steps`` if that is given,
    else after ``epochs``, which may be fractional.
    """
    n_rows = df.count()
    if total_steps is None:
        total_steps = math.ceil(epochs * steps_per_epoch(n_rows, batch_size))
    return select_rows_for_steps(
        seeded_shuffle(df, key, seed, n_rows), n_rows, seed, batch_size, 1, total_steps
    )


def steps_per_epoch(n_rows: int, batch_size: int) -> int:
    """Return the number of batches in an epoch, of which only the last may be short."""
    return max(1, math.ceil(n_rows / batch_size))


def select_rows_for_steps(
    ranked: DataFrame, n_rows: int, seed: int, batch_size: int, first: int, last: int
) -> DataFrame:
    """Return the steps ``first`` to ``last`` of :func:`repeat_epochs`, given the result of :func:`seeded_shuffle`.

    An epoch's order is a keyed permutation of that one ``position``. So no epoch is sorted or shuffled, and
    any step is reached without working out the epochs before it.
    """
    per_epoch = steps_per_epoch(n_rows, batch_size)
    epochs = [F.lit(math.ceil(step / per_epoch)) for step in (first, max(first, last))]
    repeated = ranked.withColumn("epoch", F.explode(F.sequence(*epochs)))
    place = permuted(F.col("position"), n_rows, F.lit(seed).cast("bigint"), "epoch")
    shuffled = repeated.withColumn("position", pushdown_barrier(place))
    step = (
        (F.col("epoch").cast("bigint") - 1) * per_epoch
        + integer_div(F.col("position"), batch_size)
        + 1
    )
    slot = (F.col("position") % batch_size).cast("int")
    return shuffled.withColumns({"step": step, "slot": slot}).where(
        F.col("step").between(first, last)
    )


def count_rows_by_class(df: DataFrame, label: str, n_classes: int) -> dict[int, int]:
    """Count the rows of each of the classes 0 to ``n_classes - 1`` that occurs."""
    counts = df.where(F.col(label).between(0, n_classes - 1)).groupBy(label).count()
    return dict(sorted(counts.collect()))


def oversample_classes(
    df: DataFrame, label: str, n_classes: int, key: str, seed: int
) -> DataFrame:
    """Draw from every class, with replacement, as many rows as the largest class has.

    Adds ``draw_no``. Each draw picks a rank within its class and is joined to the row of that rank.
    Pass ids rather than whole examples, and attach their content afterwards.
    """
    sizes = count_rows_by_class(df, label, n_classes)
    target = max(sizes.values(), default=0)
    size = _lookup_class_count(label, sizes, n_classes)
    # The rows of a rare class are drawn very often, so they enter the join in several copies.
    n_copies = F.ceil(target / (size * _DRAWS_PER_COPY))
    members = with_position(
        df.where(size > 0),
        partition_by=[label],
        order_by=[key],
        n_rows=sum(sizes.values()),
    ).withColumn("_copy", F.explode(F.sequence(F.lit(0), n_copies - 1)))
    draws = (
        df.sparkSession.range(target)
        .select(
            F.col("id").alias("draw_no"),
            F.explode(F.lit(list(sizes)).cast("array<int>")).alias(label),
        )
        .withColumn(
            "position", RandomColumns(seed, label, "draw_no").below("oversample", size)
        )
        .withColumn("_copy", F.col("draw_no") % n_copies)
    )
    return draws.join(members, [label, "position", "_copy"]).select(
        *df.columns, "draw_no"
    )


def build_balance_report(before: DataFrame, after: DataFrame, label: str) -> DataFrame:
    """Count the rows of each class ``before`` and ``after`` rebalancing."""
    both = before.select(label, F.lit(True).alias("is_before")).union(
        after.select(label, F.lit(False))
    )
    return both.groupBy(label).agg(
        F.count_if("is_before").alias("before"),
        F.expr("count_if(not is_before) as after"),
    )


def with_class_weight(
    df: DataFrame, label: str, n_classes: int, name: str
) -> DataFrame:
    """Add the size of the largest class divided by that of the row's own; drop rows of no class."""
    sizes = count_rows_by_class(df, label, n_classes)
    size = _lookup_class_count(label, sizes, n_classes)
    return df.where(size > 0).withColumn(name, max(sizes.values(), default=0) / size)


def approx_oversample_classes(
    df: DataFrame, label: str, n_classes: int, key: str, seed: int
) -> DataFrame:
    """Give each row a random number of ``copies`` that balances the classes on average.

    Unlike :func:`oversample_classes` this needs only the class sizes, and shuffles no rows.
    """
    weighted = with_class_weight(df, label, n_classes, "expected_copies")
    return weighted.withColumn(
        "copies", RandomColumns(seed, key).poisson("copies", F.col("expected_copies"))
    )


def _lookup_class_count(label: str, sizes: dict[int, int], n_classes: int) -> Column:
    by_class = F.lit([sizes.get(k) for k in range(n_classes)]).cast("array<bigint>")
    return F.get(by_class, F.col(label))
