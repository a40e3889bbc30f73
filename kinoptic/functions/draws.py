"""Deterministic, hash-based random columns.

``rand(seed)`` depends on partitioning, so a retried task may produce different values. These
expressions hash only the seed, a name for the draw and the row key, so they are reproducible.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Poisson tail probability beyond these bounds is below the resolution of a uniform draw.
_POISSON_DEVIATIONS, _POISSON_MARGIN = 8, 16


class RandomColumns:
    """Generator of random columns for rows identified by ``keys``. Each ``name`` gives an independent draw."""

    def __init__(self, seed: int, *keys: Column | str):
        self._parts = (F.lit(seed).cast("bigint"), *keys)

    def bits(self, name: str) -> Column:
        """Return a random 64-bit integer. Sorting by it puts the rows in random order."""
        return F.xxhash64(F.lit(name), *self._parts)

    def uniform(self, name: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly from ``[low, high)``."""
        return (
            F.shiftrightunsigned(self.bits(name), 16) * ((high - low) / 2.0**48) + low
        )

    def log_uniform(self, name: str, low: float, high: float) -> Column:
        """Sample log-uniformly from ``[low, high)``."""
        return F.exp(self.uniform(name, math.log(low), math.log(high)))

    def below(self, name: str, bound: Column | int) -> Column:
        """Sample an integer from ``[0, bound)``."""
        return F.pmod(self.bits(name), F.lit(bound))

    def coin(self, name: str) -> Column:
        """Sample a boolean that is true with probability 0.5."""
        return self.bits(name) < 0

    def choice(self, name: str, values: Sequence) -> Column:
        """Sample one of ``values`` uniformly."""
        return F.get(F.lit(list(values)), self.below(name, len(values)).cast("int"))

    def poisson(self, name: str, mean: Column) -> Column:
        """Sample from a Poisson distribution by exact CDF inversion over the counts around ``mean``."""
        half_width = _POISSON_DEVIATIONS * F.sqrt(mean) + _POISSON_MARGIN
        min_count = F.greatest(F.floor(mean - half_width), F.lit(0))
        counts = F.sequence(min_count + 1, F.ceil(mean + half_width))

        def subtract_pmf(mass: Column) -> Column:
            """Subtract the PMF (scaled to 1 at ``min_count``) from ``mass``; track the count that exhausts it."""

            def step(acc: Column, count: Column) -> Column:
                remaining = acc["left"] - acc["chance"]
                return F.struct(
                    remaining.alias("left"),
                    (acc["chance"] * mean / count).alias("chance"),
                    F.when(remaining >= 0, count)
                    .otherwise(acc["count"])
                    .alias("count"),
                )

            initial = F.struct(
                mass.alias("left"), F.lit(1.0).alias("chance"), min_count.alias("count")
            )
            return F.aggregate(counts, initial, step)

        total_mass = -subtract_pmf(F.lit(0.0))["left"]
        return subtract_pmf(self.uniform(name) * total_mass)["count"]
