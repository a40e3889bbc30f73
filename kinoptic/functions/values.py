"""Helpers for numeric and array columns. Null, NaN and infinity are all treated as missing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Return ``value`` if it is finite, otherwise null."""
    return F.when(is_finite(value), value)


def all_finite(values: Column | str) -> Column:
    """Return true if the array is non-empty and contains only finite numbers, otherwise false."""
    # array_contains returns null rather than false when the array contains a null.
    finite = (F.array_max(values) < math.inf) & ~F.array_contains(values, -math.inf)
    return F.coalesce(finite, F.lit(False))


def array_sum(values: Column) -> Column:
    """Sum the elements of an array in order, ignoring nulls."""
    return F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def integer_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Exact over the full 64-bit range."""
    return F.call_function("div", value, F.lit(divisor))


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a generator so predicate pushdown cannot duplicate it into later filters."""
    return F.explode(F.array(value))
