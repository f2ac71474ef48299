"""Numeric expressions that are deterministic regardless of partitioning."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def split_sum_terms(value: Column) -> tuple[Column, Column]:
    """Return a decimal(28,6) term for exact summation and an uncast overflow term for magnitudes >= 1e22.

    The two terms are summed separately so that very large values cause no precision loss in the others.
    """
    return value.try_cast("decimal(28,6)"), F.when(F.abs(value) >= 1e22, value)


def combine_partial_sums(decimal_sum: Column, overflow_sum: Column) -> Column:
    """Combine the sums of the two `split_sum_terms` columns into one double; null if both are null."""
    return F.coalesce(
        decimal_sum.cast("double") + F.coalesce(overflow_sum, F.lit(0.0)), overflow_sum
    )


def exact_sum(value: Column) -> Column:
    """Aggregate a column by summing its `split_sum_terms` separately and combining the results."""
    return combine_partial_sums(*map(F.sum, split_sum_terms(value)))


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back, matching NumPy.

    `bround` rounds the decimal representation instead, and differs on values such as 0.545.
    Adding zero normalizes -0.0 to 0.0.
    """
    scale = float(10**decimals)
    return F.rint(value * scale) / scale + 0.0


def percent_change(value: Column, base: Column) -> Column:
    """Return the percentage change from `base` to `value`; null if the base is null or zero."""
    return (F.try_divide(value, base) - 1) * 100


def clamp(value: Column, limit: float) -> Column:
    """Clamp the value to [-limit, limit]. NaN becomes the upper limit."""
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def sorted_median(ascending: Column) -> Column:
    """Return the median of a sorted array without nulls, averaging the two middle values for an even length."""
    size = F.array_size(ascending)
    low = F.get(ascending, F.shiftright(size - 1, 1))
    high = F.get(ascending, F.shiftright(size, 1))
    return low / 2 + high / 2
