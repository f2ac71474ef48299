"""Window measures over date-ordered rows. Frames and offsets are measured in rows, not calendar time."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from macroledger.functions.dates import month_start
from macroledger.functions.numbers import (
    combine_partial_sums,
    percent_change,
    round_half_even,
    split_sum_terms,
)
from macroledger.operators.windows import so_far


@dataclass(frozen=True)
class Measure:
    """A window expression over a value column, with its lookback (`before`) and lookahead (`after`) in rows.

    These bounds allow large downloads to be split and determine how much history a refresh needs.
    """

    compute: Callable[[Column, WindowSpec], Column]
    before: int = 0
    after: int = 0
    dtype: str = "double"


def _trailing_sum(value: Column, window: WindowSpec, rows: int) -> Column:
    """Return the exact sum of the last `rows` values, or null if any are missing.

    Spark recomputes a sliding frame for every row. Subtracting two running sums takes constant time, but
    requires decimals to avoid floating-point error.
    """
    decimal_term, large_term = split_sum_terms(value)
    running_frame = so_far(window)
    expired_frame = so_far(window, until=-rows)
    is_complete = (
        F.count(value).over(running_frame) - F.count(value).over(expired_frame) == rows
    )
    decimal_sum = F.sum(decimal_term).over(running_frame) - F.coalesce(
        F.sum(decimal_term).over(expired_frame), F.lit(0)
    )
    return F.when(
        is_complete,
        combine_partial_sums(
            decimal_sum, F.sum(large_term).over(window.rowsBetween(1 - rows, 0))
        ),
    )


def rolling_sum(rows: int, places: int) -> Measure:
    """Build a measure for the sum of the last `rows` rows."""
    return Measure(
        lambda value, window: round_half_even(
            _trailing_sum(value, window, rows), places
        ),
        before=rows - 1,
    )


def rolling_mean(rows: int, places: int) -> Measure:
    """Build a measure for the mean of the last `rows` rows."""
    return Measure(
        lambda value, window: round_half_even(
            _trailing_sum(value, window, rows) / rows, places
        ),
        before=rows - 1,
    )


def pct_change(rows: int, places: int) -> Measure:
    """Build a measure for the percent change from the value `rows` rows earlier (null if that value is zero)."""
    return Measure(
        lambda value, window: round_half_even(
            percent_change(value, F.lag(value, rows).over(window)), places
        ),
        before=rows,
    )


def difference(rows: int) -> Measure:
    """Build a measure for the current value minus the value `rows` rows earlier."""
    return Measure(
        lambda value, window: value - F.lag(value, rows).over(window), before=rows
    )


def flag_month_end() -> Measure:
    """Build a measure that flags the last observation of each month, even if the month is incomplete."""
    return Measure(
        lambda _, window: ~month_start(F.lead("fecha").over(window)).eqNullSafe(
            month_start("fecha")
        ),
        after=1,
        dtype="boolean",
    )
