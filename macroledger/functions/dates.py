"""Date and time expressions that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Calendar columns available to curated tables: name -> (data type, function deriving it from the date).
CALENDAR_PARTS = {
    "anio": ("bigint", F.year),
    "trimestre": ("bigint", F.quarter),
    "mes": ("bigint", F.month),
    "mes_nombre": ("string", lambda day: F.date_format(day, "MMMM")),
}


def calendar_parts(
    names: Iterable[str] = ("anio", "mes"), day: Column | str = "fecha"
) -> list[Column]:
    """Derive the named calendar columns from a date. Month names are in English."""
    parts = {name: CALENDAR_PARTS[name] for name in names}
    return [
        derive(day).cast(dtype).alias(name) for name, (dtype, derive) in parts.items()
    ]


def _floor_epoch_units(instant: Column | str, unit_micros: int) -> Column:
    micros = F.unix_micros(instant)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(unit_micros)), F.lit(unit_micros)
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        _floor_epoch_units(instant, MICROS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_micros(
        _floor_epoch_units(instant, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def month_start(day: Column | str = "fecha") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_number(day: Column | str = "fecha") -> Column:
    """Return the number of months since January 1970, for month differences and month-based range frames."""
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def month_from_number(month_index: Column) -> Column:
    """Convert a `month_number` to the first day of that month."""
    return F.add_months(F.lit(date(1970, 1, 1)), month_index)


def _weekdays_before(day: Column) -> Column:
    weekday = F.weekday(day)
    monday = F.unix_date(day) - weekday
    return F.floor(monday / 7) * 5 + F.least(weekday, F.lit(5))


def days_between(earlier: Column, later: Column) -> Column:
    """Count the calendar days between two dates, excluding both endpoints."""
    return F.datediff(later, earlier) - 1


def weekdays_between(earlier: Column, later: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""
    return _weekdays_before(later) - _weekdays_before(F.date_add(earlier, 1))


def whole_months_between(earlier: Column, later: Column) -> Column:
    """Count the calendar months between two dates, excluding the months of both endpoints."""
    return F.greatest(month_number(later) - month_number(earlier) - 1, F.lit(0))
