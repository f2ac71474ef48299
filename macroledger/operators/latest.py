"""Deduplicates repeated and revised observations to one value per date, month or series.

Deduplication uses partial aggregation before the shuffle, so the cost of a frequently polled series is
bounded by its number of distinct dates. The calendar limits the size of each deduplicated series, so
ordinary window functions are safe to use afterwards.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macroledger.functions.dates import month_number, month_start
from macroledger.functions.numbers import is_finite
from macroledger.settings import POINT_KEYS, SERIES_KEYS


def is_valid_observation() -> Column:
    """Return whether a row has a non-null date and a finite value."""
    return F.col("fecha").isNotNull() & F.col("valor").isNotNull() & is_finite("valor")


def drop_invalid(rows: DataFrame) -> DataFrame:
    """Keep only rows with a non-null date and a finite value."""
    return rows.where(is_valid_observation())


def _top_record_per_key(
    rows: DataFrame, keys: tuple[str, ...], *order_cols: str
) -> DataFrame:
    top_record = F.max(F.struct(*order_cols)).alias("best")
    return drop_invalid(rows).groupBy(*keys).agg(top_record).select(*keys, "best.*")


def current_values(observations: DataFrame) -> DataFrame:
    """Return the most recently downloaded row per series and date, breaking ties by the largest value."""
    return _top_record_per_key(
        observations, POINT_KEYS, "descargado_en", "valor"
    ).select(*POINT_KEYS, "valor", "descargado_en")


def monthly_values(observations: DataFrame) -> DataFrame:
    """Return the current value of the latest date per series and month, dated to the first of the month."""
    with_month = observations.withColumn("month", month_start())
    latest = _top_record_per_key(
        with_month, (*SERIES_KEYS, "month"), "fecha", "descargado_en", "valor"
    )
    return latest.select(*SERIES_KEYS, F.col("month").alias("fecha"), "valor")


def monthly_panel(observations: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot the `monthly_values` of several indicators to wide format. `columns` maps column names to indicators."""
    sort_key = F.struct("fecha", "descargado_en", "valor")
    aggregations = [
        F.max(F.when(F.col("indicador") == indicator, sort_key))["valor"].alias(name)
        for name, indicator in columns.items()
    ]
    filtered = drop_invalid(observations).where(
        F.col("indicador").isin(*columns.values())
    )
    return (
        filtered.groupBy("entity", month_start().alias("month"))
        .agg(*aggregations)
        .withColumnRenamed("month", "fecha")
    )


def deduplicate_by_date(stored: DataFrame) -> DataFrame:
    """Deduplicate stored rows by series and date, keeping the largest value."""
    return drop_invalid(stored).groupBy(*POINT_KEYS).agg(F.max("valor").alias("valor"))


def top_rows(
    rows: DataFrame, window: WindowSpec, count: int, rank: str = "rank"
) -> DataFrame:
    """Return the top `count` rows per group, ranked from 1. Spark applies the limit per task before the shuffle."""
    return rows.withColumn(rank, F.row_number().over(window)).where(
        F.col(rank) <= count
    )


def date_window(*keys: str) -> WindowSpec:
    """Return a window ordered by date, for data already deduplicated to one row per date."""
    return Window.partitionBy(*keys).orderBy("fecha")


def date_window_desc(*keys: str) -> WindowSpec:
    """Return the same window as `date_window`, in descending order."""
    return Window.partitionBy(*keys).orderBy(F.desc("fecha"))


def month_window(*keys: str) -> WindowSpec:
    """Return a window with range frames in calendar months, for data already deduplicated to one row per month."""
    return Window.partitionBy(*keys).orderBy("month_number")


def with_month_number(monthly: DataFrame) -> DataFrame:
    """Add the `month_number` column that `month_window` orders by."""
    return monthly.withColumn("month_number", month_number())


def lag_months(value: Column | str, months: int, window: WindowSpec) -> Column:
    """Return the value exactly `months` calendar months earlier in a `month_window`, or null if it is missing."""
    return F.max(value).over(window.rangeBetween(-months, -months))
