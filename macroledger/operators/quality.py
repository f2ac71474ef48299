"""Data quality checks that a download must pass before loading. They validate dates, not values."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroledger.functions.dates import utc_day
from macroledger.operators.latest import is_valid_observation
from macroledger.operators.windows import Windows, apply_over_groups
from macroledger.settings import DOWNLOAD_KEYS, ROW_ORDER


def _is_future() -> Column:
    return F.col("fecha") > utc_day("descargado_en")


def check_downloads(observations: DataFrame) -> DataFrame:
    """Return one row per download with its row counts, date range and `passed` flag."""
    return (
        observations.groupBy(*DOWNLOAD_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("fecha").isNull()).alias("null_dates"),
            F.count_if(_is_future()).alias("future_dates"),
            F.min("fecha").alias("first_date"),
            F.max("fecha").alias("last_date"),
            F.max(F.when(is_valid_observation(), F.col("fecha"))).alias(
                "last_usable_date"
            ),
        )
        .withColumn("passed", (F.col("null_dates") == 0) & (F.col("future_dates") == 0))
    )


def check_missing_series(
    checks: DataFrame, expected_indicators: Iterable[str]
) -> DataFrame:
    """Return a failed check for each entity and expected indicator that has no download."""
    missing_exprs = [
        F.when(~F.bool_or(F.col("indicador") == name), name)
        for name in expected_indicators
    ]
    missing_indicators = F.array_compact(F.array(*missing_exprs).cast("array<string>"))
    missing_by_entity = checks.groupBy("entity").agg(
        missing_indicators.alias("missing")
    )
    zero_counts = [
        F.lit(0).cast("bigint").alias(name)
        for name in ("n_rows", "null_dates", "future_dates")
    ]
    return missing_by_entity.select(
        "entity",
        F.explode("missing").alias("indicador"),
        *zero_counts,
        F.lit(False).alias("passed")
    )


def apply_quality_gate(
    observations: DataFrame,
    checks: DataFrame,
    transform: Callable[[DataFrame, Windows], DataFrame] | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Keep the rows of downloads that passed their checks. A single invalid date rejects the entire download.

    The optional `transform` is applied to the passing downloads and reuses the quality gate's shuffle.
    `sizes` defaults to `checks`; see `apply_over_groups` for details.
    """

    def filter_and_transform(df: DataFrame, windows: Windows) -> DataFrame:
        passed = windows.join(df, checks.where(~F.col("passed")), "left_anti")
        return transform(passed, windows) if transform else passed

    return apply_over_groups(
        observations,
        DOWNLOAD_KEYS,
        ROW_ORDER,
        filter_and_transform,
        sizes=checks if sizes is None else sizes,
    )
