"""Inflation and activity forecasts for a held-out year, with actual values and a naive baseline.

The functions that take a DataFrame expect one row per entity and month.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.functions.numbers import clamp, sorted_median
from macroledger.operators.latest import date_window, monthly_values
from macroledger.operators.vectors import build_complete_year_vectors, dot, gram_matrix
from macroledger.operators.windows import so_far
from macroledger.settings import IMACEC, IPC, today
from macroledger.sources.files import materialize
from macroledger.sources.inputs import read_observations

LAGS = 12
NUM_FEATURES = LAGS + 3
RIDGE_PENALTY = 10.0

# Clipping threshold, in units of an entity's mean absolute monthly change. Limits any month's influence on the fit.
MAX_SURPRISE = 5.0

# Percentage points added to the mean absolute monthly change, so that a constant series has a non-zero scale.
MIN_SCALE = 0.01

SEASONAL_YEARS = 3

# Damping factor: the fraction of an index's growth rate retained in each successive forecast month.
GROWTH_DAMPING = 0.97


def _build_inflation_features(rates_df: DataFrame) -> DataFrame:
    """Build `features` for each month preceded by 12 consecutive months of data, using earlier months only.

    Features are centred on the entity's 12-month mean (`level`) and scaled by its mean absolute monthly change
    (`step`), so that low- and high-volatility economies can share one model.
    """
    window = date_window("entity")
    lags = [F.col(f"lag_{months}") for months in range(1, LAGS + 1)]
    level = F.col("level")
    scale = F.col("step")
    long_run_mean = F.col("long_run")
    features = [
        *(lag - level for lag in lags),
        long_run_mean - level,
        F.col("season"),
        F.col("last_season"),
    ]
    same_month_mean = F.avg("valor").over(
        so_far(date_window("entity", "mes"), until=-1)
    )
    return (
        rates_df.withColumn("mes", F.month("fecha"))
        .withColumn("same_month", same_month_mean)
        .withColumn("long_run", F.avg("valor").over(so_far(window, until=-1)))
        .withColumn(
            "season", F.coalesce(F.col("same_month") - long_run_mean, F.lit(0.0))
        )
        .withColumns(
            {
                "last_season": F.lag("season").over(window),
                "year_ago": F.lag("fecha", LAGS).over(window),
                **{
                    f"lag_{months}": F.lag("valor", months).over(window)
                    for months in range(1, LAGS + 1)
                },
            }
        )
        .where(F.col("year_ago") == F.add_months("fecha", -LAGS))
        .withColumns(
            {
                "level": sum(lags) / LAGS,
                "step": sum(F.abs(a - b) for a, b in zip(lags, lags[1:])) / (LAGS - 1)
                + MIN_SCALE,
            }
        )
        .select(
            "entity",
            "fecha",
            F.col("valor").alias("actual"),
            lags[0].alias("naive"),
            level,
            scale,
            F.array(
                *(clamp(feature / scale, MAX_SURPRISE) for feature in features)
            ).alias("features"),
        )
    )


def forecast_inflation(rates_df: DataFrame, test_year: int) -> DataFrame:
    """Compute one-month-ahead inflation forecasts for the test year.

    A pooled ridge regression on the last 12 rates, the long-run mean and the seasonal pattern is trained on all
    entities' earlier years. Training takes a single aggregation, regardless of the number of entities.
    """
    samples_df = materialize(_build_inflation_features(rates_df))
    label = clamp((F.col("actual") - F.col("level")) / F.col("step"), MAX_SURPRISE)
    train_df = samples_df.where(F.col("fecha") < date(test_year, 1, 1))
    gram, _ = gram_matrix(
        train_df.select(F.array_append("features", label).alias("sample")),
        "sample",
        NUM_FEATURES + 1,
    )
    weights = np.linalg.solve(
        gram[:-1, :-1] + RIDGE_PENALTY * np.eye(NUM_FEATURES), gram[:-1, -1]
    )
    # Round the weights to remove floating-point noise that depends on task completion order.
    predicted = F.col("level") + F.col("step") * dot(
        "features", F.lit(weights.round(6).tolist())
    )
    test_df = samples_df.where(
        F.col("fecha").between(date(test_year, 1, 1), date(test_year, 12, 31))
    )
    return test_df.select(
        "entity", "fecha", "actual", "naive", predicted.alias("predicted")
    )


def forecast_activity(
    index_df: DataFrame, test_year: int, n_years: int = SEASONAL_YEARS
) -> DataFrame:
    """Forecast every month of the test year for each entity with positive values throughout the preceding `n_years`.

    In log space, a forecast is the calendar month's median detrended value, plus the median residual of the last
    three months, plus a damped trend. Every estimate is a median, for robustness to outliers.
    """
    n_months = 12 * n_years
    logs, growth, detrended, seasonal, month = (
        F.col(name) for name in ("logs", "growth", "level", "usual", "month")
    )

    def median(values: Column) -> Column:
        return sorted_median(F.sort_array(values))

    def subtract(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda a, b: a - b)

    def compute_seasonal_median(month_offset: Column) -> Column:
        return median(
            F.array(
                *(
                    F.get(detrended, month_offset + start)
                    for start in range(0, n_months, 12)
                )
            )
        )

    test_entry = F.when(
        F.year("fecha") == test_year, F.struct(F.month("fecha"), "valor")
    )
    actuals = F.map_from_entries(F.collect_list(test_entry)).alias("actuals")
    trend_months = (
        n_months
        - 1
        + GROWTH_DAMPING * (1 - F.pow(GROWTH_DAMPING, month)) / (1 - GROWTH_DAMPING)
    )
    return (
        build_complete_year_vectors(
            index_df.where(F.col("valor") > 0),
            range(test_year - n_years, test_year),
            actuals,
        )
        .withColumn("logs", F.transform("vector", lambda value: F.log(value)))
        .withColumn(
            "growth",
            median(
                subtract(F.slice(logs, 13, n_months), F.slice(logs, 1, n_months - 12))
            )
            / 12,
        )
        .withColumn(
            "level",
            F.transform(logs, lambda value, position: value - growth * position),
        )
        .withColumn(
            "usual",
            F.transform(F.sequence(F.lit(0), F.lit(11)), compute_seasonal_median),
        )
        .withColumn(
            "shift",
            median(subtract(F.slice(detrended, -3, 3), F.slice(seasonal, -3, 3))),
        )
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .select(
            "entity",
            F.make_date(F.lit(test_year), month, F.lit(1)).alias("fecha"),
            F.try_element_at("actuals", month).alias("actual"),
            F.element_at("vector", -1).alias("naive"),
            F.exp(
                F.element_at(seasonal, month) + F.col("shift") + growth * trend_months
            ).alias("predicted"),
        )
    )


def inflation_forecast(
    spark: SparkSession, data_dir: str, test_year: int | None = None
) -> DataFrame:
    """Train a one-month-ahead inflation model on all entities and backtest on `test_year` (default: current year)."""
    return forecast_inflation(
        monthly_values(read_observations(spark, data_dir, IPC)),
        test_year or today().year,
    )


def imacec_forecast(
    spark: SparkSession,
    data_dir: str,
    test_year: int | None = None,
    look_back_years: int = SEASONAL_YEARS,
) -> DataFrame:
    """Forecast each activity index twelve months ahead from its own trend and seasonal pattern.

    Both are estimated from the `look_back_years` (at least two) before `test_year` (default: current year).
    """
    test_year = test_year or today().year
    recent_df = read_observations(spark, data_dir, IMACEC).where(
        F.col("fecha") >= date(test_year - look_back_years, 1, 1)
    )
    return forecast_activity(monthly_values(recent_df), test_year, look_back_years)
