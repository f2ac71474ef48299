"""Monthly index analytics: year-over-year change, rebasing, contraction periods, seasonal adjustment and trend.

The functions that take a DataFrame expect one row per series and month.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroledger.functions.numbers import percent_change, round_half_even
from macroledger.operators.latest import (
    month_window,
    monthly_values,
    lag_months,
    with_month_number,
)
from macroledger.operators.smoothing import hodrick_prescott
from macroledger.settings import IMACEC, IPC_INDEX, POINT_KEYS, SERIES_KEYS
from macroledger.sources.inputs import read_observations

BASE_YEAR = 2018

# The standard Hodrick-Prescott smoothing parameter (lambda) for monthly data (Ravn and Uhlig, 2002).
MONTHLY_SMOOTHNESS = 129_600


def with_annual_change(index_df: DataFrame) -> DataFrame:
    """Add `year_ago`, the value for the same month of the previous year, and the year-over-year percent `change`."""
    return (
        with_month_number(index_df)
        .withColumn("year_ago", lag_months("valor", 12, month_window("entity")))
        .withColumn("change", percent_change(F.col("valor"), F.col("year_ago")))
    )


def rebase(index_df: DataFrame, base_year: int) -> DataFrame:
    """Scale each series so that the base year averages 100. A series needs all twelve months of that year."""
    window = Window.partitionBy(*SERIES_KEYS)
    base_year_value = F.when(F.year("fecha") == base_year, F.col("valor"))
    base_mean = F.when(
        F.count(base_year_value).over(window) == 12, F.avg(base_year_value).over(window)
    )
    with_base_df = index_df.select(*POINT_KEYS, "valor", base_mean.alias("base_value"))
    return with_base_df.withColumn("rebased", F.try_divide("valor", "base_value") * 100)


def find_contractions(index_df: DataFrame) -> DataFrame:
    """Return each entity's maximal periods of consecutive months with a negative year-over-year change."""
    contraction_df = with_annual_change(index_df.where(F.col("valor") > 0)).where(
        F.col("change") < 0
    )
    # Gaps and islands: month number minus row number is constant across consecutive months.
    period_id = F.col("month_number") - F.row_number().over(month_window("entity"))
    return (
        contraction_df.withColumn("spell", period_id)
        .groupBy("entity", "spell")
        .agg(
            F.min("fecha").alias("first_month"),
            F.max("fecha").alias("last_month"),
            F.count("*").alias("n_months"),
            F.min("change").alias("worst_pct"),
        )
        .drop("spell")
    )


def seasonally_adjust(index_df: DataFrame) -> DataFrame:
    """Seasonally adjust each entity's positive values using classical multiplicative decomposition."""
    value = F.col("valor")
    monthly_ratio = F.col("monthly_ratio")
    window_13m = month_window("entity").rangeBetween(-6, 6)
    window_11m = month_window("entity").rangeBetween(-5, 5)
    centred_mean = (F.sum(value).over(window_13m) + F.sum(value).over(window_11m)) / 24
    by_entity = Window.partitionBy("entity")
    by_calendar_month = Window.partitionBy("entity", "mes")
    dedup_ratio = F.when(F.col("fecha") == F.col("first_year"), monthly_ratio)
    factor = F.when(
        F.count(dedup_ratio).over(by_entity) == 12,
        monthly_ratio / F.avg(dedup_ratio).over(by_entity),
    )
    return (
        with_month_number(index_df.where(value > 0))
        .withColumns(
            {
                "trend": F.when(F.count("*").over(window_13m) == 13, centred_mean),
                "mes": F.month("fecha"),
            }
        )
        .withColumns(
            {
                "monthly_ratio": F.avg(F.try_divide(value, "trend")).over(
                    by_calendar_month
                ),
                "first_year": F.min("fecha").over(by_calendar_month),
            }
        )
        .select(
            "entity",
            "fecha",
            value.alias("indice_imacec"),
            "trend",
            factor.alias("seasonal_factor"),
        )
        .withColumn("adjusted", F.try_divide("indice_imacec", "seasonal_factor"))
    )


def long_run_trend(
    index_df: DataFrame, smoothness: float = MONTHLY_SMOOTHNESS, min_months: int = 12
) -> DataFrame:
    """Compute the Hodrick-Prescott trend of each entity's positive values for every month from first to last."""

    def pad_missing_months(point: Column, i: Column) -> Column:
        gap_months = F.coalesce(
            point["month_number"] - F.get("points", i - 1)["month_number"] - 1, F.lit(0)
        )
        return F.array_append(
            F.array_repeat(F.lit(None).cast("double"), gap_months), point["valor"]
        )

    points = F.sort_array(F.collect_list(F.struct("month_number", "valor")))
    return (
        with_month_number(index_df.where(F.col("valor") > 0))
        .groupBy("entity")
        .agg(F.min("fecha").alias("start"), points.alias("points"))
        .where(F.array_size("points") >= min_months)
        .select(
            "entity",
            "start",
            F.flatten(F.transform("points", pad_missing_months)).alias("indice_imacec"),
        )
        .withColumn("trend", hodrick_prescott("indice_imacec", smoothness))
        .select(
            "entity",
            "start",
            F.posexplode(F.arrays_zip("indice_imacec", "trend")).alias(
                "offset", "month"
            ),
        )
        .select("entity", F.add_months("start", "offset").alias("fecha"), "month.*")
    )


def _read_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_values(read_observations(spark, data_dir, IMACEC))


def imacec_calendar_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the activity index's year-over-year change, matching on calendar month to stay correct across gaps."""
    return with_annual_change(_read_monthly_activity(spark, data_dir)).select(
        "entity",
        "fecha",
        F.col("valor").alias("indice_imacec"),
        F.col("year_ago").alias("indice_anterior"),
        round_half_even(F.col("change"), 2).alias("variacion_anual_pct"),
    )


def rebase_index(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Rebase all activity and price indices to a common base year, so that entities can be compared."""
    return rebase(
        monthly_values(read_observations(spark, data_dir, IMACEC, IPC_INDEX)), base_year
    )


def find_contraction_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods of consecutive months in which activity declined year over year."""
    return find_contractions(_read_monthly_activity(spark, data_dir))


def imacec_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust each activity index, so that consecutive months can be compared."""
    return seasonally_adjust(_read_monthly_activity(spark, data_dir))


def imacec_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the long-run trend of each activity index, interpolating over missing months."""
    return long_run_trend(_read_monthly_activity(spark, data_dir))
