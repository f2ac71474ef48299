"""Calendar-based (not row-based) operations on daily series: rolling means, forward fill and as-of conversion.

The functions that take a DataFrame expect one row per series and date.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroledger.operators.latest import date_window, current_values
from macroledger.settings import DAILY_INDICATORS, DOLAR, SERIES_KEYS, UF
from macroledger.sources.inputs import read_observations


def with_rolling_calendar_mean(df: DataFrame, days: int) -> DataFrame:
    """Add each series' rolling count (`n_obs`) and `mean` over the last `days` calendar days."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy("day").rangeBetween(1 - days, 0)
    daily_df = df.withColumn("day", F.unix_date("fecha"))
    return daily_df.withColumns(
        {"n_obs": F.count("*").over(window), "mean": F.avg("valor").over(window)}
    ).drop("day")


def forward_fill_daily(df: DataFrame) -> DataFrame:
    """Expand each series to one row per day from its first date to its last, forward-filling missing days."""
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("fecha").over(date_window(*SERIES_KEYS)), 1), "fecha"
    )
    return (
        df.select(
            *SERIES_KEYS,
            "valor",
            F.col("fecha").alias("source_date"),
            fill_end_date.alias("until")
        )
        .select(
            *SERIES_KEYS,
            F.explode(F.sequence("source_date", "until")).alias("fecha"),
            "valor",
            "source_date"
        )
        .withColumn("is_filled", F.col("fecha") != F.col("source_date"))
    )


def convert_at_asof_rate(
    df: DataFrame, indicator: str, rate_indicator: str
) -> DataFrame:
    """Return an indicator's values, `converted` at the entity's latest positive `rate` on or before each date.

    Both series share one window, whose frame includes all rows with the same date, so no join is needed.
    """
    is_valid_rate = (F.col("indicador") == rate_indicator) & (F.col("valor") > 0)
    asof_columns = {
        name: F.last(F.when(is_valid_rate, F.col(source)), ignorenulls=True).over(
            date_window("entity")
        )
        for name, source in (("rate_date", "fecha"), ("rate", "valor"))
    }
    with_rate_df = df.withColumns(asof_columns).where(F.col("indicador") == indicator)
    return with_rate_df.withColumn("converted", F.col("valor") / F.col("rate"))


def dolar_calendar_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average of the exchange rate over 30 calendar days rather than 30 rows."""
    means_df = with_rolling_calendar_mean(
        current_values(read_observations(spark, data_dir, DOLAR)), days=30
    )
    return means_df.select(
        "entity",
        "fecha",
        F.col("valor").alias("valor_dolar"),
        "n_obs",
        F.col("mean").alias("promedio_30d"),
    )


def daily_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the daily series over weekends, holidays and other gaps."""
    return forward_fill_daily(
        current_values(read_observations(spark, data_dir, *DAILY_INDICATORS))
    )


def uf_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the daily unit of account (UF) to dollars at the latest exchange rate as of each date."""
    return convert_at_asof_rate(
        current_values(read_observations(spark, data_dir, UF, DOLAR)), UF, DOLAR
    ).select(
        "entity",
        "fecha",
        F.col("valor").alias("valor_uf"),
        "rate_date",
        F.col("rate").alias("valor_dolar"),
        F.col("converted").alias("uf_en_dolares"),
    )
