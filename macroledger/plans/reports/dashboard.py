"""Dashboard reports over the stored series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.functions.dates import month_start
from macroledger.functions.numbers import (
    combine_partial_sums,
    percent_change,
    split_sum_terms,
)
from macroledger.operators.latest import (
    month_window,
    lag_months,
    deduplicate_by_date,
    with_month_number,
)
from macroledger.plans.reports.definitions import report
from macroledger.settings import DAILY_INDICATORS, SERIES_KEYS, today
from macroledger.sources.inputs import read_stored_values

GRAINS = ("month", "quarter", "year")


def summarize_trailing_months(
    stored: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the monthly summary starting 12 months before `as_of` (default: today in UTC), newest first."""
    as_of = as_of or today()
    # Only the monthly series need their earlier history, so the scan can skip nearly all daily rows.
    is_recent = F.col("fecha") >= F.add_months(month_start(F.lit(as_of)), -12)
    filtered = stored.where(is_recent | ~F.col("indicador").isin(*DAILY_INDICATORS))
    return report("vw_ultimos_13_meses", filtered, as_of)


def compute_period_stats(stored: DataFrame) -> DataFrame:
    """Compute the first, last, minimum, maximum and mean value of each series per month, quarter and year."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("month", grain).alias("period_start")
        )
        for grain in GRAINS
    ]
    exact_term, large_term = split_sum_terms(F.col("valor"))
    # Pre-aggregate by month to avoid exploding every daily row once per grain.
    monthly_stats = (
        deduplicate_by_date(stored)
        .groupBy(*SERIES_KEYS, month_start().alias("month"))
        .agg(
            F.count("*").alias("n_obs"),
            F.min_by("valor", "fecha").alias("opening"),
            F.max_by("valor", "fecha").alias("closing"),
            F.min("valor").alias("minimum"),
            F.max("valor").alias("maximum"),
            F.sum(exact_term).alias("exact_total"),
            F.sum(large_term).alias("huge_total"),
        )
    )
    total = combine_partial_sums(F.sum("exact_total"), F.sum("huge_total"))
    return (
        monthly_stats.select("*", F.inline(F.array(*periods)))
        .groupBy(*SERIES_KEYS, "grain", "period_start")
        .agg(
            F.sum("n_obs").alias("n_obs"),
            F.min_by("opening", "month").alias("opening"),
            F.max_by("closing", "month").alias("closing"),
            F.min("minimum").alias("minimum"),
            F.max("maximum").alias("maximum"),
            (total / F.sum("n_obs")).alias("mean"),
        )
    )


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inflation, activity, and the month-end unit of account (UF) and exchange rate for each month."""
    return report("vw_resumen_mensual", read_stored_values(spark, data_dir))


def last_13_months(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the monthly summary for the month of `as_of` (default: today) and the previous 12, newest first."""
    return summarize_trailing_months(read_stored_values(spark, data_dir), as_of)


def uf_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean, minimum, maximum and range of the UF."""
    return report("vw_uf_anual", read_stored_values(spark, data_dir))


def annual_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of monthly inflation rates (not compounded) and the row count per calendar year."""
    return report("vw_ipc_acumulado_anual", read_stored_values(spark, data_dir))


def dolar_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean, minimum and maximum of the exchange rate."""
    return report("vw_dolar_mensual", read_stored_values(spark, data_dir))


def uf_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UF value on the last observed day of each month."""
    return report("vw_uf_mensual", read_stored_values(spark, data_dir))


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored value of every series."""
    return report("vw_kpis_actuales", read_stored_values(spark, data_dir))


def dolar_mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percent change in the monthly mean exchange rate from the previous calendar month."""
    current = F.col("dolar_promedio")
    previous = F.col("dolar_anterior")
    return (
        with_month_number(dolar_monthly_stats(spark, data_dir))
        .withColumn("dolar_anterior", lag_months(current, 1, month_window("entity")))
        .select(
            "entity",
            "fecha",
            current,
            previous,
            (F.try_divide(current - previous, previous) * 100).alias(
                "variacion_mom_pct"
            ),
        )
    )


def uf_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year percent change in each month-end UF value."""
    current = F.col("uf_fin_mes")
    previous = F.col("uf_anio_anterior")
    return (
        with_month_number(uf_month_end(spark, data_dir))
        .withColumnRenamed("valor_uf", "uf_fin_mes")
        .withColumn("uf_anio_anterior", lag_months(current, 12, month_window("entity")))
        .select(
            "entity",
            "anio",
            "mes",
            current,
            previous,
            percent_change(current, previous).alias("variacion_anual_pct"),
        )
    )


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drill-down table: every stored series aggregated by month, quarter and year."""
    return compute_period_stats(read_stored_values(spark, data_dir))
