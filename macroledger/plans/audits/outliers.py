"""Detection of spikes and stale values, which date-only validation does not catch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.functions.numbers import sorted_median
from macroledger.operators.latest import date_window, current_values
from macroledger.operators.windows import Windows, so_far
from macroledger.settings import DAILY_INDICATORS, POINT_KEYS, SERIES_KEYS
from macroledger.sources.files import materialize_in_small_tasks
from macroledger.sources.inputs import read_observations


def sorted_neighbours(offsets: range) -> Column:
    """Return a sorted array of the values at the given row offsets within a series, skipping out-of-range offsets."""
    values = [
        (
            F.lead("valor", offset).over(date_window(*SERIES_KEYS))
            if offset
            else F.col("valor")
        )
        for offset in offsets
    ]
    return F.sort_array(F.array_compact(F.array(*values)))


def find_spikes(
    values: DataFrame, window_radius: int = 5, tolerance: float = 0.5
) -> DataFrame:
    """Find values whose relative deviation from the rolling median (`local_median`) exceeds `tolerance`.

    The window covers each row and `window_radius` rows on either side. Expects one row per series and date.
    """
    median = F.col("local_median")
    return (
        values.withColumn(
            "nearby", sorted_neighbours(range(-window_radius, window_radius + 1))
        )
        .select(
            *POINT_KEYS, "valor", sorted_median(F.col("nearby")).alias("local_median")
        )
        .where(F.abs(F.col("valor") - median) > tolerance * F.abs(median))
    )


def find_constant_runs(values: DataFrame, min_rows: int) -> DataFrame:
    """Find maximal runs of at least `min_rows` consecutive equal values. Expects one row per series and date.

    `share_of_series` is the fraction of the series in the run, which distinguishes a pegged rate from a stale feed.
    """
    series_window = date_window(*SERIES_KEYS)
    return (
        Windows(SERIES_KEYS, ("fecha",))
        .overall(values, {"series_rows": F.count("*"), "series_end": F.max("fecha")})
        .withColumn("moved", F.col("valor") != F.lag("valor").over(series_window))
        .withColumn("run", F.count_if("moved").over(so_far(series_window)))
        # Most rows form single-row runs. Filter them out early so they do not each add a group to the aggregation.
        .withColumn(
            "alone",
            F.col("moved") & (F.col("valor") != F.lead("valor").over(series_window)),
        )
        .where(~F.col("alone").eqNullSafe(True) | F.lit(min_rows <= 1))
        .groupBy(*SERIES_KEYS, "run")
        .agg(
            F.min("fecha").alias("first_date"),
            F.max("fecha").alias("last_date"),
            F.max("valor").alias("valor"),
            F.count("*").alias("n_rows"),
            (F.count("*") / F.max("series_rows")).alias("share_of_series"),
            (F.max("fecha") == F.max("series_end")).alias("ongoing"),
        )
        .where(F.col("n_rows") >= min_rows)
        .drop("run")
    )


def value_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily values that deviate from the rolling median by more than 50%, such as misplaced decimal points."""
    return find_spikes(
        current_values(read_observations(spark, data_dir, *DAILY_INDICATORS))
    )


def frozen_values(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """Find runs of repeated values in daily series, which can indicate that a source has stopped updating."""
    values = current_values(read_observations(spark, data_dir, *DAILY_INDICATORS))
    return materialize_in_small_tasks(find_constant_runs(values, min_rows))
