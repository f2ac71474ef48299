"""Approximate quantiles and distinct counts over all downloads, using bounded-memory sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroledger.functions.dates import calendar_parts, month_start, utc_day
from macroledger.functions.numbers import percent_change
from macroledger.operators.latest import date_window, current_values
from macroledger.operators.windows import so_far
from macroledger.settings import DAILY_INDICATORS, SERIES_KEYS
from macroledger.sources.inputs import read_observations

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 5_000

# Each HyperLogLog sketch has 2**SKETCH_BITS buckets, giving a standard error of 0.8%.
SKETCH_BITS = 14


def compute_change_quantiles(values: DataFrame) -> DataFrame:
    """Estimate row-over-row percent change quantiles per indicator and year. Expects one row per series and date."""
    change = percent_change(
        F.col("valor"), F.lag("valor").over(date_window(*SERIES_KEYS))
    )
    quantiles = F.percentile_approx(
        "change", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        values.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .groupBy("indicador", *calendar_parts(["anio"]))
        .agg(
            F.count("*").alias("n_changes"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_refetch_overlap(observations: DataFrame) -> DataFrame:
    """Count fetched rows and estimate distinct data points per indicator and download month."""
    sketch = F.hll_sketch_agg(F.xxhash64("fecha", "entity"), SKETCH_BITS)
    cumulative_window = so_far(
        Window.partitionBy("indicador").orderBy("download_month")
    )
    return (
        observations.where(F.col("fecha").isNotNull())
        .groupBy(
            "indicador", month_start(utc_day("descargado_en")).alias("download_month")
        )
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
        .withColumn("distinct_points", F.hll_sketch_estimate("sketch"))
        .withColumn(
            "distinct_points_so_far",
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)),
        )
        .drop("sketch")
    )


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and extreme daily changes across all entities, as a basis for outlier thresholds."""
    return compute_change_quantiles(
        current_values(read_observations(spark, data_dir, *DAILY_INDICATORS))
    )


def approx_refetch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of the data fetched each month duplicates earlier downloads."""
    return estimate_refetch_overlap(read_observations(spark, data_dir))
