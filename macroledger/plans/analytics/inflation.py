"""Inflation metrics: rates from index levels, compounded rates and cross-economy rankings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.functions.dates import calendar_parts
from macroledger.functions.numbers import (
    exact_sum,
    combine_partial_sums,
    split_sum_terms,
)
from macroledger.operators.hot_keys import HotKeys
from macroledger.operators.latest import (
    date_window,
    month_window,
    current_values,
    monthly_panel,
    monthly_values,
    with_month_number,
)
from macroledger.operators.measures import pct_change, rolling_sum
from macroledger.operators.windows import (
    SplitWindows,
    Windows,
    apply_over_groups,
    so_far,
)
from macroledger.settings import IMACEC, IPC, IPC_INDEX, UNEMPLOYMENT
from macroledger.sources.files import materialize
from macroledger.sources.files import materialize
from macroledger.sources.inputs import read_observations


def compute_rates_from_levels(levels: DataFrame) -> DataFrame:
    """Compute the row-over-row percent change and its 12-row rolling sum. Expects one level per entity and date."""
    entity_window = date_window("entity")
    return (
        levels.select("entity", "fecha", F.col("valor").alias("indice"))
        .withColumn(
            "variacion_mensual",
            pct_change(rows=1, places=4).compute(F.col("indice"), entity_window),
        )
        .withColumn(
            "variacion_anual",
            rolling_sum(rows=12, places=2).compute(
                F.col("variacion_mensual"), entity_window
            ),
        )
    )


def compound_rates(rates: DataFrame) -> DataFrame:
    """Compound monthly rates year to date, and over the trailing 12 calendar months when none is missing."""
    growth = F.product(1 + F.col("valor") / 100)
    ytd_window = so_far(month_window("entity", "anio"))
    trailing_12m = month_window("entity").rangeBetween(-11, 0)
    return (
        with_month_number(rates)
        .withColumn("anio", F.year("fecha"))
        .select(
            "entity",
            "fecha",
            F.col("valor").alias("variacion_mensual"),
            ((growth.over(ytd_window) - 1) * 100).alias("year_to_date_pct"),
            F.when(
                F.count("*").over(trailing_12m) == 12,
                (growth.over(trailing_12m) - 1) * 100,
            ).alias("twelve_month_pct"),
        )
    )


def compute_rolling_12m_sums(rates: DataFrame) -> DataFrame:
    """Compute exact rolling sums over 12 calendar months, keeping only months with a complete window."""
    trailing_12m = month_window("entity").rangeBetween(-11, 0)
    total = combine_partial_sums(
        *(F.sum(term).over(trailing_12m) for term in split_sum_terms(F.col("valor")))
    )
    return (
        with_month_number(rates)
        .withColumns(
            {"months": F.count("*").over(trailing_12m), "inflacion_12m": total}
        )
        .where(F.col("months") == 12)
        .select("fecha", "entity", "inflacion_12m")
    )


def rank_within_month(rolling_sums: DataFrame) -> DataFrame:
    """Rank entities by `inflacion_12m` descending within each month, and add the month's entity count and median.

    Rank and median come from cumulative counts over a month's distinct values, so no task has to hold all entities.
    """
    value, frequency, cum_count, total = (
        F.col(name) for name in ("inflacion_12m", "entities", "through", "n_entities")
    )

    def value_at(position: Column) -> Column:
        return F.max(
            F.when((cum_count - frequency < position) & (position <= cum_count), value)
        )

    def add_rank_stats(df: DataFrame, windows: Windows) -> DataFrame:
        median_bounds = {
            "lower": value_at(F.ceil(total / 2)),
            "upper": value_at(F.floor(total / 2) + 1),
        }
        value_counts = (
            df.groupBy("fecha", "inflacion_12m")
            .agg(F.count("*").alias("entities"))
            .transform(windows.running_total, "through", frequency)
            .transform(windows.overall, {"n_entities": F.sum(frequency)})
            .transform(windows.overall, median_bounds)
        )
        if not isinstance(windows, SplitWindows):
            return df.join(value_counts, ["fecha", "inflacion_12m"])
        # If a month is too large for one task, a group of tied entities may be too, so handle skew in the join.
        join_key = F.struct("fecha", "inflacion_12m")
        keyed_counts = materialize(
            value_counts.withColumn("rung", join_key).drop("fecha", "inflacion_12m")
        )
        hot_keys = HotKeys.of(keyed_counts, "rung", "entities")
        return hot_keys.join(
            df.withColumn("rung", join_key), keyed_counts, F.col("entity")
        ).drop("rung")

    ranking = (total - cum_count + 1).alias("ranking")
    median = ((F.col("lower") + F.col("upper")) / 2).alias("median_12m")
    ranked = apply_over_groups(
        rolling_sums, ("fecha",), ("inflacion_12m",), add_rank_stats
    )
    return ranked.select("fecha", "entity", value, ranking, total, median)


def aggregate_by_quarter(observations: DataFrame) -> DataFrame:
    """Compute total inflation, mean activity and the latest unemployment rate per entity and quarter."""
    ipc, imacec = F.col("ipc"), F.col("imacec")
    panel = monthly_panel(
        observations, {"ipc": IPC, "imacec": IMACEC, "desempleo": UNEMPLOYMENT}
    )
    return panel.groupBy("entity", *calendar_parts(("anio", "trimestre"))).agg(
        exact_sum(ipc).alias("ipc_trimestral"),
        F.count(ipc).alias("ipc_meses"),
        F.try_divide(exact_sum(imacec), F.count(imacec)).alias("imacec_promedio"),
        F.count(imacec).alias("imacec_meses"),
        F.max_by(
            "desempleo", F.when(F.col("desempleo").isNotNull(), F.col("fecha"))
        ).alias("tasa_desempleo"),
    )


def ipc_from_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive monthly and annual inflation from a price index that is published as levels."""
    return compute_rates_from_levels(
        current_values(read_observations(spark, data_dir, IPC_INDEX))
    )


def compounded_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date and 12-month inflation by compounding monthly rates instead of summing them."""
    return compound_rates(monthly_values(read_observations(spark, data_dir, IPC)))


def inflation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all entities by 12-month inflation each month, and include the median across entities."""
    return rank_within_month(
        materialize(
            compute_rolling_12m_sums(
                monthly_values(read_observations(spark, data_dir, IPC))
            )
        )
    )


def quarterly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize inflation, activity and unemployment by quarter."""
    return aggregate_by_quarter(read_observations(spark, data_dir))
