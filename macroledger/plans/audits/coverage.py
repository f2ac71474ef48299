"""Series coverage audits: skipped series, high-water marks, gap detection and request planning."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroledger.catalog import Catalog, lookup_literal
from macroledger.operators.latest import (
    date_window,
    current_values,
    drop_invalid,
    is_valid_observation,
    date_window_desc,
    top_rows,
)
from macroledger.operators.marks import high_water_marks
from macroledger.operators.windows import Windows, so_far
from macroledger.settings import HISTORY_START, POINT_KEYS, SERIES_KEYS, today
from macroledger.sources.files import materialize_in_small_tasks
from macroledger.sources.inputs import (
    read_stored_values_or_empty,
    read_observations,
    read_stored_values,
)


def _reindex_to_expected_series(
    series_stats: DataFrame, indicators: Collection[str]
) -> DataFrame:
    """Return one row per input entity and expected indicator, with nulls for missing series."""
    details = F.struct(
        *(name for name in series_stats.columns if name not in SERIES_KEYS)
    )
    map_entry = F.when(
        F.col("indicador").isin(*indicators), F.struct("indicador", details)
    )
    return (
        series_stats.groupBy("entity")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("present"))
        .withColumn(
            "indicador", F.explode(F.lit(list(indicators)).cast("array<string>"))
        )
        .withColumn("details", F.try_element_at("present", "indicador"))
        .select(*SERIES_KEYS, "details.*")
    )


def find_unloadable_series(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Find downloaded series that lack a catalog entry, transform or table, with their row and download counts."""
    return (
        observations.where(~F.col("indicador").isin(*catalog.loadable))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("descargado_en").alias("n_downloads"),
        )
        .select(
            *SERIES_KEYS, catalog.skip_reason().alias("reason"), "n_rows", "n_downloads"
        )
    )


def compute_series_lag(stored: DataFrame, catalog: Catalog, as_of: date) -> DataFrame:
    """Compute the high-water mark and `days_behind` of every expected series, including those not yet loaded."""
    return (
        _reindex_to_expected_series(high_water_marks(stored), catalog.tables)
        .fillna({"stored_rows": 0})
        .withColumn("days_behind", F.datediff(F.lit(as_of), "mark").cast("bigint"))
    )


def plan_incremental_requests(
    stored: DataFrame, catalog: Catalog, as_of: date
) -> DataFrame:
    """Plan the shortest date range per stale series that includes the full lookback window for its new rows."""
    # A profile that needs no lookback still resumes from its last stored date instead of refetching everything.
    lookback_rows = {
        name: max(profile.history_rows, 1) for name, profile in catalog.loadable.items()
    }
    # Keep invalid rows with a null date, so that entities with only invalid rows are still included in the plan.
    dates = stored.select(
        *SERIES_KEYS, F.when(is_valid_observation(), F.col("fecha")).alias("fecha")
    ).distinct()
    start_dates = (
        top_rows(
            dates,
            date_window_desc(*SERIES_KEYS),
            max(lookback_rows.values(), default=1),
            "recency",
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max("fecha").alias("last_date"),
            F.max(
                F.when(
                    F.col("recency") == lookup_literal(lookback_rows, dtype="int"),
                    F.col("fecha"),
                )
            ).alias("date_start"),
        )
    )
    return (
        _reindex_to_expected_series(start_dates, lookback_rows)
        .where(F.col("last_date").isNull() | (F.col("last_date") < as_of))
        .select(
            *SERIES_KEYS,
            catalog.code_of_indicator().alias("serie_id"),
            F.coalesce("date_start", F.lit(HISTORY_START)).alias("date_start"),
            F.lit(as_of).alias("date_end"),
        )
    )


def find_missing_periods(stored: DataFrame, catalog: Catalog) -> DataFrame:
    """Find pairs of consecutive stored dates with missing periods between them, according to the series' profile."""
    counters = {
        name: p.periods_between
        for name, p in catalog.profiles.items()
        if p.periods_between
    }
    prev_date = F.col("last_before")
    next_date = F.col("first_after")
    counts = [
        F.when(F.col("indicador") == name, count_fn(prev_date, next_date))
        for name, count_fn in counters.items()
    ]
    return (
        drop_invalid(stored)
        .where(F.col("indicador").isin(*counters))
        .select(*POINT_KEYS)
        .distinct()
        .withColumn("last_before", F.lag("fecha").over(date_window(*SERIES_KEYS)))
        .select(*SERIES_KEYS, "last_before", F.col("fecha").alias("first_after"))
        .withColumn("n_missing", F.coalesce(*counts, F.lit(0)).cast("bigint"))
        .where(F.col("n_missing") > 0)
    )


def backfill_requests(
    stored: DataFrame, catalog: Catalog, join_within_days: int
) -> DataFrame:
    """Return the date ranges needed to backfill all gaps from `find_missing_periods`.

    Gaps at most `join_within_days` apart are merged, since an extra request costs more than refetching a few rows.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("last_before")
    starts_new_request = (
        F.datediff("last_before", F.lag("first_after").over(series_window))
        > join_within_days
    )
    return (
        find_missing_periods(stored, catalog)
        .withColumn("apart", starts_new_request)
        .withColumn("request", F.count_if("apart").over(so_far(series_window)))
        .groupBy(*SERIES_KEYS, "request")
        .agg(
            catalog.code_of_indicator().alias("serie_id"),
            F.date_add(F.min("last_before"), 1).alias("date_start"),
            F.date_sub(F.max("first_after"), 1).alias("date_end"),
            F.count("*").alias("n_gaps"),
            F.sum("n_missing").alias("n_missing"),
        )
        .drop("request")
    )


def get_first_values(observations: DataFrame, count: int) -> DataFrame:
    """Return the earliest `count` current values per series, with a zero-based position and the series' row count."""
    with_counts = Windows(SERIES_KEYS, ("fecha",)).overall(
        current_values(observations), {"total_rows": F.count("*")}
    )
    first_rows = top_rows(with_counts, date_window(*SERIES_KEYS), count)
    return first_rows.select(
        *SERIES_KEYS, (F.col("rank") - 1).alias("pos"), "fecha", "valor", "total_rows"
    )


def skipped_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downloaded series that cannot be loaded, with the skip reason."""
    return find_unloadable_series(
        read_observations(spark, data_dir), Catalog.read(spark, data_dir)
    )


def high_water_mark(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report the latest stored date of every expected series and its lag in days."""
    return compute_series_lag(
        read_stored_values_or_empty(spark, data_dir),
        Catalog.read(spark, data_dir),
        as_of or today(),
    )


def plan_next_requests(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Plan a minimal incremental download per series, instead of refetching its whole history."""
    stored = read_stored_values(spark, data_dir)
    catalog = Catalog.read(spark, data_dir)
    return materialize_in_small_tasks(
        plan_incremental_requests(stored, catalog, as_of or today())
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing periods in stored series, which silently misalign row-based windows."""
    return find_missing_periods(
        read_stored_values(spark, data_dir), Catalog.read(spark, data_dir)
    )


def plan_backfill_requests(
    spark: SparkSession, data_dir: str, join_within_days: int = 31
) -> DataFrame:
    """Plan backfill requests covering every gap in the stored series, merging nearby gaps."""
    return backfill_requests(
        read_stored_values(spark, data_dir),
        Catalog.read(spark, data_dir),
        join_within_days,
    )


def series_preview(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the first `count` observations and the row count of every series."""
    return get_first_values(read_observations(spark, data_dir), count)
