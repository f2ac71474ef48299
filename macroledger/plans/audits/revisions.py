"""Revision history, point-in-time snapshots and reconciliation of published values."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from macroledger.functions.dates import utc_day
from macroledger.operators.latest import drop_invalid
from macroledger.operators.windows import Windows, apply_over_groups, so_far
from macroledger.plans.etl.upkeep import merge_revisions
from macroledger.settings import POINT_KEYS, RUN_DAY_OF_MONTH, SERIES_KEYS, today
from macroledger.sources.inputs import read_observations, read_stored_values


def build_value_versions(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive downloads with the same value for a date.

    Duplicate dates within a download are deduplicated, keeping the largest value.
    """

    def flag_last_in_download(window: WindowSpec) -> dict[str, Column]:
        return {
            "is_sighting": ~F.col("descargado_en").eqNullSafe(
                F.lead("descargado_en").over(window)
            )
        }

    def flag_changes(window: WindowSpec) -> dict[str, Column]:
        return {"changed": ~F.col("valor").eqNullSafe(F.lag("valor").over(window))}

    def close_versions(window: WindowSpec) -> dict[str, Column]:
        next_start = F.coalesce(F.lead("sighting").over(window), F.col("sightings") + 1)
        return {
            "known_until": F.lead("descargado_en").over(window),
            "n_sightings": next_start - F.col("sighting"),
        }

    def build_versions(points: DataFrame, windows: Windows) -> DataFrame:
        by_download = windows.numbered_by("sighting")
        by_version = windows.numbered_by("version_no")
        return (
            windows.nearby(points, flag_last_in_download, after=1)
            .where("is_sighting")
            .transform(windows.running_total, "sighting", F.lit(1))
            .transform(windows.overall, {"sightings": F.count("*")})
            .transform(by_download.nearby, flag_changes, before=1)
            .where("changed")
            .transform(by_download.running_total, "version_no", F.lit(1))
            .transform(by_version.nearby, close_versions, after=1)
        )

    history = apply_over_groups(
        drop_invalid(observations).drop("serie_id"),
        POINT_KEYS,
        ("descargado_en", "valor"),
        build_versions,
    )
    known_from = F.col("descargado_en").alias("known_from")
    return history.select(
        *POINT_KEYS, "version_no", "valor", known_from, "known_until", "n_sightings"
    )


def get_latest_as_of(observations: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Return each series' latest value as of each date, using only data downloaded by that date.

    Each row is assigned to the first as-of date on which it was known and then forward-filled, so the input
    is aggregated once rather than once per date.
    """
    as_of_dates = sorted(set(as_of_dates))
    known_on = F.col("known_on")
    first_as_of = F.coalesce(
        *(F.when(known_on <= day, F.lit(day)) for day in as_of_dates)
    )
    window = Window.partitionBy(*SERIES_KEYS).orderBy("since")

    def is_effective_on(day: Column) -> Column:
        return (day >= F.col("since")) & F.coalesce(day < F.col("until"), F.lit(True))

    return (
        drop_invalid(observations)
        .withColumn("known_on", F.greatest("fecha", utc_day("descargado_en")))
        .where(known_on <= as_of_dates[-1])
        .groupBy(*SERIES_KEYS, first_as_of.alias("since"))
        .agg(F.max(F.struct("fecha", "descargado_en", "valor")).alias("latest"))
        .withColumns(
            {
                "latest": F.max("latest").over(so_far(window)),
                "until": F.lead("since").over(window),
            }
        )
        .select(
            F.explode(F.filter(F.lit(as_of_dates), is_effective_on)).alias("as_of"),
            *SERIES_KEYS,
            "latest.fecha",
            "latest.valor",
            "latest.descargado_en",
        )
    )


def compute_release_statistics(observations: DataFrame) -> DataFrame:
    """Compute revision and release delay statistics per series, excluding dates from the initial download."""
    # Negating the value makes the minimum pick the earliest download's largest value.
    earliest = F.min(F.struct("descargado_en", (-F.col("valor")).alias("negated")))
    latest = F.max(F.struct("descargado_en", "valor"))
    points = (
        drop_invalid(observations)
        .groupBy(*POINT_KEYS)
        .agg(
            earliest["descargado_en"].alias("released_at"),
            F.abs(latest["valor"] + earliest["negated"]).alias("revision"),
        )
    )
    return (
        points.withColumn(
            "backfilled_at", F.min("released_at").over(Window.partitionBy(*SERIES_KEYS))
        )
        .where(F.col("released_at") > F.col("backfilled_at"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("n_releases"),
            F.count_if(F.col("revision") != 0).alias("n_revised"),
            F.avg("revision").alias("mean_abs_revision"),
            F.max("revision").alias("max_abs_revision"),
            F.median(F.datediff(utc_day("released_at"), "fecha")).alias(
                "median_delay_days"
            ),
        )
    )


def reconcile(stored: DataFrame, observations: DataFrame) -> DataFrame:
    """Count the dates in each stored series that match the source, differ from it, or exist on one side only."""
    action = F.col("action")
    downloaded = F.col("downloaded")
    inserted = action == "inserted"
    updated = action == "updated"
    unchanged = action == "kept"
    high_water_mark = F.max(F.when(~inserted, F.col("fecha"))).over(
        Window.partitionBy(*SERIES_KEYS)
    )
    return (
        merge_revisions(stored, observations)
        .withColumn("mark", high_water_mark)
        .dropna(subset="mark")
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count_if(unchanged & downloaded).alias("n_equal"),
            F.count_if(updated).alias("n_revised"),
            F.count_if(~downloaded).alias("n_only_stored"),
            F.count_if(inserted & (F.col("fecha") < F.col("mark"))).alias(
                "n_backfilled"
            ),
            F.count_if(inserted & (F.col("fecha") > F.col("mark"))).alias("n_pending"),
            F.max(
                F.when(updated, F.abs(F.col("valor") - F.col("previous_valor")))
            ).alias("max_abs_diff"),
        )
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated downloads into a version history for each observation, with validity intervals."""
    return build_value_versions(read_observations(spark, data_dir))


def kpis_as_known(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Reconstruct each series' latest value as of each monthly run day of `year` (default: the current year)."""
    run_days = [
        date(year or today().year, month, RUN_DAY_OF_MONTH) for month in range(1, 13)
    ]
    return get_latest_as_of(read_observations(spark, data_dir), run_days)


def revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and size of revisions to first releases, and the release delay of new dates."""
    return compute_release_statistics(read_observations(spark, data_dir))


def reconcile_stored_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the revisions and backfills that append-only loads never pick up."""
    return reconcile(
        read_stored_values(spark, data_dir), read_observations(spark, data_dir)
    )
