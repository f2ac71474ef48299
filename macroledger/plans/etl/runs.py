"""End-to-end pipeline runs: load landed responses into the curated tables and report each response's status."""

import logging
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.catalog import Catalog
from macroledger.functions.dates import utc_day
from macroledger.operators.enrichment import find_failing_profiles, mark_failed
from macroledger.plans.etl.load import (
    TABLE_ROW_COLUMNS,
    Downloads,
    TableHook,
    load_downloads,
    open_warehouse,
    open_seeded_warehouse,
)
from macroledger.session import small_tasks, repartition_small_input
from macroledger.settings import HISTORY_START, INITIAL_LOAD_START, SERIES_KEYS, today
from macroledger.sources.files import keeps_files, materialize
from macroledger.sources.inputs import read_input
from macroledger.sources.responses import (
    FAILED_STATUSES,
    classify_responses,
    with_points,
)
from macroledger.sources.snapshots import run_stamp
from macroledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RESPONSE_ORDER = ("descargado_en", "request_id")


@dataclass(frozen=True)
class RunResult:
    """Result of a pipeline run. `status` is 'ok' or 'error'; `outcomes` and `appended` are set only on success.

    `errors` holds the error message for each indicator that was skipped because its profile raised.
    """

    status: str
    message: str
    outcomes: DataFrame | None = None
    appended: DataFrame | None = None
    failure: Exception | None = None
    errors: dict[str, str] = field(default_factory=dict)

    def or_raise(self) -> "RunResult":
        """Return this result, or re-raise the exception if the run failed."""
        if self.failure:
            raise self.failure
        return self

    def summary(self) -> DataFrame:
        """Return the status, row count and date range of each series' latest response, plus the run's `new_rows`."""
        summary_cols = ("status", "n_rows", "first_date", "last_date")
        latest_response = F.max_by(
            F.struct(*summary_cols), F.struct(*RESPONSE_ORDER)
        ).alias("newest")
        new_row_counts = (
            self.or_raise()
            .appended.groupBy(*SERIES_KEYS)
            .agg(F.count("*").alias("new_rows"))
        )
        latest_df = (
            self.outcomes.groupBy(*SERIES_KEYS)
            .agg(latest_response)
            .select(*SERIES_KEYS, "newest.*")
        )
        return latest_df.join(new_row_counts, list(SERIES_KEYS), "left").fillna(
            {"new_rows": 0}
        )


def get_latest_payloads(payloads: DataFrame) -> DataFrame:
    """Return the latest response for each series, even if it failed."""
    latest_response = F.max_by(
        F.struct(*RESPONSE_ORDER, "http_status", "body"), F.struct(*RESPONSE_ORDER)
    )
    latest_df = payloads.groupBy("entity", "serie_id").agg(
        latest_response.alias("newest")
    )
    return repartition_small_input(
        latest_df.select("entity", "serie_id", "newest.*"), "request_id"
    )


def validate_responses(
    payloads: DataFrame, catalog: Catalog, date_start: date, date_end: date | None
) -> DataFrame:
    """Return one row per response and indicator, with its `points` in the date range and its validation `status`.

    Only 'ok' responses are loaded. The other statuses are 'error', 'no_data', 'no_transform', 'rejected' (an
    observation is dated after the download date) and 'no_table'.
    """
    responses = catalog.label(
        with_points(classify_responses(catalog.listed(payloads)), date_start, date_end)
    )
    stats_cols = {
        "n_rows": F.coalesce(F.array_size("points"), F.lit(0)).cast("bigint"),
        "first_date": F.array_min("points.fecha"),
        "last_date": F.array_max("points.fecha"),
    }
    status = (
        F.when(F.col("status").isin(*FAILED_STATUSES), "error")
        .when(F.col("n_rows") == 0, "no_data")
        .when(~F.col("indicador").isin(*catalog.profiles), "no_transform")
        .when(F.col("last_date") > utc_day("descargado_en"), "rejected")
        .when(~F.col("indicador").isin(*catalog.tables), "no_table")
        .otherwise("ok")
    )
    return responses.withColumns(stats_cols).withColumn("status", status)


def deduplicate_responses(validated_df: DataFrame) -> DataFrame:
    """Deduplicate validated responses that were ingested more than once."""
    return validated_df.dropDuplicates(["request_id", "indicador", "status"])


def get_accepted_responses(validated_df: DataFrame) -> Downloads:
    """Return the responses with status 'ok', as one download per response."""
    accepted_df = validated_df.where(F.col("status") == "ok")
    observations = accepted_df.select(
        *SERIES_KEYS, *RESPONSE_ORDER, "serie_id", F.inline("points")
    )
    return Downloads(observations, accepted_df, RESPONSE_ORDER)


def run_pipeline(
    payloads: DataFrame,
    warehouse: Warehouse,
    date_start: date | None = None,
    date_end: date | None = None,
    *,
    every_response: bool = False,
    run_at: datetime | None = None,
    before_table: TableHook | None = None,
) -> RunResult:
    """Extract, validate, enrich, snapshot and load all series, by default from 2015 until today.

    By default, only the latest response per series is processed. `every_response` is equivalent to one run per
    response, in arrival order. Invalid series are skipped and reported in the outcomes; a failed write ends the
    run with an error. Table loads are idempotent, so a rerun appends only the missing rows.
    If a custom profile raises, its indicator's responses are marked 'failed' and the other indicators still load.
    """
    date_start = date_start or HISTORY_START
    date_end = date_end or today()
    stamp = run_stamp(run_at)
    catalog = warehouse.catalog
    try:
        selected_payloads = (
            repartition_small_input(payloads, "request_id")
            if every_response
            else get_latest_payloads(payloads)
        )
        validated_df = validate_responses(
            selected_payloads, catalog, date_start, date_end
        )
        with small_tasks(payloads):
            validated_df = materialize(
                deduplicate_responses(validated_df) if every_response else validated_df
            )
        downloads = get_accepted_responses(validated_df)
        errors = find_failing_profiles(
            downloads.rows, downloads.keys, catalog.loadable, downloads.sizes()
        )
        validated_df = mark_failed(validated_df, errors)
        new_loads = load_downloads(
            get_accepted_responses(validated_df), warehouse, stamp, before_table
        )
    except Exception as exc:
        log.error("Run %s stopped: %s", stamp, exc)
        return RunResult("error", str(exc), failure=exc)
    message = f"run {stamp} loaded {date_start} to {date_end}"
    return RunResult(
        "ok",
        message,
        outcomes=validated_df.drop("points"),
        appended=warehouse.read(new_loads),
        errors=errors,
    )


@keeps_files
def full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_start: date = HISTORY_START,
    date_end: date | None = None,
) -> DataFrame:
    """Update the stored series from their latest responses, and return a summary per series."""
    warehouse = open_seeded_warehouse(spark, data_dir, output_dir)
    return run_pipeline(
        read_input(spark, data_dir, "payloads"), warehouse, date_start, date_end
    ).summary()


@keeps_files
def initial_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_start: date = INITIAL_LOAD_START,
    date_end: date | None = None,
) -> DataFrame:
    """Backfill a new warehouse, by default from 2020, and return its tables' rows."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    run_pipeline(
        read_input(spark, data_dir, "payloads"), warehouse, date_start, date_end
    ).or_raise()
    return warehouse.read().drop("indicador")


@keeps_files
def scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_end: date | None = None,
) -> DataFrame:
    """Process all landed responses as successive append-only runs, and return the appended rows."""
    warehouse = open_seeded_warehouse(spark, data_dir, output_dir)
    result = run_pipeline(
        read_input(spark, data_dir, "payloads"),
        warehouse,
        date_end=date_end,
        every_response=True,
    )
    return result.or_raise().appended.select(*TABLE_ROW_COLUMNS)
