"""Streaming monitors for the source: hourly response counts and request timeouts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.functions.dates import utc_hour
from macroledger.settings import REQUEST_TIMEOUT_SECONDS
from macroledger.sources.files import (
    Folder,
    keeps_files,
    materialize,
    resolve_work_folder,
)
from macroledger.sources.inputs import stream_input
from macroledger.sources.responses import STATUSES, classify_without_elements
from macroledger.sources.tables import Table
from macroledger.streaming.batches import drain, for_each_batch
from macroledger.streaming.keyed_table import (
    KeyedTable,
    make_latest_batch_merge,
    with_batch,
)

HEALTH_KEYS = ["hour_start", "serie_id"]
HEALTH_COUNTS = [*(f"n_{status}" for status in STATUSES), "n_obs"]
HEALTH_SCHEMA = (
    "hour_start timestamp, serie_id string, n_ok bigint, n_no_data bigint, n_bad_body bigint, "
    "n_http_error bigint, n_obs bigint, batch bigint"
)

TIMEOUT = timedelta(seconds=REQUEST_TIMEOUT_SECONDS)
TIMEOUT_SCHEMA = (
    "request_id bigint, entity string, serie_id string, requested_at timestamp"
)

# Timeout reports are final, so responses must land in event-time order, within this tolerance.
ALLOWED_LATENESS = timedelta(minutes=10)


def track_health(payloads: DataFrame, folder: Folder) -> DataFrame:
    """Maintain and return response counts per hour and series code. Late responses are always counted."""
    table = KeyedTable(
        folder / "table", HEALTH_SCHEMA, make_latest_batch_merge(HEALTH_KEYS)
    )

    def upsert_counts(responses: DataFrame, batch_id: int) -> None:
        counts = responses.groupBy(*HEALTH_KEYS).agg(
            *(
                F.count_if(F.col("status") == status).alias(f"n_{status}")
                for status in STATUSES
            ),
            F.coalesce(F.sum("n_obs"), F.lit(0)).alias("n_obs"),
        )
        existing = table.read().select(
            *HEALTH_KEYS, F.struct(*HEALTH_COUNTS, "batch").alias("earlier")
        )
        totals = [
            (F.col(name) + F.coalesce(f"earlier.{name}", F.lit(0))).alias(name)
            for name in HEALTH_COUNTS
        ]
        # Keep replays idempotent: rows with this batch id were already counted before a restart.
        uncounted = counts.join(existing, HEALTH_KEYS, "left").where(
            ~F.col("earlier.batch").eqNullSafe(batch_id)
        )
        table.upsert(with_batch(uncounted.select(*HEALTH_KEYS, *totals), batch_id))

    responses = classify_without_elements(payloads).withColumn(
        "hour_start", utc_hour("descargado_en")
    )
    # Duplicates can arrive arbitrarily late, so there is no watermark and the state keeps every id.
    deduplicated = responses.select(
        "request_id", *HEALTH_KEYS, "status", "n_obs"
    ).dropDuplicates(["request_id"])
    for_each_batch(deduplicated, folder, upsert_counts)
    return table.read().drop("batch")


def _find_unanswered_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return requests with no response within the timeout. Only responses in the requests' time range are read."""
    sent_us = F.unix_micros("requested_at")
    start, end = (
        F.timestamp_micros(F.lit(ts or 0))
        for ts in requests.agg(F.min(sent_us), F.max(sent_us)).first()
    )
    candidates = responses.where(
        F.col("descargado_en").between(start, end + F.lit(TIMEOUT))
    ).distinct()
    within_timeout = F.col("descargado_en").between(
        F.col("requested_at"), F.col("requested_at") + F.lit(TIMEOUT)
    )
    return requests.join(
        candidates,
        (F.col("request_id") == F.col("answered_id")) & within_timeout,
        "left_anti",
    )


def track_timeouts(
    requests: DataFrame, payloads: DataFrame, folder: Folder
) -> tuple[DataFrame, DataFrame]:
    """Report each timed-out request exactly once. Return all reports and the pending requests.

    Each new request is joined to the responses received so far, so it is checked however late it is logged.
    An unmatched request stays pending until the response watermark passes its deadline, then gets a final report.
    """
    reports, pending = (
        Table(folder / name, TIMEOUT_SCHEMA) for name in ("reports", "open")
    )
    responses = drain(
        payloads.select(F.col("request_id").alias("answered_id"), "descargado_en"),
        folder / "responses",
    )
    request_log = requests.select(*pending.schema.names)
    for_each_batch(
        request_log,
        folder / "requests",
        lambda batch, _: pending.append(_find_unanswered_requests(batch, responses)),
    )

    # After a restart, a pending request may be duplicated or already reported.
    unreported = (
        pending.read().distinct().join(reports.read(), "request_id", "left_anti")
    )
    unanswered = materialize(_find_unanswered_requests(unreported, responses))
    cutoff = responses.agg(
        F.max("descargado_en") - F.lit(TIMEOUT + ALLOWED_LATENESS)
    ).scalar()
    is_expired = (F.col("requested_at") < cutoff).eqNullSafe(True)
    reports.append(unanswered.where(is_expired))
    pending.replace(unanswered.where(~is_expired))
    return reports.read(), pending.read()


@keeps_files
def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count successful, empty and failed responses per hour and series code, to detect outages as they happen."""
    payloads = stream_input(spark, data_dir, "payloads", files_per_batch)
    return track_health(
        payloads, resolve_work_folder(spark, output_dir) / "fetch_health"
    )


@keeps_files
def stream_unanswered_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match the request and response streams, and return the requests with no response within the timeout.

    The result includes both final timeout reports and requests still pending when the streams end.
    """
    streams = [
        stream_input(spark, data_dir, name, files_per_batch)
        for name in ("fetch_requests", "payloads")
    ]
    reported, pending = track_timeouts(
        *streams, resolve_work_folder(spark, output_dir) / "unanswered_requests"
    )
    return reported.unionByName(pending)
