"""Fetches responses for a table of requests into a landing table, using a caller-supplied source."""

from collections.abc import Callable, Iterator
from datetime import UTC, date, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroledger.functions.dates import utc_day
from macroledger.settings import HISTORY_START, REQUEST_TIMEOUT_SECONDS
from macroledger.sources.responses import FIRST_ERROR_STATUS
from macroledger.sources.tables import Table

REQUEST_COLUMNS = ("request_id", "entity", "serie_id", "date_start", "date_end")
_REQUEST_SCHEMA = (
    "request_id bigint, entity string, serie_id string, date_start date, date_end date"
)
RESPONSE_SCHEMA = f"{_REQUEST_SCHEMA}, timed_out boolean, http_status int, body string, descargado_en timestamp"
LANDED_SCHEMA = f"{_REQUEST_SCHEMA}, outcome string, http_status int, body string, descargado_en timestamp"


class Request(NamedTuple):
    """A transport request for one series over an inclusive date range."""

    request_id: int
    entity: str
    serie_id: str
    date_start: date
    date_end: date


# A source maps a DataFrame of requests to one response row per request, in RESPONSE_SCHEMA.
Source = Callable[[DataFrame], DataFrame]

# A transport sends one request with the given timeout in seconds and returns the HTTP status and body.
Transport = Callable[[Request, int], tuple[int, str]]


def make_replay_source(payloads: DataFrame) -> Source:
    """Create a source that replays recorded responses."""

    def replay_responses(requests: DataFrame) -> DataFrame:
        responses = payloads.select(
            "request_id", "descargado_en", "http_status", "body"
        ).dropDuplicates(["request_id"])
        latency_micros = F.unix_micros("descargado_en") - F.unix_micros("requested_at")
        timed_out = F.coalesce(
            latency_micros > REQUEST_TIMEOUT_SECONDS * 1_000_000, F.lit(True)
        )
        deadline = F.timestamp_add(
            "SECOND", F.lit(REQUEST_TIMEOUT_SECONDS), "requested_at"
        )
        ended_at = F.when(timed_out, deadline).otherwise(F.col("descargado_en"))
        joined = requests.join(responses, "request_id", "left")
        return joined.withColumns({"timed_out": timed_out, "descargado_en": ended_at})

    return replay_responses


def make_transport_source(transport: Transport, connections: int) -> Source:
    """Create a source that calls `transport` on the executors, with at most `connections` concurrent requests.

    A `TimeoutError` is treated as a timeout and any other exception as a network error. Exception
    messages are discarded because HTTP clients include the URL and its credentials in them.
    """
    response_types = [pa.bool_(), pa.int32(), pa.string(), pa.timestamp("us", "UTC")]
    column_names = [
        *REQUEST_COLUMNS,
        "timed_out",
        "http_status",
        "body",
        "descargado_en",
    ]

    def send_request(request: Request) -> tuple[bool, int | None, str | None]:
        try:
            status, body = transport(request, REQUEST_TIMEOUT_SECONDS)
        except Exception as exc:
            return isinstance(exc, TimeoutError), None, None
        return False, status, body

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, fields in enumerate(batch.to_pylist()):
                response = (*send_request(Request(**fields)), datetime.now(UTC))
                columns = [
                    pa.array([value], dtype)
                    for value, dtype in zip(response, response_types)
                ]
                yield pa.record_batch(
                    [*batch.slice(row_index, 1).columns, *columns], names=column_names
                )

    def fetch_responses(requests: DataFrame) -> DataFrame:
        partitioned_requests = requests.select(*REQUEST_COLUMNS).repartition(
            connections, "request_id"
        )
        return partitioned_requests.mapInArrow(fetch_partition, RESPONSE_SCHEMA)

    return fetch_responses


def fetch(requests: DataFrame, source: Source) -> DataFrame:
    """Return one row per request, with its `outcome`: 'timeout', 'network_error', 'http_error' or 'fetched'.

    Only 'fetched' rows have a body. Each action on the result re-sends the requests; see `fetch_to_landing`.
    """
    responses = source(with_default_range(requests))
    outcome = (
        F.when(F.col("timed_out"), "timeout")
        .when(F.col("http_status").isNull(), "network_error")
        .when(F.col("http_status") >= FIRST_ERROR_STATUS, "http_error")
        .otherwise("fetched")
    )
    return responses.select(
        *REQUEST_COLUMNS,
        outcome.alias("outcome"),
        F.when(~F.col("timed_out"), F.col("http_status")).alias("http_status"),
        F.when(outcome == "fetched", F.col("body")).alias("body"),
        "descargado_en",
    )


def fetch_to_landing(requests: DataFrame, source: Source, landing: Table) -> DataFrame:
    """Fetch requests missing from the landing table, append the responses, and return the table for use as payloads."""
    loads = landing.loads()
    pending = requests.join(landing.read_loads(loads), "request_id", "left_anti")
    if not pending.isEmpty():
        landing.append(fetch(pending, source), based_on=loads)
    return landing.read()


def with_default_range(requests: DataFrame) -> DataFrame:
    """Default a null `date_start` to `HISTORY_START` and a null `date_end` to the request's UTC date."""
    return requests.withColumns(
        {
            "date_start": F.coalesce("date_start", F.lit(HISTORY_START)),
            "date_end": F.coalesce("date_end", utc_day("requested_at")),
        }
    )
