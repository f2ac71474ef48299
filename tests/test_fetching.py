"""Tests for fetching through a caller-provided transport."""

from macroledger.sources.fetching import (
    LANDED_SCHEMA,
    make_transport_source,
    fetch_to_landing,
)
from macroledger.sources.responses import get_response_statuses
from macroledger.sources.tables import Table
from tests.support import arrow_table, at, collect_sorted_rows


def test_sends_each_request_once_and_records_sanitized_failures(
    spark, folder, tmp_path
):
    call_log_path = tmp_path / "calls"

    def fake_transport(request, timeout):
        with call_log_path.open("a") as log:
            log.write(
                f"{request.request_id} {request.date_start} {request.date_end} {timeout}\n"
            )
        if request.serie_id == "slow":
            raise TimeoutError
        # The URL and password are dummy test values.
        if request.serie_id == "broken":
            raise ConnectionError("https://source.invalid/?pass=hunter2")
        return (
            (401, "wrong pass=hunter2")
            if request.serie_id == "denied"
            else (200, '{"Series":{"Obs":[]}}')
        )

    def make_requests(*series_ids):
        rows = [
            (i, "A", series_id, None, None, at("2024-03-05 23:30"))
            for i, series_id in enumerate(series_ids)
        ]
        return spark.createDataFrame(arrow_table("fetch_requests", rows))

    landing_table = Table(folder, LANDED_SCHEMA)
    source = make_transport_source(fake_transport, connections=2)
    fetch_to_landing(make_requests("slow", "broken", "denied"), source, landing_table)
    landed_df = fetch_to_landing(
        make_requests("slow", "broken", "denied", "fine"), source, landing_table
    )

    assert collect_sorted_rows(landed_df, "request_id", "outcome", "http_status") == [
        (0, "timeout", None),
        (1, "network_error", None),
        (2, "http_error", 401),
        (3, "fetched", 200),
    ]
    assert "hunter2" not in str(collect_sorted_rows(landed_df))
    assert collect_sorted_rows(get_response_statuses(landed_df), "status") == [
        ("http_error",)
    ] * 3 + [("no_data",)]
    assert sorted(call_log_path.read_text().splitlines()) == [
        f"{i} 2015-01-01 2024-03-05 30" for i in range(4)
    ]
