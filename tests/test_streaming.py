"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import os
import re
from datetime import timedelta
from pathlib import Path

import pytest

from macroledger.catalog import Catalog
from macroledger.expected import build_query
from macroledger.jobs import all_jobs
from macroledger.plans.etl.load import open_seeded_warehouse
from macroledger.plans.etl.raw_layer import load_snapshots
from macroledger.sources.files import Folder
from macroledger.sources.inputs import read_input, stream_input
from macroledger.sources.tables import Table
from macroledger.sources.warehouse import Warehouse
from macroledger.streaming import ingest
from macroledger.streaming.batches import drain, for_each_batch
from macroledger.streaming.ingest import extract_stream, incremental_refresh
from macroledger.streaming.live_tables import stream_monthly_stats
from macroledger.streaming.monitors import TIMEOUT_SCHEMA, stream_unanswered_requests
from tests.support import (
    CATALOG,
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    body,
    day,
    deliver,
    download,
    query_duckdb,
    collect_sorted_rows,
)

JOBS = all_jobs()

# Streaming input tables for each job, mapped to their required arrival order, if any.
STREAMS = {
    "stream_extract": {"payloads": None},
    "stream_fetch_health": {"payloads": None},
    "stream_current_values": {"observations": None},
    "stream_latest_kpis": {"observations": None},
    "stream_monthly_stats": {"observations": None},
    "stream_incremental_refresh": {"payloads": "descargado_en, request_id"},
    "stream_unanswered_requests": {
        "payloads": "descargado_en, request_id",
        "fetch_requests": "requested_at, request_id",
    },
}


def deliver_micro_batch(source_dir, landing, streams, batch_index):
    for table, order_by in streams.items():
        rows = query_duckdb(
            source_dir,
            f"FROM {table} ORDER BY {order_by}" if order_by else f"FROM {table}",
        )
        deliver(
            landing,
            **{
                table: rows[
                    rows.num_rows
                    * batch_index
                    // 3 : rows.num_rows
                    * (batch_index + 1)
                    // 3
                ]
            },
        )


@pytest.fixture
def landing(tmp_path, awkward_dir):
    static_tables = {
        name: query_duckdb(awkward_dir, f"FROM {name}")
        for name in ("series_catalog", "stored_values")
    }
    deliver(tmp_path / "landing", **static_tables)
    return tmp_path / "landing"


@pytest.mark.parametrize("name", STREAMS)
def test_matches_reference_across_micro_batches_and_restart(
    spark, awkward_dir, landing, folder, name
):
    deliver_micro_batch(awkward_dir, landing, STREAMS[name], 0)
    JOBS[name](spark, str(landing), folder.path)
    deliver_micro_batch(awkward_dir, landing, STREAMS[name], 1)
    deliver_micro_batch(awkward_dir, landing, STREAMS[name], 2)
    assert_matches_reference_sql(
        JOBS[name](spark, str(landing), folder.path, files_per_batch=1),
        name,
        awkward_dir,
    )


@pytest.mark.parametrize(
    "name",
    ["stream_fetch_health", "stream_current_values", "stream_incremental_refresh"],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, awkward_dir, folder, monkeypatch, name
):
    original_write_text = Folder.write_text

    def fail_on_applied_marker(self, file_name, text):
        if self.path.endswith("/applied"):
            raise OSError("crash")
        original_write_text(self, file_name, text)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="crash"):
        patched.setattr(Folder, "write_text", fail_on_applied_marker)
        JOBS[name](spark, awkward_dir, folder.path)
    assert_matches_reference_sql(
        JOBS[name](spark, awkward_dir, folder.path), name, awkward_dir
    )
    assert not spark.streams.active


def test_refreshed_data_can_be_restored_from_raw_layer(spark, awkward_dir, folder):
    original, restored = (
        Warehouse(folder / name, Catalog.read(spark, awkward_dir))
        for name in ("lost", "new")
    )
    incremental_refresh(
        stream_input(spark, awkward_dir, "payloads", files_per_batch=2), original
    )
    load_snapshots(original.raw, restored)
    columns = ("entity", "indicador", "fecha", "valor")
    assert (
        collect_sorted_rows(restored.read(), *columns)
        == collect_sorted_rows(original.read(), *columns)
        != []
    )


def test_failed_responses_go_to_a_side_output(spark, awkward_dir, folder):
    _, failures_df = extract_stream(
        stream_input(spark, awkward_dir, "payloads"),
        Catalog.read(spark, awkward_dir),
        folder,
    )
    expected_sql = f"SELECT * EXCLUDE (n_obs) FROM ({build_query('payload_status')}) WHERE n_obs IS NULL"
    assert_same_rows(failures_df, query_duckdb(awkward_dir, expected_sql))


def test_monthly_stats_drop_revised_extremes_and_late_data_only_adds_dates(
    spark, landing, folder
):
    jan_1, jan_2, jan_3 = map(day, ["2024-01-01", "2024-01-02", "2024-01-03"])
    deliver(
        landing,
        observations=download(
            "A", "uf_diario", "2024-02-02", [(jan_1, 1000.0), (jan_2, 2.0)]
        ),
    )
    deliver(
        landing, observations=download("A", "uf_diario", "2024-02-03", [(jan_1, 1.0)])
    )
    deliver(
        landing,
        observations=download(
            "A", "uf_diario", "2024-02-01", [(jan_2, -50.0), (jan_3, 3.0)]
        ),
    )
    stats_df = stream_monthly_stats(spark, str(landing), folder.path, files_per_batch=1)
    assert collect_sorted_rows(stats_df, "n_days", "promedio", "minimo", "maximo") == [
        (3, 2, 1, 3)
    ]


def test_unanswered_requests_are_listed_while_pending_and_persisted_after_timeout(
    spark, landing, folder
):
    def make_requests(*hours):
        return [
            (hour, "A", "UF", None, None, at("2024-03-05") + timedelta(hours=hour))
            for hour in hours
        ]

    def make_responses(*hours):
        return [
            (
                hour,
                "A",
                "UF",
                at("2024-03-05") + timedelta(hours=hour, seconds=30),
                500,
                None,
            )
            for hour in hours
        ]

    deliver(landing, fetch_requests=make_requests(0, 1), payloads=[])
    assert collect_sorted_rows(
        stream_unanswered_requests(spark, str(landing), folder.path), "request_id"
    ) == [(0,), (1,)]
    deliver(landing, fetch_requests=make_requests(2, 3), payloads=make_responses(1, 2))
    assert collect_sorted_rows(
        stream_unanswered_requests(spark, str(landing), folder.path), "request_id"
    ) == [(0,), (3,)]
    reports = Table(folder / "unanswered_requests" / "reports", TIMEOUT_SCHEMA)
    assert collect_sorted_rows(reports.read(), "request_id") == [(0,)]

    # These requests arrive hours late, and only one of them has a response.
    deliver(landing, fetch_requests=make_requests(-3, -4), payloads=make_responses(-4))
    for _ in range(2):
        unanswered_df = stream_unanswered_requests(spark, str(landing), folder.path)
        assert collect_sorted_rows(unanswered_df, "request_id") == [(-3,), (0,), (3,)]
        assert collect_sorted_rows(reports.read(), "request_id") == [(-3,), (0,)]


def test_batch_ids_follow_commit_order_across_restart(spark, landing, folder):
    processed_batches = []

    def record_batch(batch_df, batch_id):
        processed_batches.append((batch_id, batch_df.first().valor))

    for values in (range(11), range(11, 13)):
        for value in values:
            deliver(
                landing,
                observations=download(
                    "A", "uf_diario", "2024-02-02", [(None, float(value))]
                ),
            )
        for_each_batch(
            stream_input(spark, str(landing), "observations", files_per_batch=1),
            folder,
            record_batch,
        )
    assert processed_batches == [(i, i) for i in range(13)]


def test_later_batch_takes_precedence_despite_older_file_mtimes(spark, landing, folder):
    def apply_revision(downloaded_at, value):
        deliver(
            landing,
            observations=download(
                "A", "uf_diario", downloaded_at, [(day("2024-02-01"), value)]
            ),
        )
        return stream_monthly_stats(spark, str(landing), folder.path)

    initial_rows = collect_sorted_rows(apply_revision("2024-02-02", 1.0))
    # Simulate clock skew: the first run's host was an hour ahead.
    for path in Path(folder.path).rglob("*"):
        os.utime(path, (path.stat().st_mtime + 3_600,) * 2)
    revised_df = apply_revision("2024-02-03", 2.0)
    assert collect_sorted_rows(revised_df) != initial_rows
    assert_matches_reference_sql(revised_df, "stream_monthly_stats", str(landing))


def test_refresh_reads_only_buckets_of_affected_entities(spark, tmp_path, folder):
    stored_rows = [
        (f"entity {i}", "uf_diario", day("2024-01-01"), 100.0) for i in range(40)
    ]
    payloads = [
        (1, "entity 7", "UF", at("2024-01-03"), 200, body([(day("2024-01-02"), 101.0)]))
    ]
    data_dir = deliver(
        tmp_path / "data",
        series_catalog=CATALOG,
        stored_values=stored_rows,
        payloads=payloads,
    )
    warehouse = open_seeded_warehouse(spark, data_dir, folder.path)

    (target_bucket,) = warehouse.buckets_of(read_input(spark, data_dir, "payloads"))
    other_files = [
        file
        for file in Path(folder.path).glob("curated/**/*.parquet")
        if file.parent.name != f"bucket={target_bucket}"
    ]
    assert len(other_files) >= warehouse.buckets - 1
    for file in other_files:
        file.write_text("damaged on purpose, so that reading it fails")

    incremental_refresh(stream_input(spark, data_dir, "payloads"), warehouse)
    appended_df = warehouse.read({"uf_diario": warehouse.loads()["uf_diario"][1:]})
    assert collect_sorted_rows(
        appended_df, "entity", "valor", "variacion_diaria_pct"
    ) == [("entity 7", 101, 1)]


def test_extract_plan_has_no_python_udfs(spark, small_dir, folder, monkeypatch):
    plans = []

    def capture_plan(stream_df, *args):
        plans.append(stream_df._jdf.queryExecution().analyzed().toString())
        return drain(stream_df, *args)

    monkeypatch.setattr(ingest, "drain", capture_plan)
    ingest.stream_extract(spark, small_dir, folder.path)
    assert plans and not re.search("Python|InArrow|InPandas", plans[0])
