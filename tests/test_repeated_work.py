"""Tests that jobs with multiple actions do not recompute scans and shuffles for each action."""

import re
from contextlib import contextmanager

import pytest

from macroledger.jobs import all_jobs
from macroledger.session import MAX_TASK_ROWS
from macroledger.settings import DOLAR, IPC, UF
from macroledger.sources.files import Folder
from macroledger.sources.snapshots import read_snapshots
from tests.support import (
    CATALOG,
    assert_matches_reference_sql,
    at,
    body,
    configured,
    day,
    make_date_range,
    deliver,
    collect_sorted_rows,
)

JOBS = all_jobs()


@contextmanager
def recorded_plans(spark):
    """Yield a list that is populated on exit with the physical plan of each action run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).collect()
    baseline_id = get_last_execution_id()
    yield plans
    executions = (
        status_store.execution(execution_id)
        for execution_id in range(baseline_id + 1, get_last_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def make_increasing_series(start_date, num_days):
    return [
        (fecha, 100.0 + i)
        for i, fecha in enumerate(make_date_range(start_date, num_days))
    ]


@pytest.fixture(scope="module")
def refresh(spark, tmp_path_factory):
    """Run a refresh whose input includes duplicate and failed responses, and return its result and physical plans."""
    stored_rows = [
        ("A", indicator, *point)
        for indicator in (UF, DOLAR, IPC)
        for point in make_increasing_series("2024-01-01", 40)
    ]
    payloads = [
        (
            request_id,
            "A",
            code,
            at("2024-03-01"),
            200,
            body(make_increasing_series("2024-02-01", 20)),
        )
        for request_id, code in enumerate(["UF", "USD", "IPC"])
    ]
    failed_payload = (9, "A", "UF", at("2024-03-02"), None, None)
    tables = {
        "series_catalog": CATALOG,
        "stored_values": stored_rows,
        "payloads": [*payloads, failed_payload] * 2,
    }
    data_dir = deliver(tmp_path_factory.mktemp("refresh"), **tables)
    with recorded_plans(spark) as plans:
        result = JOBS["stream_incremental_refresh"](spark, data_dir)
    assert_matches_reference_sql(result, "stream_incremental_refresh", data_dir)
    return result, plans


def test_refresh_deduplicates_responses_once(spark, refresh):
    result, plans = refresh
    assert sum("hashpartitioning(request_id" in plan for plan in plans) == 1
    snapshot_df = read_snapshots(Folder(spark, result.output_dir) / "raw")
    assert collect_sorted_rows(snapshot_df.groupBy("request_id").count()) == [
        (0, 20),
        (1, 20),
        (2, 20),
    ]


def test_refresh_scans_each_stored_table_once(refresh):
    _, plans = refresh
    scans = [
        line
        for plan in plans
        for line in plan.splitlines()
        if line.startswith("Location:")
    ]
    for table in ("uf_diario", "dolar_diario", "ipc_mensual"):
        assert sum(f"/curated/{table}/" in scan for scan in scans) == 1


def test_refresh_explodes_responses_once_for_snapshot_and_once_for_all_tables(refresh):
    _, plans = refresh
    assert sum("Arguments: inline(" in plan for plan in plans) == 2


@pytest.mark.parametrize(("limit", "split"), [(50, False), (20, True)])
def test_refetched_dates_do_not_count_toward_split_threshold(
    spark, tmp_path, limit, split
):
    bodies = [body(make_increasing_series("2024-01-01", 30 + i)) for i in range(10)]
    payloads = [
        (request_id, "A", "UF", at("2024-03-01"), 200, text)
        for request_id, text in enumerate(bodies)
    ]
    data_dir = deliver(
        tmp_path, series_catalog=CATALOG, stored_values=[], payloads=payloads
    )
    with configured(spark, {MAX_TASK_ROWS: limit}), recorded_plans(spark) as plans:
        result = JOBS["stream_incremental_refresh"](spark, data_dir)
    assert any("rangepartitioning" in plan for plan in plans) == split
    assert_matches_reference_sql(result, "stream_incremental_refresh", data_dir)


def test_invalid_stored_values_set_high_water_mark_but_are_excluded_from_history(
    spark, tmp_path
):
    invalid_points = [
        (fecha, value)
        for fecha in make_date_range("2024-01-02", 3)
        for value in (None, float("nan"), float("inf"))
    ]
    stored_by_entity = {
        "blank end": [
            (day("2024-01-01"), 50.0),
            (day("2024-01-01"), 52.0),
            (None, 7.0),
            *invalid_points,
        ]
        * 2,
        "undated": [(None, 7.0)],
        "up to date": [(day("2024-01-05"), 1.0)],
    }
    response = body(make_increasing_series("2024-01-01", 5)[3:])
    data_dir = deliver(
        tmp_path,
        series_catalog=CATALOG,
        stored_values=[
            (entity, UF, *point)
            for entity, points in stored_by_entity.items()
            for point in points
        ],
        payloads=[
            (request_id, entity, "UF", at("2024-03-01"), 200, response)
            for request_id, entity in enumerate(stored_by_entity)
        ],
    )
    assert collect_sorted_rows(
        JOBS["stream_incremental_refresh"](spark, data_dir),
        "entity",
        "valor",
        "variacion_diaria_pct",
    ) == [
        ("blank end", 104, 100),
        ("undated", 103, None),
        ("undated", 104, 0.9709),
    ]


def test_refresh_with_only_failed_responses_appends_nothing(spark, tmp_path):
    data_dir = deliver(
        tmp_path,
        series_catalog=CATALOG,
        payloads=[(1, "A", "UF", at("2024-03-02"), 500, None)],
    )
    assert JOBS["stream_incremental_refresh"](spark, data_dir).isEmpty()


def test_enriched_snapshot_prunes_unused_columns(spark, small_dir):
    with recorded_plans(spark) as plans:
        JOBS["enriched_snapshot"](spark, small_dir)
    scan_plans = [plan for plan in plans if "/observations.parquet" in plan]
    assert scan_plans and not any("serie_id" in plan for plan in scan_plans)
