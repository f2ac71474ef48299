"""Test physical plan properties that results on small datasets cannot reveal."""

import re

import pytest

from macroledger.jobs import all_jobs
from tests.support import configured

JOBS = all_jobs()

# Expected (scan count, shuffle count) in the final plan of selected jobs.
BUDGETS = {
    "transform_dolar": (1, 1),
    "extract_series": (1, 1),
    "revision_history": (1, 1),
    "snapshot_diff": (1, 1),
    "latest_kpis": (1, 1),
    "monthly_summary": (1, 2),
    "last_13_months": (1, 2),
    "uf_in_dollars": (1, 2),
    "kpis_as_known": (1, 2),
    "value_spikes": (1, 2),
    "dolar_smoothed_volatility": (1, 2),
    "imacec_seasonal_adjustment": (1, 2),
    "exchange_pass_through": (1, 2),
    "high_water_mark": (1, 2),
    "plan_next_requests": (1, 3),
    "reconcile_stored_values": (2, 2),
    "transform_all": (5, 0),
    "inflation_ranking": (2, 4),
}


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def get_physical_plan(job_name):
        JOBS[job_name](spark, small_dir).explain()
        return capsys.readouterr().out

    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        yield get_physical_plan


@pytest.mark.parametrize("name", BUDGETS)
def test_plans_meet_scan_and_shuffle_budgets_and_avoid_expensive_operators(
    plan_of, name
):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == BUDGETS[name]
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|Python|InPandas|InArrow", plan
    )


def test_nearest_neighbor_search_uses_only_equi_joins(plan_of):
    assert not re.search("Cartesian|NestedLoop", plan_of("approx_similar_economies"))


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("dolar_calendar_mean")
    assert "EqualTo(indicador,dolar_observado)" in plan
    assert "serie_id" not in plan
    assert "GreaterThanOrEqual(fecha,2023-12-01)" in plan_of("last_13_months")


def test_repeated_downloads_are_partially_aggregated_before_first_shuffle(plan_of):
    assert "partial_max" in plan_of("value_spikes").rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "name",
    ["extract_series", "rejected_observations", "payload_status", "fetched_ranges"],
)
def test_response_body_is_parsed_once(plan_of, name):
    plan = plan_of(name)
    # The last three from_json calls are fallbacks in the same expression, for bodies the first call cannot parse.
    assert [
        node.count("from_json") for node in plan.splitlines() if "from_json" in node
    ] == [4]


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("extract_all", "payloads", 1),
        ("load_all", "observations", 2),
        ("transform_all", "observations", 2),
        ("validate_series", "observations", 1),
        ("full_run", "stored_values", 1),
        ("full_run", "payloads", 1),
        # The first scan reads only the key columns, to detect oversized downloads.
        ("transform_dolar", "observations", 2),
    ],
)
def test_input_scan_count_across_all_actions(spark, small_dir, name, table, scans):
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).collect()
    baseline_id = get_last_execution_id()
    JOBS[name](spark, small_dir).write.format("noop").mode("append").save()
    executions = (
        status_store.execution(execution_id)
        for execution_id in range(baseline_id + 1, get_last_execution_id() + 1)
    )
    plans = [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
    assert sum(plan.count(f"/{table}.parquet") for plan in plans) == scans
