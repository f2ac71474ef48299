"""Tests that every job with a reference SQL query returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from macroledger.expected import expected_sql
from macroledger.jobs import all_jobs
from macroledger.session import MAX_TASK_ROWS
from macroledger.sources.inputs import SCHEMAS
from tests.support import CATALOG, assert_same_rows, configured, deliver, query_duckdb

JOBS, STATEMENTS = all_jobs(), expected_sql()

# Jobs with unbounded group sizes, each mapped to a row limit that some of its groups exceed.
SPLIT_LIMITS = {
    "transform_all": 20,
    "transform_dolar": 50,
    "add_unemployment_profile": 3,
    "repair_derived_columns": 90,
    "stream_incremental_refresh": 40,
    "revision_history": 4,
    "inflation_ranking": 3,
    "fetch_failure_streaks": 4,
    "snapshot_diff": 4,
}


def run_selected_jobs(request, spark, data_dir):
    """Run jobs for the selected tests that use the calling fixture, concurrently as one job leaves most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = {test.callspec.params["name"] for test in selected_tests}
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in sorted(job_names)
        }


@pytest.fixture(scope="module")
def ordinary_results(request, spark, small_dir):
    return run_selected_jobs(request, spark, small_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    return run_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    tables = dict.fromkeys(SCHEMAS, ()) | {"series_catalog": CATALOG}
    return run_selected_jobs(
        request, spark, deliver(tmp_path_factory.mktemp("empty"), **tables)
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_reference_sql_on_typical_data(ordinary_results, small_dir, name):
    assert_same_rows(
        ordinary_results[name].result(), query_duckdb(small_dir, STATEMENTS[name])
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_reference_sql_on_edge_cases(awkward_results, awkward_dir, name):
    expected = query_duckdb(awkward_dir, STATEMENTS[name])
    assert expected.num_rows
    assert_same_rows(awkward_results[name].result(), expected)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(empty_results, name):
    assert empty_results[name].result().num_rows == 0


@pytest.mark.parametrize("name", SPLIT_LIMITS)
def test_matches_reference_sql_with_split_groups_and_auto_broadcast_disabled(
    spark, awkward_dir, name
):
    with configured(
        spark,
        {MAX_TASK_ROWS: SPLIT_LIMITS[name], "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        assert_same_rows(
            JOBS[name](spark, awkward_dir), query_duckdb(awkward_dir, STATEMENTS[name])
        )
