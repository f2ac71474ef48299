"""Tests for report sort order, published views, and rounding of ties."""

from datetime import timedelta

import pytest

from macroledger.catalog import DASHBOARD_CATALOG
from macroledger.jobs import all_jobs
from macroledger.plans.etl.upkeep import repair
from macroledger.plans.reports.dashboard import summarize_trailing_months
from macroledger.plans.reports.definitions import VIEWS, publish, report
from macroledger.settings import IPC, today
from macroledger.sources.inputs import read_stored_values
from macroledger.sources.warehouse import Warehouse
from tests.support import (
    arrow_table,
    assert_matches_reference_sql,
    day,
    collect_sorted_rows,
)

REPORT_SORT_ORDERS = {
    "monthly_summary": [("fecha", "ascending")],
    "monthly_summary_flagged": [("fecha", "ascending")],
    "last_13_months": [("fecha", "descending")],
    "uf_monthly_stats": [("anio", "ascending"), ("mes", "ascending")],
    "annual_inflation": [("anio", "ascending")],
}
VIEW_STATEMENTS = {
    "vw_resumen_mensual": "monthly_summary",
    "vw_ultimos_13_meses": "last_13_months",
    "vw_uf_anual": "uf_monthly_stats",
    "vw_ipc_acumulado_anual": "annual_inflation",
    "vw_dolar_mensual": "dolar_monthly_stats",
    "vw_uf_mensual": "uf_month_end",
    "vw_kpis_actuales": "latest_kpis",
}


def rates(spark, *rows):
    return spark.createDataFrame(
        arrow_table("stored_values", [(entity, IPC, *point) for entity, *point in rows])
    )


@pytest.mark.parametrize("name", REPORT_SORT_ORDERS)
def test_reports_are_sorted(spark, small_dir, name):
    sort_order = [("entity", "ascending"), *REPORT_SORT_ORDERS[name]]
    sort_keys = (
        all_jobs()[name](spark, small_dir)
        .toArrow()
        .select([column for column, _ in sort_order])
    )
    assert sort_keys.equals(sort_keys.sort_by(sort_order))


def test_annual_sums_round_ties_away_from_zero(spark):
    january = day("2024-01-01")
    stored_df = rates(
        spark, ("A", january, 1.015), ("B", january, -0.125), ("C", january, 1e30)
    )
    assert collect_sorted_rows(
        report("vw_ipc_acumulado_anual", stored_df), "entity", "inflacion_anual_pct"
    ) == [
        ("A", 1.02),
        ("B", -0.13),
        ("C", 1e30),
    ]


def test_trailing_months_are_relative_to_today_by_default(spark):
    dates = [today() + timedelta(days=offset) for offset in (-400, -360, 900)]
    recent_df = summarize_trailing_months(
        rates(spark, *(("A", fecha, 1.0) for fecha in dates))
    )
    assert collect_sorted_rows(recent_df, "fecha") == [(fecha,) for fecha in dates[1:]]


def test_views_reflect_loads_and_rewrites_and_can_be_replaced(spark, small_dir, folder):
    warehouse = Warehouse(folder, DASHBOARD_CATALOG, database="following")
    publish(warehouse, as_of=day("2000-01-01"))
    assert spark.table("following.vw_resumen_mensual").isEmpty()

    stored_df = read_stored_values(spark, small_dir)
    warehouse.import_values(stored_df.where("fecha < '2023-01-01'"))
    repair(warehouse)
    warehouse.import_values(stored_df.where("fecha >= '2023-01-01'"))
    assert_matches_reference_sql(
        spark.table("following.vw_ultimos_13_meses"), "monthly_summary", small_dir
    )

    publish(warehouse, as_of=today())
    for view, query_name in VIEW_STATEMENTS.items():
        assert_matches_reference_sql(
            spark.sql(f"SELECT * FROM following.{view}"), query_name, small_dir
        )
    assert {
        table.name
        for table in spark.catalog.listTables("following")
        if table.tableType == "VIEW"
    } == set(VIEWS)
