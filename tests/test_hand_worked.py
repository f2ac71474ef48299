"""Test jobs against hand-calculated results, so correctness does not rely on a reference implementation alone."""

from datetime import timedelta

import pytest

from macroledger.jobs import all_jobs
from macroledger.settings import DOLAR, IMACEC, IPC, UF, UNEMPLOYMENT
from macroledger.sources.files import Folder
from macroledger.sources.inputs import SCHEMAS
from macroledger.sources.tables import Table
from tests.support import (
    CATALOG,
    at,
    body,
    day,
    make_date_range,
    deliver,
    download,
    months,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(job_name, **tables):
        return all_jobs()[job_name](
            spark,
            deliver(tmp_path_factory.mktemp("data"), series_catalog=CATALOG, **tables),
        )

    return run_job


def make_archive_row(timestamp, *points):
    records = ",".join(
        f'{{"fecha":"{fecha}T00:00:00.000","valor":{value}}}' for fecha, value in points
    )
    return (f"A/raw/{UF}/{timestamp}.json", "A", f"[{records}]")


def responses(*bodies):
    return [
        (request_id, "A", "UF", at("2024-03-05"), 200, text)
        for request_id, text in enumerate(bodies)
    ]


def test_monthly_summary(run):
    stored = [("A", IPC, month, 0.5) for month in months(2023, 13)]
    stored += [
        ("A", IMACEC, month, 100.0 + i) for i, month in enumerate(months(2023, 13))
    ]
    stored += [("A", UF, day("2024-01-30"), 36.0), ("A", UF, day("2024-01-02"), 37.0)]
    stored += [("A", UF, day("2024-02-01"), 38.0)]
    stored += [
        ("A", DOLAR, day("2023-12-29"), 880.0),
        ("B", DOLAR, day("2024-01-31"), 1.0),
    ]
    assert collect_sorted_rows(run("monthly_summary", stored_values=stored))[10:] == [
        (
            "A",
            day("2023-11-01"),
            2023,
            11,
            "November",
            0.5,
            None,
            110,
            None,
            None,
            None,
        ),
        ("A", day("2023-12-01"), 2023, 12, "December", 0.5, 6, 111, None, None, 880),
        ("A", day("2024-01-01"), 2024, 1, "January", 0.5, 6, 112, 12, 36, None),
    ]


def test_rate_aggregates_avoid_catastrophic_cancellation(run):
    points = list(zip(months(2023, 12), [1e22, 1.015, -1e22] + [0.0] * 9))
    stored = [("A", IPC, *point) for point in points]
    observations = download("A", IPC, "2024-01-05", points)
    assert collect_sorted_rows(run("annual_inflation", stored_values=stored)) == [
        ("A", 2023, 1.02, 12)
    ]
    assert collect_sorted_rows(
        run("monthly_summary", stored_values=stored), "ipc_variacion_anual"
    )[-1] == (1.01,)
    assert collect_sorted_rows(
        run("period_rollup", stored_values=stored).where("grain = 'year'"), "mean"
    ) == [(1.015 / 12,)]
    assert collect_sorted_rows(
        run("inflation_ranking", observations=observations), "inflacion_12m"
    ) == [(1.015,)]
    assert collect_sorted_rows(
        run("quarterly_summary", observations=observations), "ipc_trimestral"
    )[-1] == (1.015,)


def test_scheduled_runs(run):
    day1, day2, day3 = make_date_range("2024-01-01", 3)
    payloads = [
        (2, "A", "UF", at("2024-02-05"), 200, body([(day2, 200.0), (day3, 210.0)])),
        (1, "A", "UF", at("2024-01-05"), 200, body([(day1, 100.0), (day2, 101.0)])),
        (3, "A", "UF", at("2024-01-06"), 200, body([(day("2024-06-01"), 1.0)])),
    ]
    appended_df = run(
        "scheduled_runs", payloads=payloads, stored_values=[("A", UF, day1, 99.0)]
    )
    assert collect_sorted_rows(
        appended_df, "fecha", "valor", "variacion_diaria_pct", "es_fin_de_mes"
    ) == [
        (day2, 101, 1, True),
        (day3, 210, 5, True),
    ]


def test_revision_history(run):
    downloads = zip(
        ["2024-02-01", "2024-03-01", "2024-04-01", "2024-04-01", "2024-05-01"],
        [1.0, 1.0, 0.5, 2.0, 1.0],
    )
    rows = [
        row
        for downloaded_at, value in downloads
        for row in download("A", IPC, downloaded_at, [(day("2024-01-01"), value)])
    ]
    assert [
        row[3:]
        for row in collect_sorted_rows(run("revision_history", observations=rows))
    ] == [
        (1, 1, at("2024-02-01"), at("2024-04-01"), 2),
        (2, 2, at("2024-04-01"), at("2024-05-01"), 1),
        (3, 1, at("2024-05-01"), None, 1),
    ]


def test_restore_rejects_snapshot_with_dates_after_its_run_date(run):
    files = [
        make_archive_row("20240705_080000", ("2024-07-01", 1), ("2024-12-01", 9)),
        make_archive_row("20240805_080000", ("2024-08-01", 2), ("2024-08-05", 3)),
    ]
    restored_df = run("restore_from_snapshots", snapshot_files=files)
    assert collect_sorted_rows(
        restored_df, "fecha", "valor", "variacion_diaria_pct"
    ) == [
        (day("2024-08-01"), 2, None),
        (day("2024-08-05"), 3, 50),
    ]


def test_revise_curated_tables(spark, run):
    day1, day2, day3 = make_date_range("2024-01-01", 3)
    stored = [("A", UF, day1, 100.0), ("A", UF, day3, 7.0), ("A", UF, None, 5.0)]
    observations = download("A", UF, "2024-02-01", [(day2, 110.0), (day3, 121.0)])
    revised_df = run(
        "revise_curated_tables", stored_values=stored, observations=observations
    )
    assert collect_sorted_rows(revised_df, "valor", "variacion_diaria_pct") == [
        (100, None),
        (110, 10),
        (121, 10),
    ]
    quarantine = Table(
        Folder(spark, revised_df.output_dir) / "quarantine", SCHEMAS["stored_values"]
    )
    assert collect_sorted_rows(quarantine.read()) == [("A", UF, None, 5)]


def test_plan_backfill_requests(run):
    missing_dates = set(
        map(day, ["2024-01-05", "2024-01-06", "2024-01-20", "2024-04-01"])
    )
    stored = [
        ("A", UF, fecha, 1.0)
        for fecha in make_date_range("2024-01-01", 100)
        if fecha not in missing_dates
    ]
    assert collect_sorted_rows(run("plan_backfill_requests", stored_values=stored)) == [
        ("A", UF, "UF", day("2024-01-05"), day("2024-01-20"), 2, 3),
        ("A", UF, "UF", day("2024-04-01"), day("2024-04-01"), 1, 1),
    ]


def test_frozen_values(run):
    rows = download(
        "A",
        UF,
        "2024-03-01",
        zip(
            make_date_range("2024-01-01", 40),
            [1.0] * 10 + [2.0] * 9 + [3.0] + [1.0] * 20,
        ),
    )
    assert collect_sorted_rows(run("frozen_values", observations=rows)) == [
        ("A", UF, day("2024-01-01"), day("2024-01-10"), 1, 10, 0.25, False),
        ("A", UF, day("2024-01-21"), day("2024-02-09"), 1, 20, 0.5, True),
    ]


def test_fetch_latency(run):
    sent_at = at("2024-03-05 23:59:59")
    requests = [(request_id, "A", "UF", None, None, sent_at) for request_id in range(4)]
    latencies = enumerate([1, 4, 40])
    payloads = [
        (request_id, "A", "UF", sent_at + timedelta(seconds=latency), 500, None)
        for request_id, latency in latencies
    ]
    latency_df = run("fetch_latency", fetch_requests=requests, payloads=payloads * 2)
    assert collect_sorted_rows(latency_df) == [
        ("UF", day("2024-03-05"), 4, 3, 1, 2, 2, 15, 40)
    ]


def test_trace_stored_values(run):
    day1, day2, day3 = make_date_range("2024-07-01", 3)
    files = [
        make_archive_row("20240805_080000", (day1, 1), (day1, 1.0), (day2, 9)),
        make_archive_row("20240705_080000", (day1, 1)),
    ]
    stored = [("A", UF, fecha, 1.0) for fecha in (day1, day1, day2, day3, None)]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            run("trace_stored_values", stored_values=stored, snapshot_files=files)
        )
    ] == [
        *[(day1, 1, "archived", 2, files[1][0])] * 2,
        (day2, 1, "other_value", 0, None),
        (day3, 1, "not_archived", 0, None),
    ]


@pytest.mark.parametrize(
    ("rate", "outcome"), [(0.0, ("failed", 0)), (900.0, ("ok", 1))]
)
def test_isolate_failing_transform(run, rate, outcome):
    january = day("2024-01-01")
    rows = download("A", DOLAR, "2024-04-01", [(january, rate)])
    rows += download("A", "other", "2024-04-01", [(january, 1.0)])
    # Entity B's transformed rows would extend past its download date.
    rows += download("A", UNEMPLOYMENT, "2024-04-01", [(january, 8.0)])
    rows += download("B", UNEMPLOYMENT, "2024-02-15", [(january, 8.0)])
    result = run("isolate_failing_transform", observations=rows)
    assert collect_sorted_rows(
        result, "entity", "indicador", "status", "stored_rows"
    ) == [
        ("A", UNEMPLOYMENT, "ok", 3),
        ("A", DOLAR, *outcome),
        ("A", "other", "no_transform", 0),
        ("B", UNEMPLOYMENT, "rejected", 0),
    ]
    assert list(result.errors) == [DOLAR] * (rate == 0)


def test_parsing_tolerates_duplicate_unknown_keys_and_non_object_elements(run):
    # Synthetic response bodies, deliberately irregular.
    valid_obs = '{"indexDateString":"1-1-2024","value":"1,5"}'
    quoted_obs = r'"{\"indexDateString\":\"1-1-2024\",\"value\":2}"'
    payloads = responses(
        '{"x":1,"x":2,"Series":{"Obs":null}}',
        f'{{"x":1,"x":2,"Series":{{"y":[],"y":1,"Obs":[7,{valid_obs}, {quoted_obs},[{valid_obs}]]}}}}',
        '{"x":1,"x":2,"Series":{}}',
        '{"Series":{"Obs":"[]"}}',
    )
    statuses = collect_sorted_rows(
        run("payload_status", payloads=payloads), "request_id", "status", "n_obs"
    )
    assert statuses == [
        (0, "no_data", 0),
        (1, "ok", 4),
        (2, "bad_body", None),
        (3, "bad_body", None),
    ]
    assert collect_sorted_rows(
        run("extract_series", payloads=payloads), "request_id", "pos", "valor"
    ) == [(1, 1, 1.5)]


def test_rejected_observations_preserve_raw_numeric_text(run):
    payloads = responses(
        '{"Series":{"Obs":[{"indexDateString": 1.50 ,"value":1e999}]}}'
    )
    rejected_df = run("rejected_observations", payloads=payloads * 2)
    assert collect_sorted_rows(rejected_df, "reason", "date_text", "value_text") == [
        ("bad_both", "1.50", "1e999")
    ]
