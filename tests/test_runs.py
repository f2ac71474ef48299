"""Tests for warehouse state after pipeline runs and maintenance jobs."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from macroledger.catalog import Catalog, Indicator
from macroledger.jobs import all_jobs
from macroledger.operators.measures import Measure
from macroledger.plans.audits.coverage import high_water_mark
from macroledger.plans.etl.load import load_all, load_observations
from macroledger.plans.etl.own_transforms import (
    load_with_transforms,
    strict_exchange_rate,
)
from macroledger.plans.etl.raw_layer import (
    json_snapshot,
    load_snapshots,
    snapshot_replay,
)
from macroledger.plans.etl.runs import full_run, run_pipeline
from macroledger.plans.etl.transform import QUARTERLY_UNEMPLOYMENT, TransformStage
from macroledger.plans.etl.upkeep import compact_stored_values, repair, upsert_revisions
from macroledger.plans.reports.flagged import build_summary_from_stored_flags
from macroledger.profiles import BUILT_IN_PROFILES, Profile
from macroledger.settings import DOLAR, IMACEC, UF, UNEMPLOYMENT
from macroledger.sources.inputs import SCHEMAS, read_input
from macroledger.sources.snapshots import read_snapshots
from macroledger.sources.tables import Table
from macroledger.sources.warehouse import Warehouse
from tests.support import (
    CATALOG,
    arrow_table,
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    body,
    day,
    deliver,
    download,
    months,
    query_duckdb,
    collect_sorted_rows,
)

UF_POINTS = [
    (day("2024-01-31"), 101.0),
    (day("2024-02-05"), 102.0),
    (day("2024-02-29"), 103.0),
]


def responses(spark, fetched_at="2024-03-05", **points_by_code):
    rows = [
        (i, "A", code, at(fetched_at), 200, body(points))
        for i, (code, points) in enumerate(points_by_code.items())
    ]
    return spark.createDataFrame(arrow_table("payloads", rows))


@pytest.fixture
def catalog():
    return Catalog.of(*(Indicator(*entry) for entry in CATALOG))


@pytest.fixture
def warehouse(folder, catalog):
    return Warehouse(folder, catalog)


def test_run_writes_snapshot_and_tables_with_declared_schema(spark, warehouse):
    payloads = responses(
        spark, UF=[(day("2014-12-31"), 1.0), *UF_POINTS], IDX=UF_POINTS, USD=[]
    )
    result = run_pipeline(payloads, warehouse, run_at=at("2024-03-05 08:00"))
    assert result.status == "ok"
    assert collect_sorted_rows(
        result.summary(), "indicador", "status", "n_rows", "new_rows"
    ) == [
        ("dolar_observado", "no_data", 0, 0),
        ("ipc_indice", "no_table", 3, 0),
        ("uf_diario", "ok", 3, 3),
    ]
    (load,) = warehouse.tables["uf_diario"].loads()
    (file,) = Path(load.path).rglob("*.parquet")
    assert [f"{field.name} {field.type}" for field in pq.read_schema(file)] == [
        "entity string",
        "fecha date32[day]",
        "anio int64",
        "mes int64",
        "valor_uf double",
        "variacion_diaria_pct double",
        "es_fin_de_mes bool",
    ]
    assert (
        collect_sorted_rows(
            read_snapshots(warehouse.raw, "20240305_080000"), "fecha", "valor"
        )
        == UF_POINTS
    )


def test_failed_write_aborts_run_and_restart_loads_remaining_tables(
    spark, warehouse, monkeypatch
):
    def raise_disk_full(*_args, **_kwargs):
        raise OSError("disk full")

    payloads = responses(
        spark, IPC=UF_POINTS, UF=UF_POINTS, USD=UF_POINTS, ACT=UF_POINTS
    )
    with monkeypatch.context() as patch:
        patch.setattr(warehouse.tables["dolar_diario"], "conform", raise_disk_full)
        result = run_pipeline(payloads, warehouse)
    assert (result.status, result.message) == ("error", "disk full")
    assert [name for name, loads in warehouse.loads().items() if loads] == [
        "ipc_mensual",
        "uf_diario",
    ]
    assert read_snapshots(warehouse.raw).count() == 12

    rerun_result = run_pipeline(payloads, warehouse)
    assert collect_sorted_rows(
        rerun_result.appended.select("table_name").distinct()
    ) == [("dolar_diario",), ("imacec_mensual",)]
    assert [len(loads) for loads in warehouse.loads().values()] == [1, 1, 1, 1, 0]


def test_repair_clears_stale_month_end_flags_after_appends(spark, warehouse):
    def get_february_month_end_values():
        return collect_sorted_rows(
            build_summary_from_stored_flags(warehouse.read()), "uf_fin_mes"
        )

    warehouse.import_values(
        spark.createDataFrame(
            arrow_table("stored_values", [("A", "uf_diario", None, 5.0)])
        )
    )
    run_pipeline(
        responses(
            spark, "2024-02-05", UF=UF_POINTS[:2], IPC=[(day("2024-02-01"), 0.5)]
        ),
        warehouse,
    ).or_raise()
    run_pipeline(responses(spark, UF=UF_POINTS[2:]), warehouse).or_raise()
    assert get_february_month_end_values() == [(102,), (103,)]
    repair(warehouse)
    assert get_february_month_end_values() == [(103,)]
    assert collect_sorted_rows(
        warehouse.tables["uf_diario"].read(), "valor_uf", "variacion_diaria_pct"
    ) == [
        (5, None),
        (101, None),
        (102, 0.9901),
        (103, 0.9804),
    ]


def test_custom_profile_can_be_added_to_existing_warehouse(spark, folder, catalog):
    Warehouse(folder, catalog).import_values(
        spark.createDataFrame(arrow_table("stored_values", []))
    )
    warehouse = Warehouse(
        folder,
        catalog.with_profile(
            "desempleo_trimestral", "quarterly", QUARTERLY_UNEMPLOYMENT
        ),
    )
    run_pipeline(
        responses(spark, JOB=zip(months(2023, 15)[::3], [8, 7, 7, 7, 8.5])), warehouse
    ).or_raise()
    assert collect_sorted_rows(warehouse.tables["desempleo_trimestral"].read())[-1] == (
        "A",
        day("2024-01-01"),
        2024,
        1,
        8.5,
        0.5,
    )
    assert "quarterly" not in BUILT_IN_PROFILES
    with pytest.raises(ValueError, match="already named"):
        catalog.with_profile(
            "desempleo_trimestral", "monthly_rate", QUARTERLY_UNEMPLOYMENT
        )


def test_arbitrary_table_names_load_without_path_traversal(spark, folder):
    table_names = {"A": "../elsewhere", "B": "tasa-paro", "C": "Tasa paro", "D": ""}
    catalog = Catalog.of(
        *(
            Indicator(code.lower(), code, "daily_unit", name)
            for code, name in table_names.items()
        )
    )
    warehouse = Warehouse(folder, catalog, database="odd_names")
    run_pipeline(
        responses(spark, **dict.fromkeys(table_names, UF_POINTS)), warehouse
    ).or_raise()
    parent_dirs = {
        Path(table.folder.path).resolve().parent for table in warehouse.tables.values()
    }
    assert parent_dirs == {Path(folder.path, "curated")}
    assert collect_sorted_rows(warehouse.read().groupBy("table_name").count()) == [
        (name, 3) for name in sorted(table_names.values())
    ]
    assert spark.sql(warehouse.values_sql()).count() == 12


def test_batches_with_same_run_stamp_are_deduplicated_and_restored(
    spark, folder, catalog
):
    original, restored = (Warehouse(folder / name, catalog) for name in ("lost", "new"))
    for points in (UF_POINTS[:1], UF_POINTS[1:2], UF_POINTS[:1]):
        run_pipeline(
            responses(spark, UF=points), original, run_at=at("2024-03-05 08:00")
        ).or_raise()
    assert original.raw.names() == [
        "run_stamp=20240305_080000",
        "run_stamp=20240305_080000_000002",
    ]
    load_snapshots(original.raw, restored)
    assert collect_sorted_rows(restored.read(), "fecha", "valor") == UF_POINTS[:2]


def test_snapshot_returns_current_batch_and_long_names_get_separate_partitions(
    spark, tmp_path, folder
):
    for count, suffix in enumerate("ab", 1):
        data_dir = deliver(
            tmp_path / "data",
            observations=download("A", "é" * 40 + suffix, "2024-01-05", UF_POINTS),
        )
        snapshot_df = json_snapshot(spark, data_dir, folder.path)
        assert snapshot_df.count() == 3 * count
        assert len(list(Path(snapshot_df.location).glob("indicator=*"))) == count


def test_failing_transform_is_reported_while_other_indicators_load(spark, warehouse):
    def cast_value_to_string(df):
        return df.withColumn("valor", df.valor.cast("string"))

    rows = [
        row
        for name in (UF, DOLAR, IMACEC)
        for row in download("A", name, "2024-03-05", UF_POINTS)
    ]
    rows += download("B", DOLAR, "2024-03-05", [(day("2024-03-01"), 0.0)])
    observations = spark.createDataFrame(arrow_table("observations", rows))
    result = load_with_transforms(
        observations,
        warehouse,
        {DOLAR: strict_exchange_rate, IMACEC: cast_value_to_string},
        "stamp",
    )
    assert (
        "an exchange rate is zero" in result.errors[DOLAR]
        and "declared as" in result.errors[IMACEC]
    )
    assert collect_sorted_rows(result.statuses) == [
        ("A", DOLAR, "failed"),
        ("A", IMACEC, "failed"),
        ("A", UF, "ok"),
        ("B", DOLAR, "failed"),
    ]
    assert collect_sorted_rows(warehouse.read(), "indicador") == [(UF,)] * 3


def test_failing_measure_affects_only_its_own_indicator(spark, folder, catalog):
    failing_profile = Profile(
        "indice", {"ratio": Measure(lambda value, window: F.raise_error("no ratio"))}
    )
    catalog = catalog.with_profile(IMACEC, "broken", failing_profile).with_profile(
        UNEMPLOYMENT, "own", QUARTERLY_UNEMPLOYMENT
    )
    warehouse = Warehouse(folder, catalog)
    points = list(zip(months(2023, 13)[::3], [7.0, 7.5, 8.0, 8.5, 9.0]))
    rows = [
        row
        for name in (UF, IMACEC, UNEMPLOYMENT)
        for row in download("A", name, "2024-03-05", points)
    ]
    result = load_with_transforms(
        spark.createDataFrame(arrow_table("observations", rows)), warehouse, {}, "stamp"
    )
    assert list(result.errors) == [IMACEC] and "no ratio" in result.errors[IMACEC]
    assert collect_sorted_rows(result.statuses) == [
        ("A", UNEMPLOYMENT, "ok"),
        ("A", IMACEC, "failed"),
        ("A", UF, "ok"),
    ]
    stored_rows = collect_sorted_rows(
        warehouse.read(), "indicador", "variacion_anual_pp"
    )
    assert (
        stored_rows
        == [(UNEMPLOYMENT, None)] * 4 + [(UNEMPLOYMENT, 2.0)] + [(UF, None)] * 5
    )


def refuse_large_values(value, _window):
    return F.when(value > 102, F.raise_error("no ratio")).otherwise(value)


def refuse_to_plan(_value, _window):
    raise ValueError("no ratio")


def add_ratio_measure(catalog, compute):
    return catalog.with_profile(
        IMACEC, "own", Profile("indice", {"ratio": Measure(compute)})
    )


@pytest.mark.parametrize("compute", [refuse_large_values, refuse_to_plan])
def test_run_skips_failing_profile_and_backfills_after_fix(
    spark, folder, catalog, compute
):
    payloads = responses(spark, UF=UF_POINTS, ACT=UF_POINTS)
    result = run_pipeline(
        payloads, Warehouse(folder, add_ratio_measure(catalog, compute))
    )
    assert collect_sorted_rows(result.summary(), "indicador", "status", "new_rows") == [
        (IMACEC, "failed", 0),
        (UF, "ok", 3),
    ]
    assert list(result.errors) == [IMACEC] and "no ratio" in result.errors[IMACEC]

    rerun_result = run_pipeline(
        payloads,
        Warehouse(folder, add_ratio_measure(catalog, lambda value, _window: value)),
    )
    assert collect_sorted_rows(
        rerun_result.summary(), "indicador", "status", "new_rows"
    ) == [(IMACEC, "ok", 3), (UF, "ok", 0)]


def test_failing_profile_does_not_block_other_indicator_in_same_table(spark, folder):
    catalog = Catalog.of(
        Indicator(UF, "UF", "daily_unit", "shared"),
        Indicator(IMACEC, "ACT", None, "shared"),
    )
    warehouse = Warehouse(folder, add_ratio_measure(catalog, refuse_to_plan))
    run_pipeline(responses(spark, UF=UF_POINTS, ACT=UF_POINTS), warehouse).or_raise()
    assert (
        collect_sorted_rows(warehouse.read(), "indicador", "ratio") == [(UF, None)] * 3
    )


def test_transform_and_load_stages_report_failing_profile_and_continue(
    spark, folder, catalog
):
    rows = [
        row
        for name in (UF, IMACEC)
        for row in download("A", name, "2024-03-05", UF_POINTS)
    ]
    observations = spark.createDataFrame(arrow_table("observations", rows))
    warehouse = Warehouse(folder, add_ratio_measure(catalog, refuse_large_values))
    stage = TransformStage(observations, warehouse.catalog.profiles)
    outputs = stage.deliver(folder / "enriched")
    assert (
        list(stage.errors) == [IMACEC]
        and IMACEC not in outputs
        and outputs[UF].count() == 3
    )

    load_observations(observations, warehouse, "stamp")
    (report_path,) = Path(folder.path, "reports").iterdir()
    assert collect_sorted_rows(pq.read_table(report_path), "indicador", "status") == [
        (IMACEC, "failed"),
        (UF, "ok"),
    ]
    assert collect_sorted_rows(warehouse.read(), "indicador") == [(UF,)] * 3


def test_rejected_download_does_not_cause_profile_failure(spark, catalog):
    rows = download("A", IMACEC, "2024-02-06", UF_POINTS) + download(
        "B", IMACEC, "2024-02-06", UF_POINTS[:2]
    )
    observations = spark.createDataFrame(arrow_table("observations", rows))
    stage = TransformStage(
        observations, add_ratio_measure(catalog, refuse_large_values).profiles
    )
    assert not stage.errors and collect_sorted_rows(
        stage.rows(), "entity", "ratio"
    ) == [("B", 101), ("B", 102)]


@pytest.mark.parametrize(
    ("name", "outputs"),
    [
        (
            "transform_all",
            [
                "download_checks",
                "enriched/indicador=uf_diario",
                "enriched/indicador=ipc_indice",
            ],
        ),
        ("extract_all", ["responses"]),
        ("json_snapshot", ["raw/run_stamp=20241231_235959/indicator=uf_diario"]),
        (
            "enriched_snapshot",
            ["enriched_snapshots/run_stamp=20241231_235959/indicador=uf_diario"],
        ),
        ("compact_stored_values", ["quarantine"]),
        ("stream_extract", ["extracted/rows/status=http_error"]),
    ],
)
def test_job_with_default_arguments_exposes_output_dir(spark, small_dir, name, outputs):
    output_dir = Path(all_jobs()[name](spark, small_dir).output_dir)
    assert all(any((output_dir / output).rglob("part-*")) for output in outputs)


def test_full_run_is_idempotent(spark, small_dir, folder):
    assert full_run(spark, small_dir, folder.path).where("new_rows > 0").count() > 0
    assert full_run(spark, small_dir, folder.path).where("new_rows > 0").count() == 0


def test_load_reports_skipped_indicators_and_is_idempotent(spark, small_dir, folder):
    load_all(spark, small_dir, folder.path)
    (report_path,) = Path(folder.path, "reports").iterdir()
    statuses = set(
        collect_sorted_rows(pq.read_table(report_path), "indicador", "status")
    )
    assert {
        ("ipc_indice", "no_table"),
        ("desempleo_trimestral", "no_transform"),
        ("uf_diario", "ok"),
    } <= statuses
    assert_matches_reference_sql(
        load_all(spark, small_dir, folder.path), "load_all", small_dir
    )


def test_upsert_is_idempotent(spark, awkward_dir, folder):
    first_df, second_df = (
        upsert_revisions(spark, awkward_dir, folder.path) for _ in range(2)
    )
    assert_same_rows(
        second_df.drop("previous_valor", "action"),
        first_df.drop("previous_valor", "action"),
    )
    assert collect_sorted_rows(second_df.select("action").distinct()) == [("kept",)]


def test_compaction_accounts_for_every_row_and_is_idempotent(
    spark, awkward_dir, folder
):
    first_df, second_df = (
        compact_stored_values(spark, awkward_dir, folder.path) for _ in range(2)
    )
    quarantined_count = (
        Table(folder / "quarantine", SCHEMAS["stored_values"]).read().count()
    )
    assert quarantined_count > 0
    compacted_count = sum(
        n_copies for (n_copies,) in collect_sorted_rows(first_df, "n_copies")
    )
    assert (
        compacted_count + quarantined_count
        == query_duckdb(awkward_dir, "FROM stored_values").num_rows
    )
    assert (
        collect_sorted_rows(second_df, "n_copies", "conflicting")
        == [(1, False)] * first_df.count()
    )


def test_snapshots_are_plain_json_and_preserve_earlier_runs(spark, tmp_path, folder):
    rows = download(
        "Ñandú",
        "dólar",
        "2024-01-05 10:00:00.000001",
        [(day("2024-01-02"), float("nan"))],
    )
    data_dir = deliver(tmp_path / "data", observations=rows)
    json_snapshot(spark, data_dir, folder.path, run_at=at("2024-01-05 11:00"))
    (first_file,) = Path(folder.path).glob(
        "raw/run_stamp=20240105_110000/indicator=*/*.json"
    )
    json_snapshot(spark, data_dir, folder.path, run_at=at("2024-02-05 11:00"))

    assert "Ñandú" in first_file.read_text(encoding="utf-8")
    assert json.loads(first_file.read_bytes()) == {
        "entity": "Ñandú",
        "fecha": "2024-01-02",
        "valor": None,
        "serie_id": "CODE",
        "descargado_en": "2024-01-05T10:00:00.000001Z",
        "indicador": "dólar",
    }
    assert collect_sorted_rows(read_snapshots(folder / "raw"), "run_stamp") == [
        ("20240105_110000",),
        ("20240205_110000",),
    ]


def test_warehouse_can_be_restored_from_raw_layer(spark, awkward_dir, folder):
    original, restored = (
        Warehouse(folder / name, Catalog.read(spark, awkward_dir))
        for name in ("lost", "new")
    )
    payloads = read_input(spark, awkward_dir, "payloads")
    for end_date in ("2024-06-30", "2024-12-31"):
        run_pipeline(
            payloads,
            original,
            date_end=day(end_date),
            every_response=True,
            run_at=at(end_date),
        ).or_raise()
    load_snapshots(original.raw, restored)
    assert_same_rows(restored.read(), original.read())


def test_high_water_mark_is_empty_without_stored_values(spark, tmp_path):
    assert (
        high_water_mark(spark, deliver(tmp_path, series_catalog=CATALOG)).collect()
        == []
    )


def test_replay_can_be_filtered_by_run_stamp(spark, small_dir):
    all_runs_df = snapshot_replay(spark, small_dir)
    run_stamp = all_runs_df.first().run_stamp
    assert_same_rows(
        snapshot_replay(spark, small_dir, stamp=run_stamp),
        all_runs_df.where(all_runs_df.run_stamp == run_stamp),
    )
