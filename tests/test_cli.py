"""Tests for the command-line interface."""

import json

import pytest

from macroledger.cli import main
from macroledger.settings import TODAY_ENV_VAR
from tests.support import CATALOG, assert_matches_reference_sql, at, body, day, deliver


@pytest.fixture
def options(tmp_path, spark):
    payloads = [
        (
            1,
            "A",
            "UF",
            at("2024-03-05"),
            200,
            body([(day("2019-12-31"), 1.0), (day("2024-03-01"), 2.0)]),
        )
    ]
    data_dir = deliver(tmp_path / "data", series_catalog=CATALOG, payloads=payloads)
    return ["--data", data_dir, "--warehouse", str(tmp_path / "warehouse")]


def test_warehouse_commands_run_end_to_end(spark, options, capsys):
    assert main(["run", *options, "--start", "2020-01-01"]) == 0
    report = json.loads(capsys.readouterr().out)
    assert (report["status"], report["responses"], report["new_rows"]) == (
        "ok",
        {"ok": 1},
        1,
    )
    assert spark.read.parquet(report["report"]).first().indicador == "uf_diario"
    for command in ("publish", "refresh", "repair"):
        assert main([command, *options, "--database", "scripted"]) == 0
    assert spark.table("scripted.vw_kpis_actuales").first().valor == 2

    data_args, warehouse_dir = options[:2], options[3]
    assert (
        main(
            [
                "restore",
                *data_args,
                "--raw",
                f"{warehouse_dir}/raw",
                "--warehouse",
                f"{warehouse_dir}_new",
                "--database",
                "restored",
            ]
        )
        == 0
    )
    assert (
        spark.table("restored.uf_diario").collect()
        == spark.table("scripted.uf_diario").collect()
    )


def test_failed_run_reports_error_and_exits_nonzero(options, tmp_path, capsys):
    (tmp_path / "warehouse").write_text("a file where the folder should be")
    assert main(["run", *options]) == 1
    assert json.loads(capsys.readouterr().out)["status"] == "error"
    assert main(["run", *options, "--data", str(tmp_path / "nowhere")]) == 1
    assert "nowhere" in json.loads(capsys.readouterr().out)["message"]


def test_lists_jobs_and_saves_job_output(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "latest_kpis" in capsys.readouterr().out
    assert (
        main(
            [
                "job",
                "latest_kpis",
                "--data",
                small_dir,
                "--save",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path / "result")), "latest_kpis", small_dir
    )


@pytest.mark.parametrize(("dates", "new_rows"), [([], 2), (["--end", "2024-12-31"], 1)])
def test_job_end_date_defaults_to_today(spark, tmp_path, monkeypatch, dates, new_rows):
    monkeypatch.delenv(TODAY_ENV_VAR)
    payloads = [
        (
            1,
            "A",
            "UF",
            at("2025-03-05"),
            200,
            body([(day("2024-12-31"), 1.0), (day("2025-03-01"), 2.0)]),
        )
    ]
    data_dir = deliver(tmp_path / "data", series_catalog=CATALOG, payloads=payloads)
    assert (
        main(
            [
                "job",
                "full_run",
                "--data",
                data_dir,
                "--save",
                str(tmp_path / "result"),
                *dates,
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().new_rows == new_rows
