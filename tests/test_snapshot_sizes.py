"""Tests that large snapshots are compressed and contain the same JSON records as uncompressed ones."""

import gzip
import json
import random
from pathlib import Path

import pytest

from macroledger.jobs import all_jobs
from macroledger.session import MAX_TASK_ROWS
from macroledger.settings import UF
from macroledger.sources.snapshots import COMPRESS_FROM_BYTES, read_snapshots
from tests.support import (
    CATALOG,
    assert_matches_reference_sql,
    at,
    body,
    configured,
    make_date_range,
    deliver,
    download,
    collect_sorted_rows,
)

JOBS = all_jobs()
ENTITIES, DAYS = 50, 3_000


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    # Use random values in the synthetic series so that the tables exceed 1 MB on disk.
    rng = random.Random(1)
    observations = []
    payloads = []
    for i in range(ENTITIES):
        points = [
            (fecha, round(rng.uniform(100, 200), 6))
            for fecha in make_date_range("2015-01-01", DAYS)
        ]
        observations += download(f"Ñandú {i}", UF, "2024-01-01", points)
        payloads.append((i, f"Ñandú {i}", "UF", at("2024-01-01"), 200, body(points)))
    tables = {
        "series_catalog": CATALOG,
        "observations": observations,
        "payloads": payloads,
        "stored_values": [],
    }
    return deliver(tmp_path_factory.mktemp("large"), **tables)


def assert_keeps_all_rows_compressed(spark, job_name, data_dir, layer="raw"):
    result = JOBS[job_name](spark, data_dir)
    assert_matches_reference_sql(result, job_name, data_dir)
    files = list(Path(result.output_dir, layer).rglob("part-*"))
    assert all(file.name.endswith(".json.gz") for file in files)
    lines = [
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).decode().splitlines()
    ]
    assert all("Ñandú" in line for line in lines)
    assert (
        len({(record["entity"], record["fecha"]) for record in map(json.loads, lines)})
        == ENTITIES * DAYS
    )
    assert len(lines) == ENTITIES * DAYS
    assert sum(file.stat().st_size for file in files) < sum(map(len, lines)) / 5


def test_large_load_compresses_snapshot(spark, large_dir):
    assert_keeps_all_rows_compressed(spark, "load_all", large_dir)


def test_large_batch_is_read_back_from_compressed_files(spark, large_dir):
    assert_keeps_all_rows_compressed(spark, "json_snapshot", large_dir)


def test_compressed_files_respect_row_limit_and_match_uncompressed_content(
    spark, tmp_path, folder
):
    points = zip(
        [None, *make_date_range("2024-01-01", 4)], [1.0, None, float("nan"), 2.5, 3.0]
    )
    data_dir = deliver(
        tmp_path / "data",
        observations=download("Ñandú", "dólar", "2024-01-05 10:00:00.000001", points),
    )
    uncompressed = JOBS["json_snapshot"](
        spark, data_dir, folder.path, run_at=at("2024-01-05")
    )
    with configured(spark, {COMPRESS_FROM_BYTES: 0, MAX_TASK_ROWS: 2}):
        compressed = JOBS["json_snapshot"](
            spark, data_dir, folder.path, run_at=at("2024-02-05")
        )

    (uncompressed_file,) = Path(uncompressed.location).rglob("*.json")
    lines_per_file = [
        gzip.decompress(file.read_bytes()).splitlines()
        for file in Path(compressed.location).rglob("*.json.gz")
    ]
    assert sorted(map(len, lines_per_file)) == [1, 2, 2]
    assert sorted(line for lines in lines_per_file for line in lines) == sorted(
        uncompressed_file.read_bytes().splitlines()
    )
    run_counts_df = read_snapshots(folder / "raw").groupBy("run_stamp").count()
    assert collect_sorted_rows(run_counts_df) == [
        ("20240105_000000", 5),
        ("20240205_000000", 5),
    ]


def test_large_enriched_snapshot_is_compressed(spark, large_dir):
    assert_keeps_all_rows_compressed(
        spark, "enriched_snapshot", large_dir, "enriched_snapshots"
    )


def test_large_load_with_custom_transforms_compresses_snapshots(spark, large_dir):
    assert_keeps_all_rows_compressed(spark, "isolate_failing_transform", large_dir)


def test_large_refresh_compresses_snapshot(spark, large_dir):
    assert_keeps_all_rows_compressed(spark, "stream_incremental_refresh", large_dir)


def test_large_scheduled_run_backlog_compresses_snapshot(spark, large_dir):
    assert_keeps_all_rows_compressed(spark, "scheduled_runs", large_dir)
