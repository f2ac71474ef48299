"""Larger inputs increase task count rather than task size, without changing results."""

import uuid
from contextlib import contextmanager

import pytest

from macroledger.jobs import all_jobs
from macroledger.plans.etl.load import (
    TABLE_ROW_COLUMNS,
    load_observations,
    open_warehouse,
)
from macroledger.plans.etl.upkeep import repair
from macroledger.session import (
    MAX_TASK_ROWS,
    TASK_INPUT_BYTES,
    small_tasks,
    source_bytes,
)
from macroledger.settings import UF
from macroledger.sources.inputs import (
    read_observations,
    read_stored_values,
    stream_input,
)
from macroledger.streaming.batches import for_each_batch
from macroledger.streaming.live_tables import current_values_table
from tests.support import (
    CATALOG,
    assert_matches_reference_sql,
    configured,
    make_date_range,
    deliver,
    download,
    collect_sorted_rows,
)

JOBS = all_jobs()


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("many_files")
    for file_index in range(4 * spark.sparkContext.defaultParallelism):
        points = [
            (fecha, 1.0 + file_index + max(i, 11))
            for i, fecha in enumerate(make_date_range("2023-01-01", 40))
        ]
        rows = [
            row
            for entity_index in range(8)
            for row in download(
                f"entity {file_index} {entity_index}", UF, "2024-01-01", points
            )
        ]
        stored_rows = [(entity, UF, fecha, valor) for entity, fecha, valor, *_ in rows]
        deliver(data_dir, observations=rows, stored_values=stored_rows)
    return deliver(data_dir, series_catalog=CATALOG)


@contextmanager
def wide_stages(spark):
    """Treat tiny tables as large and yield a list, populated on exit, of stages that ran over two tasks per core."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    settings = {
        TASK_INPUT_BYTES: 1_000,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
        # Keep file listing on the driver so it does not count as a stage.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 10_000,
    }
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with configured(spark, settings):
            yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_infos = filter(None, map(tracker.getStageInfo, stage_ids))
    stages += [
        stage
        for stage in stage_infos
        if stage.numCompletedTasks > 2 * sc.defaultParallelism
    ]


def test_small_tasks_restores_config_and_preserves_session_overrides(spark, many_files):
    min_partitions_key = "spark.sql.files.minPartitionNum"
    partition_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    df = read_observations(spark, many_files)
    with small_tasks(df) as needs_split:
        assert not needs_split and spark.conf.get(min_partitions_key, None) is None
    with configured(spark, {TASK_INPUT_BYTES: 1, partition_size_key: "3m"}):
        with small_tasks(df.join(df, "entity")) as needs_split:
            assert needs_split and int(
                spark.conf.get(min_partitions_key)
            ) == 2 * source_bytes(df)
            assert spark.conf.get(partition_size_key) == "3m"
        assert spark.conf.get(min_partitions_key, None) is None


def test_frozen_values_are_detected_in_small_tasks(spark, many_files):
    with wide_stages(spark) as stages:
        assert_matches_reference_sql(
            JOBS["frozen_values"](spark, many_files), "frozen_values", many_files
        )
    assert len(stages) >= 3


@pytest.mark.parametrize(
    ("min_rows", "runs"), [(1, [(1, 1), (2, 1), (3, 2), (4, 1)]), (2, [(3, 2)])]
)
def test_frozen_values_includes_runs_of_minimum_length(spark, tmp_path, min_rows, runs):
    rows = download(
        "A",
        UF,
        "2024-02-01",
        zip(make_date_range("2024-01-01", 5), [1.0, 2.0, 3.0, 3.0, 4.0]),
    )
    result_df = JOBS["frozen_values"](
        spark, deliver(tmp_path, observations=rows), min_rows
    )
    assert collect_sorted_rows(result_df, "valor", "n_rows") == runs


def test_snapshot_is_written_in_small_tasks(spark, many_files):
    with wide_stages(spark) as stages:
        snapshot_df = JOBS["json_snapshot"](spark, many_files)
    assert stages
    assert_matches_reference_sql(snapshot_df, "json_snapshot", many_files)


def test_micro_batch_files_are_capped_at_max_task_rows(spark, tmp_path, folder):
    rows = download(
        "A",
        UF,
        "2024-02-01",
        [(fecha, 1.0) for fecha in make_date_range("2024-01-01", 25)],
    )
    row_counts = []

    def record_rows_per_file(batch_df, _):
        row_counts.extend(
            collect_sorted_rows(
                batch_df.select("_metadata.file_path").groupBy("file_path").count(),
                "count",
            )
        )

    with configured(spark, {MAX_TASK_ROWS: 10}):
        for_each_batch(
            stream_input(
                spark, deliver(tmp_path / "data", observations=rows), "observations"
            ),
            folder,
            record_rows_per_file,
        )
    assert row_counts == [(5,), (10,), (10,)]


def test_batches_are_upserted_in_small_tasks(spark, many_files, folder):
    table = current_values_table(folder)
    # The first upserts are appended, and a later one triggers compaction.
    for _ in range(3):
        with wide_stages(spark) as stages:
            table.upsert(read_observations(spark, many_files).drop("serie_id"))
        assert len(stages) >= 2
    assert_matches_reference_sql(table.read(), "stream_current_values", many_files)


def test_downloads_are_staged_and_loaded_in_small_tasks(spark, many_files):
    warehouse = open_warehouse(spark, many_files)
    with wide_stages(spark) as stages:
        load_observations(read_observations(spark, many_files), warehouse, stamp=None)
    assert len(stages) >= 4
    assert_matches_reference_sql(
        warehouse.read().select(*TABLE_ROW_COLUMNS), "load_all", many_files
    )


def test_tables_are_repaired_in_small_tasks(spark, many_files):
    warehouse = open_warehouse(spark, many_files)
    warehouse.import_values(read_stored_values(spark, many_files))
    with wide_stages(spark) as stages:
        repair(warehouse)
    assert len(stages) >= 3
    assert_matches_reference_sql(
        warehouse.read().select(*TABLE_ROW_COLUMNS),
        "repair_derived_columns",
        many_files,
    )


def test_requests_are_planned_in_small_tasks(spark, many_files):
    with wide_stages(spark) as stages:
        assert_matches_reference_sql(
            JOBS["plan_next_requests"](spark, many_files),
            "plan_next_requests",
            many_files,
        )
    assert len(stages) >= 3
