"""Table writes are atomic and enforce the declared schema."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from macroledger.plans.etl.load import append_new_dates
from macroledger.sources.files import CHECKPOINT_DIR, materialize, resolve_work_folder
from macroledger.sources.inputs import SCHEMAS
from macroledger.sources.tables import SchemaMismatch, Table
from macroledger.streaming.keyed_table import KeyedTable, make_latest_batch_merge
from tests.support import arrow_table, day, collect_sorted_rows


@pytest.fixture
def table(folder):
    return Table(folder, "id bigint")


def test_missing_table_reads_as_empty_but_corrupt_table_raises(spark, table):
    assert table.read().collect() == []
    load = table.append(spark.range(2))
    # Add a deliberately corrupt Parquet file.
    Path(load.path, "part-broken.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="part-broken"):
        table.read().collect()


def test_append_rejects_mismatched_schema(spark, table):
    ids_df = spark.range(1)
    for invalid_df in (
        ids_df.toDF("other"),
        ids_df.withColumn("extra", F.lit(1)),
        ids_df.select(F.col("id").cast("string")),
    ):
        with pytest.raises(SchemaMismatch):
            table.append(invalid_df)
    assert not table.exists()


def test_table_cannot_be_reopened_with_different_schema(table, folder):
    table.create()
    with pytest.raises(SchemaMismatch):
        Table(folder, "id string").create()


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(spark.range(2))
    failing_df = spark.range(8).select(
        F.when(F.col("id") == 7, F.raise_error("stop"))
        .otherwise(F.col("id"))
        .alias("id")
    )
    with pytest.raises(Exception, match="stop"):
        write(table, failing_df)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") + 10))
    table.append(spark.range(1))
    assert collect_sorted_rows(table.read()) == [(0,), (10,), (11,)]
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_concurrent_write_based_on_stale_snapshot_is_rejected(spark, table, write):
    base_loads = table.loads()
    table.append(spark.range(1), based_on=base_loads)
    with pytest.raises(FileExistsError):
        write(table, spark.range(5), based_on=base_loads)
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_append_new_dates_respects_high_water_marks_and_is_idempotent(spark, folder):
    def make_batch(*rows):
        return spark.createDataFrame(
            arrow_table("stored_values", [(e, "x", day(d), v) for e, d, v in rows])
        )

    target = Table(folder, SCHEMAS["stored_values"])
    append_new_dates(make_batch(("A", "2024-02-05", None)), target)
    incoming_df = make_batch(
        ("A", "2024-02-04", 1),
        ("A", "2024-02-05", 2),
        ("A", "2024-02-06", 3),
        ("B", "2020-01-01", 4),
    )
    append_new_dates(incoming_df, target)
    append_new_dates(incoming_df, target)
    assert collect_sorted_rows(target.read(), "valor") == [(None,), (3.0,), (4.0,)]
    assert len(target.loads()) == 2


def test_upserts_are_merged_on_read_and_eventually_compacted(spark, folder):
    table = KeyedTable(folder, "id bigint, batch int", make_latest_batch_merge(["id"]))
    for batch_id in range(4):
        table.upsert(
            spark.range(batch_id, batch_id + 2).withColumn("batch", F.lit(batch_id))
        )
        assert collect_sorted_rows(table.read()) == [
            (key, min(key, batch_id)) for key in range(batch_id + 2)
        ]
    assert len(table.table.loads()) < 4


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        resolve_work_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
