"""Maintenance jobs that fix side effects of append-only loading: missed revisions, duplicates and stale measures."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.catalog import Catalog
from macroledger.operators.enrichment import enrich, enrich_groups
from macroledger.operators.latest import drop_invalid, is_valid_observation
from macroledger.operators.quality import apply_quality_gate
from macroledger.operators.windows import Windows
from macroledger.plans.etl.load import (
    TABLE_ROW_COLUMNS,
    load_observations,
    open_warehouse,
    open_seeded_warehouse,
)
from macroledger.plans.etl.transform import TransformStage
from macroledger.session import run_concurrently, small_tasks
from macroledger.settings import POINT_KEYS
from macroledger.sources.files import keeps_files, resolve_work_folder
from macroledger.sources.inputs import SCHEMAS, read_observations, read_stored_values
from macroledger.sources.tables import Table
from macroledger.sources.warehouse import CuratedTable, Warehouse

MERGED_SCHEMA = f"{SCHEMAS['stored_values']}, previous_valor double, action string"
COMPACTED_SCHEMA = f"{SCHEMAS['stored_values']}, n_copies bigint, conflicting boolean"


def merge_revisions(stored: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the latest `valor`, stored `previous_valor` and merge `action` per series and date in either input.

    Aggregating the union takes one shuffle, whereas deduplicating and then joining would take two.
    """
    downloaded = F.struct("descargado_en", "valor").alias("downloaded")
    combined = (
        drop_invalid(observations)
        .select(*POINT_KEYS, downloaded)
        .unionByName(
            drop_invalid(stored).select(*POINT_KEYS, "valor"), allowMissingColumns=True
        )
    )
    current = F.max("downloaded")["valor"]
    previous = F.max("valor")
    action = (
        F.when(previous.isNull(), "inserted")
        .when(current != previous, "updated")
        .otherwise("kept")
    )
    return combined.groupBy(*POINT_KEYS).agg(
        F.coalesce(current, previous).alias("valor"),
        previous.alias("previous_valor"),
        action.alias("action"),
        current.isNotNull().alias("downloaded"),
    )


def upsert(observations: DataFrame, target: Table, initial: DataFrame) -> None:
    """Upsert the observations by rewriting the target. A target with no loads is seeded from `initial`."""
    loads = target.loads()
    stored = target.read_loads(loads) if loads else initial
    target.replace(
        merge_revisions(stored, observations).drop("downloaded"), based_on=loads
    )


def _quarantine_invalid_rows(stored: DataFrame, quarantine: Table) -> None:
    """Quarantine rows lacking a date or a finite value. Skip those already quarantined so retries are idempotent."""
    invalid_rows = stored.where(~is_valid_observation())
    quarantine.append(
        invalid_rows.exceptAll(quarantine.read())
        if quarantine.loads()
        else invalid_rows
    )


def compact(target: Table, quarantine: Table, initial: DataFrame) -> None:
    """Deduplicate the target by series and date. A target with no loads is seeded from `initial`.

    Rows lacking a date or a finite value are quarantined first, so an interrupted run cannot lose them.
    """
    loads = target.loads()
    stored = (target.read_loads(loads) if loads else initial).select(
        *POINT_KEYS, "valor"
    )
    _quarantine_invalid_rows(stored, quarantine)
    compacted = (
        drop_invalid(stored)
        .groupBy(*POINT_KEYS)
        .agg(
            F.max("valor").alias("valor"),
            F.count("*").alias("n_copies"),
            (F.min("valor") != F.max("valor")).alias("conflicting"),
        )
    )
    target.replace(compacted, based_on=loads)


def _rewrite_tables(
    warehouse: Warehouse, transform: Callable[[CuratedTable, DataFrame], DataFrame]
) -> None:
    """Overwrite each table that has a profile with the result of applying `transform` to its stored values."""

    def rewrite_table(table: CuratedTable) -> None:
        loads = table.loads()
        stored = table.as_series(table.read_loads(loads)).select(*POINT_KEYS, "valor")
        warehouse.replace(table, transform(table, stored), based_on=loads)

    warehouse.create()
    with small_tasks(warehouse.read()):
        run_concurrently(
            warehouse.spark,
            rewrite_table,
            [table for table in warehouse.tables.values() if table.profiles],
        )


def repair(warehouse: Warehouse) -> None:
    """Recompute every table's measures over each series' full history, preserving rows, dates and values.

    Rows lacking a date or a finite value are retained with null measures.
    """

    def recompute_measures(table: CuratedTable, stored: DataFrame) -> DataFrame:
        enriched = enrich_groups(drop_invalid(stored), table.keys, table.profiles)
        return enriched.unionByName(
            stored.where(~is_valid_observation()), allowMissingColumns=True
        )

    _rewrite_tables(warehouse, recompute_measures)


def revise(warehouse: Warehouse, observations: DataFrame) -> None:
    """Upsert the latest values from valid downloads, deduplicate by series and date, and recompute measures.

    Stored rows lacking a date or a finite value are first written to the warehouse's `quarantine` table.
    """
    quarantine = Table(warehouse.root / "quarantine", SCHEMAS["stored_values"])
    loads_by_table = {
        name: table.loads()
        for name, table in warehouse.tables.items()
        if table.profiles
    }
    _quarantine_invalid_rows(
        warehouse.read(loads_by_table).select(*POINT_KEYS, "valor"), quarantine
    )
    stage = TransformStage(
        observations, warehouse.catalog.profiles, warehouse.new_report()
    )
    valid_rows = apply_quality_gate(stage.candidates, stage.checks)

    def apply_revisions(table: CuratedTable, stored: DataFrame) -> DataFrame:
        merged = merge_revisions(stored, table.share_of(valid_rows))
        return enrich(merged, Windows(table.keys, ["fecha"]), table.profiles)

    _rewrite_tables(warehouse, apply_revisions)


@keeps_files
def upsert_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest values into the stored series, including revisions and backfills."""
    observations = read_observations(spark, data_dir)
    routable_rows = observations.where(
        F.col("indicador").isin(*Catalog.read(spark, data_dir).tables)
    )
    target = Table(
        resolve_work_folder(spark, output_dir) / "merged_values", MERGED_SCHEMA
    )
    upsert(routable_rows, target, initial=read_stored_values(spark, data_dir))
    return target.read()


@keeps_files
def compact_stored_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate each stored series by date and quarantine invalid rows."""
    folder = resolve_work_folder(spark, output_dir)
    target = Table(folder / "compacted_values", COMPACTED_SCHEMA)
    quarantine = Table(folder / "quarantine", SCHEMAS["stored_values"])
    compact(target, quarantine, initial=read_stored_values(spark, data_dir))
    return target.read()


@keeps_files
def repair_derived_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all downloads, then fix the stale flags and spurious nulls caused by incremental appends."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    load_observations(read_observations(spark, data_dir), warehouse, stamp=None)
    repair(warehouse)
    return warehouse.read().select(*TABLE_ROW_COLUMNS)


@keeps_files
def revise_curated_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply revisions and backfills directly to the curated tables and recompute their measures."""
    warehouse = open_seeded_warehouse(spark, data_dir, output_dir)
    revise(warehouse, read_observations(spark, data_dir))
    return warehouse.read().select(*TABLE_ROW_COLUMNS)
