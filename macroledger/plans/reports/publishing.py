"""Publishes the dashboard's views over a warehouse, and shows how a later load changes them."""

import hashlib
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.catalog import DASHBOARD_CATALOG
from macroledger.plans.reports.definitions import publish
from macroledger.settings import today
from macroledger.sources.files import keeps_files, materialize, resolve_work_folder
from macroledger.sources.inputs import read_stored_values
from macroledger.sources.warehouse import Warehouse

MAIN_VIEWS = (
    "vw_resumen_mensual",
    "vw_uf_anual",
    "vw_ipc_acumulado_anual",
    "vw_ultimos_13_meses",
)


def compute_view_coverage(warehouse: Warehouse) -> DataFrame:
    """Return the current row count and year range for each main view and entity."""
    views = [
        warehouse.spark.sql(
            f"SELECT '{view}' AS view_name, entity, anio FROM {warehouse.database}.{view}"
        )
        for view in MAIN_VIEWS
    ]
    return (
        reduce(DataFrame.unionByName, views)
        .groupBy("view_name", "entity")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("anio").alias("first_year"),
            F.max("anio").alias("last_year"),
        )
    )


@keeps_files
def publish_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    publish_at: date | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the views between two loads of a new warehouse, and count their rows before and after the second.

    Stored values dated before `publish_at` (default: July 1 of the `as_of` year) are loaded first, and the rest
    after the views are created. If `database` is omitted, its name is derived from the warehouse location.
    """
    as_of = as_of or today()
    publish_at = publish_at or as_of.replace(month=7, day=1)
    root = resolve_work_folder(spark, output_dir)
    database = (
        database or f"dashboard_{hashlib.sha256(root.uri.encode()).hexdigest()[:12]}"
    )
    warehouse = Warehouse(root, DASHBOARD_CATALOG, database)
    if any(warehouse.loads().values()):
        raise FileExistsError(f"{root.path} already holds a warehouse")

    stored = read_stored_values(spark, data_dir)
    is_before_cutoff = (F.col("fecha") < publish_at).eqNullSafe(True)
    warehouse.import_values(stored.where(is_before_cutoff))
    publish(warehouse, as_of)
    initial_counts = materialize(
        compute_view_coverage(warehouse).select(
            "view_name", "entity", F.col("n_rows").alias("rows_before")
        )
    )
    warehouse.import_values(stored.where(~is_before_cutoff))
    return (
        compute_view_coverage(warehouse)
        .join(initial_counts, ["view_name", "entity"], "left")
        .fillna({"rows_before": 0})
        .select(
            "view_name",
            "entity",
            "rows_before",
            F.col("n_rows").alias("rows_after"),
            "first_year",
            "last_year",
        )
    )
