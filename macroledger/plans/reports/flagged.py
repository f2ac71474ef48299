"""Builds the monthly summary from the curated tables' stored measures and flags, without recomputing them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.functions.dates import calendar_parts
from macroledger.operators.copies import (
    COPIES,
    count_duplicates,
    join_with_counts,
    restore_copies,
)
from macroledger.plans.etl.load import load_observations, open_warehouse
from macroledger.sources.files import keeps_files
from macroledger.sources.inputs import read_observations

ENTITY_MONTH_KEYS = ["entity", "anio", "mes"]


def join_on_date(
    spine: DataFrame, monthly: DataFrame, columns: dict[str, str]
) -> DataFrame:
    """Join renamed monthly columns to a spine with duplicate counts, on entity and exact date."""
    renamed = monthly.select(
        "entity", "fecha", *(F.col(old).alias(new) for old, new in columns.items())
    )
    return join_with_counts(spine, renamed, ["entity", "fecha"])


def join_flagged_month_end(spine: DataFrame, daily: DataFrame, name: str) -> DataFrame:
    """Join daily values flagged as month-end to a spine with duplicate counts. Multiple flags in a month fan out."""
    month_ends = daily.where("es_fin_de_mes").select(
        *ENTITY_MONTH_KEYS, F.col("valor").alias(name)
    )
    return join_with_counts(spine, month_ends, ENTITY_MONTH_KEYS)


def join_latest_in_month(spine: DataFrame, daily: DataFrame, name: str) -> DataFrame:
    """Join each month's latest daily value, taking the largest on ties. Missing months are not forward-filled."""
    latest = daily.groupBy(*ENTITY_MONTH_KEYS).agg(
        F.max(F.struct("fecha", "valor"))["valor"].alias(name)
    )
    return spine.join(latest, ENTITY_MONTH_KEYS, "left")


def build_summary_from_stored_flags(curated: DataFrame) -> DataFrame:
    """Join the curated tables into a monthly summary using their stored measures and month-end flags.

    Each load flags its own last observed day, so a month that spans multiple loads appears multiple times.
    """

    def filter_table(name: str) -> DataFrame:
        return curated.where(F.col("table_name") == name)

    inflation = filter_table("ipc_mensual").select(
        "entity",
        "fecha",
        *calendar_parts(("anio", "mes", "mes_nombre")),
        F.col("valor").alias("ipc_variacion_mensual"),
        F.col("variacion_anual").alias("ipc_variacion_anual"),
    )
    activity_aliases = {
        "valor": "indice_imacec",
        "variacion_anual_pct": "imacec_variacion_anual",
    }
    return (
        count_duplicates(inflation)
        .transform(join_on_date, filter_table("imacec_mensual"), activity_aliases)
        .transform(join_flagged_month_end, filter_table("uf_diario"), "uf_fin_mes")
        .transform(join_latest_in_month, filter_table("dolar_diario"), "dolar_fin_mes")
        .select(
            *inflation.columns,
            *activity_aliases.values(),
            "uf_fin_mes",
            "dolar_fin_mes",
            COPIES,
        )
        .transform(restore_copies, "entity", "fecha")
    )


@keeps_files
def monthly_summary_flagged(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all downloads, then build the monthly summary from the flags stored at load time."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    load_observations(read_observations(spark, data_dir), warehouse, stamp=None)
    return build_summary_from_stored_flags(warehouse.read())
