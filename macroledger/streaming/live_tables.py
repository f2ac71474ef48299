"""Tables maintained from the download stream. Results do not depend on arrival order, batching or lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.functions.numbers import percent_change
from macroledger.operators.latest import current_values, date_window_desc, top_rows
from macroledger.settings import DAILY_INDICATORS, SERIES_KEYS
from macroledger.sources.files import Folder, keeps_files, resolve_work_folder
from macroledger.sources.inputs import stream_input
from macroledger.streaming.batches import for_each_batch
from macroledger.streaming.keyed_table import (
    KeyedTable,
    make_latest_batch_merge,
    with_batch,
)
from macroledger.streaming.stateful import (
    PACKED_ROW_SETTINGS,
    month_statistics,
    deduplicate_within_partitions,
)

POINTS_SCHEMA = (
    "entity string, indicador string, fecha date, valor double, descargado_en timestamp"
)
CARDS_SCHEMA = f"{POINTS_SCHEMA}, previous_date date, previous_valor double, previous_download timestamp, change_pct double"
MONTHS_SCHEMA = (
    "entity string, indicador string, anio bigint, mes bigint, "
    "n_days bigint, promedio double, minimo double, maximo double, batch bigint"
)

# Maps the columns of a KPI card's latest point to those of its previous point.
_PREVIOUS = {
    "fecha": "previous_date",
    "valor": "previous_valor",
    "descargado_en": "previous_download",
}


def _build_cards(points: DataFrame) -> DataFrame:
    """Build one KPI card per series from the current values of its two latest dates."""
    window = date_window_desc(*SERIES_KEYS)
    previous = {
        target: F.lead(source).over(window) for source, target in _PREVIOUS.items()
    }
    cards = top_rows(current_values(points).withColumns(previous), window, 1).drop(
        "rank"
    )
    return cards.withColumn(
        "change_pct", percent_change(F.col("valor"), F.col("previous_valor"))
    )


def _merge_cards(cards: DataFrame) -> DataFrame:
    """Merge cards into one per series. Older dates can never re-enter the latest two, so no other state is needed."""
    latest = F.struct(*_PREVIOUS)
    previous = F.struct(
        *(F.col(source).alias(target) for target, source in _PREVIOUS.items())
    )
    return _build_cards(cards.select(*SERIES_KEYS, F.inline(F.array(latest, previous))))


def current_values_table(folder: Folder) -> KeyedTable:
    """Return the table that `track_current_values` maintains in `folder`. It can be read while the stream runs."""
    return KeyedTable(folder / "table", POINTS_SCHEMA, current_values)


def cards_table(folder: Folder) -> KeyedTable:
    """Return the table that `track_cards` maintains in `folder`."""
    return KeyedTable(folder / "table", CARDS_SCHEMA, _merge_cards)


def months_table(folder: Folder) -> KeyedTable:
    """Return the table that `track_months` maintains in `folder`."""
    return KeyedTable(
        folder / "table",
        MONTHS_SCHEMA,
        make_latest_batch_merge([*SERIES_KEYS, "anio", "mes"]),
    )


def track_current_values(observations: DataFrame, folder: Folder) -> DataFrame:
    """Upsert each batch of observations into the table of current values, and return the table."""
    table = current_values_table(folder)
    for_each_batch(
        deduplicate_within_partitions(observations),
        folder,
        lambda points, _: table.upsert(points),
    )
    return table.read()


def track_cards(observations: DataFrame, folder: Folder) -> DataFrame:
    """Upsert the KPI cards of the series in each batch of observations, and return all cards."""
    table = cards_table(folder)
    latest_points = deduplicate_within_partitions(observations, last_dates=2)
    for_each_batch(
        latest_points, folder, lambda points, _: table.upsert(_build_cards(points))
    )
    return table.read().drop("descargado_en", "previous_download")


def track_months(observations: DataFrame, folder: Folder) -> DataFrame:
    """Upsert statistics for the months affected by each batch of observations, and return all months."""
    table = months_table(folder)
    updates = month_statistics(observations)
    for_each_batch(
        updates,
        folder,
        lambda df, batch_id: table.upsert(with_batch(df, batch_id)),
        PACKED_ROW_SETTINGS,
    )
    return table.read().drop("batch")


@keeps_files
def stream_current_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table with the latest known value of every observation."""
    observations = stream_input(spark, data_dir, "observations", files_per_batch)
    return track_current_values(
        observations, resolve_work_folder(spark, output_dir) / "current_values"
    )


@keeps_files
def stream_latest_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the dashboard's KPI cards: each series' latest value and its change from the previous date."""
    observations = stream_input(spark, data_dir, "observations", files_per_batch)
    return track_cards(
        observations, resolve_work_folder(spark, output_dir) / "latest_kpis"
    )


@keeps_files
def stream_monthly_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the monthly mean, min and max of each daily series, excluding superseded values."""
    observations = stream_input(spark, data_dir, "observations", files_per_batch)
    daily = observations.where(F.col("indicador").isin(*DAILY_INDICATORS))
    return track_months(daily, resolve_work_folder(spark, output_dir) / "monthly_stats")
