"""Streaming ingestion of landed responses into an observations table or the curated tables."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.catalog import Catalog
from macroledger.operators.enrichment import enrich, enrich_groups
from macroledger.operators.latest import drop_invalid
from macroledger.operators.marks import is_after_high_water_mark
from macroledger.operators.measures import Measure
from macroledger.operators.windows import Windows, filter_skewed_sizes
from macroledger.plans.etl.load import (
    TABLE_ROW_COLUMNS,
    LoadPlan,
    open_seeded_warehouse,
)
from macroledger.plans.etl.runs import (
    RESPONSE_ORDER,
    get_accepted_responses,
    validate_responses,
    deduplicate_responses,
)
from macroledger.profiles import Profile
from macroledger.session import small_tasks, repartition_small_input
from macroledger.settings import HISTORY_START, ROW_ORDER, SERIES_KEYS, today
from macroledger.sources.files import (
    Folder,
    keeps_files,
    materialize,
    materialize_by,
    resolve_work_folder,
)
from macroledger.sources.inputs import read_input, stream_input
from macroledger.sources.responses import (
    FAILED_STATUSES,
    OBSERVATION_COLUMNS,
    parse_responses,
)
from macroledger.sources.snapshots import run_stamp, write_snapshot
from macroledger.sources.warehouse import CuratedTable, Warehouse
from macroledger.streaming.batches import drain, for_each_batch


def extract_stream(
    payloads: DataFrame,
    catalog: Catalog,
    folder: Folder,
    date_start: date = HISTORY_START,
    date_end: date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Extract each new response exactly once and return the observations and the failed responses.

    Both are partitions of one sink, so each body is parsed once and the two outputs commit atomically.
    """
    is_failed = F.col("status").isin(*FAILED_STATUSES)
    rows = (
        parse_responses(payloads, date_start, date_end)
        .withColumn(
            "indicador",
            F.explode_outer(F.when(~is_failed, catalog.indicators_of_code())),
        )
        .where(
            is_failed | (F.col("indicador").isNotNull() & (F.array_size("points") > 0))
        )
        .select("*", F.inline_outer("points"))
        .select(*OBSERVATION_COLUMNS, "indicador", "status")
    )
    written = drain(rows, folder, "status")
    failures = written.where(is_failed).select(
        "request_id", "entity", "serie_id", "descargado_en", "status"
    )
    return written.where(~is_failed).drop("status"), failures


def _filter_measures(
    profiles: Mapping[str, Profile], predicate: Callable[[Measure], bool]
) -> dict[str, Profile]:
    return {
        indicator: replace(
            profile,
            measures={name: m for name, m in profile.measures.items() if predicate(m)},
        )
        for indicator, profile in profiles.items()
    }


def stage_incremental_rows(plan: LoadPlan) -> DataFrame:
    """Stage the new rows and their stored history, partitioned by indicator so each table reads only its own rows.

    The plan must be built with `with_history=True`. Only stored rows have a non-null `age`.
    """
    keys = plan.downloads.keys
    # Attach high-water marks before exploding, so refetched dates are never shuffled or sorted as separate rows.
    responses = plan.downloads.accepted.select(*keys, "points.fecha", "points.valor")
    with_marks = plan.with_marks(responses, Windows(keys, ROW_ORDER))
    points = with_marks.select(*keys, "mark", F.inline(F.arrays_zip("fecha", "valor")))
    rows = (
        points.where(is_after_high_water_mark())
        .drop("mark")
        .unionByName(plan.stored_rows(), allowMissingColumns=True)
    )
    with small_tasks(rows):
        return materialize_by(rows, "indicador", sorted(plan.indicators))


def enrich_incremental_rows(
    staged_rows: DataFrame, sizes: DataFrame, table: CuratedTable
) -> DataFrame:
    """Return a table's new rows from `stage_incremental_rows`, with measures computed using its stored history.

    Look-ahead measures are computed within a single response, so the result does not depend on batching.
    See `apply_over_groups` for `sizes`.
    """
    leading = _filter_measures(table.profiles, lambda measure: measure.after > 0)
    trailing = _filter_measures(table.profiles, lambda measure: measure.after == 0)
    # Each response was exploded from a single row, so it fits in one task.
    per_response = Windows((*SERIES_KEYS, *RESPONSE_ORDER), ROW_ORDER)
    is_new = F.col("age").isNull()
    history_rows = max(profile.history_rows for profile in trailing.values())
    series = drop_invalid(table.share_of(staged_rows)).where(
        is_new | (F.col("age") <= history_rows)
    )
    if any(profile.measures for profile in leading.values()):
        # Add a tiebreaker so duplicate rows sort in the same order in both passes.
        new_rows = per_response.running_total(series.where(is_new), "place", F.lit(1))
        per_response = replace(per_response, order=(*ROW_ORDER, "place"))
        series = enrich(new_rows, per_response, leading).unionByName(
            series.where(~is_new), allowMissingColumns=True
        )
    return enrich_groups(
        series, SERIES_KEYS, trailing, table.share_of(sizes), per_response.order
    ).where(is_new)


def incremental_refresh(
    payloads: DataFrame,
    warehouse: Warehouse,
    date_start: date = HISTORY_START,
    date_end: date | None = None,
) -> None:
    """Validate and snapshot a stream of responses, append their new dates to the curated tables, and stop.

    Each batch is filtered against the tables' high-water marks, so replaying it appends no duplicates. It reads only
    the buckets of its own entities. Files must land in chronological order, since a backlog is split into batches.
    """

    def load_batch(batch: DataFrame, _: int) -> None:
        with small_tasks(batch):
            # Materialize once, or the snapshot, the plan and every table would each repeat the deduplication.
            responses = get_accepted_responses(
                materialize(deduplicate_responses(batch.where(F.col("status") == "ok")))
            )
            write_snapshot(responses.rows, warehouse.raw, run_stamp())
        plan = LoadPlan(responses, warehouse, with_history=True)
        if plan.indicators:
            staged_rows = stage_incremental_rows(plan)
            sizes = filter_skewed_sizes(
                staged_rows.groupBy(*SERIES_KEYS).agg(F.count("*").alias("n_rows"))
            )
            plan.execute(
                lambda table: enrich_incremental_rows(staged_rows, sizes, table)
            )

    warehouse.create()
    validated = validate_responses(payloads, warehouse.catalog, date_start, date_end)
    for_each_batch(validated, warehouse.root / "refresh", load_batch)


@keeps_files
def stream_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    date_end: date | None = None,
) -> DataFrame:
    """Extract incoming responses into a table of clean, labelled observations, each exactly once."""
    payloads = stream_input(spark, data_dir, "payloads", files_per_batch)
    payloads = repartition_small_input(
        payloads, sized_like=read_input(spark, data_dir, "payloads")
    )
    folder = resolve_work_folder(spark, output_dir) / "extracted"
    observations, _ = extract_stream(
        payloads, Catalog.read(spark, data_dir), folder, date_end=date_end or today()
    )
    return observations


@keeps_files
def stream_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    date_end: date | None = None,
) -> DataFrame:
    """Load newly landed responses into the curated tables and return all rows appended since the seed load."""
    warehouse = open_seeded_warehouse(spark, data_dir, output_dir)
    payloads = stream_input(spark, data_dir, "payloads", files_per_batch)
    payloads = repartition_small_input(
        payloads, sized_like=read_input(spark, data_dir, "payloads")
    )
    incremental_refresh(payloads, warehouse, date_end=date_end or today())
    # Skip each table's first load, which seeds it with the stored values.
    return warehouse.read(
        {name: loads[1:] for name, loads in warehouse.loads().items()}
    ).select(*TABLE_ROW_COLUMNS)
