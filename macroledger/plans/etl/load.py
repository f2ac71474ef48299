"""Load stage: snapshot valid downloads, then incrementally append them to the curated tables."""

import logging
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroledger.catalog import Catalog
from macroledger.operators.enrichment import enrich
from macroledger.operators.latest import current_values, is_valid_observation, top_rows
from macroledger.operators.marks import (
    select_incremental_downloads,
    is_after_high_water_mark,
    filter_after_high_water_mark,
)
from macroledger.operators.quality import apply_quality_gate
from macroledger.operators.windows import Windows, apply_over_groups
from macroledger.plans.etl.transform import TransformStage
from macroledger.profiles import STANDARD_MEASURES
from macroledger.session import SparkThreadPool, small_tasks
from macroledger.settings import POINT_KEYS, ROW_ORDER, SERIES_KEYS
from macroledger.sources.files import (
    Folder,
    keeps_files,
    materialize,
    materialize_by,
    resolve_work_folder,
)
from macroledger.sources.inputs import (
    SCHEMAS,
    read_stored_values_or_empty,
    read_observations,
)
from macroledger.sources.snapshots import run_stamp, write_snapshot
from macroledger.sources.tables import Table
from macroledger.sources.warehouse import CuratedTable, Loads, Warehouse

log = logging.getLogger(__name__)

# Output columns for load jobs that return the union of all tables.
TABLE_ROW_COLUMNS = ("table_name", "entity", "fecha", "valor", *STANDARD_MEASURES)

# Called with each table's name before it is loaded. An exception aborts the load at that table.
TableHook = Callable[[str], None]


def open_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Warehouse:
    """Open the warehouse at `output_dir`, or a new one in the shared folder, using the catalog in `data_dir`."""
    return Warehouse(
        resolve_work_folder(spark, output_dir), Catalog.read(spark, data_dir)
    )


def open_seeded_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Warehouse:
    """Open a warehouse and seed its tables once with the stored values in `data_dir`."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    warehouse.import_values(
        read_stored_values_or_empty(spark, data_dir), only_once=True
    )
    return warehouse


@dataclass(frozen=True)
class Downloads:
    """Validated downloads, ready to be loaded.

    `accepted` has one row per download: its series keys, the `order` columns that identify it within the series,
    `n_rows` and `last_date`. `rows` holds the observations. If it also includes rejected downloads, `checks` must
    list all downloads, as `check_downloads` does. If `enriched` is set, rows are stored without further enrichment.
    """

    rows: DataFrame
    accepted: DataFrame
    order: Sequence[str]
    checks: DataFrame | None = None
    enriched: bool = False

    @classmethod
    def of(cls, stage: TransformStage, enriched: bool = False) -> "Downloads":
        """Create an instance from the downloads accepted by a transform stage."""
        accepted_df = stage.accepted().withColumn(
            "last_date", F.col("last_usable_date")
        )
        return cls(
            stage.candidates, accepted_df, ["descargado_en"], stage.checks, enriched
        )

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a download."""
        return [*SERIES_KEYS, *self.order]

    def accepted_rows(self) -> DataFrame:
        """Return only the rows from accepted downloads."""
        return (
            self.rows
            if self.checks is None
            else apply_quality_gate(self.rows, self.checks)
        )

    def sizes(self) -> DataFrame:
        """Return the row count (`n_rows`) of every download in `rows`."""
        return self.accepted if self.checks is None else self.checks


def get_series_tails(
    stored_df: DataFrame, tables: Collection[CuratedTable]
) -> DataFrame:
    """Return the latest rows each series needs for its high-water mark and table measures, ranked by `age`.

    Rows without a finite value can set the high-water mark but do not count as history, so they are ranked separately.
    """
    flagged_df = stored_df.select(
        *POINT_KEYS, "valor", is_valid_observation().alias("usable")
    )
    window_desc = Window.partitionBy(*SERIES_KEYS, "usable").orderBy(
        *(F.desc(name) for name in ROW_ORDER)
    )

    def get_table_tails(table: CuratedTable) -> DataFrame:
        lookback_rows = max(
            [1, *(profile.history_rows for profile in table.profiles.values())]
        )
        return top_rows(
            table.share_of(flagged_df), window_desc, lookback_rows, "age"
        ).drop("usable")

    tails = reduce(DataFrame.unionByName, map(get_table_tails, tables))
    with small_tasks(stored_df):
        return materialize_by(
            tails, "indicador", (name for table in tables for name in table.profiles)
        )


class LoadPlan:
    """Incremental load plan: the downloads to append to the current warehouse state and their high-water marks.

    Set `with_history` if the load needs `stored_rows`, so one table scan provides both those rows and the marks.
    """

    def __init__(
        self, downloads: Downloads, warehouse: Warehouse, with_history: bool = False
    ):
        self.downloads = downloads
        self.warehouse = warehouse
        self.state = warehouse.loads()
        loadable_df = downloads.accepted.where(
            F.col("indicador").isin(*warehouse.catalog.loadable)
        )
        self.buckets = (
            warehouse.buckets_of(loadable_df) if any(self.state.values()) else []
        )
        self.stored = warehouse.read(self.state, self.buckets)
        if with_history and (
            tables := [table for table in warehouse.tables.values() if table.profiles]
        ):
            self.stored = get_series_tails(self.stored, tables)
        self.appending = materialize(
            select_incremental_downloads(loadable_df, self.stored, downloads.order)
        )
        self.indicators = {
            row.indicador
            for row in self.appending.select("indicador").distinct().collect()
        }

    def stored_rows(self) -> DataFrame:
        """Return the stored rows of series with new data, limited by `get_series_tails` if `with_history` was set."""
        return self.stored.join(
            self.appending.select(*SERIES_KEYS), list(SERIES_KEYS), "left_semi"
        )

    def with_marks(self, df: DataFrame, download_windows: Windows) -> DataFrame:
        """Return all rows of the downloads that have new data, with each download's high-water mark in `mark`."""
        return download_windows.join(df, self.appending)

    def execute(
        self,
        build_new_rows: Callable[[CuratedTable], DataFrame],
        before_table: TableHook | None = None,
    ) -> Loads:
        """Append to each table that has new rows, and return the added loads.

        Tables are staged concurrently but committed in order, so the first failure aborts the remaining commits.
        """

        def load_table(
            table: CuratedTable, previous_future: Future | None
        ) -> list[Folder]:
            load_folder = self.warehouse.append(
                table,
                build_new_rows(table),
                self.state[table.name],
                after=previous_future,
            )
            log.info("Appended %s", load_folder.path)
            return [load_folder]

        futures, previous_future = {}, None
        with small_tasks(self.downloads.rows), SparkThreadPool(
            self.warehouse.spark
        ) as pool:
            for name, table in self.warehouse.tables.items():
                if before_table:
                    before_table(name)
                if self.indicators.intersection(table.indicators):
                    futures[name] = previous_future = pool.submit(
                        load_table, table, previous_future
                    )
        return {name: future.result() for name, future in futures.items()}


def load_downloads(
    downloads: Downloads,
    warehouse: Warehouse,
    stamp: str | None,
    before_table: TableHook | None = None,
) -> Loads:
    """Enrich and load each series' downloads in order, and return the added loads.

    Before any table is written, accepted downloads with a target table are snapshotted to the raw layer under
    `stamp`. The snapshot is skipped if `stamp` is None.
    """
    catalog = warehouse.catalog
    for indicator in catalog.unroutable:
        log.warning("Skipping %s, which has no table", indicator)

    warehouse.create()
    with small_tasks(downloads.rows), SparkThreadPool(warehouse.spark) as pool:
        plan_future = pool.submit(LoadPlan, downloads, warehouse)
        if stamp:
            loadable_df = downloads.accepted_rows().where(
                F.col("indicador").isin(*catalog.loadable)
            )
            snapshot = write_snapshot(loadable_df, warehouse.raw, stamp)
            log.info("Snapshot kept in %s", snapshot.path)
    plan = plan_future.result()

    def build_new_rows(table: CuratedTable) -> DataFrame:
        profiles = {
            name: profile
            for name, profile in table.profiles.items()
            if name in plan.indicators
        }

        def enrich_and_filter(df: DataFrame, windows: Windows) -> DataFrame:
            with_marks_df = plan.with_marks(df, windows)
            return (
                with_marks_df
                if downloads.enriched
                else enrich(with_marks_df, windows, profiles)
            ).where(is_after_high_water_mark())

        table_df = table.share_of(downloads.rows)
        row_counts = table.share_of(downloads.sizes())
        return apply_over_groups(
            table_df, downloads.keys, ROW_ORDER, enrich_and_filter, row_counts
        )

    return plan.execute(build_new_rows, before_table)


def append_new_dates(batch_df: DataFrame, target: Table) -> None:
    """Append the batch rows dated after their series' high-water mark to a multi-series table."""
    loads = target.loads()
    new_rows = materialize(
        filter_after_high_water_mark(target.conform(batch_df), target.read_loads(loads))
    )
    if not new_rows.isEmpty():
        target.append(new_rows, based_on=loads)


def load_observations(
    observations: DataFrame, warehouse: Warehouse, stamp: str | None
) -> Loads:
    """Transform and load observations, writing a report of each download's status to the warehouse."""
    catalog = warehouse.catalog
    stage = TransformStage(
        observations, catalog.profiles, warehouse.new_report(), catalog.unroutable
    )
    return load_downloads(Downloads.of(stage), warehouse, stamp)


@keeps_files
def load_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot every valid download, append its new dates to its target table, and return the tables' rows.

    Rows retain the measures computed from their original download, so revisions and backfills are ignored.
    """
    warehouse = open_warehouse(spark, data_dir, output_dir)
    load_observations(read_observations(spark, data_dir), warehouse, run_stamp())
    return warehouse.read().select(*TABLE_ROW_COLUMNS)


@keeps_files
def incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the current values dated after each series' high-water mark, and return the full table."""
    target = Table(
        resolve_work_folder(spark, output_dir) / "series_values",
        SCHEMAS["stored_values"],
    )
    if not target.loads():
        target.append(read_stored_values_or_empty(spark, data_dir), based_on=[])
    observations = read_observations(spark, data_dir)
    routable_df = observations.where(
        F.col("indicador").isin(*Catalog.read(spark, data_dir).tables)
    )
    append_new_dates(current_values(routable_df).select(*POINT_KEYS, "valor"), target)
    return target.read()
