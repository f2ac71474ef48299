"""The warehouse: one curated table per target in the catalog, plus the raw layer."""

import re
import uuid
from collections.abc import Collection
from concurrent.futures import Future
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroledger.catalog import Catalog
from macroledger.profiles import STANDARD_MEASURES, Profile
from macroledger.session import run_concurrently, small_tasks
from macroledger.sources.files import Folder, materialize_by, to_storage_name
from macroledger.sources.snapshots import run_stamp
from macroledger.sources.tables import Table, empty_dataframe

# These tables are loaded first, in this order, followed by any others.
LOAD_ORDER = ("ipc_mensual", "uf_diario", "dolar_diario", "imacec_mensual")

# The common schema used to union all tables.
COMMON_LAYOUT = Profile(
    "valor", STANDARD_MEASURES, calendar=("anio", "mes", "mes_nombre")
)
COMMON_SCHEMA = (
    f"table_name string, entity string, indicador string, {COMMON_LAYOUT.schema}"
)

# Each load is hash-partitioned by entity into this many buckets. The count is fixed when the warehouse is created.
ENTITY_BUCKETS = "spark.macroledger.entityBuckets"
DEFAULT_ENTITY_BUCKETS = 8
BUCKETS_FILE = "_buckets"

# Maps each table name to its load directories.
Loads = dict[str, list[Folder]]


def load_position(table_name: str) -> tuple[int, str]:
    """Return the sort key that puts table names in load order."""
    return (
        LOAD_ORDER.index(table_name) if table_name in LOAD_ORDER else len(LOAD_ORDER)
    ), table_name


def entity_bucket(num_buckets: int) -> Column:
    """Return the hash bucket ID for a row's entity."""
    return F.pmod(F.xxhash64("entity"), F.lit(num_buckets))


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"\w+", name):
        raise ValueError(f"{name!r} cannot name a database")
    return name


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


class CuratedTable(Table):
    """A table whose schema is defined by its indicator's profile.

    A table shared by several indicators also stores `indicador` and the measures of all their profiles.
    """

    def __init__(
        self,
        folder: Folder,
        name: str,
        profiles: dict[str, Profile | None],
        num_buckets: int,
    ):
        self.buckets = num_buckets
        self.profiles = {
            indicator: profile for indicator, profile in profiles.items() if profile
        }
        layout_profiles = list(self.profiles.values()) or [Profile("valor")]
        measures = {
            column: measure
            for profile in layout_profiles
            for column, measure in profile.measures.items()
        }
        self.name = name
        self.indicators = list(profiles)
        self.layout = replace(layout_profiles[0], measures=measures)
        self.keys = ["entity"] if len(profiles) == 1 else ["entity", "indicador"]
        super().__init__(
            folder,
            ", ".join([*(f"{key} string" for key in self.keys), self.layout.schema]),
        )

    def share_of(self, rows: DataFrame) -> DataFrame:
        """Filter rows to this table's indicators."""
        return rows.where(F.col("indicador").isin(self.indicators))

    def laid_out(self, rows: DataFrame) -> DataFrame:
        """Filter rows to this table's indicators and select its columns, filling missing measures with null."""
        missing_measures = {
            name: measure
            for name, measure in self.layout.measures.items()
            if name not in rows.columns
        }
        return (
            self.share_of(rows)
            .withColumns(
                {
                    name: F.lit(None).cast(measure.dtype)
                    for name, measure in missing_measures.items()
                }
            )
            .select(*self.keys, *self.layout.columns())
        )

    def as_series(self, stored_df: DataFrame) -> DataFrame:
        """Add `table_name` and `indicador` to rows read from this table, and rename the value column to `valor`."""
        literal_columns = {"table_name": F.lit(self.name)}
        if "indicador" not in self.keys:
            literal_columns["indicador"] = F.lit(self.indicators[0])
        return stored_df.withColumnRenamed(
            self.layout.value_column, "valor"
        ).withColumns(literal_columns)

    def read_buckets(
        self, loads: list[Folder], bucket_ids: Collection[int] | None
    ) -> DataFrame:
        """Read the given loads in `as_series` format. If `bucket_ids` is given, files in other buckets are pruned."""
        df = self.read_loads(loads)
        if loads and bucket_ids is not None and len(bucket_ids) < self.buckets:
            bucket_id = F.regexp_extract(
                "_metadata.file_path", r"/bucket=([0-9]+)/[^/]+$", 1
            )
            # Always read unbucketed loads, since they may contain any entity.
            df = df.where(bucket_id.isin("", *map(str, bucket_ids)))
        return self.as_series(df)

    def _write(self, rows: DataFrame, load_dir: Folder) -> None:
        """Write rows partitioned by bucket, sorted for effective data skipping with Parquet statistics."""
        df = rows.withColumn("bucket", entity_bucket(self.buckets))
        df.sortWithinPartitions("bucket", *self.keys, "fecha").write.partitionBy(
            "bucket"
        ).parquet(load_dir.path)


class Warehouse:
    """The tables under a root directory. If `database` is set, each is registered there as `to_storage_name(name)`."""

    def __init__(self, root: Folder, catalog: Catalog, database: str | None = None):
        self.spark = root.spark
        self.root = root
        self.raw = root / "raw"
        self.curated = root / "curated"
        self.catalog = catalog
        self.database = database and _validate_name(database)
        stored_num_buckets = root.has_file(BUCKETS_FILE) and root.read_text(
            BUCKETS_FILE
        )
        self.buckets = int(
            stored_num_buckets
            or self.spark.conf.get(ENTITY_BUCKETS, str(DEFAULT_ENTITY_BUCKETS))
        )

        profiles = catalog.profiles
        table_profiles: dict[str, dict[str, Profile | None]] = {}
        for indicator, name in catalog.tables.items():
            table_profiles.setdefault(name, {})[indicator] = profiles.get(indicator)
        names = sorted(table_profiles, key=load_position)
        self.tables = {
            name: CuratedTable(
                self.curated / to_storage_name(name),
                name,
                table_profiles[name],
                self.buckets,
            )
            for name in names
        }

    def create(self) -> None:
        """Create the warehouse and its tables if they do not exist.

        A table without a profile has no defined layout yet, so it is only created when values are imported into it.
        """
        if not self.root.has_file(BUCKETS_FILE):
            self.root.write_text(BUCKETS_FILE, str(self.buckets))
        if self.database:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_literal(self.curated.uri)}"
            )
        for table in self.tables.values():
            if table.profiles or table.exists():
                table.create()
                self._register(table)

    def new_report(self) -> Folder:
        """Return a unique directory for a load report, named so that reports sort chronologically."""
        return (
            self.root
            / "reports"
            / f"{run_stamp(datetime.now(UTC))}-{uuid.uuid4().hex[:8]}"
        )

    def values_sql(self) -> str:
        """Build a SQL query that unions `entity`, `indicador`, `fecha` and `valor` across all existing tables."""

        def build_select(table: CuratedTable) -> str:
            indicator_expr = (
                "indicador"
                if "indicador" in table.keys
                else _quote_literal(table.indicators[0])
            )
            columns = f"entity, {indicator_expr} AS indicador, fecha, {table.layout.value_column} AS valor"
            return (
                f"SELECT {columns} FROM {self.database}.{to_storage_name(table.name)}"
            )

        return " UNION ALL ".join(
            build_select(table) for table in self.tables.values() if table.exists()
        )

    def loads(self) -> Loads:
        """Return the current load directories of each table."""
        return {name: table.loads() for name, table in self.tables.items()}

    def read(
        self, loads: Loads | None = None, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Union all tables, optionally limited to the given loads or buckets, filling missing columns with null."""
        loads = self.loads() if loads is None else loads
        table_loads = [
            (self.tables[name], load_dirs)
            for name, load_dirs in loads.items()
            if load_dirs
        ]
        table_dfs = [
            table.read_buckets(load_dirs, bucket_ids)
            for table, load_dirs in table_loads
        ]
        empty_df = empty_dataframe(self.spark, COMMON_SCHEMA)
        return reduce(
            lambda rows, table_df: rows.unionByName(table_df, allowMissingColumns=True),
            table_dfs,
            empty_df,
        )

    def append(
        self,
        table: CuratedTable,
        rows: DataFrame,
        based_on: list[Folder] | None = None,
        after: Future | None = None,
    ) -> Folder:
        """Append the rows that match the table's indicators."""
        load_dir = table.append(table.laid_out(rows), based_on, after)
        self._register(table)
        return load_dir

    def replace(
        self, table: CuratedTable, rows: DataFrame, based_on: list[Folder] | None = None
    ) -> None:
        """Overwrite the table with the rows that match its indicators."""
        table.replace(table.laid_out(rows), based_on)
        self._register(table)

    def import_values(self, stored_df: DataFrame, only_once: bool = False) -> None:
        """Append externally stored values unchanged. A repair backfills their measures.

        With `only_once`, previously loaded tables are skipped, which makes the call idempotent.
        """
        self.create()
        current_loads = self.loads()
        tables = [
            table
            for name, table in self.tables.items()
            if not (only_once and current_loads[name])
        ]
        if not tables:
            return

        def import_table(table: CuratedTable) -> None:
            if table.profiles or not table.share_of(staged_df).isEmpty():
                self.append(table, staged_df, based_on=current_loads[table.name])

        with small_tasks(stored_df):
            staged_df = materialize_by(
                stored_df,
                "indicador",
                (name for table in tables for name in table.indicators),
            )
            run_concurrently(self.spark, import_table, tables)

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of the entities in `rows`."""
        return [
            bucket_id
            for (bucket_id,) in rows.select(entity_bucket(self.buckets))
            .distinct()
            .collect()
        ]

    def _register(self, table: CuratedTable) -> None:
        """Point the table's Spark catalog entry at its current version. This also refreshes the cached file listing."""
        if not self.database:
            return
        name = f"{self.database}.{to_storage_name(table.name)}"
        location = _quote_literal(table.location().uri)
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            using_clause = (
                f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {location}"
            )
            self.spark.sql(f"CREATE TABLE {name} ({table.ddl}) {using_clause}")
