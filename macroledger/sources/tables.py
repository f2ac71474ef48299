"""Versioned Parquet tables with atomic writes.

A table is a directory with the layout ``v000001/load-000001/part-*.parquet``. An append commits a new
load, and an overwrite commits a new version. Files are never deleted or modified in place.
"""

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macroledger.sources.files import Folder

SCHEMA_FILE = "_schema.ddl"


class SchemaMismatch(ValueError):
    """Raised when a DataFrame or stored table does not match the declared column names and types."""


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_struct = F.lit(None).cast(StructType.fromDDL(schema))
    return spark.range(1).select(F.inline(F.array(null_struct))).limit(0)


def _version_name(version: int) -> str:
    return f"v{version:06d}"


def _load_name(load_number: int) -> str:
    return f"load-{load_number:06d}"


class Table:
    """A versioned Parquet table with schema enforcement."""

    def __init__(self, folder: Folder, schema: str):
        self.spark = folder.spark
        self.folder = folder
        self.ddl = schema
        self.schema = StructType.fromDDL(schema)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self.folder.names("v"))

    def location(self) -> Folder:
        """Return the directory of the current version."""
        return self.folder / max(self.folder.names("v"), default=_version_name(1))

    def loads(self) -> list[Folder]:
        """List the load directories of the current version, oldest first."""
        version_dir = self.location()
        return [version_dir / name for name in version_dir.names("load-")]

    def create(self) -> None:
        """Create the table if it does not exist, otherwise validate its stored schema."""
        if not self.exists():
            self.folder.publish(
                _version_name(1),
                lambda staging_dir: staging_dir.write_text(SCHEMA_FILE, self.ddl),
            )
        elif (stored_ddl := self.location().read_text(SCHEMA_FILE)) != self.ddl:
            self._check(StructType.fromDDL(stored_ddl))

    def read(self) -> DataFrame:
        """Read a snapshot of the table that is unaffected by later writes. A missing table reads as empty."""
        return self.read_loads(self.loads())

    def read_loads(self, loads: list[Folder]) -> DataFrame:
        """Read the rows of the given loads."""
        if not loads:
            return empty_dataframe(self.spark, self.ddl)
        return self.spark.read.schema(self.schema).parquet(
            *(load.path for load in loads), recursiveFileLookup=True
        )

    def append(
        self,
        rows: DataFrame,
        based_on: list[Folder] | None = None,
        after: Future | None = None,
    ) -> Folder:
        """Append rows as a new load, creating the table if needed, and return the load directory.

        `based_on` lists the loads the rows were derived from, for optimistic concurrency control: the append
        fails if another job has written since, so concurrent runs cannot insert duplicate dates. If `after`
        is given, the load is committed only once that future succeeds.
        """
        rows = self.conform(rows)
        self.create()
        expected_loads = self.loads() if based_on is None else based_on

        def write_load(staging_dir: Folder) -> None:
            self._write(rows, staging_dir)
            if after:
                after.result()
            self._check_unchanged(expected_loads)

        return self.location().publish(_load_name(len(expected_loads) + 1), write_load)

    def replace(self, rows: DataFrame, based_on: list[Folder] | None = None) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself.

        The previous version stays readable while the new one is written. See `append` for `based_on`.
        """
        rows = self.conform(rows)
        expected_loads = self.loads() if based_on is None else based_on
        latest_version = max(
            (int(name[1:]) for name in self.folder.names("v")), default=0
        )

        def write_version(staging_dir: Folder) -> None:
            self._write(rows, staging_dir / _load_name(1))
            staging_dir.write_text(SCHEMA_FILE, self.ddl)
            self._check_unchanged(expected_loads)

        self.folder.publish(_version_name(latest_version + 1), write_version)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Reorder columns to match the table, raising `SchemaMismatch` for missing, extra or mistyped columns."""
        self._check(rows.schema)
        return rows.select(*self.schema.names)

    def _write(self, rows: DataFrame, load_dir: Folder) -> None:
        rows.write.parquet(load_dir.path)

    def _check(self, actual_schema: StructType) -> None:
        def get_sorted_fields(schema: StructType) -> list[str]:
            return sorted(field.simpleString() for field in schema)

        if get_sorted_fields(actual_schema) != get_sorted_fields(self.schema):
            raise SchemaMismatch(
                f"{self.folder.path} is declared as {self.schema.simpleString()}, not {actual_schema.simpleString()}"
            )

    def _check_unchanged(self, expected_loads: list[Folder]) -> None:
        if self.loads() != expected_loads:
            raise FileExistsError(
                f"another job has written to {self.folder.path} in the meantime"
            )
