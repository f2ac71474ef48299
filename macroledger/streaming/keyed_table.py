"""A table with one row per key, designed for small streaming upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroledger.session import small_tasks
from macroledger.sources.files import Folder
from macroledger.sources.tables import Table

MAX_LOADS = 64


class KeyedTable:
    """A merge-on-read table. `merge` reduces rows in the table's schema to one per key and must ignore duplicates.

    An upsert appends only its own rows as a delta. Once the deltas reach the size of the base load,
    the table is compacted, so write cost scales with batch size rather than table size.
    """

    def __init__(
        self, folder: Folder, schema: str, merge: Callable[[DataFrame], DataFrame]
    ):
        self.table = Table(folder, schema)
        self.merge = merge

    def read(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        loads = self.table.loads()
        rows = self.table.read_loads(loads)
        return self.merge(rows) if len(loads) > 1 else rows

    def upsert(self, rows: DataFrame) -> None:
        """Atomically insert or update rows by key."""
        loads = self.table.loads()
        sizes = [load.size() for load in loads]
        if loads and (len(loads) >= MAX_LOADS or sum(sizes[1:]) >= sizes[0]):
            write = self.table.replace
            rows = self.table.read_loads(loads).unionByName(rows)
        else:
            write = self.table.append
        with small_tasks(rows):
            write(self.merge(rows), based_on=loads)


def with_batch(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add a `batch` column with the id of the micro-batch that produced the rows."""
    return rows.withColumn("batch", F.lit(batch_id).cast("bigint"))


def make_latest_batch_merge(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the row with the highest `batch` for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        latest = [
            F.max_by(name, "batch").alias(name)
            for name in rows.columns
            if name not in keys
        ]
        return rows.groupBy(*keys).agg(*latest)

    return merge
