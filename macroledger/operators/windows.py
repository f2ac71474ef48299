"""Skew-aware window operations over groups of any size.

A Spark window processes each group in a single task. That works for a series with one row per date, whose
size is bounded by the calendar. Other groups are unbounded: a download ingested many times, the requests for
a heavily polled series or the economies in one month. `apply_over_groups` detects such skewed groups and
distributes each across many tasks, with identical results; the other groups use a standard window.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macroledger.session import get_max_task_rows
from macroledger.sources.files import materialize

# Group sizes are estimated from a sample in which a group at the per-task row limit has about this many rows.
_SAMPLED_ROWS_AT_LIMIT = 500

# Blocks are hash-partitioned, so many blocks per task are needed to balance the load.
_BLOCKS_PER_TASK = 32
_MIN_BLOCK_ROWS = 1_000


@dataclass(frozen=True)
class Windows:
    """Window operations for groups that each fit in a single task."""

    keys: Sequence[str]
    order: Sequence[str]

    def nearby(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add columns that depend on at most `before` preceding and `after` following rows of the group."""
        return df.withColumns(dict(build_columns(self._window())))

    def running_total(
        self, df: DataFrame, output_col: str, amount: Column
    ) -> DataFrame:
        """Add the cumulative sum of an integer `amount` within each group, including the current row."""
        return df.withColumn(output_col, F.sum(amount).over(so_far(self._window())))

    def overall(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Add group-level aggregates to each row."""
        group_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                name: aggregate.over(group_window)
                for name, aggregate in aggregates.items()
            }
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join on the group keys to a lookup table that has at most one row per group."""
        return df.join(lookup_df, list(self.keys), how)

    def numbered_by(self, position_col: str) -> "Windows":
        """Return windows for data where `position_col` already holds consecutive row numbers in each group's order."""
        return self

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)


@dataclass(frozen=True)
class SkewedGroups:
    """The skewed groups to split. `hashes` holds their key hashes and `count` is the number of groups."""

    keys: Sequence[str]
    hashes: DataFrame
    count: int

    def hinted(self, lookup_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table with one row per skewed group if it is small. Otherwise Spark shuffles it."""
        return (
            F.broadcast(lookup_df)
            if self.count <= get_max_task_rows(lookup_df.sparkSession)
            else lookup_df
        )

    def select(self, df: DataFrame, large: bool) -> DataFrame:
        """Return the rows of the skewed groups if `large` is true, otherwise the rows of all other groups."""
        condition = F.xxhash64(*self.keys) == F.col("_hash")
        return df.join(
            self.hinted(self.hashes.select("_hash")),
            condition,
            "left_semi" if large else "left_anti",
        )


@dataclass(frozen=True)
class SplitWindows(Windows):
    """Window operations that split each group into blocks of `block_rows` rows, spread over `tasks` partitions.

    Duplicate rows are collapsed to a count instead of being shuffled, and are only expanded within their block.
    """

    groups: SkewedGroups
    block_rows: int
    tasks: int
    position: str | None = None

    def nearby(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Evaluate the columns per block, padding each block with overlapping rows from its neighbours."""
        if self.position:
            runs_df = df.withColumns(
                {"_first": F.col(self.position), "_last": F.col(self.position)}
            )
        else:
            runs_df = self._runs(df, F.lit(0))
        new_columns = dict(
            build_columns(Window.partitionBy("_block", *self.keys).orderBy("_position"))
        )
        blocks_df = self._blocks(runs_df, before, after).withColumns(new_columns)
        trimmed_df = blocks_df.where(
            F.col("_block") == F.floor(F.col("_position") / self.block_rows)
        )
        return trimmed_df.select(*dict.fromkeys([*df.columns, *new_columns]))

    def running_total(
        self, df: DataFrame, output_col: str, amount: Column
    ) -> DataFrame:
        """Add the cumulative sum: the total through each run of duplicates, minus the amounts of its later rows."""
        total = F.col("_total") - amount * (F.col("_last") - F.col("_position"))
        return self._blocks(self._runs(df, amount)).select(
            *df.columns, total.alias(output_col)
        )

    def overall(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        """Aggregate to one row per group and join the result back to the input."""
        keyed_df = df.withColumn("_group", F.struct(*self.keys))
        agg_df = keyed_df.groupBy("_group").agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        return keyed_df.join(self.groups.hinted(materialize(agg_df)), "_group").drop(
            "_group"
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join to the skewed groups' lookup rows, broadcasting them where possible to avoid a skewed shuffle."""
        return super().join(
            df, self.groups.hinted(self.groups.select(lookup_df, large=True)), how
        )

    def numbered_by(self, position_col: str) -> "Windows":
        """Return a copy that reuses the row numbers in `position_col`, avoiding the sort needed to compute them."""
        return replace(self, position=position_col)

    def _runs(self, df: DataFrame, amount: Column) -> DataFrame:
        """Run-length encode duplicate rows, adding each run's `_first` and `_last` position and cumulative `_total`.

        Cumulative sums are computed per range partition, then offset by the totals of the group's preceding ranges.
        """
        order_cols = [*self.order, "_tie"]
        row_count = F.count("*")
        distinct_df = df.groupBy(*df.columns).agg(
            row_count.alias("_copies"),
            (row_count * amount).alias("_amount"),
            F.xxhash64(*df.columns).alias("_tie"),
        )
        # Range boundaries are sampled and could change on recomputation, so materialize the partition ids.
        partitioned_df = distinct_df.repartitionByRange(
            self.tasks, *self.keys, *order_cols
        )
        partitioned_df = materialize(
            partitioned_df.withColumn("_range", F.spark_partition_id())
        )
        partitioned_df = partitioned_df.withColumn("_group", F.struct(*self.keys))

        sum_cols = {"_last": "_copies", "_total": "_amount"}
        preceding_window = so_far(
            Window.partitionBy("_group").orderBy("_range"), until=-1
        )
        partition_window = so_far(
            Window.partitionBy("_range", "_group").orderBy(*order_cols)
        )
        offsets_df = (
            partitioned_df.groupBy("_range", "_group")
            .agg(*(F.sum(source).alias(name) for name, source in sum_cols.items()))
            .withColumns(
                {
                    name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
                    for name in sum_cols
                }
            )
        )
        return (
            partitioned_df.join(offsets_df, ["_range", "_group"])
            .withColumns(
                {
                    name: F.col(name) + F.sum(source).over(partition_window)
                    for name, source in sum_cols.items()
                }
            )
            .withColumn("_first", F.col("_last") - F.col("_copies") + 1)
        )

    def _blocks(self, runs_df: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """Replicate each run to every `_block` that needs it, repartition, then explode to one row per `_position`."""
        first = F.col("_first")
        last = F.col("_last")
        start = F.col("_block") * self.block_rows
        block_ids = F.sequence(
            F.floor((first - after) / self.block_rows),
            F.floor((last + before) / self.block_rows),
        )
        positions = F.sequence(
            F.greatest(first, start - before),
            F.least(last, start + self.block_rows - 1 + after),
        )
        blocks_df = runs_df.withColumn("_block", F.explode(block_ids)).repartition(
            self.tasks, "_block", *self.keys
        )
        return blocks_df.withColumn("_position", F.explode(positions))


def so_far(window: WindowSpec, until: int = 0) -> WindowSpec:
    """Return an expanding window frame from the partition's first row to the row at offset `until`."""
    return window.rowsBetween(Window.unboundedPreceding, until)


def filter_skewed_sizes(sizes: DataFrame) -> DataFrame:
    """Filter `sizes` to skewed groups. If there are none, `apply_over_groups` calls sharing the result skip a scan."""
    skewed_sizes_df = sizes.where(
        F.col("n_rows") > get_max_task_rows(sizes.sparkSession)
    )
    return (
        skewed_sizes_df.limit(0)
        if skewed_sizes_df.isEmpty()
        else materialize(skewed_sizes_df)
    )


def apply_over_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    func: Callable[[DataFrame, Windows], DataFrame],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply `func` to all groups, passing it `SplitWindows` for skewed groups and `Windows` for the rest.

    `func` must process each group independently. `sizes` holds the keys and `n_rows` of the groups, if
    already known. Otherwise sizes are estimated in one pass over the key columns, so expensive transformations
    belong inside `func`. A group's size only affects its execution strategy, never its result.
    """
    spark = df.sparkSession
    max_task_rows = get_max_task_rows(spark)
    if sizes is None:
        fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_task_rows)
        sizes = (
            df.sample(fraction, seed=1)
            .groupBy(*keys)
            .agg((F.count("*") / fraction).alias("n_rows"))
        )
    skewed_sizes_df = sizes.where(F.col("n_rows") > max_task_rows)
    if skewed_sizes_df.isEmpty():
        return func(df, Windows(keys, order_cols))

    skewed_sizes_df = materialize(
        skewed_sizes_df.select(F.xxhash64(*keys).alias("_hash"), "n_rows")
    )
    num_groups, total_rows = skewed_sizes_df.agg(F.count("*"), F.sum("n_rows")).first()
    groups = SkewedGroups(keys, skewed_sizes_df, num_groups)
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    target_block_rows = math.ceil((total_rows or 0) / (num_tasks * _BLOCKS_PER_TASK))
    block_rows = min(max(target_block_rows, _MIN_BLOCK_ROWS), max_task_rows)
    non_skewed_df = func(groups.select(df, large=False), Windows(keys, order_cols))
    skewed_df = func(
        groups.select(df, large=True),
        SplitWindows(keys, order_cols, groups, block_rows, num_tasks),
    )
    return non_skewed_df.unionByName(skewed_df)
