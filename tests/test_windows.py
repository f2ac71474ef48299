"""Skewed groups are split across tasks without changing results."""

from functools import reduce

import pytest
from pyspark.sql import functions as F

from macroledger.operators.windows import SplitWindows, Windows, apply_over_groups
from macroledger.session import MAX_TASK_ROWS
from tests.support import assert_same_rows, configured, collect_sorted_rows

KEYS, ORDER = ["key"], ["x"]


@pytest.fixture
def rows(spark):
    """Return skewed data: a third of the rows are identical, a third have a null key, and the rest form small groups."""
    row_type = F.col("id") % 3
    key = F.when(row_type == 0, "copies").when(
        row_type == 1, (F.col("id") % 100).cast("string")
    )
    x = F.when(row_type == 0, 7).otherwise(F.hash("id") % 50)
    return spark.range(1200, numPartitions=4).select(key.alias("key"), x.alias("x"))


def all_calculations(rows, windows):
    def build_window_columns(window):
        return {
            "sum": F.sum("x").over(window.rowsBetween(-130, 0)),
            "next": F.lead("x", 2).over(window),
        }

    numbered_df = windows.running_total(rows, "position", F.lit(1))
    results = [
        windows.numbered_by("position").nearby(
            numbered_df, build_window_columns, before=130, after=2
        ),
        windows.nearby(rows, build_window_columns, before=130, after=2),
        windows.running_total(rows, "total", F.col("x")),
        windows.overall(rows, {"size": F.count("*")}),
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), results
    )


def test_split_groups_give_the_same_results_even_when_frames_span_blocks(spark, rows):
    with configured(spark, {MAX_TASK_ROWS: 100}):
        assert_same_rows(
            apply_over_groups(rows, KEYS, ORDER, all_calculations),
            all_calculations(rows, Windows(KEYS, ORDER)),
        )


def test_only_large_groups_are_split(spark, rows):
    def add_split_flag(df, windows):
        return df.withColumn("split", F.lit(isinstance(windows, SplitWindows)))

    with configured(spark, {MAX_TASK_ROWS: 100}):
        split_df = apply_over_groups(rows, KEYS, ORDER, add_split_flag).where("split")
    assert collect_sorted_rows(split_df.groupBy("key").count()) == [
        (None, 400),
        ("copies", 400),
    ]


def test_window_partitions_are_bounded_by_block_size_plus_overlap(spark, rows):
    def count_rows(window):
        return {"size": F.count("*").over(window.rowsBetween(-1000, 1000))}

    with configured(spark, {MAX_TASK_ROWS: 50}):
        sizes_df = apply_over_groups(
            rows,
            KEYS,
            ORDER,
            lambda df, windows: windows.nearby(df, count_rows, before=3, after=1),
        )
    assert sizes_df.agg(F.max("size")).first()[0] == 54


def test_join_distributes_skewed_key_across_partitions(spark, rows):
    labels_df = rows.select("key", F.upper("key").alias("label")).distinct()
    with configured(
        spark, {MAX_TASK_ROWS: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = apply_over_groups(
            rows, KEYS, ORDER, lambda df, windows: windows.join(df, labels_df)
        )
        label_partitions = collect_sorted_rows(
            joined_df.select("label", F.spark_partition_id())
        )
        assert_same_rows(joined_df, rows.join(labels_df, "key"))
    assert (
        len(
            {
                partition_id
                for label, partition_id in label_partitions
                if label == "COPIES"
            }
        )
        == 4
    )
