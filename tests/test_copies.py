"""Test joins of deduplicated rows with duplicate counts against standard joins."""

from pyspark.sql import functions as F

from macroledger.operators.copies import (
    count_duplicates,
    join_with_counts,
    restore_copies,
)
from tests.support import assert_same_rows, configured, collect_sorted_rows


def test_matches_left_join_with_duplicates_hot_keys_and_null_keys(spark):
    row_id = F.col("id")
    key = F.when(row_id < 900, 0).when(row_id < 1_901, 1).when(row_id < 1_990, row_id)
    left_df = spark.range(2_000).select(
        key.alias("key"), F.when(row_id < 900, row_id).alias("own")
    )
    right_df = spark.range(12).select(
        F.nullif(row_id % 3, F.lit(2)).alias("key"), (row_id % 2).alias("other")
    )
    restored = restore_copies(
        join_with_counts(count_duplicates(left_df), right_df, ["key"]), "key"
    ).toArrow()
    assert collect_sorted_rows(restored) == collect_sorted_rows(
        left_df.join(right_df, "key", "left")
    )
    assert restored["key"].to_pylist() == [
        key for (key,) in collect_sorted_rows(restored, "key")
    ]


def test_duplicates_of_one_row_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(500).select(F.lit(1).alias("key"))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        restored_df = restore_copies(
            join_with_counts(count_duplicates(duplicates_df), duplicates_df, ["key"]),
            "key",
        )
        partition_ids = restored_df.select(
            F.spark_partition_id().alias("task")
        ).toArrow()["task"]
    partition_sizes = partition_ids.value_counts().field("counts").to_pylist()
    assert sum(partition_sizes) == 250_000 and max(partition_sizes) < 50_000


def test_empty_input_returns_empty_result(spark):
    empty_df = spark.range(0)
    assert_same_rows(
        restore_copies(
            join_with_counts(count_duplicates(empty_df), empty_df, ["id"]), "id"
        ),
        empty_df,
    )
