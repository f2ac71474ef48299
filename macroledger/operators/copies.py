"""Joins that fan out on duplicate rows. Duplicates are carried as counts and expanded only after repartitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroledger.operators.hot_keys import HotKeys
from macroledger.sources.files import materialize

COPIES = "_copies"
BLOCK_ROWS = 1_000


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in `COPIES`."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(COPIES))


def join_with_counts(
    counted: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join `counted` to `df`, multiplying duplicate counts. Keys with many distinct `counted` rows are salted."""
    left = materialize(counted).withColumn("_key", F.struct(*keys))
    # Drop null join keys first: they must not match, but structs containing nulls compare equal.
    right = count_duplicates(df.dropna(subset=list(keys))).withColumn(
        "_key", F.struct(*keys)
    )
    right = right.drop(*keys).withColumnRenamed(COPIES, "_matches")
    hot_keys = HotKeys.of(left.groupBy("_key").count(), "_key", "count")
    joined = hot_keys.join(left, right, F.struct(*counted.columns), "left")
    return joined.withColumn(
        COPIES, F.col(COPIES) * F.coalesce("_matches", F.lit(1))
    ).drop("_key", "_matches")


def restore_copies(counted: DataFrame, *order: str) -> DataFrame:
    """Expand counts back into duplicate rows, sorted by `order`.

    Rows are generated in blocks, which lets the sort split tied rows across partitions at any block boundary.
    """
    spark = counted.sparkSession
    columns = counted.drop(COPIES).columns
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    blocks = counted.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), COPIES, F.lit(BLOCK_ROWS)))
    )
    repartitioned = blocks.withColumn(
        "_block", F.xxhash64("_first", *columns)
    ).repartition(num_partitions, "_block")
    copy_indices = F.sequence(
        "_first", F.least(COPIES, F.col("_first") + BLOCK_ROWS - 1)
    )
    return (
        repartitioned.withColumn("_number", F.explode(copy_indices))
        .orderBy(*order, "_block")
        .select(*columns)
    )
