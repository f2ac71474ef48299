"""High-water marks for incremental loads, which append only rows after a series' latest stored date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroledger.operators.windows import so_far
from macroledger.settings import SERIES_KEYS


def high_water_marks(stored: DataFrame) -> DataFrame:
    """Return each series' latest stored date (`mark`), regardless of that row's value, and its `stored_rows` count."""
    return stored.groupBy(*SERIES_KEYS).agg(
        F.max("fecha").alias("mark"), F.count("*").alias("stored_rows")
    )


def is_after_high_water_mark(date_col: str = "fecha") -> Column:
    """Return whether the date is strictly after the row's `mark`. Always true when `mark` is null."""
    return F.col("mark").isNull() | (F.col(date_col) > F.col("mark"))


def filter_after_high_water_mark(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep batch rows dated strictly after their series' high-water mark, and all rows of series without one."""
    with_marks = batch.join(high_water_marks(stored), list(SERIES_KEYS), "left")
    return with_marks.where(is_after_high_water_mark()).select(*batch.columns)


def select_incremental_downloads(
    downloads: DataFrame, stored: DataFrame, load_order: Sequence[str]
) -> DataFrame:
    """Return the downloads that would append rows if loaded sequentially, each with the `mark` before its load.

    `downloads` has one row per download, with the series keys, the `load_order` columns and `last_date`.
    Each load advances the high-water mark to its last date, so the mark is a running maximum and no loop over
    loads is needed. Among downloads with the same last date only the first can append, so there is at most
    one candidate per date regardless of polling frequency.
    """
    candidates = (
        downloads.where(F.col("last_date").isNotNull())
        .groupBy(*SERIES_KEYS, "last_date")
        .agg(F.min(F.struct(*load_order)).alias("download"))
    )
    # Seed the running maximum with the stored marks. Their `download` is null, so they sort first.
    stored_marks = high_water_marks(stored).select(
        *SERIES_KEYS, F.col("mark").alias("last_date")
    )
    preceding_window = so_far(
        Window.partitionBy(*SERIES_KEYS).orderBy("download"), until=-1
    )
    return (
        candidates.unionByName(stored_marks, allowMissingColumns=True)
        .withColumn("mark", F.max("last_date").over(preceding_window))
        .where(F.col("download").isNotNull() & is_after_high_water_mark("last_date"))
        .select(*SERIES_KEYS, "download.*", "mark")
    )
