"""DataFrame helpers shared by the operators: materialization, document keys and lookup joins."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroledger.llm.bloom import BloomFilter
from macroledger.operators.hot_keys import unique_column_name
from macroledger.session import default_settings
from macroledger.sources.files import Folder, materialize

NULL_ID_SENTINEL = 2**63 - 1

# Above this many keys, even the largest Bloom filter has too many false positives to be useful.
MAX_BLOOM_FILTER_KEYS = 4_000_000

_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def save(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, letting Spark clean up the upstream shuffle files."""
    with default_settings(df.sparkSession, _WRITE_CONF):
        return materialize(df, folder)


def null_to_empty(text: str) -> Column:
    """Cast a column to string and replace nulls with empty strings."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def document_key(id_column: str, text: str | None) -> Column:
    """Build a sortable document key: a struct of `id` and `variant`, a hash of the text.

    Null IDs sort last. Rows with the same ID and text are treated as the same document.
    """
    variant = F.xxhash64(null_to_empty(text)) if text else F.lit(0).cast("long")
    return F.struct(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        variant.alias("variant"),
    )


def compact_document_key(docs: DataFrame, id_column: str, text: str) -> Column:
    """Build a `document_key` for large shuffles, omitting the text hash if a count shows that IDs are unique."""
    id_key = document_key(id_column, None)
    row_count, distinct_id_count = docs.agg(
        F.count("*"), F.count_distinct(id_key["id"])
    ).first()
    return id_key if row_count == distinct_id_count else document_key(id_column, text)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting columns of the same name."""
    temp_col = unique_column_name(df, "_result")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def _build_bloom_filter(df: DataFrame, key: str) -> BloomFilter | None:
    count = df.count()
    return BloomFilter.of(df, key, count) if count <= MAX_BLOOM_FILTER_KEYS else None


def build_key_prefilter(lookup_df: DataFrame, key: str) -> Callable[[Column], Column]:
    """Build a cheap predicate to prune rows before a join. It accepts every key in the materialized lookup table."""
    bloom_filter = _build_bloom_filter(lookup_df, key)
    return bloom_filter.might_contain if bloom_filter else lambda _: F.lit(True)


def join_lookup_table(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_result: Callable[[Column], Column],
    selective: bool = True,
) -> DataFrame:
    """Left join a lookup table and add the fields of `build_result(entry)`, where `entry` is null for unmatched rows.

    The lookup table must be materialized and have a unique `key` column. Set `selective` when only some rows have a
    match, so that rows ruled out by a Bloom filter skip the shuffle.
    """
    entry_col = unique_column_name(df, "_found")
    entries = lookup_df.select(F.struct("*").alias(entry_col))
    join_condition = key == F.col(entry_col)["key"]
    if selective and (bloom_filter := _build_bloom_filter(lookup_df, "key")):
        might_match = bloom_filter.might_contain(key)
        joined = df.where(might_match).join(entries, join_condition, "left")
        joined = joined.unionByName(df.where(~might_match), allowMissingColumns=True)
    else:
        joined = df.join(entries, join_condition, "left")
    return with_struct_fields(joined, build_result(F.col(entry_col))).drop(entry_col)


def anti_join_by_key(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Return the rows whose key is absent from the unique `key` column of a materialized lookup table."""
    keep_col = unique_column_name(df, "_stays")
    flagged = join_lookup_table(
        df,
        key,
        lookup_df.select("key"),
        lambda entry: F.struct(entry.isNull().alias(keep_col)),
    )
    return flagged.where(F.col(keep_col)).drop(keep_col)
