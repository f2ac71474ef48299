"""Readers for the input tables in a data directory, each with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.sources.files import Folder
from macroledger.sources.tables import empty_dataframe

SCHEMAS = {
    "series_catalog": "indicador string, serie_id string, profile string, table_name string",
    "fetch_requests": (
        "request_id bigint, entity string, serie_id string, date_start date, date_end date, "
        "requested_at timestamp"
    ),
    "payloads": (
        "request_id bigint, entity string, serie_id string, descargado_en timestamp, http_status int, "
        "body string"
    ),
    "observations": (
        "entity string, fecha date, valor double, serie_id string, descargado_en timestamp, indicador string"
    ),
    "stored_values": "entity string, indicador string, fecha date, valor double",
    "snapshot_files": "blob_name string, entity string, body string",
}

BATCH_BYTES_PER_CORE = 512 * 1024**2


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_observations(
    spark: SparkSession, data_dir: str, *indicators: str
) -> DataFrame:
    """Read the downloaded observations, optionally filtered by indicator."""
    return _filter_indicators(read_input(spark, data_dir, "observations"), indicators)


def read_stored_values(
    spark: SparkSession, data_dir: str, *indicators: str
) -> DataFrame:
    """Read the stored values, optionally filtered by indicator."""
    return _filter_indicators(read_input(spark, data_dir, "stored_values"), indicators)


def read_stored_values_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored values, or return an empty DataFrame if the table is missing. Other read errors propagate."""
    if "stored_values.parquet" in Folder(spark, str(data_dir)).names():
        return read_stored_values(spark, data_dir)
    return empty_dataframe(spark, SCHEMAS["stored_values"])


def _filter_indicators(df: DataFrame, indicators: tuple[str, ...]) -> DataFrame:
    if not indicators:
        return df
    filtered_df = df.where(F.col("indicador").isin(*indicators))
    # Use a literal for a single indicator so the optimizer can drop it from downstream sorts and shuffles.
    return (
        filtered_df.withColumn("indicador", F.lit(indicators[0]))
        if len(indicators) == 1
        else filtered_df
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, oldest files first.

    Without `files_per_batch`, a backlog is split into micro-batches sized by the cluster's parallelism.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name])
    # By default Spark ignores files a week older than the newest one, which would drop late-arriving data.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE,
        )
    path = input_path(data_dir, table_name)
    # A file stream requires a directory or a glob, so use a glob for a single-file table.
    return reader.parquet(
        path if Folder(spark, path).exists() else f"{data_dir}/{table_name}[.]parquet"
    )
