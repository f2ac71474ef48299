"""The raw layer: JSON snapshots of each run's input, so it can be reprocessed without querying the source.

Runs write JSON Lines under ``run_stamp=<UTC time>/indicator=<name>/``. Archives in the legacy layout,
one JSON array per series and run at ``<entity>/raw/<indicator>/<UTC time>.json``, can still be read.
Large batches are gzip-compressed. Readers accept any mix of compressed and uncompressed files.
"""

import logging
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import cache
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from macroledger.functions.numbers import is_finite
from macroledger.functions.parsing import (
    parse_json_document,
    parse_iso_dates,
    prevent_filter_pushdown,
)
from macroledger.session import (
    run_concurrently,
    get_max_task_rows,
    small_tasks,
    source_bytes,
    repartition_small_input,
)
from macroledger.settings import now
from macroledger.sources.files import Folder, to_storage_name
from macroledger.sources.inputs import SCHEMAS

log = logging.getLogger(__name__)

STAMP_FORMAT = "%Y%m%d_%H%M%S"
RECORD_COLUMNS = (
    "entity",
    "fecha",
    "valor",
    "serie_id",
    "descargado_en",
    "indicador",
    "request_id",
)
SNAPSHOT_SCHEMA = (
    f"{SCHEMAS['observations']}, request_id bigint, run_stamp string, indicator string"
)
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
MAX_FOLDER_NAME = 120
CHECKSUM_FILE = "_checksum"
ARCHIVE_NAME_PATTERN = r"/raw/([^/]+)/([0-9]{8}_[0-9]{6})\.json\z"

# JSON is roughly 40 times larger than Parquet, so compress batches whose source tables are at least this size.
COMPRESS_FROM_BYTES = "spark.macroledger.compressSnapshotsFromBytes"
DEFAULT_COMPRESS_FROM_BYTES = 1024 * 1024


def run_stamp(run_at: datetime | None = None) -> str:
    """Format `run_at` (default: now) as the UTC timestamp that identifies a run. Naive datetimes are treated as UTC."""
    run_at = run_at or now()
    return (run_at.astimezone(UTC) if run_at.tzinfo else run_at).strftime(STAMP_FORMAT)


def parse_run_date() -> Column:
    """Parse the UTC date from the `run_stamp` column, returning null if it is invalid."""
    return F.try_to_date(F.substring("run_stamp", 1, 8), "yyyyMMdd")


def _folder_name(indicator: Column) -> Column:
    """URL-encode the indicator as a safe directory name, truncating long names and appending a hash of the original."""
    encoded = F.url_encode(indicator)
    truncated = F.concat(
        F.substring(encoded, 1, MAX_FOLDER_NAME - 65),
        F.lit("-"),
        F.sha2(indicator, 256),
    )
    return F.when(F.length(encoded) < MAX_FOLDER_NAME, encoded).otherwise(truncated)


def _sanitize_for_json(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity in double columns with null, since JSON cannot represent them."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: F.when(is_finite(name), F.col(name)) for name in double_columns}
    )


def _get_write_options(df: DataFrame) -> dict[str, str]:
    """Return a batch's JSON write options. Gzip is not splittable, so gzip files are capped at the task row limit."""
    spark = df.sparkSession
    if source_bytes(df) < int(
        spark.conf.get(COMPRESS_FROM_BYTES, str(DEFAULT_COMPRESS_FROM_BYTES))
    ):
        return JSON_OPTIONS
    compression_options = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
    return (
        JSON_OPTIONS
        | compression_options
        | {"maxRecordsPerFile": str(get_max_task_rows(spark))}
    )


def _batch_names(stamp: str) -> Iterator[str]:
    """Yield the batch directory names for a run stamp in lexicographic order."""
    yield f"run_stamp={stamp}"
    yield from (f"run_stamp={stamp}_{batch_number:06d}" for batch_number in count(2))


def write_snapshot(observations_df: DataFrame, raw_dir: Folder, stamp: str) -> Folder:
    """Write a batch of observations, including `request_id` if present, and return the snapshot directory.

    Additional batches with the same stamp get their own numbered directories. The write is skipped if a batch
    with the same stamp, row count and checksum already exists.
    """
    columns = [column for column in RECORD_COLUMNS if column in observations_df.columns]
    records_df = _sanitize_for_json(
        repartition_small_input(observations_df.select(*columns), "entity", "fecha")
    )
    checksum = F.concat_ws(
        " ", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))
    ).alias("checksum")

    get_checksum = cache(lambda: records_df.agg(checksum).first().checksum)
    for name in _batch_names(stamp):
        if not (raw_dir / name).exists():
            break
        if (raw_dir / name).has_file(CHECKSUM_FILE) and (raw_dir / name).read_text(
            CHECKSUM_FILE
        ) == get_checksum():
            log.info("This batch is already kept in %s", (raw_dir / name).path)
            return raw_dir / name

    def write_batch(staging_dir: Folder) -> None:
        metrics = Observation()
        output_df = records_df.observe(metrics, checksum).withColumn(
            "indicator", _folder_name(F.col("indicador"))
        )
        output_df.write.partitionBy("indicator").options(
            **_get_write_options(records_df)
        ).json(staging_dir.path)
        staging_dir.write_text(
            CHECKSUM_FILE,
            metrics.get["checksum"] if staging_dir.names("indicator=") else "0",
        )

    with small_tasks(records_df):
        return raw_dir.publish(name, write_batch)


def write_enriched(
    tables: Mapping[str, DataFrame], archive: Folder, stamp: str
) -> dict[str, Folder]:
    """Archive each indicator's enriched rows in their own schema and return the directories. Never overwrites."""
    options = (
        _get_write_options(max(tables.values(), key=source_bytes))
        if tables
        else JSON_OPTIONS
    )

    def write_batch(staging_dir: Folder) -> None:
        def write_indicator(indicator: str) -> None:
            _sanitize_for_json(tables[indicator]).write.options(**options).json(
                indicator_folder(staging_dir, indicator).path
            )

        staging_dir.create()
        run_concurrently(archive.spark, write_indicator, tables)

    run_dir = archive.publish(
        next(name for name in _batch_names(stamp) if not (archive / name).exists()),
        write_batch,
    )
    return {indicator: indicator_folder(run_dir, indicator) for indicator in tables}


def indicator_folder(parent_dir: Folder, indicator: str) -> Folder:
    """Return the partition directory for a configured indicator."""
    return parent_dir / f"indicador={to_storage_name(indicator)}"


def read_records(folder: Folder, schema: str = SNAPSHOT_SCHEMA) -> DataFrame:
    """Read the JSON records in a directory with an explicit schema."""
    return (
        folder.spark.read.schema(schema)
        .options(mode="FAILFAST", lineSep="\n")
        .json(folder.path)
    )


def read_snapshots(raw_dir: Folder, stamp: str | None = None) -> DataFrame:
    """Read the snapshots of one run, or of all runs by default, including `run_stamp` and any `request_id`."""
    reader = raw_dir.spark.read.schema(SNAPSHOT_SCHEMA)
    source_dir = raw_dir / f"run_stamp={stamp}" if stamp else raw_dir
    df = reader.options(basePath=raw_dir.path, mode="FAILFAST", lineSep="\n").json(
        source_dir.path
    )
    return df.drop("indicator")


def parse_archive_names(files_df: DataFrame) -> DataFrame:
    """Filter to files matching the archive naming pattern and extract `indicador` and `run_stamp` from the name."""
    capture_groups = {"indicador": 1, "run_stamp": 2}
    return files_df.where(F.col("blob_name").rlike(ARCHIVE_NAME_PATTERN)).withColumns(
        {
            name: F.regexp_extract("blob_name", ARCHIVE_NAME_PATTERN, group)
            for name, group in capture_groups.items()
        }
    )


def parse_archives(files_df: DataFrame) -> DataFrame:
    """Replace `body` with a `points` array of `fecha` and `valor` structs, dropping malformed files."""

    def parse_value_field(record: Column) -> Column:
        # Strings stay quoted when serialized to JSON, so only JSON numbers cast to a non-null double.
        return record.withField("valor", F.to_json(record["valor"]).try_cast("double"))

    def parse_date_field(record: Column) -> Column:
        return record.withField("fecha", parse_iso_dates(record["fecha"]))

    typed_records = parse_json_document(
        F.col("body"), "array<struct<fecha: string, valor: double>>"
    )
    variant_records = parse_json_document(
        F.col("body"), "array<struct<fecha: string, valor: variant>>"
    )
    points = F.transform(
        F.coalesce(typed_records, F.transform(variant_records, parse_value_field)),
        parse_date_field,
    )
    parsed_df = files_df.withColumn("points", prevent_filter_pushdown(points)).drop(
        "body"
    )
    return parsed_df.where(F.forall("points", lambda point: point.isNotNull()))
