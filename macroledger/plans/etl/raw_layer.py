"""Raw layer jobs: snapshot a batch, and reprocess or compare archived snapshots."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from macroledger.catalog import Catalog
from macroledger.functions.numbers import is_finite
from macroledger.functions.parsing import bind, prevent_filter_pushdown
from macroledger.operators.enrichment import enrich, with_standard_measures
from macroledger.operators.hot_keys import HotKeys
from macroledger.operators.latest import drop_invalid
from macroledger.operators.windows import Windows, apply_over_groups
from macroledger.plans.etl.load import (
    TABLE_ROW_COLUMNS,
    Downloads,
    load_downloads,
    open_warehouse,
)
from macroledger.plans.etl.transform import (
    PROVENANCE_SCHEMA,
    TransformStage,
    union_enriched_tables,
)
from macroledger.profiles import STANDARD_MEASURES, Profile
from macroledger.session import small_tasks, repartition_small_input
from macroledger.settings import POINT_KEYS, ROW_ORDER, SERIES_KEYS, today
from macroledger.sources.files import (
    Folder,
    keeps_files,
    materialize,
    resolve_work_folder,
)
from macroledger.sources.inputs import read_input, read_observations, read_stored_values
from macroledger.sources.snapshots import (
    parse_run_date,
    parse_archive_names,
    parse_archives,
    read_records,
    read_snapshots,
    run_stamp,
    write_enriched,
    write_snapshot,
)
from macroledger.sources.warehouse import Loads, Warehouse

ARCHIVE_ORDER = ("run_stamp", "blob_name")
CHANGE_TYPES = ("added", "dropped", "changed", "same")


def get_valid_archives(
    files: DataFrame, indicators: Iterable[str], as_of: Column, stamp: str | None = None
) -> DataFrame:
    """Return the indicators' parsed snapshots whose dates are all on or before `as_of`, optionally for one run."""
    archives = parse_archive_names(files).where(F.col("indicador").isin(*indicators))
    if stamp:
        archives = archives.where(F.col("run_stamp") == stamp)
    parsed_df = parse_archives(repartition_small_input(archives, "blob_name"))
    return parsed_df.where(F.forall("points", lambda point: point["fecha"] <= as_of))


def replay_archives(
    files: DataFrame,
    profiles: Mapping[str, Profile],
    as_of: date,
    stamp: str | None = None,
) -> DataFrame:
    """Enrich each archive returned by `get_valid_archives` independently."""
    valid_archives = get_valid_archives(files, profiles, F.lit(as_of), stamp)
    observations = drop_invalid(
        valid_archives.select(
            "blob_name", *SERIES_KEYS, "run_stamp", F.inline("points")
        )
    )
    # Each file's observations were exploded from a single row, so they always fit in one task.
    return enrich(observations, Windows(("blob_name",), ROW_ORDER), profiles).drop(
        "blob_name"
    )


def load_archives(files: DataFrame, warehouse: Warehouse) -> Loads:
    """Load the archives that were valid as of their run date, in order, and return the added loads."""
    valid_archives = get_valid_archives(
        files, warehouse.catalog.loadable, parse_run_date()
    )
    archives = materialize(
        valid_archives.withColumn(
            "points", F.filter("points", lambda point: is_finite(point["valor"]))
        )
    )
    observations = archives.select(*SERIES_KEYS, *ARCHIVE_ORDER, F.inline("points"))
    download_stats = archives.withColumns(
        {"n_rows": F.array_size("points"), "last_date": F.array_max("points.fecha")}
    )
    return load_downloads(
        Downloads(observations, download_stats, ARCHIVE_ORDER), warehouse, stamp=None
    )


def load_snapshots(raw_folder: Folder, warehouse: Warehouse) -> Loads:
    """Load the raw layer snapshots of earlier runs in run order, and return the added loads.

    Runs snapshot only validated data, so loading into a new warehouse reproduces the rows they appended.
    """
    order_cols = ("run_stamp", "descargado_en", "request_id")
    observations = materialize(
        drop_invalid(read_snapshots(raw_folder)).fillna({"request_id": 0})
    )
    download_stats = observations.groupBy(*SERIES_KEYS, *order_cols).agg(
        F.count("*").alias("n_rows"), F.max("fecha").alias("last_date")
    )
    return load_downloads(
        Downloads(observations, materialize(download_stats), order_cols),
        warehouse,
        stamp=None,
    )


def _deduplicate_points(points_col: str) -> Column:
    """Drop invalid points and deduplicate by date, keeping the largest value."""
    valid_points = F.filter(
        points_col, lambda point: point["fecha"].isNotNull() & is_finite(point["valor"])
    )

    def keep_last_per_date(sorted_points: Column) -> Column:
        return F.filter(
            sorted_points,
            lambda point, i: ~point["fecha"].eqNullSafe(
                F.get(sorted_points, i + 1)["fecha"]
            ),
        )

    return bind(F.sort_array(valid_points), keep_last_per_date)


def _classify_change(_: Column, now: Column, before: Column) -> Column:
    return (
        F.when(before.isNull(), "added")
        .when(now.isNull(), "dropped")
        .when(now != before, "changed")
        .otherwise("same")
    )


def compare_archives(files: DataFrame) -> DataFrame:
    """Count the added, dropped, changed and unchanged dates in each archived snapshot relative to the previous one.

    Files are never exploded into rows, so the only shuffle moves one compact array per file.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_stamp": F.lag("run_stamp").over(window),
            "previous": F.lag("values").over(window),
        }

    def count_changes(change_type: str) -> Column:
        return (
            F.array_size("changes")
            - F.array_size(F.array_remove("changes", change_type))
        ).cast("bigint")

    def diff_snapshots(archives: DataFrame, windows: Windows) -> DataFrame:
        snapshots = (
            parse_archives(archives)
            .withColumn("values", _deduplicate_points("points"))
            .drop("points")
        )
        snapshot_pairs = windows.nearby(snapshots, build_lag_columns, before=1).dropna(
            subset="previous_stamp"
        )
        changes = F.map_values(
            F.map_zip_with(
                F.map_from_entries("values"),
                F.map_from_entries("previous"),
                _classify_change,
            )
        )
        return snapshot_pairs.withColumn(
            "changes", prevent_filter_pushdown(changes)
        ).select(
            "blob_name",
            *SERIES_KEYS,
            "run_stamp",
            "previous_stamp",
            *(
                count_changes(change_type).alias(f"n_{change_type}")
                for change_type in CHANGE_TYPES
            ),
        )

    return apply_over_groups(
        parse_archive_names(files), SERIES_KEYS, ARCHIVE_ORDER, diff_snapshots
    )


def trace_lineage(stored_df: DataFrame, files: DataFrame) -> DataFrame:
    """Return each valid stored row with its count of matching archived snapshots, the earliest match and a `status`.

    The status is 'archived', 'other_value' (the date is archived only with different values) or 'not_archived'.
    """
    archives = parse_archives(
        repartition_small_input(parse_archive_names(files), "blob_name")
    )
    # Adding zero normalizes -0.0 to 0.0 so that they compare equal.
    points = F.array_distinct(
        F.transform(
            "points", lambda point: point.withField("valor", point["valor"] + 0.0)
        )
    )
    archived_df = drop_invalid(
        archives.select(
            *SERIES_KEYS, F.struct(*ARCHIVE_ORDER).alias("file"), F.inline(points)
        )
    )
    # Aggregate the union of both inputs so that duplicate stored rows are counted rather than shuffled.
    value_stats = (
        archived_df.unionByName(drop_invalid(stored_df), allowMissingColumns=True)
        .groupBy(*POINT_KEYS, "valor")
        .agg(
            F.count("file").alias("n_snapshots"),
            F.min("file")["blob_name"].alias("first_blob"),
            F.count_if(F.col("file").isNull()).alias("copies"),
        )
    )
    value_stats = materialize(value_stats.withColumn("point", F.struct(*POINT_KEYS)))
    date_stats = value_stats.groupBy("point").agg(
        F.max("n_snapshots").alias("most"), F.count("*").alias("n_values")
    )
    lineage_df = HotKeys.of(date_stats, "point", "n_values").join(
        value_stats.where(F.col("copies") > 0), date_stats, F.col("valor")
    )
    status = F.when(F.col("n_snapshots") > 0, "archived").when(
        F.col("most") > 0, "other_value"
    )
    lineage_df = lineage_df.withColumn("status", status.otherwise("not_archived"))
    return _replicate_rows(lineage_df, F.col("copies")).select(
        *POINT_KEYS, "valor", "status", "n_snapshots", "first_blob"
    )


def _replicate_rows(
    df: DataFrame, n_copies: Column, chunk_size: int = 10_000
) -> DataFrame:
    """Replicate each row `n_copies` times, exploding in two steps to keep the intermediate arrays small."""
    chunks = df.withColumn(
        "_first",
        F.explode(F.sequence(F.lit(1), n_copies, F.lit(chunk_size).cast("long"))),
    )
    return chunks.withColumn(
        "_copy",
        F.explode(
            F.sequence("_first", F.least(F.col("_first") + chunk_size - 1, n_copies))
        ),
    )


@keeps_files
def json_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Write all downloaded rows to the raw layer as JSON, then read them back.

    The result's `location` attribute is the path of the snapshot folder.
    """
    observations = read_observations(spark, data_dir)
    stamp = run_stamp(run_at)
    snapshot = write_snapshot(
        observations, resolve_work_folder(spark, output_dir) / "raw", stamp
    )
    result = read_records(snapshot).select(
        *observations.columns, F.lit(stamp).alias("run_stamp")
    )
    result.location = snapshot.path
    return result


@keeps_files
def enriched_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Write each loadable indicator's validated, enriched rows as JSON with its own schema, then read them back.

    The result's `locations` attribute maps each indicator to its snapshot path.
    """
    work_folder = resolve_work_folder(spark, output_dir)
    stamp = run_stamp(run_at)
    profiles = Catalog.read(spark, data_dir).loadable
    observations = read_observations(spark, data_dir)
    # Drop `serie_id` early: the output omits it, and Spark cannot prune columns across the stage's write.
    stage = TransformStage(observations.drop("serie_id"), profiles)
    with small_tasks(stage.candidates):
        snapshot_folders = write_enriched(
            stage.by_indicator(), work_folder / "enriched_snapshots", stamp
        )
    indicator_dfs = {
        name: read_records(
            snapshot_folders[name], f"{PROVENANCE_SCHEMA}, {profile.schema}"
        )
        for name, profile in profiles.items()
    }
    enriched_df = union_enriched_tables(spark, indicator_dfs, profiles)
    result = enriched_df.select(
        "indicador", F.lit(stamp).alias("run_stamp"), *enriched_df.columns[1:]
    )
    result.locations = {name: folder.path for name, folder in snapshot_folders.items()}
    return result


def snapshot_replay(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    stamp: str | None = None,
) -> DataFrame:
    """Rerun validation and enrichment on the archived snapshots without calling the source."""
    files = read_input(spark, data_dir, "snapshot_files")
    enriched_df = replay_archives(
        files, Catalog.read(spark, data_dir).profiles, as_of or today(), stamp
    )
    return with_standard_measures(enriched_df).select(
        *SERIES_KEYS, "run_stamp", *ROW_ORDER, *STANDARD_MEASURES
    )


@keeps_files
def restore_from_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the curated tables using only archived snapshots, as the original runs would have loaded them."""
    warehouse = open_warehouse(spark, data_dir, output_dir)
    load_archives(read_input(spark, data_dir, "snapshot_files"), warehouse)
    return warehouse.read().select(*TABLE_ROW_COLUMNS)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many dates each archived snapshot added, dropped or changed."""
    return compare_archives(read_input(spark, data_dir, "snapshot_files"))


def trace_stored_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stored value to the earliest archive containing it, and flag values that are not archived."""
    return trace_lineage(
        read_stored_values(spark, data_dir),
        read_input(spark, data_dir, "snapshot_files"),
    )
