"""The transform stage: validates each download and enriches it using its indicator's profile."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.catalog import Catalog
from macroledger.operators.enrichment import (
    enrich,
    enrich_groups,
    find_failing_profiles,
    mark_failed,
)
from macroledger.operators.latest import drop_invalid
from macroledger.operators.measures import difference
from macroledger.operators.quality import (
    check_missing_series,
    check_downloads,
    apply_quality_gate,
)
from macroledger.operators.windows import filter_skewed_sizes
from macroledger.profiles import (
    DAILY_PRICE,
    DAILY_UNIT,
    MONTHLY_INDEX,
    MONTHLY_RATE,
    STANDARD_MEASURES,
    Profile,
    get_custom_profiles,
)
from macroledger.session import SparkThreadPool, run_concurrently, small_tasks
from macroledger.settings import (
    DOLAR,
    DOWNLOAD_KEYS,
    IMACEC,
    IPC,
    ROW_ORDER,
    UF,
    UNEMPLOYMENT,
)
from macroledger.sources.files import (
    Folder,
    keeps_files,
    materialize,
    materialize_by,
    resolve_work_folder,
)
from macroledger.sources.inputs import read_observations
from macroledger.sources.snapshots import indicator_folder
from macroledger.sources.tables import empty_dataframe
from macroledger.sources.warehouse import COMMON_LAYOUT

# Columns that precede the profile-specific columns in an enriched row.
PROVENANCE_SCHEMA = "entity string, descargado_en timestamp"

QUARTERLY_UNEMPLOYMENT = Profile(
    value_column="tasa_desempleo",
    measures={"variacion_anual_pp": difference(rows=4)},
    calendar=("anio", "trimestre"),
)


class TransformStage:
    """Validates and enriches observations. `profiles` maps each indicator to its transform.

    All downloads are validated together, and the results are written as a table to `report`. Its `status` is 'ok',
    'no_transform', 'rejected', or 'no_table' for indicators listed in `unroutable`.
    Valid rows are staged by indicator concurrently, so later steps do not rescan the input.

    If `isolate` is true, custom profiles get a dry run first. A profile that raises is dropped from `profiles`,
    its downloads get the status 'failed', and its error message is recorded in `errors`.
    """

    def __init__(
        self,
        observations: DataFrame,
        profiles: Mapping[str, Profile],
        report: Folder | None = None,
        unroutable: Collection[str] = (),
        isolate: bool = True,
    ):
        has_profile = F.col("indicador").isin(*profiles)
        is_unroutable = F.col("indicador").isin(*unroutable)
        status = (
            F.when(~has_profile, "no_transform")
            .when(~F.col("passed"), "rejected")
            .when(is_unroutable, "no_table")
            .otherwise("ok")
        )
        needs_dry_run = isolate and bool(get_custom_profiles(profiles))
        with small_tasks(observations), SparkThreadPool(
            observations.sparkSession
        ) as pool:
            routable_indicators = [name for name in profiles if name not in unroutable]
            staging_future = pool.submit(
                materialize_by,
                drop_invalid(observations),
                "indicador",
                routable_indicators,
            )
            checks = check_downloads(observations).withColumn("status", status)
            checks = materialize(checks, None if needs_dry_run else report)
        staged = staging_future.result()

        self.errors = (
            find_failing_profiles(
                apply_quality_gate(staged, checks), DOWNLOAD_KEYS, profiles, checks
            )
            if needs_dry_run
            else {}
        )
        self.profiles = {
            name: profile
            for name, profile in profiles.items()
            if name not in self.errors
        }
        self.checks = (
            materialize(mark_failed(checks, self.errors), report)
            if needs_dry_run
            else checks
        )
        self.candidates = staged.where(~F.col("indicador").isin(*self.errors))

    def accepted(self) -> DataFrame:
        """Return the check results for accepted downloads."""
        return self.checks.where(F.col("status") == "ok")

    def left_out(self) -> DataFrame:
        """Return the check results for skipped, rejected or failed downloads."""
        return self.checks.where(F.col("status") != "ok")

    def rows(self) -> DataFrame:
        """Return the finite-valued rows of accepted downloads, enriched with their measures."""
        return apply_quality_gate(
            self.candidates,
            self.checks,
            lambda df, windows: enrich(df, windows, self.profiles),
        )

    def by_indicator(self) -> dict[str, DataFrame]:
        """Return the enriched rows as one DataFrame per indicator, with its profile's columns."""
        skewed_sizes = filter_skewed_sizes(self.checks)
        return {name: self._rows_of(name, skewed_sizes) for name in self.profiles}

    def deliver(self, folder: Folder) -> dict[str, DataFrame]:
        """Write one table per indicator and return the tables. Each row is enriched only once."""

        def write_indicator(name: str) -> DataFrame:
            return materialize(results[name], indicator_folder(folder, name))

        with small_tasks(self.candidates):
            results = self.by_indicator()
            return dict(
                zip(
                    self.profiles,
                    run_concurrently(folder.spark, write_indicator, self.profiles),
                )
            )

    def _rows_of(self, indicator: str, skewed_sizes: DataFrame) -> DataFrame:
        is_indicator = F.col("indicador") == indicator
        profiles = {indicator: self.profiles[indicator]}
        candidates = self.candidates.where(is_indicator)
        checks = self.checks.where(is_indicator)
        skewed_sizes = skewed_sizes.where(is_indicator)
        enriched = apply_quality_gate(
            candidates,
            checks,
            lambda df, windows: enrich(df, windows, profiles),
            skewed_sizes,
        )
        return _select_profile_columns(enriched, indicator, profiles[indicator])


def union_enriched_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    profiles: Mapping[str, Profile],
) -> DataFrame:
    """Union per-indicator tables into one DataFrame with `indicador`, `valor` and all standard columns."""
    normalized_dfs = (
        df.withColumnRenamed(profiles[name].value_column, "valor").withColumn(
            "indicador", F.lit(name)
        )
        for name, df in tables.items()
    )
    empty_df = empty_dataframe(
        spark, f"indicador string, {PROVENANCE_SCHEMA}, {COMMON_LAYOUT.schema}"
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        normalized_dfs,
        empty_df,
    )


def _select_profile_columns(
    enriched: DataFrame, indicator: str, profile: Profile
) -> DataFrame:
    return enriched.where(F.col("indicador") == indicator).select(
        "entity", "descargado_en", *profile.columns()
    )


def enrich_indicator(
    observations: DataFrame, indicator: str, profile: Profile
) -> DataFrame:
    """Enrich each download of one indicator independently, without running the download checks."""
    valid_rows = drop_invalid(observations.where(F.col("indicador") == indicator))
    return _select_profile_columns(
        enrich_groups(valid_rows, ("descargado_en", "entity"), {indicator: profile}),
        indicator,
        profile,
    )


def transform_ipc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich monthly inflation rates with a 12-row rolling sum (not compounded)."""
    return enrich_indicator(read_observations(spark, data_dir), IPC, MONTHLY_RATE)


def transform_uf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the daily unit of account (UF) with its percent change from the previous row and a month-end flag."""
    return enrich_indicator(read_observations(spark, data_dir), UF, DAILY_UNIT)


def transform_dolar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the daily exchange rate with its percent change from the previous row and a 30-row rolling mean."""
    return enrich_indicator(read_observations(spark, data_dir), DOLAR, DAILY_PRICE)


def transform_imacec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the monthly activity index with its percent change over 12 rows."""
    return enrich_indicator(read_observations(spark, data_dir), IMACEC, MONTHLY_INDEX)


@keeps_files
def transform_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich every valid download using its indicator's profile.

    In the job's folder, `enriched` holds one table per indicator with its profile's columns, and
    `download_checks` records which downloads were skipped or rejected.
    """
    folder = resolve_work_folder(spark, output_dir)
    profiles = Catalog.read(spark, data_dir).profiles
    stage = TransformStage(
        read_observations(spark, data_dir), profiles, folder / "download_checks"
    )
    enriched = union_enriched_tables(
        spark, stage.deliver(folder / "enriched"), profiles
    )
    return enriched.select(*DOWNLOAD_KEYS, *ROW_ORDER, *STANDARD_MEASURES)


def add_unemployment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich quarterly unemployment using a custom profile and the standard validation."""
    observations = read_observations(spark, data_dir, UNEMPLOYMENT)
    stage = TransformStage(
        observations, {UNEMPLOYMENT: QUARTERLY_UNEMPLOYMENT}, isolate=False
    )
    return stage.by_indicator()[UNEMPLOYMENT]


def validate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check results for every download, plus a failure for each expected series that has no rows."""
    checks = materialize(
        check_downloads(read_observations(spark, data_dir)).drop("last_usable_date")
    )
    return checks.unionByName(
        check_missing_series(checks, Catalog.read(spark, data_dir).complete),
        allowMissingColumns=True,
    )
