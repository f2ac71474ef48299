"""Load with custom DataFrame-to-DataFrame transforms, isolating failures per indicator."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.catalog import Catalog, lookup_literal
from macroledger.operators.enrichment import enrich_groups
from macroledger.operators.quality import apply_quality_gate
from macroledger.plans.etl.load import Downloads, load_downloads
from macroledger.plans.etl.transform import TransformStage
from macroledger.profiles import DAILY_PRICE, Profile, get_custom_profiles
from macroledger.session import small_tasks
from macroledger.settings import DOLAR, DOWNLOAD_KEYS, SERIES_KEYS, UNEMPLOYMENT
from macroledger.sources.files import keeps_files, materialize, resolve_work_folder
from macroledger.sources.inputs import read_observations
from macroledger.sources.snapshots import run_stamp
from macroledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Receives one indicator's valid observations from its accepted downloads. It may change rows and columns freely, but
# must return `entity`, `descargado_en`, `fecha`, `valor` and the measures in its target table's schema.
Transform = Callable[[DataFrame], DataFrame]

MONTHLY_UNEMPLOYMENT = Profile("tasa_desempleo")


@dataclass(frozen=True)
class TransformedLoad:
    """Load result: the `status` of every series and the error message for each indicator whose transform failed."""

    statuses: DataFrame
    errors: dict[str, str]


def _as_transforms(profiles: Mapping[str, Profile]) -> dict[str, Transform]:
    """Wrap custom profiles as transforms, so that an exception in a measure fails only its indicator."""
    return {
        indicator: partial(
            enrich_groups, keys=DOWNLOAD_KEYS, profiles={indicator: profile}
        )
        for indicator, profile in get_custom_profiles(profiles).items()
    }


def _apply_transform(
    indicator: str, transform: Transform, stage: TransformStage, warehouse: Warehouse
) -> TransformStage:
    """Apply a transform, then materialize and validate its output before any table is written."""
    matches_indicator = F.col("indicador") == indicator
    transformed_df = transform(
        apply_quality_gate(
            stage.candidates.where(matches_indicator),
            stage.checks.where(matches_indicator),
        )
    )
    transformed_df = transformed_df.withColumn("indicador", F.lit(indicator))
    if table := warehouse.tables.get(warehouse.catalog.tables.get(indicator)):
        table.conform(table.laid_out(transformed_df))
    return TransformStage(
        materialize(transformed_df),
        {indicator: stage.profiles[indicator]},
        isolate=False,
    )


def load_with_transforms(
    observations: DataFrame,
    warehouse: Warehouse,
    transforms: Mapping[str, Transform],
    stamp: str | None,
) -> TransformedLoad:
    """Load as `load_observations` does, enriching the given indicators with custom transforms.

    These indicators need a profile only to define their table schema. An indicator is not loaded if its transform
    raises or returns mismatched types, or if a measure in its custom profile raises. A series' status is the
    first match among 'no_transform', 'failed', 'rejected' (no download yields rows), 'no_table' and 'ok'.
    """
    catalog = warehouse.catalog
    indicator_col = F.col("indicador")
    if (
        missing_profiles := (transforms.keys() & catalog.tables.keys())
        - catalog.profiles.keys()
    ):
        raise ValueError(
            f"no profile declares the tables of {sorted(missing_profiles)}"
        )
    transforms = {**_as_transforms(catalog.profiles), **transforms}
    profiles = dict.fromkeys(transforms, Profile("valor")) | catalog.profiles
    stage = TransformStage(
        observations, profiles, warehouse.new_report(), isolate=False
    )

    custom_batches, errors = [], {}
    for indicator, transform in transforms.items():
        try:
            with small_tasks(stage.candidates):
                custom_batches.append(
                    Downloads.of(
                        _apply_transform(indicator, transform, stage, warehouse),
                        enriched=True,
                    )
                )
        except Exception as exc:
            log.error("The transform of %s failed: %s", indicator, exc)
            errors[indicator] = str(exc)

    base_batch = Downloads.of(stage)
    uses_profile = ~indicator_col.isin(*transforms)
    batches = [
        replace(
            base_batch,
            rows=base_batch.rows.where(uses_profile),
            accepted=base_batch.accepted.where(uses_profile),
        ),
        *custom_batches,
    ]
    for downloads in batches:
        load_downloads(downloads, warehouse, stamp)

    accepted_df = reduce(
        DataFrame.unionByName,
        (downloads.accepted.select(*SERIES_KEYS, "last_date") for downloads in batches),
    )
    status = (
        F.when(~indicator_col.isin(*profiles), "no_transform")
        .when(indicator_col.isin(*errors), "failed")
        .when(F.count("last_date") == 0, "rejected")
        .when(~indicator_col.isin(*catalog.tables), "no_table")
        .otherwise("ok")
    )
    by_series = (
        stage.checks.select(*SERIES_KEYS)
        .unionByName(accepted_df, allowMissingColumns=True)
        .groupBy(*SERIES_KEYS)
    )
    return TransformedLoad(by_series.agg(status.alias("status")), errors)


def strict_exchange_rate(rows: DataFrame) -> DataFrame:
    """Enrich the exchange rate using its standard profile, raising an error if any rate is zero."""
    validated_rate = F.when(
        F.col("valor") == 0, F.raise_error("an exchange rate is zero")
    ).otherwise(F.col("valor"))
    return enrich_groups(
        rows.withColumn("valor", validated_rate), DOWNLOAD_KEYS, {DOLAR: DAILY_PRICE}
    )


def quarters_to_months(rows: DataFrame) -> DataFrame:
    """Upsample to monthly frequency by repeating each row on the first day of each month in its quarter."""
    month_starts = (
        F.add_months(F.trunc("fecha", "quarter"), offset) for offset in range(3)
    )
    return rows.withColumn("fecha", F.explode(F.array(*month_starts)))


@keeps_files
def isolate_failing_transform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load with the strict exchange rate and monthly unemployment transforms, and summarize each series' stored rows.

    The error message for each failed transform is available in the result's `errors` attribute and in the latest
    of the warehouse's `reports`.
    """
    catalog = Catalog.read(spark, data_dir)
    for indicator, profile in {
        DOLAR: DAILY_PRICE,
        UNEMPLOYMENT: MONTHLY_UNEMPLOYMENT,
    }.items():
        if indicator in catalog.tables:
            catalog = catalog.with_profile(indicator, f"own {indicator}", profile)
    warehouse = Warehouse(resolve_work_folder(spark, output_dir), catalog)
    transforms = {DOLAR: strict_exchange_rate, UNEMPLOYMENT: quarters_to_months}
    load_result = load_with_transforms(
        read_observations(spark, data_dir), warehouse, transforms, run_stamp()
    )

    statuses = materialize(
        load_result.statuses.withColumn("error", lookup_literal(load_result.errors)),
        warehouse.new_report(),
    )
    series_stats = (
        warehouse.read()
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("stored_rows"),
            F.min("fecha").alias("first_date"),
            F.max("fecha").alias("last_date"),
        )
    )
    result = (
        statuses.drop("error")
        .join(series_stats, list(SERIES_KEYS), "left")
        .fillna({"stored_rows": 0})
    )
    result.errors = load_result.errors
    return result
