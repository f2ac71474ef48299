"""Computes the measures of all profiles in a single window pass."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from macroledger.operators.measures import Measure
from macroledger.operators.windows import Windows, apply_over_groups
from macroledger.profiles import STANDARD_MEASURES, Profile, get_custom_profiles
from macroledger.settings import ROW_ORDER

log = logging.getLogger(__name__)


def enrich(
    rows: DataFrame, windows: Windows, profiles: Mapping[str, Profile]
) -> DataFrame:
    """Add one column per measure, populated only for indicators whose profile defines that measure."""
    variants_by_name: dict[str, dict[Measure, list[str]]] = {}
    for indicator, profile in profiles.items():
        for name, measure in profile.measures.items():
            variants_by_name.setdefault(name, {}).setdefault(measure, []).append(
                indicator
            )

    def compute_for_indicators(
        measure: Measure, indicators: list[str], window: WindowSpec
    ) -> Column:
        applies = F.col("indicador").isin(indicators)
        # Null out the input for other indicators to skip the decimal arithmetic on their rows.
        return F.when(
            applies,
            measure.compute(F.when(applies, F.col("valor")), window).cast(
                measure.dtype
            ),
        )

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.coalesce(
                *(
                    compute_for_indicators(measure, indicators, window)
                    for measure, indicators in variants.items()
                )
            )
            for name, variants in variants_by_name.items()
        }

    measures = [
        measure for variants in variants_by_name.values() for measure in variants
    ]
    lookback = max((measure.before for measure in measures), default=0)
    lookahead = max((measure.after for measure in measures), default=0)
    return windows.nearby(rows, build_columns, lookback, lookahead)


def enrich_groups(
    rows: DataFrame,
    keys: Sequence[str],
    profiles: Mapping[str, Profile],
    sizes: DataFrame | None = None,
    order: Sequence[str] = ROW_ORDER,
) -> DataFrame:
    """Enrich each group independently, regardless of its size. See `apply_over_groups` for `sizes`."""
    return apply_over_groups(
        rows, keys, order, lambda df, windows: enrich(df, windows, profiles), sizes
    )


def find_failing_profiles(
    rows: DataFrame,
    keys: Sequence[str],
    profiles: Mapping[str, Profile],
    sizes: DataFrame,
) -> dict[str, str]:
    """Dry-run each custom profile on all rows of its indicator and return any error messages by indicator.

    Nothing is written, so a job can exclude failing indicators before enriching the rest in a single pass.
    """
    errors = {}
    for indicator, profile in get_custom_profiles(profiles).items():
        indicator_filter = F.col("indicador") == indicator
        try:
            enriched = enrich_groups(
                rows.where(indicator_filter),
                keys,
                {indicator: profile},
                sizes.where(indicator_filter),
            )
            enriched.write.format("noop").mode("append").save()
        except Exception as exc:
            log.error("The profile of %s failed: %s", indicator, exc)
            errors[indicator] = str(exc)
    return errors


def mark_failed(outcomes: DataFrame, errors: Mapping[str, str]) -> DataFrame:
    """Change `status` from 'ok' to 'failed' for the indicators in `errors`."""
    failed = (F.col("status") == "ok") & F.col("indicador").isin(*errors)
    return (
        outcomes.withColumn(
            "status", F.when(failed, "failed").otherwise(F.col("status"))
        )
        if errors
        else outcomes
    )


def with_standard_measures(rows: DataFrame) -> DataFrame:
    """Add a null column for each standard measure missing from the schema."""
    missing = {
        name: measure
        for name, measure in STANDARD_MEASURES.items()
        if name not in rows.columns
    }
    return rows.withColumns(
        {name: F.lit(None).cast(measure.dtype) for name, measure in missing.items()}
    )
