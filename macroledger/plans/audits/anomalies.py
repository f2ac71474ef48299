"""Anomaly scoring of newly downloaded values, to distinguish source errors from real shocks.

A series' baseline level and typical deviation are estimated from its earlier downloads only. The score combines two
signals. The first is a move too large to be a real shock, which can be detected without later values. The second is
a spike relative to both the preceding and following values, since a real shock causes a lasting level shift.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroledger.functions.numbers import sorted_median
from macroledger.functions.parsing import bind
from macroledger.operators.latest import date_window, drop_invalid
from macroledger.operators.windows import Windows, apply_over_groups, so_far
from macroledger.plans.audits.outliers import sorted_neighbours
from macroledger.session import small_tasks
from macroledger.settings import POINT_KEYS, ROW_ORDER, SERIES_KEYS
from macroledger.sources.files import materialize_in_small_tasks, materialize
from macroledger.sources.inputs import read_observations

# A value this many typical deviations from its neighbours on both sides has even odds of being an error.
EVEN_ODDS_DEVIATION = 8.0

# Even-odds thresholds that apply regardless of later values: a ratio for levels, a number of deviations for rates.
EVEN_ODDS_FACTOR = 3.0
EVEN_ODDS_RATE_DEVIATION = 40.0

# Exponent that converts each normalized distance to odds.
ODDS_EXPONENT = 4
# Lower bound on the ratio, so that the logarithm is defined for zero or negative levels.
MIN_RATIO = 1e-9

# A positive series whose typical relative deviation is below this threshold is treated as a level, not a rate.
MAX_LEVEL_DEVIATION = 0.15

# Lower bounds on the typical deviation, so that small moves in a pegged series do not get extreme scores.
MIN_LEVEL_DEVIATION = 0.002
MIN_RATE_DEVIATION = 0.05

# The 90th percentile of the absolute value of a standard normal variable.
_NORMAL_P90 = 1.645


def _known_median(offset_function: str) -> Column:
    """Return the median of the three non-null `known` values before (`lag`) or after (`lead`) each row."""
    window = f"PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY fecha"
    values = (
        F.expr(f"{offset_function}(known, {offset}) IGNORE NULLS OVER ({window})")
        for offset in (1, 2, 3)
    )
    return bind(F.sort_array(F.array_compact(F.array(*values))), sorted_median)


def with_baseline(points: DataFrame) -> DataFrame:
    """Add the `expected` level and typical deviation (`usual`) per series and date, using only `known` values.

    The expected level is a median of three values, so it is robust to a single outlier. The deviation is relative
    for prices and indices (`is_level`) and absolute for rates. `steps` counts the rows since the last known value.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    known = F.col("known")
    expected = F.col("expected")
    abs_residual = F.abs(known - expected)
    series_stats = {
        "low": F.percentile(known, 0.1).over(series_window),
        "relative": F.percentile(F.try_divide(abs_residual, F.abs(expected)), 0.9).over(
            series_window
        )
        / _NORMAL_P90,
        "absolute": F.percentile(abs_residual, 0.9).over(series_window) / _NORMAL_P90,
    }
    last_known_row = F.max(F.when(known.isNotNull(), F.col("place"))).over(
        so_far(date_window(*SERIES_KEYS))
    )
    first_known_row = F.min(F.when(known.isNotNull(), F.col("place"))).over(
        series_window
    )
    steps = F.greatest(
        F.abs(F.col("place") - F.coalesce(last_known_row, first_known_row)), F.lit(1)
    )
    is_level = (
        (F.col("low") > 0) & (F.col("relative") < MAX_LEVEL_DEVIATION)
    ).eqNullSafe(True)
    typical_dev = F.when(is_level, F.greatest("relative", F.lit(MIN_LEVEL_DEVIATION)))
    typical_dev = typical_dev.when(
        F.col("absolute").isNotNull(), F.greatest("absolute", F.lit(MIN_RATE_DEVIATION))
    )
    baseline = F.coalesce(_known_median("lag"), _known_median("lead"))
    return (
        points.withColumns(
            {
                "expected": baseline,
                "place": F.row_number().over(date_window(*SERIES_KEYS)),
            }
        )
        .withColumns(series_stats | {"steps": steps})
        .withColumns({"usual": typical_dev, "is_level": is_level})
    )


def _distance(reference_col: str) -> Column:
    """Return the distance of `valor` from `reference_col`: absolute log ratio for levels, else absolute difference."""
    ratio = F.greatest(F.try_divide("valor", reference_col), F.lit(MIN_RATIO))
    difference = F.abs(F.col("valor") - F.col(reference_col))
    return F.when(F.col("is_level") & (difference > 0), F.abs(F.log(ratio))).otherwise(
        difference
    )


def _error_odds() -> Column:
    typical_dev = F.col("usual")
    level_score = F.least(
        _distance("expected") / math.log(EVEN_ODDS_FACTOR),
        F.col("deviation") / EVEN_ODDS_DEVIATION,
    )
    size_score = F.when(F.col("is_level"), level_score).otherwise(
        F.col("deviation") / EVEN_ODDS_RATE_DEVIATION
    )
    spike_score = (
        F.least(_distance("before"), _distance("after"))
        / typical_dev
        / EVEN_ODDS_DEVIATION
    )
    return F.pow(size_score, ODDS_EXPONENT) + F.when(F.col("one_sided"), 0.0).otherwise(
        F.pow(spike_score, ODDS_EXPONENT)
    )


def _get_distinct_values(observations: DataFrame, since: datetime | None) -> DataFrame:
    """Return the `latest` record per series, date and `new_value`. Earlier downloads share a null `new_value`."""

    def deduplicate(df: DataFrame, is_new: Column) -> DataFrame:
        new_value = F.when(is_new, F.col("valor")).alias("new_value")
        return df.groupBy(*POINT_KEYS, new_value).agg(
            F.max(F.struct("descargado_en", "valor")).alias("latest")
        )

    valid_df = drop_invalid(observations).select(*POINT_KEYS, "valor", "descargado_en")
    if since:
        return deduplicate(valid_df, F.col("descargado_en") >= since)
    agg_exprs = F.max("descargado_en").alias("newest"), F.count("*").alias("n_rows")
    series_stats = materialize(valid_df.groupBy(*SERIES_KEYS).agg(*agg_exprs))

    def join_and_deduplicate(df: DataFrame, windows: Windows) -> DataFrame:
        # Deduplicate here to reuse the join's shuffle, if there is one.
        return deduplicate(
            windows.join(df, series_stats), F.col("descargado_en") == F.col("newest")
        )

    return apply_over_groups(
        valid_df, SERIES_KEYS, ROW_ORDER, join_and_deduplicate, sizes=series_stats
    )


def _aggregate_by_date(values: DataFrame) -> DataFrame:
    """Return each date's previous value (`known`), its current `valor`, and whether any new value `changed` it.

    New values are pre-aggregated, leaving at most two rows per series and date. A single shuffle by series then
    serves both this aggregation and the downstream window functions.
    """
    is_new = F.col("new_value").isNotNull()
    n_new = F.col("n_new")
    previous_df = values.where(~is_new).select(
        *POINT_KEYS, "latest", F.lit(0).alias("n_new")
    )
    new_df = (
        values.where(is_new)
        .groupBy(*POINT_KEYS)
        .agg(F.max("latest").alias("latest"), F.count("*").alias("n_new"))
    )
    known, new_value = (
        F.max(F.when(condition, F.col("latest.valor")))
        for condition in (n_new == 0, n_new > 0)
    )
    changed = new_value.isNotNull() & (
        (F.max(n_new) > 1) | ~new_value.eqNullSafe(known)
    )
    return (
        previous_df.unionByName(new_df)
        .repartition(*SERIES_KEYS)
        .groupBy(*POINT_KEYS)
        .agg(
            known.alias("known"),
            F.max("latest")["valor"].alias("valor"),
            changed.alias("changed"),
        )
    )


def score_values(observations: DataFrame, since: datetime | None = None) -> DataFrame:
    """Score values added or changed by each series' latest download, or by all downloads from `since` on if given.

    `known` is the date's previous value, and `deviation` is the distance from `expected` in typical deviations.
    `error_score` ranks values from 0 to 1, but is not a calibrated probability. The `verdict` is 'error', 'normal',
    'shock', 'unconfirmed' (a plausible jump at the end of a series) or 'no_history' (null score).
    """
    with small_tasks(observations):
        values = materialize(_get_distinct_values(observations, since))
    points = _aggregate_by_date(values)
    neighbours = points.withColumns(
        {
            "before": sorted_neighbours(range(-3, 0)),
            "after": sorted_neighbours(range(1, 4)),
        }
    )
    baselines = with_baseline(
        neighbours.withColumns(
            {side: sorted_median(F.col(side)) for side in ("before", "after")}
        )
    )

    features = {
        "deviation": _distance("expected") / (F.col("usual") * F.sqrt("steps")),
        "one_sided": F.col("before").isNull() | F.col("after").isNull(),
    }
    jump_size = F.coalesce(_distance("before") / F.col("usual"), "deviation")
    verdict = (
        F.when(F.col("error_score").isNull(), "no_history")
        .when(F.col("error_score") >= 0.5, "error")
        .when(jump_size < EVEN_ODDS_DEVIATION, "normal")
        .when(F.col("one_sided"), "unconfirmed")
        .otherwise("shock")
    )
    return materialize_in_small_tasks(
        values.where(F.col("new_value").isNotNull())
        .select(*POINT_KEYS, "latest.*")
        .join(baselines.where("changed").drop("valor"), list(POINT_KEYS))
        .where(~F.col("valor").eqNullSafe(F.col("known")))
        .withColumns(features)
        .withColumn("error_score", 1 - 1 / (1 + _error_odds()))
        .withColumn("verdict", verdict)
        .select(
            *POINT_KEYS,
            "valor",
            "descargado_en",
            "known",
            "expected",
            "deviation",
            "error_score",
            "verdict",
        )
    )


def value_anomaly_scores(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    """Score new and changed values in each series' latest download to distinguish source errors from real shocks."""
    return score_values(read_observations(spark, data_dir), since)
