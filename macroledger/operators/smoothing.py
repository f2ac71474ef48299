"""Smoothers for series that have been reduced to one row per date."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macroledger.operators.latest import date_window
from macroledger.operators.windows import so_far

# Maximum order of magnitude of the weights within a block.
_BLOCK_MAGNITUDE = 50

_REFINEMENTS = 3


def exponential_mean(
    df: DataFrame, keys: Sequence[str], value: Column, decay: float, output_col: str
) -> DataFrame:
    """Add the exponentially weighted moving average (EWMA) of `value` for each series.

    The recurrence is `s[0] = x[0]` and `s[t] = decay * s[t - 1] + (1 - decay) * x[t]`. It is computed as a
    running sum weighted by increasing powers of 1 / `decay`. Those powers would overflow on a long series,
    so they reset in each block, and each row adds the decayed contribution of the preceding blocks.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    block_rows = max(1, int(_BLOCK_MAGNITUDE / -math.log10(decay)))
    position = F.col("_position")
    offset = position % block_rows
    weight = F.when(position == 0, 1.0).otherwise(1 - decay) * F.pow(decay, -offset)
    block_window = so_far(Window.partitionBy(*keys, "_block").orderBy("_position"))
    preceding_window = so_far(
        Window.partitionBy(*keys).orderBy("_block", "_position"), until=-1
    )
    block_end = F.when(offset == block_rows - 1, F.struct("_position", "_own"))

    def add_block_contribution(acc: Column, prev_block: Column) -> Column:
        return acc + prev_block["_own"] * F.pow(
            decay, position - prev_block["_position"]
        )

    return (
        df.withColumn("_position", F.row_number().over(date_window(*keys)) - 1)
        .withColumn("_block", position - offset)
        .withColumn(
            "_own", F.sum(value * weight).over(block_window) * F.pow(decay, offset)
        )
        .withColumn("_ends", F.collect_list(block_end).over(preceding_window))
        .withColumn(
            output_col, F.aggregate("_ends", F.col("_own"), add_block_contribution)
        )
        .drop("_position", "_block", "_own", "_ends")
    )


def _solve_pentadiagonal(
    weights: np.ndarray, penalty: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve each column's pentadiagonal normal equations by Gaussian elimination, in linear time."""
    prev_penalty = np.roll(penalty, 1, axis=0)
    diagonal = weights + penalty + 4 * prev_penalty + np.roll(penalty, 2, axis=0)
    off_diag1 = -2 * (penalty + prev_penalty)
    off_diag2 = penalty
    rhs = rhs.copy()
    pivot_rows = range(len(rhs) - 2)
    for t in pivot_rows:
        factor1 = off_diag1[t] / diagonal[t]
        factor2 = off_diag2[t] / diagonal[t]
        diagonal[t + 1] -= factor1 * off_diag1[t]
        off_diag1[t + 1] -= factor1 * off_diag2[t]
        diagonal[t + 2] -= factor2 * off_diag2[t]
        rhs[t + 1] -= factor1 * rhs[t]
        rhs[t + 2] -= factor2 * rhs[t]
    solution = np.zeros_like(rhs)
    for t in reversed(pivot_rows):
        solution[t] = (
            rhs[t] - off_diag1[t] * solution[t + 1] - off_diag2[t] * solution[t + 2]
        ) / diagonal[t]
    return solution


def _solve_penalized(
    values: np.ndarray, weights: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Minimise weighted squared errors plus penalised squared second differences, vectorised over columns.

    `penalty[t]` applies to the difference that starts at row t. The last two rows are padding. Long gaps
    make the equations ill-conditioned, so iterative refinement is applied to the solution.
    """
    trend = np.zeros_like(values)
    for _ in range(_REFINEMENTS):
        weighted_curvature = penalty[:-2] * np.diff(trend, 2, axis=0)
        residual = weights * (values - trend) - np.diff(
            np.pad(weighted_curvature, [(2, 2), (0, 0)]), 2, axis=0
        )
        trend += _solve_pentadiagonal(weights, penalty, residual)
    return trend


def _compute_trends(series: list[np.ndarray], smoothness: float) -> list[np.ndarray]:
    shape = (max(map(len, series)) + 2, len(series))
    values = np.zeros(shape)
    weights = np.ones(shape)
    penalty = np.zeros(shape)
    means = [np.nanmean(observed) for observed in series]
    for column, (observed, mean) in enumerate(zip(series, means)):
        values[: len(observed), column] = np.nan_to_num(observed - mean)
        weights[: len(observed), column] = ~np.isnan(observed)
        penalty[: max(len(observed) - 2, 0), column] = smoothness
    solution = _solve_penalized(values, weights, penalty)
    return [
        solution[: len(observed), column] + means[column]
        for column, observed in enumerate(series)
    ]


def hodrick_prescott(values: Column | str, smoothness: float) -> Column:
    """Return the Hodrick-Prescott trend of an array of evenly spaced values, interpolating over nulls."""

    @F.pandas_udf("array<double>")
    def trend_udf(batch: pd.Series) -> pd.Series:
        # Bucket series by length so that one long series does not force padding on all the others.
        buckets = batch.groupby(batch.map(lambda observed: len(observed).bit_length()))
        trends = [
            pd.Series(_compute_trends(list(group), smoothness), index=group.index)
            for _, group in buckets
        ]
        return pd.concat(trends).reindex(batch.index)

    return trend_udf(values)
