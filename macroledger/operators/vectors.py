"""Linear algebra over many short vectors stored in array columns."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroledger.functions.numbers import array_sum


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))


def build_complete_year_vectors(
    monthly_df: DataFrame, years: range, *aggregates: Column
) -> DataFrame:
    """Return a date-ordered `vector` and any `aggregates` for each entity with a value for every month of `years`."""
    point_in_range = F.when(
        F.year("fecha").between(years[0], years[-1]), F.struct("fecha", "valor")
    )
    vector = F.sort_array(F.collect_list(point_in_range))["valor"]
    vectors_df = monthly_df.groupBy("entity").agg(vector.alias("vector"), *aggregates)
    return vectors_df.where(F.array_size("vector") == 12 * len(years))


def standardize(df: DataFrame, column: str) -> DataFrame:
    """Mean-centre each vector and scale it to unit length, so that dot products are Pearson correlations.

    Constant vectors are dropped because their correlation is undefined.
    """

    def apply_scalar(
        operation: Callable[[Column, Column], Column], scalar: Column
    ) -> Column:
        return F.zip_with(
            column, F.array_repeat(scalar, F.array_size(column)), operation
        )

    # Divide by the maximum absolute value first to keep the sums from overflowing.
    return (
        df.where(F.array_min(column) != F.array_max(column))
        .withColumn(
            column,
            apply_scalar(
                F.try_divide, F.greatest(F.array_max(column), -F.array_min(column))
            ),
        )
        .withColumn(
            column,
            apply_scalar(
                lambda x, mean: x - mean, array_sum(column) / F.array_size(column)
            ),
        )
        .withColumn(column, apply_scalar(F.try_divide, F.sqrt(dot(column, column))))
    )


def gram_matrix(df: DataFrame, column: str, dim: int) -> tuple[np.ndarray, int]:
    """Return the sum of the vectors' outer products and the vector count. Only `dim` x `dim` sums are collected."""
    entries_df = df.select(column, F.posexplode_outer(column).alias("row", "entry"))
    sums = F.array(*(F.sum(F.col("entry") * F.col(column)[i]) for i in range(dim)))
    matrix, count = np.zeros((dim, dim)), 0
    for row, values, count in (
        entries_df.groupBy("row").agg(sums, F.count("*")).collect()
    ):
        matrix[row] = values
    return matrix, count
