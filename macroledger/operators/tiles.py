"""Pairwise similarity of unit vectors within a bucket, without materializing a row per pair.

Each bucket, whatever its size, is partitioned into a grid of tiles of bounded size. A task processes a tile
with one matrix multiplication and emits only a few rows per vector.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

TILE_ROWS = 2048

# Beyond this many decimal places, a pair's similarity may depend on the tile in which it is computed.
SIMILARITY_DECIMALS = 12


class TileSimilarities(NamedTuple):
    """A tile's probes, its targets sorted by id, and the probe-by-target similarity matrix."""

    probes: pa.Table
    targets: pa.Table
    similarity: np.ndarray


def as_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the `vector` column to a matrix with one vector per row."""
    return np.asarray(pc.list_flatten(table["vector"])).reshape(table.num_rows, -1)


def tile_buckets(
    df: DataFrame, tile_rows: int, triangular: bool = False
) -> GroupedData:
    """Group vectors into tiles so that each one probes every `resident` vector in its `bucket` once.

    Vectors are hash-partitioned by `id`: as probes to one row of the bucket's grid, and as targets to one column.
    In a `triangular` grid, a `resident` vector probes only its own column (`diagonal`) and later ones. Bucket
    sizes are broadcast, so the number of buckets must be small, as with the clusters from `fit_centroids`.
    """

    def count_blocks(row_count: Column) -> Column:
        return F.greatest(F.ceil(row_count / tile_rows), F.lit(1))

    def hash_id(num_blocks_col: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(num_blocks_col)), F.col(num_blocks_col))

    def assign_tile(row: Column, column: Column, probe: bool) -> Column:
        is_diagonal = (F.col("resident") & (column == hash_id("columns"))).alias(
            "diagonal"
        )
        return F.struct(
            row.alias("row"),
            column.alias("column"),
            F.lit(probe).alias("probe"),
            is_diagonal,
        )

    grid_sizes_df = df.groupBy("bucket").agg(
        count_blocks(F.count("*")).alias("rows"),
        count_blocks(F.count_if("resident")).alias("columns"),
    )
    first_column = F.when(
        F.col("resident") & F.lit(triangular), hash_id("columns")
    ).otherwise(0)
    probe_columns = F.sequence(first_column, F.col("columns") - 1)
    probes = F.transform(
        probe_columns, lambda j: assign_tile(hash_id("rows"), j, probe=True)
    )
    targets = F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1),
        lambda i: assign_tile(i, hash_id("columns"), probe=False),
    )
    assignments = F.when(F.col("resident"), F.concat(probes, targets)).otherwise(probes)
    tiled_df = df.join(F.broadcast(grid_sizes_df), "bucket").select(
        *df.columns, F.inline(assignments)
    )
    return tiled_df.groupBy("bucket", "row", "column")


def compute_tile_similarities(tile: pa.Table) -> TileSimilarities:
    """Compute the cosine similarity matrix for one tile from `tile_buckets`."""
    probes = tile.filter(tile["probe"])
    targets = tile.filter(pc.invert(tile["probe"])).sort_by("id")
    if not (probes.num_rows and targets.num_rows):
        return TileSimilarities(
            probes, targets, np.zeros((probes.num_rows, targets.num_rows))
        )
    return TileSimilarities(probes, targets, as_matrix(probes) @ as_matrix(targets).T)
