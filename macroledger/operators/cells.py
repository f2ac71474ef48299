"""Partitions unit vectors into cells using spherical k-means on a bounded sample."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroledger.operators.tiles import as_matrix

# Centroids are serialized with each task, so their number is capped. Past the cap, cells grow and span more tiles.
MAX_CELLS = 16_384
SAMPLE_PER_CELL = 16
REFINEMENTS = 6
# Maximum number of vector-to-centroid similarities a task holds in memory at once.
_MAX_SIMILARITIES_PER_BATCH = 1 << 22


def fit_centroids(vectors: DataFrame, rows_per_cell: int) -> np.ndarray:
    """Fit centroids for cells of about `rows_per_cell` vectors each. Dense regions get more centroids."""
    num_vectors = vectors.count()
    num_cells = min(MAX_CELLS, math.ceil(num_vectors / rows_per_cell))
    if not num_cells:
        return np.zeros((0, 0))
    sample_size = num_cells * SAMPLE_PER_CELL
    downsampled = vectors.where(
        F.xxhash64("id") % max(num_vectors // (2 * sample_size), 1) == 0
    )
    sample = as_matrix(
        downsampled.orderBy(F.xxhash64("id"), "id")
        .select("vector")
        .limit(sample_size)
        .toArrow()
    )
    centroids = sample[:num_cells]
    for _ in range(REFINEMENTS):
        # Include each centroid in its own sum so that an empty cluster does not produce a zero vector.
        sums = centroids * 0.5
        for batch in np.array_split(
            sample, math.ceil(len(sample) * num_cells / _MAX_SIMILARITIES_PER_BATCH)
        ):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def iter_centroid_similarities(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield bounded chunks of rows, each with its vector-to-centroid similarity matrix."""
    for batch in batches:
        chunk_size = _MAX_SIMILARITIES_PER_BATCH // len(centroids)
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, as_matrix(chunk) @ centroids.T
