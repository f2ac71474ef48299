"""Exact similarity join over unit vectors, returning each vector's link count and connected component.

Vectors are partitioned into cells around centroids and are compared across cells only when close to a boundary.
Pruning depends on how well the vectors cluster. For poorly separated vectors the cost is quadratic, as in any
exact high-dimensional search, but the work is still distributed evenly across tiles.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroledger.operators.cells import fit_centroids, iter_centroid_similarities
from macroledger.operators.components import (
    connected_components,
    min_component_labels,
    index_nodes,
)
from macroledger.operators.hot_keys import HotKeys
from macroledger.operators.tiles import (
    SIMILARITY_DECIMALS,
    TILE_ROWS,
    compute_tile_similarities,
    tile_buckets,
)
from macroledger.sources.files import materialize

# Smaller cells prune more pairs, but replicate each vector to more cells.
CELLS_PER_TILE = 2

# Margin added to cell boundaries so that floating-point error cannot exclude a matching pair.
_TOLERANCE = 1e-7


def _assign_to_cells(
    vectors: DataFrame, centroids: np.ndarray, radius: float
) -> DataFrame:
    """Return one row per vector and assigned cell (`bucket`): its `home` cell and any cell with a nearby boundary.

    If two vectors in different cells are within `radius` of each other, one is within `radius / 2` of the
    hyperplane between their centroids, so every such pair is compared.
    """

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, similarities in iter_centroid_similarities(batches, centroids):
            home_cells = similarities.argmax(axis=1)
            margins = similarities.max(axis=1, keepdims=True) - similarities
            probe_mask = (
                margins
                <= np.sqrt(np.maximum(2 - 2 * centroids[home_cells] @ centroids.T, 0))
                * radius
                / 2
                + _TOLERANCE
            )
            cells = pa.array(map(np.flatnonzero, probe_mask), pa.list_(pa.int32()))
            yield batch.append_column(
                "home", pa.array(home_cells, pa.int32())
            ).append_column("visits", cells)

    assigned = vectors.mapInArrow(
        assign, f"{vectors.schema.toDDL()}, home int, visits array<int>"
    )
    return materialize(assigned).withColumn("bucket", F.explode("visits"))


def _cell_membership_mask(cells: np.ndarray, vectors: pa.Table) -> np.ndarray:
    """Return a boolean matrix whose entry (i, j) is true if vector j is assigned to `cells[i]`."""
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    assignments = vectors["visits"].combine_chunks()
    cell_ids = np.asarray(assignments.flatten())
    vector_indices = np.asarray(assignments.value_parent_indices())
    is_requested = np.isin(cell_ids, unique_cells)
    membership = np.zeros((len(unique_cells), vectors.num_rows), bool)
    membership[
        np.searchsorted(unique_cells, cell_ids[is_requested]),
        vector_indices[is_requested],
    ] = True
    return membership[inverse]


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked `node` in the tile with its total link weight and component representative (`other`)."""
    probes, targets, similarity = compute_tile_similarities(tile)
    node_ids, probe_nodes, target_nodes = index_nodes(probes["id"], targets["id"])
    cell = tile["bucket"][0].as_py()
    home_cells = probes["home"].to_numpy()

    is_linked = similarity >= threshold - 10**-SIMILARITY_DECIMALS
    if is_linked.any():
        # Vectors that probe each other's cells are compared twice; count the pair only in the lower-numbered cell.
        is_linked &= ~(
            _cell_membership_mask(home_cells, targets) & (home_cells < cell)[:, None]
        )
        # Pairs within one tile column of their home cell also appear twice; keep the one with the smaller probe ID.
        ranks = np.asarray(pc.rank(node_ids))
        is_linked &= ~probes["diagonal"].to_numpy()[:, None] | (
            ranks[probe_nodes, None] < ranks[target_nodes]
        )
    probe_indices, target_indices = np.nonzero(is_linked)
    left = probe_nodes[probe_indices]
    right = target_nodes[target_indices]

    link_counts = np.zeros(len(node_ids), dtype=np.int64)
    np.add.at(link_counts, left, targets["weight"].to_numpy()[target_indices])
    np.add.at(link_counts, right, probes["weight"].to_numpy()[probe_indices])

    labels = min_component_labels(left, right, len(node_ids))
    result = pa.table(
        {"node": node_ids, "other": node_ids.take(labels), "links": link_counts}
    )
    return result.filter((link_counts > 0) | (labels != np.arange(len(node_ids))))


def cluster_by_similarity(
    vectors: DataFrame, threshold: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Link all vector pairs with similarity of at least `threshold` and return `n_links` and `component` per `id`.

    `vectors` needs a string `id` and a `vector` column, and should be materialized. Duplicates are searched once.
    """
    unique_vectors = materialize(
        vectors.groupBy("vector").agg(
            F.min("id").alias("id"), F.count("*").alias("weight")
        )
    )
    centroids = fit_centroids(unique_vectors, math.ceil(tile_rows / CELLS_PER_TILE))
    members = _assign_to_cells(
        unique_vectors, centroids, radius=math.sqrt(2 - 2 * threshold)
    )
    tiles = tile_buckets(
        members.withColumn("resident", F.col("bucket") == F.col("home")),
        tile_rows,
        triangular=True,
    )
    edges = materialize(
        tiles.applyInArrow(
            lambda tile: _link_tile(tile, threshold),
            "node string, other string, links bigint",
        )
    )

    node_vectors = unique_vectors.withColumnRenamed("id", "node")
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = connected_components(node_vectors.select("node"), edges).join(
        degrees, "node", "left"
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("weight") - 1
    members = HotKeys.of(unique_vectors, "vector", "weight").join(
        vectors, node_vectors.join(nodes, "node"), F.col("id")
    )
    return members.select("id", n_links.alias("n_links"), "component")
