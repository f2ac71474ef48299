"""Nearest neighbours of unit vectors, by an inverted file (Jégou, Douze and Schmid, 2011).

Each vector resides in its nearest cell and first probes a few cells around it. It then probes every other cell
whose border is close enough to hide a strong neighbour that beats those found, so no strong neighbour is lost.
Where the vectors do not separate, that is most cells: the work is then quadratic, but still spread over tiles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroledger.operators.cells import fit_centroids, iter_centroid_similarities
from macroledger.operators.hot_keys import HotKeys
from macroledger.operators.latest import top_rows
from macroledger.operators.tiles import (
    SIMILARITY_DECIMALS,
    TILE_ROWS,
    compute_tile_similarities,
    tile_buckets,
)
from macroledger.sources.files import materialize

DEFAULT_NUM_PROBES = 12
FULL_RECALL_THRESHOLD = 0.8

# Bounds are loosened by this much, so that rounding cannot hide a neighbour.
_TOLERANCE = 1e-7


def _nearest_cells(vectors: DataFrame, centres: np.ndarray, probes: int) -> DataFrame:
    """Each vector with its nearest `cells`. It resides in the first."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, closeness in iter_centroid_similarities(batches, centres):
            nearest = np.argpartition(
                -closeness, [0, min(probes, len(centres)) - 1], axis=1
            )[:, :probes]
            yield rows.append_column(
                "cells", pa.array(list(nearest), pa.list_(pa.int32()))
            )

    return materialize(
        vectors.mapInArrow(assign, f"{vectors.schema.toDDL()}, cells array<int>")
    )


def _unprobed_candidate_cells(probed: DataFrame, centres: np.ndarray) -> DataFrame:
    """Replace the `cells` after each vector's own by the unprobed ones in which a match could reach its `to_beat`.

    A cell's residents lie beyond the plane between its centre and the vector's own. At a distance d from that
    plane, the vector's similarity to them is at most the root of 1 - d².
    """

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, closeness in iter_centroid_similarities(batches, centres):
            done = np.asarray(rows["cells"].flatten()).reshape(rows.num_rows, -1)
            homes = done[:, :1]
            lead = np.take_along_axis(closeness, homes, axis=1) - closeness
            apart = np.sqrt(np.maximum(2 - 2 * centres[homes.ravel()] @ centres.T, 0))
            reach = np.sqrt(
                np.maximum(1 - (np.asarray(rows["to_beat"]) - _TOLERANCE) ** 2, 0)
            )
            visits = lead <= apart * reach[:, None] + _TOLERANCE
            np.put_along_axis(visits, done, False, axis=1)
            cells = pa.array(
                map(np.append, homes, map(np.flatnonzero, visits)), pa.list_(pa.int32())
            )
            yield rows.select(["id", "vector"]).append_column("cells", cells)

    return materialize(
        probed.mapInArrow(assign, probed.select("id", "vector", "cells").schema)
    )


def _top_k_in_tile(tile: pa.Table, count: int) -> pa.Table:
    """Each probe's most similar targets, ties by id. A probe may find itself."""
    probes, targets, similarity = compute_tile_similarities(tile)
    everyone = np.arange(probes.num_rows)
    shape = (min(count, targets.num_rows), probes.num_rows)
    best = np.zeros(shape, dtype=int)
    scores = np.zeros(shape)
    for place in range(len(best)):
        best[place] = similarity.argmax(axis=1)
        scores[place] = similarity[everyone, best[place]]
        similarity[everyone, best[place]] = -np.inf
    return pa.table(
        {
            "searched": probes["id"].take(np.tile(everyone, len(best))),
            "match": targets["id"].take(best.ravel()),
            "similarity": scores.ravel().round(SIMILARITY_DECIMALS),
        }
    )


def _explode_cell_assignments(assigned: DataFrame) -> DataFrame:
    """One row per vector and each of its `cells` (`bucket`). It is `resident` in the first."""
    probing = assigned.select(
        "id", "vector", F.posexplode("cells").alias("place", "bucket")
    )
    return probing.withColumn("resident", F.col("place") == 0).drop("place")


def _top_k_matches(
    vectors: DataFrame, count: int, probes: int, tile_rows: int
) -> DataFrame:
    """Up to `count` rows per `searched` vector, each with a `match` and its `similarity`. It may match itself."""

    def search(members: DataFrame) -> DataFrame:
        return tile_buckets(members, tile_rows).applyInArrow(
            lambda tile: _top_k_in_tile(tile, count),
            "searched string, match string, similarity double",
        )

    def best(found: DataFrame) -> DataFrame:
        pairs = found.groupBy("searched", "match").agg(
            F.max("similarity").alias("similarity")
        )
        return top_rows(
            pairs,
            Window.partitionBy("searched").orderBy(F.desc("similarity"), "match"),
            count,
        )

    # Half a tile for the average cell leaves most cells in one column of tiles.
    centres = fit_centroids(vectors, max(tile_rows // 2, 1))
    probed = _nearest_cells(vectors, centres, probes)
    near = best(search(_explode_cell_assignments(probed)))
    if len(centres) <= probes:
        return near

    near = materialize(near)
    weakest = near.where(F.col("rank") == count).select(
        F.col("searched").alias("id"), "similarity"
    )
    to_beat = F.greatest("similarity", F.lit(FULL_RECALL_THRESHOLD))
    members = _explode_cell_assignments(
        _unprobed_candidate_cells(
            probed.join(weakest, "id", "left").withColumn("to_beat", to_beat), centres
        )
    )
    visited = members.where(~F.col("resident")).select("bucket").distinct()
    further = search(members.join(F.broadcast(visited), "bucket", "left_semi"))
    return best(near.drop("rank").unionByName(further))


def nearest_neighbours(
    vectors: DataFrame,
    count: int,
    probes: int = DEFAULT_NUM_PROBES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Up to `count` rows per `id`: a `neighbour`, its `ranking` from 1, and the pair's true `similarity`.

    Every true neighbour with a similarity of 0.8 or more is found. A weaker one is found if it resides in a probed
    cell, such as the `probes` nearest, and is otherwise replaced. `vectors` has a text `id` and a `vector`, and
    should be a written table.
    """
    # Equal vectors are searched once, and only the first few of them can be anyone's neighbours.
    with_self = count + 1
    leading = top_rows(vectors, Window.partitionBy("vector").orderBy("id"), with_self)
    distinct = materialize(
        leading.groupBy("vector").agg(
            F.min("id").alias("id"), F.collect_list("id").alias("ids")
        )
    )

    copies = distinct.select(
        F.col("id").alias("match"), F.explode("ids").alias("neighbour")
    )
    matches = _top_k_matches(distinct.drop("ids"), with_self, probes, tile_rows).join(
        copies, "match"
    )
    by_vector = distinct.select("vector", F.col("id").alias("searched")).join(
        matches, "searched"
    )
    return (
        HotKeys.of(vectors.groupBy("vector").count(), "vector", "count")
        .join(vectors, by_vector, F.col("id"))
        .where(F.col("id") != F.col("neighbour"))
        .transform(
            top_rows,
            Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour"),
            count,
            "ranking",
        )
        .select("id", "neighbour", "ranking", "similarity")
    )
