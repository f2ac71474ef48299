"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroledger.operators.hot_keys import HotKeys
from macroledger.session import get_max_task_rows
from macroledger.sources.files import materialize

EDGE_COLUMNS = ("node", "other")


def index_nodes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode two node ID columns, returning the shared dictionary and each column's indices."""
    encoded = (
        pa.chunked_array([*left.chunks, *right.chunks])
        .combine_chunks()
        .dictionary_encode()
    )
    return encoded.dictionary, *np.split(encoded.indices.to_numpy(), [len(left)])


def min_component_labels(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node of an in-memory graph with the lowest 0-based node index in its component."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := labels[labels]) != labels).any():
            labels = compressed
    return labels


def _label_components(edges: pa.Table) -> pa.Table:
    node_ids, left, right = index_nodes(edges["node"], edges["other"])
    return pa.table(
        {
            "old": node_ids,
            "new": node_ids.take(min_component_labels(left, right, len(node_ids))),
        }
    )


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node (`old`), its `degree`, and the lowest-hash node among itself and its neighbours (`new`)."""
    ranked = [
        F.struct(
            F.xxhash64(column, F.lit(seed)).alias("rank"), F.col(column).alias("name")
        )
        for column in EDGE_COLUMNS
    ]
    endpoints = edges.select(
        F.explode(F.array(*EDGE_COLUMNS)).alias("old"), F.least(*ranked).alias("first")
    )
    return endpoints.groupBy("old").agg(
        F.min("first")["name"].alias("new"), F.count("*").alias("degree")
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Map the node IDs in `column` from `old` to `new`, salting the join for `hot_keys`."""
    lookup = mapping.select(F.col("old").alias(column), F.col("new").alias("renamed"))
    joined = HotKeys(column, hot_keys.salts if hot_keys else {}).join(
        df, lookup, F.struct(*df.columns), "left"
    )
    return joined.withColumn(column, F.coalesce("renamed", column)).drop("renamed")


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("node") != F.col("other"))
    return non_loop_edges.select(
        F.least(*EDGE_COLUMNS).alias("node"), F.greatest(*EDGE_COLUMNS).alias("other")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge, then drop self-loops and duplicates."""
    hot_keys = HotKeys.of(mapping, "old", "degree")
    return _drop_self_loops(
        _relabel_nodes(
            _relabel_nodes(edges, "node", mapping, hot_keys), "other", mapping, hot_keys
        )
    ).distinct()


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return a node mapping equivalent to applying `first` and then `second`."""
    hot_keys = HotKeys.of(first.groupBy("new").count(), "new", "count")
    return _relabel_nodes(first.select("old", "new"), "new", second, hot_keys)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` label to distinct `nodes`. Two `node` values share it if and only if they are connected.

    `edges` has `node` and `other` columns and should be materialized. Each iteration merges every node into a
    neighbour chosen by a reseeded hash, which shrinks any graph by a constant fraction, including long chains.
    High-degree nodes do not cause skew because the choice is an aggregation and their joins are salted. Iteration
    stops once the remaining edges fit in one task. The mappings are then composed in reverse order, so the cost
    of each is proportional to the graph size at its iteration, and the full node set is joined only once.
    """
    edges, step_mappings = _drop_self_loops(edges), []
    while edges.count() > get_max_task_rows(edges.sparkSession):
        step_mappings.append(
            materialize(_min_hash_neighbours(edges, seed=len(step_mappings)))
        )
        edges = materialize(_contract_edges(edges, step_mappings[-1]))

    node_type = edges.schema["node"].dataType.simpleString()
    mapping = edges.groupBy().applyInArrow(
        _label_components, f"old {node_type}, new {node_type}"
    )
    for step_mapping in reversed(step_mappings):
        mapping = materialize(_compose_mappings(step_mapping, mapping))
    return _relabel_nodes(
        nodes.withColumn("component", F.col("node")), "component", mapping
    )
