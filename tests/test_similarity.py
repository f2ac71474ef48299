"""Tests comparing tiled similarity search and connected components with brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from macroledger.operators.components import connected_components
from macroledger.operators.hot_keys import HotKeys
from macroledger.operators.links import cluster_by_similarity
from macroledger.operators.neighbours import nearest_neighbours
from macroledger.plans.analytics.peers import (
    approx_similar_economies,
    common_inflation_factor,
    inflation_peer_groups,
)
from macroledger.session import MAX_TASK_ROWS
from macroledger.settings import IPC
from macroledger.sources.files import materialize
from tests.support import (
    configured,
    deliver,
    download,
    make_monthly_downloads,
    pivot_monthly_values,
    months,
    collect_sorted_rows,
)


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_connected_components(ids, vectors, threshold):
    """Return (id, smallest id in its component, component size, degree) for each id. `ids` must be sorted."""
    adjacency = vectors @ vectors.T >= threshold
    reachable = adjacency
    while not np.array_equal(
        expanded := reachable.astype(float) @ reachable > 0, reachable
    ):
        reachable = expanded
    return [
        (node_id, ids[row.argmax()], row.sum(), edges.sum() - 1)
        for node_id, row, edges in zip(ids, reachable, adjacency)
    ]


def assert_valid_neighbours(rows, ids, vectors):
    similarity = np.round(vectors @ vectors.T, 12)
    np.fill_diagonal(similarity, -np.inf)
    top_k = np.argsort(-similarity, axis=1, kind="stable")[:, :3]
    expected_pairs = {
        (ids[i], ids[j])
        for i, indices in enumerate(top_k)
        for j in indices
        if similarity[i, j] >= 0.8
    }
    assert (
        len(expected_pairs & {row[:2] for row in rows})
        >= 0.95 * len(expected_pairs)
        > 0
    )
    for query_id in ids:
        neighbours = sorted(
            (-score, neighbour_id, rank)
            for entity, neighbour_id, rank, score in rows
            if entity == query_id
        )
        assert [rank for *_, rank in neighbours] == [1, 2, 3][: len(neighbours)]
        assert len({neighbour_id for _, neighbour_id, _ in neighbours}) == len(
            neighbours
        )
        for negated_score, neighbour_id, _ in neighbours:
            assert -negated_score == pytest.approx(
                similarity[ids.index(query_id), ids.index(neighbour_id)], abs=1e-11
            )


@pytest.fixture(scope="module")
def cloud(spark):
    """Generate noisy clusters, a long chain and isolated vectors. A third are exact or near duplicates of one vector."""
    rng = np.random.default_rng(3)
    centroids = unit(rng.normal(size=(12, 36)))
    angles = np.linspace(0, 5, 20)[:, None]
    vector_groups = [
        np.repeat(centroids, 20, axis=0) + rng.normal(scale=0.06, size=(240, 36)),
        np.cos(angles) * np.eye(36)[0] + np.sin(angles) * np.eye(36)[1],
        rng.normal(size=(40, 36)),
        np.repeat(centroids[:1], 50, axis=0),
        centroids[0] + rng.normal(scale=0.001, size=(100, 36)),
    ]
    vectors = unit(rng.permutation(np.concatenate(vector_groups)))
    ids = [f"é{index:03d}" for index in range(len(vectors))]
    vectors_df = spark.createDataFrame(
        zip(ids, vectors.tolist()), "id string, vector array<double>"
    )
    return ids, vectors, materialize(vectors_df)


@pytest.mark.parametrize("tile_rows", [16, 150])
def test_clusters_match_brute_force_for_any_tile_size(cloud, tile_rows):
    ids, vectors, vectors_df = cloud
    rows = collect_sorted_rows(
        cluster_by_similarity(vectors_df, 0.9, tile_rows), "id", "component", "n_links"
    )
    members = {
        component: [node_id for node_id, label, _ in rows if label == component]
        for _, component, _ in rows
    }
    actual = [
        (node_id, members[component][0], len(members[component]), degree)
        for node_id, component, degree in rows
    ]
    assert actual == brute_force_connected_components(ids, vectors, 0.9)


def test_probing_few_cells_gives_high_recall_above_similarity_threshold(cloud):
    ids, vectors, vectors_df = cloud
    assert_valid_neighbours(
        collect_sorted_rows(nearest_neighbours(vectors_df, 3, tile_rows=24)),
        ids,
        vectors,
    )


@pytest.mark.parametrize("options", [{}, {"probes": 1}], ids=["default", "one probe"])
def test_finds_high_similarity_neighbours_outside_nearest_cells(spark, options):
    # Unclustered vectors whose nearest neighbours score on both sides of the 0.8 threshold and span many cells.
    vectors = unit(np.random.default_rng(5).normal(size=(1500, 36)) + 1.35)
    ids = [f"{index:04d}" for index in range(len(vectors))]
    vectors_df = materialize(
        spark.createDataFrame(
            zip(ids, vectors.tolist()), "id string, vector array<double>"
        )
    )
    similarity = np.round(vectors @ vectors.T, 12)
    np.fill_diagonal(similarity, -np.inf)
    top_k = np.argsort(-similarity, axis=1, kind="stable")[:, :3]
    expected = {
        (ids[i], ids[j], position + 1)
        for (i, position), j in np.ndenumerate(top_k)
        if similarity[i, j] >= 0.8
    }
    assert 0 < len(expected) < top_k.size
    rows = collect_sorted_rows(
        nearest_neighbours(vectors_df, 3, tile_rows=32, **options)
    )
    assert {
        (query_id, neighbour_id, rank)
        for query_id, neighbour_id, rank, score in rows
        if score >= 0.8
    } == expected


def test_graph_contraction_handles_long_chains_hubs_and_isolated_nodes(spark):
    node = F.col("id")
    neighbour = F.when(node < 60, node + 1).when(node > 70, 70).otherwise(node)
    edges = materialize(
        spark.range(200).select(node.alias("node"), neighbour.alias("other"))
    )
    with configured(spark, {MAX_TASK_ROWS: 10}):
        components = connected_components(edges.select("node"), edges)
    component_stats = collect_sorted_rows(
        components.groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component")
    )
    assert component_stats == [
        (0, 61),
        *((isolated_node, 1) for isolated_node in range(61, 70)),
        (70, 130),
    ]


def test_hub_nodes_are_salted_on_both_edge_endpoints(spark, monkeypatch):
    salted_keys, original_join = set(), HotKeys.join

    def record_salted_keys(hot_keys, *args):
        salted_keys.update([hot_keys.key] if hot_keys.salts else [])
        return original_join(hot_keys, *args)

    monkeypatch.setattr(HotKeys, "join", record_salted_keys)
    node = F.col("id")
    neighbour = (
        F.when(node < 30_000, 0).when(node >= 60_000, 89_999).otherwise(node - node % 2)
    )
    edges = materialize(
        spark.range(90_000).select(node.alias("node"), neighbour.alias("other"))
    )
    with configured(spark, {MAX_TASK_ROWS: 20_000}):
        components = connected_components(edges.select("node"), edges)
    component_stats = collect_sorted_rows(
        components.groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component")
    )
    assert component_stats == [
        (0, 30_000),
        *((min_node, 2) for min_node in range(30_000, 60_000, 2)),
        (60_000, 30_000),
    ]
    assert salted_keys == {"node", "other", "new"}


def load_normalized_rate_vectors(data_dir):
    rates = (
        pivot_monthly_values(data_dir, IPC).reindex(columns=months(2021, 36)).dropna()
    )
    rates = rates[rates.nunique(axis=1) > 1]
    return list(rates.index), unit(rates.sub(rates.mean(axis=1), axis=0).to_numpy())


@pytest.fixture(params=["ordinary", "odd"])
def data_dir(request, medium_dir, tmp_path):
    if request.param == "ordinary":
        return medium_dir
    wave = np.sin(np.arange(36))
    series = {
        "b": wave,
        "a": wave,
        "Ñ": 2 * wave + 1,
        "": -wave,
        "flat": wave * 0,
        "short": wave[1:],
        "z": wave**2,
    }
    rows = make_monthly_downloads(IPC, series)
    invalid_rows = download(
        "a", IPC, "2025-02-01", [(None, 9.0), (months(2021, 1)[0], np.nan)]
    )
    return deliver(tmp_path, observations=rows * 2 + invalid_rows)


@pytest.mark.parametrize("tile_rows", [2048, 3])
def test_peer_groups(spark, data_dir, tile_rows):
    actual = collect_sorted_rows(
        inflation_peer_groups(spark, data_dir, tile_rows=tile_rows)
    )
    assert actual == brute_force_connected_components(
        *load_normalized_rate_vectors(data_dir), 0.9
    )


@pytest.mark.parametrize("tile_rows", [2048, 3])
def test_similar_economies(spark, data_dir, tile_rows):
    assert_valid_neighbours(
        collect_sorted_rows(
            approx_similar_economies(spark, data_dir, tile_rows=tile_rows)
        ),
        *load_normalized_rate_vectors(data_dir),
    )


def test_common_factor_is_the_first_singular_vector(spark, data_dir):
    ids, vectors = load_normalized_rate_vectors(data_dir)
    _, singular_values, singular_vectors = np.linalg.svd(vectors)
    dates, factor, variance_ratios, counts = zip(
        *collect_sorted_rows(common_inflation_factor(spark, data_dir))
    )
    assert list(dates) == months(2021, 36)
    assert factor == pytest.approx(
        singular_vectors[0] * np.sign(max(singular_vectors[0], key=abs)), abs=1e-9
    )
    assert variance_ratios == pytest.approx([singular_values[0] ** 2 / len(ids)] * 36)
    assert set(counts) == {len(ids)}
