import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from macroledger.llm import jobs
from macroledger.llm.frames import save
from macroledger.llm.simhash import (
    Covering,
    drop_near_duplicates,
    decode_fingerprints,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    assert_other_columns_kept,
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def close_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def brute_force(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    nodes = {value for _, value in doc_fingerprints}
    components = connected_components(nodes, close_pairs(nodes, 4))
    ids = {
        node: [
            doc_id
            for doc_id, value in doc_fingerprints
            if value in components[node] and doc_id is not None
        ]
        for node in nodes
    }
    return Counter(
        (doc_id, value, min(ids[value], default=None))
        for doc_id, value in doc_fingerprints
    )


def test_covering_assigns_one_primary_bucket_and_replicates_to_neighbour_buckets():
    covering = Covering.of(half=0, threshold=2)
    value = 0x1234_5678_9ABC_DEF1
    neighbours = np.array(
        [
            value ^ (1 << bit_a) ^ (1 << bit_b)
            for bit_a, bit_b in combinations(range(33), 2)
        ],
        np.uint64,
    )
    replicas = covering.copies(neighbours)
    primary_replicas = replicas[replicas["at_home"]]
    assert list(decode_fingerprints(primary_replicas)) == list(neighbours)
    assert set(primary_replicas["anchor"]) <= set(
        covering.copies(np.array([value], np.uint64))["anchor"]
    )


@pytest.mark.parametrize(
    ("distance", "bucket_bytes"),
    [(4, 1 << 20), (4, 1_500), (3, 1 << 20), (1, 1 << 20), (6, 1 << 20)],
)
def test_connected_components_match_all_pairs_comparison(spark, distance, bucket_bytes):
    rng, unsigned_fingerprints = random.Random(distance), set()
    for centre, cluster_size in [
        (0, 150),
        *((rng.getrandbits(64), 4) for _ in range(100)),
    ]:
        unsigned_fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            for _ in range(cluster_size)
        }
    nodes = [value - 2**63 for value in unsigned_fingerprints]
    edges_df = link_fingerprints(
        save(documents(spark, [(node,) for node in nodes], "node long")),
        distance,
        bucket_bytes,
    )
    assert connected_components(nodes, edges_df.collect()) == connected_components(
        nodes, close_pairs(nodes, distance)
    )


def test_edge_case_rows_near_duplicates_and_hot_key_match_brute_force(spark):
    base_text = generate_text(9, 600)
    near_duplicate_rows = [
        (20 + i, f"{base_text} {generate_text(i, i)}".upper()) for i in range(12)
    ]
    rows = [
        *make_edge_case_documents(),
        *near_duplicate_rows,
        (40, "a b c"),
        (41, "A\x0bb  C"),
        (42, "a\xa0b c"),
    ]
    rows += [(100 + i, "hot") for i in range(600)]
    actual = group_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert Counter(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ) == brute_force(rows)
    assert sum(row.component_id == 20 for row in actual) > 3


def test_drop_near_duplicates_keeps_lowest_id_per_group_and_all_columns(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_documents()))
    deduped_df = drop_near_duplicates(docs_df)
    rows = deduped_df.collect()
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in rows) == Counter(
        [1, 4, 4, 5, 5, None, -7, 2**62]
    )
    assert_other_columns_kept(rows)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    docs = (
        jobs.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in brute_force(docs)
    }
    assert set(jobs.near_duplicates(spark, small_dir).collect()) == expected
