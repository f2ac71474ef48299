import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam

from macroledger.llm import jobs, substring_dedup
from macroledger.llm.substring_dedup import remove_repeated_substrings
from macroledger.llm.suffix_array import DIFFERENCE_COVER, PERIOD, sorted_buckets
from tests.llm.support import (
    assert_other_columns_kept,
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [b"\0", b"\xff", b"ab" * 20, b"a" * 45, b"\0" * 30]


def brute_force(rows, length):
    texts = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(texts, key=lambda text: text[1]):
        for offset in range(len(data) - length + 1):
            first_seen.setdefault(data[offset : offset + length], sort_key)
    results = Counter()
    for doc_id, sort_key, data in texts:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if first_seen[data[offset : offset + length]] < sort_key:
                removal_mask[offset : offset + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[
            doc_id,
            kept_bytes,
            len(data),
            sum(removal_mask),
            tuple(match.span() for match in re.finditer(b"\1+", removal_mask)),
        ] += 1
    return results


def count_results(rows):
    return Counter(
        (row.doc_id, bytes(row.kept), row.n_bytes, row.n_removed, tuple(row.spans))
        for row in rows
    )


def test_difference_cover_generates_all_residues():
    assert set(
        (np.subtract.outer(DIFFERENCE_COVER, DIFFERENCE_COVER) % PERIOD).ravel()
    ) == set(range(PERIOD))


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.binary(), min_size=1).map(b"".join))
def test_sorted_buckets_form_suffix_array(text):
    buckets = sorted_buckets(
        np.frombuffer(text, np.uint8), np.arange(len(text)), size=16
    )
    assert [offset for bucket in buckets for offset in bucket] == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


def test_matches_require_min_length_and_respect_document_boundaries(spark):
    text = generate_text(1, 60)
    texts = [
        text[:100],
        text[100:200],
        f"%{text[:49]}%",
        f"#{text[:50]}#",
        text[70:130],
        text[200:260] * 3,
    ]
    rows = list(enumerate(texts))
    actual = sorted(remove_repeated_substrings(documents(spark, rows)).collect())
    assert [row.n_removed for row in actual] == [0, 0, 0, 50, 0, 0]
    assert (bytes(actual[3].kept), actual[3].spans) == (b"##", [(1, 51)])


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(50, 1 << 20), (50, 6_000), (9, 1 << 20)]
)
def test_overlapping_frequent_and_periodic_passages_match_brute_force(
    spark, monkeypatch, length, shard_bytes
):
    monkeypatch.setattr(substring_dedup, "HASHED_BYTES", 1_000)
    monkeypatch.setattr(substring_dedup, "PACKED_BYTES", 7_000)
    rng = random.Random(length)
    source = generate_text(0, 500)

    def random_passage():
        start = rng.randrange(len(source))
        return rng.choice(
            [
                source[start : start + rng.randint(30, 120)],
                source[:90],
                "ab" * rng.randint(20, 60),
                "é" * 40,
            ]
        )

    rows = [
        (
            doc_id,
            "".join(
                random_passage() + generate_text(doc_id, rng.randint(0, 3))
                for _ in range(3)
            ),
        )
        for doc_id in range(250)
    ]
    rng.shuffle(rows)
    result_df = remove_repeated_substrings(
        documents(spark, rows), length, shard_bytes=shard_bytes
    )
    assert count_results(result_df.collect()) == brute_force(rows, length)


@pytest.mark.parametrize(
    "passage", [lambda _: generate_text(0, 300), lambda i: "-=+ " * (500 + i)]
)
def test_duplicate_and_periodic_text_is_sorted_once(spark, monkeypatch, passage):
    sorted_suffix_count = spark.sparkContext.accumulator(0)

    def sorted_buckets_spy(text, suffixes):
        sorted_suffix_count.add(len(suffixes))
        return sorted_buckets(text, suffixes)

    monkeypatch.setattr(substring_dedup, "sorted_buckets", sorted_buckets_spy)
    ids = [None, None, -1, -1, *range(100)]
    rows = [(doc_id, f"{passage(i)} {i}") for i, doc_id in enumerate(ids)] + [
        (-2, None),
        (-3, ""),
    ]
    actual = remove_repeated_substrings(documents(spark, rows)).collect()
    assert count_results(actual) == brute_force(rows, 50)
    assert 0 < sorted_suffix_count.value < sum(row.n_bytes for row in actual) / 10


@pytest.mark.parametrize("common", ["", "=" * 600], ids=["even", "hot"])
def test_shards_per_task_are_balanced_and_bounded(spark, monkeypatch, common):
    shards_per_task = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )

    def sorted_buckets_spy(text, suffixes):
        task_context = TaskContext.get()
        shards_per_task.add(
            Counter([(task_context.stageId(), task_context.partitionId())])
        )
        return sorted_buckets(text, suffixes)

    monkeypatch.setattr(substring_dedup, "sorted_buckets", sorted_buckets_spy)
    rows = [(i, generate_text(i % 250, 150)) for i in range(300)] + [
        (-i, common) for i in range(200)
    ]
    result_df = remove_repeated_substrings(documents(spark, rows), shard_bytes=10_000)
    assert count_results(result_df.collect()) == brute_force(rows, 50)
    first_stage, _ = min(shards_per_task.value)
    shard_counts = [
        count
        for (stage, _), count in shards_per_task.value.items()
        if stage == first_stage
    ]
    assert len(shard_counts) > 1 and max(shard_counts) - min(shard_counts) <= 1
    assert max(shard_counts) <= substring_dedup.MAX_SHARDS_PER_TASK


def test_edge_case_rows_match_brute_force(spark):
    rows = remove_repeated_substrings(
        with_clashing_columns(documents(spark, make_edge_case_documents()))
    ).collect()
    assert count_results(rows) == brute_force(make_edge_case_documents(), 50)
    assert_other_columns_kept(rows, "kept", "spans")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    docs = (
        jobs.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, kept_bytes, n_bytes, n_removed, spans in brute_force(docs, 50)
    }
    assert set(jobs.repeated_substrings(spark, small_dir).collect()) == expected
