import random

import pytest

from macroledger.llm import jobs, line_dedup
from macroledger.llm.line_dedup import remove_similar_lines
from tests.llm.support import (
    assert_other_columns_kept,
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)


def brute_force(rows, threshold):
    seen_word_sets, results = [], {}
    for doc_id, text in sorted(rows):
        kept_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            words = set(line.encode().lower().split())
            candidates = (
                other
                for other in seen_word_sets
                if threshold <= len(other) / len(words) <= 1 / threshold + 1e-9
            )
            if words and any(
                len(words & other) / len(words | other) >= threshold
                for other in candidates
            ):
                removed_indices.append(line_index)
            else:
                kept_lines.append(line)
            seen_word_sets.append(words)
        results[doc_id] = ("\n".join(kept_lines), removed_indices)
    return results


def results_by_doc_id(rows):
    return {row.doc_id: (row.kept, row.removed_lines) for row in rows}


def test_removes_lines_similar_to_earlier_lines(spark):
    rows = [
        (2, "a b c d e f\n\nD C B A A\nx y z w\n"),
        (1, "a b c d\n\na b c d e\nx y z"),
    ]
    assert results_by_doc_id(
        remove_similar_lines(documents(spark, rows)).collect()
    ) == {
        1: ("a b c d\n\nx y z", [2]),
        2: ("\nx y z w\n", [0, 2]),
    }


def test_handles_newlines_at_document_boundaries(spark):
    rows = list(
        enumerate(["a b", "c d\n", "", "\n", "\nc d", "a b\r\nb\x0ba\n\n", "a", "b"])
    )
    result_df = remove_similar_lines(documents(spark, rows).coalesce(1))
    assert results_by_doc_id(result_df.collect()) == brute_force(rows, 0.8)


@pytest.mark.parametrize(
    ("threshold", "bucket_bytes"), [(0.8, 1 << 20), (0.8, 4_000), (0.5, 1 << 20)]
)
def test_large_clusters_of_similar_lines_match_brute_force(
    spark, threshold, bucket_bytes
):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(60)]
    templates = [rng.sample(vocabulary, rng.randint(1, 30)) for _ in range(25)]

    def random_line():
        words = [
            word
            for word in rng.choice([templates[0], rng.choice(templates)])
            if rng.random() > 0.12
        ]
        return " ".join(words + rng.sample(vocabulary, rng.randint(0, 3)))

    rows = [
        (i, "\n".join(random_line() for _ in range(6)))
        for i in rng.sample(range(1000), 120)
    ]
    result_df = remove_similar_lines(
        documents(spark, rows), threshold, bucket_bytes=bucket_bytes
    )
    assert results_by_doc_id(result_df.collect()) == brute_force(rows, threshold)


def test_finds_match_after_many_false_positive_candidates(spark, monkeypatch):
    # Lines this long saturate their bitmaps, so only the verification step can distinguish them.
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(1_300)]
    monkeypatch.setattr(line_dedup, "QUOTA_GROWTH", 8)
    lines = [rng.sample(vocabulary, 1_100) for _ in range(30)]
    rows = [
        (i, " ".join(words))
        for i, words in enumerate([*lines, [*lines[-1][1:], "new"]])
    ]
    actual = results_by_doc_id(remove_similar_lines(documents(spark, rows)).collect())
    assert [i for i, (_, removed_indices) in actual.items() if removed_indices] == [30]


def test_handles_edge_case_rows(spark):
    rows = remove_similar_lines(
        with_clashing_columns(documents(spark, make_edge_case_documents()))
    ).collect()
    duplicate_line = generate_text(1, 40)
    assert to_multiset(rows, "doc_id", "text") == to_multiset(
        documents(spark, make_edge_case_documents()).collect(), "doc_id", "text"
    )
    for row in rows:
        lines = (row.text or "").split("\n")
        assert row.kept == "\n".join(
            line for line in lines if line != duplicate_line or row.doc_id == 4
        )
        assert row.n_lines == len(lines)
    assert_other_columns_kept(rows, "kept")


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    expected = brute_force(
        jobs.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect(),
        0.8,
    )
    actual = {
        row.doc_id: (row.text, row.n_removed)
        for row in jobs.similar_lines(spark, small_dir).collect()
    }
    assert actual == {
        doc_id: (text, len(removed_indices))
        for doc_id, (text, removed_indices) in expected.items()
    }
