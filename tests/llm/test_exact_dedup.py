from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from macroledger.llm import expected, jobs
from macroledger.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates, sha256
from tests.llm.support import (
    assert_other_columns_kept,
    to_multiset,
    documents,
    make_edge_case_documents,
    with_clashing_columns,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    results = Counter()
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        results.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )
    return results


def append_documents(spark, folder, rows):
    documents(spark, rows).write.mode("append").parquet((folder / "corpus").path)


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda content: F.length(content) % 3],
    ids=["sha256", "colliding"],
)
def test_edge_case_rows_and_hot_key_match_brute_force(spark, folder, digest):
    mixed_case_rows = [
        (10, "Été"),
        (11, "été"),
        (12, "ÉTé"),
        (13, "K"),
        (14, "k"),
        (15, "K"),
        (16, "éT"),
        (17, "ét"),
    ]
    rows = [
        *make_edge_case_documents(),
        *mixed_case_rows,
        *((100 + i, "HOT" if i % 2 else "hot") for i in range(900)),
    ]
    append_documents(spark, folder, rows)
    result_df = ExactDeduplicator(
        folder / "corpus", folder / "state", digest=digest
    ).verdicts()
    assert to_multiset(result_df.collect(), *COLUMNS) == brute_force(rows)


def test_restart_restores_state_and_processes_each_file_once(spark, folder):
    first_batch = [(5, "a"), (6, "b"), (7, "c")]
    second_batch = [(1, "A"), (9, "B"), (8, "d")]
    append_documents(spark, folder, first_batch)
    ExactDeduplicator(folder / "corpus", folder / "state").verdicts()
    append_documents(spark, folder, second_batch)
    result_df = ExactDeduplicator(folder / "corpus", folder / "state").verdicts()
    assert to_multiset(result_df.collect(), *COLUMNS) == brute_force(
        first_batch + second_batch
    )

    state_df = spark.read.format("statestore").load(
        (folder / "state" / "digests" / "checkpoint").path
    )
    assert sorted(row.value[0].id for row in state_df.collect()) == [5, 7, 8, 9]


def test_drop_exact_duplicates_keeps_one_row_per_text_and_all_columns(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_documents()))
    deduped_df = drop_exact_duplicates(docs_df)
    rows = deduped_df.collect()
    expected_ids = [
        doc_id
        for doc_id, _, _, is_kept in brute_force(make_edge_case_documents()).elements()
        if is_kept
    ]
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in rows) == Counter(expected_ids)
    assert_other_columns_kept(rows)


def test_deduplication_ignores_filtered_out_rows(spark, folder):
    append_documents(spark, folder, [(1, "a"), (2, "a"), (3, "a")])
    filtered_df = spark.read.parquet((folder / "corpus").path).where("doc_id < 3")
    assert [row.doc_id for row in drop_exact_duplicates(filtered_df).collect()] == [2]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected_rows = connection.execute(expected.EXACT_DUPLICATES_SQL).fetchall()
    assert Counter(jobs.exact_duplicates(spark, medium_dir).collect()) == Counter(
        expected_rows
    )
