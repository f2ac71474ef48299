import random

import numpy as np
import pytest

from macroledger.llm import decontamination, jobs
from macroledger.llm import ragged as ragged_arrays
from macroledger.llm.decontamination import (
    MatchRule,
    PassageIndex,
    drop_contaminated,
    flag_contaminated,
)
from macroledger.llm.texts import code_points
from tests.llm.support import (
    assert_other_columns_kept,
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    to_ragged,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def min_edit_distance(passage, text):
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "b" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("seed", range(6))
def test_filtered_banded_alignment_matches_full_alignment(seed, monkeypatch):
    monkeypatch.setattr(ragged_arrays, "BLOCK_SIZE", 97 if seed % 2 else 1 << 19)
    rng = random.Random(seed)
    rule = MatchRule(passage_chars=40, min_chars=12, edit_rate=0.15, gram_chars=4)
    passages = [
        "ab" * 15,
        *("".join(rng.choices("abcd", k=rng.randint(12, 40))) for _ in range(5)),
    ]

    def random_padding():
        return "".join(rng.choices("abcd", k=rng.choice([0, 0, 3, 30])))

    texts = [
        random_padding()
        + apply_random_edits(rng, rng.choice(passages), rng.randint(0, 9))
        + random_padding()
        for _ in range(40)
    ]
    texts += ["", passages[1][:8], passages[1][8:]]
    index = PassageIndex(code_points(to_ragged(passages)), rule)
    actual = {}
    for matches in index.matches(code_points(to_ragged(texts))):
        for passage, text, edits, _ in zip(*matches):
            actual[passage, text] = min(edits, actual.get((passage, text), edits))
    distances = {
        (i, j): min_edit_distance(passage, text)
        for i, passage in enumerate(passages)
        for j, text in enumerate(texts)
    }
    assert actual == {
        pair: edits
        for pair, edits in distances.items()
        if edits <= index.budgets[pair[0]]
    }


@pytest.mark.parametrize("passages_per_pass", [20_000, 5])
def test_flags_documents_containing_benchmark_passages(
    spark, monkeypatch, passages_per_pass
):
    monkeypatch.setattr(decontamination, "PASSAGES_PER_PASS", passages_per_pass)
    short_item = "Which river flows through the old capital"
    long_item = generate_text(50, 70)
    benchmark_df = documents(
        spark,
        [
            (1, short_item),
            (2, long_item),
            (2, long_item),
            (3, "Yes."),
            (4, None),
            (5, ""),
        ],
        ITEMS_SCHEMA,
    )
    texts = [
        f"Él:  {short_item} {generate_text(1, 30)}",
        f"{generate_text(2, 30)} {short_item.upper().replace(' ', ',\n')}",
        f"{generate_text(3, 30)} {short_item.replace('river', 'rivver').replace('old', 'ald')}",
        f"{generate_text(4, 30)} {long_item[120:290]} {short_item}",
        f"{generate_text(5, 30)} Yes. {long_item[:50]}",
    ]
    rows = sorted(
        flag_contaminated(
            documents(spark, list(enumerate(texts))), benchmark_df
        ).collect()
    )
    assert [
        [(match.item_id, match.edits) for match in row.matches] for row in rows
    ] == [
        [(1, 0)],
        [(1, 0)],
        [(1, 2)],
        [(1, 0), (2, 0)],
        [],
    ]
    assert [row.contaminated for row in rows] == [True, True, True, True, False]
    assert texts[0][: rows[0].matches[0].end] == f"Él:  {short_item}"


def test_detects_excerpts_at_every_offset(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASSAGES_PER_PASS", 5)
    item = generate_text(60, 200).replace(".", "")
    words = item.split()
    excerpts = [item[start : start + 100] for start in range(len(item) - 99)]
    excerpts += [
        " ".join(words[start : start + 13]) for start in range(len(words) - 12)
    ]
    texts = [
        f"{generate_text(100 + i, i % 9)} {excerpt} {generate_text(7, 9)}"
        for i, excerpt in enumerate(excerpts)
    ]
    rows = flag_contaminated(
        documents(spark, list(enumerate(texts))),
        documents(spark, [(1, item)], ITEMS_SCHEMA),
    ).collect()
    assert [
        [(match.item_id, match.edits) for match in row.matches] for row in rows
    ] == [[(1, 0)]] * len(texts)


def all_passages(item, rule):
    words = item.split()
    word_ngrams = [
        " ".join(words[i : i + rule.passage_words])
        for i in range(len(words) - rule.passage_words + 1)
    ]
    char_windows = {
        item[i : i + rule.passage_chars]
        for i in range(max(len(item) - rule.passage_chars, 0) + 1)
    }
    return char_windows | {
        ngram
        for ngram in word_ngrams
        if rule.min_chars <= len(ngram) < rule.passage_chars
    }


@pytest.mark.parametrize("seed", range(2))
def test_edited_excerpts_match_brute_force_alignment(spark, monkeypatch, seed):
    monkeypatch.setattr(ragged_arrays, "BLOCK_SIZE", 97 if seed % 2 else 1 << 19)
    rng = random.Random(seed)
    rule = MatchRule(
        passage_chars=24, min_chars=12, edit_rate=0.15, gram_chars=4, passage_words=4
    )

    # The benchmark items and their corrupted excerpts are synthetic test data.
    def random_words(count):
        return " ".join(
            "".join(rng.choices("abcñ", k=rng.randint(1, 8))) for _ in range(count)
        )

    items = [random_words(45), random_words(25), random_words(4) + "abcabc", "ab" * 70]
    texts = []
    for item in items * 12:
        start = rng.randrange(len(item) - 12)
        excerpt = apply_random_edits(
            rng, item[start : start + rng.randint(14, 45)], rng.randint(0, 6)
        )
        texts.append(
            " ".join(
                f"{random_words(rng.randint(0, 2))}{excerpt}{random_words(rng.randint(0, 2))}".split()
            )
        )

    expected = {}
    for item_id, item in enumerate(items):
        for passage in all_passages(item, rule):
            max_edits = rule.edit_budgets(np.array(len(passage)))
            for doc_id, text in enumerate(texts):
                if (edits := min_edit_distance(passage, text)) <= max_edits:
                    expected[doc_id, item_id] = min(
                        edits, expected.get((doc_id, item_id), edits)
                    )
    docs_df = documents(spark, list(enumerate(texts)))
    benchmark_df = documents(spark, list(enumerate(items)), ITEMS_SCHEMA)
    rows = flag_contaminated(docs_df, benchmark_df, rule).collect()
    assert {
        (row.doc_id, match.item_id): match.edits
        for row in rows
        for match in row.matches
    } == expected
    assert len(set(expected.values())) > 2


def test_edge_case_rows_are_flagged_independently(spark):
    leaked_text = generate_text(1, 40)
    docs_df = with_clashing_columns(documents(spark, make_edge_case_documents()))
    benchmark_df = documents(spark, [(None, leaked_text)], ITEMS_SCHEMA)
    rows = flag_contaminated(docs_df, with_clashing_columns(benchmark_df)).collect()
    assert len(rows) == len(make_edge_case_documents())
    assert all(row.contaminated == (leaked_text in (row.text or "")) for row in rows)
    assert_other_columns_kept(rows, "matches")
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    unflagged_rows = [row for row in rows if not row.contaminated]
    assert to_multiset(clean_df.collect(), "doc_id", "text") == to_multiset(
        unflagged_rows, "doc_id", "text"
    )


def test_handles_empty_inputs(spark):
    assert (
        flag_contaminated(
            documents(spark, []),
            documents(spark, [(1, generate_text(1, 30))], ITEMS_SCHEMA),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "text")]), documents(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )


def test_job_flags_all_exact_matches_and_few_other_documents(spark, medium_dir):
    items = [
        row.text for row in jobs.read_table(spark, medium_dir, "benchmark").collect()
    ]
    docs = jobs.read_table(spark, medium_dir, "documents").collect()
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_contamination(spark, medium_dir)
        .where("contaminated")
        .collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(exact_match_ids)
    )
