from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from macroledger.llm import jobs, language
from macroledger.llm.language import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
)
from macroledger.llm.ragged import Ragged, offsets_from_sizes
from tests.llm.support import (
    assert_other_columns_kept,
    documents,
    make_edge_case_documents,
    with_clashing_columns,
)

LABELLED_SCHEMA = "lang string, text string"
# Synthetic test data.
SENTENCES = {
    "en": "the weather was fine and they walked through the woods with their children",
    "es": "el niño comió una manzana pequeña y después durmió bajo los árboles del jardín",
    "ru": "вчера вечером мы долго гуляли по старому городу",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [*SENTENCES.items(), (None, "unlabelled"), ("xx", None), ("yy", "123")]
    return fit_language_model(
        with_clashing_columns(documents(spark, rows, LABELLED_SCHEMA))
    )


def identify(spark, model, *texts, **options):
    return identify_languages(
        documents(spark, list(enumerate(texts))), model, **options
    ).collect()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 6),
    st.integers(0, 99),
)
def test_viterbi_path_score_matches_brute_force(sizes, penalty, seed):
    scores = (
        np.random.default_rng(seed).integers(-9, 1, (sum(sizes), 3)).astype(np.float32)
    )
    texts = Ragged(np.arange(sum(sizes)), offsets_from_sizes(sizes))
    decoded = viterbi_decode(scores, texts, penalty)

    def score_path(start, path):
        return sum(
            scores[i, lang] for i, lang in enumerate(path, start)
        ) - penalty * np.count_nonzero(np.diff(path))

    for start, end in pairwise(texts.offsets):
        best_score = max(
            score_path(start, path) for path in product(range(3), repeat=end - start)
        )
        assert score_path(start, decoded[start:end]) == best_score


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=4),
    st.integers(0, 40),
    st.integers(1, 7),
    st.integers(0, 99),
)
def test_viterbi_path_is_independent_of_segment_size(
    sizes, penalty, segment_words, seed
):
    rng = np.random.default_rng(seed)
    # Zero the scores of about half the words so that path scores must propagate across entire segments.
    scores = (
        rng.uniform(-9, 0, (sum(sizes), 3)) * rng.integers(0, 2, (sum(sizes), 1))
    ).astype(np.float32)
    texts = Ragged(np.arange(sum(sizes)), offsets_from_sizes(sizes))
    unsegmented_path = viterbi_decode(scores, texts, penalty)
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(language, "SEGMENT_WORDS", segment_words)
        assert list(viterbi_decode(scores, texts, penalty)) == list(unsegmented_path)


def test_single_informative_word_determines_language_of_earlier_and_later_segments():
    scores = np.array([[0, 0], [-3, 0]], np.float32)
    words = np.zeros(5 * language.SEGMENT_WORDS, int)
    words[len(words) // 2] = 1
    assert set(
        viterbi_decode(scores, Ragged(words, offsets_from_sizes([len(words)])), 25.0)
    ) == {1}


def test_model_excludes_languages_without_training_words(model):
    assert model.languages == ("en", "es", "ru")


def test_splits_multilingual_text_into_spans(spark, model):
    parts = [
        ("en", SENTENCES["en"].title()),
        ("es", f"{SENTENCES['es']} {SENTENCES['es']}"),
        ("ru", SENTENCES["ru"]),
    ]
    text = "🙂 " + ". ".join(part for _, part in parts)
    _, row = identify(spark, model, "the", text)
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    assert row.lang_pred == "es"
    assert row.score == pytest.approx(
        sum(map(str.isalpha, parts[1][1])) / sum(map(str.isalpha, text))
    )


def test_switch_penalty_controls_single_word_spans(spark, model):
    text = f"{SENTENCES['en']} niño {SENTENCES['en']}"
    assert len(identify(spark, model, text, switch_penalty=50)[0].spans) == 1
    assert len(identify(spark, model, text, switch_penalty=3)[0].spans) == 3


def test_unseen_letters_fall_back_to_unicode_script(spark, model):
    cyrillic, greek = identify(spark, model, "Щэфцъ", "καλημέρα")
    assert (cyrillic.lang_pred, cyrillic.score) == ("ru", 1.0)
    assert greek.lang_pred in SENTENCES and greek.score < 0.9


def test_predicts_language_for_edge_case_rows(spark, model):
    docs_df = with_clashing_columns(
        documents(spark, [*make_edge_case_documents(), (8, "12 + 3!"), (9, "ा")])
    )
    rows = identify_languages(docs_df, model).collect()
    assert len(rows) == len(make_edge_case_documents()) + 2
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SENTENCES and 0 < row.score <= 1 and row.spans
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert_other_columns_kept(rows, "score", "spans")


def test_handles_empty_training_set_and_empty_input(spark, model):
    [row] = identify(
        spark, fit_language_model(documents(spark, [], LABELLED_SCHEMA)), "hello"
    )
    assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert identify(spark, model) == []


def test_held_out_accuracy(spark, medium_dir):
    predictions_df = jobs.document_languages(spark, medium_dir).join(
        jobs.read_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        >= 0.98
    )
