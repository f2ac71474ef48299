import numpy as np
import pytest
from pyspark.sql import functions as F

from macroledger.llm import jobs
from macroledger.llm.quality import (
    CHARACTER_CLASSES,
    RATIO_FEATURES,
    drop_poor_quality,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from macroledger.llm.texts import character_kinds
from tests.llm.support import (
    assert_other_columns_kept,
    documents,
    make_edge_case_documents,
    generate_text,
    to_ragged,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
# Synthetic test data: every third text is deliberately corrupted.
EXAMPLES = [
    (doc_id, generate_text(doc_id, 80).replace(" ", " " if doc_id % 3 else "### "))
    for doc_id in range(60)
]
EXAMPLE_LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)]


def statistics(texts):
    return text_statistics(
        to_ragged(texts), character_kinds(*CHARACTER_CLASSES.values())
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_labels = [
        (None, 1),
        (3, None),
        (4, 7),
        (60, 0),
        (60, 1),
        (999, 1),
        *EXAMPLE_LABELS[:5],
    ]
    docs_df = documents(spark, [*EXAMPLES, (60, "labelled both ways"), (None, "no id")])
    labels_df = documents(spark, EXAMPLE_LABELS + invalid_labels, LABELS_SCHEMA)
    return fit_quality_model(
        with_clashing_columns(docs_df),
        with_clashing_columns(labels_df),
        pooling=0.4,
        shrinkage=0.2,
    )


def test_text_statistics_match_known_values():
    features = statistics(["x", "", "Go go go now! 12 |"])[2]
    ratios = dict(zip(RATIO_FEATURES, np.sin(features) ** 2))
    char_counts = {
        "symbol": 1,
        "space": 5,
        "upper": 1,
        "lower": 8,
        "digit": 2,
        "exclamation": 1,
        "punctuation": 0,
    }
    word_counts = {
        "short words": 5,
        "doubled words": 2,
        "repeated word pairs": 1,
        "commonest word": 2,
    }
    expected = {name: n / 18 for name, n in char_counts.items()} | {
        name: n / 6 for name, n in word_counts.items()
    }
    assert ratios == pytest.approx(expected)
    assert np.expm1(features[-2:]) == pytest.approx([13 / 6, 6])


def test_log_densities_match_direct_computation(model):
    features = statistics([text for _, text in EXAMPLES])
    labels = np.array([label for _, label in EXAMPLE_LABELS])
    covariances = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    pooled = (20 * covariances[0] + 40 * covariances[1]) / 60
    for label, density in enumerate((model.poor, model.good)):
        covariance = 0.8 * (0.6 * covariances[label] + 0.4 * pooled) + 0.2 * np.diag(
            np.maximum(np.diag(pooled), 1e-3)
        )
        deviations = features - features[labels == label].mean(axis=0)
        mahalanobis_sq = (deviations * np.linalg.solve(covariance, deviations.T).T).sum(
            axis=1
        )
        expected = np.log((labels == label).sum()) - 0.5 * (
            np.linalg.slogdet(covariance)[1] + mahalanobis_sq
        )
        assert density.log_density(features) == pytest.approx(expected)


def test_scores_edge_case_rows(spark, model):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_documents()))
    rows = score_quality(docs_df, model).collect()
    assert len(rows) == len(make_edge_case_documents())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert rows[3].predicted == rows[4].predicted == 1
    assert_other_columns_kept(rows, "score")
    assert [row.text for row in drop_poor_quality(docs_df, model).collect()] == [
        row.text for row in rows if row.predicted
    ]


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_score_is_constant_when_training_set_lacks_a_class(spark, marks, score):
    docs_df = documents(spark, EXAMPLES[:4])
    constant_model = fit_quality_model(docs_df, documents(spark, marks, LABELS_SCHEMA))
    assert {row.score for row in score_quality(docs_df, constant_model).collect()} == {
        score
    }


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        score_quality(
            docs_df,
            fit_quality_model(docs_df, documents(spark, EXAMPLE_LABELS, LABELS_SCHEMA)),
        ).collect()
        == []
    )


def test_held_out_accuracy(spark, medium_dir):
    scored_df = jobs.quality_scores(spark, medium_dir).join(
        jobs.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    accuracy_expr = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    accuracy_by_class = dict(
        scored_df.where("held_out").groupBy("quality").agg(accuracy_expr).collect()
    )
    assert accuracy_by_class[0] >= 0.9 and accuracy_by_class[1] >= 0.98
