"""Text quality classifier using regularised quadratic discriminant analysis (Friedman, 1989) on text features."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroledger.llm.frames import (
    build_key_prefilter,
    null_to_empty,
    save,
    with_struct_fields,
)
from macroledger.llm.ragged import Ragged, run_start_mask
from macroledger.llm.texts import (
    character_kinds,
    code_points,
    text_batch_udf,
    lowercase_with_word_mask,
    split_words,
)

# Character classes used for ratio features. Unmatched characters, such as `|` or `$`, count as symbols.
CHARACTER_CLASSES = {
    "space": r"\s",
    "upper": r"[\p{Lu}\p{Lt}]",
    "lower": r"[\p{L}\p{M}]",
    "digit": r"\p{N}",
    "exclamation": r"[!?¡¿！？]",
    "punctuation": r"[\p{Terminal_Punctuation}\p{Quotation_Mark}\p{Pd}()]",
}
RATIO_FEATURES = (
    "symbol",
    *CHARACTER_CLASSES,
    "short words",
    "doubled words",
    "repeated word pairs",
    "commonest word",
)
FEATURE_NAMES = (*RATIO_FEATURES, "word length", "words")
SHORT_WORD_BYTES = 3
QUALITY_THRESHOLD = 0.5


def text_statistics(texts: Ragged, char_class_lookup: np.ndarray) -> np.ndarray:
    """Compute `FEATURE_NAMES` for each text, reducing skew with arcsine square root for ratios and log1p for sizes."""
    characters = code_points(texts)
    num_classes = len(CHARACTER_CLASSES) + 1
    bin_indices = (
        np.repeat(np.arange(len(texts)) * num_classes, characters.sizes)
        + char_class_lookup[characters.values]
    )
    class_counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )

    vocabulary, words, _ = split_words(*lowercase_with_word_mask(texts))
    word_lengths = vocabulary.sizes[words.values]
    word_keys = words.owners() * len(vocabulary) + words.values
    next_words = np.roll(words.values, -1)
    next_words[words.ends[words.sizes > 0] - 1] = len(vocabulary)
    # The keys sort by text index first, so each text's words stay within its original offsets.
    bigram_keys = np.sort(word_keys * (len(vocabulary) + 1) + next_words)
    positions = np.arange(len(word_keys))
    repeat_counts = positions - np.maximum.accumulate(
        np.where(run_start_mask(np.sort(word_keys)), positions, 0)
    )
    word_stats = [
        words.reduce(word_lengths <= SHORT_WORD_BYTES),
        words.reduce(~run_start_mask(word_keys)),
        words.reduce(~run_start_mask(bigram_keys)),
        words.reduce(repeat_counts, np.maximum),
    ]

    word_counts = np.maximum(words.sizes, 1)
    ratios = np.column_stack(
        [
            class_counts / np.maximum(characters.sizes, 1)[:, None],
            *(word_stats / word_counts),
        ]
    )
    sizes = np.column_stack([words.reduce(word_lengths) / word_counts, words.sizes])
    return np.column_stack([np.arcsin(np.sqrt(ratios)), np.log1p(sizes)])


@dataclass(frozen=True)
class Gaussian:
    """A class's Gaussian: mean, inverse Cholesky factor of the covariance, and log weight (prior and normalisation)."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, count: float, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        """Build a Gaussian, factoring the covariance once for reuse in scoring."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(count) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the weighted log density, up to a constant, using the squared Mahalanobis distance."""
        return self.log_weight - 0.5 * np.square(
            (features - self.mean) @ self.whitening.T
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Class densities for poor and good texts. A class with no training examples is None."""

    poor: Gaussian | None
    good: Gaussian | None

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Build the model from per-class moment matrices, the summed outer products of `[1, *features]`."""
        counts = moments[:, 0, 0]
        means = moments[:, 0, 1:] / np.maximum(counts, 1)[:, None]
        scatters = moments[:, 1:, 1:] - np.einsum("c,ci,cj->cij", counts, means, means)
        pooled_cov = scatters.sum(axis=0) / max(counts.sum(), 1)
        # Floor the variances so that a feature that is constant in the training data cannot dominate the score.
        shrinkage_target = np.diag(np.maximum(np.diag(pooled_cov), 1e-3))

        def fit_gaussian(
            count: float, mean: np.ndarray, scatter: np.ndarray
        ) -> Gaussian | None:
            if not count:
                return None
            blended_cov = (1 - pooling) * scatter / count + pooling * pooled_cov
            return Gaussian.of(
                count,
                mean,
                (1 - shrinkage) * blended_cov + shrinkage * shrinkage_target,
            )

        return cls(*map(fit_gaussian, counts, means, scatters))

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good. Texts with no words score 0, as their ratios are undefined."""
        if self.poor and self.good:
            scores = 0.5 + 0.5 * np.tanh(
                (self.good.log_density(features) - self.poor.log_density(features)) / 2
            )
        else:
            scores = 1.0 if self.good else 0.0 if self.poor else 0.5
        return np.where(features[:, FEATURE_NAMES.index("words")] > 0, scores, 0.0)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    for batch in batches:
        features = (
            batch["statistics"].flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
        )
        examples = np.column_stack([np.ones(len(batch)), features])
        for label in (0, 1):
            class_examples = examples[batch["label"].to_numpy() == label]
            moments[label] += class_examples.T @ class_examples
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    pooling: float = 0.5,
    shrinkage: float = 0.3,
) -> QualityModel:
    """Fit a quality model on all documents labelled poor (0) or good (1) in `labels`.

    Each class covariance is blended with the pooled covariance by `pooling`, then shrunk towards the pooled
    variances by `shrinkage`, which must be positive. Only features are shuffled, and only their aggregated
    moments are collected to the driver.

    Null ids, other label values and ids with conflicting labels are ignored. Duplicate labels count once, while
    duplicate documents count once per row. A model trained on a single class always predicts that class, and
    one with no training data scores 0.5. Texts with no words score 0 in either case.
    """
    labels_df = labels.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label).cast("int").alias("label"),
    )
    valid_labels_df = (
        labels_df.where(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    valid_labels_df = save(valid_labels_df.where(F.col("label").isin(0, 1)))
    char_class_lookup = character_kinds(*CHARACTER_CLASSES.values())

    def extract_features(texts: Ragged) -> pa.Array:
        return Ragged(
            text_statistics(texts, char_class_lookup).ravel(),
            np.arange(len(texts) + 1) * len(FEATURE_NAMES),
        ).to_lists()

    texts_df = docs.select(
        F.col(id_column).cast("long").alias("id"), null_to_empty(text).alias("text")
    )
    texts_df = texts_df.where(build_key_prefilter(valid_labels_df, "id")(F.col("id")))
    features_df = save(
        texts_df.select(
            "id",
            text_batch_udf(extract_features, "array<double>")("text").alias(
                "statistics"
            ),
        )
    )
    moments_df = (
        features_df.join(valid_labels_df, "id")
        .mapInArrow(_moments, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    for cell, total in moments_df.collect():
        moments.flat[cell] = total
    return QualityModel.from_moments(moments, pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1, computed over the full text) and `predicted` (1 if the score is at least 0.5, else 0).

    Null texts and texts with no words score 0. All rows, including duplicates, and all other columns are
    preserved. Existing columns with the same name as an output column are overwritten.
    """
    score = _quality_score(model, text)
    return with_struct_fields(
        docs,
        F.struct(
            score.alias("score"),
            (score >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        ),
    )


def drop_poor_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Filter to the rows that `score_quality` predicts to be good, without adding columns."""
    return docs.where(_quality_score(model, text) >= QUALITY_THRESHOLD)


def _quality_score(model: QualityModel, text: str) -> Column:
    char_class_lookup = character_kinds(*CHARACTER_CLASSES.values())
    return text_batch_udf(
        lambda texts: pa.array(model.score(text_statistics(texts, char_class_lookup))),
        "double",
    )(null_to_empty(text))
