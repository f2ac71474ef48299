"""Extract a page's main text as the maximum-scoring subsequence of its words and tags (Pasternack and Roth, 2009).

A word's score is its probability of being content given its context, and a tag is penalized in proportion to its
probability of being boilerplate. Both are estimated from labelled pages. A single linear scan then finds the
contiguous region with the highest total score.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroledger.llm.frames import null_to_empty
from macroledger.llm.markup import (
    BLOCK_TAGS,
    BY_CLASS,
    PROSE_TAGS,
    UNMARKED,
    Token,
    tokenize,
)
from macroledger.llm.ragged import Ragged
from macroledger.llm.texts import text_batch_udf, decode_utf8

WORD = "word"
LINKED_WORD = "linked word"
TAG = "tag"
# A token's position relative to the region that the page's markup identifies as content.
INSIDE = "inside"
OUTSIDE = "outside"
NO_MARKS = "no marks"

# Penalty for a tag that never occurs in content, measured in content words.
TAG_COST = 3.25
# Weight of the prior, as a pseudo-count of labelled tokens.
PRIOR_TOKENS = 20
LABELLED_SAMPLE_SIZE = 2_000

FEATURE_COUNTS_SCHEMA = (
    "kind string, place string, furniture string, name string, content long, total long"
)


class Feature(NamedTuple):
    """Attributes used to score a token. All four are categorical, so a model has at most a few thousand features."""

    kind: str
    place: str
    furniture: str
    name: str

    @classmethod
    def of(cls, token: Token, content_marker: int) -> "Feature":
        """Build a token's feature, given its page's content marker."""
        element = token.element
        location = (
            NO_MARKS
            if content_marker == UNMARKED
            else INSIDE if element.mark == content_marker else OUTSIDE
        )
        if token.text is not None:
            return cls(
                LINKED_WORD if element.linked else WORD,
                location,
                element.furniture,
                element.block,
            )
        is_known_tag = element.name in BLOCK_TAGS or element.name in PROSE_TAGS
        return cls(
            TAG,
            location,
            element.furniture,
            element.name if is_known_tag else f"in {element.block}",
        )

    def prior(self) -> float:
        """Return the prior probability that a token with this feature is content."""
        if self.furniture or self.place == OUTSIDE:
            return 0.001
        if self.place == INSIDE:
            return 0.999
        return (
            0.95
            if self.kind == WORD or self.name.removeprefix("in ") in PROSE_TAGS
            else 0.1
        )


@dataclass(frozen=True)
class TokenWeights:
    """Learned content probabilities for the features observed in labelled pages."""

    learnt: dict[Feature, float] = field(default_factory=dict)

    def score(self, token: Token, content_marker: int) -> float:
        """Return the token's score, which is positive for words and negative for tags."""
        feature = Feature.of(token, content_marker)
        probability = self.learnt.get(feature) or feature.prior()
        return (
            -TAG_COST * (1 - probability)
            if token.text is None
            else probability * _size(token)
        )


def _size(token: Token) -> int:
    """Return 1 for a tag, otherwise the word count. Text without spaces counts as one word per twelve characters."""
    return (
        1
        if token.text is None
        else max(len(token.text.split()), len(token.text.strip()) // 12)
    )


def _strongest_content_marker(tokens: list[Token]) -> int:
    """Return the strongest marker on non-boilerplate text. A class-based marker must cover a third of that text."""
    char_counts = Counter()
    for token in tokens:
        if token.text and not token.element.furniture:
            char_counts[token.element.mark] += len(token.text.strip())
    marker = max(+char_counts, default=UNMARKED)
    return (
        UNMARKED
        if marker == BY_CLASS and 3 * char_counts[marker] < char_counts.total()
        else marker
    )


def _blocks(tokens: Iterable[Token]) -> dict[int, str]:
    """Map block indices to their non-boilerplate text, collapsing whitespace and omitting empty blocks."""
    runs = (token for token in tokens if token.text and not token.element.furniture)
    joined = (
        (block, "".join(run.text for run in group))
        for block, group in groupby(runs, lambda run: run.block)
    )
    return {block: " ".join(words) for block, text in joined if (words := text.split())}


def best_region(scores: Iterable[float]) -> range:
    """Return the range of the first maximum-sum subarray (Kadane's algorithm), empty if no score is positive."""
    best = range(0)
    best_total = 0.0
    start = 0
    total = 0.0
    for position, score in enumerate(scores):
        if total <= 0:
            start, total = position, 0.0
        total += score
        if total > best_total:
            best = range(start, position + 1)
            best_total = total
    return best


def main_text(page: str, weights: TokenWeights) -> str:
    """Return the text of the blocks that overlap the page's highest-scoring region, one block per line."""
    tokens = list(tokenize(page))
    marker = _strongest_content_marker(tokens)
    region = best_region(weights.score(token, marker) for token in tokens)
    block_range = (
        range(tokens[region[0]].block, tokens[region[-1]].block + 1) if region else ()
    )
    return "\n".join(
        _blocks(token for token in tokens if token.block in block_range).values()
    )


def _extract_text_by_markup(page: str) -> str | None:
    tokens = list(tokenize(page))
    marker = _strongest_content_marker(tokens)
    content_blocks = _blocks(token for token in tokens if token.element.mark == marker)
    return "\n".join(content_blocks.values()) if marker > BY_CLASS else None


def label_by_markup(
    pages: DataFrame, html: str = "html", sample_size: int = LABELLED_SAMPLE_SIZE
) -> DataFrame:
    """Generate weak labels for `fit_token_weights` from at most `sample_size` unlabelled pages, sampled by hash.

    `main_text` is the text of the page's `<article>` or `<main>` element, or null if it has neither.
    """
    texts = pages.select(null_to_empty(html).alias("html"))
    modulus = max(math.ceil(pages.count() / sample_size), 1)
    sample = (
        texts.where(F.xxhash64("html") % modulus == 0)
        .distinct()
        .orderBy(F.xxhash64("html"))
        .limit(sample_size)
    )
    label_udf = text_batch_udf(
        lambda batch: pa.array(
            map(_extract_text_by_markup, decode_utf8(batch)), pa.string()
        ),
        "string",
    )
    repartitioned = sample.repartition(
        pages.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.withColumn("main_text", label_udf(F.col("html")))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content, total = Counter(), Counter()
    for batch in batches:
        for page, label in zip(
            *(decode_utf8(Ragged.from_binary(column)) for column in batch.columns)
        ):
            tokens, lines = list(tokenize(page)), set(label.split("\n"))
            content_blocks = {
                block for block, text in _blocks(tokens).items() if text in lines
            }
            block_range = range(
                min(content_blocks, default=0), max(content_blocks, default=-1) + 1
            )
            # Also count each page with its content markers ignored, so the model generalizes to pages without them.
            for marker in {_strongest_content_marker(tokens), UNMARKED}:
                for token in tokens:
                    feature, size = Feature.of(token, marker), _size(token)
                    total[feature] += size
                    content[feature] += size * (
                        token.block
                        in (block_range if token.text is None else content_blocks)
                    )
    rows = [
        feature._asdict() | {"content": content[feature], "total": size}
        for feature, size in total.items()
    ]
    yield from pa.Table.from_pylist(rows).to_batches()


def fit_token_weights(labelled_df: DataFrame) -> TokenWeights:
    """Fit token weights from `html` pages and `main_text` labels (one block per line), skipping rows with nulls."""
    counts = (
        labelled_df.select("html", "main_text")
        .dropna()
        .mapInArrow(_count_features, FEATURE_COUNTS_SCHEMA)
    )
    probabilities = {}
    for *feature_values, content, total in (
        counts.groupBy(*Feature._fields).sum("content", "total").collect()
    ):
        feature = Feature(*feature_values)
        probabilities[feature] = (content + PRIOR_TOKENS * feature.prior()) / (
            total + PRIOR_TOKENS
        )
    return TokenWeights(probabilities)


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, html: str = "html"
) -> DataFrame:
    """Add a `text` column with the blocks of each full page's highest-scoring region, in page order, one per line.

    Character references are decoded, and whitespace within a block is collapsed. Scripts, styles, hidden elements
    and elements marked up as a menu, header, footer, sidebar, notice, advert, form or comment are excluded, even
    inside the region. An article's headline is treated as part of the article.

    Null pages and pages without prose produce an empty string. Ties go to the first region. All rows, including
    duplicates, and all other columns are preserved, but an existing `text` column is overwritten.
    """

    def extract_batch(batch: Ragged) -> pa.Array:
        return pa.array(
            [main_text(page, weights) for page in decode_utf8(batch)], pa.string()
        )

    return pages.withColumn(
        "text", text_batch_udf(extract_batch, "string")(null_to_empty(html))
    )
