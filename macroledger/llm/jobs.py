"""Predefined jobs that each run one operator with production settings on a full table in the data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.llm.bpe import Tokenizer, encode_texts, read_tokenizer
from macroledger.llm.decontamination import flag_contaminated
from macroledger.llm.exact_dedup import ExactDeduplicator
from macroledger.llm.html_extraction import (
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from macroledger.llm.language import fit_language_model, identify_languages
from macroledger.llm.line_dedup import remove_similar_lines
from macroledger.llm.quality import QualityModel, fit_quality_model, score_quality
from macroledger.llm.simhash import group_near_duplicates
from macroledger.llm.substring_dedup import remove_repeated_substrings
from macroledger.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table
from macroledger.session import repartition_small_input
from macroledger.sources.files import Folder, resolve_work_folder
from macroledger.sources.inputs import input_path

TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(input_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"), "doc_id")


def _is_holdout() -> Column:
    """Return a predicate for the third of the documents held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the production tokenizer from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return read_tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents, excluding the holdout set."""
    return fit_quality_model(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "labels").where(~_is_holdout()),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests for comparing runs or tokenizers."""
    encoded_df = encode_texts(
        _read_documents(spark, data_dir), load_tokenizer(tokenizer_dir), decoded=True
    )
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, *, state_dir: str | None = None
) -> DataFrame:
    """Map each document to its canonical copy. With a persistent `state_dir`, later runs hash only new files."""
    corpus = Folder(spark, input_path(data_dir, "documents"))
    results_df = ExactDeduplicator(
        corpus, resolve_work_folder(spark, state_dir)
    ).verdicts()
    return results_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality."""
    scored_df = score_quality(
        _read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and per-language spans."""
    docs = _read_documents(spark, data_dir)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.where(~_is_holdout()))
    )
    return predictions_df.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score", "spans"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, with the matching item IDs and minimum edit distance."""
    flagged_df = flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.col("matches.item_id")
    min_edits = F.array_min("matches.edits")
    return flagged_df.select(
        "doc_id",
        "contaminated",
        item_ids.alias("item_ids"),
        min_edits.alias("min_edits"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL. URLs that match no rule are allowed."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages whose markup identifies the article."""
    pages_df = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(
        repartition_small_input(pages_df, "page_id"),
        fit_token_weights(label_by_markup(pages_df)),
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that occur in an earlier document, and report how much was removed."""
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    grouped_df = group_near_duplicates(_read_documents(spark, data_dir))
    return grouped_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated_df = remove_similar_lines(_read_documents(spark, data_dir))
    n_removed = F.size("removed_lines").cast("long")
    return deduplicated_df.select(
        "doc_id", F.col("kept").alias("text"), "n_lines", n_removed.alias("n_removed")
    )
