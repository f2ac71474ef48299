"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination, tokenisation.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the labels
and the benchmark. Each stage's output is materialized to shared storage, so losing an executor recomputes at
most one stage's tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.llm.bpe import encode_texts
from macroledger.llm.decontamination import drop_contaminated
from macroledger.llm.exact_dedup import drop_exact_duplicates
from macroledger.llm.frames import null_to_empty, save
from macroledger.llm.jobs import train_quality_model, load_tokenizer, read_table
from macroledger.llm.quality import drop_poor_quality
from macroledger.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in `sf_dir`."""
    return drop_poor_quality(docs, train_quality_model(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash near-duplicate cluster (4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, its token count, and whether decoding reproduces its text."""
    return encode_texts(docs, load_tokenizer(), decoded=True).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == null_to_empty("text")).alias("round_trips"),
    )


STAGES = [
    ("quality classifier", filter_quality),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", decontaminate),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs
