"""Incremental exact deduplication of a Parquet folder, using only Structured Streaming and SQL functions.

One stream appends each new document's digest, ID and locator (source file and row index) to a registry.
A second aggregates the registry into keyed state in RocksDB, which never expires and stores the ID and
locator of the canonical document for each digest. Documents that share a digest are duplicate candidates.
Only their texts are fetched, by locator, and compared byte for byte with the canonical document's text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroledger.llm.frames import (
    build_key_prefilter,
    null_to_empty,
    save,
    anti_join_by_key,
)
from macroledger.llm.texts import lower_ascii
from macroledger.operators.hot_keys import HotKeys, unique_column_name
from macroledger.session import default_settings
from macroledger.sources.files import Folder, resolve_work_folder
from macroledger.streaming.batches import drain, running

# The stream stops when it has caught up, so executors do not need to keep its state store loaded.
_STATE_UPDATE_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def sha256(content: Column) -> Column:
    """Return the binary SHA-256 digest of UTF-8 text."""
    return F.unhex(F.sha2(content, 256))


def _locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


@dataclass(frozen=True)
class ExactDeduplicator:
    """Incremental deduplicator for the Parquet files at `corpus`, with its state persisted in the `state` folder.

    Texts are duplicates if they are identical after `normalize`, and the row with the largest ID is kept. The corpus
    is append-only: files may be added at any time, but not modified or deleted. `digest` collisions never merge
    distinct texts.
    """

    corpus: Folder
    state: Folder
    id_column: str = "doc_id"
    text: str = "text"
    normalize: Callable[[Column], Column] = lower_ascii
    digest: Callable[[Column], Column] = sha256

    def verdicts(self) -> DataFrame:
        """Ingest new files and return the deduplication result for every row seen so far. Interrupted runs resume.

        The columns are the ID, `keep_id` (the canonical row's ID), `group_size`, `kept`, `digest` and `locator`.
        Null texts are treated as empty, and null IDs sort first. Ties on ID go to the last row by file and row index,
        so exactly one row is kept per text. Other input columns are not read.
        """
        registry = drain(self._arrivals(), self.state / "register")
        if registry.isEmpty():
            resolved = registry.withColumns(
                {"keeper": F.col("entry"), "group_size": F.lit(1).cast("long")}
            )
        else:
            resolved = self._judge(
                registry,
                save(self._updated_state(registry).where(F.col("group_size") > 1)),
            )
        return resolved.select(
            F.col("entry.id").alias(self.id_column),
            F.col("keeper.id").alias("keep_id"),
            "group_size",
            (F.col("entry.locator") == F.col("keeper.locator")).alias("kept"),
            "digest",
            "entry.locator",
        )

    def kept_documents(self) -> DataFrame:
        """Ingest new files and return the deduplicated rows with all their columns."""
        # List the files first, so that `verdicts` covers every one of them.
        docs = self._read()
        locator_col = unique_column_name(docs, "_locator")
        dropped = save(
            self.verdicts().where(~F.col("kept")).select(F.col("locator").alias("key"))
        )
        return anti_join_by_key(
            docs.withColumn(locator_col, _locator(docs)), F.col(locator_col), dropped
        ).drop(locator_col)

    def _read(self) -> DataFrame:
        return self.corpus.spark.read.parquet(self.corpus.path)

    def _arrivals(self) -> DataFrame:
        # By default Spark ignores files over a week older than the newest, which would drop late-arriving data.
        reader = self.corpus.spark.readStream.schema(self._read().schema).option(
            "maxFileAge", "36500d"
        )
        # The file source requires a directory or glob, so a single-file corpus is passed as a glob.
        path = self.corpus.path
        stream = reader.parquet(
            path if self.corpus.exists() else f"{path[:-1]}[{path[-1]}]"
        )
        entry = F.struct(
            F.col(self.id_column).alias("id"), _locator(stream).alias("locator")
        )
        return stream.select(
            self.digest(self.normalize(null_to_empty(self.text))).alias("digest"),
            entry.alias("entry"),
        )

    def _updated_state(self, registry: DataFrame) -> DataFrame:
        """Update the state and return each digest's `keeper` and `group_size`. Partial aggregation avoids hot keys."""
        spark = self.state.spark
        folder = self.state / "digests"
        reader = spark.readStream.schema(registry.schema).option("maxFileAge", "36500d")
        groups = reader.parquet((self.state / "register" / "rows").path).groupBy(
            "digest"
        )
        writer = (
            groups.agg(F.max("entry"), F.count("*"))
            .writeStream.outputMode("update")
            .format("noop")
        )
        with default_settings(spark, _STATE_UPDATE_CONF), running(
            writer, folder
        ) as query:
            query.awaitTermination()
        state = spark.read.format("statestore").load((folder / "checkpoint").path)
        return state.select("key.digest", "value.*").toDF(
            "digest", "keeper", "group_size"
        )

    def _judge(self, registry: DataFrame, duplicate_digests: DataFrame) -> DataFrame:
        hot_keys = HotKeys.of(duplicate_digests, "digest", "group_size")
        by_digest = hot_keys.join(registry, duplicate_digests, F.col("entry"), "left")
        candidates = save(
            self._with_content(by_digest.where(F.col("keeper").isNotNull()))
        )
        canonical = candidates.where(F.col("entry") == F.col("keeper")).select(
            "digest", F.col("content").alias("kept")
        )
        mismatches = hot_keys.join(candidates, canonical, F.col("entry")).where(
            F.col("content") != F.col("kept")
        )
        collisions = save(mismatches.select("digest").distinct())

        canonical_entry = F.coalesce("keeper", "entry")
        group_size = F.coalesce("group_size", F.lit(1))
        if not collisions.isEmpty():
            regrouped = _group_by_content(
                hot_keys.join(candidates, collisions, F.col("entry"))
            )
            by_digest = by_digest.join(regrouped, "entry", "left")
            canonical_entry = F.coalesce("true_keeper", canonical_entry)
            group_size = F.coalesce("true_size", group_size)
        return by_digest.withColumns(
            {"keeper": canonical_entry, "group_size": group_size}
        )

    def _with_content(self, entries: DataFrame) -> DataFrame:
        lookup_df = save(entries.withColumn("locator", F.col("entry.locator")))
        docs = self._read()
        texts = docs.select(
            _locator(docs).alias("locator"), null_to_empty(self.text).alias("text")
        )
        joined = texts.where(
            build_key_prefilter(lookup_df, "locator")(F.col("locator"))
        ).join(lookup_df, "locator")
        return joined.select(
            *entries.columns,
            self.normalize(F.col("text")).cast("binary").alias("content"),
        )


def _group_by_content(entries: DataFrame) -> DataFrame:
    """Resolve digest collisions by grouping on content, and return each entry's canonical entry and group size."""
    groups = save(
        entries.groupBy("content").agg(
            F.max("entry").alias("true_keeper"), F.count("*").alias("true_size")
        )
    )
    joined = HotKeys.of(groups, "content", "true_size").join(
        entries, groups, F.col("entry")
    )
    return joined.select("entry", "true_keeper", "true_size")


def _ensure_parquet_table(docs: DataFrame) -> Folder:
    """Return the source location if `docs` is a plain Parquet scan, otherwise a new copy in the shared work folder."""
    spark = docs.sparkSession
    plan = docs._jdf.queryExecution().analyzed()
    if (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().toString().lower() == "parquet"
        and docs.inputFiles()
    ):
        root = Folder(spark, plan.relation().location().rootPaths().head().toString())
        source_df = spark.read.parquet(root.path)
        if source_df.schema == docs.schema and set(source_df.inputFiles()) == set(
            docs.inputFiles()
        ):
            return root
    staging_folder = resolve_work_folder(spark)
    save(docs, staging_folder)
    return staging_folder


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Deduplicate documents using an `ExactDeduplicator` with fresh state, preserving all columns."""
    return ExactDeduplicator(
        _ensure_parquet_table(docs),
        resolve_work_folder(docs.sparkSession),
        id_column,
        text,
    ).kept_documents()
