"""Run streaming queries with file sinks and process their micro-batches with regular batch code."""

import json
import threading
from bisect import bisect
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from macroledger.session import default_settings, get_max_task_rows
from macroledger.sources.files import Folder

POLL_SECONDS = 5

# A file sink's metadata log lists files by batch ID until the log is compacted after this many batches.
COMPACTION_INTERVAL = "spark.sql.streaming.fileSink.log.compactInterval"
MAX_BATCHES = 2**31 - 1

# State grows with the data, so store it on disk rather than on the heap. Session settings take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every partition preallocates megabytes of disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_query_start_lock = threading.Lock()


@contextmanager
def running(
    writer: DataStreamWriter, folder: Folder, settings: dict[str, str] | None = None
) -> Iterator[StreamingQuery]:
    """Start an `availableNow` query from its checkpoint in `folder`, and stop it when the context exits."""
    spark = folder.spark
    defaults = STATE_DEFAULTS | (settings or {})
    if spark.sparkContext.master.partition("[")[0] == "local":
        # Every partition commits its own state, so the default 200 shuffle partitions are too many in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _query_start_lock, default_settings(spark, defaults):
        query = (
            writer.option("checkpointLocation", (folder / "checkpoint").path)
            .trigger(availableNow=True)
            .start()
        )
    try:
        yield query
    finally:
        query.stop()


def _build_parquet_writer(
    stream_df: DataFrame, folder: Folder, *partition_by: str
) -> DataStreamWriter:
    return (
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", (folder / "rows").path)
    )


def _read_committed(stream_df: DataFrame, folder: Folder) -> DataFrame:
    return folder.spark.read.schema(stream_df.schema).parquet((folder / "rows").path)


def drain(stream_df: DataFrame, folder: Folder, *partition_by: str) -> DataFrame:
    """Append the stream's new rows to a table in `folder` with exactly-once semantics, and return the full table."""
    with running(
        _build_parquet_writer(stream_df, folder, *partition_by), folder
    ) as query:
        query.awaitTermination()
    return _read_committed(stream_df, folder)


def _list_batch_files(sink_dir: Folder, batch_id: int) -> list[str] | None:
    """Return the files a file sink committed for a batch, or None if the batch is not committed yet."""
    metadata_dir = sink_dir / "_spark_metadata"
    if not metadata_dir.has_file(str(batch_id)):
        return None
    _version, *entries = metadata_dir.read_text(str(batch_id)).splitlines()
    return [
        (sink_dir / json.loads(entry)["path"].rpartition("/")[2]).path
        for entry in entries
    ]


def for_each_batch(
    stream_df: DataFrame,
    folder: Folder,
    batch_fn: Callable[[DataFrame, int], None],
    settings: dict[str, str] | None = None,
) -> None:
    """Process all available data, calling `batch_fn` with each non-empty micro-batch and its ID in commit order.

    Unlike Spark's `foreachBatch`, this needs no callback port in the Python process: batches are staged
    in a Parquet sink under `folder`, where they can also be reread without recomputation. An interrupted
    batch is replayed on restart, so `batch_fn` must be idempotent.
    """
    spark = stream_df.sparkSession
    marker_dir = folder / "applied"
    if spark.conf.get(COMPACTION_INTERVAL, str(MAX_BATCHES)) != str(MAX_BATCHES):
        raise ValueError(
            f"leave {COMPACTION_INTERVAL} unset, or the journal cannot tell its batches apart"
        )
    batch_id = bisect(
        range(MAX_BATCHES),
        False,
        key=lambda candidate_id: not marker_dir.has_file(str(candidate_id)),
    )
    settings = (settings or {}) | {COMPACTION_INTERVAL: str(MAX_BATCHES)}
    # Cap rows per file: a Parquet row group cannot be split across tasks and may hold tens of millions of these rows.
    writer = _build_parquet_writer(stream_df, folder).option(
        "maxRecordsPerFile", get_max_task_rows(spark)
    )
    with running(writer, folder, settings) as query:
        is_terminated = False
        while not is_terminated:
            is_terminated = query.awaitTermination(POLL_SECONDS)
            while (files := _list_batch_files(folder / "rows", batch_id)) is not None:
                if (
                    files
                    and not (
                        batch_df := spark.read.schema(stream_df.schema).parquet(*files)
                    ).isEmpty()
                ):
                    batch_fn(batch_df, batch_id)
                marker_dir.write_text(str(batch_id), "")
                batch_id += 1
