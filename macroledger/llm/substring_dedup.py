"""Exact substring deduplication across documents using suffix arrays (Lee et al., 2022).

The suffix array of a corpus does not fit on one machine, so it is built in shards. Each minimum-length window
is sharded by its anchor (minimizer), the short substring within it that has the smallest hash. Identical windows
have the same anchor and are always co-located. Adjacent windows usually share an anchor and are shuffled together
as one segment. A shard's suffix array indexes each distinct chunk of its segments once, however often it occurs.

Shards that are oversized because of hot anchors are split. Each part is deduplicated locally, and its remaining
windows are repartitioned by longer anchors, until the anchor covers the whole window.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroledger.llm.buckets import (
    Buckets,
    Records,
    is_split_bucket,
    unpack_fields,
    unpack_payloads,
)
from macroledger.llm.frames import (
    NULL_ID_SENTINEL,
    compact_document_key,
    join_lookup_table,
    null_to_empty,
    save,
)
from macroledger.llm.hashing import (
    mix_bits,
    sliding_byte_view,
    sliding_minimum,
    window_hashes,
)
from macroledger.llm.ragged import (
    Ragged,
    offsets_from_sizes,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from macroledger.llm.suffix_array import sorted_buckets
from macroledger.llm.texts import to_struct_array

SHARD_BYTES = 8 << 20
# At the default shard size, this matches Spark's 128 MB partition size for file reads.
MAX_SHARDS_PER_TASK = 16
MIN_ANCHOR_BYTES = 8
# Batch sizes for hashing and packing, in bytes of text.
HASHED_BYTES = 1 << 16
PACKED_BYTES = 6 << 20

SEGMENT_DTYPE = np.dtype(
    [("id", "<i8"), ("variant", "<i8"), ("start", "<i4"), ("size", "<i4")]
)
# A document span. Null content marks it for removal; otherwise it is still pending comparison.
SPANS_SCHEMA = "id long, variant long, start int, size int, content binary"
DEDUP_RESULT_SCHEMA = "kept binary, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>"


def _anchor_changes(
    text: np.ndarray, low: int, high: int, length: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions in `[low, high)` where the anchor changes, and the anchor hash at each."""
    positions, hashes = [], []
    for start in range(low, high, HASHED_BYTES):
        chunk = text[start : min(start + HASHED_BYTES, high) + length - 1]
        min_hashes = sliding_minimum(window_hashes(chunk, anchor), length - anchor + 1)
        changes = np.flatnonzero(run_start_mask(min_hashes))
        positions.append(start + changes)
        hashes.append(min_hashes[changes])
    return np.concatenate(positions), np.concatenate(hashes)


def _copy_slices(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Copy possibly overlapping slices of a text into a ragged array."""
    data = text.tobytes()
    content = b"".join(
        [
            data[start : start + size]
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]
    )
    return Ragged(np.frombuffer(content, np.uint8), offsets_from_sizes(sizes))


def _split_into_segments(
    stretches: pa.RecordBatch, length: int, anchor: int
) -> Iterator[Records]:
    """Split spans, each at least one window long, into segments of consecutive windows that share an anchor."""
    texts = Ragged.from_binary(stretches["content"])
    start_limits = texts.ends - length + 1
    num_windows = len(texts.values) - length + 1
    for low in range(0, num_windows, PACKED_BYTES):
        high = min(low + PACKED_BYTES, num_windows)
        changes, hashes = _anchor_changes(texts.values, low, high, length, anchor)
        boundaries = np.sort(
            np.concatenate(
                [
                    changes,
                    np.clip(texts.offsets, low, high),
                    np.clip(start_limits, low, high),
                ]
            )
        )
        boundaries = boundaries[run_start_mask(boundaries)]
        span_indices = texts.owners(boundaries[:-1])
        in_bounds = boundaries[:-1] < start_limits[span_indices]
        starts, sizes, span_indices = (
            boundaries[:-1][in_bounds],
            np.diff(boundaries)[in_bounds] + length - 1,
            span_indices[in_bounds],
        )

        fields = np.empty(len(starts), SEGMENT_DTYPE)
        fields["id"], fields["variant"] = (
            stretches[name].to_numpy()[span_indices] for name in ("id", "variant")
        )
        fields["start"] = (
            stretches["start"].to_numpy()[span_indices]
            + starts
            - texts.starts[span_indices]
        )
        fields["size"] = sizes
        payloads = _copy_slices(texts.values[low : high + length], starts - low, sizes)
        keys = hashes[np.searchsorted(changes, starts, "right") - 1]
        yield Records(
            keys, fields["id"] + fields["variant"] + fields["start"], fields, payloads
        )


def _find_candidate_segments(
    segments: Ragged, ids: np.ndarray, length: int, anchor: int
) -> np.ndarray:
    """Return the indices of segments that may share a window with another document and so need suffix sorting.

    At least half of a window's non-anchor bytes lie on one side of the anchor. Two segments can therefore share
    a window only if they match for that many bytes to the left or right of an anchor.
    """
    context_bytes = math.ceil((length - anchor) / 2)
    segment_indices, context_hashes = [], []
    for batch_slice, batch in segments.chunks(HASHED_BYTES):
        hashes = window_hashes(
            np.append(batch.values, np.zeros(anchor - 1, np.uint8)), anchor
        )
        min_hashes = np.minimum.reduceat(
            hashes, np.column_stack([batch.starts, batch.ends - anchor + 1]).ravel()
        )[::2]
        anchor_positions = np.flatnonzero(hashes == np.repeat(min_hashes, batch.sizes))
        for direction in (-1, 1):
            near_hashes, far_hashes = (
                hashes.take(anchor_positions + direction * step, mode="clip")
                for step in (context_bytes // 2, context_bytes)
            )
            context_hashes.append(
                mix_bits(near_hashes + hashes[anchor_positions]) + far_hashes
            )
        segment_indices += [batch_slice.start + batch.owners(anchor_positions)] * 2

    context_hashes = np.concatenate(context_hashes)
    order = np.argsort(context_hashes)
    groups = Ragged(
        np.concatenate(segment_indices)[order],
        run_offsets(run_start_mask(context_hashes[order])),
    )
    has_multiple_ids = groups.reduce(ids[groups.values], np.minimum) < groups.reduce(
        ids[groups.values], np.maximum
    )
    return np.flatnonzero(
        np.bincount(groups.values[np.repeat(has_multiple_ids, groups.sizes)])
    )


def _repeated_windows(
    segments: Ragged, ids: np.ndarray, window_starts: np.ndarray, length: int
) -> np.ndarray:
    """Mark the start of each window that also occurs under a smaller id. Equal windows are adjacent in suffix order."""
    is_duplicate = np.zeros(len(segments.values), bool)
    content = sliding_byte_view(segments.values, f"S{length}")
    id_ranks = np.repeat(
        np.unique(ids, return_inverse=True)[1].astype(np.int32), segments.sizes
    )
    for suffixes in sorted_buckets(segments.values, window_starts):
        groups = Ragged(
            id_ranks[suffixes], run_offsets(run_start_mask(content[suffixes]))
        )
        is_duplicate[suffixes] = groups.values > np.repeat(
            groups.reduce(groups.values, np.minimum), groups.sizes
        )
    return is_duplicate


def _deduplicate_chunks(segments: Ragged, length: int) -> tuple[Ragged, Ragged]:
    """Split segments into chunks of up to `length` windows. Return the distinct chunks and their indices per segment.

    Text with a short period never changes anchor, so its segments can be arbitrarily long but have few distinct chunks.
    """
    chunk_counts = segments.sizes // length
    starts = (
        np.repeat(segments.starts, chunk_counts)
        + concat_ranges(0, chunk_counts) * length
    )
    sizes = np.minimum(np.repeat(segments.ends, chunk_counts) - starts, 2 * length - 1)
    chunks, chunk_indices = _copy_slices(segments.values, starts, sizes).distinct()
    return chunks, Ragged(chunk_indices, offsets_from_sizes(chunk_counts))


def _flag_duplicate_windows(
    segments: Ragged, ids: np.ndarray, length: int
) -> np.ndarray:
    """Return one flag per window, in segment order, indicating whether it also occurs under a smaller id.

    Identical chunks are sorted once, under their smallest id. Under any larger id, all their windows are duplicates.
    """
    chunks, chunk_indices = _deduplicate_chunks(segments, length)
    ids = np.repeat(ids, chunk_indices.sizes)
    min_ids = np.full(len(chunks), NULL_ID_SENTINEL)
    np.minimum.at(min_ids, chunk_indices.values, ids)
    window_counts = chunks.sizes - length + 1
    window_starts = concat_ranges(chunks.starts, window_counts)
    is_duplicate = _repeated_windows(chunks, min_ids, window_starts, length)
    duplicate_flags = Ragged(
        is_duplicate[window_starts], offsets_from_sizes(window_counts)
    ).take(chunk_indices.values)
    return duplicate_flags.values | np.repeat(
        ids > min_ids[chunk_indices.values], duplicate_flags.sizes
    )


def _windows_to_spans(
    window_mask: np.ndarray,
    segments: Ragged,
    fields: np.ndarray,
    length: int,
    with_content: bool,
) -> pa.Table:
    """Merge consecutive flagged windows into spans with document-relative offsets."""
    starts, stops = (
        np.flatnonzero(np.diff(window_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    segment_indices = segments.owners(starts)
    sizes = stops - starts + length - 1
    content = pa.nulls(len(starts))
    if with_content:
        content = Ragged(
            segments.values[concat_ranges(starts, sizes)], offsets_from_sizes(sizes)
        ).to_binary()
    return pa.table(
        {
            "id": fields["id"][segment_indices],
            "variant": fields["variant"][segment_indices],
            "start": (
                fields["start"][segment_indices]
                + starts
                - segments.starts[segment_indices]
            ).astype(np.int32),
            "size": sizes.astype(np.int32),
            "content": content.cast(pa.binary()),
        }
    )


def _find_shard_duplicates(rows: pa.Table, length: int, anchor: int) -> pa.Table:
    fields = unpack_fields(rows, SEGMENT_DTYPE)
    segments = Ragged(unpack_payloads(rows), offsets_from_sizes(fields["size"]))
    if not is_split_bucket(rows):
        candidate_indices = _find_candidate_segments(
            segments, fields["id"], length, anchor
        )
        fields = fields[candidate_indices]
        segments = segments.take(candidate_indices)
    duplicate_flags = _flag_duplicate_windows(segments, fields["id"], length)
    window_starts = concat_ranges(segments.starts, segments.sizes - length + 1)
    is_duplicate, is_pending = np.zeros((2, len(segments.values)), bool)
    is_duplicate[window_starts] = duplicate_flags
    if is_split_bucket(rows):
        is_pending[window_starts] = ~duplicate_flags
    duplicate_spans = _windows_to_spans(
        is_duplicate, segments, fields, length, with_content=False
    )
    return pa.concat_tables(
        [
            duplicate_spans,
            _windows_to_spans(is_pending, segments, fields, length, with_content=True),
        ]
    )


def _repartition_round_robin(packed_df: DataFrame, shards: Buckets) -> DataFrame:
    """Repartition by `task`, assigning shards round-robin. There are too few for hash partitioning to balance them."""
    spark = packed_df.sparkSession
    bucket = F.col("bucket")
    part = F.col("part")
    extra_parts = sum(parts - 1 for parts in shards.split.values())
    total_parts = shards.count + extra_parts
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    num_tasks = math.ceil(
        total_parts
        / min(math.ceil(total_parts / target_partitions), MAX_SHARDS_PER_TASK)
    )
    # Assign the extra parts of split shards after the first part of every shard.
    slot = F.when(part == 0, bucket).otherwise(
        shards.count + (bucket + part) % max(extra_parts, 1)
    )
    return packed_df.withColumn("task", (slot % num_tasks).cast("int")).repartitionById(
        num_tasks, "task"
    )


def _compare_spans(
    stretches: DataFrame,
    length: int,
    anchor: int,
    estimated_bytes: float,
    shard_bytes: int,
    split: bool,
) -> DataFrame:
    to_records = partial(_split_into_segments, length=length, anchor=anchor)
    shards = Buckets.for_volume(stretches.sparkSession, estimated_bytes, shard_bytes)
    if split:
        shards = shards.fitted_to(stretches, to_records, estimated_bytes)
    groups = _repartition_round_robin(
        shards.deal(stretches, to_records), shards
    ).groupBy("task", "bucket", "part")
    return save(
        groups.applyInArrow(
            lambda rows: _find_shard_duplicates(rows, length, anchor), SPANS_SCHEMA
        )
    )


def _estimate_segment_bytes(stretches: DataFrame, length: int, anchor: int) -> float:
    """Estimate the spans' total segment size in bytes. An anchor is selected by about half the windows containing it."""
    num_windows = F.col("size") - length + 1
    num_segments = 1 + (num_windows - 1) / ((length - anchor + 2) / 2)
    return (
        stretches.agg(
            F.sum(num_windows + num_segments * (length - 1 + SEGMENT_DTYPE.itemsize))
        ).first()[0]
        or 0
    )


def _find_duplicate_spans(
    texts_df: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Find the possibly overlapping spans whose windows also occur in a document with a smaller id."""
    pending_df = texts_df.where(F.col("size") >= length)
    duplicate_dfs = [texts_df.limit(0)]
    anchor = max(length // 3, MIN_ANCHOR_BYTES)
    max_bytes_to_split = math.inf
    while estimated_bytes := _estimate_segment_bytes(pending_df, length, anchor):
        spans_df = _compare_spans(
            pending_df,
            length,
            anchor,
            estimated_bytes,
            shard_bytes,
            split=estimated_bytes <= max_bytes_to_split,
        )
        duplicate_dfs.append(spans_df.where(F.col("content").isNull()))
        pending_df = spans_df.where(F.col("content").isNotNull())
        if anchor == length:
            # Stop splitting once it no longer halves the data: remaining skew is repetition within single documents.
            max_bytes_to_split = estimated_bytes / 2
        anchor = min(2 * anchor, length)
    return reduce(DataFrame.unionByName, duplicate_dfs)


def _remove_spans(texts: Ragged, removals: pa.ListArray) -> pa.Array:
    """Remove spans from each text and return `DEDUP_RESULT_SCHEMA` structs. Spans must be sorted by start offset."""
    flat_spans = removals.flatten()
    text_starts = np.repeat(
        texts.starts, removals.value_lengths().fill_null(0).to_numpy()
    )
    starts = text_starts + flat_spans.field("start").to_numpy()
    running_max_ends = np.maximum.accumulate(
        starts + flat_spans.field("size").to_numpy()
    )
    runs = run_offsets(
        run_start_mask(text_starts) | (starts > np.roll(running_max_ends, 1))
    )
    starts = starts[runs[:-1]]
    ends = running_max_ends[runs[1:] - 1]
    text_starts = text_starts[runs[:-1]]

    span_sizes = Ragged(ends - starts, np.searchsorted(starts, texts.offsets))
    removed_bytes = span_sizes.reduce(span_sizes.values)
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.values)
    )
    deduped_texts = Ragged(
        texts.values[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)],
        offsets_from_sizes(texts.sizes - removed_bytes),
    )
    return to_struct_array(
        kept=deduped_texts.to_binary().cast(pa.binary()),
        n_bytes=texts.sizes,
        n_removed=removed_bytes,
        spans=span_sizes.to_lists(
            to_struct_array(start=starts - text_starts, end=ends - text_starts)
        ),
    )


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for column, removals in batches:
        for batch_slice, texts in Ragged.from_binary(column).chunks(PACKED_BYTES):
            yield _remove_spans(texts, removals[batch_slice])


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a smaller id.

    Adds `kept` (the remaining UTF-8 bytes, which may be cut mid-character), `n_bytes`, `n_removed` and `spans`
    (the merged removed ranges, as `[start, end)`). Matches never cross document boundaries and are computed
    against the original input. `shard_bytes` bounds per-task memory and does not affect the result.

    Null texts are treated as empty, and texts shorter than `min_bytes` are unchanged. Null ids sort last. Rows
    with the same id are not deduplicated against each other, and each is evaluated on its own text. All rows and
    other columns are preserved. Existing columns with the same name as an output column are overwritten.
    """
    if min_bytes < MIN_ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_ANCHOR_BYTES}")
    key = compact_document_key(docs, id_column, text)
    content = null_to_empty(text).cast("binary")
    texts_df = docs.select(key.alias("key"), content.alias("content"))
    texts_df = texts_df.select(
        "key.*", F.lit(0).alias("start"), F.length("content").alias("size"), "content"
    )
    spans_by_document = _find_duplicate_spans(texts_df, min_bytes, shard_bytes).groupBy(
        "id", "variant"
    )
    removals_df = spans_by_document.agg(
        F.sort_array(F.collect_list(F.struct("start", "size"))).alias("stretches")
    )
    removals_df = save(
        removals_df.select(F.struct("id", "variant").alias("key"), "stretches")
    )

    def apply_removals(entry: Column) -> Column:
        return F.arrow_udf(_remove_spans_in_batches, DEDUP_RESULT_SCHEMA)(
            content, entry["stretches"]
        )

    return join_lookup_table(docs, key, removals_df, apply_removals)
