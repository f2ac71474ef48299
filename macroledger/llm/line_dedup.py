"""Near-duplicate line removal using an exact set-similarity join (Xiao et al., 2008).

Each line is represented as a set of words, sorted by ascending frequency. Similar lines must share a word within
a short prefix of that order, so each distinct set is indexed by its prefix words only. Length, positional and
bitmap filters prune most candidate pairs, and the rest are verified by computing Jaccard similarity on the
actual words.

One earlier match is enough to remove a line, so a group of similar lines never needs an all-pairs comparison.
Each pass generates a limited number of candidates per posting. Lines that exceed the limit without a verified
match are retried with a higher limit until all lines are resolved.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroledger.llm.buckets import Buckets, Records, is_split_bucket, unpack_fields
from macroledger.llm.frames import (
    compact_document_key,
    join_lookup_table,
    build_key_prefilter,
    null_to_empty,
    save,
)
from macroledger.llm.hashing import mix_bits, slice_hashes
from macroledger.llm.ragged import (
    Ragged,
    offsets_from_sizes,
    iter_range_blocks,
    concat_ranges,
    run_start_mask,
)
from macroledger.llm.texts import (
    CHUNK_BYTES,
    WHITE_SPACE,
    lower_ascii,
    lowercase_with_word_mask,
    to_struct_array,
    word_bounds,
)
from macroledger.operators.hot_keys import HotKeys

FREQUENCY_TABLE_SIZE = 1 << 20
# Counts are packed into rows of this width for the shuffle.
_COUNT_COLUMNS = [f"uses_{column}" for column in range(16)]
# Small enough for a chunk's word arrays to fit in the CPU cache.
WORD_CHUNK_BYTES = 1 << 18
BITMAP_WORDS = 4
BUCKET_BYTES = 16 << 20
QUOTA_GROWTH = 64

LINE_KEY_COLUMNS = ("id", "variant", "number")
LINE_SIGNATURE_SCHEMA = "id long, variant long, number int, high long, low long, size int, bitmap binary, prefix array<int>"
POSTING_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("variant", "<i8"),
        ("number", "<i4"),
        ("word", "<i4"),
        ("position", "<i4"),
        ("size", "<i4"),
        ("bitmap", "<u8", BITMAP_WORDS),
        ("roles", "u1"),
    ]
)
# Role bit flags: a posting is indexed for later lines to match, probes the index for earlier lines, or both.
LISTED, PROBING = 1, 2
CANDIDATES_SCHEMA = ", ".join(
    f"{name} struct<id: long, variant: long, number: int>"
    for name in ("line", "earlier")
)
REBUILT_TEXT_SCHEMA = "kept string, n_lines long, removed_lines array<int>"


def _word_hashes(texts: Ragged) -> Ragged:
    """Return the word hashes for each text."""
    lowercased, word_mask = lowercase_with_word_mask(texts)
    starts, sizes = word_bounds(lowercased, word_mask)
    return Ragged(
        slice_hashes(lowercased.values, starts, sizes),
        np.searchsorted(starts, texts.offsets),
    )


def _frequency_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (FREQUENCY_TABLE_SIZE - 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(FREQUENCY_TABLE_SIZE, np.int64)
    for batch in batches:
        for _, texts in Ragged.from_binary(batch["text"]).chunks(WORD_CHUNK_BYTES):
            np.add.at(counts, _frequency_indices(_word_hashes(texts).values), 1)
    table = counts.reshape(-1, len(_COUNT_COLUMNS))
    rows = np.flatnonzero(table.any(axis=1))
    yield pa.record_batch(
        {"row": rows} | dict(zip(_COUNT_COLUMNS, table[rows].T.copy()))
    )


def _word_frequencies(texts_df: DataFrame) -> np.ndarray:
    """Count word occurrences across all texts in a fixed-size table indexed by word hash.

    The join is correct for any word ordering, so hash collisions can slow it down but never cause a missed match.
    """
    counts_df = texts_df.select("text").mapInArrow(
        _count_words, ", ".join(f"{name} long" for name in ("row", *_COUNT_COLUMNS))
    )
    rows, *counts = (
        counts_df.groupBy("row")
        .agg(*(F.sum(name).cast("float") for name in _COUNT_COLUMNS))
        .toArrow()
        .columns
    )
    frequencies = np.zeros(FREQUENCY_TABLE_SIZE, np.float32)
    frequencies.reshape(-1, len(_COUNT_COLUMNS))[rows.to_numpy()] = np.column_stack(
        counts
    )
    return frequencies


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)


def _signatures(
    lines: Ragged, frequencies: np.ndarray, threshold: Fraction
) -> dict[str, np.ndarray | pa.Array]:
    """Compute each line's word set signature: the `high` and `low` hash halves, `size`, `bitmap` and `prefix`."""
    words = _word_hashes(lines)
    encoded = pa.array(words.values).dictionary_encode()
    hashes = encoded.dictionary.to_numpy()
    key_stride = 1 << len(encoded.dictionary).bit_length()
    # Positive floats sort like their bit patterns. Sort by the frequency's leading bits, then by hash.
    magnitudes = (
        frequencies[_frequency_indices(hashes)].view(np.uint32).astype(np.uint64) >> 21
    )
    frequency_order = np.argsort((magnitudes << 54) | (hashes >> 10))
    ranks = np.empty_like(frequency_order)
    ranks[frequency_order] = np.arange(len(hashes))
    keys = np.sort(words.owners() * key_stride + ranks[encoded.indices.to_numpy()])
    keys = keys[run_start_mask(keys)]
    word_sets = Ragged(
        hashes[frequency_order][keys & (key_stride - 1)],
        np.searchsorted(keys, np.arange(len(lines) + 1) * key_stride),
    )

    slots = word_sets.owners() * BITMAP_WORDS + (
        (word_sets.values.view(np.int64) >> 26) & (BITMAP_WORDS - 1)
    )
    bitmaps = np.zeros(len(lines) * BITMAP_WORDS, np.uint64)
    np.bitwise_xor.at(bitmaps, slots, np.uint64(1) << ((word_sets.values >> 20) & 63))
    prefix_sizes = np.minimum(
        word_sets.sizes - _min_overlap(word_sets.sizes, threshold) + 1, word_sets.sizes
    )
    prefixes = (
        word_sets.values[concat_ranges(word_sets.starts, prefix_sizes)] >> 32
    ).astype(np.int32)
    return {
        "high": word_sets.reduce(word_sets.values).view(np.int64),
        "low": word_sets.reduce(mix_bits(word_sets.values)).view(np.int64),
        "size": word_sets.sizes.astype(np.int32),
        "bitmap": Ragged(bitmaps, np.arange(len(lines) + 1) * BITMAP_WORDS)
        .to_binary()
        .cast(pa.binary()),
        "prefix": Ragged(prefixes, offsets_from_sizes(prefix_sizes)).to_lists(),
    }


def _split_lines(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the lines of all texts, including trailing newlines, and the line count per text."""
    newlines = np.flatnonzero(texts.values == ord("\n"))
    lines = Ragged(texts.values, np.sort(np.concatenate([texts.offsets, newlines + 1])))
    return lines, np.diff(np.searchsorted(newlines, texts.offsets)) + 1


def _compute_line_signatures(
    batches: Iterator[pa.RecordBatch], frequencies: np.ndarray, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        signature_batches = []
        for rows, texts in Ragged.from_binary(batch["text"]).chunks(WORD_CHUNK_BYTES):
            lines, line_counts = _split_lines(texts)
            line_keys = {
                name: np.repeat(batch[name][rows].to_numpy(), line_counts)
                for name in ("id", "variant")
            }
            line_keys["number"] = concat_ranges(0, line_counts).astype(np.int32)
            signature_batches.append(
                pa.record_batch(line_keys | _signatures(lines, frequencies, threshold))
            )
        yield pa.concat_batches(signature_batches)


def _deduplicate_by_word_set(texts_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the first `line` and its signature for each distinct word set. Sets are compared by 128-bit hash."""
    compute_signatures = partial(
        _compute_line_signatures,
        frequencies=_word_frequencies(texts_df),
        threshold=threshold,
    )
    signatures_df = texts_df.select(
        "key.*", F.make_valid_utf8("text").alias("text")
    ).mapInArrow(compute_signatures, LINE_SIGNATURE_SCHEMA)
    first_line = F.min(
        F.struct(F.struct(*LINE_KEY_COLUMNS).alias("line"), "size", "bitmap", "prefix")
    )
    # Spark uses a sort-based aggregate here, which is much faster with primitive keys than with a struct key.
    return (
        signatures_df.where(F.col("size") > 0)
        .groupBy("high", "low")
        .agg(first_line.alias("first"))
        .select("first.*")
    )


def _postings(lines: pa.RecordBatch, roles: int) -> Iterator[Records]:
    """Yield a posting for each word of each `prefix`. `position` is the prefix's offset in the sorted word set."""
    sizes = lines["prefix"].value_lengths().to_numpy()
    templates = np.zeros(len(lines), POSTING_DTYPE)
    for name in LINE_KEY_COLUMNS:
        templates[name] = lines["line"].field(name).to_numpy()
    templates["size"], templates["roles"] = lines["size"].to_numpy(), roles
    templates["bitmap"] = Ragged.from_binary(lines["bitmap"], np.uint64).values.reshape(
        -1, BITMAP_WORDS
    )
    postings = np.repeat(templates, sizes)
    postings["word"] = lines["prefix"].flatten().to_numpy()
    postings["position"] = concat_ranges(lines["position"].to_numpy(), sizes)
    yield Records(
        postings["word"],
        postings["id"] + postings["variant"] + postings["number"],
        postings,
    )


class _PostingLists:
    """Inverted index for one bucket, with the posting list range that passes the length filter for each probe."""

    def __init__(self, postings: np.ndarray, threshold: Fraction):
        self.postings = postings = postings.take(
            np.lexsort([postings[name] for name in reversed(LINE_KEY_COLUMNS)])
        )
        self.line_order = np.cumsum(
            reduce(
                np.logical_or,
                (run_start_mask(postings[name]) for name in LINE_KEY_COLUMNS),
            )
        )
        self.sizes = postings["size"].astype(np.int64)
        # Positional filter: the first shared word's position bounds the overlap, and thus the combined set size.
        self.share = threshold / (1 + threshold)
        self.room = (
            (self.sizes - postings["position"])
            * self.share.denominator
            // self.share.numerator
        )

        word_keys = postings["word"].astype(np.int64) << 32
        order = np.argsort(word_keys + self.sizes, kind="stable")
        self.listed, self.probes = (
            order[(postings["roles"][order] & role) > 0] for role in (LISTED, PROBING)
        )
        index_keys = (word_keys + self.sizes)[self.listed]
        probe_sizes = self.sizes[self.probes]
        bounds = (
            _min_overlap(probe_sizes, threshold),
            probe_sizes,
            self.room[self.probes] - probe_sizes + 1,
        )
        self.firsts, self.alike, range_ends = (
            np.searchsorted(index_keys, word_keys[self.probes] + size)
            for size in bounds
        )
        self.counts = range_ends - self.firsts

    def _passing(
        self, probes: np.ndarray, steps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each probe with the posting `steps` into its range, keeping earlier postings that pass all filters."""
        # Scan each range circularly, starting at the probe's own length, where a match is most likely.
        range_starts = self.firsts[probes]
        probe_postings = self.probes[probes]
        candidates = self.listed[
            range_starts
            + (self.alike[probes] - range_starts + steps) % self.counts[probes]
        ]
        combined_sizes = self.sizes[probe_postings] + self.sizes[candidates]
        passing = np.flatnonzero(
            (self.line_order[candidates] < self.line_order[probe_postings])
            & (combined_sizes <= self.room[candidates])
        )
        # Bitmap filter: each differing bit implies a word that occurs in only one of the two lines.
        bitmaps = self.postings["bitmap"]
        hamming_distances = np.bitwise_count(
            bitmaps[probe_postings[passing]] ^ bitmaps[candidates[passing]]
        ).sum(axis=1, dtype=np.int64)
        passing = passing[
            (combined_sizes[passing] - hamming_distances) // 2
            >= _min_overlap(combined_sizes[passing], self.share)
        ]
        return probes[passing], candidates[passing]

    def candidates(
        self, max_candidates: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return up to `max_candidates` (probe, earlier posting) pairs per probe, and the probes over that limit."""
        candidate_counts = np.zeros(len(self.probes), np.int64)
        pairs = [np.zeros((2, 0), np.int64)]
        active_probes = np.flatnonzero(self.counts > 0)
        offset = 0
        stride = 8
        while len(active_probes):
            sizes = np.minimum(self.counts[active_probes] - offset, stride)
            for range_indices, steps in iter_range_blocks(
                np.full(len(active_probes), offset), sizes
            ):
                probes, candidates = self._passing(active_probes[range_indices], steps)
                within_limit = (
                    candidate_counts[probes]
                    + np.arange(len(probes))
                    - np.searchsorted(probes, probes)
                    < max_candidates
                )
                pairs.append(
                    np.stack(
                        [self.probes[probes[within_limit]], candidates[within_limit]]
                    )
                )
                np.add.at(candidate_counts, probes, 1)
            offset, stride = offset + stride, 2 * stride
            active_probes = active_probes[
                (candidate_counts[active_probes] <= max_candidates)
                & (self.counts[active_probes] > offset)
            ]
        return *np.hstack(pairs), self.probes[candidate_counts > max_candidates]

    def lines(self, posting_indices: np.ndarray) -> pa.Array:
        """Return the line keys of the given postings."""
        return to_struct_array(
            **{name: self.postings[name][posting_indices] for name in LINE_KEY_COLUMNS}
        )


def _find_candidate_pairs(
    rows: pa.Table, threshold: Fraction, max_candidates: int
) -> pa.Table:
    """Return a bucket's candidate pairs as `CANDIDATES_SCHEMA` rows.

    A null `earlier` means the line may have more candidates, in this part of the bucket or another.
    """
    index = _PostingLists(unpack_fields(rows, POSTING_DTYPE), threshold)
    probes, candidates, truncated_probes = index.candidates(max_candidates)
    lines = index.lines(
        np.concatenate(
            [probes, index.probes if is_split_bucket(rows) else truncated_probes]
        )
    )
    earlier = pa.concat_arrays(
        [index.lines(candidates), pa.nulls(len(lines) - len(candidates), lines.type)]
    )
    return pa.table({"line": lines, "earlier": earlier})


def _total_posting_bytes(lines: DataFrame) -> int:
    return (lines.agg(F.sum(F.size("prefix"))).first()[0] or 0) * POSTING_DTYPE.itemsize


def _group_lines_by_document(lines: DataFrame) -> DataFrame:
    """Collect the line `numbers` for each document `key` and materialize the result."""
    line_numbers_df = lines.groupBy("id", "variant").agg(
        F.collect_list("number").alias("numbers")
    )
    return save(
        line_numbers_df.select(F.struct("id", "variant").alias("key"), "numbers")
    )


def _are_similar(line: Column, other: Column, threshold: Fraction) -> Column:
    """Check whether two lines meet the Jaccard threshold, comparing actual words rather than hashes."""

    def meets_threshold(left: bytes, right: bytes) -> bool:
        left_words = set(left.lower().split())
        right_words = set(right.lower().split())
        return (
            len(left_words & right_words) * threshold.denominator
            >= len(left_words | right_words) * threshold.numerator
        )

    def compare_batch(lines: pa.Array, other_lines: pa.Array) -> pa.Array:
        return pa.array(
            map(meets_threshold, lines.to_pylist(), other_lines.to_pylist()), pa.bool_()
        )

    return F.arrow_udf(compare_batch, "boolean")(
        line.cast("binary"), other.cast("binary")
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """Similarity self-join that matches each line in `texts` (`key`, `text`) against earlier lines."""

    texts: DataFrame
    threshold: Fraction
    bucket_bytes: int

    def later_matches(self, lines: DataFrame) -> DataFrame:
        """Return each `line` that is similar to an earlier one. Input lines must have distinct word sets."""
        # Distinct sets differ by at least one word, so similarity is at most size / (size + 1).
        can_match = (
            F.col("size") * self.threshold.denominator
            >= (F.col("size") + 1) * self.threshold.numerator
        )
        index_df = lines.where(can_match).withColumn("position", F.lit(0))
        max_candidates = 1
        match_dfs = []
        tiles_df = self._first_tiles(index_df)
        while True:
            candidates_df = save(self._candidates(tiles_df, max_candidates))
            match_dfs.append(save(self._verified(candidates_df.dropna())))
            incomplete_df = candidates_df.where(F.col("earlier").isNull()).select(
                "line"
            )
            unresolved_df = save(incomplete_df.join(match_dfs[-1], "line", "anti"))
            if unresolved_df.isEmpty():
                return reduce(DataFrame.union, match_dfs)
            probe_df = save(
                index_df.where(
                    build_key_prefilter(unresolved_df, "line")(F.col("line"))
                ).join(unresolved_df, "line")
            )
            index_df = save(_explode_matching_prefixes(index_df, probe_df))
            tiles_df = self._further_tiles(index_df, probe_df)
            max_candidates = max_candidates * QUOTA_GROWTH

    def _deal(
        self, lines: DataFrame, roles: int, buckets: Buckets | None = None
    ) -> tuple[DataFrame, Buckets]:
        to_records = partial(_postings, roles=roles)
        total_bytes = _total_posting_bytes(lines)
        buckets = buckets or Buckets.for_volume(
            lines.sparkSession, total_bytes, self.bucket_bytes
        )
        return (
            buckets.fitted_to(lines, to_records, total_bytes).deal(lines, to_records),
            buckets,
        )

    def _first_tiles(self, lines: DataFrame) -> DataFrame:
        """Pair each bucket part with itself only, which is enough to resolve large groups of similar lines."""
        postings_df, _ = self._deal(lines, LISTED | PROBING)
        return postings_df.withColumn("probe_part", F.col("part"))

    def _further_tiles(self, index_df: DataFrame, probe_df: DataFrame) -> DataFrame:
        """Pair every probe part with every index part in the same bucket."""
        index_postings_df, buckets = self._deal(index_df, LISTED)
        probe_postings_df, _ = self._deal(probe_df, PROBING, buckets)
        index_postings_df = save(index_postings_df)
        probe_postings_df = save(
            probe_postings_df.withColumnRenamed("part", "probe_part")
        )
        tiles_df = index_postings_df.join(
            probe_postings_df.select("bucket", "probe_part").distinct(), "bucket"
        )
        tiles_df = tiles_df.unionByName(
            probe_postings_df.join(
                index_postings_df.select("bucket", "part").distinct(), "bucket"
            )
        )
        return tiles_df.withColumn("parts", F.lit(1))

    def _candidates(self, tiles_df: DataFrame, max_candidates: int) -> DataFrame:
        threshold = self.threshold
        groups = tiles_df.groupBy("bucket", "part", "probe_part")
        return groups.applyInArrow(
            lambda rows: _find_candidate_pairs(rows, threshold, max_candidates),
            CANDIDATES_SCHEMA,
        ).distinct()

    def _verified(self, pairs_df: DataFrame) -> DataFrame:
        """Return each `line` whose Jaccard similarity with an `earlier` candidate meets the threshold."""
        required_lines_df = _group_lines_by_document(
            pairs_df.select(F.inline(F.array("line", "earlier"))).distinct()
        )
        texts_df = self.texts.where(
            build_key_prefilter(required_lines_df, "key")(F.col("key"))
        ).join(required_lines_df, "key")
        exploded_df = texts_df.withColumn("lines", F.split("text", "\n")).withColumn(
            "number", F.explode("numbers")
        )
        line_key = F.struct("key.id", "key.variant", "number")
        lines = save(
            exploded_df.select(
                line_key.alias("line"), F.get("lines", "number").alias("text")
            )
        )

        hot_keys = HotKeys.of(pairs_df.groupBy("earlier").count(), "earlier", "count")
        joined_df = hot_keys.join(
            pairs_df, lines.toDF("earlier", "earlier_text"), F.col("line")
        ).join(lines, "line")
        return (
            joined_df.where(
                _are_similar(F.col("text"), F.col("earlier_text"), self.threshold)
            )
            .select("line")
            .distinct()
        )


def _explode_matching_prefixes(lines: DataFrame, probe_df: DataFrame) -> DataFrame:
    """Explode each `prefix` into single-word prefixes, keeping words that may occur in a probe line's prefix."""
    word_prefilter = build_key_prefilter(
        save(probe_df.select(F.explode("prefix").alias("word")).distinct()), "word"
    )
    words_df = lines.select("*", F.posexplode("prefix").alias("place", "word")).where(
        word_prefilter(F.col("word"))
    )
    prefix_columns = {
        "prefix": F.array("word"),
        "position": F.col("position") + F.col("place"),
    }
    return words_df.withColumns(prefix_columns).select(*lines.columns)


def _rebuild_texts(texts: pa.Array, kept_line_numbers: pa.ListArray) -> pa.Array:
    """Rebuild texts as `REBUILT_TEXT_SCHEMA` structs, keeping blank lines and those in `kept_line_numbers`."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten()
    line_counts = split_texts.value_lengths().to_numpy()
    line_numbers = Ragged(
        concat_ranges(0, line_counts).astype(np.int32), offsets_from_sizes(line_counts)
    )
    keep_mask = ~np.asarray(pc.match_substring_regex(lines, f"[^{WHITE_SPACE}]"))
    text_starts = np.repeat(
        line_numbers.starts, kept_line_numbers.value_lengths().fill_null(0).to_numpy()
    )
    keep_mask[text_starts + kept_line_numbers.flatten().to_numpy()] = True
    rebuilt_texts = pc.binary_join(
        line_numbers.where(keep_mask).to_lists(lines.filter(keep_mask)), "\n"
    )
    return to_struct_array(
        kept=rebuilt_texts,
        n_lines=line_numbers.sizes,
        removed_lines=line_numbers.where(~keep_mask).to_lists(),
    )


def _rebuild_text_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, kept_line_numbers in batches:
        for rows, _ in Ragged.from_binary(texts).chunks(CHUNK_BYTES):
            yield _rebuild_texts(texts[rows], kept_line_numbers[rows])


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least `threshold` with any earlier line's.

    Lines are split on line feeds and words on ASCII whitespace, with A to Z lowercased. Lines are ordered by
    document ID and then line number, and removed lines still count as earlier matches. Adds `kept` (the
    deduplicated text), `n_lines` (the input line count) and `removed_lines` (zero-based line numbers).
    `bucket_bytes` limits memory per task and does not affect the result.

    Blank lines are always kept, and a null text is treated as one blank line. Null IDs sort last, and ties on ID
    are broken by text hash. Rows with the same ID and text are treated as one document and get the same result.
    All rows are preserved with their other columns. Existing columns with an output column's name are replaced.
    """
    exact_threshold = Fraction(threshold).limit_denominator(1000)
    if not 0 < exact_threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    key = compact_document_key(docs, id_column, text)
    content = F.make_valid_utf8(null_to_empty(text))
    texts_df = docs.select(key.alias("key"), null_to_empty(text).alias("text"))
    distinct_lines_df = save(_deduplicate_by_word_set(texts_df, exact_threshold))
    matches_df = _SimilarityJoin(texts_df, exact_threshold, bucket_bytes).later_matches(
        distinct_lines_df
    )
    kept_lines_df = _group_lines_by_document(
        distinct_lines_df.select("line.*").join(
            matches_df.select("line.*"), list(LINE_KEY_COLUMNS), "anti"
        )
    )
    rebuild_udf = F.arrow_udf(_rebuild_text_batches, REBUILT_TEXT_SCHEMA)
    return join_lookup_table(
        docs,
        key,
        kept_lines_df,
        lambda entry: rebuild_udf(content, entry["numbers"]),
        selective=False,
    )
