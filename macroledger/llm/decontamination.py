"""Detect exact and fuzzy benchmark matches in documents using q-gram filtering (Rasmussen et al., 2006).

An alignment of a passage of m characters with at most e edits leaves at least m + 1 - q(e + 1) of its q-grams
intact, on at most e + 1 adjacent diagonals. The q-grams that a text shares with an item are therefore grouped into
overlapping diagonal bands. A sliding window counts the hits in each band, and only passages that reach this threshold
are aligned. The filter has no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroledger.llm.frames import (
    document_key,
    join_lookup_table,
    null_to_empty,
    save,
    anti_join_by_key,
)
from macroledger.llm.hashing import window_hashes
from macroledger.llm.ragged import (
    Ragged,
    offsets_from_sizes,
    iter_range_blocks,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from macroledger.llm.texts import (
    character_kinds,
    code_points,
    lower_case,
    text_batch_udf,
)
from macroledger.sources.tables import empty_dataframe

SPACE_CODE_POINT = ord(" ")
MIN_SHARED_GRAMS = 4
# Amount of benchmark text indexed per pass, and the stride between chunks of a long item, both in passage lengths.
PASSAGES_PER_PASS = 20_000
PASSAGES_PER_PIECE = 4
TABLE_BITS = 21
# Batch sizes: bytes of text for filtering, and number of bands for alignment.
FILTER_CHUNK_BYTES = 1 << 20
ALIGNMENT_BATCH_SIZE = 4096

MATCHES_SCHEMA = "id long, variant long, item_id long, end long, edits int"


@dataclass(frozen=True)
class MatchRule:
    """Matching criteria for contamination.

    Texts are lowercased before comparison, and each run of non-alphanumeric characters becomes one space. An item's
    passages are all its substrings of `passage_chars` characters, plus any shorter spans of `passage_words` words.
    An item shorter than `passage_chars` is also a passage itself. Spans shorter than `min_chars` are ignored as
    inconclusive. A document is contaminated if any substring is within the edit budget of a passage.
    """

    passage_chars: int = 100
    min_chars: int = 20
    edit_rate: float = 0.1
    gram_chars: int = 8
    passage_words: int = 13

    def __post_init__(self) -> None:
        if (
            not self.gram_chars + MIN_SHARED_GRAMS - 1
            <= self.min_chars
            <= self.passage_chars
        ):
            raise ValueError(f"a passage must have at least {MIN_SHARED_GRAMS} q-grams")
        if self.passage_words < 1:
            raise ValueError("a passage must have at least one word")

    def edit_budgets(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum edits per passage: length times `edit_rate`, capped so that enough q-grams stay intact."""
        return np.minimum(
            sizes * self.edit_rate,
            (sizes + 1 - MIN_SHARED_GRAMS) // self.gram_chars - 1,
        ).astype(int)

    def intact_grams(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of intact q-grams for each passage length, according to the q-gram lemma."""
        return sizes + 1 - self.gram_chars * (self.edit_budgets(sizes) + 1)


def _build_normalization_table() -> np.ndarray:
    return np.where(
        character_kinds(r"[\p{L}\p{M}\p{N}]"), lower_case(), SPACE_CODE_POINT
    ).astype(np.uint32)


def _normalize_texts(
    characters: Ragged, normalization_table: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return the normalized texts and a mask of the input characters that were retained."""
    normalized = normalization_table[characters.values]
    keep_mask = (normalized != SPACE_CODE_POINT) | run_start_mask(normalized)
    return Ragged(normalized, characters.offsets).where(keep_mask), keep_mask


def _qgram_buckets(texts: Ragged, size: int) -> np.ndarray:
    """Return the hash bucket of the q-gram at each position. Collisions only add false positives to the filter."""
    return (
        window_hashes(texts.values.astype(np.uint8), size) >> (64 - TABLE_BITS)
    ).view(np.int64)


def _char_passage_bounds(
    items: Ragged, rule: MatchRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of full-length passages. A shorter item forms a single passage."""
    sizes = np.minimum(items.sizes, rule.passage_chars)
    counts = items.sizes - sizes + 1
    starts = concat_ranges(items.starts, counts)
    return starts, starts + np.repeat(sizes, counts)


def _word_passage_bounds(
    items: Ragged,
    rule: MatchRule,
    cut_before: np.ndarray | bool,
    cut_after: np.ndarray | bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of word-based passages, skipping words that chunking may have truncated."""
    is_space = items.values == SPACE_CODE_POINT
    can_start = np.roll(is_space, 1)
    can_end = np.roll(is_space, -1)
    can_start[items.starts], can_end[items.ends - 1] = np.logical_not(
        cut_before
    ), np.logical_not(cut_after)
    starts = np.flatnonzero(can_start & ~is_space)
    ends = np.flatnonzero(can_end & ~is_space) + 1
    last_words = np.searchsorted(ends, starts, "right") + rule.passage_words - 1
    starts = starts[last_words < len(ends)]
    ends = ends[last_words[last_words < len(ends)]]
    sizes = ends - starts
    is_valid = (
        (ends <= items.ends[items.owners(starts)])
        & (sizes >= rule.min_chars)
        & (sizes < rule.passage_chars)
    )
    return starts[is_valid], ends[is_valid]


class PassageIndex:
    """Benchmark items and their passages, with an inverted index from hash bucket to q-gram positions.

    `cut_before` and `cut_after` flag chunks of a longer item that are truncated at the start or end, respectively.
    """

    def __init__(
        self,
        items: Ragged,
        rule: MatchRule,
        cut_before: np.ndarray | bool = False,
        cut_after: np.ndarray | bool = False,
    ):
        self.items, self.rule = items, rule
        spans = _char_passage_bounds(items, rule), _word_passage_bounds(
            items, rule, cut_before, cut_after
        )
        self.starts, self.ends = np.hstack(spans)
        sizes = self.ends - self.starts
        self.budgets = rule.edit_budgets(sizes)
        self.bounds = rule.intact_grams(sizes)
        # A band is two adjacent strips of this many diagonals, so every alignment's q-grams fit in a single band.
        self.strip = int(self.budgets.max()) + 1
        self.longest = int(items.sizes.max())

        # Passages of each kind (character or word) are sorted by both start and end.
        # Track the minimum q-gram threshold per item and kind.
        self.kinds = slice(0, len(spans[0][0])), slice(len(spans[0][0]), len(sizes))
        self.lowest_bounds = np.full((len(self.kinds), len(items)), self.longest)
        for min_hits, kind in zip(self.lowest_bounds, self.kinds):
            np.minimum.at(min_hits, items.owners(self.starts[kind]), self.bounds[kind])

        positions = concat_ranges(items.starts, items.sizes - rule.gram_chars + 1)
        buckets = _qgram_buckets(items, rule.gram_chars)[positions]
        positions = positions[np.argsort(buckets)]
        self.gram_items = items.owners(positions)
        self.gram_offsets = positions - items.starts[self.gram_items]
        self.cell_sizes = np.bincount(buckets, minlength=1 << TABLE_BITS).astype(
            np.int32
        )
        self.cell_starts = np.cumsum(self.cell_sizes, dtype=np.int32) - self.cell_sizes
        self.cell_used = self.cell_sizes > 0

    def _slide(
        self, items: np.ndarray, offsets: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bands and passages that meet the q-gram threshold, given each band's item and q-gram offsets."""
        hit_keys = np.sort(offsets.owners() * self.longest + offsets.values)
        shifts = np.arange(len(items)) * self.longest - self.items.starts[items]
        hit_counts = offsets.sizes
        for min_hits, kind in zip(self.lowest_bounds[:, items], self.kinds):
            dense = np.flatnonzero(hit_counts >= min_hits)
            first_end = (
                hit_keys[offsets.starts[dense] + min_hits[dense] - 1]
                - shifts[dense]
                + self.rule.gram_chars
            )
            last_start = hit_keys[offsets.ends[dense] - min_hits[dense]] - shifts[dense]
            first_passages = np.searchsorted(self.ends[kind], first_end)
            counts = np.maximum(
                np.searchsorted(self.starts[kind], last_start, "right")
                - first_passages,
                0,
            )
            for range_ids, passages in iter_range_blocks(
                kind.start + first_passages, counts
            ):
                is_candidate = hit_counts[dense[range_ids]] >= self.bounds[passages]
                bands = dense[range_ids[is_candidate]]
                passages = passages[is_candidate]
                lower = np.searchsorted(hit_keys, shifts[bands] + self.starts[passages])
                upper = np.searchsorted(
                    hit_keys,
                    shifts[bands] + self.ends[passages] - self.rule.gram_chars,
                    "right",
                )
                meets_threshold = upper - lower >= self.bounds[passages]
                yield bands[meets_threshold], passages[meets_threshold]

    def promising_bands(
        self, texts: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (passage index, text index, first diagonal) for bands that meet the q-gram threshold."""
        buckets = _qgram_buckets(texts, self.rule.gram_chars)
        positions = np.flatnonzero(self.cell_used[buckets])
        buckets = buckets[positions]
        # Pad between texts so that no band spans two of them.
        gap = self.longest + 2 * self.strip
        padded = positions + gap * (
            Ragged(positions, np.searchsorted(positions, texts.offsets)).owners() + 1
        )
        padded_ends = texts.ends + gap * np.arange(1, len(texts) + 1)
        num_strips = padded_ends[-1] // self.strip + 2

        # Encode each shared q-gram's item, strip and offset within the item as a single integer.
        grams = np.zeros(0, np.int64)
        min_hits = self.lowest_bounds.min(axis=0)
        for hit, gram in iter_range_blocks(
            self.cell_starts[buckets], self.cell_sizes[buckets]
        ):
            offsets = self.gram_offsets[gram]
            new_keys = (
                self.gram_items[gram] * num_strips
                + (padded[hit] - offsets) // self.strip
            )
            grams = np.sort(np.concatenate([grams, new_keys * self.longest + offsets]))
            runs = run_offsets(run_start_mask(grams // self.longest))
            keys = grams[runs[:-1]] // self.longest
            counts = np.diff(runs)
            band_hits = counts + np.append(counts[1:] * (np.diff(keys) == 1), 0)

            dense = np.flatnonzero(band_hits >= min_hits[keys // num_strips])
            items, strip_indices = np.divmod(keys[dense], num_strips)
            by_band = Ragged(
                grams[concat_ranges(runs[dense], band_hits[dense])] % self.longest,
                offsets_from_sizes(band_hits[dense]),
            )
            for bands, passages in self._slide(items, by_band):
                diagonals = strip_indices[bands] * self.strip
                text_indices = np.searchsorted(padded_ends, diagonals, "right")
                passage_offsets = (
                    self.starts[passages] - self.items.starts[items[bands]]
                )
                yield passages, text_indices, diagonals + passage_offsets - gap * (
                    text_indices + 1
                )
            # Carry over bands that start within `gap` of this block's end, since later q-grams can still add hits.
            grams = grams[
                np.repeat(
                    keys % num_strips >= (padded[hit[-1]] - gap) // self.strip, counts
                )
            ]

    def align(
        self,
        texts: Ragged,
        passages: np.ndarray,
        text_indices: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and end offset of each passage's best substring match near its band.

        Edits before the first shared q-gram or after the last can shift the alignment by a strip, so four strips are
        searched. Over-budget alignments may stop early, and their reported distance is only known to exceed the budget.
        """
        sizes = self.ends[passages] - self.starts[passages]
        width = 4 * self.strip
        positions = diagonals - self.strip + np.arange(sizes.max() + width)[:, None]
        in_bounds = (positions >= texts.starts[text_indices]) & (
            positions < texts.ends[text_indices]
        )
        regions = np.where(in_bounds, texts.values.take(positions, mode="clip"), 0)
        patterns = self.items.values.take(
            self.starts[passages] + np.arange(sizes.max())[:, None], mode="clip"
        )

        edits = np.zeros((width, len(passages)), np.min_scalar_type(len(positions)))
        final, active, budgets = (
            np.full_like(edits, len(positions)),
            np.arange(len(passages)),
            self.budgets[passages],
        )
        steps = [1 << power for power in range((width - 1).bit_length())]
        for row in range(len(patterns)):
            prev_edits, edits = edits, edits + (
                regions[row : row + width] != patterns[row]
            ).view(np.uint8)
            np.minimum(edits[:-1], prev_edits[1:] + 1, out=edits[:-1])
            # Any number of consecutive insertions is a sum of these power-of-two steps.
            for step in steps:
                np.minimum(edits[step:], edits[:-step] + step, out=edits[step:])
            remaining = sizes[active] - row - 1
            final[:, active[remaining == 0]] = edits[:, remaining == 0]
            viable = np.flatnonzero(
                (remaining > 0) & (edits.min(axis=0) <= budgets[active])
            )
            if not len(viable):
                break
            if 2 * len(viable) <= len(active):
                active, edits, regions, patterns = (
                    array.take(viable, axis=-1)
                    for array in (active, edits, regions, patterns)
                )
        ends = positions[0] + sizes + final.argmin(axis=0)
        return final.min(axis=0).astype(np.int32), np.minimum(
            ends, texts.ends[text_indices]
        )

    def matches(self, texts: Ragged) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (item index, text index, edits, end offset) for the best alignments within budget.

        The same (item, text) pair may appear in more than one batch.
        """
        for bands in self.promising_bands(texts):
            for start in range(0, len(bands[0]), ALIGNMENT_BATCH_SIZE):
                passages, text_indices, diagonals = (
                    column[start : start + ALIGNMENT_BATCH_SIZE] for column in bands
                )
                edits, ends = self.align(texts, passages, text_indices, diagonals)
                if (within_budget := edits <= self.budgets[passages]).any():
                    items = self.items.owners(self.starts[passages])
                    order = np.lexsort((ends, edits, text_indices, items))
                    order = order[within_budget[order]]
                    best = order[
                        run_start_mask(items[order])
                        | run_start_mask(text_indices[order])
                    ]
                    yield items[best], text_indices[best], edits[best], ends[best]


def _chunk_benchmark(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Normalize and chunk benchmark items. Chunks overlap by one passage length, so every passage fits in a chunk."""
    normalization_table = _build_normalization_table()

    def normalize_batch(texts: Ragged) -> pa.Array:
        normalized, _ = _normalize_texts(code_points(texts), normalization_table)
        return pa.array(
            [
                raw.decode("utf-32-le").strip()
                for raw in normalized.to_binary().to_pylist()
            ],
            pa.string(),
        )

    items = benchmark.select(
        F.col("item_id").cast("long"),
        text_batch_udf(normalize_batch, "string")(null_to_empty("text")).alias("text"),
    )
    last_start = F.greatest(F.length("text") - rule.passage_chars, F.lit(0))
    stride = PASSAGES_PER_PIECE * rule.passage_chars

    def build_chunk(start: Column) -> Column:
        return F.struct(
            F.substring("text", start + 1, stride + rule.passage_chars).alias("piece"),
            (start > 0).alias("cut_before"),
            (start + stride < F.col("last")).alias("cut_after"),
        )

    starts = F.sequence(F.lit(0), "last", F.lit(stride))
    chunks = items.withColumn("last", last_start).select(
        "item_id", F.inline(F.transform(starts, build_chunk))
    )
    return chunks.where(F.length("piece") >= rule.min_chars).distinct()


def _find_matches(
    texts: DataFrame, chunk_table: pa.Table, rule: MatchRule
) -> DataFrame:
    """Search all texts for a batch of benchmark chunks and return rows with `MATCHES_SCHEMA`."""
    chunks = code_points(Ragged.from_binary(chunk_table["piece"].combine_chunks()))
    truncation_flags = (
        chunk_table["cut_before"].to_numpy(),
        chunk_table["cut_after"].to_numpy(),
    )
    item_ids = chunk_table["item_id"].combine_chunks()
    normalization_table = _build_normalization_table()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(chunks, rule, *truncation_flags)
        for batch in batches:
            for rows, text_batch in Ragged.from_binary(batch["text"]).chunks(
                FILTER_CHUNK_BYTES
            ):
                characters = code_points(text_batch)
                normalized, keep_mask = _normalize_texts(
                    characters, normalization_table
                )
                for item_indices, text_indices, edits, ends in index.matches(
                    normalized
                ):
                    keys = {
                        name: batch[name].take(rows.start + text_indices)
                        for name in ("id", "variant")
                    }
                    ends = (
                        np.flatnonzero(keep_mask)[ends - 1]
                        + 1
                        - characters.starts[text_indices]
                    )
                    yield pa.record_batch(
                        keys
                        | {
                            "item_id": item_ids.take(item_indices),
                            "end": ends,
                            "edits": edits,
                        }
                    )

    return texts.mapInArrow(search_partition, MATCHES_SCHEMA)


def _matches_by_document(
    docs: DataFrame, key: Column, text: str, benchmark: DataFrame, rule: MatchRule
) -> DataFrame:
    """Materialize each contaminated document's `key` and `matches`, keeping the best match per benchmark item."""
    texts = docs.select(key.alias("key"), null_to_empty(text).alias("text")).select(
        "key.*", "text"
    )
    chunks = save(_chunk_benchmark(benchmark, rule))
    size_in_passages = (
        chunks.agg(F.sum(F.ceil(F.length("piece") / rule.passage_chars))).first()[0]
        or 0
    )
    num_passes = math.ceil(size_in_passages / PASSAGES_PER_PASS)
    match_dfs = [empty_dataframe(docs.sparkSession, MATCHES_SCHEMA)]
    for pass_index in range(num_passes):
        chunk_table = chunks.where(
            F.pmod(F.xxhash64("item_id", "piece"), F.lit(num_passes)) == pass_index
        ).toArrow()
        if len(chunk_table):
            match_dfs.append(save(_find_matches(texts, chunk_table, rule)))
    by_item = reduce(DataFrame.unionByName, match_dfs).groupBy(
        F.struct("id", "variant").alias("key"), "item_id"
    )
    best_matches = by_item.agg(
        F.min(F.struct("item_id", "edits", "end")).alias("match")
    )
    return save(
        best_matches.groupBy("key").agg(
            F.sort_array(F.collect_list("match")).alias("matches")
        )
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Check each full text against the benchmark (`item_id`, `text`) and add `contaminated` and `matches` columns.

    `matches` has one entry per matched item: its `item_id`, the minimum `edits` to any of its passages, and the
    earliest `end` offset of such an alignment in the text, in code points. Items are sent to tasks in batches of about
    20,000 passage lengths, and each batch requires one scan of the documents.

    Null or empty texts are never flagged, and an empty benchmark flags nothing. Null items are ignored and duplicate
    items count once. IDs may be null or duplicated in either input. All rows and other columns are preserved, but
    existing `contaminated` and `matches` columns are overwritten.
    """

    def build_result(entry: Column) -> Column:
        matches = F.coalesce(entry["matches"], F.array())
        return F.struct(
            entry.isNotNull().alias("contaminated"), matches.alias("matches")
        )

    key = document_key(id_column, text)
    return join_lookup_table(
        docs, key, _matches_by_document(docs, key, text, benchmark, rule), build_result
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag and return the rest unchanged."""
    key = document_key(id_column, text)
    return anti_join_by_key(
        docs, key, _matches_by_document(docs, key, text, benchmark, rule)
    )
