"""Near-duplicate detection using SimHash (Charikar, 2002) and an anchor-point similarity join (Afrati et al., 2014).

Anchors are the codewords of a covering code. Each fingerprint is replicated to every anchor within the covering
radius plus the threshold, and its nearest anchor holds the primary replica (`at_home`). Two similar fingerprints
are therefore co-located at the nearest anchor of either, and only fingerprints that share an anchor are compared.

A code over all 64 bits would need thousands of replicas, so each half is covered separately with the perfect
Hamming code of length 31. Fingerprints within Hamming distance 4 are within 2 in the first half or 1 in the second.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroledger.llm.buckets import Buckets, Records, unpack_fields
from macroledger.llm.frames import document_key, null_to_empty, save, anti_join_by_key
from macroledger.llm.ragged import BLOCK_SIZE, Ragged, iter_range_blocks, concat_ranges
from macroledger.llm.texts import text_batch_udf
from macroledger.operators.components import connected_components, min_component_labels
from macroledger.operators.hot_keys import HotKeys

SEED = 42
BUCKET_BYTES = 8 << 20

CODE_BITS = 31
COVERING_RADIUS = 1
MAX_DISTANCE = 7

# A replica stores its fingerprint XORed with its anchor, so the covered half is nearly all zeros.
REPLICA_DTYPE = np.dtype([("difference", "<u8"), ("anchor", "<u4"), ("at_home", "?")])


def _shingles(text: bytes, size: int) -> list[bytes]:
    words = text.lower().split()
    return list(
        map(
            b" ".join, zip(*(words[offset:] for offset in range(min(size, len(words)))))
        )
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, _shingles(text, shingle_words), repeat(SEED)),
        np.uint64,
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash as a long, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Text is tokenised on ASCII whitespace and only A to Z are lowercased. A shingle is `shingle_words` consecutive
    words joined by spaces, or all words of a shorter text. Every occurrence of a shingle counts. Texts with no
    words hash to 0.
    """

    def compute_fingerprints(texts: Ragged) -> pa.Array:
        fingerprint_bytes = b"".join(
            _fingerprint(text, shingle_words) for text in texts.to_binary().to_pylist()
        )
        return pa.array(np.frombuffer(fingerprint_bytes, np.int64))

    return text_batch_udf(compute_fingerprints, "long")(text)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome, the XOR of the 1-based positions of its set bits. Hamming codewords give 0."""
    syndromes = np.zeros(len(words), np.uint32)
    for bit in range(CODE_BITS):
        syndromes ^= ((words >> bit) & 1) * (bit + 1)
    return syndromes


def _expand_anchors(anchors: np.ndarray) -> np.ndarray:
    """Shift each anchor's codeword into the fingerprint half selected by the anchor's highest bit."""
    return (anchors & (2**CODE_BITS - 1)).astype(np.uint64) << (
        anchors >> CODE_BITS
    ) * 32


def decode_fingerprints(replicas: np.ndarray) -> np.ndarray:
    """Decode the fingerprint stored in each `REPLICA_DTYPE` record."""
    return replicas["difference"] ^ _expand_anchors(replicas["anchor"])


@dataclass(frozen=True)
class Covering:
    """Lookup table for one fingerprint half, mapping each syndrome to the XOR masks of all anchors in range."""

    half: int
    flips: Ragged

    @classmethod
    def of(cls, half: int, threshold: int) -> "Covering":
        """Build the lookup table for anchors within the covering radius plus `threshold`."""
        bit_combinations = (
            combinations(range(CODE_BITS), count)
            for count in range(COVERING_RADIUS + threshold + 1)
        )
        flip_masks = np.array(
            [
                sum(1 << bit for bit in bits)
                for bits in chain.from_iterable(bit_combinations)
            ],
            np.uint32,
        )
        flip_masks = flip_masks[np.argsort(_syndromes(flip_masks))]
        return cls(
            half,
            Ragged(
                flip_masks,
                np.searchsorted(_syndromes(flip_masks), np.arange(CODE_BITS + 2)),
            ),
        )

    def copies(self, fingerprints: np.ndarray) -> np.ndarray:
        """Replicate each fingerprint to all of its anchors as `REPLICA_DTYPE` records."""
        words = ((fingerprints >> (32 * self.half)) & (2**CODE_BITS - 1)).astype(
            np.uint32
        )
        syndromes = _syndromes(words)
        counts = self.flips.sizes[syndromes]
        flip_masks = self.flips.values[
            concat_ranges(self.flips.starts[syndromes], counts)
        ]
        replicas = np.empty(len(flip_masks), REPLICA_DTYPE)
        replicas["anchor"] = (
            np.repeat(words | (self.half << CODE_BITS), counts) ^ flip_masks
        )
        replicas["difference"] = np.repeat(fingerprints, counts) ^ _expand_anchors(
            replicas["anchor"]
        )
        replicas["at_home"] = np.bitwise_count(flip_masks) <= COVERING_RADIUS
        return replicas


def _replicate_to_anchors(
    nodes: pa.RecordBatch, coverings: list[Covering], at_once: int
) -> Iterator[Records]:
    fingerprints = nodes["node"].to_numpy().view(np.uint64)
    for start in range(0, len(fingerprints), at_once):
        replicas = np.concatenate(
            [
                covering.copies(fingerprints[start : start + at_once])
                for covering in coverings
            ]
        )
        yield Records(replicas["anchor"], replicas["difference"], replicas)


def _link_at_anchors(rows: pa.Table, max_distance: int) -> pa.Table:
    """Compare each replica with the primary replicas at its anchor and return the matches as a forest of components."""
    replicas = unpack_fields(rows, REPLICA_DTYPE)
    primaries = replicas[replicas["at_home"]]
    primaries = primaries[np.argsort(primaries["anchor"])]
    starts, ends = (
        np.searchsorted(primaries["anchor"], replicas["anchor"], side)
        for side in ("left", "right")
    )
    has_candidates = starts < ends
    probe_hashes = decode_fingerprints(replicas[has_candidates])
    primary_hashes = decode_fingerprints(primaries)
    nodes, probe_nodes = np.unique(probe_hashes, return_inverse=True)
    primary_nodes = np.searchsorted(nodes, primary_hashes)
    roots = np.arange(len(nodes))
    for probe_indices, primary_indices in iter_range_blocks(
        starts[has_candidates], (ends - starts)[has_candidates]
    ):
        is_match = (
            np.bitwise_count(
                probe_hashes[probe_indices] ^ primary_hashes[primary_indices]
            )
            <= max_distance
        )
        left = roots[probe_nodes[probe_indices[is_match]]]
        right = roots[primary_nodes[primary_indices[is_match]]]
        roots = min_component_labels(left, right, len(nodes))[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table(
        {
            "node": nodes[non_roots].view(np.int64),
            "other": nodes[roots[non_roots]].view(np.int64),
        }
    )


def link_fingerprints(
    nodes: DataFrame, max_distance: int, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as all pairs within `max_distance` bits.

    `nodes` must be a materialised DataFrame of distinct fingerprints in column `node`. Oversized anchor buckets
    are split, and each pair of parts is compared separately.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    thresholds = (max_distance // 2, (max_distance - 1) // 2)
    coverings = [
        Covering.of(half, threshold)
        for half, threshold in enumerate(thresholds)
        if threshold >= 0
    ]
    replication_factor = sum(covering.flips.sizes.mean() for covering in coverings)
    to_records = partial(
        _replicate_to_anchors,
        coverings=coverings,
        at_once=int(BLOCK_SIZE / replication_factor),
    )

    spark = nodes.sparkSession
    source_df = nodes.select("node")
    estimated_bytes = float(nodes.count() * replication_factor * REPLICA_DTYPE.itemsize)
    buckets = Buckets.for_volume(spark, estimated_bytes, bucket_bytes).fitted_to(
        source_df, to_records, estimated_bytes
    )
    # Replication expands each 8-byte fingerprint to kilobytes, so size the partitions by their output.
    num_partitions = max(spark.sparkContext.defaultParallelism, buckets.count // 16)
    packed_df = buckets.deal(source_df.repartition(num_partitions, "node"), to_records)
    paired_df = packed_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    paired_df = paired_df.where(
        (F.col("partner") != F.col("part")) | (F.col("parts") == 1)
    )
    paired_df = paired_df.withColumns(
        {"part": F.least("part", "partner"), "partner": F.greatest("part", "partner")}
    )
    groups = paired_df.groupBy("bucket", "part", "partner")
    return groups.applyInArrow(
        lambda rows: _link_at_anchors(rows, max_distance), "node long, other long"
    ).distinct()


def _with_component_min_key(
    df: DataFrame, max_distance: int, bucket_bytes: int
) -> DataFrame:
    """Add each component's minimum key as `first` to a materialised DataFrame of `key` and fingerprint (`node`)."""
    nodes_df = save(
        df.groupBy("node").agg(F.min("key").alias("first"), F.count("*").alias("rows"))
    )
    edges_df = save(link_fingerprints(nodes_df, max_distance, bucket_bytes))
    membership_df = save(connected_components(nodes_df, edges_df))
    components_df = save(
        membership_df.groupBy("component").agg(
            F.min("first").alias("first"), F.count("*").alias("nodes")
        )
    )
    min_keys_df = HotKeys.of(components_df, "component", "nodes").join(
        membership_df.drop("first"), components_df, F.col("node")
    )
    return HotKeys.of(nodes_df, "node", "rows").join(
        df, min_keys_df.select("node", "first"), F.col("key")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints match when their Hamming distance is at most `max_distance`. They are deduplicated first, so
    exact duplicates add no comparisons. `bucket_bytes` bounds per-task memory and does not affect the result.

    Null texts and texts with no words have fingerprint 0 and are matched normally. Duplicate rows each produce
    an output row. Sharing an id does not connect rows, and a component with only null ids has a null
    `component_id`. Other columns are not read.
    """
    fingerprint = simhash(null_to_empty(text), shingle_words)
    fingerprints_df = save(
        docs.select(F.col(id_column).alias("key"), fingerprint.alias("node"))
    )
    grouped_df = _with_component_min_key(fingerprints_df, max_distance, bucket_bytes)
    return grouped_df.select("key", "node", "first").toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each `group_near_duplicates` component, preserving all columns.

    Null ids sort last, and ties are broken by the hash of the text. Rows with the same id and text are treated
    as one document and are kept or dropped together.
    """
    key = document_key(id_column, text)
    fingerprints_df = save(
        docs.select(
            key.alias("key"), simhash(null_to_empty(text), shingle_words).alias("node")
        )
    )
    duplicates_df = _with_component_min_key(
        fingerprints_df, max_distance, BUCKET_BYTES
    ).where(F.col("key") != F.col("first"))
    return anti_join_by_key(docs, key, save(duplicates_df.select("key").distinct()))
