"""Pack many small records into compressed rows and hash-partition them into buckets that fit in task memory."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.llm.frames import save
from macroledger.llm.hashing import mix_bits
from macroledger.llm.ragged import Ragged, run_start_mask, run_offsets

PACKED_SCHEMA = (
    "bucket long, part long, parts long, bytes long, fields binary, payload binary"
)

BUCKET_SKEW_FACTOR = 1.5
MAX_SPLIT_BUCKETS = 1 << 20
MIN_SAMPLE_FRACTION = 1 / 32
MIN_SAMPLE_BYTES = 4 << 20


class Records(NamedTuple):
    """A batch of records. `keys` determine the bucket, and `salts` determine the part within a split bucket."""

    keys: np.ndarray
    salts: np.ndarray
    fields: np.ndarray
    payloads: Ragged | None = None


ToRecords = Callable[[pa.RecordBatch], Iterator[Records]]


@dataclass(frozen=True)
class Buckets:
    """A bucketing plan: the bucket count, the target bytes per bucket, and the part count of each split bucket."""

    count: int
    capacity: int
    split: dict[int, int] = field(default_factory=dict)

    @classmethod
    def for_volume(
        cls, spark: SparkSession, total_bytes: float, capacity: int
    ) -> "Buckets":
        """Plan unsplit buckets of about `capacity` bytes for `total_bytes` of records, with enough to use all cores."""
        return cls(
            max(
                math.ceil(total_bytes / capacity),
                2 * spark.sparkContext.defaultParallelism,
            ),
            capacity,
        )

    def fitted_to(
        self, df: DataFrame, to_records: ToRecords, total_bytes: float
    ) -> "Buckets":
        """Return a copy of the plan that splits the buckets skewed by hot keys, given `total_bytes` of records.

        Skew is estimated by sampling, as in range partitioning, which affects record placement but never which
        records are output. Only the largest `MAX_SPLIT_BUCKETS` buckets are split, which bounds the plan's size.
        Any other bucket holds less than a millionth of the data.
        """
        if total_bytes <= BUCKET_SKEW_FACTOR * self.capacity:
            return replace(self, split={})
        sample = df.sample(
            min(max(MIN_SAMPLE_BYTES / total_bytes, MIN_SAMPLE_FRACTION), 1.0), seed=0
        )
        bucket_sizes = save(
            self.deal(sample, to_records)
            .groupBy("bucket")
            .agg(F.sum("bytes").alias("bytes"))
        )
        load_factor = (
            F.col("bytes")
            / bucket_sizes.agg(F.sum("bytes")).scalar()
            * (total_bytes / self.capacity)
        )
        skewed = bucket_sizes.select("bucket", load_factor.alias("fill")).where(
            F.col("fill") > BUCKET_SKEW_FACTOR
        )
        most_skewed = (
            skewed.orderBy(F.desc("fill"), "bucket").limit(MAX_SPLIT_BUCKETS).collect()
        )
        return replace(
            self, split={row.bucket: math.ceil(row.fill) for row in most_skewed}
        )

    def deal(self, df: DataFrame, to_records: ToRecords) -> DataFrame:
        """Pack the records from `df` into rows to group by `bucket` and `part`. `parts` is the bucket's part count."""
        # Append a sentinel after the last bucket to keep binary search results in bounds.
        split_table = np.array(sorted([*self.split.items(), (self.count, 1)])).T.copy()
        num_buckets = self.count

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _pack_records(records, num_buckets, split_table)
                    for records in to_records(batch)
                    if len(records.keys)
                )

        return df.mapInArrow(pack_batches, PACKED_SCHEMA)


def _pack_records(
    records: Records, num_buckets: int, split_table: np.ndarray
) -> pa.RecordBatch:
    bucket_ids = (mix_bits(records.keys) % num_buckets).astype(np.int64)
    candidate_ids, part_counts = split_table[
        :, np.searchsorted(split_table[0], bucket_ids)
    ]
    part_counts[candidate_ids != bucket_ids] = 1
    part_ids = (mix_bits(records.salts) >> 1).astype(np.int64) % part_counts
    group_keys = part_ids * num_buckets + bucket_ids
    order = np.argsort(
        group_keys.astype(np.min_scalar_type(group_keys.max())), kind="stable"
    )
    offsets = run_offsets(run_start_mask(group_keys[order]))
    first_indices = order[offsets[:-1]]

    compress = zstandard.ZstdCompressor(level=1).compress
    # Transpose so that each byte position of each field is contiguous across records, which compresses better.
    matrix = records.fields.view(np.uint8).reshape(len(order), -1).take(order, axis=0)
    fields = [compress(matrix[start:end].T.copy()) for start, end in pairwise(offsets)]
    sizes = np.diff(offsets) * records.fields.itemsize
    payloads = [None] * len(first_indices)
    if records.payloads is not None:
        ordered = records.payloads.take(order)
        payloads = [
            compress(ordered.values[start:end])
            for start, end in pairwise(ordered.offsets[offsets])
        ]
        sizes += np.diff(ordered.offsets[offsets])
    return pa.record_batch(
        {
            "bucket": bucket_ids[first_indices],
            "part": part_ids[first_indices],
            "parts": part_counts[first_indices],
            "bytes": sizes,
            "fields": pa.array(fields, pa.binary()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _decompress_column(column: pa.ChunkedArray) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    return [
        np.frombuffer(decompress(compressed), np.uint8)
        for compressed in column.to_pylist()
    ]


def unpack_fields(packed_rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress the record fields in packed rows into an array of `dtype`."""
    matrices = [
        data.reshape(dtype.itemsize, -1).T
        for data in _decompress_column(packed_rows["fields"])
    ]
    return np.concatenate([matrix.copy() for matrix in matrices], axis=None).view(dtype)


def unpack_payloads(packed_rows: pa.Table) -> np.ndarray:
    """Decompress and concatenate the record payloads in packed rows."""
    return np.concatenate(_decompress_column(packed_rows["payload"]))


def is_split_bucket(packed_rows: pa.Table) -> bool:
    """Check whether a group of packed rows belongs to a bucket that was split into multiple parts."""
    return packed_rows["parts"][0].as_py() > 1
