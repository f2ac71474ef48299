"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed with SQL functions alone."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 64
BITS_PER_KEY = 16
NUM_HASHES = 4
MAX_BLOCKS = 1 << 18


def _block(hashed: Column, blocks: int) -> Column:
    return (F.shiftrightunsigned(hashed, 32) % blocks).cast("int")


def _bit_mask(hashed: Column) -> Column:
    places = (
        F.shiftrightunsigned(hashed, 6 * probe).bitwiseAND(BLOCK_BITS - 1)
        for probe in range(NUM_HASHES)
    )
    one = F.lit(1).cast("long")
    return reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, place.cast("int")) for place in places),
    )


@dataclass(frozen=True)
class BloomFilter:
    """All bits of a key lie in one 64-bit block, so a probe is one look-up and one comparison."""

    blocks: list[int]

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, count: int, max_blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """The filter of the keys in about `count` rows.

        It travels with the tasks, and so never has more than `max_blocks` blocks, by default 2 MB. That
        passes 0.5 % of other keys for a million listed ones, and a larger share for more.
        """
        blocks = [0] * min(
            max(math.ceil(count * BITS_PER_KEY / BLOCK_BITS), 1), max_blocks
        )
        hashed = F.xxhash64(key)
        for block, bits in (
            rows.groupBy(_block(hashed, len(blocks)))
            .agg(F.bit_or(_bit_mask(hashed)))
            .collect()
        ):
            blocks[block] = bits
        return cls(blocks)

    def might_contain(self, key: Column) -> Column:
        """True for every listed key and for a few others. The key must have the type of the listed ones."""
        # One string reaches the JVM much faster than many numbers, and Catalyst folds it into an array.
        blocks = F.split(F.lit(",".join(map(str, self.blocks))), ",").cast(
            "array<bigint>"
        )
        hashed = F.xxhash64(key)
        return (
            F.bitwise_not(F.get(blocks, _block(hashed, len(self.blocks)))).bitwiseAND(
                _bit_mask(hashed)
            )
            == 0
        )
