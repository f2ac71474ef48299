"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Only a sample of the suffixes is ranked: those whose position, modulo a period, lies in a difference cover.
The others are sorted one bucket at a time, starting with their prefixes. For any two positions, a common shift
of less than one period maps both to sampled positions, so comparing two ranks breaks a tie of any length. Only
the text, the sample ranks and one bucket's working set are held in memory.
"""

from collections.abc import Iterator

import numpy as np

from macroledger.llm.hashing import sliding_byte_view
from macroledger.llm.ragged import run_start_mask, run_offsets

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 21
DIFFERENCE_COVER = np.array([0, 1, 6, 8, 18])
BUCKET_SUFFIXES = 1 << 16

_SAMPLED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_SHIFTS = (_SAMPLED[:, None] & _SAMPLED[None, :]).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
# Number of low-order sort key bytes that hold the compared value. The high-order bytes hold the tie group index.
_KEY_BYTES = 5


class _SuffixSortState:
    """Partially sorted suffixes. `tied` holds the unresolved indices, and `heads` marks the start of each tie group."""

    def __init__(self, prefixes: np.ndarray, suffixes: np.ndarray):
        """Sort the suffixes by at least their first `PERIOD` bytes, given the 8-byte prefix at each position."""
        keys = prefixes[suffixes].astype(np.uint64)
        order = np.argsort(keys)
        self.suffixes = suffixes[order]
        self.tied = np.arange(len(suffixes))
        self._settle(run_start_mask(keys[order]))
        for depth in range(8, PERIOD, _KEY_BYTES):
            self.refine(prefixes[self.open() + depth] >> (64 - 8 * _KEY_BYTES))

    def open(self) -> np.ndarray:
        """Return the suffixes that are still tied."""
        return self.suffixes[self.tied]

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tie group by a secondary key, given one key per tied suffix."""
        keys = (
            np.cumsum(self.heads).astype(np.uint64) << (8 * _KEY_BYTES)
        ) | keys.astype(np.uint64)
        order = np.argsort(keys, kind="stable")
        self.suffixes[self.tied] = self.open()[order]
        self._settle(run_start_mask(keys[order]))

    def _settle(self, is_run_start: np.ndarray) -> None:
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        self.tied, self.heads = self.tied[is_tied], is_run_start[is_tied]


class _SampleRanks:
    """The rank of each sampled suffix within the sample, computed by prefix doubling."""

    def __init__(self, prefixes: np.ndarray, size: int):
        sample = np.add.outer(np.arange(0, size, PERIOD), DIFFERENCE_COVER).ravel()
        sort_state = _SuffixSortState(prefixes, sample[sample < size])
        self._size = size
        self._ranks = np.zeros(len(sample), np.int32)
        stale_indices = np.arange(len(sort_state.suffixes))
        prefix_length = PERIOD
        while len(stale_indices):
            self._ranks[self._slots(sort_state.suffixes[stale_indices])] = stale_indices
            self._ranks[self._slots(sort_state.open())] = np.maximum.accumulate(
                sort_state.tied * sort_state.heads
            )
            stale_indices = sort_state.tied
            sort_state.refine(
                self.at(sort_state.open() + prefix_length) + prefix_length
            )
            prefix_length *= 2

    @staticmethod
    def _slots(positions: np.ndarray) -> np.ndarray:
        periods = positions // PERIOD
        return (
            periods * len(DIFFERENCE_COVER) + _COVER_INDEX[positions - periods * PERIOD]
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the ranks at sampled positions. Ranks past the end are negative so shorter suffixes sort first."""
        ranks = self._ranks.take(self._slots(positions), mode="clip")
        return np.where(positions < self._size, ranks, self._size - 1 - positions)


def _sort_bucket(
    prefixes: np.ndarray, suffixes: np.ndarray, ranks: _SampleRanks
) -> np.ndarray:
    """Sort suffixes by prefix, then quicksort all tie groups at once by comparing sample ranks."""
    sort_state = _SuffixSortState(prefixes, suffixes)
    while len(sort_state.tied):
        tied = sort_state.open()
        runs = run_offsets(sort_state.heads)
        pivots = np.repeat(tied[(runs[:-1] + runs[1:]) // 2], np.diff(runs))
        shifts = _SHIFTS[tied % PERIOD, pivots % PERIOD]
        sort_state.refine(
            np.sign(ranks.at(tied + shifts) - ranks.at(pivots + shifts)) + 1
        )
    return sort_state.suffixes


def sorted_buckets(
    text: np.ndarray, suffixes: np.ndarray, size: int = BUCKET_SUFFIXES
) -> Iterator[np.ndarray]:
    """Yield the suffix array for the given text positions in consecutive buckets of about `size` entries.

    Suffixes with the same 8-byte prefix share a bucket.
    """
    if not len(suffixes):
        return
    prefixes = sliding_byte_view(text, ">u8", beyond=PERIOD)
    ranks = _SampleRanks(prefixes, len(text))
    stride = max(size // 64, 1)
    splitters = np.unique(
        np.sort(prefixes[suffixes[::stride]].astype(np.uint64))[:: size // stride]
    )
    bucket_ids = np.searchsorted(splitters, prefixes[suffixes], "right").astype(
        np.min_scalar_type(len(splitters))
    )
    for bucket_id in range(len(splitters) + 1):
        if len(bucket_suffixes := suffixes[bucket_ids == bucket_id]):
            yield _sort_bucket(prefixes, bucket_suffixes, ranks)
