"""Ragged arrays: variable-length sequences in one flat NumPy array, used to process batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_SIZE = 1 << 19


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated sequences with the given sizes, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = offsets_from_sizes(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_range_blocks(
    starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (range indices, values) for the concatenated integer ranges, in blocks of at most `BLOCK_SIZE`."""
    offsets = offsets_from_sizes(sizes)
    shifts = starts - offsets[:-1]
    for low in range(0, offsets[-1], BLOCK_SIZE):
        high = min(low + BLOCK_SIZE, offsets[-1])
        first, last = np.searchsorted(offsets, [low, high - 1], "right") - 1
        range_indices = np.repeat(
            np.arange(first, last + 1),
            np.diff(np.clip(offsets[first : last + 2], low, high)),
        )
        yield range_indices, np.arange(low, high) + shifts[range_indices]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a run-start mask to run offsets, followed by the total length."""
    return np.flatnonzero(np.append(is_run_start, True))


@dataclass(frozen=True)
class Ragged:
    """A ragged array where sequence i is `values[offsets[i]:offsets[i + 1]]`. Offsets run from 0 to `len(values)`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: np.dtype = np.uint8) -> "Ragged":
        """Build a ragged array from the bytes of an Arrow string or binary column. Nulls become empty sequences."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary column with one entry per sequence."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self, values: pa.Array | None = None) -> pa.Array:
        """Convert to an Arrow list column, using `values` in place of `self.values` if given."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()),
            self.values if values is None else values,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each sequence."""
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end offset of each sequence."""
        return self.offsets[1:]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray | None = None) -> np.ndarray:
        """Return the index of the sequence containing each position. Defaults to all positions."""
        if positions is None:
            return np.repeat(np.arange(len(self)), self.sizes)
        return np.searchsorted(self.offsets, positions, "right") - 1

    def reduce(self, values: np.ndarray, operation: np.ufunc = np.add) -> np.ndarray:
        """Aggregate `values`, aligned with `self.values`, by sequence. Empty sequences reduce to zero."""
        non_empty = self.sizes > 0
        result = np.zeros(
            (len(self), *values.shape[1:]),
            np.int64 if values.dtype == bool else values.dtype,
        )
        result[non_empty] = operation.reduceat(
            values, self.starts[non_empty], dtype=result.dtype
        )
        return result

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values within each sequence by a boolean mask."""
        return Ragged(self.values[mask], offsets_from_sizes(self.reduce(mask)))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select sequences by index, in the given order."""
        return Ragged.from_binary(self.to_binary().take(indices), self.values.dtype)

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return the distinct sequences and each original sequence's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            Ragged.from_binary(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def chunks(self, size: int) -> Iterator[tuple[slice, "Ragged"]]:
        """Yield (slice, chunk) pairs of whole sequences, with at most `size` values unless one sequence is longer."""
        start = 0
        while start < len(self):
            stop = max(
                start + 1,
                np.searchsorted(self.offsets, self.offsets[start] + size, "right") - 1,
            )
            offsets = self.offsets[start : stop + 1]
            yield slice(start, stop), Ragged(
                self.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            start = stop
