"""Vectorised 64-bit hashing."""

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64 mixing so that each output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + GOLDEN
    mixed = (mixed ^ (mixed >> 30)) * MIX_1
    mixed = (mixed ^ (mixed >> 27)) * MIX_2
    return mixed ^ (mixed >> 31)


def sliding_byte_view(data: np.ndarray, dtype: str, beyond: int = 0) -> np.ndarray:
    """Return a zero-padded view with one `dtype` value per byte offset, including `beyond` offsets past the end."""
    padded = np.concatenate(
        [data, np.zeros(np.dtype(dtype).itemsize + beyond, np.uint8)]
    )
    return np.ndarray(len(data) + beyond, dtype, padded, strides=(1,))


def slice_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte slice. Slices of up to 16 bytes, which covers most words, use a vectorised fast path."""
    words = sliding_byte_view(data, "<u8", beyond=8)
    head = words[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
    tail = words[starts + 8] & _LOW_BYTE_MASKS.take(sizes - 8, mode="clip")
    hashes = mix_bits((mix_bits(head) + sizes.astype(np.uint64) * GOLDEN) ^ tail)
    long_indices = np.flatnonzero(sizes > 16)
    buffer = data.tobytes()
    slices = zip(starts[long_indices].tolist(), sizes[long_indices].tolist())
    hashes[long_indices] = [
        xxhash.xxh3_64_intdigest(buffer[start : start + size]) for start, size in slices
    ]
    return hashes


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` bytes. Only the high bits of each hash are well mixed."""
    count = max(len(data) - width + 1, 0)
    words = sliding_byte_view(data, "<u8").copy()
    if width < 8:
        words &= _LOW_BYTE_MASKS[width]
    hashes = words[:count] * GOLDEN
    for offset in range(8, width, 8):
        hashes ^= words[min(offset, width - 8) :][:count]
        hashes *= MIX_1
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
