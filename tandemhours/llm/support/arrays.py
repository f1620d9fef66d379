"""Vectorized hashing and ragged array helpers. Hashes are deterministic across processes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if long_spans.size:
        counts = (lengths[long_spans] - 1) // 8
        span_indices, chunk_indices = ragged_range(counts)
        span_indices = long_spans[span_indices]
        offsets = 8 * chunk_indices + 8
        chunks = windows[starts[span_indices] + offsets]
        chunks &= LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
        chunks += offsets.astype(np.uint64) * GOLDEN_GAMMA
        hashes[long_spans] += np.add.reduceat(
            mix64(chunks), lengths_to_offsets(counts)[:-1]
        )
    return hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(counts)[row_indices],
    )


def ragged_batches(
    counts: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``ragged_range`` in batches of about ``batch_size`` pairs, never splitting a row."""
    batch_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(counts)[:-1] // batch_size)
    )
    for start, end in pairwise([*batch_starts, len(counts)]):
        row_indices, positions = ragged_range(counts[start:end])
        yield start + row_indices, positions


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))
