"""An inverted index from 64-bit hashes to posting lists, with vectorized lookups."""

from collections.abc import Iterator

import numpy as np

from tandemhours.llm.support.arrays import run_start_mask, ragged_batches

MATCHES_AT_ONCE = 1 << 14


class InvertedIndex:
    """Maps each key to its values, given parallel ``keys`` and ``values``. Keys may repeat."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        keys, self._values = keys[order], values[order]
        run_starts = np.flatnonzero(run_start_mask(keys))
        self._keys = keys[run_starts]
        self._bounds = np.append(run_starts, len(keys))
        # Most lookups miss, so prefilter on the leading bits to avoid a binary search.
        bits = min(max((16 * len(keys)).bit_length(), 19), 24)
        self._shift = 64 - bits
        self._filter = np.zeros(1 << bits, bool)
        self._filter[self._keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matching hashes and the indices of their keys."""
        candidates = np.flatnonzero(
            self._filter.take((hashes >> self._shift).view(np.int64))
        )
        # Search in ascending order for better CPU cache locality on a large index.
        order = np.argsort(hashes[candidates])
        key_ids = np.empty_like(candidates)
        key_ids[order] = self._keys.searchsorted(hashes[candidates[order]], "right") - 1
        is_match = self._keys[key_ids] == hashes[candidates]
        return candidates[is_match], key_ids[is_match]

    def matches(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (hash position, value) matches, batched to limit memory use on hot keys."""
        positions, key_ids = self.find(hashes)
        starts = self._bounds[key_ids]
        for hits, offsets in ragged_batches(
            self._bounds[key_ids + 1] - starts, MATCHES_AT_ONCE
        ):
            yield positions[hits], self._values[starts[hits] + offsets]
