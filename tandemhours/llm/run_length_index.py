"""A run-length compressed Burrows-Wheeler transform (BWT) index of one shard of text.

The BWT of repetitive text consists of a few long runs. The index stores each run's symbol and
length, and samples the suffix array only at run boundaries. That is enough to recover each suffix's
lexicographic predecessor and their longest common prefix (LCP). See Gagie, Navarro and
Prezza, "Fully functional suffix trees and optimal text searching in BWT-runs bounded space" (2020).
"""

from dataclasses import dataclass

import numpy as np

from tandemhours.llm.support.arrays import sliding_uint64, run_start_mask

END_SENTINEL = -1
_INITIAL_PREFIX_BYTES = 7


@dataclass(frozen=True)
class RunLengthIndex:
    """The run-length encoded BWT of ``text``, which ends with the smallest symbol, ``END_SENTINEL``."""

    text: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    """Suffix array value at the first row of each run."""
    last_samples: np.ndarray

    @classmethod
    def build(cls, data: bytes) -> "RunLengthIndex":
        """Index arbitrary bytes. The full suffix array is discarded once the runs are sampled."""
        text = np.append(np.frombuffer(data, np.uint8), np.int16(END_SENTINEL))
        suffix_array = build_suffix_array(data)
        bwt = text[suffix_array - 1]
        run_starts = np.flatnonzero(run_start_mask(bwt))
        lengths = np.diff(run_starts, append=len(text))
        run_ends = run_starts + lengths - 1
        return cls(
            text,
            bwt[run_starts],
            lengths,
            suffix_array[run_starts],
            suffix_array[run_ends],
        )

    def matching_statistics(self, cap: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's lexicographic predecessor and their LCP length, limited to ``cap``.

        The text is processed from right to left. While a suffix's row is inside a run, the previous
        row has the same symbol, so the LCP grows by one. At a run's first row the predecessor jumps
        to the sampled end of the previous run of that symbol. Text is compared only at these jumps.
        """
        symbol_order = np.argsort(self.symbols, kind="stable")
        jump_positions = self.first_samples[symbol_order[1:]] - 1
        predecessors = (self.last_samples[symbol_order[:-1]] - 1) % len(self.text)
        text_order = np.argsort(jump_positions)
        jump_positions = jump_positions[text_order]
        predecessors = predecessors[text_order]
        jump_lcps = self._common_lengths(jump_positions, predecessors, cap)

        gap_sizes = np.diff(jump_positions, prepend=-1)
        distances = np.repeat(jump_positions, gap_sizes) - np.arange(len(self.text) - 1)
        lcps = np.minimum(np.repeat(jump_lcps, gap_sizes) + distances, cap)
        return np.repeat(predecessors, gap_sizes) - distances, lcps

    def repeated_windows(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Filter the ascending ``starts`` to those whose window also occurs at an earlier start.

        Identical windows of ``length`` bytes are adjacent in suffix order, so following their
        predecessor links leads to a common root.
        """
        predecessors, lcps = self.matching_statistics(length)
        roots = np.where(lcps == length, predecessors, np.arange(len(predecessors)))
        active = np.flatnonzero(lcps == length)
        while active.size:
            next_roots = roots[roots[active]]
            changed = next_roots != roots[active]
            roots[active] = next_roots
            active = active[changed]
        group_ids = roots[starts]
        earliest = np.full(len(roots), len(roots))
        np.minimum.at(earliest, group_ids, starts)
        return starts[earliest[group_ids] < starts]

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, cap: int
    ) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        matching = np.arange(len(left))
        for offset in range(cap):
            is_equal = (
                self.text[left[matching] + offset]
                == self.text[right[matching] + offset]
            )
            matching = matching[is_equal]
            lengths[matching] = offset + 1
        return lengths


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order, with the empty suffix first.

    Suffixes are sorted by their leading bytes and then refined by prefix doubling. Each pass
    processes only the rows that are still tied.
    """
    size = len(data) + 1
    rows = np.arange(size)
    prefix_lengths = np.minimum(rows[::-1], _INITIAL_PREFIX_BYTES).astype(np.uint64)
    keys = sliding_uint64(data).byteswap() >> 8 << 8 | prefix_lengths
    suffix_array = np.argsort(keys)
    suffixes, keys = suffix_array, keys[suffix_array]
    ranks = np.empty(size, np.int32)
    depth = _INITIAL_PREFIX_BYTES
    while True:
        is_boundary = run_start_mask(keys)
        group_ranks = np.maximum.accumulate(rows * is_boundary)
        ranks[suffixes] = group_ranks
        is_boundary[:-1] &= is_boundary[1:]
        tied = np.flatnonzero(~is_boundary)
        if not tied.size:
            return suffix_array
        rows, suffixes = rows[tied], suffixes[tied]
        keys = group_ranks[tied] * size + ranks[depth:].take(suffixes)
        key_order = np.argsort(keys, kind="stable")
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        depth = 2 * depth
        suffix_array[rows] = suffixes
