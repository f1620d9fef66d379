"""Locate the n-th unit of a text using a Fenwick tree over fixed-size byte blocks.

Units are code points, words or lines, all of which have variable width in UTF-8. The tree stores
the number of units and code points that start in each block. A tree search finds the block in which
a unit starts while accumulating the preceding code point count, so only that block is scanned.
See Fenwick, "A new data structure for cumulative frequency tables" (1994).
"""

from collections.abc import Callable, Sequence

import numpy as np

from tandemhours.llm.support.arrays import lengths_to_offsets
from tandemhours.llm.support.utf8 import opens_character

TEXT_BLOCK_BYTES = 256


def _word_start_mask(data: bytes) -> np.ndarray:
    values = np.frombuffer(data, np.uint8)
    is_space = (values == 0x20) | ((values >= 0x09) & (values <= 0x0D))
    return ~is_space & np.roll(is_space, 1)


def _line_start_mask(data: bytes) -> np.ndarray:
    return np.roll(np.frombuffer(data, np.uint8) == 0x0A, 1)


# Functions that mark the start bytes of each unit type; a text's first byte is marked separately.
# A word includes its trailing ASCII whitespace, and a line includes its line feed.
UNIT_START_MASKS: dict[str, Callable[[bytes], np.ndarray]] = {
    "code_point": opens_character,
    "word": _word_start_mask,
    "line": _line_start_mask,
}


class FenwickTree:
    """Prefix sums over a table of counts. All methods are vectorised over an array of queries."""

    def __init__(self, counts: np.ndarray):
        # Node i (1-based) stores the sum of the lowbit(i) rows ending at row i.
        self._nodes = np.zeros((len(counts) + 1, counts.shape[1]), np.int64)
        self._nodes[1:] = counts
        self._steps = [1 << level for level in range(len(counts).bit_length())]
        for step in self._steps:
            parents = self._nodes[2 * step :: 2 * step]
            parents += self._nodes[step :: 2 * step][: len(parents)]

    def totals_before(self, rows: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums at each of the given rows."""
        totals = np.zeros((len(rows), self._nodes.shape[1]), np.int64)
        while rows.any():
            totals += self._nodes[rows]
            rows = rows & (rows - 1)
        return totals

    def descend(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the first row at which the first column's running total exceeds each target.

        Returns the rows and their exclusive prefix sums. Uses binary lifting: the step size halves
        on each iteration, and a step is taken only if the total stays within the target.
        """
        rows = np.zeros(len(targets), np.int64)
        totals = np.zeros((len(targets), self._nodes.shape[1]), np.int64)
        for step in reversed(self._steps):
            next_totals = totals + self._nodes.take(rows + step, axis=0, mode="clip")
            can_advance = (rows + step < len(self._nodes)) & (
                next_totals[:, 0] <= targets
            )
            rows[can_advance] += step
            totals[can_advance] = next_totals[can_advance]
        return rows, totals


class TextUnitIndex:
    """An index of unit offsets in concatenated texts, backed by a single Fenwick tree."""

    def __init__(
        self, texts: Sequence[bytes], unit: str, block_bytes: int = TEXT_BLOCK_BYTES
    ):
        self.bounds = lengths_to_offsets([len(text) for text in texts])
        """The start byte offset of each text, followed by the end offset of the last."""
        end = int(self.bounds[-1])
        # The end offset acts as a sentinel unit, so a split after the last unit is no special case.
        self.data = b"".join([*texts, bytes(block_bytes - end % block_bytes)])
        start_masks = np.stack(
            [UNIT_START_MASKS[unit](self.data), opens_character(self.data)]
        )
        start_masks[:, self.bounds] = True
        self._marks = start_masks.reshape(2, -1, block_bytes)
        self._tree = FenwickTree(self._marks.sum(axis=2).T)

        blocks, offsets = np.divmod(self.bounds, block_bytes)
        self._before = self._tree.totals_before(blocks) + self._counts_within(
            blocks, offsets
        )
        self.unit_counts = np.diff(self._before[:, 0])

    def locate(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position after the given number of units in each text.

        Positions are returned as byte offsets into ``data`` and code point offsets into the text.
        """
        targets = self._before[:-1, 0] + units
        blocks, totals = self._tree.descend(targets)
        exceeds_target = (
            self._marks[0, blocks].cumsum(axis=1) > (targets - totals[:, 0])[:, None]
        )
        offsets = exceeds_target.argmax(axis=1)
        code_points = totals[:, 1] + self._counts_within(blocks, offsets)[:, 1]
        return (
            blocks * self._marks.shape[2] + offsets,
            code_points - self._before[:-1, 1],
        )

    def _counts_within(self, blocks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_before_offset = np.arange(self._marks.shape[2]) < offsets[:, None]
        return (self._marks[:, blocks] & is_before_offset).sum(axis=2).T
