"""Word shingles and their b-bit MinHash signatures.

Only the lowest bits of each MinHash value are stored, so a signature of 256 values takes 64 bytes
and two signatures are compared by XOR and popcount. Different values then collide with probability
1/2^b, which the estimate corrects for. See Li and König, "b-bit minwise hashing" (2010).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import sqrt

import numpy as np

from tandemhours.llm.support.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    sorted_unique,
    hash_spans,
)


@dataclass(frozen=True)
class MinHashConfig:
    """What makes two texts near duplicates, and how candidates are found.

    With the defaults, a pair at exactly 75% shares no band about once in a million, and a pair at
    80% twice in a billion.
    """

    shingle_words: int = 5
    percent: int = 75
    """Minimum Jaccard similarity, in percent, for two shingle sets to be near duplicates."""
    permutations: int = 256
    bits: int = 2
    bands: int = 50
    band_rows: int = 5
    tolerance: float = 6.0
    """Number of standard errors an estimate may fall below the threshold before it is pruned."""

    def __post_init__(self):
        if self.permutations % 64 or self.bands * self.band_rows > self.permutations:
            raise ValueError(
                "permutations must be a multiple of 64 and cover all bands"
            )

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Words are split on ASCII whitespace and only A to Z are lower-cased. A text shorter than
        one shingle produces a single shingle of all its words. A text without words produces none.
        """
        data = b" ".join([b"", *texts, b""]).lower()
        byte_values = np.frombuffer(data, np.uint8)
        is_space = (byte_values == 0x20) | (
            (byte_values >= 0x09) & (byte_values <= 0x0D)
        )
        word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = word_boundaries[0::2]
        ends = word_boundaries[1::2]
        text_offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )

        # Pad each text with zeros so that its last shingle cannot extend into the next text.
        padding = self.shingle_words - 1
        word_counts = np.diff(text_offsets)
        word_hashes = np.insert(
            hash_spans(data, starts, ends), np.repeat(text_offsets[1:], padding), 0
        )
        shingles = np.zeros(max(len(word_hashes) - padding, 0), np.uint64)
        for shift in range(self.shingle_words):
            shingles *= GOLDEN_GAMMA
            shingles += word_hashes[shift : shift + len(shingles)]
        shingles = mix64(shingles)
        offsets = lengths_to_offsets(word_counts + padding)
        sizes = np.maximum(word_counts - padding, word_counts > 0)
        return [
            sorted_unique(shingles[offset : offset + size])
            for offset, size in zip(offsets, sizes)
        ]

    def minima(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row per set containing its rehashed minimum under each permutation."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty]
        seeds = mix64(np.arange(self.permutations))
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        hashes = np.concatenate(shingle_sets).astype(np.uint32) | 1
        permuted = np.empty_like(hashes)
        min_hashes = np.zeros((self.permutations, len(shingle_sets)), np.uint32)
        for row, multiplier in zip(min_hashes, seeds.astype(np.uint32) | 1):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, permuted), starts
            )
        return mix64(np.ascontiguousarray(min_hashes.T) + seeds)

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return one LSH key per set and band. Sets that share a key are candidates."""
        band_values = min_hashes[:, : self.bands * self.band_rows]
        return (
            band_values.reshape(len(min_hashes), self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, min_hashes: np.ndarray) -> list[bytes]:
        """Pack the low bits of each row of MinHash values into bit planes."""
        low_bytes = min_hashes.astype(np.uint8)
        planes = [np.packbits(low_bytes >> bit & 1, axis=1) for bit in range(self.bits)]
        return [row.tobytes() for row in np.hstack(planes)]

    def unpack(self, signatures: Sequence[bytes]) -> np.ndarray:
        """Unpack signatures into 64-bit words, indexed by set and bit plane."""
        words = np.frombuffer(b"".join(signatures), np.uint64)
        return words.reshape(len(signatures), self.bits, self.permutations // 64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from unpacked signatures, correcting for collisions."""
        mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=-2)).sum(
            axis=-1
        )
        collision_prob = 0.5**self.bits
        return (1 - mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )

    @property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a pair to qualify for exact comparison."""
        similarity = self.percent / 100
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * similarity
        std_error = sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return similarity - self.tolerance * std_error


def parity_bits(shingles: np.ndarray) -> bytes:
    """Hash shingles into at least twice as many bins and return the parity of each bin's count.

    The Hamming distance between two sketches is a guaranteed lower bound on the size of the sets'
    symmetric difference, not an estimate.
    """
    num_bins = max(1 << (2 * len(shingles)).bit_length(), 64)
    counts = np.bincount(shingles.view(np.int64) & (num_bins - 1), minlength=num_bins)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


class ParitySketches:
    """A batch of ``parity_bits`` sketches. The wider of a pair is XOR-folded before comparison."""

    def __init__(self, parities: Sequence[bytes]):
        self._words = np.frombuffer(b"".join(parities), np.uint64)
        self._widths = np.array([len(sketch) // 8 for sketch in parities])
        self._folded: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def least_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a lower bound on the symmetric difference size for each pair of set indices."""
        widths = np.minimum(self._widths[left], self._widths[right])
        lower_bounds = np.empty(len(widths), np.int64)
        for width in sorted_unique(widths).tolist():
            (rows, bits), mask = self._fold(width), widths == width
            diff_bits = bits.take(rows[left[mask]], 0) ^ bits.take(rows[right[mask]], 0)
            lower_bounds[mask] = np.bitwise_count(diff_bits).sum(axis=1)
        return lower_bounds

    def _fold(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        if width not in self._folded:
            is_wide = self._widths >= width
            slices = self._words[is_wide.repeat(self._widths)].reshape(-1, width)
            bits = np.bitwise_xor.reduceat(
                slices, lengths_to_offsets(self._widths[is_wide] // width)[:-1]
            )
            self._folded[width] = np.cumsum(is_wide) - 1, bits
        return self._folded[width]
