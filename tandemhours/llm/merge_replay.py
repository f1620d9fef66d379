"""Vectorised BPE merging over a batch of words.

A standard encoder repeatedly scans one word for its best pair. Here all words are stored in a
single linked list of tokens, with an inverted index of the positions of each token pair. Merges
are processed in rank order. Each is applied at all its positions in one step, and only the adjacent
pairs are reindexed.
"""

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tandemhours.llm.support.arrays import (
    lengths_to_offsets,
    run_start_mask,
    sorted_unique,
)

# Sentinel for a word separator, a token removed by a merge, or a pair that cannot be merged.
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Lookup from token pairs to merged tokens. A token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, merged_ids = np.array(
            [*merges, (_NO_MERGE << 32 | _NO_MERGE, _NO_MERGE)]
        ).T.copy()
        self._formed = merged_ids.astype(np.int32)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or ``_NO_MERGE`` (above all ranks) if it has none."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._formed[indices], _NO_MERGE
        )


def replay_merges(words: pa.Array, table: MergeTable) -> pa.LargeListArray:
    """Tokenise each word, equivalent to repeatedly merging its lowest-ranked, leftmost pair."""
    return _MergeState(words, table).run()


class _MergeState:
    """Linked list of tokens with one node per byte and a separator before and after each word."""

    def __init__(self, words: pa.Array, table: MergeTable):
        self._table = table
        self._gaps = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
        size = self._gaps[-1] + 1
        is_byte = np.ones(size, bool)
        is_byte[self._gaps] = False
        self._words = np.cumsum(~is_byte, dtype=np.int32)
        self._tokens = np.full(size, _NO_MERGE, np.int32)
        self._tokens[is_byte] = table.byte_ids[
            np.frombuffer(b"".join(words.tolist()), np.uint8)
        ]
        positions = np.arange(size, dtype=np.int32)
        self._preceding = positions - 1
        self._following = positions + 1

        # The index maps each rank to pair positions. Entries invalidated by a merge stay in the
        # index, and ``_pair_ranks`` is used to detect them as stale.
        self._index: dict[int, list[np.ndarray]] = {}
        self._waiting_ranks: list[int] = []
        self._pair_ranks = np.full(size, _NO_MERGE, np.int32)
        self._post(positions[:-1][is_byte[:-1] & is_byte[1:]])

    def run(self) -> pa.LargeListArray:
        while self._waiting_ranks:
            rank = heapq.heappop(self._waiting_ranks)
            postings = np.concatenate(self._index.pop(rank))
            if (positions := postings[self._pair_ranks[postings] == rank]).size:
                self._merge(self._due(sorted_unique(positions), rank), rank)
        token_positions = np.flatnonzero(self._tokens != _NO_MERGE)
        offsets = np.searchsorted(token_positions, self._gaps)
        return pa.LargeListArray.from_arrays(offsets, self._tokens[token_positions])

    def _post(self, positions: np.ndarray) -> None:
        """Index the pairs that start at the given positions."""
        ranks = self._table.rank_of(
            self._tokens[positions], self._tokens[self._following[positions]]
        )
        self._pair_ranks[positions] = ranks
        order = np.argsort(ranks)[: np.count_nonzero(ranks != _NO_MERGE)]
        positions, ranks = positions[order], ranks[order]
        run_starts = np.flatnonzero(run_start_mask(ranks))
        spans = pairwise([*run_starts.tolist(), len(positions)])
        for rank, (start, end) in zip(ranks[run_starts].tolist(), spans):
            if rank not in self._index:
                self._index[rank] = []
                heapq.heappush(self._waiting_ranks, rank)
            self._index[rank].append(positions[start:end])

    def _due(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Select the sorted positions of a rank that can merge now and requeue deferred ones."""
        is_first_in_word = run_start_mask(self._words[positions])
        if is_first_in_word.all():
            return positions
        indices = np.arange(len(positions))
        right_positions = self._following[positions]
        # In a chain of overlapping pairs, as in "aaaa", only every other pair is merged.
        is_chain_start = np.append(True, positions[1:] != right_positions[:-1])
        can_merge = (indices - np.maximum.accumulate(indices * is_chain_start)) % 2 == 0

        # In a vocabulary that was edited after training, a merge can create a lower-ranked pair.
        # That pair takes priority, so the remaining merges in the word are deferred.
        rank_of = self._table.rank_of
        merged_ids = np.full(len(positions), rank)
        prev_positions = self._preceding[positions]
        next_positions = self._following[right_positions]
        creates_lower_rank = can_merge & (
            (rank_of(self._tokens[prev_positions], merged_ids) < rank)
            | (rank_of(merged_ids, self._tokens[next_positions]) < rank)
            | (rank_of(merged_ids[:1], merged_ids[:1]) < rank)
        )
        prior_counts = np.cumsum(creates_lower_rank) - creates_lower_rank
        is_deferred = prior_counts > np.maximum.accumulate(
            prior_counts * is_first_in_word
        )
        if is_deferred.any():
            self._post(positions[is_deferred])
        return positions[can_merge & ~is_deferred]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._following[positions]
        next_positions = self._following[right_positions]
        self._tokens[positions] = rank
        self._tokens[right_positions] = self._pair_ranks[right_positions] = _NO_MERGE
        self._following[positions], self._preceding[next_positions] = (
            next_positions,
            positions,
        )
        self._post(np.concatenate([self._preceding[positions], positions]))
