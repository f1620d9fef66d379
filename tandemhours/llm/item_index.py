"""Indexes over benchmark items that keep search cost roughly independent of the number of items.

A passage with half its words replaced has a cosine similarity of only about 0.5 to the original.
Cell-based indexes and random projections cannot retrieve it without probing much of the space.
However, such a passage still retains some pairs of nearby words (skip-grams), and a pair of rare
words is highly selective. Each item vector is therefore indexed by its highest-weighted pairs. A
matching pair in a document identifies both the few candidate vectors worth scoring and the exact
document span to compare them with.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from tandemhours.llm.latent_space import LatentSpace, split_into_passages
from tandemhours.llm.support.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    run_start_mask,
    ragged_range,
)
from tandemhours.llm.support.postings import InvertedIndex
from tandemhours.llm.support.words import split_words

# Maximum distance between the two words of a pair.
MAX_PAIR_DISTANCE = 3
# Each window of this many words in an item contributes this many pairs, so every excerpt is covered.
PAIRS_PER_WINDOW = 6
# Pairs and n-grams occurring more often than this may be boilerplate that identifies no single item.
BOILERPLATE_USE_THRESHOLD = 2
# Minimum weight for such a frequent pair to be indexed. This excludes pairs like "of the".
BOILERPLATE_WEIGHT = 5.0
# Minimum weight for one pair to trigger scoring. Below it, a second hit in the passage is required.
DISTINCTIVE_WEIGHT = 10.0


class Texts:
    """A batch of tokenised texts as word hashes. Positions index into the concatenated words."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray):
        self.words, self.bounds = words, bounds
        self.sizes = np.diff(bounds)

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Texts":
        """Tokenise texts and hash their words."""
        tokens = split_words(texts)
        return cls(tokens.hashes(), tokens.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)

    def words_of(self, text_idx: int) -> list[int]:
        """Return the word hashes of one text."""
        return self.words[self.bounds[text_idx] : self.bounds[text_idx + 1]].tolist()

    def fits(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return whether the ``size`` words from each start lie within a single text."""
        return starts + size <= self.bounds[self.owners[starts] + 1]

    def pairs(self, gap: int) -> np.ndarray:
        """Hash each word with the word ``gap`` positions later. The gap is not part of the hash."""
        return self.words[:-gap] * GOLDEN_GAMMA + self.words[gap:]

    def runs(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each position."""
        hashes = np.zeros(max(len(self.words) - size + 1, 0), np.uint64)
        for offset in range(size):
            hashes += self.words[offset : offset + len(hashes)]
            hashes *= GOLDEN_GAMMA
        return hashes

    def embed(
        self, space: LatentSpace, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Embed the distinct words between each start and end as a unit vector."""
        positions = starts[:, None] + np.arange((ends - starts).max(initial=1))
        words = np.sort(self.words[np.minimum(positions, ends[:, None] - 1)], axis=1)
        columns, weights = space.terms(words)
        weights[:, 1:] *= words[:, 1:] != words[:, :-1]
        return space.embed(columns, weights)


class VectorIndex:
    """An index of latent vectors for overlapping passages of items with at least ``ngram_size`` words.

    ``min_leak_words`` gives, for each item, the minimum number of matching words in a leak.
    """

    def __init__(
        self,
        items: Texts,
        space: LatentSpace,
        stride: int,
        ngram_size: int,
        min_leak_words: np.ndarray,
    ):
        self._items = items
        self._space = space
        self._run_words = ngram_size
        max_offsets = np.maximum(items.sizes - 2 * stride, 0)
        passage_counts = (-(-max_offsets // stride) + 1) * (items.sizes >= ngram_size)
        self.owners, ordinals = ragged_range(passage_counts)
        self.starts = items.bounds[self.owners] + np.minimum(
            ordinals * stride, max_offsets[self.owners]
        )
        self.ends = np.minimum(self.starts + 2 * stride, items.bounds[self.owners + 1])
        self._vectors = items.embed(space, self.starts, self.ends)

        # Map each word to the passage whose centre is closest to it.
        positions = np.arange(len(items.words), dtype=np.int32)
        nearest = (positions - items.bounds[items.owners] - stride // 2) // stride
        local_idx = np.clip(nearest, 0, passage_counts[items.owners] - 1)
        self._passage_at = (
            lengths_to_offsets(passage_counts)[items.owners] + local_idx
        ).astype(np.int32)

        self._pairs = self._weightiest_pairs(
            positions[passage_counts[items.owners] > 0]
        )
        self._runs = self._telling_runs(
            positions[items.fits(positions, ngram_size)], min_leak_words
        )

    def search(
        self, texts: Texts, min_cosine: float
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield each candidate's text index, passage index, aligned start in ``texts`` and cosine.

        A span that shares a full n-gram with a passage is a candidate regardless of ``min_cosine``.
        """
        for threshold, hits in (min_cosine, self._pair_hits(texts)), (
            -np.inf,
            self._run_hits(texts),
        ):
            for text_idx, passages, starts in hits:
                ends = starts + self.ends[passages] - self.starts[passages]
                spans = (
                    pos.clip(*texts.bounds[[text_idx, text_idx + 1]])
                    for pos in (starts, ends)
                )
                cosines = np.vecdot(
                    texts.embed(self._space, *spans), self._vectors[passages]
                )
                is_similar = cosines >= threshold
                candidates = (
                    column[is_similar].tolist()
                    for column in (text_idx, passages, starts, cosines)
                )
                yield from zip(*candidates)

    def _pair_hits(self, texts: Texts) -> Iterator[tuple[np.ndarray, ...]]:
        hashes = np.zeros((len(texts.words), MAX_PAIR_DISTANCE), np.uint64)
        for gap in range(1, MAX_PAIR_DISTANCE + 1):
            hashes[:-gap, gap - 1] = texts.pairs(gap)
        for flat_idx, item_pos in self._pairs.matches(hashes.ravel()):
            text_pos, skipped = np.divmod(flat_idx, MAX_PAIR_DISTANCE)
            in_bounds = texts.fits(text_pos, skipped + 2)
            pairs = texts.words[
                np.stack([text_pos, text_pos + skipped + 1])[:, in_bounds]
            ]
            is_distinctive = (
                np.abs(self._space.terms(pairs)[1]).sum(axis=0) >= DISTINCTIVE_WEIGHT
            )
            yield self._align(
                texts, text_pos[in_bounds], item_pos[in_bounds], is_distinctive
            )

    def _run_hits(self, texts: Texts) -> Iterator[tuple[np.ndarray, ...]]:
        for text_pos, item_pos in self._runs.matches(texts.runs(self._run_words)):
            in_bounds = texts.fits(text_pos, self._run_words)
            yield self._align(
                texts,
                text_pos[in_bounds],
                item_pos[in_bounds],
                np.ones(in_bounds.sum(), bool),
            )

    def _align(
        self,
        texts: Texts,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
        is_distinctive: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Align passages to texts so that each ``item_pos`` lines up with its ``text_pos``.

        Returns the text indices, passage indices and starts of the distinct alignments supported by
        one distinctive hit or two nearby hits.
        """
        passages = self._passage_at[item_pos]
        starts = text_pos - (item_pos - self.starts[passages])
        match_keys = (
            texts.owners[text_pos].astype(np.int64) * len(self.starts) + passages
        )
        order = np.lexsort((starts, match_keys))
        match_keys = match_keys[order]
        starts = starts[order]
        near_previous = ~run_start_mask(match_keys) & (
            starts - np.roll(starts, 1) <= PAIRS_PER_WINDOW
        )
        keep_mask = is_distinctive[order] | near_previous | np.roll(near_previous, -1)
        keep_mask &= run_start_mask(match_keys) | run_start_mask(starts)
        return *np.divmod(match_keys[keep_mask], len(self.starts)), starts[keep_mask]

    def _telling_runs(
        self, starts: np.ndarray, min_leak_words: np.ndarray
    ) -> InvertedIndex:
        """Index all n-grams except those in boilerplate too short to count as a leak on its own."""
        hashes = self._items.runs(self._run_words)[starts]
        item_idx = self._items.owners[starts]
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        is_boilerplate = counts[inverse] > BOILERPLATE_USE_THRESHOLD
        phrase_ids = np.cumsum(
            run_start_mask(is_boilerplate) | run_start_mask(item_idx)
        )
        is_short = (
            np.bincount(phrase_ids)[phrase_ids] + self._run_words - 1
            < min_leak_words[item_idx]
        )
        keep_mask = ~(is_boilerplate & is_short)
        return InvertedIndex(hashes[keep_mask], starts[keep_mask])

    def _weightiest_pairs(self, positions: np.ndarray) -> InvertedIndex:
        """Index the highest-weighted word pairs in each window.

        A pair's weight is the sum of its word weights minus its log frequency across items, which
        penalises boilerplate such as question templates.
        """
        items = self._items
        shape = (len(self._items.words) + 1, MAX_PAIR_DISTANCE)
        word_weights = np.abs(self._space.terms(items.words)[1])
        hashes = np.zeros(shape, np.uint64)
        weights = np.full(shape, -np.inf, np.float32)
        for gap in range(1, MAX_PAIR_DISTANCE + 1):
            pair_starts = positions[items.fits(positions, gap + 1)]
            hashes[pair_starts, gap - 1] = pairs = items.pairs(gap)[pair_starts]
            _, inverse, counts = np.unique(
                pairs, return_inverse=True, return_counts=True
            )
            pair_weights = (
                word_weights[pair_starts]
                + word_weights[pair_starts + gap]
                - np.log(counts[inverse])
            )
            is_boilerplate = (counts[inverse] > BOILERPLATE_USE_THRESHOLD) & (
                pair_weights < BOILERPLATE_WEIGHT
            )
            weights[pair_starts, gap - 1] = np.where(
                is_boilerplate, -np.inf, pair_weights
            )

        _, starts, ends = split_into_passages(items.bounds, PAIRS_PER_WINDOW)
        flat_idx = starts[:, None] * MAX_PAIR_DISTANCE + np.arange(
            PAIRS_PER_WINDOW * MAX_PAIR_DISTANCE
        )
        flat_idx[flat_idx >= ends[:, None] * MAX_PAIR_DISTANCE] = weights.size - 1
        ranking = np.argsort(-weights.take(flat_idx), axis=1, kind="stable")
        top_idx = np.take_along_axis(flat_idx, ranking[:, :PAIRS_PER_WINDOW], 1).ravel()
        top_idx = top_idx[np.isfinite(weights.take(top_idx))]
        return InvertedIndex(
            hashes.take(top_idx), (top_idx // MAX_PAIR_DISTANCE).astype(np.int32)
        )


class PhraseAutomaton:
    """A trie for exact phrase matching, traversed from every word position at once.

    Each state is the hash of the word prefix that leads to it. A traversal stops at the first word
    with no transition, so few continue past their first word.
    """

    def __init__(self, items: Texts, item_idx: np.ndarray):
        self._levels: list[tuple[InvertedIndex, InvertedIndex]] = []
        states = np.zeros(len(item_idx), np.uint64)
        while item_idx.size:
            states = (
                states + items.words[items.bounds[item_idx] + len(self._levels)]
            ) * GOLDEN_GAMMA
            is_terminal = items.sizes[item_idx] == len(self._levels) + 1
            accepting = InvertedIndex(states[is_terminal], item_idx[is_terminal])
            states = states[~is_terminal]
            item_idx = item_idx[~is_terminal]
            self._levels.append((accepting, InvertedIndex(states, item_idx)))

    def search(self, texts: Texts) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, item index and start position of every match."""
        if not self._levels:
            return
        starts = np.arange(len(texts.words))
        states = np.uint64(0)
        for depth, (accepting, continuing) in enumerate(self._levels):
            states = (states + texts.words[starts + depth]) * GOLDEN_GAMMA
            for state_idx, item_idx in accepting.matches(states):
                match_starts = starts[state_idx]
                yield from zip(
                    texts.owners[match_starts].tolist(),
                    item_idx.tolist(),
                    match_starts.tolist(),
                )
            state_idx, _ = continuing.find(states)
            state_idx = state_idx[texts.fits(starts[state_idx], depth + 2)]
            starts = starts[state_idx]
            states = states[state_idx]
