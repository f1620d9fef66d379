"""Search a batch of texts for benchmark items and verify each candidate by word overlap."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np

from tandemhours.llm.item_index import PhraseAutomaton, Texts, VectorIndex
from tandemhours.llm.latent_space import LatentSpace
from tandemhours.llm.support.words import split_words


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for selecting candidate passages and classifying them as leaks."""

    stride: int = 12
    """Number of words between an item's passage starts. Each passage is twice this long."""
    min_cosine: float = 0.35
    min_share: float = 0.7
    """Minimum fraction of an item's words that must occur in order near the candidate."""
    min_share_with_answer: float = 0.5
    """Minimum fraction when the answer is also present."""
    excerpt_words: int = 19
    """This many in-order matches from any passage-length window of an item are always a leak."""
    min_words: int = 8
    """Minimum in-order word matches. This many consecutive matches are a candidate at any cosine.

    A shorter question is concatenated with its answer for matching. It also counts as a leak
    wherever it occurs as an exact phrase, with its answer nearby if it has one.
    """
    closing_words: int = 4
    """Number of trailing words used as the answer when an item has none."""

    def least_words(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of in-order word matches a leak needs, per item length."""
        min_by_share = (
            min(self.min_share, self.min_share_with_answer) * item_lengths
        ).astype(int)
        return np.maximum(np.minimum(min_by_share, self.excerpt_words), self.min_words)

    def room(self, item_length: int) -> int:
        """Return the margin, in words, checked on each side of a candidate to allow rewording."""
        return 2 * self.stride + item_length // 4


class LeakEvidence(NamedTuple):
    """Match scores and location of a benchmark item found in a text."""

    lcs_share: float
    answer_found: bool
    cosine: float
    start: int
    end: int

    def strength(self) -> tuple:
        """Return a sort key that ranks stronger evidence higher. Ties favour the earliest match."""
        return self.lcs_share, self.answer_found, -self.start, self.cosine


class BenchmarkIndex:
    """Index of ``(item_id, text, answer)`` benchmark items for searching batches of documents."""

    def __init__(self, items: Sequence[tuple], space: LatentSpace, rules: LeakRules):
        self._rules = rules
        self._ids = [item_id for item_id, _, _ in items]
        questions = Texts.of([text for _, text, _ in items])
        is_short = (questions.sizes > 0) & (questions.sizes < rules.min_words)
        self._question_sizes = questions.sizes
        self._answers = Texts.of([answer for _, _, answer in items])
        flagged = zip(items, is_short.tolist())
        self._items = Texts.of(
            [f"{text} {answer * short}" for (_, text, answer), short in flagged]
        )
        self._needed = rules.least_words(self._items.sizes)
        ngram_size = max(rules.min_words, 1)
        self._vectors = VectorIndex(
            self._items, space, rules.stride, ngram_size, self._needed
        )
        self._phrases = PhraseAutomaton(questions, np.flatnonzero(is_short))

    def search(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[int, int | None, LeakEvidence]]:
        """Yield the text index, item id and best evidence for each leak, with character offsets."""
        tokenized, best = split_words(texts), {}
        for text_idx, item_idx, evidence in self._proofs(
            Texts(tokenized.hashes(), tokenized.bounds)
        ):
            best[text_idx, item_idx] = max(
                evidence,
                best.get((text_idx, item_idx), evidence),
                key=LeakEvidence.strength,
            )
        for (text_idx, item_idx), evidence in best.items():
            start = tokenized.starts[evidence.start]
            end = tokenized.ends[evidence.end - 1]
            offset = tokenized.text_starts[text_idx]
            yield text_idx, self._ids[item_idx], evidence._replace(
                start=start - offset, end=end - offset
            )

    def _proofs(self, texts: Texts) -> Iterator[tuple[int, int, LeakEvidence]]:
        # All passages of a copied item imply the same start position, so cache the check.
        check_whole = lru_cache(maxsize=1 << 12)(partial(self._check_whole, texts))
        for text_idx, passage_idx, start, cosine in self._vectors.search(
            texts, self._rules.min_cosine
        ):
            item_idx = int(self._vectors.owners[passage_idx])
            offset = int(
                self._vectors.starts[passage_idx] - self._items.bounds[item_idx]
            )
            lcs_share, answer_found, span = check_whole(
                text_idx, item_idx, start - offset
            )
            if lcs_share and (
                span := span
                or self._find_excerpt(texts, text_idx, item_idx, offset, start)
            ):
                yield text_idx, item_idx, LeakEvidence(
                    lcs_share, answer_found, round(cosine, 3), *span
                )

        for text_idx, item_idx, start in self._phrases.search(texts):
            end = start + self._question_sizes[item_idx]
            answer = self._answers.words_of(item_idx)
            margin = self._rules.room(end - start) + len(answer)
            if not answer or _contains_phrase(
                _slice_words(texts, text_idx, start - margin, end + margin)[1], answer
            ):
                yield text_idx, item_idx, LeakEvidence(1.0, True, 1.0, start, end)

    def _check_whole(
        self, texts: Texts, text_idx: int, item_idx: int, start: int
    ) -> tuple[float, bool, tuple[int, int] | None]:
        """Match the full item near ``start`` and return ``(lcs_share, answer_found, span)``.

        The share is 0 if even an excerpt cannot match. The span is None unless a leak is found.
        """
        rules = self._rules
        question = self._items.words_of(item_idx)
        answer = self._answers.words_of(item_idx) or question[-rules.closing_words :]
        margin = rules.room(len(question))
        end = start + len(question) + len(answer)
        window_start, window = _slice_words(
            texts, text_idx, start - margin, end + margin
        )
        # Unordered overlap is an upper bound on the LCS length and is much cheaper to compute.
        overlap = sum(map(set(window).__contains__, question))
        min_matches = self._needed[item_idx]
        if (
            overlap < min_matches
            or (lcs_len := lcs_length(question, window)) < min_matches
        ):
            return 0.0, False, None
        lcs_share = lcs_len / len(question)
        answer_found = _contains_phrase(window, answer)
        if lcs_share >= (
            rules.min_share_with_answer if answer_found else rules.min_share
        ):
            return (
                lcs_share,
                answer_found,
                _find_minimal_span(question, window, window_start),
            )
        return lcs_share if lcs_len >= rules.excerpt_words else 0.0, answer_found, None

    def _find_excerpt(
        self, texts: Texts, text_idx: int, item_idx: int, offset: int, start: int
    ) -> tuple[int, int] | None:
        """Find a text span with enough in-order words from a passage-length window of the item."""
        rules, stride = self._rules, self._rules.stride
        position = self._items.bounds[item_idx] + offset
        _, excerpt = _slice_words(
            self._items, item_idx, position - stride, position + 3 * stride
        )
        window_start, text_window = _slice_words(
            texts, text_idx, start - stride, start + 3 * stride
        )
        if lcs_length(excerpt, text_window) >= rules.excerpt_words:
            for shift in range(max(len(excerpt) - 2 * stride, 0) + 1):
                item_window = excerpt[shift : shift + 2 * stride]
                if lcs_length(item_window, text_window) >= rules.excerpt_words:
                    return _find_minimal_span(item_window, text_window, window_start)
        return None


def lcs_length(left: Sequence, right: Sequence) -> int:
    """Return the longest common subsequence (LCS) length, storing each DP row as a bit vector.

    See Hyyrö, "Bit-parallel LCS-length computation revisited" (2004).
    """
    return _lcs_length_and_end(left, right)[0]


def _lcs_length_and_end(left: Sequence, right: Sequence) -> tuple[int, int]:
    """Return the LCS length and the length of the shortest prefix of ``right`` that achieves it."""
    match_masks: dict = {}
    for position, word in enumerate(left):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    end = 0
    for prefix_len, match_mask in enumerate(map(match_masks.get, right), start=1):
        if match_mask:
            matched_bits = row & match_mask
            if row + matched_bits > full_mask:
                end = prefix_len
            row = (row + matched_bits | row - matched_bits) & full_mask
    return len(left) - row.bit_count(), end


def _find_minimal_span(
    item: list[int], words: list[int], offset: int
) -> tuple[int, int]:
    """Return a minimal span of ``words`` with the same LCS length, shifted by ``offset``."""
    _, end = _lcs_length_and_end(item, words)
    _, size = _lcs_length_and_end(item[::-1], words[:end][::-1])
    return offset + end - size, offset + end


def _slice_words(
    texts: Texts, text_idx: int, start: int, end: int
) -> tuple[int, list[int]]:
    """Clip ``[start, end)`` to the text's bounds and return the clipped start and its words."""
    clipped_start = max(texts.bounds[text_idx], start)
    clipped_end = min(texts.bounds[text_idx + 1], end)
    return clipped_start, texts.words[clipped_start:clipped_end].tolist()


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(
        word == phrase[0] and words[position : position + len(phrase)] == phrase
        for position, word in enumerate(words)
    )
