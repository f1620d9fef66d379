"""Vectorized, case-insensitive word tokenization for any Unicode script."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex

from tandemhours.llm.support.arrays import lengths_to_offsets, hash_spans

LETTERS = r"\p{L}"
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"

# Kana and Han ideographs are written without spaces, so each character counts as a word.
_CJK_RANGE = range(0x3040, 0xA000)
_SURROGATES = range(0xD800, 0xE000)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


@cache
def folding(characters: str) -> np.ndarray:
    """Build a 16-bit case-folding table: lowercase for code points in ``characters``, else 0.

    The rare code points beyond the BMP are mapped into the unused surrogate range and may collide.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    for match in regex.finditer(r"[\p{Lu}\p{Lt}]", all_chars):
        code_points[match.start()] = ord(match[0].lower()[0])
    is_non_bmp = code_points > 0xFFFF
    code_points[is_non_bmp] = _SURROGATES.start + code_points[is_non_bmp] % len(
        _SURROGATES
    )
    codes = np.zeros(len(code_points), "<u2")
    for run in regex.finditer(f"[{characters}]+", all_chars):
        codes[run.start() : run.end()] = code_points[run.start() : run.end()]
    return codes


@dataclass(frozen=True)
class TokenizedTexts:
    """Word spans for a batch of texts, as character offsets into the newline-joined texts."""

    points: np.ndarray
    """The code points of the joined texts."""
    codes: bytes
    """The case-folded characters, two bytes each."""
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    """The start offset of each text, followed by the end offset."""
    bounds: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    def hashes(self) -> np.ndarray:
        """Return a hash of each word."""
        return self.hashes_between(self.starts, self.ends)

    def hashes_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a hash of the case-folded characters in each ``[start, end)`` span."""
        return hash_spans(self.codes, 2 * starts, 2 * ends)


def split_words(texts: Sequence[str]) -> TokenizedTexts:
    """Tokenize texts into runs of letters, marks and digits."""
    code_points = to_code_points("\n".join(["", *texts, ""]))
    codes = folding(WORD_CHARACTERS).take(code_points)
    is_word_char = codes != 0
    is_boundary = is_word_char[1:] != is_word_char[:-1]
    if codes.max() >= _CJK_RANGE.start:
        is_cjk = (codes >= _CJK_RANGE.start) & (codes < _CJK_RANGE.stop)
        is_boundary |= is_cjk[1:] | is_cjk[:-1]
    starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
    ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    bounds = np.searchsorted(starts, text_starts)
    return TokenizedTexts(
        code_points, codes.tobytes(), starts, ends, text_starts, bounds
    )
