r"""Vectorised pre-tokenisation for byte-level BPE, which merges each pre-token independently.

Pre-tokens are the matches of the regex used with the rank files::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on its neighbours, so all start positions are
computed at once without creating a Python object per pre-token.
"""

import re
import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from tandemhours.llm.support.arrays import lengths_to_offsets, run_start_mask
from tandemhours.llm.support.utf8 import slice_by_offsets, opens_character
from tandemhours.llm.support.words import to_code_points

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")


@cache
def character_kinds() -> np.ndarray:
    """Return the character class of each code point, using the Unicode version of ``tiktoken``.

    Regex engines disagree on thousands of letters, so the classes are derived from ``tiktoken``
    itself: an encoding with no merges and a single-class pattern returns only that class's members.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        encoding = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        class_table[
            to_code_points(bytes(encoding.encode_ordinary(all_chars)).decode())
        ] = char_class
    return class_table


def split_pre_tokens(
    texts: Sequence[str], class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the UTF-8 pre-tokens of all texts and the pre-token count of each text."""
    joined = "".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    code_points = to_code_points(joined)
    classes = class_table.take(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True
    is_token_start = np.append(run_start_mask(classes), True) | is_text_start

    # The last whitespace character before non-whitespace is its own pre-token, unless it is a
    # space, which becomes the prefix of the next pre-token.
    is_space = classes == _SPACE
    leading_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
    )
    is_token_start[leading_spaces] = True
    is_token_start[leading_spaces[code_points[leading_spaces] == ord(" ")] + 1] = False

    spans = [match.span() for match in _CONTRACTION_PATTERN.finditer(joined)]
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    is_contraction = (
        is_token_start[starts] & ~is_text_start[starts + 1] & ~is_text_start[ends - 1]
    )
    is_token_start[starts[is_contraction] + 1] = False
    is_token_start[ends[is_contraction]] = True

    data = joined.encode()
    token_offsets = np.flatnonzero(is_token_start)
    byte_offsets = np.append(np.flatnonzero(opens_character(data)), len(data))
    return slice_by_offsets(data, byte_offsets[token_offsets]), np.diff(
        np.searchsorted(token_offsets, text_offsets)
    )
