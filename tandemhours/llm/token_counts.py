"""Count byte-level BPE tokens, with a fast path for single-token strings.

A vocabulary entry does not always encode to one token, because its bytes may merge into other
tokens first. BPE is therefore run on every entry before the job starts, to find those that do. A
pre-token in this set is counted with a single lookup. Only the remaining pre-tokens go through BPE
merging, and token ids are never built.
"""

import heapq
import json
import re
import sys
from functools import cache, cached_property
from itertools import filterfalse
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length
from tokenizers import Regex, normalizers

from tandemhours.llm.support.blocks import Block, Columns, map_blocks, texts_in
from tandemhours.llm.support.corpus import select_id_and_text
from tandemhours.llm.support.memo import BoundedCache
from tandemhours.llm.support.words import to_code_points

# The byte-level pre-tokenizer regex, with placeholders for letters, numbers and whitespace.
_PRE_TOKENIZER_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, limit: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each document.

    Counts match the ``tokenizers`` library with no added special tokens, truncation or padding.
    A special token that appears in the text counts as one token, and null text is treated as
    empty. Rows are processed independently, so duplicates and null ids are preserved and empty
    input gives empty output. No shuffle is needed.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(
        TokenCounter.from_file(tokenizer_path)
    )

    def count_block(block: Block) -> Columns:
        counts = [counter_bc.value.count(text) for text in texts_in(block)]
        return block["doc_id"], block["n_bytes"], counts

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    texts_df = select_id_and_text(docs).withColumn("n_bytes", n_bytes)
    counts_df = map_blocks(
        texts_df, count_block, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


class TokenCounter:
    """Counts tokens, given the BPE merges in rank order and the special tokens."""

    def __init__(self, merges: list[tuple[bytes, bytes]], special: list[str]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        longest_first = sorted(special, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        # BMP-only character classes compile to a bitmap, which is several times faster.
        self._narrow = _compile_pre_tokenizer(0xFFFF)
        self._wide = _compile_pre_tokenizer(sys.maxunicode)
        vocabulary = [bytes([byte]) for byte in range(256)] + [a + b for a, b in merges]
        self.whole_tokens = frozenset(
            token.decode(errors="surrogateescape")
            for token in vocabulary
            if self._count_by_merging(token) == 1
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "TokenCounter":
        """Load a plain byte-level BPE tokenizer from JSON. Raise ``ValueError`` for other types."""
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        to_latin1 = _build_byte_alphabet()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            tuple(s.translate(to_latin1).encode("latin-1") for s in pair)
            for pair in pairs
        ]
        return cls(merges, [token["content"] for token in config["added_tokens"]])

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        segments = self._special.split(text)
        total = len(segments) - 1
        for segment in segments:
            pattern = self._wide if _NON_BMP_PATTERN.search(segment) else self._narrow
            pre_tokens = pattern.findall(segment)
            to_merge = list(filterfalse(self.whole_tokens.__contains__, pre_tokens))
            total += (
                len(pre_tokens)
                - len(to_merge)
                + sum(map(self._merged_counts.__getitem__, to_merge))
            )
        return total

    @cached_property
    def _merged_counts(self) -> BoundedCache:
        return BoundedCache(
            lambda pre_token: self._count_by_merging(pre_token.encode())
        )

    def _count_by_merging(self, data: bytes) -> int:
        """Count the tokens left after BPE merging, in O(n log n) using a heap and a linked list."""
        num_tokens, get_rank = len(data), self._ranks.get
        tokens = [data[pos : pos + 1] for pos in range(num_tokens + 1)]
        next_pos = list(range(1, num_tokens + 2))
        prev_pos = list(range(-1, num_tokens + 1))
        ranks = map(get_rank, zip(tokens, tokens[1:]))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank((tokens[pos], tokens[right_pos])) != rank:
                continue
            tokens[pos], tokens[right_pos] = tokens[pos] + tokens[right_pos], b""
            successor = next_pos[pos] = next_pos[right_pos]
            prev_pos[successor] = pos
            num_tokens -= 1
            for left, right in (prev_pos[pos], pos), (pos, successor):
                if (rank := get_rank((tokens[left], tokens[right]))) is not None:
                    heapq.heappush(heap, (rank, left))
        return num_tokens


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(model.get(option) for option in unsupported)
        and not any(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        )
    )


def _build_byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 back to the unprintable bytes they encode in tokenizer files."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {256 + index: byte for index, byte in enumerate(unprintable)}


def _compile_pre_tokenizer(max_code_point: int) -> re.Pattern:
    def expand_class(name: str) -> str:
        ranges = (
            (first, last)
            for first, last in _get_char_class_ranges(name)
            if first <= max_code_point
        )
        return "".join(f"\\U{first:08x}-\\U{last:08x}" for first, last in ranges)

    return re.compile(
        _PRE_TOKENIZER_PATTERN.format(
            **{key: expand_class(name) for key, name in _CHAR_CLASSES.items()}
        )
    )


@cache
def _get_char_class_ranges(name: str) -> list[tuple[int, int]]:
    """Return the inclusive code point ranges that ``tokenizers`` matches for a character class.

    Regex engines follow different Unicode versions, which disagree on thousands of
    letters.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    code_points = to_code_points(
        normalizers.Replace(Regex(f"[^{name}]+"), "").normalize_str(all_chars)
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return [(int(run[0]), int(run[-1])) for run in runs]
