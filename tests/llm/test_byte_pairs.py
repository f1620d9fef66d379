"""Test merge replay against a reference BPE implementation, and the encoder against ``tiktoken``."""

import sys
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tandemhours.llm import byte_pairs, queries
from tandemhours.llm.byte_pairs import ShardEncoder, Vocabulary
from tandemhours.llm.merge_replay import MergeTable, replay_merges
from tandemhours.llm.support.corpus import read_table
from tests.builders import make_df
from tests.compare import rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}

LONG_TEXTS = [
    TextGenerator(1).prose(6000),
    "".join(TextGenerator(2).words(4000)),
    " " * 5003,
    "ab" * 9001,
]
FRAGMENTS = st.sampled_from(
    [*" \n\t\xa0'.slrvé7😀", "  ", "'s", "'ll", "'re", "the", "ing"]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=3), max_size=12).map("".join)


@pytest.fixture(scope="module")
def path() -> str:
    return str(queries.resolve_tokenizer_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def library(path) -> tiktoken.Encoding:
    return make_tiktoken_encoding(Vocabulary.from_file(path).ranks)


@pytest.fixture(scope="module")
def encoder(path) -> ShardEncoder:
    return ShardEncoder(Vocabulary.from_file(path))


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode(encoder: ShardEncoder, texts: list[str]) -> list[list[int]]:
    (ids,) = encoder.encode([texts])
    return ids.to_pylist()


def make_shuffled_ranks(rng: Random) -> dict[bytes, int]:
    """Build random ranks where, unlike in trained BPE, a token may rank before its parts."""
    tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    sampled = rng.sample(tokens, rng.randrange(len(tokens)))
    return SINGLE_BYTE_RANKS | {
        token: 300 + 2 * rank for rank, token in enumerate(sampled)
    }


def reference_bpe_encode(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in word]
    while True:
        merged_pairs = [left + right for left, right in pairwise(parts)]
        candidates = [
            (ranks[token], pos)
            for pos, token in enumerate(merged_pairs)
            if token in ranks
        ]
        if not candidates:
            return [ranks[part] for part in parts]
        _, pos = min(candidates)
        parts[pos : pos + 2] = [merged_pairs[pos]]


@pytest.mark.parametrize("seed", range(40))
def test_replay_merges_matches_reference_for_shuffled_ranks(seed):
    rng = Random(seed)
    ranks = make_shuffled_ranks(rng)
    words = [bytes(rng.choices(b"aab", k=rng.randrange(30))) for _ in range(150)]
    actual = replay_merges(pa.array(words, pa.large_binary()), MergeTable(ranks))
    assert actual.to_pylist() == [reference_bpe_encode(word, ranks) for word in words]


def test_in_vocabulary_word_skips_merging():
    ranks = SINGLE_BYTE_RANKS | {b"bc": 256, b"abcd": 257}
    texts = ["abcd", "abcde"]
    expected = [make_tiktoken_encoding(ranks).encode_ordinary(text) for text in texts]
    assert expected == [[257], [97, 256, 100, 101]]
    assert encode(ShardEncoder(Vocabulary(ranks)), texts) == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, max_size=6))
def test_batch_encoding_matches_tiktoken(encoder, library, texts):
    assert encode(encoder, texts) == [library.encode_ordinary(text) for text in texts]


def test_pretokenization_matches_tiktoken_across_code_points(encoder, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert encode(encoder, [text]) == [library.encode_ordinary(text)]


def test_encoding_scales_to_very_long_word(encoder, path):
    text = "a" * 2_000_000
    (ids,) = encoder.encode([[text]])
    assert Vocabulary.from_file(path).decode(ids).to_pylist() == [text.encode()]


@pytest.mark.parametrize("shard_bytes", [1, byte_pairs.SHARD_BYTES])
def test_round_trips_edge_case_long_and_duplicate_rows(
    spark, path, library, monkeypatch, shard_bytes
):
    monkeypatch.setattr(byte_pairs, "SHARD_BYTES", shard_bytes)
    texts = {None: "No id.", **dict(enumerate(EDGE_CASE_TEXTS + LONG_TEXTS))}
    docs = with_conflicting_columns(documents(spark, texts))
    encoded_df = byte_pairs.encode_byte_pairs(docs.union(docs), path)
    decoded_df = byte_pairs.decode_byte_pairs(
        encoded_df.withColumn("copy", encoded_df.ids), path
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in texts.items()
        for _ in range(2)
    ]
    assert rows(decoded_df, "doc_id", "copy", "decoded") == expected


def test_invalid_utf8_is_encoded_as_replacement_character(spark, path, library):
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert rows(byte_pairs.encode_byte_pairs(docs, path), "ids") == [
        (library.encode("a�b"),)
    ]


def test_decoding_preserves_other_columns_and_replaces_unknown_ids(
    spark, path, library
):
    partial_ids = library.encode("😀")[:1]
    data = [(1, None), (2, []), (3, [-1, None, 50256, 2**40]), (4, partial_ids)]
    input_df = make_df(spark, data, "`a.b` int, ids array<bigint>").selectExpr(
        "*", "0 AS decoded"
    )
    decoded_df = byte_pairs.decode_byte_pairs(input_df, path)
    assert decoded_df.dtypes == [("a.b", "int"), ("decoded", "binary")]
    replacements = "�".encode() * 4
    assert rows(decoded_df) == [
        (1, b""),
        (2, b""),
        (3, replacements),
        (4, library.decode_bytes(partial_ids)),
    ]


def test_empty_input_returns_no_rows(spark, path):
    encoded_df = byte_pairs.encode_byte_pairs(documents(spark, []), path)
    assert rows(byte_pairs.decode_byte_pairs(encoded_df, path)) == []


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, SINGLE_BYTE_RANKS | {b"ab": 7}], ids=["bytes", "ranks"]
)
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError):
        Vocabulary(ranks)


def test_round_trip_query_matches_tiktoken_without_shuffle(spark, medium_dir, library):
    expected = []
    for doc_id, text in rows(
        read_table(spark, medium_dir, "documents"), "doc_id", "text"
    ):
        ids = library.encode_ordinary(text)
        digests = (
            sha256(data).hexdigest() for data in (np.array(ids, "<u4"), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    result = queries.byte_pair_round_trip(spark, medium_dir)
    assert rows(result) == expected
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
