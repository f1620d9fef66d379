"""Test both tokenizers against their reference libraries, SentencePiece and Hugging Face Tokenizers."""

import json
import sys
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tandemhours.llm import queries
from tandemhours.llm.piece_model import read_piece_model
from tandemhours.llm.sentence_pieces import (
    PieceCodec,
    PrefixTable,
    decode_pieces,
    encode_pieces,
)
from tandemhours.llm.support import memo
from tandemhours.llm.support.corpus import read_table
from tandemhours.llm.token_counts import TokenCounter, count_tokens
from tests.builders import make_df
from tests.compare import rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)

LONG_TEXTS = [
    TextGenerator(1).prose(6000),
    "".join(TextGenerator(2).words(8000)),
    " " * 5003,
    "ab" * 9001,
]
FRAGMENTS = st.sampled_from(
    [*" ▁\n\r'.", "  ", "'s", "the", "ing", "<|endoftext|>", "42", "😀"]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=4), max_size=30).map("".join)


@pytest.fixture(scope="module")
def piece_path() -> str:
    return str(queries.resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def byte_path() -> str:
    return str(queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def pieces(piece_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_path, add_bos=True, add_eos=True)


@pytest.fixture(scope="module")
def count_by_library(byte_path):
    tokenizer = Tokenizer.from_file(byte_path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(byte_path) -> TokenCounter:
    return TokenCounter.from_file(byte_path)


def reference_bpe_tokenize(text: str, scores: dict[str, float]) -> list[str]:
    tokens = list(text)
    while True:
        merged = [left + right for left, right in pairwise(tokens)]
        candidates = [
            (-scores[token], index)
            for index, token in enumerate(merged)
            if token in scores
        ]
        if not candidates:
            return tokens
        _, index = min(candidates)
        tokens[index : index + 2] = [merged[index]]


@pytest.mark.parametrize("seed", range(30))
def test_prefix_table_matches_reference_bpe_with_random_and_tied_scores(seed):
    rng = Random(seed)
    strings = [
        "".join(letters)
        for size in range(1, 6)
        for letters in product("ab", repeat=size)
    ]
    scores = {token: rng.randrange(6) for token in rng.sample(strings, 35)}
    table = PrefixTable(scores)
    for _ in range(100):
        text = "".join(rng.choices("aaabbbc", k=rng.randrange(25)))
        assert table.split(text) == reference_bpe_tokenize(text, scores)


def test_codec_matches_sentencepiece_on_arbitrary_text(piece_path, pieces, monkeypatch):
    monkeypatch.setattr(memo, "MAX_ENTRIES", 50)
    codec = PieceCodec(read_piece_model(piece_path))

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(TEXTS, max_size=3))
    def check(texts: list[str]) -> None:
        ids = codec.encode(texts)
        assert ids.to_pylist() == [pieces.encode(text) for text in texts]
        assert codec.decode(ids) == [
            pieces.decode(token_ids) for token_ids in ids.to_pylist()
        ]

    check()
    vocabulary = [pieces.id_to_piece(token_id) for token_id in range(len(pieces))]
    shuffled_text = "".join(Random(3).sample(vocabulary, len(vocabulary)))
    assert codec.encode([shuffled_text]).to_pylist() == [pieces.encode(shuffled_text)]


def test_encodes_edge_case_and_long_texts_without_truncation(spark, piece_path, pieces):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS
    encoded_df = encode_pieces(documents(spark, texts), piece_path, round_trip=True)
    expected = [pieces.encode(text or "") for text in texts]
    actual = rows(encoded_df, "doc_id", "ids", "decoded")
    assert actual == [(n, ids, pieces.decode(ids)) for n, ids in enumerate(expected)]


def test_decodes_arbitrary_and_invalid_token_ids(spark, piece_path, pieces):
    rng = Random(4)
    id_pool = [0, *range(3, 259), *rng.sample(range(259, len(pieces)), 200)]
    sequences = [[1, *rng.choices(id_pool, k=rng.randrange(9)), 2] for _ in range(400)]
    expected = [*pieces.decode(sequences), "", "", " ⁇ " * 3]
    input_rows = list(enumerate([*sequences, [], None, [None, -1, len(pieces)]]))
    decoded_df = decode_pieces(
        make_df(spark, input_rows, "doc_id bigint, ids array<int>"), piece_path
    )
    assert rows(decoded_df) == list(enumerate(expected))


def test_round_trip_query_matches_sentencepiece_digests(spark, small_dir, pieces):
    expected = []
    for doc_id, text in rows(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    ):
        ids = pieces.encode(text)
        payloads = np.array(ids, "<u4").tobytes(), pieces.decode(ids).encode()
        expected.append(
            (doc_id, len(ids), *(sha256(data).hexdigest() for data in payloads))
        )
    assert rows(queries.piece_round_trip(spark, small_dir)) == expected


def test_whole_token_fast_path_excludes_tokens_unreachable_by_merges():
    merges = [(b"b", b"c"), (b"a", b"b"), (b"c", b"d"), (b"ab", b"cd")]
    small_counter = TokenCounter(merges, special=[])
    assert {
        "ab",
        "bc",
        "cd",
    } <= small_counter.whole_tokens and "abcd" not in small_counter.whole_tokens
    assert small_counter.count("abcd") == 3


def test_token_count_matches_reference_on_arbitrary_text(counter, count_by_library):
    @settings(max_examples=500, deadline=None, database=None)
    @given(TEXTS)
    def check(text: str) -> None:
        assert counter.count(text) == count_by_library(text)

    check()
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 37),
        *range(0xE000, sys.maxunicode, 37),
    ]
    for start in range(0, len(code_points), 200):
        text = "".join(
            f"{chr(code_point)}'s {chr(code_point)}  1"
            for code_point in code_points[start : start + 200]
        )
        assert counter.count(text) == count_by_library(text)


def test_counts_edge_case_and_long_texts_without_truncation(
    spark, byte_path, count_by_library
):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS, " a" * 512, " a" * 513]
    expected = [
        (doc_id, len((text or "").encode()), count, count > 512)
        for doc_id, text in enumerate(texts)
        for count in [count_by_library(text)]
    ]
    assert rows(count_tokens(documents(spark, texts), byte_path)) == expected


def test_token_counts_query_matches_reference(spark, small_dir, count_by_library):
    texts = rows(read_table(spark, small_dir, "documents"), "doc_id", "text")
    expected = [(doc_id, count_by_library(text)) for doc_id, text in texts]
    assert (
        rows(queries.token_counts(spark, small_dir), "doc_id", "n_tokens") == expected
    )


def test_rejects_unsupported_tokenizers(byte_path, tmp_path):
    (tmp_path / "defaults.model").write_bytes(b"\x12\x00")
    with pytest.raises(ValueError, match="the BPE model type, byte fallback"):
        read_piece_model(tmp_path / "defaults.model")
    with open(byte_path) as file:
        lowercase_config = json.load(file) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "lowering.json").write_text(json.dumps(lowercase_config))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        TokenCounter.from_file(tmp_path / "lowering.json")


def test_decode_handles_duplicate_rows_extra_columns_and_empty_input(
    spark, piece_path, pieces
):
    input_rows = [(doc_id, pieces.encode("Two words")) for doc_id in (None, 1, 1)]
    encoded_df = make_df(spark, input_rows, "doc_id bigint, own array<int>")
    encoded_df = with_conflicting_columns(encoded_df).withColumns(
        {"ids": encoded_df.own, "text": encoded_df.own}
    )
    assert rows(decode_pieces(encoded_df, piece_path)) == [
        (n, "Two words") for n, _ in input_rows
    ]
    assert rows(decode_pieces(encoded_df.limit(0), piece_path)) == []
