"""SentencePiece BPE encoding and decoding, with a prefix table for encoding.

A token sequence is the BPE output if and only if every adjacent pair is compatible, meaning that
BPE on the pair's text alone yields the same two tokens. Every prefix of a text therefore has
exactly one possible last token: the one compatible with the last token of the preceding prefix. An
Aho-Corasick automaton lists the tokens that end at each position, the table stores the compatible
one, and the ids are recovered by backtracking. No merges are run on the text, so encoding takes
linear time even for a single very long word.
"""

import re
import struct
from collections.abc import Sequence
from functools import cached_property
from hashlib import sha256
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from tandemhours.llm.piece_model import (
    SPACE_MARK,
    PieceType,
    PieceModel,
    read_piece_model,
)
from tandemhours.llm.support.arrays import lengths_to_offsets
from tandemhours.llm.support.blocks import Block, Columns, map_blocks, texts_in
from tandemhours.llm.support.corpus import select_id_and_text
from tandemhours.llm.support.memo import BoundedCache

# One entry per step of merging a token from its characters: the first piece, the last piece, and
# the score of the next merge.
MergeHistory = list[tuple[str, str, float]]

_pack_id = struct.Struct("<i").pack
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model_path: str | Path, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, wrapped in BOS and EOS ids.

    ``ids_sha256`` is the checksum of the ids as little-endian 32-bit integers, the format used by
    training shards. With ``round_trip``, the ids are also decoded in the same pass, into
    ``decoded``.

    A null or empty text yields only BOS and EOS. Rows are encoded independently, so duplicate rows
    and null ids are preserved, and empty input gives empty output. No shuffle is needed.
    """
    codec = docs.sparkSession.sparkContext.broadcast(
        PieceCodec(read_piece_model(model_path))
    )

    def encode_block(block: Block) -> Columns:
        ids = codec.value.encode(texts_in(block))
        id_arrays = np.split(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1]
        )
        columns = [
            block["doc_id"],
            ids,
            [sha256(row_ids).hexdigest() for row_ids in id_arrays],
        ]
        return [*columns, codec.value.decode(ids)] if round_trip else columns

    schema = "doc_id bigint, ids array<int>, ids_sha256 string"
    return map_blocks(
        select_id_and_text(docs), encode_block, schema + round_trip * ", decoded string"
    )


def decode_pieces(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Control tokens are dropped and a null list decodes to an empty string. A null or
    out-of-vocabulary id decodes to the unknown piece, and each invalid UTF-8 byte to U+FFFD.
    Duplicate rows and null ``doc_id`` values are preserved, other columns are ignored, and empty
    input gives empty output.
    """
    codec = encoded.sparkSession.sparkContext.broadcast(
        PieceCodec(read_piece_model(model_path))
    )
    return map_blocks(
        encoded.select(
            col("doc_id").cast("bigint"), coalesce("ids", array()).alias("ids")
        ),
        lambda block: [block["doc_id"], codec.value.decode(block["ids"])],
        "doc_id bigint, text string",
    )


class PrefixTable:
    """Tokenizes strings as BPE with ``scores`` would: highest score first, leftmost on ties."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._histories = BoundedCache(self._merge_alone)
        self._compatible = BoundedCache(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        for token in scores:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split a string into tokens. An out-of-vocabulary character becomes its own token."""
        last_tokens = list(text)
        resolved_end = -1
        for end, token in self._automaton.iter(text):
            if end > resolved_end:
                prev_end = end - len(token)
                if self._compatible[
                    last_tokens[prev_end] if prev_end >= 0 else "", token
                ]:
                    last_tokens[end], resolved_end = token, end
        tokens, end = [], len(text) - 1
        while end >= 0:
            tokens.append(last_tokens[end])
            end -= len(last_tokens[end])
        return tokens[::-1]

    def _merge_alone(self, token: str) -> MergeHistory:
        parts, history = list(token) or [""], []
        while True:
            scores = [
                self._scores.get(left + right, -inf) for left, right in pairwise(parts)
            ]
            best_score = max(scores, default=-inf)
            history.append((parts[0], parts[-1], best_score))
            if best_score == -inf:
                return history
            idx = scores.index(best_score)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Replay both tokens' merges in order and check that no cross-boundary merge comes first."""
        left, right = pair
        left_history = self._histories[left]
        right_history = self._histories[right]
        if right_history[-1][0] != right:
            return False
        left_step = right_step = 0
        while left:
            _, left_suffix, left_score = left_history[left_step]
            right_prefix, _, right_score = right_history[right_step]
            boundary_score = self._scores.get(left_suffix + right_prefix, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                break
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1
        return True


class PieceCodec:
    """Encodes and decodes batches of texts. Lookup tables are built lazily in each process."""

    def __init__(self, model: PieceModel):
        self._model = model

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as token ids, wrapped in BOS and EOS ids."""
        bos = _pack_id(self._model.begin_id)
        eos = _pack_id(self._model.end_id)
        packed = []
        for text in texts:
            words = (
                self._word_pattern.findall(f" {text}".replace(SPACE_MARK, " "))
                if text
                else []
            )
            packed.append(bos + b"".join(map(self._word_ids.__getitem__, words)) + eos)
        offsets = lengths_to_offsets([len(ids) // 4 for ids in packed]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), "<i4"))

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        surfaces, is_visible, has_prefix = self._surfaces
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, len(surfaces) - 1)
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), surfaces.take(ids)), b""
        )
        visible_idx = np.flatnonzero(is_visible[ids])
        is_prefixed = np.append(has_prefix[ids[visible_idx]], False)[
            np.searchsorted(visible_idx, offsets[:-1])
        ]
        return [
            _decode_utf8(data[skip:])
            for data, skip in zip(joined.to_pylist(), is_prefixed.tolist())
        ]

    @cached_property
    def _token_ids(self) -> dict[str, int]:
        return {
            piece.text.replace(SPACE_MARK, " "): token_id
            for token_id, piece in enumerate(self._model.pieces)
            if piece.kind == PieceType.NORMAL
        }

    @cached_property
    def _word_pattern(self) -> re.Pattern:
        """Pre-tokenization regex that splits only where no token can cross, so parts can be cached."""
        if any(" " in token.lstrip(" ") or "\n" in token for token in self._token_ids):
            return re.compile(".+", re.DOTALL)
        return re.compile(" *+[^ \n]+| +|\n")

    @cached_property
    def _word_ids(self) -> BoundedCache:
        pieces = self._model.pieces
        table = PrefixTable(
            {token: pieces[i].score for token, i in self._token_ids.items()}
        )
        packed_ids = {
            token: _pack_id(token_id) for token, token_id in self._token_ids.items()
        }
        byte_ids = {
            p.byte: _pack_id(i)
            for i, p in enumerate(pieces)
            if p.kind == PieceType.BYTE
        }

        def encode_word(word: str) -> bytes:
            return b"".join(
                packed_ids.get(token)
                or b"".join(byte_ids[byte] for byte in token.encode())
                for token in table.split(word)
            )

        return BoundedCache(encode_word)

    @cached_property
    def _surfaces(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Per id: its surface bytes, whether they are non-empty, and whether it can hold the dummy prefix.

        An extra final entry represents all out-of-vocabulary ids.
        """
        unknown = self._model.unknown_surface.encode()
        surfaces, has_prefix = [], []
        for piece in self._model.pieces:
            if piece.kind == PieceType.NORMAL:
                surfaces.append(piece.text.replace(SPACE_MARK, " ").encode())
            elif piece.kind == PieceType.BYTE:
                surfaces.append(bytes([piece.byte]))
            else:
                surfaces.append(unknown if piece.kind == PieceType.UNKNOWN else b"")
            has_prefix.append(
                piece.kind == PieceType.NORMAL and piece.text.startswith(SPACE_MARK)
            )
        surfaces.append(unknown)
        is_visible = np.array([bool(surface) for surface in surfaces])
        return (
            pa.array(surfaces, pa.binary()),
            is_visible,
            np.array([*has_prefix, False]),
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
