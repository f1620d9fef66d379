"""Byte-level BPE encoding and decoding, with merges replayed in bulk over a corpus.

Each task buffers a shard of the corpus, deduplicates its pre-tokens and replays the merges over all
of them at once. Pre-tokens are encoded independently of their context, so the result matches a
single replay over the whole corpus without shuffling any text.
"""

from base64 import b64decode
from collections.abc import Iterator, Mapping
from functools import cached_property
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from pyspark.sql.types import BinaryType, StructField, StructType

from tandemhours.llm.merge_replay import MergeTable, replay_merges
from tandemhours.llm.pre_tokens import character_kinds, split_pre_tokens
from tandemhours.llm.support.arrays import lengths_to_offsets
from tandemhours.llm.support.blocks import (
    Block,
    Columns,
    group_blocks,
    map_blocks,
    map_partitions,
    texts_in,
)
from tandemhours.llm.support.utf8 import sanitize_utf8

# Bytes of text per merge replay. Larger shards deduplicate more work but use more memory.
SHARD_BYTES = 6 << 20

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def encode_byte_pairs(docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``ids``.

    The token ids match ``tiktoken`` output for the same rank file with no special tokens;
    special-token strings are encoded as ordinary text. The checksum covers the ids as little-endian
    32-bit integers, the format used in training shards.

    Null or empty text produces no ids. Text is never truncated, even if it is a single long word.
    Rows are encoded independently, so duplicate rows and null document ids are preserved, and empty
    input produces empty output. Other columns are ignored, and no shuffle is required.
    """
    vocabulary = Vocabulary.from_file(ranks_path)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        ShardEncoder(vocabulary)
    )
    shard_bytes = SHARD_BYTES

    def encode_partition(blocks: Iterator[Block]) -> Iterator[Columns]:
        for shard in group_blocks(blocks, shard_bytes):
            for block, ids in zip(
                shard, broadcast_encoder.value.encode(map(texts_in, shard))
            ):
                packed_ids = ids.values.to_numpy().astype("<u4")
                spans = pairwise(ids.offsets.to_pylist())
                digests = [
                    sha256(packed_ids[start:end]).hexdigest() for start, end in spans
                ]
                yield block["doc_id"], ids.value_lengths().cast(
                    pa.int64()
                ), digests, ids

    texts_df = docs.select(col("doc_id").cast("bigint"), sanitize_utf8("text"))
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, ids array<int>"
    return map_partitions(texts_df, encode_partition, schema)


def decode_byte_pairs(encoded_df: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Replace the ``ids`` column with a binary ``decoded`` column.

    The output is binary because a slice of ids may split a multi-byte character. A null or empty
    list decodes to empty bytes, and a null or out-of-vocabulary id decodes to U+FFFD. All rows,
    including duplicates, and all other columns are preserved, except that an existing ``decoded``
    column is replaced. Empty input produces empty output.
    """
    broadcast_vocabulary = encoded_df.sparkSession.sparkContext.broadcast(
        Vocabulary.from_file(ranks_path)
    )
    input_df = encoded_df.drop("decoded").withColumn("ids", coalesce("ids", array()))

    def decode_block(block: Block) -> Columns:
        return *block.drop_columns("ids").columns, broadcast_vocabulary.value.decode(
            block["ids"]
        )

    schema = StructType(
        [*input_df.drop("ids").schema, StructField("decoded", BinaryType())]
    )
    return map_blocks(input_df, decode_block, schema.toNullable())


class Vocabulary:
    """A token-to-rank mapping. Every single byte must be a token, and ranks must be unique."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        if len(set(ranks.values())) < len(ranks):
            raise ValueError("Two tokens have the same rank")
        self.ranks = ranks

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in lines})

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, token_bytes), b"")

    @cached_property
    def _spellings(self) -> pa.Array:
        tokens_by_rank = [_REPLACEMENT_BYTES] * (max(self.ranks.values()) + 2)
        for token, rank in self.ranks.items():
            tokens_by_rank[rank] = token
        return pa.array(tokens_by_rank, pa.binary())


class ShardEncoder:
    """Encodes a shard of texts with a single merge replay."""

    def __init__(self, vocabulary: Vocabulary):
        self._kinds = character_kinds()
        self._merges = MergeTable(vocabulary.ranks)
        self._tokens = pa.array(vocabulary.ranks.keys(), pa.large_binary())
        self._alone = pa.array(
            [[rank] for rank in vocabulary.ranks.values()], pa.large_list(pa.int32())
        )

    def encode(self, batches: Iterator[list[str]]) -> Iterator[pa.ListArray]:
        """Yield one array per input batch, containing the token ids of each text."""
        pre_tokens, counts = zip(
            *(split_pre_tokens(texts, self._kinds) for texts in batches)
        )
        dict_encoded = pa.concat_arrays(pre_tokens).dictionary_encode()
        word_ids = self._encode_words(dict_encoded.dictionary)
        spans = pairwise(lengths_to_offsets([len(batch) for batch in pre_tokens]))
        for (start, end), counts_per_text in zip(spans, counts):
            batch_ids = word_ids.take(dict_encoded.indices[start:end])
            offsets = lengths_to_offsets(batch_ids.value_lengths().to_numpy())[
                lengths_to_offsets(counts_per_text)
            ]
            yield pa.ListArray.from_arrays(offsets, batch_ids.flatten())

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode each word. Exact vocabulary matches become one token, even if no merge produces it."""
        indices = (
            pc.index_in(words, self._tokens).fill_null(-1).to_numpy().astype(np.int64)
        )
        unmatched = np.flatnonzero(indices < 0)
        indices[unmatched] = len(self._alone) + np.arange(len(unmatched))
        merged_ids = replay_merges(words.take(unmatched), self._merges)
        return pa.concat_arrays([self._alone, merged_ids]).take(indices)
