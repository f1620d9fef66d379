"""Document fingerprinting with content-defined chunking.

A rolling gear hash over the last 32 bytes determines chunk boundaries, so an insertion shifts only
nearby boundaries. Chunking is normalised to narrow the size distribution: a boundary requires two
more zero bits below the normal size and two fewer above it. See Xia et al., "FastCDC" (2016).

A fingerprint is the set of a text's chunks. Each chunk is encoded as a 48-bit digest followed by a
16-bit length, and the set is sorted in ascending order and serialised as base64.
"""

import base64
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit
from pyspark.sql.types import DoubleType, StructField, StructType
from xxhash import xxh3_64_intdigest

from tandemhours.llm.support.arrays import mix64, sorted_unique
from tandemhours.llm.support.blocks import Block, Columns, get_utf8_bytes, map_blocks

GEAR_TABLE = (mix64(np.arange(256)) >> 32).astype(np.uint32)
_NORMALISATION_BITS = 2
_LENGTH_MASK = 0xFFFF


@dataclass(frozen=True)
class Chunker:
    """A FastCDC chunker with sizes in bytes. Fingerprints are comparable only if the sizes match."""

    shortest: int = 16
    normal: int = 64
    longest: int = 256

    def __post_init__(self):
        if not (0 < self.shortest <= self.normal <= self.longest <= _LENGTH_MASK):
            raise ValueError(
                f"Chunk sizes must ascend from 1 to at most {_LENGTH_MASK}"
            )

    def split(self, data: bytes) -> list[bytes]:
        """Split bytes into chunks. Only the last chunk can be shorter than ``shortest``."""
        hashes = GEAR_TABLE.take(np.frombuffer(data, np.uint8))
        for shift in 1, 2, 4, 8, 16:
            hashes[shift:] += hashes[:-shift] << shift
        threshold = 2**32 // self.normal
        strict_boundaries = (hashes < threshold >> _NORMALISATION_BITS).tobytes()
        loose_boundaries = (hashes < threshold << _NORMALISATION_BITS).tobytes()

        chunks, start = [], 0
        while start < len(data):
            end = (
                strict_boundaries.find(
                    1, start + self.shortest - 1, start + self.normal
                )
                + 1
                or loose_boundaries.find(1, start + self.normal, start + self.longest)
                + 1
                or start + self.longest
            )
            chunks.append(data[start:end])
            start = end
        return chunks

    def chunk_set(self, data: bytes) -> np.ndarray:
        """Return the distinct chunks encoded as integers, in ascending order."""
        chunks = self.split(data)
        digests = np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64, len(chunks))
        return sorted_unique(
            digests << 16 | np.fromiter(map(len, chunks), np.uint64, len(chunks))
        )


def fingerprint_documents(
    docs: DataFrame, against: Sequence[str] = (), chunker: Chunker = Chunker()
) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` and the ``fingerprint`` of each document's full text.

    Each additional text column named in ``against`` produces a struct column of the same name with
    its ``text``, its ``fingerprint`` and the ``containment`` of the document in it.

    A null text is treated as empty and has an empty fingerprint. Rows are processed independently,
    so duplicate rows and null ids are preserved, and empty input gives empty output. No shuffle is
    required.
    """

    def fingerprint_block(block: Block) -> Columns:
        doc_sets = [chunker.chunk_set(data) for data in get_utf8_bytes(block)]
        columns = [
            block["doc_id"],
            block["n_chars"],
            [to_text(chunks) for chunks in doc_sets],
        ]
        for name in against:
            texts = get_utf8_bytes(block, name)
            other_sets = [chunker.chunk_set(data) for data in texts]
            columns.append(
                list(
                    zip(
                        texts,
                        map(to_text, other_sets),
                        map(containment, doc_sets, other_sets),
                    )
                )
            )
        return columns

    inputs = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(length("text"), lit(0)).cast("bigint").alias("n_chars"),
        *(col(name).cast("string") for name in ["text", *against]),
    )
    comparison_type = "struct<text: string, fingerprint: string, containment: double>"
    schema = "doc_id bigint, n_chars bigint, fingerprint string"
    schema += "".join(f", `{name}` {comparison_type}" for name in against)
    return map_blocks(inputs, fingerprint_block, schema)


def with_containment(pairs: DataFrame, part: str, whole: str) -> DataFrame:
    """Add or replace ``containment``, the fraction of fingerprint ``part`` contained in ``whole``.

    A null fingerprint is treated as the fingerprint of an empty text.
    """

    def append_containment(block: Block) -> Columns:
        part_sets, whole_sets = (
            map(from_text, get_utf8_bytes(block, name)) for name in (part, whole)
        )
        return *block.columns, list(map(containment, part_sets, whole_sets))

    inputs = pairs.drop("containment")
    schema = StructType([*inputs.schema, StructField("containment", DoubleType())])
    return map_blocks(inputs, append_containment, schema)


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Return the fraction of ``part``'s distinct chunks also in ``whole``, weighted by byte length.

    The result is 1 if both chunk sets are empty and 0 if only one is.
    """
    if not (part.size and whole.size):
        return float(part.size == whole.size)
    lengths = part & _LENGTH_MASK
    is_shared = whole.take(np.searchsorted(whole, part), mode="clip") == part
    return int(lengths[is_shared].sum()) / int(lengths.sum())


def to_text(chunks: np.ndarray) -> str:
    """Serialise a chunk set to a base64 fingerprint."""
    return base64.b64encode(chunks.astype(">u8").tobytes()).decode()


def from_text(fingerprint: str | bytes) -> np.ndarray:
    """Deserialise a base64 fingerprint to a chunk set."""
    return np.frombuffer(base64.b64decode(fingerprint), ">u8").astype(np.uint64)
