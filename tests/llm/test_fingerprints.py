"""Test content-defined chunking against a byte-by-byte reference, and fingerprint robustness."""

import pytest

from tandemhours.llm.__main__ import main
from tandemhours.llm.fingerprints import (
    GEAR_TABLE,
    Chunker,
    fingerprint_documents,
    with_containment,
)
from tandemhours.llm.support.corpus import read_table
from tests.builders import make_df, numbered
from tests.compare import rows
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator


def reference_chunks(data: bytes) -> list[bytes]:
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(data, start=1):
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**32
        zero_bits = 8 if end - start <= 64 else 4
        is_boundary = end - start >= 16 and rolling_hash >> (32 - zero_bits) == 0
        if is_boundary or end - start == 256 or end == len(data):
            chunks.append(data[start:end])
            start = end
    return chunks


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], TextGenerator(1).prose(900), "a" * 2000], ids=len
)
def test_chunks_match_reference_rolling_hash(text):
    assert Chunker().split(text.encode()) == reference_chunks(text.encode())


def test_rejects_chunk_size_too_large_for_fingerprint():
    with pytest.raises(ValueError, match="at most 65535"):
        Chunker(longest=1 << 16)


def test_containment_is_shared_byte_fraction_and_tolerates_shifts(spark):
    generator = TextGenerator(2, "de")
    text = generator.prose(5000)
    other_text = generator.prose(5000)
    pairs = [
        (text, text),
        (text, f"Inserted. {text[:9000]} and more {text[9000:]}"),
        (text, other_text + text),
        (other_text + text, text),
        (text, other_text),
        (text, None),
        ("", text),
        (None, ""),
    ]
    docs = make_df(spark, numbered(pairs), "doc_id int, text string, b string")
    compared_df = fingerprint_documents(docs, against=["b"])
    containments = [
        containment for _, containment in rows(compared_df, "doc_id", "b.containment")
    ]
    assert containments == pytest.approx([1, 1, 1, 0.5, 0, 0, 0, 1], abs=0.01)

    left_chunks, right_chunks = (
        set(Chunker().split(side.encode())) for side in pairs[3]
    )
    assert containments[3] == sum(map(len, left_chunks & right_chunks)) / sum(
        map(len, left_chunks)
    )
    fingerprints_df = compared_df.selectExpr(
        "doc_id", "fingerprint", "b.fingerprint AS b", "0 containment"
    )
    recomputed = rows(with_containment(fingerprints_df, "fingerprint", "b"))
    assert [row[3] for row in recomputed] == containments
    assert [a == b for _, a, b, _ in recomputed] == [True, *[False] * 6, True]


def test_cli_writes_one_fingerprint_per_distinct_text(spark, small_dir, tmp_path):
    main(
        ["document_fingerprints", "--input", small_dir, "--output", f"{tmp_path}/out"],
        spark,
    )
    docs = read_table(spark, small_dir, "documents")
    joined_df = spark.read.parquet(f"{tmp_path}/out").join(docs, "doc_id")
    counts = joined_df.selectExpr(
        "count(DISTINCT text)", "count(DISTINCT text, fingerprint)"
    ).first()
    assert counts[0] == counts[1] > 0
