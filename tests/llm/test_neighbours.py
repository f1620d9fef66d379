"""Test the neighbouring-document lookup against a sorted list."""

import pytest

from tandemhours.llm.fingerprints import Chunker, fingerprint_documents
from tandemhours.llm.neighbours import with_next_text
from tests.builders import make_df
from tests.compare import rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("count", "ids"), [(0, 1), (1, 1), (5, 1), (600, 200), (600, 2**61)]
)
def test_with_next_text_handles_duplicate_and_null_ids(spark, count, ids):
    generator = TextGenerator(count)
    texts = [
        *EDGE_CASE_TEXTS,
        generator.prose(3000),
        *(generator.sentence() for _ in range(count)),
    ][:count]
    keyed_rows = [(generator.random.randint(-ids, ids), text) for text in texts]
    keyed_rows += keyed_rows[1:4]
    null_id_rows = [(None, text) for text in texts[1:3]]
    docs = make_df(
        spark, keyed_rows + null_id_rows, "doc_id bigint, text string"
    ).repartition(3)

    sorted_rows = sorted((doc_id, text or "") for doc_id, text in keyed_rows)
    expected = [(None, text, text) for _, text in null_id_rows]
    expected += sorted(
        (*row, sorted_rows[i - 1][1]) for i, row in enumerate(sorted_rows)
    )
    assert rows(with_next_text(with_conflicting_columns(docs))) == expected


def test_neighbour_containment_is_weighted_by_shared_chunk_length(spark):
    generator = TextGenerator(1)
    parts = [generator.prose(40) for _ in range(6)]
    texts = [first + second for first, second in zip(parts, parts[1:])]
    fingerprints_df = fingerprint_documents(
        with_next_text(documents(spark, texts)), ["next"]
    )
    chunk_sets = [set(Chunker().split(text.encode())) for text in texts]
    assert rows(fingerprints_df, "doc_id", "next.containment") == [
        (n, sum(map(len, chunks & chunk_sets[n - 1])) / sum(map(len, chunks)))
        for n, chunks in enumerate(chunk_sets)
    ]
