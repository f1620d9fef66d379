"""Test the Fenwick tree against prefix sums and fill-in-the-middle against string slicing."""

import re
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tandemhours.llm import queries
from tandemhours.llm.fenwick import FenwickTree, TextUnitIndex
from tandemhours.llm.infilling import InfillingConfig, fill_in_the_middle, restore_text
from tandemhours.llm.sql import INFILLED_TEXTS_SQL
from tests.compare import assert_tables_equal, rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}
TEXTS = st.lists(st.text(st.sampled_from("ab \n\t\x00é日😀"), max_size=40), max_size=6)
MARKER_EDGE_CASES = ["<", "P>", "<<S", "M><", "<P <S <M", "a<P>b", "<S>", "x<M>"]


def split_into_units(text: str, unit: str) -> list[str]:
    return re.findall(UNIT_PATTERNS[unit], text)


def reference_infill(doc_id: int | None, text: str, config: InfillingConfig) -> tuple:
    units = split_into_units(text, config.unit)
    markers = config.markers
    digest = sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    is_ineligible = (
        doc_id is None or not text or any(marker in text for marker in markers.values())
    )
    if is_ineligible or draws[2] % 100 >= config.percent:
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    context = [markers["prefix"] + prefix, markers["suffix"] + suffix]
    form = "spm" if draws[3] % 100 < config.suffix_first_percent else "psm"
    output = (
        "".join(context if form == "psm" else context[::-1])
        + markers["middle"]
        + middle
    )
    return doc_id, len(units), form, len(prefix), len(middle), output, text


@pytest.mark.parametrize("size", [1, 2, 3, 7, 8, 9, 100])
def test_fenwick_tree_matches_prefix_sums(size):
    counts = np.random.default_rng(size).integers(0, 3, (size, 2))
    prefix_sums = np.vstack([[0, 0], counts.cumsum(axis=0)])
    tree = FenwickTree(counts)
    assert np.array_equal(tree.totals_before(np.arange(size + 1)), prefix_sums)
    targets = np.arange(prefix_sums[-1, 0] + 1)
    indices, totals = tree.descend(targets)
    assert np.array_equal(
        indices, np.searchsorted(prefix_sums[:, 0], targets, "right") - 1
    )
    assert np.array_equal(totals, prefix_sums[indices])


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.sampled_from(list(UNIT_PATTERNS)), st.integers(1, 9))
def test_locates_unit_boundaries_for_any_block_size(texts, unit, block_bytes):
    index = TextUnitIndex([text.encode() for text in texts], unit, block_bytes)
    units_per_text = [split_into_units(text, unit) for text in texts]
    assert index.unit_counts.tolist() == [len(units) for units in units_per_text]
    for count in range(max(map(len, units_per_text), default=0) + 1):
        byte_offsets, char_offsets = index.locate(np.minimum(count, index.unit_counts))
        prefixes = ["".join(units[:count]) for units in units_per_text]
        assert char_offsets.tolist() == [len(prefix) for prefix in prefixes]
        assert (byte_offsets - index.bounds[:-1]).tolist() == [
            len(p.encode()) for p in prefixes
        ]


@pytest.mark.parametrize(
    "rules",
    [
        InfillingConfig(),
        InfillingConfig(seed=7, percent=100, suffix_first_percent=50, unit="word"),
        InfillingConfig(
            unit="line",
            prefix_marker="[é.*]",
            middle_marker="\x00",
            suffix_marker="<S>",
        ),
    ],
    ids=lambda config: config.unit,
)
def test_infilling_round_trips_edge_case_long_and_duplicate_rows(spark, rules):
    samples = [*EDGE_CASE_TEXTS, *MARKER_EDGE_CASES] * 8 + [
        TextGenerator(1, "fr").prose(9000),
        "😀\n" * 70_000,
    ]
    texts = {None: "No id.", **dict(enumerate(samples, start=-40))}
    docs = with_conflicting_columns(documents(spark, texts)).withColumn(
        "form", lit("other")
    )
    infilled_df = fill_in_the_middle(docs.union(docs), rules)
    actual = rows(
        infilled_df.select(
            "*", restore_text(infilled_df.output, infilled_df.form, rules)
        )
    )
    expected = [
        reference_infill(n, text or "", rules)
        for n, text in texts.items()
        for _ in range(2)
    ]
    assert actual == expected
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}


def test_empty_input_returns_no_rows(spark):
    assert rows(fill_in_the_middle(documents(spark, []))) == []


@pytest.mark.parametrize(
    "setting",
    [
        {"unit": "page"},
        {"middle_marker": "<P>"},
        {"middle_marker": ""},
        {"middle_marker": "##"},
    ],
    ids=str,
)
def test_rejects_invalid_or_irreversible_config(setting):
    with pytest.raises(ValueError):
        InfillingConfig(**setting)


def test_infilled_texts_query_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(INFILLED_TEXTS_SQL).to_arrow_table()
    assert_tables_equal(queries.infilled_texts(spark, medium_dir).toArrow(), expected)
