"""Test the run-length index against naive suffix sorting and repeat removal against a sliding window."""

from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tandemhours import session
from tandemhours.llm import queries, repeats
from tandemhours.llm.run_length_index import END_SENTINEL, RunLengthIndex
from tandemhours.llm.support.corpus import read_table
from tests.balance import NO_SKEW_JOIN_CONF, get_largest_task_share
from tests.builders import make_df
from tests.compare import rows
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, documents

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"\0", b"\xff", b"a", b"abcabcabc", b"\0" * 9]), max_size=25
)


def brute_force_repeats(texts: dict[int, str | None], window_size: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                removed_mask[start : start + window_size] = True
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        retained = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(
            (doc_id, len(data), list(zip(boundaries[::2], boundaries[1::2])), retained)
        )
    return results


@settings(max_examples=200, deadline=None, database=None)
@given(REPETITIVE_CHUNKS.map(b"".join))
def test_bwt_runs_and_matching_statistics_match_naive_suffix_array(data):
    suffix_array = sorted(range(len(data) + 1), key=lambda start: data[start:])
    runs = [
        (symbol, len(starts), starts[0], starts[-1])
        for symbol, run in groupby(
            suffix_array, lambda start: data[start - 1] if start else END_SENTINEL
        )
        for starts in [list(run)]
    ]
    index = RunLengthIndex.build(data)
    assert (
        list(zip(index.symbols, index.lengths, index.first_samples, index.last_samples))
        == runs
    )

    predecessors = dict(zip(suffix_array[1:], suffix_array))
    expected = [
        (
            predecessors[start],
            min(len(commonprefix([data[start:], data[predecessors[start] :]])), 12),
        )
        for start in range(len(data))
    ]
    assert list(zip(*index.matching_statistics(cap=12))) == expected


def test_repeated_text_adds_few_bwt_runs():
    text = TextGenerator(1).prose(40).encode()
    single_copy_runs, multi_copy_runs = (
        len(RunLengthIndex.build(text * copies).symbols) for copies in (1, 50)
    )
    assert multi_copy_runs <= single_copy_runs + 4


@pytest.mark.parametrize(
    ("size", "shard_bytes", "probe_one_in"),
    [(100, 1 << 18, 32), (100, 1500, 32), (7, 300, 32), (100, 400, 2)],
)
def test_repeat_removal_is_independent_of_sharding(
    spark, monkeypatch, size, shard_bytes, probe_one_in
):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(repeats, "PROBE_ONE_IN", probe_one_in)
    monkeypatch.setattr(repeats, "PASSAGE_WINDOWS", 700)
    generator = TextGenerator(2, "fr")
    page = generator.prose(12)
    boilerplate = generator.prose(3)
    line = "=" * 3 + generator.prose(2)[:80]
    borderline = TextGenerator(3).prose(5)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[page] * 20,
        *(generator.reworded(page, 0.04) for _ in range(20)),
        *(
            f"{generator.sentence()}{boilerplate}{generator.sentence()}\n{line}{n}"
            for n in range(30)
        ),
        *(
            f"<{borderline[:100]}>",
            f"[{borderline[:100]}]",
            f"({borderline[:99]})",
            borderline[:50],
            borderline[50:100],
        ),
        *("a" * 100, "a" * 101, "a" * 30_000, "né " * 4000, "\0" * 250),
        generator.prose(300) * 2,
    ]
    texts_by_id = dict(
        zip(generator.random.sample(range(-500, 500), len(texts)), texts)
    )
    actual = rows(repeats.find_repeats(documents(spark, texts_by_id), size))
    assert actual == brute_force_repeats(texts_by_id, size)


def test_segments_are_split_and_shuffled_once_without_hot_anchor_skew(spark):
    text_expr = "IF(id % 3 = 0, repeat('=', 100), left(sha2(string(id), 512), 100))"
    passages_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "0L AS start", f"binary({text_expr}) data"
    )
    with session.settings(spark, NO_SKEW_JOIN_CONF):
        segments_df = repeats._assign_segment_shards(
            passages_df, min_bytes=100, width=33
        )
        plan = segments_df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("MapInArrow") == plan.count("Exchange") == 1
        assert get_largest_task_share(segments_df) < 0.2
        assert rows(segments_df.groupBy("home").count()) == [(None, 10_000)]


def test_remove_repeats_keeps_valid_utf8_and_drops_fully_removed_documents(spark):
    passage = TextGenerator(4).prose(6)
    # In UTF-8, the characters before the passage share their last byte and those after it share their first.
    texts = [f"é{passage}é", f"one ©{passage}è two", passage, "", None]
    input_rows = [(doc_id, text, -1) for doc_id, text in enumerate(texts)]
    docs = make_df(spark, input_rows, "doc_id int, text string, n_chars int")
    deduplicated_df = repeats.remove_repeats(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df) == [
        (0, texts[0], -1),
        (1, "one © two", 9),
        (3, "", -1),
        (4, None, -1),
    ]


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    texts = dict(rows(read_table(spark, small_dir, "documents"), "doc_id", "text"))
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in brute_force_repeats(texts, 100)
    ]
    assert rows(queries.repeated_passages(spark, small_dir)) == expected
