"""Test the latent space against exact SVD, and leak search against injected leaks and brute force."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest

from tandemhours.llm import decontamination, queries
from tandemhours.llm.decontamination import (
    decontaminate,
    find_leaks,
    flag_contamination,
)
from tandemhours.llm.latent_space import LatentSpace, fit_latent_space, tf_idf_rows
from tandemhours.llm.leak_search import BenchmarkIndex, LeakRules, lcs_length
from tandemhours.llm.support import postings
from tandemhours.llm.support.corpus import read_table
from tests.builders import make_df
from tests.compare import rows
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, TextGenerator, documents

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.fixture(scope="module")
def planted(spark):
    """Return benchmark items, a corpus where document n paraphrases item n, and its latent space."""
    generator = TextGenerator(1)
    items = [" ".join(generator.words(15 + n % 45)) for n in range(150)]
    contaminated = [
        f"{generator.prose(9)} {generator.reworded(item, 0.2)} {generator.prose(5)}"
        for item in items
    ]
    docs = documents(
        spark,
        contaminated + [generator.prose(30) for _ in range(500)] + EDGE_CASE_TEXTS,
    )
    return items, docs, fit_latent_space(docs)


def embed_in_filler(generator: TextGenerator, text: str, offset: int) -> str:
    """Surround the text with synthetic filler consisting of one repeated rare word."""
    word = generator.random.choice(generator.vocabulary[1000:])
    return " ".join([*[word] * (24 + offset), text, *[word] * 30])


def reference_lcs_length(left: list, right: list) -> int:
    """Return the length of the longest common subsequence."""
    row = [0] * (len(right) + 1)
    for a in left:
        prev_row, row = row, [0]
        for j, b in enumerate(right):
            row.append(max(prev_row[j] + (a == b), prev_row[j + 1], row[j]))
    return row[-1]


def brute_force_matches(texts: list[str], items: list[tuple]) -> set[tuple[int, int]]:
    """Return all pairs where the text contains the item's answer and half its words in order."""
    return {
        (doc_id, item_id)
        for (doc_id, text), (item_id, question, answer) in product(
            enumerate(texts), items
        )
        if f" {answer} " in text
        and reference_lcs_length(question_words := question.split(), text.split())
        >= max(len(question_words) / 2, 8)
    }


def find_indexed_matches(
    items: list[tuple], texts: list[str], space: LatentSpace
) -> set[tuple[int, int]]:
    index = BenchmarkIndex(items, space, LeakRules())
    return {(doc_id, item_id) for doc_id, item_id, _ in index.search(texts)}


def test_lcs_length_matches_reference():
    rng = Random(1)
    for _ in range(300):
        left, right = (rng.choices("abcd", k=rng.randrange(80)) for _ in range(2))
        assert lcs_length(left, right) == reference_lcs_length(left, right)


def test_randomised_svd_finds_leading_singular_vectors(spark):
    generators = [TextGenerator(2, language) for language in SYLLABLES]
    texts = [
        generator.prose(20)
        for n, generator in enumerate(generators)
        for _ in range(60 + 60 * n)
    ]
    space = fit_latent_space(documents(spark, texts), rank=3, columns=256, passes=4)
    matrix = np.vstack(list(tf_idf_rows(texts, space.idf, 256, 512)))
    _, values, vectors = np.linalg.svd(matrix, full_matrices=False)
    assert space.singular_values == pytest.approx(values[:3], rel=0.01)
    alignment = np.diag(vectors[:3] @ space.basis) * space.singular_values
    assert np.abs(alignment) == pytest.approx(np.ones(3), abs=0.01)


def test_paraphrase_recall_is_at_least_90_percent_without_false_positives(
    spark, planted
):
    items, docs, space = planted
    benchmark = make_df(spark, list(enumerate(items)), ITEMS_SCHEMA)
    matches = set(rows(find_leaks(docs, benchmark, space=space), "doc_id", "item_id"))
    assert matches <= {(n, n) for n in range(len(items))}
    assert len(matches) >= 0.9 * len(items)

    # With the cosine threshold disabled, every candidate from the index is verified.
    docs_subset = docs.filter("doc_id < 30")
    items_subset = benchmark.filter("item_id < 30")
    exhaustive_leaks = find_leaks(
        docs_subset, items_subset, LeakRules(min_cosine=-2), space
    )
    assert rows(exhaustive_leaks, "doc_id", "item_id") == [(n, n) for n in range(30)]


@pytest.mark.parametrize("share", [0.2, 0.3, 0.4, 0.5])
def test_recall_against_brute_force_on_large_benchmark(planted, share):
    generator = TextGenerator(8)
    items = [
        (n, " ".join(generator.words(16 + n % 45)), f"answer{n}") for n in range(3000)
    ]
    texts = [
        f"{generator.prose(3)} {generator.reworded(question, share)} {answer} {generator.prose(2)}"
        for _, question, answer in items[:200]
    ]
    expected = brute_force_matches(texts, items)
    actual = find_indexed_matches(items, texts, planted[2])
    assert len(expected) == len(texts)
    assert actual <= expected and len(actual) >= 0.9 * len(expected)


def test_search_tolerates_word_insertions_and_deletions(planted):
    generator = TextGenerator(9)
    items = [(n, " ".join(generator.words(20 + n % 40)), "") for n in range(100)]

    def perturb_word(position: int, word: str) -> str:
        return {2: "", 5: f"{word} {' '.join(generator.words(2))}"}.get(
            position % 6, word
        )

    texts = [
        " ".join(perturb_word(*word) for word in enumerate(text.split()))
        for _, text, _ in items
    ]
    assert len(find_indexed_matches(items, texts, planted[2])) >= 95


def test_large_benchmark_needs_fewer_embeddings_than_passages(planted, monkeypatch):
    generator = TextGenerator(10)
    original_embed = LatentSpace.embed
    batch_sizes = []
    boilerplate = "Which one of the following four statements about this is true?"
    items = [
        (n, f"{boilerplate} {' '.join(generator.words(40))}", "") for n in range(12_000)
    ]
    index = BenchmarkIndex(items, planted[2], LeakRules())

    def counting_embed(space, columns, weights):
        batch_sizes.append(len(columns))
        return original_embed(space, columns, weights)

    monkeypatch.setattr(LatentSpace, "embed", counting_embed)
    texts = [f"{generator.prose(30)} {boilerplate}" for _ in range(100)]
    assert not list(index.search(texts))
    assert 0 < sum(batch_sizes) < len(" ".join(texts).split()) / LeakRules().stride


def test_finds_all_items_with_overlapping_text(planted):
    generator = TextGenerator(15)
    shared_prefix = " ".join(generator.words(19))
    items = [
        (n, f"{shared_prefix} {' '.join(generator.words(40))}", "") for n in range(30)
    ]
    items += [(n, " ".join(generator.vocabulary[:9]), "") for n in range(30, 60)]
    matches = find_indexed_matches(items, [shared_prefix, items[-1][1]], planted[2])
    assert matches == {(n // 30, n) for n in range(60)}


def test_very_short_items_match_as_exact_phrases_at_every_offset(planted, monkeypatch):
    monkeypatch.setattr(postings, "MATCHES_AT_ONCE", 5)
    generator = TextGenerator(11)
    phrases = [generator.words(size) for size in range(1, 8) for _ in range(2)]
    phrases += [phrases[-1][:4], phrases[-1][2:], phrases[-1]]
    items = [(n, " ".join(words).title() + "?", "") for n, words in enumerate(phrases)]
    texts = [
        " ".join(generator.words(offset) + words)
        for words in phrases
        for offset in range(12)
    ]
    texts += [
        " ".join(fragment) for words in phrases for fragment in (words[:1], words[1:])
    ]
    assert find_indexed_matches(items, texts, planted[2]) == {
        (doc_id, item_id)
        for (doc_id, text), (item_id, words) in product(
            enumerate(texts), enumerate(phrases)
        )
        if f" {' '.join(words)} " in f" {text} "
    }


def test_short_question_matches_only_with_its_answer(planted):
    generator = TextGenerator(12)
    question, answer = (" ".join(generator.words(count)) for count in (7, 8))
    items = [(0, question, answer), (1, "Two plus two?", "Four")]
    contaminated = [
        embed_in_filler(generator, f"{question}? Answer: {answer}.", n)
        for n in range(12)
    ]
    contaminated.append(generator.reworded(f"{question} {answer}", 0.2))
    texts = [*contaminated, "Two plus two is four.", "Two plus two is five.", question]
    expected = {(n, 0) for n in range(len(contaminated))} | {(len(contaminated), 1)}
    assert find_indexed_matches(items, texts, planted[2]) == expected


def test_leak_span_points_to_first_occurrence(spark, planted):
    generator = TextGenerator(13)
    item = planted[0][20]
    prefix = f"😀 {generator.prose(4)} "
    texts = ["Other text.", f"{prefix}{item}. {generator.prose(20)} {item}"]
    leaks = find_leaks(
        documents(spark, texts),
        make_df(spark, [(1, item)], ITEMS_SCHEMA),
        space=planted[2],
    )
    assert rows(leaks, "start", "end") == [(len(prefix), len(prefix) + len(item))]


def test_flag_contamination_breaks_ties_by_lowest_item_id(spark):
    leak_rows = [
        (1, 9, 1.0, True, 0.9),
        (1, 4, 1.0, False, 0.5),
        (1, 2, 0.8, True, 1.0),
    ]
    schema = "doc_id bigint, item_id bigint, lcs_share double, answer_found boolean, cosine double"
    flagged_df = flag_contamination(
        documents(spark, ["", ""]), make_df(spark, leak_rows * 2, schema)
    )
    assert rows(flagged_df) == [
        (0, False, 0, *[None] * 4),
        (1, True, 3, 4, 1.0, False, 0.5),
    ]


def test_document_with_contaminated_original_is_dropped_only_if_part_of_leak_remains(
    spark, planted
):
    generator = TextGenerator(14)
    item = planted[0][20]
    prefix = generator.prose(5)
    suffix = generator.prose(5)
    fragments = {0: item[:30], 1: item[-30:], 2: ""}
    trimmed_texts = {
        n: f"{prefix} {fragment} {suffix}" for n, fragment in fragments.items()
    }
    docs = documents(
        spark, trimmed_texts | {3: generator.prose(40), 4: None, None: prefix}
    )
    originals = documents(spark, [f"{prefix} {item} {suffix}"] * 5)
    benchmark = make_df(spark, [(1, item)], ITEMS_SCHEMA)
    clean_df = decontaminate(docs, benchmark, originals=originals.union(originals))
    assert rows(clean_df, "doc_id") == [(None,), (2,), (3,), (4,)]


def test_handles_formatting_answers_excerpts_and_edge_case_items(
    spark, planted, monkeypatch
):
    monkeypatch.setattr(decontamination, "BENCHMARK_PART_BYTES", 2000)
    generator = TextGenerator(3)
    short_item, question, article = (generator.words(count) for count in (15, 40, 300))
    partial_question = " ".join([*question[:16], *["other"] * 16, *question[32:]])
    texts = [
        f"{generator.prose(3000)} {', '.join(short_item).upper()}",
        f"{generator.prose(4)} {partial_question} The answer is forty two. {generator.prose(4)}",
        f"{generator.prose(4)} {partial_question} {generator.prose(4)}",
        f"{generator.prose(4)} {' '.join(article[100:160])} {generator.prose(4)}",
        " ".join(sorted(question)) + " forty two",
        "Too short to tell.",
    ]
    items = [(1, " ".join(short_item), None)] * 2 + [
        (2, " ".join(question), "Forty-two")
    ]
    items += [(None, " ".join(article), ""), (4, "Too short to tell.", None)]
    items += [(5, None, None), (6, "", "x"), (7, "?!", None)]
    benchmark = make_df(spark, items, f"{ITEMS_SCHEMA}, answer string")
    leaks = find_leaks(documents(spark, texts), benchmark, space=planted[2])
    actual = rows(leaks, "doc_id", "item_id", "answer_found")
    assert actual == [(0, 1, True), (1, 2, True), (3, None, False), (5, 4, True)]


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(min_cosine=2)], ids=["both", "runs"]
)
def test_finds_short_verbatim_items_in_filler_at_every_offset(spark, planted, rules):
    generator = TextGenerator(4)
    items = {size: " ".join(generator.words(size)) for size in range(8, 26)}
    cases = list(product(items, range(12)))
    texts = [embed_in_filler(generator, items[size], offset) for size, offset in cases]
    benchmark = make_df(spark, list(items.items()), ITEMS_SCHEMA)
    leaks = find_leaks(documents(spark, texts), benchmark, rules, planted[2])
    expected = [(n, size, 1.0) for n, (size, _) in enumerate(cases)]
    assert rows(leaks, "doc_id", "item_id", "lcs_share") == expected


def test_finds_short_items_in_filler_without_exact_ngram_match(spark, planted):
    generator = TextGenerator(5)
    items = {size: generator.words(size) for size in range(9, 26)}
    perturbed = {
        size: " ".join("other" if n % 7 == 6 else word for n, word in enumerate(words))
        for size, words in items.items()
    }
    cases = list(product(items, range(12)))
    texts = [
        embed_in_filler(generator, perturbed[size], offset) for size, offset in cases
    ]
    benchmark = make_df(
        spark, [(size, " ".join(words)) for size, words in items.items()], ITEMS_SCHEMA
    )
    leaks = find_leaks(documents(spark, texts), benchmark, space=planted[2])
    assert rows(leaks, "doc_id", "item_id") == [
        (n, size) for n, (size, _) in enumerate(cases)
    ]


def test_surrounding_words_do_not_lower_short_item_cosine(spark, planted):
    generator = TextGenerator(6)
    words = generator.words(80)
    benchmark = make_df(spark, [(1, " ".join(words[24:32]))], ITEMS_SCHEMA)
    leaks = find_leaks(documents(spark, [" ".join(words)]), benchmark, space=planted[2])
    assert rows(leaks, "item_id", "cosine") == [(1, 1.0)]


def test_finds_excerpts_at_any_offset_but_not_short_or_scattered_ones(spark, planted):
    generator = TextGenerator(7)
    item = generator.words(59)
    excerpts = [item[start : start + 19] for start in range(41)]
    too_short = [item[start : start + 18] for start in range(42)]
    scattered = [
        item[start : start + 10] + item[start + 20 : start + 30] for start in range(12)
    ]
    texts = [
        embed_in_filler(generator, " ".join(words), offset)
        for words, offset in product(excerpts + too_short + scattered, range(12))
    ]
    benchmark = make_df(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    leaks = find_leaks(documents(spark, texts), benchmark, space=planted[2])
    assert rows(leaks, "doc_id") == [(n,) for n in range(12 * len(excerpts))]


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, medium_dir
):
    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    items = [
        normalize(text)
        for (text,) in rows(read_table(spark, medium_dir, "benchmark"), "text")
    ]
    texts = rows(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items)))
        for doc_id, text in texts
    ]
    assert (
        rows(queries.benchmark_leaks(spark, medium_dir), "doc_id", "contaminated")
        == expected
    )
