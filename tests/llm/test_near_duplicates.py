"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tandemhours.llm import near_duplicates, panels, queries
from tandemhours.llm.minhash import MinHashConfig, ParitySketches, parity_bits
from tandemhours.llm.prefix_filter import build_rare_shingle_buckets
from tandemhours.llm.support.corpus import read_table
from tests.compare import rows
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, documents


def get_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}


def brute_force_duplicate_groups(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if groups[a] != groups[b] and 0 < 75 * len(
            shingles[a] | shingles[b]
        ) <= 100 * len(shingles[a] & shingles[b]):
            min_id, max_id = sorted((groups[a], groups[b]))
            groups = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in groups.items()
            }
    return [(n, len(shingles[n]), groups[n], groups[n] == n) for n in sorted(texts)]


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def generate_filled_forms(count: int) -> list[str]:
    """Fill a 16-field template with random values. Every tenth form copies some from the previous form."""
    rng, forms = Random(count), []
    for index in range(count):
        values = [rng.randrange(20) for _ in range(16)]
        for field in (
            rng.sample(range(16), rng.randint(7, 10)) if index % 10 == 9 else ()
        ):
            values[field] = forms[-1][field]
        forms.append(values)
    template = " ".join(
        f"{make_numbered_words(f'{n}-', 0, 8)} {{}} {make_numbered_words(f'{n}-', 8, 16)}"
        for n in range(16)
    )
    return [template.format(*values) for values in forms]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("common", [0, 100, 300])
def test_corrected_jaccard_estimate_is_unbiased(bits, common):
    minhash = MinHashConfig(bits=bits)
    texts = [
        make_numbered_words(f"{pair}-", start, start + 354).encode()
        for pair in range(150)
        for start in (0, 350 - common)
    ]
    packed = minhash.signatures(minhash.minima(minhash.shingle_sets(texts)))
    assert {len(signature) for signature in packed} == {32 * bits}
    estimates = minhash.estimate(
        minhash.unpack(packed[0::2]), minhash.unpack(packed[1::2])
    )
    assert estimates.mean() == pytest.approx(common / (700 - common), abs=0.02)


def test_pairs_at_threshold_share_lsh_band_and_pass_estimate_filter():
    minhash = MinHashConfig()
    texts = [
        make_numbered_words(f"{pair}-", 0, stop).encode()
        for pair in range(5000)
        for stop in (7, 8)
    ]
    minima = minhash.minima(minhash.shingle_sets(texts))
    keys = minhash.band_keys(minima)
    signatures = minhash.unpack(minhash.signatures(minima))
    assert np.mean(keys[0::2] == keys[1::2]) == pytest.approx(0.75**5, abs=0.01)
    assert (keys[0::2] == keys[1::2]).any(axis=1).all()
    assert (
        minhash.estimate(signatures[0::2], signatures[1::2]).min()
        > minhash.least_estimate
    )


def test_groups_large_clusters_chains_borderline_pairs_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(panels, "TILE_DOCUMENTS", 24)
    generator = TextGenerator(1)
    page = generator.prose(14)
    boilerplate = generator.prose(8)
    long_text = generator.prose(4000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[page] * 30,
        *(generator.reworded(page, n / 1500) for n in range(90)),
        *(f"{boilerplate} {generator.prose(2)}" for _ in range(60)),
        *(
            make_numbered_words("chain", offset, offset + 60)
            for offset in range(0, 120, 6)
        ),
        *(make_numbered_words("edge", 0, stop) for stop in (79, 104)),
        *(make_numbered_words("miss", 0, stop) for stop in (78, 104)),
        *("Two\tWORDS", " two words\n", "two words more", "É", "é", "a b", "a b"),
        long_text,
        generator.reworded(long_text, 0.01),
    ]
    texts_by_id = dict(
        zip(generator.random.sample(range(-500, 500), len(texts)), texts)
    )
    groups_df = near_duplicates.near_duplicate_groups(documents(spark, texts_by_id))
    assert rows(groups_df) == brute_force_duplicate_groups(texts_by_id)


def test_boilerplate_bucket_skips_pairwise_comparison(spark, monkeypatch):
    original_compare = panels.compare
    candidate_counts = []

    def counting_compare(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(panels, "TILE_DOCUMENTS", 1)
    monkeypatch.setattr(panels, "compare", counting_compare)
    forms = [
        f"{make_numbered_words('form', 0, 104)} {make_numbered_words(f'{n}-', 0, 20)}"
        for n in range(40)
    ]
    assert near_duplicates.drop_near_duplicates(documents(spark, forms)).count() == len(
        forms
    )
    assert candidate_counts[0] >= len(forms) and candidate_counts[1] == 0


def test_parity_sketches_give_lower_bound_on_symmetric_difference():
    generator = TextGenerator(2)
    words = generator.words(700)
    texts = [
        generator.reworded(" ".join(words[: 30 * n]), n / 200).encode()
        for n in range(24)
    ]
    shingle_sets = MinHashConfig().shingle_sets(texts)
    pairs = list(combinations(range(len(shingle_sets)), 2))
    bounds = ParitySketches(
        [parity_bits(shingles) for shingles in shingle_sets]
    ).least_difference(*np.array(pairs).T)
    differences = np.array(
        [len(np.setxor1d(shingle_sets[a], shingle_sets[b])) for a, b in pairs]
    )
    assert (bounds <= differences).all() and bounds.sum() > differences.sum() / 3


def test_prefix_filter_keeps_all_similar_pairs_and_prunes_most_others(spark):
    texts = generate_filled_forms(200) + [
        make_numbered_words("edge", 0, stop) for stop in (78, 79, 104, 137, 138)
    ]
    docs = documents(spark, texts).selectExpr("*", "doc_id AS component")
    buckets = [set() for _ in texts]
    for bucket, doc_id in rows(
        build_rare_shingle_buckets(docs, MinHashConfig()), "bucket", "doc_id"
    ):
        buckets[doc_id].add(bucket)
    shingles = [get_shingles(text) for text in texts]
    pairs = list(combinations(range(len(texts)), 2))
    similar = {
        (a, b)
        for a, b in pairs
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    }
    candidates = {(a, b) for a, b in pairs if buckets[a] & buckets[b]}
    assert (201, 202) in similar and len(similar) > 10
    assert similar <= candidates and len(candidates) < len(pairs) / 4


def test_rebucketing_filled_forms_lowers_cost_without_losing_matches(
    spark, monkeypatch
):
    original_work, costs = near_duplicates._work, []

    def recording_work(members) -> int:
        costs.append(original_work(members))
        return costs[-1]

    monkeypatch.setattr(panels, "TILE_DOCUMENTS", 24)
    monkeypatch.setattr(near_duplicates, "_work", recording_work)
    forms = dict(enumerate(generate_filled_forms(250)))
    groups_df = near_duplicates.near_duplicate_groups(documents(spark, forms))
    assert rows(groups_df) == brute_force_duplicate_groups(forms)
    band_cost, rare_shingle_cost = costs
    assert rare_shingle_cost < band_cost


def test_near_duplicates_query_matches_brute_force(spark, small_dir):
    texts = dict(rows(read_table(spark, small_dir, "documents"), "doc_id", "text"))
    assert rows(
        queries.near_duplicates(spark, small_dir)
    ) == brute_force_duplicate_groups(texts)
