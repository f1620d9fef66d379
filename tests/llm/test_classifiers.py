"""Test language, toxicity and quality classifiers on held-out data. Insults and spam are synthetic."""

import math
import re
import zlib
from collections import Counter
from dataclasses import astuple

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col, expr, when

from tandemhours.llm import queries, toxicity
from tandemhours.llm.language import (
    identify_languages,
    filter_by_language,
    fit_language_profiles,
)
from tandemhours.llm.quality import fit_logistic_curve, fit_quality_model, score_quality
from tandemhours.llm.support import blocks
from tandemhours.llm.support.arrays import sigmoid
from tandemhours.llm.support.corpus import in_fold, sample_labelled_docs, read_table
from tandemhours.session import run_concurrently
from tests.builders import make_df
from tests.compare import rows
from tests.llm.texts import SYLLABLES, TextGenerator, documents

INSULTS = ["blorgface", "blorghead", "blorgs", "snarkwit"]


def build_ngram_profile(texts: list[str], size: int) -> list[str]:
    """Return the most frequent n-grams, breaking ties by length and then alphabetically."""
    padded = " ".join(["", *re.findall(r"[^\W\d_]+", " ".join(texts).lower()), ""])
    counts = Counter(
        padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda gram: (-counts[gram], len(gram), gram))[:size]


def is_in_fold(doc_id: int, num_folds: int, fold_index: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold_index


def labels(spark, label_col: str, values: list[int | None]):
    return make_df(spark, list(enumerate(values)), f"doc_id bigint, {label_col} int")


def fit_reference_noisy_or(
    texts: list[str], targets: list[int], config: toxicity.TrainingConfig
):
    """Fit a pure-Python noisy-OR model on unhashed features and return its scoring function."""

    def featurize(text: str) -> list[set]:
        sentences = filter(
            None, (re.findall(r"\w+", part) for part in re.split("[.!?]", text.lower()))
        )
        return [
            {(word[:size], size) for word in words for size in (4, 5, 6, None)}
            for words in sentences
        ]

    def logistic(log_odds: float) -> float:
        return (1 + math.tanh(log_odds / 2)) / 2

    def predict_probs(bag: list[set]) -> list[float]:
        return [
            logistic(weights["bias"] + sum(weights.get(f, 0) for f in features))
            for features in bag
        ]

    bags = [featurize(text) for text in texts]
    clean_counts = Counter()
    toxic_counts = Counter()
    for bag, target in zip(bags, targets):
        (toxic_counts if target else clean_counts).update(set().union(*bag))
    base_rate = (toxic_counts.total() + 1) / (
        toxic_counts.total() + sum(clean_counts[f] for f in toxic_counts) + 2
    )
    toxic_llr = math.log(config.offensive_purity / base_rate)
    clean_llr = math.log((1 - config.offensive_purity) / (1 - base_rate))
    prior = config.offensive_log_odds
    posterior = {
        f: logistic(prior + toxic_counts[f] * toxic_llr + clean_counts[f] * clean_llr)
        for f in toxic_counts
    }
    weights = {f: config.head_start * posterior[f] for f in toxic_counts}
    weights["bias"], squared_grads = config.prior_log_odds, Counter()
    for _ in range(config.steps):
        gradient = Counter(
            {f: config.sparsity * (1 - posterior[f]) for f in toxic_counts}
        )
        gradient["bias"] = weights["bias"] - config.prior_log_odds
        for bag, target in zip(bags, targets):
            clean_prob = math.prod(1 - p for p in predict_probs(bag))
            for features, p in zip(bag, predict_probs(bag)):
                slope = -clean_prob / (1 - clean_prob) if target else 1
                gradient.update(dict.fromkeys([*features, "bias"], slope * p))
        for f in weights:
            squared_grads[f] = config.memory * squared_grads[f] + gradient[f] ** 2
            step = gradient[f] / math.sqrt(1 + squared_grads[f])
            if f == "bias":
                weights[f] -= config.bias_rate * step
            else:
                weights[f] = max(weights[f] - config.rate * step, 0)
    return lambda text: 1 - math.prod(1 - p for p in predict_probs(featurize(text)))


def test_language_score_matches_out_of_place_distance(spark):
    train_texts = {
        language: TextGenerator(1, language).prose(60) for language in SYLLABLES
    }
    train_df = make_df(spark, list(train_texts.items()), "lang string, text string")
    profiles = fit_language_profiles(train_df, size=90, document_size=40)
    reference_profiles = {
        language: build_ngram_profile([text], 90)
        for language, text in train_texts.items()
    }
    texts = [
        TextGenerator(n, language).prose(1 + n)
        for language in SYLLABLES
        for n in range(4)
    ]
    expected = []
    for doc_id, doc_profile in enumerate(
        build_ngram_profile([text], 40) for text in texts
    ):
        distance, nearest = min(
            (
                sum(
                    abs(grams.index(g) - n) if g in grams else 90
                    for n, g in enumerate(doc_profile)
                ),
                name,
            )
            for name, grams in reference_profiles.items()
        )
        expected.append(
            (doc_id, nearest, pytest.approx(1 - distance / (90 * len(doc_profile))))
        )
    assert rows(identify_languages(documents(spark, texts), profiles)) == expected


def test_filters_out_texts_in_unknown_languages(spark):
    french, german = (
        TextGenerator(1, language).prose(200) for language in ("fr", "de")
    )
    train_rows = [
        ("fr", french),
        ("twin", french),
        ("de", german),
        (None, "xyz"),
        ("none", None),
    ]
    profiles = fit_language_profiles(
        make_df(spark, train_rows, "lang string, text string")
    )
    mostly_german = f"{french} {TextGenerator(2, 'de').prose(9000)}"
    texts = [
        None,
        "",
        "12 + 34 😀",
        "Слово за словом",
        TextGenerator(2, "fr").sentence(),
        mostly_german,
    ]
    docs = documents(spark, texts)
    predictions = rows(identify_languages(docs, profiles))
    assert predictions[:4] == [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "de", 0),
    ]
    assert [language for _, language, _ in predictions[4:]] == ["fr", "de"]
    assert rows(filter_by_language(docs, profiles), "doc_id") == [(4,), (5,)]
    assert rows(
        filter_by_language(docs, profiles, wanted=frozenset({"de"})), "doc_id"
    ) == [(5,)]


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    predictions = (
        queries.language_predictions(spark, medium_dir).join(docs, "doc_id").toPandas()
    )
    assert list(predictions.held_out) == [
        is_in_fold(doc_id, 4, 2) for doc_id in predictions.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98


def test_learns_toxic_sentence_spans_from_document_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 100_000)
    generator = TextGenerator(1)

    def make_insult() -> str:
        return " ".join(
            [*generator.words(3), generator.random.choice(INSULTS), *generator.words(3)]
        )

    targets = [int(n % 4 == 0) for n in range(400)]
    texts = [
        f"{generator.prose(5)} {make_insult() * target}! {generator.prose(5)}"
        for target in targets
    ]
    train_df = documents(spark, texts)
    labels_df = labels(spark, "toxic", targets)
    model = toxicity.train_toxicity_model(train_df, labels_df)
    repartitioned_model = toxicity.train_toxicity_model(
        train_df.repartition(5), labels_df
    )
    assert np.array_equal(repartitioned_model.weights, model.weights)

    insult = f"😀 {make_insult()}"
    long_text = generator.prose(2500)
    test_texts = [
        f"{long_text}\n{insult}? {generator.prose(2)}",
        f"{insult}. {insult}",
        long_text,
        None,
        "",
        "?!",
    ]
    scored = rows(toxicity.score_toxicity(documents(spark, test_texts), model))
    assert [score > 0.7 for _, score, _ in scored[:3]] == [True, True, False]
    assert [row[1:] for row in scored[3:]] == [(0, [])] * 3
    assert [test_texts[0][start:end] for start, end, _ in scored[0][2]] == [insult[2:]]
    _, doc_score, (first, second) = scored[1]
    assert doc_score == pytest.approx(1 - (1 - first.score) * (1 - second.score))


def test_sharded_training_matches_single_shard_and_reference_noisy_or(
    spark, monkeypatch
):
    generator = TextGenerator(3)
    config = toxicity.TrainingConfig(steps=4)
    targets = [int(n % 5 == 0) for n in range(100)]
    texts = [
        f"{generator.prose(3)} {INSULTS[n % 4] * (n % 5 == 0)}!" for n in range(120)
    ]
    docs = documents(spark, texts)
    labels_df = labels(spark, "toxic", targets)
    unsharded = toxicity.train_toxicity_model(docs, labels_df, training=config)
    monkeypatch.setattr(toxicity, "SHARD_BYTES", len("".join(texts[:100])) // 7 + 1)
    monkeypatch.setattr(blocks, "MAX_COLLECTED_BYTES", 0)
    sharded = toxicity.train_toxicity_model(docs, labels_df, training=config)
    assert sharded.bias == unsharded.bias and np.array_equal(
        sharded.weights, unsharded.weights
    )

    expected = map(fit_reference_noisy_or(texts[:100], targets, config), texts)
    scores = [score for _, score, _ in rows(toxicity.score_toxicity(docs, sharded))]
    assert scores == pytest.approx(list(expected), abs=1e-4)


def test_repeated_word_counts_once_per_sentence(spark):
    _, features = toxicity.Sentences(["buffalo"]).uses()
    model = toxicity.SentenceModel(features, np.full(len(features), 0.1), bias=-10.0)
    docs = documents(spark, ["Buffalo.", "buffalo " * 5000])
    (single_score,), (repeated_score,) = rows(
        toxicity.score_toxicity(docs, model), "score"
    )
    assert repeated_score == single_score < 0.001


def test_many_clean_sentences_do_not_make_document_toxic(spark):
    _, features = toxicity.Sentences(INSULTS[:1]).uses()
    model = toxicity.SentenceModel(features, np.full(len(features), 3.0), bias=-10.0)
    long_text = "All is well. " * 200_000
    docs = documents(
        spark, ["All is well.", long_text, f"{long_text}{INSULTS[0]}", INSULTS[0]]
    )
    short_clean, long_clean, long_toxic, short_toxic = (
        row[1] for row in rows(toxicity.score_toxicity(docs, model))
    )
    assert 0 < short_clean < long_clean < 0.01
    assert long_toxic == pytest.approx(
        1 - (1 - short_toxic) * (1 - long_clean), rel=1e-4
    )
    assert short_toxic > 0.7


def test_learns_rare_insult_that_always_cooccurs_with_common_one(spark):
    generator, (common, rare) = TextGenerator(2), INSULTS[:2]
    targets = [int(n % 5 == 0) for n in range(400)]
    texts = [
        f"{generator.prose(5)} {common * target}! {generator.prose(5)} {rare * (n % 40 == 0)}!"
        for n, target in enumerate(targets)
    ]
    model = toxicity.train_toxicity_model(
        documents(spark, texts), labels(spark, "toxic", targets)
    )
    test_df = documents(spark, [f"{generator.prose(5)} {rare}!", generator.prose(5)])
    scored = rows(toxicity.score_toxicity(test_df, model), "doc_id", "score")
    assert [score > 0.7 for _, score in scored] == [True, False]


def test_quality_model_separates_spam_from_prose_regardless_of_position(spark):
    generator = TextGenerator(1)

    def make_spam(num_words: int) -> str:
        return " | ".join(f"{word.upper()}$$$" for word in generator.words(num_words))

    targets = [int(n % 3 > 0) for n in range(300)]
    texts = [generator.prose(15) if target else make_spam(100) for target in targets]
    train_df = documents(spark, texts)
    labels_df = labels(spark, "quality", targets)
    model = fit_quality_model(train_df, labels_df)
    assert fit_quality_model(train_df.repartition(5), labels_df) == model

    test_texts = [
        generator.prose(5),
        generator.prose(9000),
        make_spam(40),
        generator.prose(100) + make_spam(50_000),
    ]
    test_texts += ["", None]
    scores = [
        score
        for _, score, _ in rows(score_quality(documents(spark, test_texts), model))
    ]
    assert min(scores[:2]) > 0.9 and max(scores[2:4]) < 0.1
    assert scores[4] == scores[5] == pytest.approx(2 / 3, abs=0.1)


@pytest.mark.parametrize("count", [3, 3000])
def test_quality_score_is_logistic_function_of_compressed_sizes(spark, count):
    generator = TextGenerator(4)

    def make_text(target: int, num_sentences: int) -> str:
        return (
            generator.prose(num_sentences)
            if target
            else generator.prose(num_sentences).upper()
        )

    targets = [int(n % 4 > 0) for n in range(count)]
    train_df = documents(
        spark, [make_text(target, 1 + n % 7) for n, target in enumerate(targets)]
    )
    model = fit_quality_model(train_df, labels(spark, "quality", targets))
    good_dict, bad_dict = map(
        zstandard.ZstdCompressionDict, astuple(model.dictionaries)
    )
    assert good_dict.dict_id() and bad_dict.dict_id()

    def compressed_size(data: bytes, dictionary: zstandard.ZstdCompressionDict) -> int:
        compressor = zstandard.ZstdCompressor(3, dictionary, write_dict_id=False)
        return sum(
            len(compressor.compress(data[i:][:1024])) for i in range(0, len(data), 1024)
        )

    def reference_score(data: bytes) -> float:
        base, intercept, slope, size_coef = model.curve
        evidence = intercept * len(data) + slope * (
            compressed_size(data, bad_dict) - compressed_size(data, good_dict)
        )
        evidence += size_coef * compressed_size(data, bad_dict)
        return 1 / (
            1 + math.exp(-base - evidence / (len(data) + model.half_weight_bytes))
        )

    test_texts = [
        make_text(target, num_sentences)
        for target in (0, 1)
        for num_sentences in (1, 2, 60)
    ]
    scores = [
        row[1] for row in rows(score_quality(documents(spark, test_texts), model))
    ]
    assert scores == pytest.approx(
        [reference_score(text.encode()) for text in test_texts]
    )
    assert count == 3 or max(scores[:3]) < 0.3 < min(scores[3:])


def test_calibration_recovers_true_logistic_coefficients():
    rng = np.random.default_rng(1)
    values = rng.normal(0, 0.03, 20_000)
    outcomes = rng.random(len(values)) < sigmoid(80 * values - 1)
    design_matrix = np.column_stack([np.ones((len(values), 2)), values])
    base, intercept, slope = fit_logistic_curve(design_matrix, outcomes)
    assert (base + intercept, slope) == pytest.approx((-1, 80), rel=0.06)


@pytest.mark.parametrize("values", [[], [None, 7], [0, 0], [1, 1, 1, 1]], ids=str)
def test_degenerate_labels_still_produce_valid_scores(spark, values):
    docs = documents(spark, ["Some words.", None, "Other words.", ""])
    model = toxicity.train_toxicity_model(docs, labels(spark, "toxic", values))
    toxicity_df = toxicity.score_toxicity(docs, model)
    quality_df = score_quality(
        docs, fit_quality_model(docs, labels(spark, "quality", values))
    )
    for scored_df in toxicity_df, quality_df:
        assert [0 <= score <= 1 for (score,) in rows(scored_df, "score")] == [True] * 4


def test_sample_is_bounded_and_excludes_labels_without_documents(spark):
    docs = documents(spark, {n: str(n) for n in range(0, 200, 10)})
    labels_df = labels(spark, "toxic", [0] * 200).union(
        labels(spark, "toxic", [1] * 200)
    )
    assert (
        rows(sample_labelled_docs(docs.union(docs), labels_df, "toxic", 15), "label")
        == [(1,)] * 15
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "threshold", "least_area"),
    [
        (queries.toxicity_scores, "toxic", (3, 1), 0.7, 0.85),
        (queries.quality_scores, "quality", (5, 0), 0.3, 0.97),
    ],
    ids=["toxicity", "quality"],
)
def test_held_out_auc_exceeds_minimum(
    spark, medium_dir, query, label, fold, threshold, least_area
):
    labels_df = read_table(spark, medium_dir, "labels")
    scored = query(spark, medium_dir).join(labels_df, "doc_id", "left").toPandas()
    assert list(scored.held_out) == [
        is_in_fold(doc_id, *fold) for doc_id in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= threshold)).all()
    positive, negative = (
        scored.score[scored.held_out & (scored[label] == n)].values for n in (1, 0)
    )
    assert (positive[:, None] > negative).mean() > least_area


@pytest.mark.parametrize(
    ("query", "table", "column", "other", "fold"),
    [
        (queries.language_predictions, "documents", "lang", "'xx'", (4, 2)),
        (queries.toxicity_scores, "labels", "toxic", "1 - toxic", (3, 1)),
        (queries.quality_scores, "labels", "quality", "1 - quality", (5, 0)),
    ],
    ids=["language", "toxicity", "quality"],
)
def test_held_out_labels_do_not_leak_into_results(
    spark, small_dir, tmp_path, query, table, column, other, fold
):
    for name in "documents", "labels":
        df = read_table(spark, small_dir, name)
        if name == table:
            perturbed_label = when(in_fold(*fold), expr(other)).otherwise(col(column))
            df = df.withColumn(column, perturbed_label)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    before, after = run_concurrently(
        spark,
        lambda: rows(query(spark, small_dir)),
        lambda: rows(query(spark, str(tmp_path))),
    )
    assert before == after
