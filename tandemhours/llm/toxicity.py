"""Toxicity classification with multiple-instance learning.

Labels are per document, but toxic content is usually limited to a sentence or two. A logistic model
therefore scores sentences, and a document is clean only if all its sentences are:
P(toxic) = 1 - ∏(1 - p). Training maximises the likelihood of the document labels under this
noisy-OR, so the model learns to identify toxic sentences without sentence-level labels.

Features are hashed words and word prefixes, which generalize to inflected forms. They are binary
per sentence, so repeating a harmless word does not raise the score. Weights are non-negative, so
adding harmless words cannot lower it either.

Once a single sentence explains a document's label, the gradient for the others vanishes. Features
that occur almost only in toxic documents therefore get a higher initial weight and a lower penalty.

A single model is trained regardless of the dataset size. Examples are sharded across the executors,
and each training step uses the full-batch gradient summed over all shards.

Every sentence has a small baseline probability, the noisy-OR leak, for toxicity that no known word
explains. Scoring caps the total leak per document so that length alone cannot make it toxic.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tandemhours.llm.support.arrays import mix64, run_start_mask, sigmoid, sorted_unique
from tandemhours.llm.support.blocks import (
    Block,
    Columns,
    map_blocks,
    map_partitions,
    rows_of,
    sum_over_blocks,
    texts_in,
)
from tandemhours.llm.support.corpus import select_id_and_text, sample_labelled_docs
from tandemhours.llm.support.words import to_code_points, split_words
from tandemhours.workspace import materialize, scratch_scope

NUM_FEATURES = 1 << 22
STEM_LENGTHS = (4, 5, 6)
# Approximate text size per gradient task. Does not affect the trained model.
SHARD_BYTES = 8 << 20
# Cap on the total that baseline sentence probabilities add to a document's hazard, -log P(clean).
MAX_LEAK = 0.01

_SENTENCE_TERMINATORS = to_code_points(".!?\n…。！？")
# Gradients are quantized to multiples of this so that their sums are exact and order-independent.
_GRADIENT_UNIT = 2.0**-28


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with projected RMSProp."""

    steps: int = 24
    rate: float = 3.0
    bias_rate: float = 0.5
    memory: float = 0.8
    """Per-step decay factor for the accumulated squared gradients, which scale down updates."""
    sparsity: float = 0.05
    """L1 penalty, relative to the log-likelihood summed over documents."""
    prior_log_odds: float = -10.5
    """Initial value and prior mean of the bias. Low enough for thousands of harmless sentences."""
    offensive_log_odds: float = -8.0
    """Prior log-odds that a feature is offensive."""
    offensive_purity: float = 0.95
    """Fraction of documents containing an offensive feature that are toxic."""
    head_start: float = 6.0
    """Initial weight of a feature that is offensive with probability 1."""


@dataclass(frozen=True)
class SentenceModel:
    """Sparse logistic model: a sentence's log-odds are ``bias`` plus its feature weights."""

    features: np.ndarray
    """Ids of the features with non-zero weight, in ascending order."""
    weights: np.ndarray
    bias: float

    @cached_property
    def table(self) -> np.ndarray:
        """Dense weight vector indexed by feature id, built lazily in the process that uses it."""
        table = np.zeros(NUM_FEATURES, np.float32)
        table[self.features] = self.weights
        return table


class Sentences:
    """Sentence spans and hashed features for a batch of texts.

    A sentence ends at terminal punctuation or a newline and contains at least one word.
    """

    def __init__(self, texts: Sequence[str]):
        words = split_words(texts)
        terminators = np.flatnonzero(
            np.isin(words.points, _SENTENCE_TERMINATORS, kind="sort")
        )
        is_first_word = run_start_mask(np.searchsorted(terminators, words.starts))
        self.owners = (
            np.searchsorted(words.bounds, np.flatnonzero(is_first_word), "right") - 1
        )
        self.starts = words.starts[is_first_word] - words.text_starts[self.owners]
        self.ends = (
            words.ends[np.roll(is_first_word, -1)] - words.text_starts[self.owners]
        )

        hashes = [words.hashes()]
        for length in STEM_LENGTHS:
            stem_ends = np.minimum(words.starts + length, words.ends)
            hashes.append(mix64(words.hashes_between(words.starts, stem_ends) + length))
        self._features = (np.concatenate(hashes) & (NUM_FEATURES - 1)).astype(np.int32)
        self._sentences = np.tile(
            np.cumsum(is_first_word, dtype=np.int32) - 1, len(hashes)
        )

    def uses(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence id, feature id) pairs as two arrays."""
        return _deduplicate_feature_pairs(self._sentences, self._features)

    def log_odds(self, model: SentenceModel) -> np.ndarray:
        """Return the log-odds that each sentence is toxic."""
        has_weight = model.table.take(self._features) > 0
        sentence_ids, features = _deduplicate_feature_pairs(
            self._sentences[has_weight], self._features[has_weight]
        )
        return model.bias + np.bincount(
            sentence_ids, model.table[features], len(self.owners)
        )


class Bags(NamedTuple):
    """Labelled documents as bags of sentences, with features mapped to model column indices."""

    labels: np.ndarray
    documents: np.ndarray
    """The document index of each sentence."""
    sizes: np.ndarray
    """The number of entries in ``columns`` for each sentence."""
    columns: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[str], labels: np.ndarray, feature_to_column: np.ndarray
    ) -> "Bags":
        """Build bags from texts, dropping features with a negative ``feature_to_column`` entry."""
        sentences = Sentences(texts)
        sentence_ids, features = sentences.uses()
        columns = feature_to_column[features]
        sizes = np.bincount(sentence_ids[columns >= 0], minlength=len(sentences.owners))
        return cls(labels, sentences.owners, sizes, columns[columns >= 0])

    def add_counts(self, counts: np.ndarray) -> None:
        """Add each column's clean and toxic document frequencies to ``counts`` in place."""
        documents, columns = _deduplicate_feature_pairs(
            self.documents.repeat(self.sizes), self.columns
        )
        np.add.at(
            counts.ravel(), self.labels[documents] * counts.shape[1] + columns, 1.0
        )

    def add_gradient(self, gradient: np.ndarray, weights: np.ndarray) -> None:
        """Add the negative log-likelihood gradient in place. ``weights[-1]`` is the bias."""
        sentence_ids = np.arange(len(self.sizes)).repeat(self.sizes)
        columns = self.columns.astype(int)
        log_odds = weights[-1] + np.bincount(
            sentence_ids, weights.take(columns), len(self.sizes)
        )
        hazards = np.bincount(
            self.documents, np.logaddexp(0, log_odds), len(self.labels)
        )
        # Derivative of the negative log-likelihood w.r.t. each document's hazard, -log P(clean).
        hazard_grads = np.where(
            self.labels == 1, -1 / np.expm1(hazards.clip(1e-12, 50)), 1
        )
        sentence_grads = np.rint(
            hazard_grads[self.documents] * sigmoid(log_odds) / _GRADIENT_UNIT
        )
        sentence_grads *= _GRADIENT_UNIT
        np.add.at(gradient, columns, sentence_grads.repeat(self.sizes))
        gradient[-1] += sentence_grads.sum()


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    training: TrainingConfig = TrainingConfig(),
) -> SentenceModel:
    """Train on the full text of up to ``max_examples`` documents whose ``toxic`` label is 0 or 1.

    Only features that occur in toxic documents can get a weight. Collected and broadcast arrays
    are sized by the number of such features, at most ``NUM_FEATURES``. Without toxic examples, no
    weights are learned and all scores are near 0.
    """
    with scratch_scope():
        examples_df = materialize(
            sample_labelled_docs(docs, labels, "toxic", max_examples)
        )
        (total_bytes,) = examples_df.agg(F.sum(octet_length("text"))).first()
        shards = ceil((total_bytes or 1) / SHARD_BYTES)
        features = _collect_distinct_features(examples_df.filter("label = 1"))
        if not features.size:
            return SentenceModel(features, np.zeros(0), training.prior_log_odds)
        bags = materialize(
            _pack_feature_bags(examples_df.repartition(shards), features)
        )
        weights = _fit_weights(
            partial(_sum_over_bags, bags, shards), len(features), training
        )
    nonzero = np.flatnonzero(weights[:-1])
    return SentenceModel(features[nonzero], weights[nonzero], float(weights[-1]))


def score_toxicity(
    docs: DataFrame, model: SentenceModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the toxicity ``score`` and the flagged ``sentences`` of each document.

    A sentence is flagged if its probability is at least ``threshold``. Each has a ``score`` and
    ``start`` and ``end`` character offsets, spanning its first word to its last.

    A text that is null or has no words scores 0, and one with only zero-weight features stays below
    ``MAX_LEAK`` regardless of length. Rows are scored independently, so duplicates and null ids are
    preserved and empty input gives empty output. No shuffle is needed.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_block(block: Block) -> Columns:
        sentences = Sentences(texts_in(block))
        log_odds = sentences.log_odds(model_bc.value)
        hazards = np.bincount(
            sentences.owners, np.logaddexp(0, log_odds), block.num_rows
        )
        counts = np.bincount(sentences.owners, minlength=block.num_rows)
        excess_leak = np.maximum(
            counts * np.logaddexp(0, model_bc.value.bias) - MAX_LEAK, 0
        )
        probabilities = sigmoid(log_odds)
        flagged = [[] for _ in range(block.num_rows)]
        for i in np.flatnonzero(probabilities >= threshold):
            span = sentences.starts[i], sentences.ends[i], probabilities[i]
            flagged[sentences.owners[i]].append(span)
        return block["doc_id"], 1 - np.exp(excess_leak - hazards), flagged

    sentence_type = "struct<start: bigint, end: bigint, score: double>"
    schema = f"doc_id bigint, score double, sentences array<{sentence_type}>"
    return map_blocks(select_id_and_text(docs), score_block, schema)


def _collect_distinct_features(examples_df: DataFrame) -> np.ndarray:
    def extract_features(block: Block) -> Columns:
        return [sorted_unique(Sentences(texts_in(block)).uses()[1])]

    features_df = map_blocks(
        examples_df.select("text"), extract_features, "feature int"
    ).distinct()
    return np.sort(features_df.toArrow()["feature"].to_numpy())


def _pack_feature_bags(examples_df: DataFrame, features: np.ndarray) -> DataFrame:
    """Serialize each block's ``Bags`` to one row, so training steps need not re-tokenize text."""
    features_bc = examples_df.sparkSession.sparkContext.broadcast(features)

    def pack_blocks(blocks: Iterator[Block]) -> Iterator[Columns]:
        feature_to_column = np.full(NUM_FEATURES, -1, np.int32)
        feature_to_column[features_bc.value] = np.arange(len(features_bc.value))
        for block in blocks:
            bags = Bags.of(
                texts_in(block), block["label"].to_numpy(), feature_to_column
            )
            yield [[array.astype(np.int32).tobytes()] for array in bags]

    return map_partitions(
        examples_df, pack_blocks, ", ".join(f"{name} binary" for name in Bags._fields)
    )


def _sum_over_bags(
    bags: DataFrame,
    shards: int,
    add: Callable,
    shape: tuple[int, ...],
    *arguments: np.ndarray,
) -> np.ndarray:
    args_bc = bags.sparkSession.sparkContext.broadcast(arguments)

    def add_blocks(total: np.ndarray, blocks: Iterator[Block]) -> None:
        for block in blocks:
            for row in rows_of(block):
                add(
                    Bags(*(np.frombuffer(data, np.int32) for data in row)),
                    total,
                    *args_bc.value,
                )

    total = sum_over_blocks(bags, add_blocks, shape, shards)
    args_bc.destroy()
    return total


def _fit_weights(
    sum_over_bags: Callable[..., np.ndarray], columns: int, training: TrainingConfig
) -> np.ndarray:
    """Run projected RMSProp and return one weight per column, followed by the bias."""
    toxic_probs = _estimate_toxic_probability(
        *sum_over_bags(Bags.add_counts, (2, columns)), training
    )
    weights = np.append(training.head_start * toxic_probs, training.prior_log_odds)
    learning_rates = np.append(np.full(columns, training.rate), training.bias_rate)
    squared_grads = np.zeros_like(weights)
    for _ in range(training.steps):
        gradient = sum_over_bags(Bags.add_gradient, weights.shape, weights)
        gradient[:-1] += training.sparsity * (1 - toxic_probs)
        gradient[-1] += weights[-1] - training.prior_log_odds
        squared_grads = training.memory * squared_grads + gradient**2
        weights = weights - learning_rates * gradient / np.sqrt(1 + squared_grads)
        weights[:-1] = weights[:-1].clip(min=0)
    return weights


def _estimate_toxic_probability(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Return each feature's posterior probability of being offensive, given its document counts."""
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    purity = max(training.offensive_purity, base_rate)
    log_likelihood_ratio = toxic_counts * np.log(
        purity / base_rate
    ) + clean_counts * np.log((1 - purity) / (1 - base_rate))
    return sigmoid(training.offensive_log_odds + log_likelihood_ratio)


def _deduplicate_feature_pairs(
    row_ids: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = sorted_unique(row_ids.astype(np.int64) * NUM_FEATURES + features)
    return (pairs // NUM_FEATURES).astype(np.int32), (
        pairs & (NUM_FEATURES - 1)
    ).astype(np.int32)
