"""Compression-based document quality scoring.

One zstandard dictionary is trained on good text and one on bad text. A document compresses better
with the dictionary of the class it resembles. The per-byte difference in compressed size is mapped
to a probability by a logistic regression fitted on a held-out calibration set. Very short texts
carry little signal, so their scores are shrunk toward the base rate, with the shrinkage strength
fitted on the same set. The compression ratio is also a feature, because highly repetitive text
compresses to almost nothing with either dictionary.

A dictionary helps mostly at the start of a frame. Texts are therefore compressed in short chunks,
so that all parts of a long document are weighted equally.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from tandemhours.llm.support.arrays import mix64, sigmoid
from tandemhours.llm.support.blocks import Block, Columns, get_utf8_bytes, map_blocks
from tandemhours.llm.support.corpus import select_id_and_text, sample_labelled_docs
from tandemhours.workspace import materialize, scratch_scope

SAMPLE_CHUNK_BYTES = 1024
DICTIONARY_BYTES = 110 << 10
COMPRESSION_LEVEL = 3
# One in this many labelled documents is held out from dictionary training for calibration.
CALIBRATION_SHARE = 3

# The trainer needs a minimum number of samples, so always add noise samples that match no text.
_NOISE_SAMPLES = [
    chunk.tobytes() for chunk in mix64(np.arange(16 * 16)).reshape(16, -1)
]
_HALF_WEIGHT_CHOICES = [1 << power for power in range(4, 13)]


class CompressionSizes(NamedTuple):
    """Byte sizes of a batch of texts, uncompressed and compressed with each dictionary."""

    plain: np.ndarray
    with_good: np.ndarray
    with_bad: np.ndarray

    def advantages(self) -> np.ndarray:
        """Return each text's per-byte saving with the good dictionary relative to the bad one."""
        return (self.with_bad - self.with_good) / np.maximum(self.plain, 1)

    def curve_terms(self, half_weight_bytes: int) -> np.ndarray:
        """Build the feature matrix: an intercept, then length-weighted 1, advantage and compression ratio."""
        raw_features = np.column_stack(
            [self.plain, self.with_bad - self.with_good, self.with_bad]
        )
        return np.insert(
            raw_features / (self.plain[:, None] + half_weight_bytes), 0, 1, axis=1
        )


@dataclass(frozen=True)
class CompressionDictionaries:
    """The good-text and bad-text dictionaries. Compressors are created lazily in each process."""

    good: bytes
    bad: bytes

    def measure(self, texts: Sequence[bytes]) -> CompressionSizes:
        """Compress each text with both dictionaries and return the sizes."""

        def compressed_size(data: bytes, compressor: zstandard.ZstdCompressor) -> int:
            chunks = (
                data[i : i + SAMPLE_CHUNK_BYTES]
                for i in range(0, len(data), SAMPLE_CHUNK_BYTES)
            )
            return sum(map(len, map(compressor.compress, chunks)))

        sizes = (
            [compressed_size(data, compressor) for data in texts]
            for compressor in self._compressors
        )
        return CompressionSizes(*np.array([list(map(len, texts)), *sizes]))

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        zstd_dicts = map(zstandard.ZstdCompressionDict, (self.good, self.bad))
        return [
            zstandard.ZstdCompressor(COMPRESSION_LEVEL, d, write_dict_id=False)
            for d in zstd_dicts
        ]


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and a logistic model that maps sizes to a quality probability."""

    dictionaries: CompressionDictionaries
    curve: tuple[float, ...]
    """Coefficients for the ``curve_terms`` features. The first is the prior log-odds."""
    half_weight_bytes: int
    """Text length at which the features get half weight."""

    def log_odds(self, sizes: CompressionSizes) -> np.ndarray:
        """Return the log-odds that each text is of good quality."""
        return (sizes.curve_terms(self.half_weight_bytes) * self.curve).sum(axis=1)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_chunks: int = 8192,
) -> QualityModel:
    """Fit the model on up to ``max_examples`` documents whose ``quality`` is 0 or 1.

    Each dictionary is trained on up to ``max_chunks`` chunks, sampled from all parts of its
    examples. Only these chunks and three sizes per calibration example are collected to the driver.
    With no labels, every score is 0.5.
    """
    is_calibration = pmod("draw", lit(CALIBRATION_SHARE)) == 0
    with scratch_scope():
        examples = materialize(
            sample_labelled_docs(docs, labels, "quality", max_examples)
        )
        good_dict, bad_dict = (
            _train_dictionary(
                examples.filter(~is_calibration & (col("label") == label)), max_chunks
            )
            for label in (1, 0)
        )
        dictionaries = CompressionDictionaries(good_dict, bad_dict)
        calibration_rows = map_blocks(
            examples.filter(is_calibration),
            lambda block: (
                *dictionaries.measure(get_utf8_bytes(block)),
                block["label"],
            ),
            "plain bigint, with_good bigint, with_bad bigint, label int",
        ).collect()
    *size_columns, y_true = np.array(sorted(calibration_rows)).reshape(-1, 4).T
    sizes = CompressionSizes(*size_columns)

    def fit_candidate(half_weight_bytes: int) -> QualityModel:
        features = sizes.curve_terms(half_weight_bytes)
        coefficients = fit_logistic_curve(features, y_true == 1)
        if coefficients[-1] < 0:
            # Repetitiveness must never raise a score, so fix this coefficient at zero and refit.
            coefficients = *fit_logistic_curve(features[:, :-1], y_true == 1), 0.0
        return QualityModel(dictionaries, coefficients, half_weight_bytes)

    def log_loss(model: QualityModel) -> float:
        log_odds = model.log_odds(sizes)
        return (np.logaddexp(0, log_odds) - y_true * log_odds).sum()

    return min(map(fit_candidate, _HALF_WEIGHT_CHOICES), key=log_loss)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, the probability ``score`` that the full text is good, and its ``advantage``.

    A null or empty text has zero advantage and gets the base rate. Rows are scored independently,
    so duplicate rows and null ids are preserved, and empty input gives empty output.
    No shuffle is needed.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_block(block: Block) -> Columns:
        sizes = broadcast_model.value.dictionaries.measure(get_utf8_bytes(block))
        return (
            block["doc_id"],
            sigmoid(broadcast_model.value.log_odds(sizes)),
            sizes.advantages(),
        )

    return map_blocks(
        select_id_and_text(docs),
        score_block,
        "doc_id bigint, score double, advantage double",
    )


def fit_logistic_curve(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit logistic coefficients by Platt scaling, whose smoothed targets keep all weights finite.

    The first feature is the intercept, with its weight fixed at the base rate's log-odds. The
    remaining weights are fitted.
    """
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    intercept = np.log((positives + 1) / (negatives + 1))
    predictors = features[:, 1:]

    def log_loss(candidate_weights: np.ndarray) -> float:
        log_odds = intercept + predictors @ candidate_weights
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum()

    weights = np.zeros(predictors.shape[1])
    for _ in range(100):
        probs = sigmoid(intercept + predictors @ weights)
        hessian = predictors.T * (probs * (1 - probs)) @ predictors + 1e-9 * np.eye(
            len(weights)
        )
        newton_step = np.linalg.solve(hessian, predictors.T @ (probs - targets))
        next_weights = min(
            (weights - newton_step / 2**halvings for halvings in range(8)), key=log_loss
        )
        if log_loss(next_weights) > log_loss(weights) - 1e-9:
            break
        weights = next_weights
    return float(intercept), *weights.tolist()


def _train_dictionary(examples: DataFrame, max_chunks: int) -> bytes:
    chunk_starts = explode(sequence(lit(1), length("data"), lit(SAMPLE_CHUNK_BYTES)))
    chunks = (
        examples.filter("text != ''")
        .select("draw", col("text").cast("binary").alias("data"))
        .withColumn("start", chunk_starts)
        .select(
            xxhash64("draw", "start"), substring("data", "start", SAMPLE_CHUNK_BYTES)
        )
        .toDF("lot", "piece")
    )
    # Sort only the sampling hashes to find the cutoff, then collect just the selected chunks.
    (cutoff,) = (
        chunks.select("lot").orderBy("lot").limit(max_chunks).agg(F.max("lot")).first()
    )
    samples = [
        bytes(chunk)
        for _, chunk in sorted(chunks.filter(col("lot") <= cutoff).collect())
    ]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES,
        samples + _NOISE_SAMPLES,
        k=200,
        d=6,
        split_point=1.0,
        level=COMPRESSION_LEVEL,
    ).as_bytes()
