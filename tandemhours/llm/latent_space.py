"""Latent semantic analysis (LSA) using the leading singular vectors of a corpus's TF-IDF matrix.

The matrix A has one row per passage. Signed feature hashing maps words to a fixed number of columns,
so no vocabulary is built. A is never materialised either: randomised SVD needs only the product
A^T A Omega for a thin random matrix Omega, which is a sum over passages that tasks compute in
parallel. See Halko, Martinsson and Tropp, "Finding structure with randomness" (2011), for the
Nystrom method.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tandemhours.llm.support.arrays import (
    lengths_to_offsets,
    ragged_range,
    sorted_unique,
)
from tandemhours.llm.support.blocks import Block, sum_over_blocks, texts_in
from tandemhours.llm.support.corpus import select_id_and_text
from tandemhours.llm.support.words import split_words

# Number of hash buckets for passage-level document frequencies.
FREQUENCY_BUCKETS = 1 << 18

_ROW_BATCH_SIZE = 256
_TERM_BATCH_SIZE = 768


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model that embeds sequences of hashed words as low-dimensional dense vectors."""

    idf: np.ndarray
    basis: np.ndarray
    """The right singular vectors, each divided by its singular value. One row per column of A."""
    singular_values: np.ndarray

    def terms(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's column index in A and its signed IDF weight."""
        return _hash_features(words, self.idf, len(self.basis))

    def embed(self, columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Embed each row of terms as a unit vector, or the zero vector if all its weights are zero."""
        vectors = np.empty((len(columns), 1, self.basis.shape[1]), np.float32)
        batch_size = max(_TERM_BATCH_SIZE // columns.shape[1], 1)
        for offset in range(0, len(columns), batch_size):
            batch = slice(offset, offset + batch_size)
            np.matmul(
                weights[batch, None, :],
                self.basis.take(columns[batch], 0),
                vectors[batch],
            )
        return normalise_rows(vectors[:, 0])


def fit_latent_space(
    docs: DataFrame,
    rank: int = 160,
    columns: int = 4096,
    passage_words: int = 512,
    passes: int = 1,
    oversampling: int = 16,
    seed: int = 0,
) -> LatentSpace:
    """Fit a latent space on all passages of all documents.

    One scan counts document frequencies, then each of ``passes`` further scans multiplies by A^T A.
    Additional passes improve the accuracy of the trailing singular vectors. Only fixed-size arrays
    are collected and broadcast. If the corpus has no words, every embedding is the zero vector.
    """
    texts = select_id_and_text(docs).select("text")
    counts = sum_over_blocks(
        texts,
        partial(_accumulate_document_frequencies, passage_words),
        (FREQUENCY_BUCKETS + 1,),
    )
    idf = np.log1p(counts[-1] / (1 + counts[:-1])).astype(np.float32)

    sketch = np.random.default_rng(seed).standard_normal((columns, rank + oversampling))
    for _ in range(passes):
        omega = np.linalg.qr(sketch)[0].astype(np.float32)
        sketch = _gram_product(texts, idf, omega, passage_words)

    # Nystrom approximation: for the sketch Y, A^T A is approximately Y pinv(Omega^T Y) Y^T, so
    # Y (Omega^T Y)^(-1/2) has approximately the singular values of A.
    core = omega.T @ sketch
    eigenvalues, eigenvectors = np.linalg.eigh((core + core.T) / 2)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    if not is_significant.any():
        return LatentSpace(idf, np.zeros((columns, 1), np.float32), np.zeros(1))
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    singular_vectors, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    basis = np.ascontiguousarray(
        singular_vectors[:, :rank] / singular_values[:rank], np.float32
    )
    return LatentSpace(idf, basis, singular_values[:rank])


def split_into_passages(
    bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text into passages of ``size`` words, the last of which may be shorter.

    Returns the text index, start and end of each passage.
    """
    text_idx, ordinals = ragged_range(-(-np.diff(bounds) // size))
    starts = bounds[text_idx] + ordinals * size
    return text_idx, starts, np.minimum(starts + size, bounds[text_idx + 1])


def _accumulate_document_frequencies(
    passage_words: int, counts: np.ndarray, blocks: Iterator[Block]
) -> None:
    """Add each bucket's passage count to ``counts`` in place. The last element counts all passages."""
    for block in blocks:
        words = split_words(texts_in(block))
        _, starts, ends = split_into_passages(words.bounds, passage_words)
        passage_offsets = np.repeat(
            np.arange(len(starts)) * FREQUENCY_BUCKETS, ends - starts
        )
        passage_bucket_keys = sorted_unique(passage_offsets + _buckets(words.hashes()))
        np.add.at(counts, passage_bucket_keys & (FREQUENCY_BUCKETS - 1), 1.0)
        counts[-1] += len(starts)


def _gram_product(
    texts: DataFrame, idf: np.ndarray, omega: np.ndarray, passage_words: int
) -> np.ndarray:
    arrays_bc = texts.sparkSession.sparkContext.broadcast((idf, omega))

    def accumulate(total: np.ndarray, blocks: Iterator[Block]) -> None:
        idf, omega = arrays_bc.value
        for block in blocks:
            for rows in tf_idf_rows(texts_in(block), idf, len(omega), passage_words):
                total += rows.T @ (rows @ omega)

    return sum_over_blocks(texts, accumulate, omega.shape)


def tf_idf_rows(
    texts: list[str], idf: np.ndarray, num_features: int, passage_words: int
) -> Iterator[np.ndarray]:
    """Yield the L2-normalised TF-IDF rows of the texts' passages in dense batches."""
    words = split_words(texts)
    columns, weights = _hash_features(words.hashes(), idf, num_features)
    _, starts, ends = split_into_passages(words.bounds, passage_words)
    sizes = ends - starts
    bounds = lengths_to_offsets(sizes)
    for offset in range(0, len(sizes), _ROW_BATCH_SIZE):
        batch_lengths = sizes[offset : offset + _ROW_BATCH_SIZE]
        word_slice = slice(bounds[offset], bounds[offset + len(batch_lengths)])
        rows = np.zeros((len(batch_lengths), num_features), np.float32)
        flat_idx = (
            np.repeat(np.arange(len(batch_lengths)) * num_features, batch_lengths)
            + columns[word_slice]
        )
        np.add.at(rows.ravel(), flat_idx, weights[word_slice])
        yield normalise_rows(rows)


def normalise_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalise each row in place. All-zero rows are left unchanged."""
    norms = np.sqrt(np.vecdot(rows, rows))
    rows *= np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)[:, None]
    return rows


def _buckets(words: np.ndarray) -> np.ndarray:
    return words.view(np.int64) & (FREQUENCY_BUCKETS - 1)


def _hash_features(
    words: np.ndarray, idf: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's column index and signed IDF weight, using separate bits of its hash."""
    columns = (words >> 32) * num_features >> 32
    signs = 1 - (words >> 30 & 2).astype(np.float32)
    return columns.view(np.int64), idf.take(_buckets(words)) * signs
