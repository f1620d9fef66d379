"""Language identification using rank-order n-gram profiles.

A profile lists the most frequent character n-grams in descending order of frequency. The
out-of-place distance from a document to a language is the sum of the rank differences of the
n-grams in the document's profile. See Cavnar and Trenkle, "N-gram-based text categorization" (1994).

N-grams consist of one to four lower-cased characters, with each run of non-letters collapsed to a
single space. Each n-gram is packed into a 64-bit integer, which also breaks frequency ties.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from tandemhours.llm.support.arrays import run_start_mask
from tandemhours.llm.support.blocks import (
    Block,
    Columns,
    rows_to_columns,
    map_blocks,
    map_partitions,
    rows_of,
    texts_in,
)
from tandemhours.llm.support.corpus import select_id_and_text
from tandemhours.llm.support.words import LETTERS, to_code_points, folding

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 256

# Number of characters a task buffers before emitting partial n-gram counts to Spark.
_COUNT_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """The n-gram profiles of all languages, stored as a single rank matrix."""

    languages: list[str]
    grams: np.ndarray
    """The union of all profiles' n-grams, in ascending order."""
    ranks: np.ndarray
    """One row per n-gram and one column per language, with -1 where the profile lacks the n-gram."""
    size: int
    """The length of a language's profile, which is also the penalty for a missing n-gram."""
    document_size: int

    def identify(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score, ``1 - distance / max_possible_distance``."""
        ngrams, counts = count_ngrams(text)
        if not (ngrams.size and self.languages):
            return UNDETERMINED, 0.0
        sort_keys = (counts.max() - counts) * len(ngrams) + np.arange(len(ngrams))
        profile = ngrams[np.sort(sort_keys)[: self.document_size] % len(ngrams)]
        rows = np.searchsorted(self.grams, profile).clip(max=len(self.grams) - 1)
        ranks = self.ranks[rows]
        in_profile = (ranks >= 0) & (self.grams[rows] == profile)[:, None]
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None]).clip(
            max=self.size
        )
        distances = np.where(in_profile, rank_diffs, self.size).sum(axis=0)
        nearest = distances.argmin()
        return self.languages[nearest], 1 - float(distances[nearest]) / (
            len(profile) * self.size
        )


def fit_language_profiles(
    docs: DataFrame, size: int = 1000, document_size: int = 300
) -> LanguageProfiles:
    """Fit an n-gram profile per language from all rows with a non-null ``lang`` and ``text``.

    Tasks pre-aggregate counts before the shuffle and forward only their local top ``size`` n-grams
    per language, so a dominant language does not cause skew. At most ``size`` rows per language are
    collected to the driver. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    by_frequency = Window.partitionBy("lang").orderBy(desc("uses"), "gram")
    top_ngrams = (
        map_partitions(
            labelled, _count_ngrams_by_language, "lang string, gram bigint, uses bigint"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
        .select("lang", "gram", row_number().over(by_frequency).alias("place"))
        .filter(col("place") <= size)
        .limit(size * MAX_LANGUAGES + 1)
        .collect()
    )
    languages = sorted({row.lang for row in top_ngrams})
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    ngrams, inverse = np.unique(
        np.array([row.gram for row in top_ngrams], np.int64), return_inverse=True
    )
    ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
    for ngram_idx, entry in zip(inverse, top_ngrams):
        ranks[ngram_idx, languages.index(entry.lang)] = entry.place - 1
    return LanguageProfiles(languages, ngrams, ranks, size, document_size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1, based only on each full text.

    Texts that are null or have no letters are labelled ``und`` with score 0, as is every text if
    ``profiles`` has no languages. Ties are broken alphabetically. Duplicate rows and null ids are
    preserved, and empty input gives empty output. No shuffle is required.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    def identify_block(block: Block) -> Columns:
        return block["doc_id"], *rows_to_columns(
            map(profiles_bc.value.identify, texts_in(block)), 2
        )

    schema = "doc_id bigint, lang_pred string, score double"
    return map_blocks(select_id_and_text(docs), identify_block, schema)


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    wanted: frozenset[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted``, by default any language in ``profiles``.

    Texts labelled ``und`` are dropped, as are texts scoring below ``min_score``, such as other
    scripts, unrelated languages or strings of codes. The remaining rows are unchanged.

    Empty profiles would drop every row, so they raise ``ValueError`` if any text contains a letter.
    """
    if not profiles.languages and not docs.filter(col("text").rlike(LETTERS)).isEmpty():
        raise ValueError("No language was learned; some rows with text need a lang")
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    allowed = frozenset(profiles.languages if wanted is None else wanted) - {
        UNDETERMINED
    }

    def filter_block(block: Block) -> Columns:
        predictions = map(profiles_bc.value.identify, texts_in(block))
        keep_mask = [
            language in allowed and score >= min_score
            for language, score in predictions
        ]
        return block.filter(pa.array(keep_mask)).columns

    return map_blocks(docs, filter_block, docs.schema)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams in ascending order, along with their counts."""
    codes = folding(LETTERS).take(to_code_points(f" {text} "))
    is_letter = codes != 0
    keep_mask = is_letter | run_start_mask(is_letter)
    characters = np.maximum(codes[keep_mask], ord(" ")).astype(np.int64)
    ngrams = characters
    ngrams_by_length = [characters[is_letter[keep_mask]]]
    for length in range(1, MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 16 | characters[length:]
        ngrams_by_length.append(ngrams)
    all_ngrams = np.concatenate(ngrams_by_length)
    all_ngrams.sort()
    run_starts = np.flatnonzero(run_start_mask(all_ngrams))
    return all_ngrams[run_starts], np.diff(run_starts, append=len(all_ngrams))


def _count_ngrams_by_language(blocks: Iterator[Block]) -> Iterator[Columns]:
    buffered_texts = defaultdict(list)
    buffered_chars = 0

    def flush_counts() -> Iterator[Columns]:
        while buffered_texts:
            language, texts = buffered_texts.popitem()
            ngrams, counts = count_ngrams(" ".join(texts))
            yield pa.repeat(language, len(ngrams)), ngrams, counts

    for block in blocks:
        for language, text in rows_of(block):
            buffered_texts[language].append(text)
            buffered_chars += len(text) + 1
        if buffered_chars >= _COUNT_BATCH_SIZE:
            buffered_chars = 0
            yield from flush_counts()
    yield from flush_counts()
