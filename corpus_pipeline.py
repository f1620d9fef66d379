"""Five-stage pipeline that turns raw documents into token IDs.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the other tables. Each result is materialized as Parquet on
shared storage and read back, so losing an executor only recomputes the current stage.

All stages process text of any length without truncation and return empty output for empty input.
The first four preserve all input columns, regardless of their names.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tandemhours.files import Folder
from tandemhours.llm.decontamination import decontaminate
from tandemhours.llm.language import filter_by_language, fit_language_profiles
from tandemhours.llm.near_duplicates import drop_near_duplicates
from tandemhours.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from tandemhours.llm.repeats import remove_repeats
from tandemhours.llm.sentence_pieces import encode_pieces
from tandemhours.llm.support.corpus import read_table
from tandemhours.workspace import materialize_and_clean_up


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the ``lang`` labels and drop documents that match none of them.

    Rows whose text is null or has no letters are dropped. A null ``lang`` only excludes the row
    from training. Raises ``ValueError`` if there is text but no labeled row, since every document
    would be dropped. Long texts are not truncated, and extra columns are preserved.
    """
    return filter_by_language(docs, fit_language_profiles(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates.

    Rows that share an id become one. Rows without an id or without words stay. Long texts are
    compared whole, and extra columns stay.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of substrings of 100 bytes or more, dropping emptied documents.

    Rows are deduplicated by ID. Rows with a null ID or no text pass through unchanged. Long texts
    are not truncated, and extra columns are preserved.
    """
    return remove_repeats(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item or a remnant of one.

    Substring deduplication may shorten a leaked item until it no longer matches, so the original
    texts in the ``documents`` table are also searched. A document is dropped if it retains any
    part of a match found there, and kept if the match was removed entirely.

    Rows that share an ID are dropped together. Rows with a null ID or no text are kept. Long texts
    are not truncated, and extra columns are preserved.
    """
    has_originals = Folder(spark, sf_dir).exists("documents.parquet")
    originals = read_table(spark, sf_dir, "documents") if has_originals else None
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), originals=originals
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the SentencePiece token IDs, their checksum and the decoded text for each row.

    Null text is encoded as an empty string, and long texts are not truncated. Duplicate rows and
    null IDs are preserved, and extra columns are dropped.
    """
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL), round_trip=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty result."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *filter_stages, final_stage = (stage for _, stage in STAGES)
        for stage in filter_stages:
            docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_and_clean_up(run_stages)
