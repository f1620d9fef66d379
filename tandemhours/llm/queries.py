"""Named queries that run each operator with its production settings on a directory of tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, sha2, size

from tandemhours.llm.byte_pairs import decode_byte_pairs, encode_byte_pairs
from tandemhours.llm.captures import assemble_captures, resolve_revisits
from tandemhours.llm.conversations import audit_repairs, repair_conversations
from tandemhours.llm.decontamination import find_leaks, flag_contamination
from tandemhours.llm.fingerprints import fingerprint_documents
from tandemhours.llm.infilling import fill_in_the_middle, restore_text
from tandemhours.llm.language import identify_languages, fit_language_profiles
from tandemhours.llm.near_duplicates import near_duplicate_groups
from tandemhours.llm.quality import fit_quality_model, score_quality
from tandemhours.llm.repeats import find_repeats
from tandemhours.llm.sentence_pieces import encode_pieces
from tandemhours.llm.support.corpus import in_fold, read_table
from tandemhours.llm.token_counts import count_tokens
from tandemhours.llm.toxicity import train_toxicity_model, score_toxicity
from tandemhours.llm.warc import (
    list_crawls,
    extract_page_id,
    read_records,
    write_archives,
)
from tandemhours.workspace import resolve_output_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, with the supporting evidence."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contamination(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one that stays."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's size in bytes and in byte-level BPE tokens."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document by its set of content-defined chunks."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` to WARC archives in a new folder, read them back and report each capture.

    Raises ``FileExistsError`` if the folder holds a completed run, to avoid duplicating every page.
    """
    folder = resolve_output_folder(spark, output_dir)
    if list_crawls(spark, folder, "complete"):
        raise FileExistsError(f"{folder} already holds archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    captures = resolve_revisits(
        assemble_captures(read_records(spark, folder, payloads=False))
    )
    resolved_response = coalesce("original.response", "response")
    return captures.select(
        extract_page_id(col("metadata")).alias("page_id"),
        resolved_response["payload_bytes"].alias("payload_bytes"),
        resolved_response["payload_digest"].alias("payload_digest"),
        "response.record_type",
        extract_page_id(col("original.metadata")).alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's toxicity and list its toxic sentences. A third of the labels are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        *_prediction_columns(held_out, threshold), "sentences"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's probability of being good quality. A fifth of the labels are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(*_prediction_columns(held_out, threshold))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    encoded = encode_byte_pairs(read_table(spark, data_dir, "documents"), ranks_path)
    return decode_byte_pairs(encoded, ranks_path).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and digests of the output and restored text."""
    return fill_in_the_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(col("output"), col("form")), 256).alias("restored_sha256"),
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversations with blank and duplicate turns removed and role order fixed."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def conversation_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's defects and the edits that repair it."""
    return audit_repairs(read_table(spark, data_dir, "conversations"))


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
