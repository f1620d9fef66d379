"""Detect benchmark items in a corpus, including paraphrased copies.

Items are split into overlapping passages and embedded in the corpus's latent semantic space, with
each word counted once per passage. An index over these vectors selects the document spans that may
be similar, and spans with a high cosine similarity become candidates. Spans that share a word
n-gram with an item also become candidates, so that no verbatim copy is missed. Candidates are then
verified at the word level, ignoring case and punctuation, using the longest common subsequence with
the item and whether its answer appears nearby. Items too short for this are matched as exact
phrases.
"""

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tandemhours.llm.latent_space import LatentSpace, fit_latent_space
from tandemhours.llm.leak_search import BenchmarkIndex, LeakRules
from tandemhours.llm.support.blocks import (
    Block,
    Columns,
    rows_to_columns,
    map_blocks,
    rows_of,
    texts_in,
)
from tandemhours.llm.support.corpus import (
    select_id_and_text,
    run_with_checkpoints,
    deduplicate_by_id,
    exclude_doc_ids,
)
from tandemhours.operators.skew import broadcast_if_small, join_aggregate
from tandemhours.workspace import materialize

# Approximate amount of benchmark data (about 25,000 items) collected and broadcast as one index.
# Larger benchmarks are split into shards of this size, each requiring its own corpus scan.
BENCHMARK_PART_BYTES = 8 << 20

_LEAK_SCHEMA = (
    "doc_id bigint, item_id bigint, lcs_share double, answer_found boolean, cosine double,"
    " start bigint, end bigint"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    space: LatentSpace | None = None,
) -> DataFrame:
    """Return one row per document and leaked item, with ``lcs_share``, ``answer_found``, ``cosine``.

    ``start`` and ``end`` are the character offsets of the leak. ``benchmark`` has ``item_id``,
    ``text`` and optionally ``answer``. If no ``space`` is given, one is fitted on ``docs``.
    Texts are never truncated or shuffled, and other columns are ignored.

    Every item with at least one word is searched for, so an item that is a single common word flags
    every document containing it. Texts without words on either side produce no matches, and neither
    does an empty table. Duplicate items are removed. Documents are searched row by row, so duplicate
    rows are reported repeatedly, and null ids on either side are reported as null.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("bigint"),
        col("text").cast("string"),
        coalesce(answer.cast("string"), lit("")).alias("answer"),
    )
    items = items.filter("text != ''").distinct()
    (total_bytes,) = items.agg(
        F.sum(octet_length("text") + octet_length("answer"))
    ).first()
    if not total_bytes:
        return spark.createDataFrame([], _LEAK_SCHEMA)
    num_shards = ceil(total_bytes / BENCHMARK_PART_BYTES)

    def search_shard(shard: int, space: LatentSpace) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        index_bc = spark.sparkContext.broadcast(
            BenchmarkIndex(shard_items.collect(), space, rules)
        )

        def search_block(block: Block) -> Columns:
            doc_ids = block["doc_id"].to_pylist()
            matches = index_bc.value.search(texts_in(block))
            return rows_to_columns(
                ((doc_ids[i], item_id, *evidence) for i, item_id, evidence in matches),
                7,
            )

        shard_leaks = materialize(map_blocks(texts, search_block, _LEAK_SCHEMA))
        index_bc.destroy()
        return shard_leaks

    def search_all_shards() -> DataFrame:
        fitted_space = space or fit_latent_space(texts)
        return reduce(
            DataFrame.union,
            (search_shard(shard, fitted_space) for shard in range(num_shards)),
        )

    return run_with_checkpoints(spark, search_all_shards)


def flag_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the worst leak's evidence for each row.

    The worst leak has the highest ``lcs_share``, with ties broken by lowest ``item_id``. Evidence is
    null for clean documents. Rows with a null id cannot be identified and are never flagged.
    """
    evidence_cols = ["item_id", "lcs_share", "answer_found", "cosine"]
    worst_leaks = leaks.groupBy("doc_id").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.min(struct(-col("lcs_share"), *evidence_cols)).alias("worst"),
    )
    return join_aggregate(
        docs.select("doc_id"), worst_leaks, ["doc_id"], "left"
    ).select(
        "doc_id",
        isnotnull("worst").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *(f"worst.{name}" for name in evidence_cols),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` detects a leak and return the rest unchanged.

    Removing passages from documents can leave a leak fragment too short to detect, while the
    remainder survives in another document. If ``originals`` provides the texts from before that
    removal, documents reported by ``find_residual_leaks`` are dropped as well.

    Rows that share an id are dropped together, and rows with a null id are kept.
    """

    def find_contaminated_ids() -> DataFrame:
        space = fit_latent_space(docs)
        contaminated_ids = find_leaks(docs, benchmark, rules, space).select("doc_id")
        if originals is None:
            return contaminated_ids
        original_texts = deduplicate_by_id(select_id_and_text(originals))
        return contaminated_ids.union(
            find_residual_leaks(
                docs,
                original_texts,
                find_leaks(original_texts, benchmark, rules, space),
            )
        )

    return exclude_doc_ids(
        docs, run_with_checkpoints(docs.sparkSession, find_contaminated_ids)
    )


def find_residual_leaks(
    docs: DataFrame, originals: DataFrame, leaks: DataFrame
) -> DataFrame:
    """Return the ``doc_id`` of each document that retains part of one of its original's ``leaks``.

    Such a text is a subsequence of its original, but not of the original with the leaks removed. A
    document with all leaked spans removed is clean, and one that is not a subsequence of the
    original with the same id is not reported. Ids must be unique in ``originals``. Only documents
    with leaks are shuffled.
    """
    leak_spans = leaks.groupBy("doc_id").agg(
        collect_set(array("start", "end")).alias("places")
    )
    contaminated_ids = broadcast_if_small(leaks.select("doc_id"))
    current_texts, original_texts = (
        select_id_and_text(df)
        .join(contaminated_ids, "doc_id", "left_semi")
        .toDF("doc_id", name)
        .hint("merge")
        for df, name in ((docs, "text"), (originals, "original"))
    )

    def select_residual_ids(block: Block) -> Columns:
        return [
            [
                doc_id
                for doc_id, *fields in rows_of(block)
                if _has_residual_leak(*fields)
            ]
        ]

    joined = (
        current_texts.dropna()
        .join(original_texts, "doc_id")
        .join(leak_spans.hint("merge"), "doc_id")
    )
    return map_blocks(joined, select_residual_ids, "doc_id bigint")


def _has_residual_leak(text: str, original: str, leaks: list[list[int]]) -> bool:
    clean_segments, cursor = [], 0
    for start, end in sorted(leaks):
        clean_segments.append(original[cursor:start])
        cursor = max(cursor, end)
    clean_segments.append(original[cursor:])
    return _is_subsequence(text, original) and not _is_subsequence(
        text, "".join(clean_segments)
    )


def _is_subsequence(text: str, original: str) -> bool:
    remaining = iter(original)
    return all(character in remaining for character in text)
