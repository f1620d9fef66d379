"""Pair each document with its neighbour by id, avoiding a single-partition sort of the corpus."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag, xxhash64

from tandemhours.llm.support.blocks import Block, Columns, map_blocks
from tandemhours.llm.support.corpus import select_id_and_text
from tandemhours.session import get_shuffle_partitions

SLICES_PER_TASK = 16


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next``, the text of the next smaller id. The minimum id wraps around to the maximum.

    Ids are range-partitioned into slices using a bounded, hash-based sample as boundaries. Each
    boundary document is also replicated to the following slice, so a single shuffle co-locates
    every text with its neighbour.

    Null texts become empty strings, and texts are never truncated. Rows that share an id are
    ordered by text. A row with a null id gets its own text as ``next``, as does the only row of a
    table. Empty input returns an empty DataFrame, and other columns are dropped.
    """
    texts = select_id_and_text(docs).fillna({"text": ""})
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    num_slices = SLICES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    row_count, max_id = texts_with_id.agg(count("*"), F.max("doc_id")).first()
    sampled_ids = texts_with_id.filter(
        xxhash64("doc_id") % (row_count // num_slices + 1) == 0
    ).select("doc_id")
    boundaries = np.unique(
        [row.doc_id for row in sampled_ids.distinct().collect()] + [max_id or 0]
    )

    def assign_slices(block: Block) -> Columns:
        ids = block["doc_id"].to_numpy()
        slice_ids = np.searchsorted(boundaries, ids)
        boundary_rows = np.flatnonzero(boundaries[slice_ids] == ids)
        rows = block.take(np.append(np.arange(len(ids)), boundary_rows))
        is_original = np.arange(len(rows)) < len(ids)
        return (
            *rows.columns,
            np.append(slice_ids, (slice_ids[boundary_rows] + 1) % len(boundaries)),
            is_original,
        )

    slice_window = Window.partitionBy("slice").orderBy(
        expr("IF(is_own, doc_id, NULL)"), "text"
    )
    return (
        map_blocks(
            texts_with_id,
            assign_slices,
            "doc_id bigint, text string, slice bigint, is_own boolean",
        )
        .withColumn("next", lag("text").over(slice_window))
        .filter("is_own")
        .select("doc_id", "text", "next")
        .union(texts.filter("doc_id IS NULL").select("doc_id", "text", "text"))
    )
