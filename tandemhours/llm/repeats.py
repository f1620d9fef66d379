"""Exact substring deduplication across a corpus, using run-length indexes.

The corpus is too large to index in one task, so text is partitioned such that identical windows of
``min_bytes`` always land in the same shard. Each window has an anchor (its minimizer): the
fixed-width substring at the position with the smallest hash. Consecutive windows usually share an
anchor and form a segment.

- A segment whose anchor occurs only once cannot be a duplicate, so its text is never shuffled.
- Other segments are partitioned by their anchor's shard key (``home``), which identifies a byte
  range of one document containing the anchor. Adjacent segments with the same key are merged, so a
  copied passage is shuffled as one row and shards are highly repetitive.
- An anchor that would overflow a shard is a hot key. Its identical segments are deduplicated to the
  first occurrence and repartitioned by wider anchors. The last pass uses the whole window as the
  anchor, which leaves no hot keys.

Each shard's index then marks the windows that have a long match with an earlier one. Hashes only
determine partitioning; every removal is based on a byte comparison.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnull,
    lag,
    length,
    lit,
    regexp_extract,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tandemhours.llm.run_length_index import RunLengthIndex
from tandemhours.llm.support.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    lengths_to_offsets,
    sliding_uint64,
    run_start_mask,
    ragged_range,
    hash_spans,
)
from tandemhours.llm.support.blocks import (
    Block,
    Columns,
    get_utf8_bytes,
    map_blocks,
    map_partitions,
    rows_of,
)
from tandemhours.llm.support.corpus import (
    select_id_and_text,
    run_with_checkpoints,
    deduplicate_by_id,
)
from tandemhours.operators.skew import find_hot_keys
from tandemhours.session import get_shuffle_partitions
from tandemhours.workspace import materialize

MIN_REPEAT_BYTES = 100
# Long documents are split into passages of this many windows, which bounds group and row sizes.
PASSAGE_WINDOWS = 1 << 16
# A task builds an index once it has buffered this many bytes. An anchor with more text is a hot key.
SHARD_BYTES = 1 << 18
# One in this many passages is sampled up front to detect hot anchors. Results do not depend on it.
PROBE_ONE_IN = 32

_PASSAGE_KEYS = ["doc_id", "start"]
_SEGMENT_SCHEMA = "anchor bigint, doc_id bigint, start bigint, first int, windows int"
_SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"


def find_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes of each document.

    A byte of the UTF-8 text is removed if it lies in a ``min_bytes`` window that also occurs
    earlier: in a document with a smaller id, or at a smaller offset in the same one. Matches never
    cross documents. ``spans`` are the maximal removed ranges, as ascending byte offsets ``start``
    and ``end``.

    A null text is treated as empty. Rows are deduplicated by id, keeping the text that sorts last.
    A row with a null id cannot be ordered and is kept intact. Empty input gives empty output.
    """
    texts = deduplicate_by_id(select_id_and_text(docs))
    data = coalesce("text", lit("")).cast("binary")
    return (
        texts.join(_find_spans_to_remove(texts, min_bytes), "doc_id", "left")
        .select("doc_id", data.alias("data"), coalesce("spans", array()).alias("spans"))
        .select(
            "doc_id",
            length("data").cast("bigint").alias("n_bytes"),
            "spans",
            _remove_spans(col("data"), col("spans")).cast("binary").alias("kept"),
        )
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each document's ``text``.

    A character is removed only if its first byte is, so the text remains valid UTF-8. Documents
    whose entire text is removed are dropped; null and empty texts are left unchanged. An
    ``n_chars`` column is recomputed where text was removed, and all other columns are unchanged.
    """
    unique_docs = deduplicate_by_id(docs)
    duplicate_spans = _find_spans_to_remove(select_id_and_text(unique_docs), min_bytes)
    data = col("data")

    def align_span(span: Column) -> Column:
        return struct(
            *(
                _align_to_char_boundary(data, span[key]).alias(key)
                for key in ("start", "end")
            )
        )

    cleaned = (
        unique_docs.select("doc_id", struct("*").alias("row"))
        .join(duplicate_spans, "doc_id", "left")
        .withColumn("data", col("row.text").cast("binary"))
        .withColumn("rest", _remove_spans(data, transform("spans", align_span)))
        .filter("spans IS NULL OR spans[0].end - spans[0].start < length(data)")
    )
    updates = {"text": col("rest"), "n_chars": length("rest")}

    def build_output_column(name: str) -> Column:
        old_value = col("row")[name]
        if name not in updates:
            return old_value
        new_value = updates[name].cast(docs.schema[name].dataType)
        return when(isnull("spans"), old_value).otherwise(new_value)

    return cleaned.select(
        *(build_output_column(name).alias(name) for name in docs.columns)
    )


def _find_spans_to_remove(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for the documents with at least one span to remove."""
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")

    def build_spans() -> DataFrame:
        passages = _split_into_passages(texts, min_bytes)
        assigned_dfs, span_dfs = [], []
        for width in sorted({max(min_bytes // 3, 1), min_bytes * 5 // 6, min_bytes}):
            candidates = _extract_candidate_segments(passages, min_bytes, width)
            assigned_dfs.append(candidates.filter("home IS NOT NULL"))
            hot_segments = candidates.filter("home IS NULL")
            if hot_segments.isEmpty():
                break
            earliest = hot_segments.groupBy("data").agg(
                F.min(struct(*_PASSAGE_KEYS)).alias("place")
            )
            passages = materialize(earliest.select("place.*", "data"))
            hot_spans = hot_segments.selectExpr(
                *_PASSAGE_KEYS, "start + length(data) AS end"
            )
            span_dfs.append(
                hot_spans.join(passages.hint("merge"), _PASSAGE_KEYS, "left_anti")
            )

        # Indexing costs far more per byte than shuffling, so AQE must not coalesce these partitions.
        shards = (
            reduce(DataFrame.union, assigned_dfs)
            .repartition(get_shuffle_partitions(texts.sparkSession), "home")
            .sortWithinPartitions("home", *_PASSAGE_KEYS)
        )
        span_dfs.append(
            map_partitions(
                shards, partial(_search_shards, min_bytes, SHARD_BYTES), _SPAN_SCHEMA
            )
        )
        return _merge_overlapping_spans(reduce(DataFrame.union, span_dfs))

    return run_with_checkpoints(texts.sparkSession, build_spans)


def _split_into_passages(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Split documents into overlapping passages so that each window lies in exactly one."""
    starts_expr = (
        f"explode(sequence(0L, length(data) - {min_bytes}, {PASSAGE_WINDOWS})) AS start"
    )
    passage_bytes = PASSAGE_WINDOWS + min_bytes - 1
    return (
        texts.selectExpr("doc_id", "binary(text) AS data")
        .filter(f"doc_id IS NOT NULL AND length(data) >= {min_bytes}")
        .selectExpr("doc_id", starts_expr, "data")
        .selectExpr(
            *_PASSAGE_KEYS, f"substring(data, start + 1, {passage_bytes}) AS data"
        )
    )


def _extract_candidate_segments(
    passages: DataFrame, min_bytes: int, width: int
) -> DataFrame:
    """Extract segments with a repeated anchor, each with its shard key ``home`` (null if hot)."""
    passage_window = Window.partitionBy(*_PASSAGE_KEYS).orderBy("first")
    extends_previous = (lag("home").over(passage_window) == col("home")) & (
        lag("after").over(passage_window) == col("first")
    )
    merged_segments = materialize(
        _assign_segment_shards(passages, min_bytes, width)
        .selectExpr(*_PASSAGE_KEYS, "home", "first", "first + windows AS after")
        .withColumn("opening", when(extends_previous, None).otherwise(col("first")))
        .withColumn("opening", F.max("opening").over(passage_window))
        .groupBy(*_PASSAGE_KEYS, "opening", "home")
        .agg(F.max("after").alias("after"))
    )
    # Force a sort-merge join: repetitive text compresses so well that its on-disk size could
    # wrongly trigger a broadcast.
    return materialize(
        merged_segments.join(passages.hint("merge"), _PASSAGE_KEYS).selectExpr(
            "home",
            "doc_id",
            "start + opening AS start",
            f"substring(data, opening + 1, after - opening + {min_bytes - 1}) AS data",
        )
    )


def _assign_segment_shards(
    passages: DataFrame, min_bytes: int, width: int
) -> DataFrame:
    """Assign a shard key ``home`` to segments with a repeated anchor, in one shuffle without text.

    The most frequent anchors are marked hot up front and salted to avoid skew. Treating any anchor
    as hot is safe, so a sample is enough to detect them.
    """
    segment_fn = partial(_build_segments, min_bytes, width)
    sample = map_blocks(
        passages.filter(xxhash64(*_PASSAGE_KEYS) % PROBE_ONE_IN == 0),
        segment_fn,
        _SEGMENT_SCHEMA,
    )
    hot_keys = find_hot_keys(
        sample, ["anchor"], max(SHARD_BYTES // min_bytes // PROBE_ONE_IN, 1)
    )
    salt = when(hot_keys.is_listed if hot_keys else lit(False), F.hash(*_PASSAGE_KEYS))

    anchor_window = Window.partitionBy("anchor", "salt")
    anchor_stats = {
        "uses": count("*").over(anchor_window),
        "load": F.sum(col("windows") + min_bytes).over(anchor_window),
        # "place" packs a hash of the document id in the high bits and the offset in the low 24 bits.
        "place": F.min(expr("shiftleft(xxhash64(doc_id), 24) + start + first")).over(
            anchor_window
        ),
    }
    # The more text an anchor has, the smaller the range of 2^bits bytes that shares its shard key.
    load = col("load")
    range_bits = (
        when(load <= SHARD_BYTES >> 8, 16)
        .when(load <= SHARD_BYTES >> 4, 12)
        .otherwise(8)
    )
    fits_in_shard = isnull("salt") & (load <= SHARD_BYTES)
    return (
        map_blocks(passages, segment_fn, _SEGMENT_SCHEMA)
        .withColumn("salt", salt)
        .repartition("anchor", "salt")
        .sortWithinPartitions("anchor", "salt")
        .withColumns(anchor_stats)
        .filter("uses > 1 OR salt IS NOT NULL")
        .withColumn("bits", range_bits)
        .withColumn(
            "home", when(fits_in_shard, expr("xxhash64(bits, shiftright(place, bits))"))
        )
    )


def _build_segments(min_bytes: int, width: int, block: Block) -> Columns:
    """Group consecutive windows that share an anchor. ``first`` is relative to the passage."""
    passages = get_utf8_bytes(block, "data")
    data = b"".join(passages)
    offsets = lengths_to_offsets([len(passage) for passage in passages])
    window_anchors = _find_anchor_positions(data, min_bytes, width)
    is_segment_start = run_start_mask(window_anchors)
    is_segment_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_segment_start)
    passage_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + min_bytes <= offsets[passage_idx + 1]
    starts = starts[in_bounds]
    passage_idx = passage_idx[in_bounds]
    anchor_positions = window_anchors[starts].astype(np.int64)
    anchors = hash_spans(data, anchor_positions, anchor_positions + width).view(
        np.int64
    )
    if width < min_bytes:
        # Periodic text repeats an anchor every period. Two segments are enough to detect that.
        is_run_start = run_start_mask(anchors) | run_start_mask(passage_idx)
        keep_mask = is_run_start | np.roll(is_run_start, 1)
        starts = starts[keep_mask]
        passage_idx = passage_idx[keep_mask]
        anchors = anchors[keep_mask]
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[passage_idx + 1] - min_bytes + 1
    )
    return (
        anchors,
        block["doc_id"].take(passage_idx),
        block["start"].take(passage_idx),
        (starts - offsets[passage_idx]).astype(np.int32),
        (ends - starts).astype(np.int32),
    )


def _find_anchor_positions(data: bytes, min_bytes: int, width: int) -> np.ndarray:
    """Return each window's leftmost minimum-hash position among those where an anchor fits."""
    min_keys = (
        sliding_uint64(data)[: len(data) - width + 1] & LOW_BYTE_MASKS[min(width, 8)]
    ) * GOLDEN_GAMMA
    min_keys &= ~LOW_BYTE_MASKS[4]
    min_keys |= np.arange(len(min_keys), dtype=np.uint64)
    covered, num_candidates = 1, min_bytes - width + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    return min_keys.astype(np.uint32)


def _search_shards(
    min_bytes: int, shard_bytes: int, blocks: Iterator[Block]
) -> Iterator[Columns]:
    """Batch sorted passages into shards without splitting a shard key, and search each shard."""
    shard, buffered_bytes = [], 0
    for _, group in groupby(
        (row for block in blocks for row in rows_of(block)), itemgetter(0)
    ):
        for _, doc_id, start, data in group:
            shard.append((doc_id, start, data))
            buffered_bytes += len(data)
        if buffered_bytes >= shard_bytes:
            yield _search_shard(shard, min_bytes)
            shard, buffered_bytes = [], 0
    if shard:
        yield _search_shard(shard, min_bytes)


def _search_shard(shard: list[tuple[int, int, bytes]], min_bytes: int) -> Columns:
    doc_ids, starts, passages = zip(*shard)
    offsets = lengths_to_offsets([len(passage) for passage in passages])
    passage_idx, window_offsets = ragged_range(np.diff(offsets) - min_bytes + 1)
    index = RunLengthIndex.build(b"".join(passages))
    repeated = index.repeated_windows(offsets[passage_idx] + window_offsets, min_bytes)

    is_run_start = run_start_mask(repeated - np.arange(len(repeated)))
    first_windows = repeated[is_run_start]
    last_windows = repeated[np.roll(is_run_start, -1)]
    passage_idx = np.searchsorted(offsets, first_windows, "right") - 1
    shifts = np.array(starts)[passage_idx] - offsets[passage_idx]
    return (
        np.array(doc_ids)[passage_idx],
        first_windows + shifts,
        last_windows + shifts + min_bytes,
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_start = when(col("start") <= prev_max_end, None).otherwise(col("start"))
    return (
        spans.withColumn("opening", island_start)
        .select("doc_id", F.max("opening").over(doc_window).alias("start"), "end")
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans into a string, without UTF-8 validation."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(data)))
    gaps = zip_with(
        starts, ends, lambda start, end: substring(data, start + 1, end - start)
    )
    return array_join(gaps.cast("array<string>"), "")


def _align_to_char_boundary(data: Column, offset: Column) -> Column:
    """Advance the offset past any UTF-8 continuation bytes (0x80 to 0xBF)."""
    continuation = regexp_extract(
        F.hex(substring(data, offset + 1, 3)), "^([89AB].)*", 0
    )
    return offset + shiftright(length(continuation), 1)
