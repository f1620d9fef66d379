"""Tiled similarity join between two sets of documents, without materialising their pairs.

Each side of a comparison group (``contest``) is split into bounded tiles, and a panel is one left
tile paired with one right tile. Panels are first filtered on signatures and parity sketches, so
texts are joined only for documents with a likely match. Each panel then returns only the edges
that connect different components.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr

from tandemhours.llm.minhash import MinHashConfig, ParitySketches
from tandemhours.llm.support.arrays import (
    lengths_to_offsets,
    run_start_mask,
    ragged_batches,
)
from tandemhours.llm.support.blocks import (
    Block,
    Columns,
    get_utf8_bytes,
    map_partitions,
)
from tandemhours.operators.skew import join_aggregate
from tandemhours.workspace import materialize

TILE_DOCUMENTS = 512
TILE_SHINGLES = 400_000

_PAIR_BATCH_SIZE = 1 << 13
_EDGE_SCHEMA = pa.schema([("source", pa.int64()), ("target", pa.int64())])


def select_candidate_texts(candidates: DataFrame) -> DataFrame:
    """Select the candidates' texts with a sort-merge join hint.

    Near duplicates compress so well that their size on disk could wrongly trigger a broadcast join.
    """
    return candidates.select("doc_id", "text").hint("merge")


def compare(
    contests: DataFrame, candidates: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return edges between matching left-side and right-side components of each comparison group.

    ``contests`` has ``contest`` (the group key), ``on_left``, ``doc_id``, ``component`` and the
    group's LSH ``bucket``, if any. ``candidates`` has the documents' texts and sketches.
    """
    members = materialize(
        contests.join(candidates.drop("text"), "doc_id")
        .withColumn("band", expr("greatest(array_position(bands, bucket) - 1, 0)"))
        .drop("bucket")
    )
    # Fraction of a tile that a document fills. Decimals make the sum independent of row order.
    load = f"cast(greatest(1 / {TILE_DOCUMENTS}, n_shingles / {TILE_SHINGLES}) AS decimal(18,8))"
    tile_counts = members.groupBy("contest").agg(
        expr(f"bigint(ceil(sum({load}) FILTER (WHERE on_left))) AS lefts"),
        expr(f"bigint(ceil(sum({load}) FILTER (WHERE NOT on_left))) AS rights"),
    )
    # Hash each document to one tile on its side and replicate it for every tile on the other side.
    # The panel key is a single column; otherwise Spark would reuse the join's partitioning and
    # keep all panels of a group in one partition.
    panels = (
        join_aggregate(members, tile_counts, ["contest"])
        .withColumn("own", expr("pmod(xxhash64(doc_id), IF(on_left, lefts, rights))"))
        .withColumn(
            "other", expr("explode(sequence(0, IF(on_left, rights, lefts) - 1))")
        )
        .withColumn(
            "square", expr("IF(on_left, own * rights + other, other * rights + own)")
        )
        .select(*members.columns, concat_ws(" ", "contest", "square").alias("panel"))
    )

    def filter_partition(blocks: Iterator[Block]) -> Iterator[Columns]:
        return (
            _filter_rows_with_candidates(batch, minhash).columns
            for batch in _rebatch_by_panel(blocks)
        )

    def verify_panel(panel: pa.Table) -> pa.Table:
        return _verify_candidate_edges(panel, minhash)

    # Most panels are tiny, so filter them in batches.
    sorted_panels = panels.repartition("panel").sortWithinPartitions("panel")
    return (
        map_partitions(sorted_panels, filter_partition, panels.schema.toNullable())
        .join(select_candidate_texts(candidates), "doc_id")
        .groupBy("panel")
        .applyInArrow(verify_panel, "source bigint, target bigint")
    )


def _rebatch_by_panel(blocks: Iterator[Block]) -> Iterator[Block]:
    """Rebatch rows sorted by panel so that no panel is split across batches."""
    buffer: list[Block] = []
    for block in blocks:
        last_panel_start = block["panel"].index(block["panel"][-1]).as_py()
        if last_panel_start or buffer and buffer[0]["panel"][0] != block["panel"][0]:
            yield pa.concat_batches([*buffer, block[:last_panel_start]])
            buffer = []
        buffer.append(block[last_panel_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_candidate_pairs(
    panels: Block, minhash: MinHashConfig
) -> Iterator[np.ndarray]:
    """Yield 2 x N arrays of left and right row indices for same-panel pairs that pass the filters.

    Pairs within one component are skipped. A pair that shares an earlier band is handled there.
    """
    on_left = panels["on_left"].to_numpy(zero_copy_only=False)
    components, sizes, band = (
        panels[name].to_numpy() for name in ("component", "n_shingles", "band")
    )
    signatures = minhash.unpack(panels["signature"].to_pylist())
    parities = ParitySketches(panels["parity"].to_pylist())
    band_keys = panels["bands"].flatten().to_numpy().reshape(len(panels), -1)

    def in_different_components(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return components[left] != components[right]

    def passes_minhash_filter(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        estimates = minhash.estimate(
            signatures.take(left, 0), signatures.take(right, 0)
        )
        return estimates >= minhash.least_estimate

    def passes_jaccard_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        total_size = sizes[left] + sizes[right]
        size_diff = np.abs(sizes[left] - sizes[right])
        min_difference = np.maximum(parities.least_difference(left, right), size_diff)
        return 100 * (total_size - min_difference) >= minhash.percent * (
            total_size + min_difference
        )

    def is_first_shared_band(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_earlier = np.arange(minhash.bands) < band[left, None]
        return ~((band_keys[left] == band_keys[right]) & is_earlier).any(axis=1)

    panel_ids = panels["panel"].dictionary_encode().indices.to_numpy()
    left_rows = np.flatnonzero(on_left)
    right_rows = np.flatnonzero(~on_left)
    starts, ends = (
        panel_ids[right_rows].searchsorted(panel_ids[left_rows], side)
        for side in ("left", "right")
    )
    for left_indices, offsets in ragged_batches(ends - starts, _PAIR_BATCH_SIZE):
        pairs = np.stack(
            [left_rows[left_indices], right_rows[starts[left_indices] + offsets]]
        )
        for predicate in (
            in_different_components,
            passes_minhash_filter,
            passes_jaccard_bound,
            is_first_shared_band,
        ):
            pairs = pairs.compress(predicate(*pairs), axis=1)
        yield pairs


def _filter_rows_with_candidates(panels: Block, minhash: MinHashConfig) -> Block:
    has_candidate = np.zeros(len(panels), bool)
    for pairs in _iter_candidate_pairs(panels, minhash):
        has_candidate[pairs] = True
    return panels.filter(has_candidate)


def _iter_candidates_by_row(
    panel: pa.Table, minhash: MinHashConfig
) -> Iterator[tuple[int, np.ndarray]]:
    for left_rows, right_rows in _iter_candidate_pairs(
        pa.concat_batches(panel.to_batches()), minhash
    ):
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(left_rows)), len(left_rows)]
        ):
            yield left_rows[start], right_rows[start:end]


def _verify_candidate_edges(panel: pa.Table, minhash: MinHashConfig) -> pa.Table:
    panel = panel.sort_by([("doc_id", "ascending"), ("on_left", "ascending")])
    shingle_sets = minhash.shingle_sets(get_utf8_bytes(panel))
    sizes = panel["n_shingles"].to_numpy()
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingles = np.split(shingle_ids, lengths_to_offsets(sizes)[1:-1])
    in_left_set = np.zeros(len(vocabulary), bool)
    components = panel["component"].to_numpy().copy()
    edges = []
    for left, right_rows in _iter_candidates_by_row(panel, minhash):
        right_rows = right_rows[components[right_rows] != components[left]]
        if not right_rows.size:
            continue
        in_left_set[shingles[left]] = True
        right_shingles = np.concatenate([shingles[right] for right in right_rows])
        intersection = np.add.reduceat(
            in_left_set[right_shingles], lengths_to_offsets(sizes[right_rows])[:-1]
        )
        in_left_set[shingles[left]] = False
        union = sizes[right_rows] + sizes[left] - intersection
        matched_components = np.unique(
            components[right_rows[100 * intersection >= minhash.percent * union]]
        )
        edges += [
            {"source": components[left], "target": target}
            for target in matched_components
        ]
        components[np.isin(components, matched_components)] = components[left]
    return pa.Table.from_pylist(edges, _EDGE_SCHEMA)
