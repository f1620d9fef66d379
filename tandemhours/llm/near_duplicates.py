"""Group near-duplicate documents using b-bit MinHash.

Documents with identical shingle sets are deduplicated first. The rest are assigned to LSH band
buckets, where pairs are filtered by signature and verified on their full shingle sets. Buckets are
never exploded into pairs:

1. Each member is compared with its bucket's hub, which connects a large cluster of duplicates in
   linear time.
2. Large buckets drop the members that ``prefix_filter`` proves to have no match, which empties
   buckets caused only by boilerplate. If many components remain, as with filled-in forms, the
   documents are rebucketed by their rarest shingles when that is cheaper.
3. Members still outside their bucket's largest component are compared with all remaining members.

Every pair in a bucket is therefore compared, already connected or ruled out.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr
from xxhash import xxh3_128_digest

from tandemhours.llm import panels
from tandemhours.llm.minhash import MinHashConfig, parity_bits
from tandemhours.llm.prefix_filter import build_rare_shingle_buckets
from tandemhours.llm.support.blocks import Block, Columns, get_utf8_bytes, map_blocks
from tandemhours.llm.support.corpus import (
    select_id_and_text,
    run_with_checkpoints,
    deduplicate_by_id,
    exclude_doc_ids,
)
from tandemhours.operators.graph import connected_components
from tandemhours.operators.skew import broadcast_if_small, join_aggregate
from tandemhours.workspace import materialize, materialize_counted

_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, parity binary, signature binary,"
    " bands array<bigint>"
)


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the minimum id in the connected component, and that document is kept. A
    text that is null or has no words matches nothing. Rows that share an id are deduplicated to
    the text that sorts last. Rows with a null id are not compared; they are kept, with a null
    component. Empty input returns an empty DataFrame.
    """
    return _build_duplicate_groups(deduplicate_by_id(select_id_and_text(docs)), minhash)


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` keeps, each once and unchanged."""
    unique_docs = deduplicate_by_id(docs)
    return exclude_doc_ids(
        unique_docs,
        _build_duplicate_groups(select_id_and_text(unique_docs), minhash).filter(
            "NOT kept"
        ),
    )


def _build_duplicate_groups(texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    def build() -> DataFrame:
        sketches = materialize(
            map_blocks(texts, partial(_sketch, minhash), _SKETCH_SCHEMA)
        )
        is_comparable = expr("n_shingles > 0 AND doc_id IS NOT NULL")
        digests = sketches.filter(is_comparable).select(
            "doc_id", "n_shingles", "digest"
        )
        canonical_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("node"))
        doc_to_node = materialize(
            join_aggregate(digests, canonical_ids, ["digest"]).drop("digest")
        )

        unique_sketches = exclude_doc_ids(
            sketches.filter(is_comparable), doc_to_node.filter("doc_id != node")
        )
        components = _find_duplicate_components(unique_sketches, texts, minhash)
        min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
        labelled_nodes = join_aggregate(components, min_ids, ["component"])
        grouped = doc_to_node.join(labelled_nodes, "node", "left").select(
            "doc_id", "n_shingles", coalesce("least", "node").alias("component_id")
        )
        singletons = sketches.filter(~is_comparable).select(
            "doc_id", "n_shingles", "doc_id"
        )
        return grouped.union(singletons).withColumn(
            "kept", expr("doc_id <=> component_id")
        )

    return run_with_checkpoints(texts.sparkSession, build)


def _sketch(minhash: MinHashConfig, block: Block) -> Columns:
    shingle_sets = minhash.shingle_sets(get_utf8_bytes(block))
    min_hashes = minhash.minima(shingle_sets)
    return (
        block["doc_id"],
        [len(shingles) for shingles in shingle_sets],
        [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
        [parity_bits(shingles) for shingles in shingle_sets],
        minhash.signatures(min_hashes),
        list(minhash.band_keys(min_hashes)),
    )


def _find_duplicate_components(
    sketches: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for each document that shares a bucket with another."""
    doc_buckets = sketches.select("doc_id", explode("bands").alias("bucket"))
    shared_buckets = (
        doc_buckets.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    members = materialize(join_aggregate(doc_buckets, shared_buckets, ["bucket"]))
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
    candidates = materialize(
        texts.join(candidate_ids, "doc_id", "left_semi").join(
            sketches.drop("digest"), "doc_id"
        )
    )

    non_hub_members = materialize(_with_hubs(members).filter("doc_id != hub"))
    nodes = candidates.selectExpr("doc_id AS node")
    hub_edges = panels.compare(
        _build_hub_candidates(non_hub_members), candidates, minhash
    )
    components = materialize(connected_components(nodes, hub_edges))

    labelled_members = non_hub_members.drop("hub").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id"
    )
    unresolved = _split_oversized_buckets(
        materialize(_filter_multi_component_buckets(labelled_members)),
        candidates,
        minhash,
    )
    cross_edges = panels.compare(
        _build_cross_component_candidates(unresolved), candidates, minhash
    )
    merged = connected_components(
        components.selectExpr("node AS doc_id", "component AS node"), cross_edges
    )
    return materialize(merged.selectExpr("doc_id AS node", "component"))


def _with_hubs(members: DataFrame) -> DataFrame:
    """Add each bucket's ``hub``: the member with the most collisions, hence the most typical."""
    collision_counts = members.groupBy("doc_id").agg(F.sum("size").alias("company"))
    hubs = (
        members.join(collision_counts, "doc_id")
        .groupBy("bucket")
        .agg(expr("max_by(doc_id, (company, doc_id)) AS hub"))
    )
    return join_aggregate(members.drop("size"), hubs, ["bucket"])


def _build_hub_candidates(non_hub_members: DataFrame) -> DataFrame:
    """Build one comparison group per hub: the hub (left) against all its buckets' members."""
    return (
        non_hub_members.selectExpr(
            "hub", "stack(2, true, hub, false, doc_id) AS (on_left, id)"
        )
        .distinct()
        .selectExpr(
            "hub AS contest",
            "on_left",
            "id AS doc_id",
            "id AS component",
            "CAST(NULL AS bigint) AS bucket",
        )
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one component.

    Adds the bucket's ``size``, its ``largest`` component and ``outsiders``, the number of members
    outside that component.
    """
    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max_by(component, (count, component)) AS largest"),
            F.sum("count").alias("size"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )
    return join_aggregate(
        members.select("bucket", "doc_id", "component"), bucket_stats, ["bucket"]
    )


def _split_oversized_buckets(
    members: DataFrame, candidates: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Replace buckets larger than one tile with smaller ones, without losing any match."""
    is_oversized = col("size") > panels.TILE_DOCUMENTS
    oversized = members.filter(is_oversized)
    regular = members.filter(~is_oversized)
    if oversized.isEmpty():
        return members

    documents = oversized.select("doc_id", "component").distinct()
    texts = documents.join(panels.select_candidate_texts(candidates), "doc_id")
    rare_buckets, row_count = materialize_counted(
        build_rare_shingle_buckets(texts, minhash)
    )
    if not row_count:
        return regular
    filtered = materialize(
        _filter_multi_component_buckets(_semi_join_docs(oversized, rare_buckets))
    )

    # Members outside the largest component are compared with the whole bucket, so the cost is
    # quadratic when there are many of them.
    is_quadratic = col("outsiders") > panels.TILE_DOCUMENTS
    expensive = filtered.filter(is_quadratic)
    if cost := _work(expensive):
        rebucketed = materialize(
            _filter_multi_component_buckets(_semi_join_docs(rare_buckets, expensive))
        )
        if _work(rebucketed) < cost:
            # Rebucketing covers all pairs among these documents, including those in smaller
            # buckets, so only buckets that contain some other document are still needed.
            cheap = regular.unionByName(filtered.filter(~is_quadratic))
            uncovered = cheap.join(
                expensive.select("doc_id").distinct(), "doc_id", "left_anti"
            )
            retained = join_aggregate(
                cheap, uncovered.select("bucket").distinct(), ["bucket"]
            )
            return retained.unionByName(rebucketed)
    return regular.unionByName(filtered)


def _semi_join_docs(members: DataFrame, filter_df: DataFrame) -> DataFrame:
    return members.join(filter_df.select("doc_id").distinct(), "doc_id", "left_semi")


def _work(members: DataFrame) -> int:
    """Estimate the cost in pair comparisons. Shuffling a member costs about ``TILE_DOCUMENTS``."""
    row_cost = f"IF(component = largest, 0, size) + {panels.TILE_DOCUMENTS}"
    return members.agg(expr(f"sum({row_cost})")).first()[0] or 0


def _build_cross_component_candidates(members: DataFrame) -> DataFrame:
    """Compare members outside a bucket's largest component (left) against all its members."""
    return members.selectExpr(
        "bucket AS contest",
        "explode(IF(component = largest, array(false), array(false, true))) AS on_left",
        "doc_id",
        "component",
        "bucket",
    )
