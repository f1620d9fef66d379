"""Exact prefix and positional filtering for documents that MinHash banding cannot separate.

Shingles are ordered globally by ascending frequency. If two documents meet the similarity
threshold, their first common shingle falls in the prefix of both, because everything before it is
outside their intersection. It is therefore enough to bucket on prefix shingles, which are rare.
See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008).
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, desc, expr, xxhash64

from tandemhours.llm.minhash import MinHashConfig
from tandemhours.llm.support.blocks import Block, Columns, get_utf8_bytes, map_blocks
from tandemhours.operators.skew import join_aggregate
from tandemhours.workspace import materialize


def build_rare_shingle_buckets(texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Assign candidate buckets so that similar texts from different components share a bucket.

    ``texts`` has ``doc_id``, ``component`` and ``text``. Returns ``bucket``, ``doc_id`` and
    ``component``. A document with no bucket has no match in any other component of the input.
    """
    prefix_buckets = materialize(_build_prefix_buckets(texts, minhash))
    bucket_minimums = (
        prefix_buckets.groupBy("bucket")
        .agg(
            F.min("position").alias("least_position"),
            F.min("total").alias("least_total"),
            expr("min(component) < max(component) AS is_mixed"),
        )
        .filter("is_mixed")
    )
    min_union_size = "greatest(total + least_position, position + least_total)"
    return (
        join_aggregate(prefix_buckets, bucket_minimums, ["bucket"])
        .filter(f"100 * (total - position) >= {minhash.percent} * {min_union_size}")
        .select("bucket", "doc_id", "component")
    )


def _build_prefix_buckets(texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return each document's prefix buckets with their ``position`` among its ``total`` shingles."""

    def explode_shingles(block: Block) -> Columns:
        shingle_sets = minhash.shingle_sets(get_utf8_bytes(block))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        doc_columns = block["doc_id"].to_numpy(), block["component"].to_numpy(), sizes
        return *(column.repeat(sizes) for column in doc_columns), np.hstack(
            shingle_sets
        ).view(np.int64)

    schema = "doc_id bigint, component bigint, total bigint, shingle bigint"
    doc_shingles = map_blocks(texts, explode_shingles, schema)
    # Shingles found in exactly the same documents (e.g. those overlapping one word) share a bucket.
    shared_shingles = (
        doc_shingles.groupBy("shingle")
        .agg(
            count("*").alias("frequency"),
            bit_xor(xxhash64("doc_id")).alias("bucket"),
            expr("min(component) < max(component) AS is_shared"),
        )
        .filter("is_shared")
    )
    # Shingles unique to one component sort first, so positions are counted from the end.
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("frequency"), "bucket")
    return (
        join_aggregate(doc_shingles, shared_shingles, ["shingle"])
        .repartition("doc_id")
        .withColumn("position", col("total") - count("*").over(frequency_window))
        .filter(f"100 * (total - position) >= {minhash.percent} * total")
        .select("bucket", "doc_id", "component", "total", "position")
        .distinct()
    )
