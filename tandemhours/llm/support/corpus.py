"""Helpers for reading, deduplicating, sampling and checkpointing document tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    isnotnull,
    isnull,
    max_by,
    struct,
    xxhash64,
)

from tandemhours.operators.skew import broadcast_if_small
from tandemhours.session import settings
from tandemhours.workspace import materialize_and_clean_up

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: joins already fill the heap, and batches add to memory use in both
    # the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text``, dropping other columns to avoid name collisions."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` value per key, and all rows with a null key.

    Keys are checked for duplicates first, so full rows are not shuffled if the keys are unique.
    """
    keyed_df = df.filter(isnotnull(key))
    if keyed_df.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return df
    max_row = max_by(struct("*"), struct(order_by, struct("*").cast("string")))
    deduplicated_df = keyed_df.groupBy(key).agg(max_row.alias("row")).select("row.*")
    return deduplicated_df.union(df.filter(isnull(key)))


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on ``doc_id``, preserving column order."""
    ids_df = broadcast_if_small(excluded_df.select(col("doc_id").alias("unwanted")))
    return docs.join(ids_df, docs["doc_id"] == ids_df["unwanted"], "left_anti")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string maps to ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, column: str, limit: int
) -> DataFrame:
    """Return ``text``, ``label`` and a pseudo-random ``draw`` for up to ``limit`` documents.

    Labels other than 0 and 1 are ignored, and a document with both is labelled 1. The sample
    depends only on the ids, and ``limit`` bounds the broadcast size.
    """
    texts_df = deduplicate_by_id(select_id_and_text(docs))
    sample_df = (
        labels.select(
            col("doc_id").cast("bigint"), col(column).cast("int").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts_df.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(limit)
    )
    return texts_df.join(broadcast(sample_df), "doc_id").select("text", "label", "draw")


def run_with_checkpoints(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Run a job that materializes intermediate tables, keeping only its final result on disk.

    A materialized table no longer needs its shuffle files, so they are deleted after each step.
    """
    with settings(spark, _STEP_SPARK_CONF):
        return materialize_and_clean_up(build)
