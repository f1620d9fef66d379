"""Group WARC records into captures, one per transaction.

A capture's records may be spread across archives and are linked only by their
``WARC-Concurrent-To`` fields. The link direction depends on the crawler: the request may reference
the response or vice versa, and metadata may reference either.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tandemhours.llm.support.corpus import run_with_checkpoints
from tandemhours.llm.warc import RECORD_SCHEMA
from tandemhours.operators.graph import find_nearest_origins
from tandemhours.operators.skew import salted_join
from tandemhours.workspace import materialize

_RESPONSE_TYPES = ("response", "revisit", "resource")
_AUXILIARY_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group the output of ``read_records`` into one nested row per capture.

    Each row has ``capture_id``, ``target_uri``, ``date``, the ``response`` (which may be a revisit
    or a resource), and ``requests`` and ``metadata`` arrays sorted by record id.

    Links are treated as undirected edges and followed transitively, including through missing
    records. Each record is assigned to the nearest response, with ties broken by the lowest id. A
    record with no reachable response becomes its own capture with a null response. Duplicate
    records are removed. Records with a null id or of other types, such as ``warcinfo``, are
    dropped. Other columns are ignored, and empty input produces empty output.
    """

    def build_captures() -> DataFrame:
        valid_df = materialize(
            records.select(*StructType.fromDDL(RECORD_SCHEMA).names)
            .filter(isnotnull("record_id"))
            .filter(col("record_type").isin(*_RESPONSE_TYPES, *_AUXILIARY_TYPES))
        )
        edges_df = valid_df.select("record_id", explode("concurrent_to")).toDF(
            "source", "target"
        )
        responses_df = valid_df.filter(
            col("record_type").isin(*_RESPONSE_TYPES)
        ).selectExpr("record_id AS node")
        origins_df = find_nearest_origins(
            responses_df.distinct(), edges_df.union(edges_df.select("target", "source"))
        )

        record = struct(*(name for name in valid_df.columns if name != "concurrent_to"))
        primary_record = coalesce("response", get("records", 0))
        return (
            valid_df.join(
                origins_df.selectExpr("node AS record_id", "origin"),
                "record_id",
                "left",
            )
            .groupBy(coalesce("origin", "record_id").alias("capture_id"))
            .agg(sort_array(array_distinct(collect_list(record))).alias("records"))
            .withColumn("response", get(_filter_records_by_type(*_RESPONSE_TYPES), 0))
            .select(
                "capture_id",
                primary_record["target_uri"].alias("target_uri"),
                primary_record["date"].try_cast("timestamp").alias("date"),
                "response",
                _filter_records_by_type("request").alias("requests"),
                _filter_records_by_type("metadata").alias("metadata"),
            )
        )

    return run_with_checkpoints(records.sparkSession, build_captures)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the ``response`` and ``metadata`` that each revisit refers to.

    It is null for non-revisit captures and for revisits whose original is not in any archive. An
    existing ``original`` column is replaced. The join is salted to handle skew from frequently
    revisited originals.
    """
    captures = captures.drop("original")
    refers_to = col("response.refers_to")
    is_revisit = (
        col("response.record_type").eqNullSafe("revisit") & refers_to.isNotNull()
    )
    revisits_df = captures.filter(is_revisit)
    non_revisits_df = captures.filter(~is_revisit)
    # Force a sort-merge join: pages compress so well that their on-disk size could wrongly
    # trigger a broadcast.
    originals_df = non_revisits_df.hint("merge").select(
        col("capture_id").alias("_wanted"),
        struct("response", "metadata").alias("original"),
    )
    keyed_revisits_df = revisits_df.withColumn("_wanted", refers_to)
    resolved_df = salted_join(
        keyed_revisits_df, originals_df, "_wanted", spread_by="capture_id", how="left"
    )
    return resolved_df.drop("_wanted").unionByName(
        non_revisits_df, allowMissingColumns=True
    )


def _filter_records_by_type(*types: str) -> Column:
    return F.filter("records", lambda record: record["record_type"].isin(*types))
