"""Helpers for measuring task skew, shuffle volume and scan volume on small test tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tandemhours.session import settings

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NO_SKEW_JOIN_CONF = NO_BROADCAST_OR_COALESCE_CONF | {
    "spark.sql.adaptive.skewJoin.enabled": "false"
}


def get_largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle."""
    return _collect_plan_metrics(df, "Exchange", "shuffleRecordsWritten")


def get_scan_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows read by each Parquet scan."""
    return _collect_plan_metrics(df, "Scan parquet", "numOutputRows")


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return an instrumented ``df`` and a function giving the total rows read from it so far."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value


def _collect_plan_metrics(df: DataFrame, node_name: str, metric_name: str) -> list[int]:
    with settings(
        df.sparkSession,
        NO_BROADCAST_OR_COALESCE_CONF | {"spark.sql.adaptive.enabled": "false"},
    ):
        df = df.select("*")
        df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
    return [
        node.longMetric(metric_name).value()
        for node in nodes
        if node.nodeName().strip() == node_name
    ]
