"""Build the calendar of saved runs and compare consecutive runs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sort_array,
)

# Hours reset each month, so the first run of a month is not compared with the previous run.
IS_SAME_MONTH = "trunc(run_date, 'month') = trunc(previous_run_date, 'month')"


def with_run_date(df: DataFrame, run_date: date) -> DataFrame:
    """Add a constant ``run_date`` as the first column, replacing any existing one."""
    return df.drop("run_date").select(lit(run_date).alias("run_date"), "*")


def create_run_dates_df(
    spark: SparkSession, run_dates: Sequence[date | str]
) -> DataFrame:
    """Create a ``run_date`` DataFrame from the given dates, so empty runs can also be counted."""
    date_array = lit([str(run_date) for run_date in run_dates]).cast("array<date>")
    return spark.range(1, numPartitions=1).select(explode(date_array).alias("run_date"))


def build_run_calendar(snapshots: DataFrame) -> DataFrame:
    """Return one row per ``run_date`` with ``run_no``, ``previous_run_date`` and ``next_run_date``.

    There is at most one run per day, so regardless of input size the result is small enough to
    sort in a single partition and to broadcast.
    """
    return (
        snapshots.agg(sort_array(collect_set("run_date")).alias("dates"))
        .selectExpr("dates", "posexplode(dates) AS (run_no, run_date)")
        .selectExpr(
            "run_date",
            "run_no",
            "get(dates, run_no - 1) AS previous_run_date",
            "get(dates, run_no + 1) AS next_run_date",
        )
    )


def compare_with_previous_run(
    snapshots: DataFrame, runs: DataFrame, keys: Sequence[str], **metrics: Column
) -> DataFrame:
    """Aggregate ``metrics`` by run and ``keys``, alongside their values from the previous run.

    The result has ``run_date``, the keys, ``previous_run_date``, and each metric as ``NAME`` and
    ``previous_NAME``. A metric is null if its run has no rows for the keys; key matching is
    null-safe. Run dates come from ``runs``, and the first run of each month produces no rows.
    """
    comparison_dates = (
        build_run_calendar(runs)
        .filter(IS_SAME_MONTH)
        .selectExpr(
            "run_date",
            "previous_run_date",
            "explode(array(run_date, previous_run_date)) AS read_on",
        )
    )
    pivot_exprs = [
        expr(f"max(IF(read_on = {prefix}run_date, {name}, NULL)) AS {prefix}{name}")
        for name in metrics
        for prefix in ("", "previous_")
    ]
    return (
        snapshots.groupBy(col("run_date").alias("read_on"), *keys)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(broadcast(comparison_dates), "read_on")
        .groupBy("run_date", *keys, "previous_run_date")
        .agg(*pivot_exprs)
    )
