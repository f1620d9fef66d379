"""Sketch-based approximate aggregations and reproducible sampling for manual audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
)

from tandemhours.functions.clock import month_of
from tandemhours.functions.columns import coalesce_zero
from tandemhours.operators.subtotals import group_with_subtotals
from tandemhours.plans.entries import entry_minutes, with_office

_OFFICE_MONTH_KEYS = ["client_office_location_name", "month_start"]
_PERSON_TYPES = ("client", "provider")

# 2^14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
SKETCH_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILE_PERCENTS = (50, 90, 99)

# Limit the partial sketches per merge so that no single task has to receive all of them.
TASKS_PER_SKETCH = 1_000

FREQUENT_VALUE_COLUMNS = (
    "client_contact_id",
    "provider_contact_id",
    "service_code_id",
    "service_location_name",
)


def build_headcount_sketches(entries: DataFrame, clients: DataFrame) -> DataFrame:
    """Build entry counts and HyperLogLog sketches of clients and providers per office and month."""
    sketch_aggs = (
        hll_sketch_agg(f"{person}_contact_id", SKETCH_REGISTER_BITS).alias(
            f"{person}_sketch"
        )
        for person in _PERSON_TYPES
    )
    grouped = _with_office_month(entries, clients).groupBy(*_OFFICE_MONTH_KEYS)
    return grouped.agg(count("*").alias("entry_count"), *sketch_aggs)


def estimate_headcounts(sketches: DataFrame) -> DataFrame:
    """Estimate headcounts from sketches per office and month, with subtotals and a grand total."""
    estimate_aggs = (
        hll_sketch_estimate(hll_union_agg(f"{person}_sketch")).alias(
            f"{person}_estimate"
        )
        for person in _PERSON_TYPES
    )
    return (
        group_with_subtotals(
            sketches, *_OFFICE_MONTH_KEYS, levels=("both", "office", "month", "total")
        )
        .agg(coalesce_zero(F.sum("entry_count")).alias("entry_count"), *estimate_aggs)
        .drop("rollup_level")
    )


def estimate_duration_quantiles(entries: DataFrame) -> DataFrame:
    """Estimate quantiles of positive entry durations per service code and month."""
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    return (
        entries.withColumn("minutes", entry_minutes())
        .filter("minutes > 0")
        .groupBy("service_code_id", month_of("service_end_time").alias("month_start"))
        .agg(
            count("*").alias("entry_count"),
            percentile_approx("minutes", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {
                f"p{p}_minutes": col("quantiles")[i]
                for i, p in enumerate(QUANTILE_PERCENTS)
            }
        )
        .drop("quantiles")
    )


def find_frequent_values(entries: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the IDs and locations that occur in at least ``share`` of all entries.

    Approximate top-k counts are computed per group of partitions and then summed. The sketch and
    the top-k truncation each add an error of at most ``share / 10``, and the threshold is
    ``0.75 * share``, so values with a frequency below ``share / 2`` are never returned.
    """
    # A sketch with m counters has an error of at most 3.5 / m of its row count.
    top_k = int(10 / share)
    num_counters = int(40 / share)
    top_k_aggs = (
        expr(f"approx_top_k({name}, {top_k}, {num_counters})")
        .cast("array<struct<column_value: string, count: bigint>>")
        .alias(name)
        for name in FREQUENT_VALUE_COLUMNS
    )
    return (
        entries.withColumn(
            "tasks", expr(f"spark_partition_id() div {TASKS_PER_SKETCH}")
        )
        .groupBy("tasks")
        .agg(*top_k_aggs)
        .unpivot("tasks", list(FREQUENT_VALUE_COLUMNS), "column_name", "top")
        .select("column_name", inline("top"))
        .groupBy("column_name", "column_value")
        .agg(F.sum("count").alias("estimated_count"))
        .filter(col("estimated_count") >= 0.75 * share * entries.count())
        .dropna()
    )


def stratified_sample(
    entries: DataFrame, clients: DataFrame, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` entries per office and month, deterministically for a given seed.

    Selects the entries with the lowest seeded hashes. Spark keeps only the top ``size`` rows per
    stratum in each task before the shuffle, so large offices do not cause skew.
    """
    candidates = _with_office_month(entries, clients)
    seeded_hash = xxhash64(lit(f"seed {seed}"), "billing_entry_id")
    window = Window.partitionBy(*_OFFICE_MONTH_KEYS).orderBy(
        seeded_hash, "billing_entry_id"
    )
    stratum_sizes = candidates.groupBy(*_OFFICE_MONTH_KEYS).agg(
        count("*").alias("stratum_size")
    )
    return (
        candidates.withColumn("place", row_number().over(window))
        .filter(col("place") <= size)
        .join(stratum_sizes, _OFFICE_MONTH_KEYS)
        .select("billing_entry_id", *_OFFICE_MONTH_KEYS, "stratum_size")
    )


def _with_office_month(entries: DataFrame, clients: DataFrame) -> DataFrame:
    with_end_time = entries.filter("service_end_time IS NOT NULL")
    with_month = with_end_time.withColumn("month_start", month_of("service_end_time"))
    return with_office(with_month, clients, spread_by="billing_entry_id")
