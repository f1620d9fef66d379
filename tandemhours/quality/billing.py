"""Billing data quality checks: duplicates, late entries, volume anomalies and unknown codes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    last_day,
    lit,
    map_from_entries,
    min_by,
    struct,
    when,
)

from tandemhours.functions.clock import business_days_after, day_of, month_of
from tandemhours.functions.text import match_key
from tandemhours.operators.skew import broadcast_if_small
from tandemhours.periods import Period
from tandemhours.plans.entries import (
    code_role,
    entry_minutes,
    with_client,
    with_default_location,
    with_office,
)
from tandemhours.rules import DEFAULT_RULES, Rules

# Time of day at which the daily report runs, and its allowed lag in business days.
REPORT_TIME = timedelta(hours=7, minutes=30)
ALLOWED_LAG_DAYS = 2

# Each day is compared with the same weekday in the previous BASELINE_WEEKS weeks. It is an anomaly
# if its count differs by more than ANOMALY_DEVIATIONS Poisson standard deviations.
BASELINE_WEEKS = 4
ANOMALY_DEVIATIONS = 3


def find_duplicate_entries(entries: DataFrame, codes: DataFrame) -> DataFrame:
    """Return duplicate billing entries with their session's original entry ID and entry count.

    Entries are counted rather than collected per session, so a heavily duplicated session cannot
    overload a single task.
    """
    normalised_codes = codes.select(
        "service_code_id", match_key("service_code").alias("code")
    ).dropna()
    billed_entries = (
        with_default_location(entries)
        .dropna(subset=["service_start_time", "service_end_time"])
        .join(broadcast_if_small(normalised_codes), "service_code_id")
    )
    session_key = (
        "client_contact_id",
        "provider_contact_id",
        "service_start_time",
        "service_end_time",
        "service_location_name",
        "code",
    )
    original_entry_id = min_by(
        "billing_entry_id", struct("entered_at", "billing_entry_id")
    )
    duplicate_sessions = (
        billed_entries.groupBy(*session_key)
        .agg(
            original_entry_id.alias("original_entry_id"),
            count("*").alias("session_entries"),
        )
        .filter("session_entries > 1")
    )
    join_condition = expr(
        " AND ".join(f"entry.{name} <=> repeated.{name}" for name in session_key)
    )
    return (
        billed_entries.alias("entry")
        .join(duplicate_sessions.alias("repeated"), join_condition)
        .filter("billing_entry_id != original_entry_id")
        .select("billing_entry_id", "original_entry_id", "session_entries")
    )


def compute_entry_lag(entries: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute entry lag per office and month, and count entries that miss the month's last report."""
    end_date = day_of("service_end_time")
    last_report_time = last_day(end_date).cast("timestamp_ntz") + lit(REPORT_TIME)
    client_metrics = (
        entries.filter("service_end_time IS NOT NULL")
        .withColumn("lag", business_days_after(end_date, day_of("entered_at")))
        .groupBy("client_contact_id", month_of(end_date).alias("month_start"))
        .agg(
            count("*").alias("entry_count"),
            count_if(col("lag") > ALLOWED_LAG_DAYS).alias("late_entries"),
            F.max("lag").alias("max_lag_days"),
            count_if(col("entered_at") > last_report_time).alias("missed_entries"),
        )
    )
    return (
        with_client(client_metrics, clients, "left")
        .groupBy("client_office_location_name", "month_start")
        .agg(
            F.sum("entry_count").alias("entry_count"),
            F.sum("late_entries").alias("late_entries"),
            F.max("max_lag_days").alias("max_lag_days"),
            F.sum("missed_entries").alias("missed_entries"),
        )
    )


def detect_volume_anomalies(
    entries: DataFrame, clients: DataFrame, period: Period
) -> DataFrame:
    """Compare each office's daily entry count in the period with its baseline and flag anomalies.

    The baseline is the median for the same weekday in prior weeks. Days with no entries count as 0.
    """
    baseline_start = period.start - timedelta(weeks=BASELINE_WEEKS)
    end_date = day_of("service_end_time")
    # Group out-of-range dates under a null day, so offices with no in-range entries still appear.
    day = when((end_date >= baseline_start) & (end_date < period.end), end_date).alias(
        "day"
    )
    client_counts = (
        entries.filter(end_date.isNotNull()).groupBy("client_contact_id", day).count()
    )
    day_count = when(isnotnull("day"), struct("day", "count"))
    office_counts = (
        with_office(client_counts, clients)
        .groupBy("client_office_location_name", "day")
        .agg(F.sum("count").alias("count"))
        .groupBy("client_office_location_name")
        .agg(map_from_entries(collect_list(day_count)).alias("counts"))
    )

    def build_lagged_count_sql(weeks: int) -> str:
        return f"coalesce(try_element_at(counts, service_date - {7 * weeks}), 0)"

    prior_counts_sql = ", ".join(
        build_lagged_count_sql(week + 1) for week in range(BASELINE_WEEKS)
    )
    middle_sum_sql = (
        f"earlier[{(BASELINE_WEEKS - 1) // 2}] + earlier[{BASELINE_WEEKS // 2}]"
    )
    is_anomaly_sql = (
        f"pow(entry_count - baseline, 2) > {ANOMALY_DEVIATIONS**2} * (baseline + 1)"
    )
    return (
        office_counts.withColumn(
            "service_date", explode(lit(period.days()).cast("array<date>"))
        )
        .withColumn("earlier", expr(f"sort_array(array({prior_counts_sql}))"))
        .selectExpr(
            "client_office_location_name",
            "service_date",
            f"{build_lagged_count_sql(0)} AS entry_count",
            f"({middle_sum_sql}) / 2 AS baseline",
        )
        .withColumn("is_anomaly", expr(is_anomaly_sql))
    )


def compute_code_coverage(
    entries: DataFrame, codes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the role and volume of each service code, including unknown and unused codes."""
    volumes = (
        entries.groupBy("service_code_id", "provider_contact_id")
        .agg(count("*").alias("entries"), F.sum(entry_minutes()).alias("minutes"))
        .groupBy("service_code_id")
        .agg(
            F.sum("entries").alias("entry_count"),
            count("provider_contact_id").alias("provider_count"),
            F.sum("minutes").alias("total_minutes"),
        )
    )
    return (
        codes.withColumn("code_role", coalesce(code_role(rules), lit("ignored")))
        .join(volumes, "service_code_id", "full")
        .fillna(
            {
                "code_role": "unknown",
                "entry_count": 0,
                "provider_count": 0,
                "total_minutes": 0,
            }
        )
    )
