"""Aggregations of billed and overlapping time by day, month, supervisor and office.

All functions expect entries labelled with their role. As in the report, direct and supervision
time counts for known clients only, and sessions billed twice are not deduplicated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    last_day,
    lead,
    min_by,
    sequence,
    struct,
    when,
)

from tandemhours.functions.clock import day_of, month_of
from tandemhours.functions.columns import coalesce_zero, sum_where
from tandemhours.operators.subtotals import group_with_subtotals
from tandemhours.plans.entries import (
    CLIENT_ROLES,
    entry_minutes,
    filter_by_role,
    with_client,
)
from tandemhours.plans.meetings import filter_meeting_entries
from tandemhours.plans.overlap import sum_known_client_overlap
from tandemhours.rules import DIRECT


def compute_month_to_date_minutes(entries: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute each provider's daily month-to-date minutes, from their first working day onward."""
    provider_col = "provider_contact_id"
    metric_cols = ("direct_minutes", "overlap_minutes", "meeting_minutes")
    day = day_of("service_end_time").alias("day")
    grouped = filter_by_role(entries, DIRECT).groupBy(
        "client_contact_id", provider_col, day
    )
    daily_totals = grouped.agg(F.sum(entry_minutes()).alias("direct_minutes"))
    direct = with_client(daily_totals, clients, "left_semi")
    meetings = filter_meeting_entries(entries).select(
        provider_col, day, entry_minutes().alias("meeting_minutes")
    )
    overlap = sum_known_client_overlap(
        entries,
        clients,
        col("direct_provider_id").alias(provider_col),
        day_of("direct_end").alias("day"),
    )
    month_window = Window.partitionBy(provider_col, month_of("day")).orderBy("day")
    # Forward-fill each working day's totals until the next working day or the end of the month.
    fill_end_date = coalesce(lead("day").over(month_window) - 1, last_day("day"))
    return (
        direct.unionByName(meetings, allowMissingColumns=True)
        .unionByName(overlap, allowMissingColumns=True)
        .filter(isnotnull(provider_col))
        .groupBy(provider_col, "day")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .select(
            provider_col,
            sequence("day", fill_end_date).alias("days"),
            *(
                coalesce_zero(F.sum(name).over(month_window)).alias(name)
                for name in metric_cols
            ),
        )
        .selectExpr(
            provider_col,
            "explode(days) AS service_date",
            *metric_cols,
            "IF(direct_minutes > 0, 100 * (overlap_minutes + meeting_minutes) / direct_minutes,"
            " NULL) AS supervised_percent",
        )
    )


def compute_month_boundary_losses(entries: DataFrame, clients: DataFrame) -> DataFrame:
    """Sum the overlap missed by all month-to-date runs, per month and provider.

    A pair is missed if its entries end in different months or either ends on the month's last day.
    """
    month = month_of("direct_end")
    latest_end_date = day_of(greatest("direct_end", "supervision_end"))
    loss_reason = when(month != month_of("supervision_end"), "split").when(
        latest_end_date == last_day(month), "last_day"
    )
    group_keys = (
        month.alias("month_start"),
        "direct_provider_id",
        loss_reason.alias("loss"),
    )
    return (
        sum_known_client_overlap(entries, clients, *group_keys)
        .filter("direct_provider_id IS NOT NULL AND loss IS NOT NULL")
        .groupBy("month_start", "direct_provider_id")
        .agg(
            F.sum("pair_count").alias("lost_pairs"),
            sum_where(col("loss") == "split", "overlap_minutes").alias("split_minutes"),
            sum_where(col("loss") == "last_day", "overlap_minutes").alias(
                "last_day_minutes"
            ),
        )
    )


def compute_caseloads(entries: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute each supervisor's monthly provider and client counts and most supervised provider."""
    month = month_of(greatest("direct_start", "supervision_start")).alias("month_start")
    group_keys = ["month_start", "supervisor_provider_id"]
    provider_col = "direct_provider_id"
    client_col = "client_contact_id"
    # Minutes appear in both grouping sets, so use only the provider rows to avoid double counting.
    provider_minutes = when(isnotnull(provider_col), col("minutes"))
    provider_sort_key = when(
        isnotnull(provider_col), struct(-col("minutes"), provider_col)
    )
    return (
        sum_known_client_overlap(
            entries, clients, month, "supervisor_provider_id", provider_col
        )
        .filter(f"supervisor_provider_id != {provider_col}")
        .groupingSets(
            [[*group_keys, provider_col], [*group_keys, client_col]],
            *group_keys,
            provider_col,
            client_col,
        )
        .agg(F.sum("overlap_minutes").alias("minutes"))
        .groupBy(*group_keys)
        .agg(
            count(provider_col).alias("provider_count"),
            count(client_col).alias("client_count"),
            F.sum(provider_minutes).alias("overlap_minutes"),
            min_by(provider_col, provider_sort_key).alias("top_provider_id"),
            (F.max(provider_minutes) / F.sum(provider_minutes)).alias("top_share"),
        )
    )


def rollup_by_office_month(entries: DataFrame, clients: DataFrame) -> DataFrame:
    """Aggregate minutes and exact headcounts by office and month, with subtotals and a total."""
    metric_by_role = {role: f"{role}_minutes" for role in CLIENT_ROLES}
    month = month_of("service_end_time").alias("month_start")
    # Pre-aggregate so that the four grouping sets expand these totals instead of the raw entries.
    pair_totals = (
        filter_by_role(entries, *CLIENT_ROLES)
        .groupBy("client_contact_id", "provider_contact_id", month)
        .agg(
            *(
                sum_where(col("entry_role") == role, entry_minutes()).alias(name)
                for role, name in metric_by_role.items()
            )
        )
    )
    return group_with_subtotals(
        with_client(pair_totals, clients),
        "client_office_location_name",
        "month_start",
        levels=("office_month", "office", "month", "total"),
    ).agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in metric_by_role.values()),
        count_distinct("client_contact_id").alias("client_count"),
        count_distinct("provider_contact_id").alias("provider_count"),
    )
