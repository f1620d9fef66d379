"""Minute-level analyses of billed time. All functions expect entries labelled with their role."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, struct, when

from tandemhours.functions.clock import (
    MINUTES_PER_DAY,
    day_of,
    from_minute_index,
    minutes_between,
    month_of,
)
from tandemhours.functions.columns import sum_where
from tandemhours.operators.coverage import (
    overlapping_cells,
    count_covered_minutes,
    build_minute_masks,
    subtract_spans,
)
from tandemhours.operators.interval_join import interval_join
from tandemhours.operators.ordered import row_number, running_max, scan_groups
from tandemhours.operators.skew import join_aggregate
from tandemhours.plans.entries import filter_by_role, get_plausible_spans, with_office
from tandemhours.rules import DIRECT, SUPERVISION
from tandemhours.workspace import materialize

_CLIENT_KEYS = ["client_contact_id"]


def build_client_minute_masks(entries: DataFrame) -> DataFrame:
    """Build minute bitmasks for entries with a plausible duration and a non-null client."""
    return build_minute_masks(get_plausible_spans(entries.dropna(subset=_CLIENT_KEYS)))


def compute_supervision_coverage(
    minute_masks: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Count distinct direct minutes and supervised minutes per provider and month.

    Expects the output of ``build_client_minute_masks``. Unlike the report, this counts each minute
    with a client once, even if it was billed repeatedly. ``per`` lists extra grouping columns.
    """
    direct = filter_by_role(minute_masks, DIRECT).filter(
        "provider_contact_id IS NOT NULL"
    )
    block_coverage = count_covered_minutes(
        direct,
        filter_by_role(minute_masks, SUPERVISION),
        [*_CLIENT_KEYS, *per],
        ["provider_contact_id"],
    )
    month = month_of(from_minute_index("block")).alias("month_start")
    return (
        block_coverage.groupBy(*per, month, "provider_contact_id")
        .agg(
            F.sum("minutes").alias("direct_minutes"),
            F.sum("covered_minutes").alias("supervised_minutes"),
        )
        .withColumn(
            "supervised_percent", expr("100 * supervised_minutes / direct_minutes")
        )
    )


def find_unsupervised_segments(entries: DataFrame) -> DataFrame:
    """Find the contiguous intervals of each direct entry with no supervision for its client."""
    spans = get_plausible_spans(entries.dropna(subset=_CLIENT_KEYS))
    return subtract_spans(
        filter_by_role(spans, DIRECT), filter_by_role(spans, SUPERVISION), _CLIENT_KEYS
    ).select(
        "billing_entry_id",
        from_minute_index("start_minute").alias("segment_start"),
        from_minute_index("end_minute").alias("segment_end"),
        expr("end_minute - start_minute AS segment_minutes"),
        "provider_contact_id",
    )


def find_double_bookings(entries: DataFrame) -> DataFrame:
    """Find pairs of overlapping direct entries with the same provider and different clients.

    The join never compares entries of the same client, so its cost scales with the output size.
    """
    provider_col = "provider_contact_id"
    spans = get_plausible_spans(
        filter_by_role(entries, DIRECT).dropna(subset=[provider_col, *_CLIENT_KEYS])
    )
    candidates = materialize(assign_booking_join_sides(spans))
    join_keys = [provider_col, "level", "branch"]
    span_cols = ["start_minute", "end_minute"]
    lower = candidates.filter("NOT is_upper").selectExpr(
        *join_keys, *span_cols, "billing_entry_id AS one_id"
    )
    upper = candidates.filter("is_upper").selectExpr(
        *join_keys, *span_cols, "billing_entry_id AS other_id"
    )
    return interval_join(lower, upper, join_keys, census=candidates).selectExpr(
        "least(one_id, other_id) AS first_entry_id",
        "greatest(one_id, other_id) AS second_entry_id",
        provider_col,
        "overlap_minutes",
    )


def assign_booking_join_sides(spans: DataFrame) -> DataFrame:
    """Assign spans to join sides so that each pair of a provider's clients is joined exactly once.

    Each provider's clients are numbered. At the highest bit (``level``) where two numbers differ,
    they share a prefix (``branch``) and exactly one has ``is_upper`` set. For a provider with n
    clients, each span produces at most ceil(log2(n)) rows, and none if there is only one client.
    """
    provider_col = "provider_contact_id"
    pairs = materialize(spans.select(provider_col, *_CLIENT_KEYS).distinct())
    client_counts = pairs.groupBy(provider_col).count().filter("count > 1")
    numbered_clients = scan_groups(
        pairs, [provider_col], _CLIENT_KEYS, {"place": row_number()}
    )
    join_sides = (
        join_aggregate(numbered_clients, client_counts, [provider_col])
        .withColumn("level", expr("explode(sequence(0, length(bin(count - 1)) - 1))"))
        .withColumn("node", expr("shiftright(place - 1, level)"))
        .filter("shiftleft(node | 1, level) < count")
        .selectExpr(
            provider_col,
            *_CLIENT_KEYS,
            "level",
            "node div 2 AS branch",
            "node % 2 = 1 AS is_upper",
        )
    )
    bookings = spans.select(
        provider_col, *_CLIENT_KEYS, "billing_entry_id", "start_minute", "end_minute"
    )
    return bookings.join(join_sides, [provider_col, *_CLIENT_KEYS]).drop(*_CLIENT_KEYS)


def compute_peak_concurrency(entries: DataFrame, clients: DataFrame) -> DataFrame:
    """Find each office's daily peak of concurrent direct entries and the supervision count then.

    Uses a sweep line: entries become +1 and -1 deltas, which are aggregated per minute before the
    running sum. A window partition has at most one row per minute of the day, for any office size.
    """
    office_day_keys = ("client_office_location_name", "day")
    days = overlapping_cells(col("start_minute"), col("end_minute"), MINUTES_PER_DAY)
    role = col("entry_role")
    running_window = Window.partitionBy(*office_day_keys).orderBy("minute")
    return (
        with_office(get_plausible_spans(entries), clients, spread_by="billing_entry_id")
        .withColumn("day", explode(days))
        .selectExpr(
            "*",
            "stack(2, greatest(start_minute, day), 1, end_minute, -1) (minute, step)",
        )
        .filter(f"minute < day + {MINUTES_PER_DAY}")
        .groupBy(*office_day_keys, "minute")
        .agg(
            *(
                sum_where(role == name, "step").alias(name)
                for name in (DIRECT, SUPERVISION)
            )
        )
        .withColumns(
            {name: F.sum(name).over(running_window) for name in (DIRECT, SUPERVISION)}
        )
        .filter(col(DIRECT) > 0)
        .groupBy(*office_day_keys)
        .agg(F.min(struct(-col(DIRECT), "minute", DIRECT, SUPERVISION)).alias("peak"))
        .select(
            "client_office_location_name",
            day_of(from_minute_index("day")).alias("service_date"),
            col("peak")[DIRECT].alias("peak_sessions"),
            from_minute_index("peak.minute").alias("peak_at"),
            col("peak")[SUPERVISION].alias("supervision_at_peak"),
        )
    )


def find_previous_supervision(entries: DataFrame) -> DataFrame:
    """Match each direct entry to the client's latest supervision that ended by its start time.

    This as-of join sorts both roles into one timeline per client and forward-fills the latest
    supervision, which avoids join fan-out.
    """
    is_direct = col("entry_role") == DIRECT
    event_time = when(is_direct, col("service_start_time")).otherwise(
        col("service_end_time")
    )
    events = (
        filter_by_role(entries, DIRECT, SUPERVISION)
        .withColumns({"time": event_time, "is_direct": is_direct})
        .select(
            *_CLIENT_KEYS,
            "time",
            "is_direct",
            "billing_entry_id",
            "provider_contact_id",
        )
        .dropna(subset=[*_CLIENT_KEYS, "time"])
    )
    supervision = expr(
        "IF(is_direct, NULL, struct(time, billing_entry_id, provider_contact_id))"
    )
    return (
        scan_groups(
            events,
            keys=_CLIENT_KEYS,
            order=["time", "is_direct", "billing_entry_id"],
            scans={"latest": running_max(supervision)},
        )
        .filter("is_direct")
        .select(
            "billing_entry_id",
            *_CLIENT_KEYS,
            col("latest.billing_entry_id").alias("supervision_entry_id"),
            col("latest.provider_contact_id").alias("supervisor_provider_id"),
            minutes_between("latest.time", "time").alias("minutes_since"),
        )
    )
