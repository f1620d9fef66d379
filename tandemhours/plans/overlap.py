"""Compute time overlaps between direct service and supervision for the same client.

``per`` lists additional grouping and join keys, such as the month in a backfill.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from tandemhours.functions.columns import ColumnOrName
from tandemhours.functions.hours import to_hours
from tandemhours.operators.interval_join import (
    find_hot_span_keys,
    get_hot_span_threshold,
    interval_join,
)
from tandemhours.operators.ordered import get_hot_group_threshold
from tandemhours.operators.skew import IS_HOT, KeyCounts, count_keys
from tandemhours.plans.entries import (
    CLIENT_ROLES,
    filter_by_role,
    with_client,
    with_default_location,
    with_span,
)
from tandemhours.rules import DIRECT, SUPERVISION

# Column aliases for each side of the direct-to-supervision join.
COLUMN_ALIASES_BY_ROLE = {
    DIRECT: {
        "billing_entry_id": "direct_entry_id",
        "provider_contact_id": "direct_provider_id",
        "service_location_name": "direct_service_location_name",
        "service_start_time": "direct_start",
        "service_end_time": "direct_end",
        "copies": "direct_copies",
    },
    SUPERVISION: {
        "billing_entry_id": "supervision_entry_id",
        "provider_contact_id": "supervisor_provider_id",
        "service_location_name": "supervisor_service_location_name",
        "service_start_time": "supervision_start",
        "service_end_time": "supervision_end",
        "copies": "supervision_copies",
    },
}

# Deduplication key: entries that match on these columns are duplicate billings of one session.
SESSION_KEY = (
    "client_contact_id",
    "provider_contact_id",
    "entry_role",
    "service_start_time",
    "service_end_time",
    "service_location_name",
)

PAIR_KEY = (
    "direct_provider_id",
    "supervisor_provider_id",
    "direct_service_location_name",
    "supervisor_service_location_name",
)


def deduplicate_sessions(entries: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return one row per direct or supervision client session, with its entry count as ``copies``."""
    return (
        with_default_location(_filter_client_entries(entries))
        .groupBy(*per, *SESSION_KEY)
        .agg(count("*").alias("copies"))
    )


def count_client_keys(entries: DataFrame) -> KeyCounts:
    """Count direct and supervision entries for clients at the hot-group or hot-span threshold."""
    spark = entries.sparkSession
    min_count = min(get_hot_group_threshold(spark), get_hot_span_threshold(spark))
    return count_keys(_filter_client_entries(entries), ["client_contact_id"], min_count)


def find_overlapping_entries(entries: DataFrame, clients: DataFrame) -> DataFrame:
    """Pair each known client's direct and supervision entries that overlap by at least a minute."""
    entries = _filter_client_entries(entries)
    pairs = _join_direct_to_supervision(entries, census=entries)
    return with_client(
        pairs, clients, "left_semi", "direct_entry_id", census=entries
    ).select(
        "direct_entry_id",
        "supervision_entry_id",
        "client_contact_id",
        "direct_provider_id",
        "supervisor_provider_id",
        greatest("direct_start", "supervision_start").alias("overlap_start"),
        least("direct_end", "supervision_end").alias("overlap_end"),
        "overlap_minutes",
    )


def find_overlapping_sessions(
    sessions: DataFrame,
    per: Sequence[str] = (),
    census: DataFrame | None = None,
    counts: KeyCounts | None = None,
) -> DataFrame:
    """Pair each client's direct and supervision sessions that overlap by at least a minute.

    Each row represents ``pair_count`` entry pairs, each overlapping by ``overlap_minutes``.
    Duplicates of a session are joined as a single row to avoid join fan-out.
    """
    pairs = _join_direct_to_supervision(
        sessions, sessions if census is None else census, per, counts
    )
    return pairs.withColumn("pair_count", expr("direct_copies * supervision_copies"))


def sum_overlap(pairs: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Aggregate ``pair_count`` and ``overlap_minutes`` by client and ``group_cols``.

    Minutes are summed over all pairs, so duplicate billings and concurrent supervisors each count.
    """
    return pairs.groupBy("client_contact_id", *group_cols).agg(
        F.sum("pair_count").alias("pair_count"),
        expr("sum(pair_count * overlap_minutes) AS overlap_minutes"),
    )


def sum_known_client_overlap(
    entries: DataFrame, clients: DataFrame, *group_cols: ColumnOrName
) -> DataFrame:
    """Aggregate overlap with ``sum_overlap``, then semi-join the totals to known clients."""
    entries = with_default_location(_filter_client_entries(entries)).select(
        *SESSION_KEY
    )
    # Duplicates cause significant fan-out only for hot keys, so skip the dedup shuffle for the rest.
    normal_entries = entries
    hot_entries = entries.limit(0)
    if hot_keys := find_hot_span_keys(entries, ["client_contact_id"]):
        flagged = hot_keys.mark(entries)
        normal_entries = flagged.filter(~col(IS_HOT))
        hot_entries = flagged.filter(IS_HOT)
    sessions = normal_entries.selectExpr(*SESSION_KEY, "1L AS copies").union(
        deduplicate_sessions(hot_entries)
    )
    pairs = find_overlapping_sessions(sessions, census=hot_entries)
    return with_client(sum_overlap(pairs, *group_cols), clients, "left_semi")


def convert_overlap_to_hours(totals: DataFrame) -> DataFrame:
    """Convert total minutes to rounded ``overlap_hours``, which all downstream steps use."""
    return totals.withColumn("overlap_hours", to_hours("overlap_minutes")).drop(
        "overlap_minutes"
    )


def overlap_hours(entries: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute overlap hours per known client, provider, supervisor and location pair."""
    return convert_overlap_to_hours(
        sum_known_client_overlap(entries, clients, *PAIR_KEY)
    )


def _filter_client_entries(entries: DataFrame) -> DataFrame:
    return filter_by_role(entries, *CLIENT_ROLES).filter(
        "client_contact_id IS NOT NULL"
    )


def _join_direct_to_supervision(
    df: DataFrame,
    census: DataFrame,
    per: Sequence[str] = (),
    counts: KeyCounts | None = None,
) -> DataFrame:
    join_keys = [*per, "client_contact_id"]
    spans = with_span(df)

    def select_join_side(role: str) -> DataFrame:
        alias_exprs = (
            f"{old} AS {new}"
            for old, new in COLUMN_ALIASES_BY_ROLE[role].items()
            if old in df.columns
        )
        return filter_by_role(spans, role).selectExpr(
            *join_keys, "start_minute", "end_minute", *alias_exprs
        )

    return interval_join(
        select_join_side(DIRECT),
        select_join_side(SUPERVISION),
        join_keys,
        census,
        counts,
    )
