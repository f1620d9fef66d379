"""The hours detail: each client's billed time, split into direct-only, overlapped and
supervision-only hours.

The split is modelled as a ledger, where an account is a grouping key and a posting is a row
aggregated under it. Billed time is posted to one account per client, person and location. Each
overlap is posted three times: to the provider's account, the supervisor's account and a separate
overlap account. A single aggregation then totals all accounts, so the interval join runs once and
no large tables are joined to each other. Names are joined last, onto the aggregated rows.

``per`` lists additional grouping columns applied at every step, such as the month of a backfill.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when, xxhash64

from tandemhours import schemas
from tandemhours.functions.clock import MINUTES_PER_HOUR
from tandemhours.functions.hours import hours_or_zero, to_hours
from tandemhours.operators.ordered import find_hot_groups
from tandemhours.operators.skew import IS_HOT, KeyCounts, left_join_nullable_key
from tandemhours.plans.entries import (
    CLIENT_ROLES,
    entry_minutes,
    filter_by_role,
    with_client,
)
from tandemhours.plans.overlap import (
    PAIR_KEY,
    COLUMN_ALIASES_BY_ROLE,
    count_client_keys,
    deduplicate_sessions,
    convert_overlap_to_hours,
    find_overlapping_sessions,
    sum_overlap,
)
from tandemhours.plans.staff import build_staff_records, with_staff_record
from tandemhours.rules import (
    DEFAULT_RULES,
    DIRECT,
    DIRECT_ONLY_ROW,
    OVERLAP_ROW,
    SUPERVISION_ONLY_ROW,
    Rules,
)
from tandemhours.schemas import HOURS
from tandemhours.sources.tables import Tables
from tandemhours.workspace import materialize_partitioned

# Sort order of the detail output files. Nulls sort first.
DETAIL_ORDER = (
    "client_full_name",
    "direct_last_name",
    "direct_first_name",
    "supervisor_last_name",
    "supervisor_first_name",
    "direct_service_location_name",
    "supervisor_service_location_name",
)

# The columns that, together with the client ID, identify an account of each row type.
_ACCOUNT_KEYS = {
    DIRECT_ONLY_ROW: ("direct_provider_id", "direct_service_location_name"),
    OVERLAP_ROW: PAIR_KEY,
    SUPERVISION_ONLY_ROW: (
        "supervisor_provider_id",
        "supervisor_service_location_name",
    ),
}


def compute_billed_totals(
    entries: DataFrame, clients: DataFrame, role: str
) -> DataFrame:
    """Return one role's unweighted ``total_minutes`` per known client, person and location."""
    account_keys = _ACCOUNT_KEYS[
        DIRECT_ONLY_ROW if role == DIRECT else SUPERVISION_ONLY_ROW
    ]
    totals = (
        _build_billed_postings(deduplicate_sessions(filter_by_role(entries, role)))
        .groupBy("client_contact_id", *account_keys)
        .agg(F.sum("minutes").alias("total_minutes"))
    )
    return with_client(totals, clients, "left_semi")


def aggregate_accounts(entries: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return one row per account, with its billed ``total_minutes`` and its ``overlap_hours``.

    Sessions are materialized once, so all postings see the same snapshot even of a live database.
    They are partitioned by role, so each side of the overlap join reads only its own partition. A
    client never has more sessions than entries, so a single count of the entries detects the hot
    clients for both steps.
    """
    counts = count_client_keys(entries)
    sessions = materialize_partitioned(
        partition_sessions_by_client(entries, per, counts), "entry_role"
    )
    pairs = find_overlapping_sessions(sessions, per, counts=counts)
    overlap = convert_overlap_to_hours(sum_overlap(pairs, *per, *PAIR_KEY))
    return (
        _build_overlap_postings(overlap, per)
        .unionByName(_build_billed_postings(sessions, per), allowMissingColumns=True)
        .groupBy(*per, "client_contact_id", "row_type", *PAIR_KEY)
        .agg(
            F.sum("minutes").alias("total_minutes"),
            hours_or_zero(F.sum("overlap_hours")).cast(HOURS).alias("overlap_hours"),
        )
    )


def partition_sessions_by_client(
    entries: DataFrame, per: Sequence[str] = (), counts: KeyCounts | None = None
) -> DataFrame:
    """Deduplicate sessions and co-locate them by client, salting clients too large for one task.

    This lets an account's postings be pre-aggregated before the shuffle, regardless of the number
    of tasks.
    """
    entries = filter_by_role(entries, *CLIENT_ROLES).filter(
        "client_contact_id IS NOT NULL"
    )
    salt_cols = []
    if hot_keys := find_hot_groups(entries, ["client_contact_id"], counts=counts):
        salt = when(col(IS_HOT), F.hash("provider_contact_id", "service_start_time"))
        entries = hot_keys.mark(entries).withColumn("salt", salt)
        salt_cols = ["salt"]
    sessions = deduplicate_sessions(
        entries.repartition("client_contact_id", *salt_cols), [*per, *salt_cols]
    )
    return sessions.drop(*salt_cols).sortWithinPartitions(
        "client_contact_id", "provider_contact_id"
    )


def _build_billed_postings(sessions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Build billed-minute postings. Duplicates count once for direct time, each for supervision."""
    role = col("entry_role")
    is_direct = role == DIRECT
    return sessions.select(
        *per,
        "client_contact_id",
        when(is_direct, DIRECT_ONLY_ROW)
        .otherwise(SUPERVISION_ONLY_ROW)
        .alias("row_type"),
        *(
            when(role == role_name, col(column)).alias(aliases[column])
            for role_name, aliases in COLUMN_ALIASES_BY_ROLE.items()
            for column in ("provider_contact_id", "service_location_name")
        ),
        (entry_minutes() * when(is_direct, 1).otherwise(col("copies"))).alias(
            "minutes"
        ),
    )


def _build_overlap_postings(overlap: DataFrame, per: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(
        ", ".join(
            [
                f"'{row_type}'",
                *(name if name in key_cols else "NULL" for name in PAIR_KEY),
            ]
        )
        for row_type, key_cols in _ACCOUNT_KEYS.items()
    )
    postings = overlap.selectExpr(
        *per,
        "client_contact_id",
        f"stack({len(_ACCOUNT_KEYS)}, {stack_args}) AS (row_type, {', '.join(PAIR_KEY)})",
        "overlap_hours",
    )
    # Overlap is never subtracted from time billed with a null provider ID.
    has_provider = coalesce("direct_provider_id", "supervisor_provider_id").isNotNull()
    return postings.filter(has_provider | (col("row_type") == OVERLAP_ROW))


def apply_weights(
    accounts: DataFrame, staff: DataFrame, partition_col: str | None = None
) -> DataFrame:
    """Multiply billed minutes by the direct provider's weight, dropping rows with weight 0."""
    return (
        with_staff_record(accounts, staff, "direct_provider_id", partition_col)
        .filter("weight > 0")
        .withColumn("total_minutes", expr("total_minutes * weight"))
    )


def _with_residual(accounts: DataFrame) -> DataFrame:
    # Whole minutes converted to hours never hit a rounding tie, so rounding before the subtraction
    # gives the same result.
    residual = to_hours("total_minutes") - col("overlap_hours")
    return accounts.withColumn("residual_hours", residual.cast(HOURS))


def _compute_residuals(
    accounts: DataFrame, clients: DataFrame, row_type: str
) -> DataFrame:
    matched_df = with_client(
        accounts.filter(col("row_type") == row_type), clients, "left_semi"
    )
    return _with_residual(matched_df).select(
        "client_contact_id",
        *_ACCOUNT_KEYS[row_type],
        "total_minutes",
        "overlap_hours",
        "residual_hours",
    )


def compute_direct_residuals(
    accounts: DataFrame, clients: DataFrame, staff: DataFrame
) -> DataFrame:
    """Return unsupervised direct hours. Double-counted overlap can make them negative."""
    return _compute_residuals(apply_weights(accounts, staff), clients, DIRECT_ONLY_ROW)


def compute_supervision_residuals(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Return supervision hours that overlap no direct session, for accounts with time remaining."""
    remaining_df = accounts.filter(
        f"total_minutes > overlap_hours * {MINUTES_PER_HOUR}"
    )
    return _compute_residuals(remaining_df, clients, SUPERVISION_ONLY_ROW)


def build_hours_detail(
    entries: DataFrame,
    tables: Tables,
    rules: Rules = DEFAULT_RULES,
    per: Sequence[str] = (),
) -> DataFrame:
    """Build detail rows from labelled entries. ``tables`` has clients, contacts and employees."""
    row_type = col("row_type")
    hours = when(row_type == OVERLAP_ROW, col("overlap_hours")).otherwise(
        col("residual_hours")
    )
    supervisors = tables["contacts"].selectExpr(
        "contact_id AS supervisor_provider_id",
        "first_name AS supervisor_first_name",
        "last_name AS supervisor_last_name",
    )
    accounts = left_join_nullable_key(
        aggregate_accounts(entries, per), supervisors, "supervisor_provider_id"
    )
    # Rows that may be deduplicated below share a partition key (``place``), so the provider join
    # already co-locates them.
    fallback_key = xxhash64(
        "client_contact_id", "supervisor_first_name", "supervisor_last_name"
    )
    keyed_df = accounts.withColumn(
        "place", coalesce("direct_provider_id", fallback_key)
    )
    weighted_df = apply_weights(keyed_df, build_staff_records(tables, rules), "place")
    positive_df = _with_residual(weighted_df).filter(hours > 0)
    detail_df = positive_df.withColumns(
        {
            "direct_first_name": col("first_name"),
            "direct_last_name": col("last_name"),
            "direct_hours": hours_or_zero(
                when(row_type != SUPERVISION_ONLY_ROW, hours)
            ),
            "supervision_hours": hours_or_zero(
                when(row_type != DIRECT_ONLY_ROW, hours)
            ),
        }
    )
    # The detail identifies supervisors by name only. Overlap rows that become identical as a result
    # are deduplicated; supervision-only rows stay distinct per supervisor ID.
    dedup_key = when(row_type == SUPERVISION_ONLY_ROW, col("supervisor_provider_id"))
    output_cols = [name for name in schemas.DETAIL.names if name in detail_df.columns]
    deduped_df = detail_df.select(
        "place", *per, *output_cols, dedup_key.alias("stays_apart")
    ).distinct()
    # A house account has rows for nearly all staff, so the client join needs salting even after
    # aggregation.
    hashed_df = deduped_df.drop("place").withColumn("row_hash", F.hash("*"))
    enriched_df = with_client(
        hashed_df, tables["therapy_clients"], spread_by="row_hash", census=entries
    )
    return enriched_df.select(*per, *schemas.DETAIL.names)
