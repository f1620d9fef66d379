"""Filter billing entries and label them by role."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tandemhours.functions.clock import (
    MINUTES_PER_DAY,
    start_of_day,
    to_minute_index,
    minutes_between,
    month_of,
)
from tandemhours.functions.text import matches_any
from tandemhours.operators.skew import broadcast_or_salted_join
from tandemhours.periods import Period
from tandemhours.rules import (
    DEFAULT_RULES,
    DIRECT,
    MEETING,
    SUPERVISION,
    UNKNOWN_LOCATION,
    Rules,
)
from tandemhours.schemas import END_MONTH_COLUMN
from tandemhours.sources.tables import Tables

CLIENT_ROLES = (DIRECT, SUPERVISION)
ALL_ROLES = (DIRECT, SUPERVISION, MEETING)

MAX_LISTED_CODES = 1_000


def code_role(rules: Rules = DEFAULT_RULES) -> Column:
    """Map ``service_code`` to its role, or to null if the code is excluded from the report."""
    code = col("service_code")
    is_meeting = reduce(or_, map(code.ilike, rules.meeting_patterns), lit(False))
    return (
        when(matches_any(code, rules.direct_codes), DIRECT)
        .when(matches_any(code, rules.supervision_codes), SUPERVISION)
        .when(is_meeting, MEETING)
    )


def with_role(
    entries: DataFrame,
    service_codes: DataFrame,
    roles: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Filter to entries whose service code maps to one of ``roles`` and add ``entry_role``.

    Usually only a few codes match, so they are inlined as an ``IN`` predicate. This is pushed down
    to the file or database scan and avoids a join on the table's most skewed column.
    """
    code_roles = service_codes.select(
        "service_code_id", code_role(rules).alias("entry_role")
    )
    matching_codes = filter_by_role(code_roles, *roles)
    code_rows = matching_codes.take(MAX_LISTED_CODES + 1)
    if len(code_rows) > MAX_LISTED_CODES:
        return entries.join(matching_codes, "service_code_id").select(
            *entries.columns, "entry_role"
        )

    def has_role(*names: str) -> Column:
        return col("service_code_id").isin(
            sorted(id_ for id_, role in code_rows if role in names)
        )

    role_expr = when(has_role(roles[0]), roles[0])
    for role_name in roles[1:]:
        role_expr = role_expr.when(has_role(role_name), role_name)
    return entries.filter(has_role(*roles)).withColumn("entry_role", role_expr)


def filter_by_period(entries: DataFrame, period: Period) -> DataFrame:
    """Filter to entries that end within the period. Start times are neither checked nor clipped."""
    if END_MONTH_COLUMN in entries.columns:
        end_month = col(END_MONTH_COLUMN)
        entries = entries.filter(
            (end_month >= period.start.replace(day=1)) & (end_month < period.end)
        )
    end_time = col("service_end_time")
    return entries.filter(
        (end_time >= start_of_day(period.start)) & (end_time < start_of_day(period.end))
    )


def select_entries(
    tables: Tables,
    roles: Sequence[str],
    period: Period | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the billing entries with the given roles, optionally limited to one period."""
    entries = tables["billing_entries"]
    if period is not None:
        entries = filter_by_period(entries, period)
    return with_role(entries, tables["service_codes"], roles, rules)


def filter_by_role(entries: DataFrame, *roles: str) -> DataFrame:
    """Filter to rows whose ``entry_role`` is one of ``roles``."""
    return entries.filter(col("entry_role").isin(*roles))


def with_end_month(entries: DataFrame) -> DataFrame:
    """Add the end-month partition column used for stored entries."""
    return entries.withColumn(END_MONTH_COLUMN, month_of("service_end_time"))


def with_default_location(entries: DataFrame) -> DataFrame:
    """Fill null service locations with ``UNKNOWN_LOCATION``. Blank strings are left unchanged."""
    location = coalesce("service_location_name", lit(UNKNOWN_LOCATION))
    return entries.withColumn("service_location_name", location)


def with_client(
    rows: DataFrame,
    clients: DataFrame,
    how: str = "inner",
    spread_by: str | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join the client's name and office. By default, rows with no matching client are dropped.

    Aggregate per client before joining where possible. Otherwise set ``spread_by`` to a column
    that varies within a client, so that skewed keys such as house accounts are salted across tasks.
    """
    lookup = clients.withColumnRenamed("client_id", "client_contact_id")
    if spread_by is None:
        return rows.join(lookup, "client_contact_id", how)
    return broadcast_or_salted_join(
        rows, lookup, "client_contact_id", spread_by, how, census
    )


def with_office(
    rows: DataFrame, clients: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Join the client's raw office name, dropping rows whose client has no office."""
    offices = clients.select("client_id", "client_office_location_name").dropna()
    return with_client(rows, offices, spread_by=spread_by)


def entry_minutes() -> Column:
    """Return billed minutes: negative if the end precedes the start, null if either is null."""
    return minutes_between("service_start_time", "service_end_time")


def with_span(entries: DataFrame) -> DataFrame:
    """Add ``start_minute`` and ``end_minute``, the service times truncated to whole minutes."""
    return entries.withColumns(
        {
            "start_minute": to_minute_index("service_start_time"),
            "end_minute": to_minute_index("service_end_time"),
        }
    )


def is_plausible_duration(minutes: Column) -> Column:
    """Check whether a duration is between one minute and one day, inclusive."""
    return minutes.between(1, MINUTES_PER_DAY)


def get_plausible_spans(entries: DataFrame) -> DataFrame:
    """Apply ``with_span`` and filter to entries with a plausible duration."""
    return with_span(entries).filter(
        is_plausible_duration(expr("end_minute - start_minute"))
    )


def enrich_entries(entries: DataFrame, clients: DataFrame) -> DataFrame:
    """Add client details, default location and duration to labelled entries of known clients."""
    entries_with_location = with_default_location(entries)
    return with_client(
        entries_with_location, clients, spread_by="billing_entry_id"
    ).select(
        "billing_entry_id",
        "entry_role",
        "client_contact_id",
        "client_full_name",
        "client_office_location_name",
        "provider_contact_id",
        "service_start_time",
        "service_end_time",
        "service_location_name",
        entry_minutes().alias("entry_minutes"),
    )
