"""Row-level lineage: map each billing entry to its report rows, or to the reason it was excluded."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from tandemhours.functions.clock import start_of_day
from tandemhours.operators.interval_join import interval_join
from tandemhours.operators.skew import broadcast_or_salted_join
from tandemhours.periods import Period
from tandemhours.plans.detail import build_hours_detail
from tandemhours.plans.entries import code_role, filter_by_role, with_span
from tandemhours.plans.runs import with_run_date
from tandemhours.plans.staff import build_staff_records
from tandemhours.plans.summary import merge_duplicates, roll_up, supervisor_names
from tandemhours.rules import DEFAULT_RULES, DIRECT, MEETING, SUPERVISION, Rules
from tandemhours.sources.tables import Tables
from tandemhours.workspace import materialize

_ENTRY = "billing_entry_id"
_CLIENT = "client_contact_id"
_PROVIDER = "provider_contact_id"
_OFFICE_COLUMN = "client_office_location_name"

# An entry with no report row gets the first matching exclusion reason.
_OUTCOME_SQL = f"""CASE
    WHEN direct_provider_id IS NOT NULL THEN 'reported'
    WHEN NOT is_inside THEN 'outside_window'
    WHEN entry_role = 'other' THEN 'other_code'
    WHEN entry_role != '{MEETING}' AND is_known IS NULL THEN 'unknown_client'
    WHEN entry_role != '{MEETING}' AND own_office IS NULL THEN 'no_office'
    WHEN entry_role = '{SUPERVISION}' THEN IF(has_partner, 'no_report_row', 'no_overlap')
    WHEN {_PROVIDER} IS NULL THEN 'no_provider'
    ELSE coalesce(exclusion, 'no_report_row')
END AS fate"""


def trace_entries(
    tables: Tables, run_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per entry and linked daily report row.

    An entry with no linked row appears once, with the exclusion reason in ``fate``.

    Report rows are keyed by provider and raw office. A direct entry links to its provider's row at
    the client's office, a supervision entry to the rows of the providers it overlapped, and a
    meeting to all of its provider's rows.
    """
    entries = materialize(_labelled(tables, Period.month_to_date(run_date), rules))
    period_entries = entries.filter("is_inside")
    detail = materialize(
        with_run_date(build_hours_detail(period_entries, tables, rules), run_date)
    )
    deduplicated = materialize(merge_duplicates(detail))
    report = materialize(
        roll_up(deduplicated, rules).select(
            "direct_provider_id", _OFFICE_COLUMN, "clinic"
        )
    )

    office_entries = period_entries.filter("own_office IS NOT NULL").withColumnRenamed(
        "own_office", _OFFICE_COLUMN
    )
    id_exprs = [_ENTRY, f"{_PROVIDER} AS direct_provider_id"]
    supervised_providers = materialize(_find_supervised_providers(office_entries))
    candidate_links = (
        filter_by_role(office_entries, DIRECT)
        .selectExpr(*id_exprs, _OFFICE_COLUMN)
        .unionByName(supervised_providers)
    )
    meetings = filter_by_role(period_entries, MEETING).selectExpr(*id_exprs)
    links = candidate_links.join(
        report, ["direct_provider_id", _OFFICE_COLUMN]
    ).unionByName(meetings.join(report, "direct_provider_id"))
    overlap_flags = supervised_providers.select(
        _ENTRY, lit(True).alias("has_partner")
    ).distinct()
    exclusions = materialize(
        _find_exclusions(
            build_staff_records(tables, rules), supervisor_names(deduplicated)
        )
    )
    return (
        broadcast_or_salted_join(entries, exclusions, _PROVIDER, _ENTRY, "left")
        .join(overlap_flags, _ENTRY, "left")
        .join(links, _ENTRY, "left")
        .selectExpr(
            _ENTRY,
            "entry_role",
            _OUTCOME_SQL,
            "direct_provider_id",
            _OFFICE_COLUMN,
            "clinic",
        )
    )


def _labelled(tables: Tables, period: Period, rules: Rules) -> DataFrame:
    roles = tables["service_codes"].select(
        "service_code_id", code_role(rules).alias("entry_role")
    )
    clients = tables["therapy_clients"].selectExpr(
        f"client_id AS {_CLIENT}", f"{_OFFICE_COLUMN} AS own_office", "true AS is_known"
    )
    end_time = col("service_end_time")
    is_in_period = (end_time >= start_of_day(period.start)) & (
        end_time < start_of_day(period.end)
    )
    entries = broadcast_or_salted_join(
        tables["billing_entries"], roles, "service_code_id", _ENTRY, "left"
    )
    return (
        broadcast_or_salted_join(entries, clients, _CLIENT, _ENTRY, "left")
        .withColumn("is_inside", is_in_period)
        .fillna({"entry_role": "other", "is_inside": False})
    )


def _find_supervised_providers(entries: DataFrame) -> DataFrame:
    """Return the direct providers that each supervision entry overlapped, including null providers."""
    spans = with_span(entries)
    interval_cols = [_CLIENT, "start_minute", "end_minute"]
    sessions = filter_by_role(spans, DIRECT).selectExpr(
        *interval_cols, f"{_PROVIDER} AS direct_provider_id"
    )
    supervision = filter_by_role(spans, SUPERVISION).select(
        *interval_cols, _ENTRY, _OFFICE_COLUMN
    )
    overlaps = interval_join(
        sessions.distinct(), supervision, [_CLIENT], census=entries
    )
    return overlaps.select(_ENTRY, "direct_provider_id", _OFFICE_COLUMN).distinct()


def _find_exclusions(staff: DataFrame, supervisors: DataFrame) -> DataFrame:
    """Return the providers excluded from the report, with the exclusion reason."""
    supervisor_names = supervisors.toDF("supervised_on", "first_name", "last_name")
    reason = when(col("weight") == 0, "analyst").when(
        isnotnull("supervised_on"), "supervisor_name"
    )
    return (
        staff.join(supervisor_names, ["first_name", "last_name"], "left")
        .select(col("contact_id").alias(_PROVIDER), reason.alias("exclusion"))
        .dropna()
    )
