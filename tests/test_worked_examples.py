"""Tests for analytics and data quality queries on small inputs with hand-computed results."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tandemhours import schemas
from tandemhours.insights import queries as insights
from tandemhours.jobs import queries as jobs
from tandemhours.plans import queries as steps
from tandemhours.quality import queries as quality
from tandemhours.revisions.queries import restated_hours
from tandemhours.rules import DIRECT_ONLY_ROW, OVERLAP_ROW, SUPERVISION_ONLY_ROW
from tests import builders
from tests.builders import (
    make_arrow_table,
    parse_timestamp,
    direct,
    meeting,
    numbered,
    make_revision,
    supervision,
)
from tests.compare import rows

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
NORTH, SOUTH = "North Clinic", "South Clinic"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the sample clinic data and converts decimals to floats."""

    def run_query(query, entries=(), **table_overrides) -> list[tuple]:
        base_tables = {
            "billing_entries": numbered(list(entries)),
            "service_codes": builders.CODES,
            "therapy_clients": builders.CLIENTS,
            "contacts": builders.CONTACTS,
            "employees": builders.EMPLOYEES,
        }
        for name, schema in schemas.TABLE_SCHEMAS.items():
            arrow_table = make_arrow_table(
                (base_tables | table_overrides).get(name, []), schema
            )
            pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
        result_rows = rows(query(spark, str(tmp_path)))
        return [
            tuple(float(x) if isinstance(x, Decimal) else x for x in row)
            for row in result_rows
        ]

    return run_query


def january_date(day: int) -> date:
    return date(2024, 1, day)


def make_summary_row(
    run_date: date,
    clinic: str | None,
    provider_id: int,
    direct_hours=100,
    supervision_hours=0,
) -> tuple:
    return run_date, clinic, provider_id, "A B", direct_hours, supervision_hours


def make_detail_row(
    provider_id: int | None, row_type: str, supervisor: str | None = None, office=NORTH
) -> tuple:
    provider_fields = provider_id, f"P{provider_id}", "Oak", "Home"
    return (
        JANUARY,
        1,
        "C",
        office,
        *provider_fields,
        1,
        1,
        supervisor,
        supervisor and "Oak",
        "Home",
        row_type,
    )


def test_exact_supervision_deduplicates_minutes_and_splits_by_month(run):
    overnight_session = direct(1, "2024-01-31 23:00", "2024-02-01 00:20")
    supervision_entry = supervision(8, "2024-01-31 23:45", "2024-02-01 00:10")
    assert run(
        insights.exact_supervision,
        [overnight_session, overnight_session, supervision_entry, supervision_entry],
    ) == [
        (JANUARY, 1, 60, 15, 25),
        (FEBRUARY, 1, 20, 10, 50),
    ]


def test_adjacent_supervision_intervals_leave_no_gap(run):
    entries = [direct(1, "09:00", "12:00"), direct(2, "10:10", "10:50")]
    entries += [supervision(8, "10:00", "10:30"), supervision(9, "10:30", "11:15")]
    assert run(insights.unsupervised_segments, entries) == [
        (1, parse_timestamp("09:00"), parse_timestamp("10:00"), 60, 1),
        (1, parse_timestamp("11:15"), parse_timestamp("12:00"), 45, 1),
    ]


def test_double_booking_flags_duplicates_only_against_other_clients(run):
    entries = [direct(1, "09:00", "10:00", client=3)] * 2
    entries += [
        direct(1, "09:45", "10:05", client=1),
        direct(1, "10:00", "11:00", client=2),
    ]
    entries += [direct(2, "09:00", "10:00", client=2)]
    expected = [(1, 3, 1, 15), (2, 3, 1, 15), (3, 4, 1, 5)]
    assert run(insights.provider_double_booking, entries) == expected


def test_peak_concurrency_picks_earliest_tie_and_splits_overnight_sessions(run):
    entries = [direct(1, "09:00", "10:00"), direct(2, "09:30", "10:30")]
    entries += [direct(3, "10:00", "2024-01-11 00:01")]
    entries += [supervision(8, "09:00", "09:30"), supervision(9, "09:30", "09:31")]
    assert run(insights.peak_concurrency, entries) == [
        (NORTH, january_date(10), 2, parse_timestamp("09:30"), 1),
        (NORTH, january_date(11), 1, parse_timestamp("2024-01-11 00:00"), 0),
    ]


def test_last_supervision_includes_one_ending_at_session_start(run):
    entries = [supervision(8, "08:00", "09:00"), supervision(9, None, "09:00")]
    entries += [
        direct(1, start, "12:00") for start in ("08:59:59.999999", "09:00", "09:45:59")
    ]
    assert run(insights.last_supervision_before_session, entries) == [
        (3, 1, None, None, None),
        (4, 1, 2, 9, 0),
        (5, 1, 2, 9, 45),
    ]


def test_month_to_date_totals_are_forward_filled_until_month_end(run):
    entries = [
        meeting(1, "2024-01-29 09:00", "2024-01-29 09:20"),
        direct(1, "2024-01-31 09:00", "2024-01-31 10:40"),
        supervision(8, "2024-01-31 10:30", "2024-01-31 11:00"),
    ]
    assert run(insights.month_to_date_series, entries) == [
        (1, january_date(29), 0, 0, 20, None),
        (1, january_date(30), 0, 0, 20, None),
        (1, january_date(31), 100, 10, 20, 30),
    ]


def test_window_edge_losses_assign_midnight_end_to_next_day(run):
    entries = [
        direct(1, "2024-01-30 22:00", "2024-01-30 23:30"),
        supervision(8, "2024-01-30 22:00", "2024-01-30 22:05"),
        supervision(8, "2024-01-30 23:00", "2024-01-31 00:00"),
        direct(1, "2024-01-31 22:00", "2024-01-31 23:20"),
        supervision(8, "2024-01-31 23:00", "2024-02-01 00:00"),
    ]
    assert run(insights.window_edge_losses, entries) == [(JANUARY, 1, 2, 20, 30)]


def test_caseload_breaks_top_provider_ties_by_lowest_id(run):
    entries = [direct(2, "09:00", "09:30"), direct(1, "09:00", "09:30", client=2)]
    entries += [direct(3, "09:45", "10:00"), direct(8, "09:00", "10:00")]
    entries += [
        supervision(8, "09:00", "10:00", client=client_id) for client_id in (1, 2)
    ]
    assert run(insights.supervisor_caseload, entries) == [
        (JANUARY, 8, 3, 2, 75, 1, 0.4)
    ]


def test_rollup_counts_distinct_people_and_keeps_null_office(run):
    entries = [direct(1, "09:00", "10:00"), direct(1, "10:00", "09:50", client=4)]
    entries += [supervision(8, "2024-01-31 23:30", "2024-02-01 00:00")]
    assert run(
        insights.hours_rollup, [*entries, direct(1, "09:00", "10:00", client=99)]
    ) == [
        ("month", None, JANUARY, 50, 0, 2, 1),
        ("month", None, FEBRUARY, 0, 30, 1, 1),
        ("office", None, None, -10, 0, 1, 1),
        ("office", NORTH, None, 60, 30, 1, 2),
        ("office_month", None, JANUARY, -10, 0, 1, 1),
        ("office_month", NORTH, JANUARY, 60, 0, 1, 1),
        ("office_month", NORTH, FEBRUARY, 0, 30, 1, 1),
        ("total", None, None, 50, 30, 2, 2),
    ]


def test_scorecard_uses_inclusive_thresholds_and_interpolated_median(run):
    summaries = [
        make_summary_row(JANUARY, "A", n, 100, hours)
        for n, hours in enumerate([5, 6, 9, 10])
    ]
    summaries += [
        make_summary_row(JANUARY, "A", 7, 0),
        make_summary_row(JANUARY, None, 8),
    ]
    actual = run(
        insights.clinic_scorecard,
        summary_archive=summaries,
        meeting_pulls=[(JANUARY, 0, True, 0)],
    )
    assert actual == [(JANUARY, "A", 5, 1, 2, 1, 1, 4, 7.5)]


def test_shortfall_rounds_up_and_counts_meeting_hours_once(run):
    summaries = [make_summary_row(JANUARY, "A", 2, 10.01)] * 2
    summaries += [
        make_summary_row(JANUARY, "A", 1, 10.1),
        make_summary_row(JANUARY, "A", 3, 10, 1),
    ]
    tables = {"summary_archive": summaries, "meeting_pulls": [(JANUARY, 2, True, 1)]}
    assert run(insights.supervision_shortfall, **tables) == [
        (JANUARY, "A", 1, 1, 10.1, 0, 1.01),
        (JANUARY, "A", 2, 2, 20.02, 1, 1.01),
    ]


def test_red_streak_spans_months_but_resets_when_provider_is_absent(run):
    days = [january_date(20), january_date(31), FEBRUARY, date(2024, 2, 9)]
    summaries = [make_summary_row(day, "A", 1, 100, 5) for day in days[:3]]
    summaries += [make_summary_row(day, "A", 2) for day in days[1:]]
    summaries += [make_summary_row(day, "A", 3) for day in days if day != FEBRUARY]
    assert run(insights.red_streaks, summary_archive=summaries) == [
        (1, january_date(20), FEBRUARY, 3, False),
        (2, january_date(31), days[3], 3, True),
    ]


def test_snapshot_diff_marks_any_decrease_as_reduced_and_skips_month_boundary(run):
    summaries = [
        make_summary_row(january_date(1), None, n, 10, 2) for n in (1, 2, 3, 4)
    ]
    summaries += [
        make_summary_row(january_date(5), None, 1, 12, 1),
        make_summary_row(january_date(5), None, 2, 10, 3),
    ]
    summaries += [make_summary_row(january_date(5), None, 3, 5, 1)] * 2
    summaries += [
        make_summary_row(january_date(5), None, 5, None, None),
        make_summary_row(FEBRUARY, None, 6),
    ]
    assert run(insights.snapshot_diff, summary_archive=summaries) == [
        (january_date(5), None, 1, "reduced", 2, -1),
        (january_date(5), None, 2, "increased", 0, 1),
        (january_date(5), None, 4, "removed", -10, -2),
        (january_date(5), None, 5, "added", 0, 0),
    ]


def test_meeting_hours_are_allocated_by_largest_remainder_then_clinic_name(run):
    summaries = [make_summary_row(JANUARY, clinic, 1, 10) for clinic in ("a", "B", "C")]
    summaries += [
        make_summary_row(JANUARY, "A", 2, 1),
        make_summary_row(JANUARY, "B", 2, 2),
    ]
    meetings = [(JANUARY, 1, True, 1), (JANUARY, 2, True, 0.1)]
    actual = run(
        insights.allocate_meeting_hours,
        summary_archive=summaries,
        meeting_pulls=meetings,
    )
    assert [
        (provider_id, clinic, hours) for _, provider_id, clinic, _, hours in actual
    ] == [
        (1, "B", 0.34),
        (1, "C", 0.33),
        (1, "a", 0.33),
        (2, "A", 0.03),
        (2, "B", 0.07),
    ]


def test_care_teams_treat_client_and_provider_with_same_id_as_distinct(run):
    edges = [(2, 10), (3, 10), (3, 11), (4, 11), (10, 2), (None, 2), (4, None)]
    entries = [
        direct(provider_id, None, "10:00", client=client_id)
        for provider_id, client_id in edges
    ]
    expected = [(2, 2, 3, 2), (3, 2, 3, 2), (4, 2, 3, 2), (10, 10, 1, 1)]
    assert run(insights.care_team_components, entries) == expected


def test_supervision_chain_resolves_to_nearest_analyst_with_lowest_id(run):
    entries = [supervision(supervisor_id, "09:00", "10:00") for supervisor_id in (8, 9)]
    entries += [direct(1, "09:00", "10:00"), supervision(1, "11:00", "12:00")]
    entries += [direct(2, "11:00", "12:00"), direct(3, "12:00", "13:00")]
    expected = [(1, 1, 8), (2, 2, 8), (3, None, None), (8, 0, 8), (9, 0, 9)]
    assert run(insights.supervision_chains, entries) == expected


def test_changes_at_exact_month_start_restate_previous_month(run):
    entries = [
        direct(1, "09:00", "10:00"),
        direct(2, "09:00", "09:20", entered="2024-02-01 00:00"),
    ]
    revisions = [
        make_revision(1, 1, "2024-01-31 23:59:59", direct(1, "09:00", "09:45")),
        make_revision(2, 1, "2024-02-01 00:00", None),
    ]
    actual = run(restated_hours, entries, billing_revisions=revisions)
    assert actual == [(JANUARY, 1, 45, 0, -45), (JANUARY, 2, 0, 20, 20)]


def test_report_excludes_only_first_of_supervisors_with_equal_hours(run):
    detail_rows = [
        make_detail_row(1, OVERLAP_ROW, "P2"),
        make_detail_row(1, OVERLAP_ROW, "P3"),
    ]
    detail_rows += [
        make_detail_row(2, DIRECT_ONLY_ROW),
        make_detail_row(3, DIRECT_ONLY_ROW),
    ]
    assert run(steps.supervisor_names, detail_pulls=detail_rows) == [
        (JANUARY, "P2", "Oak")
    ]
    assert [
        row[2] for row in run(jobs.transform_saved_pulls, detail_pulls=detail_rows)
    ] == [1, 3]


def test_stage_audit_accounts_for_every_input_row(run):
    detail_rows = [make_detail_row(1, OVERLAP_ROW, "P2")] * 3 + [
        make_detail_row(1, OVERLAP_ROW, "P3")
    ]
    detail_rows += [
        make_detail_row(2, DIRECT_ONLY_ROW),
        make_detail_row(3, DIRECT_ONLY_ROW, office="Diagnostics"),
    ]
    detail_rows += [
        make_detail_row(None, SUPERVISION_ONLY_ROW, "P9"),
        make_detail_row(4, "Other"),
    ]
    assert run(quality.stage_audit, detail_pulls=detail_rows) == [
        (JANUARY, 8, 2, 1, 2, 1, 1, 1, 1, 1, 2, 1)
    ]


def test_duplicate_billing_treats_earliest_entry_as_original(run):
    entries = [
        direct(None, "09:00", "10:00", location=None, entered="12:00"),
        direct(None, "09:00", "10:00", location="(Unknown)", entered="11:00"),
        direct(None, "09:00", "10:00", location=None, entered="11:00"),
        direct(None, "09:00", "10:00:00.000001", location=None),
    ]
    assert run(quality.duplicate_billing, entries) == [(1, 2, 3), (3, 2, 3)]


def test_reconciliation_flags_overcounted_undercounted_and_absent_providers(run):
    def make_march_entry(
        make_entry, provider_id: int, start: str, end: str, client_id: int = 1
    ) -> tuple:
        return make_entry(
            provider_id, f"2024-03-05 {start}", f"2024-03-05 {end}", client=client_id
        )

    entries = [
        make_march_entry(direct, provider_id, "09:00", "10:00")
        for provider_id in (1, 1, 5, 6)
    ]
    # The report drops the shorter of two overlaps: 3 minutes are within the tolerance, 4 are not.
    for provider_id, client_id, minutes in (2, 2, 3), (3, 5, 4):
        entries += [
            make_march_entry(direct, provider_id, "09:00", "10:00", client_id),
            make_march_entry(supervision, 8, "09:00", f"09:0{minutes}", client_id),
            make_march_entry(supervision, 9, "09:30", "10:00", client_id),
        ]
    assert run(quality.reconcile_report_to_source, entries) == [
        (1, 1, 1, 0, "match"),
        (2, 1, 0.95, -0.05, "match"),
        (3, 1, 0.93, -0.07, "under"),
        (5, 1, 2, 1, "over"),
        (6, 1, None, None, "absent"),
    ]


def test_row_count_drift_does_not_alert_at_exactly_80_percent(run):
    row_counts = [
        (january_date(1), "A", 5),
        (january_date(1), None, 5),
        (january_date(2), "A", 4),
        (january_date(2), None, 3),
    ]
    summaries = [
        make_summary_row(day, clinic, 1)
        for day, clinic, count in row_counts
        for _ in range(count)
    ]
    assert run(
        quality.row_count_drift,
        summary_archive=[*summaries, make_summary_row(FEBRUARY, "A", 1)],
    ) == [
        (january_date(2), None, january_date(1), 3, 5, True),
        (january_date(2), "A", january_date(1), 4, 5, False),
    ]


def test_freshness_is_breached_after_three_business_days(run):
    actual = run(
        quality.run_freshness,
        summary_archive=[make_summary_row(january_date(n), "A", 1) for n in (4, 4, 10)],
    )
    assert [(day.day, count, lag, breach) for day, count, _, lag, breach in actual] == [
        (4, 2, 0, False),
        (5, 0, 1, False),
        (6, 0, 1, False),
        (7, 0, 1, False),
        (8, 0, 2, False),
        (9, 0, 3, True),
        (10, 1, 0, False),
    ]


def test_entry_at_exact_cutoff_is_included_in_last_report(run):
    entry_times = ["2024-01-14 23:00", "2024-01-31 07:30", "2024-01-31 07:30:00.000001"]
    entries = [
        direct(1, "09:00", "10:00", entered=entered_at) for entered_at in entry_times
    ]
    entries += [
        direct(1, "09:00", "10:00", n, entered="2024-01-02 00:00") for n in (4, 99)
    ]
    expected = [(None, JANUARY, 2, 0, 0, 0), (NORTH, JANUARY, 3, 2, 15, 1)]
    assert run(quality.late_entry_lag, entries) == expected


def test_daily_volume_is_anomalous_only_beyond_three_deviations(run):
    counts_by_day = {1: 1, 8: 2, 15: 4, 22: 50, 29: 9, 30: 3, 31: 4}
    entries = [
        direct(1, None, f"{january_date(day)} 10:00")
        for day, n in counts_by_day.items()
        for _ in range(n)
    ]
    assert run(quality.daily_volume_anomalies, entries)[:3] == [
        (NORTH, january_date(29), 9, 3, False),
        (NORTH, january_date(30), 3, 0, False),
        (NORTH, january_date(31), 4, 0, True),
    ]


def test_service_code_matching_ignores_trailing_but_not_leading_spaces(run):
    codes = [(1, "97153  "), (3, "nova medicaid supervision, clients"), (4, " 97153")]
    entries = [direct(1, "09:00", "10:00"), direct(1, "10:00", "09:45")]
    entries += [direct(None, None, "10:00"), supervision(8, "09:00:59", "09:01")]
    assert run(quality.service_code_coverage, entries, service_codes=codes) == [
        (*codes[0], "direct", 3, 1, 45),
        (2, None, "unknown", 1, 1, 1),
        (*codes[1], "meeting", 0, 0, 0),
        (*codes[2], "ignored", 0, 0, 0),
    ]


def test_only_exact_supervisor_name_match_is_flagged_at_risk(run):
    contacts = [
        (1, "Ann", "Oak"),
        (2, "Ann", "Oak"),
        (3, "ANN ", "Oak"),
        (4, "Ánn", "Oak"),
    ]
    entries = [direct(n, "09:00", "10:00") for n in (2, 3, 4)] + [
        supervision(1, "11:00", "12:00")
    ]
    assert run(quality.namesake_audit, entries, contacts=contacts) == [
        (1, 1, 3, False, True, False),
        (2, 1, 3, True, False, True),
        (3, 1, 3, True, False, False),
    ]


def test_near_match_requires_edit_distance_of_one_in_single_name(run):
    contacts = [
        (1, " Anna", "OAK"),
        (2, "Anna", "Oka"),
        (3, "Én", "Elm"),
        (4, "Ann", "Oak"),
    ]
    employees = [("Ann", "Oak", "RBT"), ("ann ", "oak", None), ("En", "Elm", "RBT")]
    actual = run(
        quality.employee_name_near_matches, contacts=contacts, employees=employees
    )
    assert actual == [(1, "ann", "oak", 2), (3, "en", "elm", 1)]


def test_trace_maps_each_entry_to_report_rows_or_first_exclusion_reason(run):
    def make_march_entry(
        make_entry, provider_id: int | None, hour: int, client_id: int | None = 1
    ) -> tuple:
        return make_entry(
            provider_id,
            f"2024-03-05 {hour}:00",
            f"2024-03-05 {hour}:30",
            client=client_id,
        )

    cases = [
        (make_march_entry(direct, 1, 10), ["reported"]),
        (make_march_entry(direct, 1, 11, client_id=2), ["reported"]),
        (make_march_entry(supervision, 7, 10), ["reported"]),
        (make_march_entry(meeting, 1, 12, client_id=None), ["reported"] * 2),
        (direct(1, "09:00", "10:00"), ["outside_window"]),
        ((1, 1, 99, *make_march_entry(direct, 1, 10)[3:]), ["other_code"]),
        (make_march_entry(direct, None, 10, client_id=99), ["unknown_client"]),
        (make_march_entry(direct, 1, 10, client_id=4), ["no_office"]),
        (make_march_entry(supervision, 8, 13), ["no_overlap"]),
        (make_march_entry(direct, None, 14), ["no_provider"]),
        (make_march_entry(direct, 6, 15), ["analyst"]),
        (make_march_entry(direct, 7, 16), ["supervisor_name"]),
        (make_march_entry(supervision, 8, 14), ["no_report_row"]),
        (make_march_entry(meeting, 2, 17), ["no_report_row"]),
    ]
    actual = run(quality.trace_entries_to_report, [entry for entry, _ in cases])
    assert [row[2] for row in actual] == [
        outcome for _, outcomes in cases for outcome in outcomes
    ]
    assert [row[3:] for row in actual[2:5]] == [(1, NORTH, "North")] * 2 + [
        (1, SOUTH, "South")
    ]
