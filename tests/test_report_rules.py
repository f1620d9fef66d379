"""Tests for the report's business rules, using hand-calculated expected values."""

from datetime import date, timedelta
from typing import NamedTuple

import pytest

from tandemhours import schemas
from tandemhours.periods import Period
from tandemhours.plans import entries as selection
from tandemhours.plans.report import (
    build_compliance_report,
    build_report_from_entries,
    with_bands,
)
from tandemhours.plans.summary import merge_duplicates, build_provider_summary
from tandemhours.rules import DIRECT, MEETING, OVERLAP_ROW, SUPERVISION, Rules
from tandemhours.sources.tables import load_parquet_tables
from tests.builders import make_clinic_tables, direct, make_df, meeting, supervision
from tests.compare import rows

JANUARY = Period(date(2024, 1, 1), date(2024, 1, 31))


class ExpectedRow(NamedTuple):
    direct: float
    supervised: float
    percent: float
    band: str
    clinic: str = "North"
    provider: int = 1


MORNING_SESSION = direct(1, "09:00", "13:00")

CASES = {
    "supervision inside a session": (
        [MORNING_SESSION, supervision(8, "10:00", "10:30")],
        [ExpectedRow(4, 0.5, 12.5, "green")],
    ),
    "inside, leading, containing and trailing": (
        [
            direct(1, "09:00", "10:00"),
            direct(1, "11:00", "14:00"),
            direct(1, "15:00", "16:00"),
            supervision(8, "08:30", "11:30"),
            supervision(8, "12:00", "12:15"),
            supervision(8, "15:45", "17:00"),
        ],
        [ExpectedRow(5, 2, 40, "green")],
    ),
    "touching entries do not overlap": (
        [direct(1, "09:00", "10:00"), supervision(8, "10:00", "11:00")],
        [ExpectedRow(1, 0, 0, "red")],
    ),
    "only the longest overlap counts as direct time": (
        [
            MORNING_SESSION,
            supervision(8, "09:00", "10:00"),
            supervision(9, "11:00", "11:30"),
        ],
        [ExpectedRow(3.5, 1.5, 42.86, "green")],
    ),
    "supervisors with equal hours collapse": (
        [
            MORNING_SESSION,
            supervision(8, "09:00", "10:00"),
            supervision(9, "11:00", "12:00"),
        ],
        [ExpectedRow(3, 1, 33.33, "green")],
    ),
    "a session billed twice overlaps twice": (
        [MORNING_SESSION, MORNING_SESSION, supervision(8, "09:00", "10:00")],
        [ExpectedRow(4, 2, 50, "green")],
    ),
    "a negative residual is dropped": (
        [
            direct(1, "09:00", "10:00"),
            supervision(8, "09:00", "10:00"),
            supervision(9, "09:00", "09:30"),
        ],
        [ExpectedRow(1, 1.5, 150, "green")],
    ),
    "two employment records double the direct time": (
        [direct(5, "09:00", "13:00"), supervision(8, "10:00", "11:00")],
        [ExpectedRow(8, 1, 12.5, "green", provider=5)],
    ),
    "only someone who is nothing but an analyst is left out": (
        [direct(provider, "09:00", "10:00") for provider in (2, 3, 4, 6)],
        [ExpectedRow(1, 0, 0, "red", provider=provider) for provider in (2, 3, 4)],
    ),
    "someone who also supervises is left out": (
        [direct(7, "09:00", "13:00"), supervision(7, "14:00", "15:00")],
        [],
    ),
    "minute boundaries are counted": (
        [direct(1, "09:00:59", "09:01:00")],
        [ExpectedRow(0.02, 0, 0, "red")],
    ),
    "the percentage rounds half to even": (
        [direct(1, "09:00", "17:00"), supervision(8, "10:00", "10:15")],
        [ExpectedRow(8, 0.25, 3.12, "red")],
    ),
    "meetings count at every clinic, and band edges are inclusive": (
        [
            direct(1, "06:00", "16:00"),
            direct(1, "16:00", "21:00", client=2),
            meeting(1, "21:00", "21:30", client=None),
        ],
        [ExpectedRow(10, 0.5, 5, "red"), ExpectedRow(5, 0.5, 10, "green", "South")],
    ),
    "the period tests the end only": (
        [
            direct(1, "2023-12-31 23:00", "2024-01-01 01:00"),
            direct(1, "2024-01-30 23:00", "2024-01-31 00:00"),
        ],
        [ExpectedRow(2, 0, 0, "red")],
    ),
    "a diagnostics office gives way to the location": (
        [direct(1, "09:00", "10:00", client=3, location=None)],
        [ExpectedRow(1, 0, 0, "red", "(Unknown)")],
    ),
    "a diagnostics office stays if the location is blank": (
        [direct(1, "09:00", "10:00", client=3, location=" nan ")],
        [ExpectedRow(1, 0, 0, "red", "Diagnostics")],
    ),
    "clients without an office and unknown clients are left out": (
        [direct(1, "09:00", "10:00", client=4), direct(1, "09:00", "10:00", client=99)],
        [],
    ),
    "offices with one clean name stay apart": (
        [direct(1, "09:00", "10:00"), direct(1, "10:00", "12:00", client=5)],
        [ExpectedRow(1, 0, 0, "red"), ExpectedRow(2, 0, 0, "red")],
    ),
    "the middle band": (
        [MORNING_SESSION, supervision(8, "10:00", "10:15")],
        [ExpectedRow(4, 0.25, 6.25, "yellow")],
    ),
    "an inverted entry subtracts and one without a start adds nothing": (
        [MORNING_SESSION, direct(1, "15:00", "14:00"), direct(1, None, "16:00")],
        [ExpectedRow(3, 0, 0, "red")],
    ),
    "meetings alone give no row": ([meeting(1, "09:00", "10:00")], []),
}


@pytest.fixture(scope="module")
def reports(spark) -> dict[str, list[ExpectedRow]]:
    """Return report rows by case. Each case has its own run date, so one job computes them all."""
    case_by_date = {
        JANUARY.end + timedelta(days=n): name for n, name in enumerate(CASES)
    }
    dated_entries = [
        (day, entry) for day, name in case_by_date.items() for entry in CASES[name][0]
    ]
    tables = make_clinic_tables(spark, [entry for _, entry in dated_entries])
    run_dates_df = make_df(
        spark,
        [(entry_id, day) for entry_id, (day, _) in enumerate(dated_entries, start=1)],
        "billing_entry_id bigint, run_date date",
    )
    entries = selection.select_entries(tables, selection.ALL_ROLES, JANUARY)
    report = with_bands(
        build_report_from_entries(
            entries.join(run_dates_df, "billing_entry_id"), tables
        )
    )
    rows_by_case = {name: [] for name in CASES}
    for row in report.collect():
        measures = (
            row.direct_hours,
            row.total_supervision_hours,
            row.total_supervision_percent,
        )
        rows_by_case[case_by_date[row.run_date]].append(
            ExpectedRow(
                *map(float, measures),
                row.percent_band,
                row.clinic,
                row.direct_provider_id
            )
        )
    return rows_by_case


@pytest.mark.parametrize("case", CASES)
def test_report_matches_expected_rows(reports, case):
    assert sorted(reports[case]) == sorted(CASES[case][1])


def test_summary_ignores_row_order_and_partitioning(spark, odd_dir):
    detail = load_parquet_tables(spark, odd_dir)["detail_pulls"]
    shuffled = detail.repartition(5).sortWithinPartitions(
        detail.supervision_hours.desc()
    )
    assert rows(build_provider_summary(shuffled)) == rows(
        build_provider_summary(detail)
    )


def test_merge_duplicates_is_idempotent(spark, odd_dir):
    deduplicated = merge_duplicates(load_parquet_tables(spark, odd_dir)["detail_pulls"])
    assert rows(merge_duplicates(deduplicated)) == rows(deduplicated)


def test_detail_without_row_type_is_summed_with_warning(spark, caplog):
    overlap_rows = [
        (
            JANUARY.end,
            1,
            "C",
            "North",
            1,
            "A",
            "B",
            "Home",
            n,
            n,
            "S",
            name,
            "",
            OVERLAP_ROW,
        )
        for n, name in [(1, "One"), (2, "Two")]
    ]
    detail = make_df(spark, overlap_rows, schemas.with_run_date_field(schemas.DETAIL))
    assert rows(build_provider_summary(detail), "direct_hours") == [(2,)]
    assert not caplog.messages
    assert rows(build_provider_summary(detail.drop("row_type")), "direct_hours") == [
        (3,)
    ]
    assert "may count twice" in caplog.text


def test_extra_summary_columns_precede_percent_column(spark, odd_dir):
    tables = load_parquet_tables(spark, odd_dir)
    summary = tables["summary_archive"].selectExpr("'x' AS `team.lead`", "*")
    report = build_compliance_report(summary, tables["meeting_pulls"])
    expected_columns = [
        "total_supervision_hours",
        "team.lead",
        "total_supervision_percent",
    ]
    assert report.columns[-3:] == expected_columns


def test_custom_rules_determine_entry_roles(spark):
    tables = make_clinic_tables(
        spark, [MORNING_SESSION, supervision(8, "09:00", "10:00")]
    )
    custom_rules = Rules(
        direct_codes=("97155 ",), supervision_codes=(), meeting_patterns=("%53",)
    )
    entries = selection.select_entries(tables, selection.ALL_ROLES, rules=custom_rules)
    assert rows(entries, "billing_entry_id", "entry_role") == [
        (1, MEETING),
        (2, DIRECT),
    ]


def test_join_fallback_for_long_code_list_gives_same_result(
    spark, odd_dir, monkeypatch
):
    tables = load_parquet_tables(spark, odd_dir)
    expected = selection.select_entries(tables, [DIRECT, SUPERVISION])
    monkeypatch.setattr(selection, "MAX_LISTED_CODES", 2)
    assert rows(selection.select_entries(tables, [DIRECT, SUPERVISION])) == rows(
        expected
    )
