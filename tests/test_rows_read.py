"""Tests for how many times each daily job step scans its input. All test data is synthetic."""

from datetime import date

import pytest

from tandemhours import schemas
from tandemhours.jobs import transform
from tandemhours.jobs.extract import extract_pulls
from tandemhours.jobs.outputs import Outputs
from tandemhours.operators import skew
from tandemhours.periods import Period
from tandemhours.plans.detail import build_hours_detail, aggregate_accounts
from tandemhours.plans.entries import ALL_ROLES, select_entries
from tandemhours.plans.meetings import compute_meeting_hours
from tandemhours.plans.runs import with_run_date
from tandemhours.quality.runs import merge_counting
from tandemhours.rules import (
    DEFAULT_RULES,
    DIRECT_ONLY_ROW,
    OVERLAP_ROW,
    SUPERVISION_ONLY_ROW,
)
from tests.balance import with_read_counter, get_scan_row_counts
from tests.builders import make_clinic_tables, direct, make_df, meeting, supervision
from tests.compare import rows

RUN_DATE = date(2024, 1, 31)
PERIOD = Period.month_to_date(RUN_DATE)

REGULAR_ENTRIES = [
    direct(1, "09:00", "11:00"),
    direct(2, "12:00", "13:00"),
    supervision(8, "10:00", "12:30"),
]
MEETINGS = [meeting(1, "15:00", "16:00", client=None), meeting(2, None, "16:00")]
EDGE_CASE_ENTRIES = [
    direct(None, "09:00", "10:30", location=None),
    direct(1, "09:00", "10:00", client=None),
    direct(1, None, "10:00", location=""),
    supervision(None, "10:00", "09:00"),
    meeting(None, "15:00", "16:00"),
]


def test_extract_reads_each_billing_entry_once(spark):
    tables = make_clinic_tables(spark, REGULAR_ENTRIES + MEETINGS)
    tables["billing_entries"], get_read_count = with_read_counter(
        tables["billing_entries"]
    )
    extract_pulls(tables, PERIOD, RUN_DATE, DEFAULT_RULES)
    assert get_read_count() == len(REGULAR_ENTRIES + MEETINGS)


def test_each_side_of_overlap_join_scans_only_its_own_sessions(spark):
    entries = select_entries(
        make_clinic_tables(spark, REGULAR_ENTRIES), ALL_ROLES, PERIOD
    )
    assert sorted(get_scan_row_counts(aggregate_accounts(entries))) == [1, 2, 3]


@pytest.mark.parametrize(
    "billed",
    [[], MEETINGS, (REGULAR_ENTRIES + MEETINGS + EDGE_CASE_ENTRIES) * 2],
    ids=len,
)
def test_materializing_entries_does_not_change_pulls(spark, billed):
    tables = make_clinic_tables(spark, billed)
    entries = select_entries(tables, ALL_ROLES, PERIOD)
    detail, meetings = extract_pulls(tables, PERIOD, RUN_DATE, DEFAULT_RULES)
    assert rows(detail) == rows(
        with_run_date(build_hours_detail(entries, tables), RUN_DATE)
    )
    assert rows(meetings) == rows(
        with_run_date(compute_meeting_hours(entries), RUN_DATE)
    )


@pytest.fixture
def detail(spark):
    """Return six distinct rows plus one duplicate. Supervisors are Bo Ray and Cy (null surname)."""

    def make_row(
        provider_id: int | None,
        provider_name: tuple,
        supervisor_name: tuple,
        row_type: str | None,
    ) -> tuple:
        values = {
            "run_date": RUN_DATE,
            "direct_provider_id": provider_id,
            "direct_first_name": provider_name[0],
            "direct_last_name": provider_name[1],
            "supervisor_first_name": supervisor_name[0],
            "supervisor_last_name": supervisor_name[1],
            "row_type": row_type,
        }
        return tuple(map(values.get, schemas.with_run_date_field(schemas.DETAIL).names))

    ann = ("Ann", "Lee")
    bo = ("Bo", "Ray")
    cy = ("Cy", None)
    null_name = (None, None)
    records = [
        *[make_row(1, ann, bo, OVERLAP_ROW)] * 2,
        make_row(2, bo, cy, OVERLAP_ROW),
        make_row(2, bo, null_name, None),
        make_row(3, cy, null_name, DIRECT_ONLY_ROW),
        make_row(3, cy, null_name, None),
        make_row(None, null_name, bo, SUPERVISION_ONLY_ROW),
    ]
    return make_df(spark, records, schemas.with_run_date_field(schemas.DETAIL))


def test_deduplicated_detail_is_read_once_each_for_names_hours_and_metrics(
    spark, detail, tmp_path, monkeypatch
):
    deduplicated, get_read_count = with_read_counter(merge_counting(detail))
    monkeypatch.setattr(transform, "merge_counting", lambda _: deduplicated)
    transform.summarise_runs(detail, Outputs(spark, str(tmp_path)), [RUN_DATE])
    assert get_read_count() == 3 * 6


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_metrics_include_rows_with_null_names_and_empty_runs(
    spark, detail, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    outputs = Outputs(spark, str(tmp_path))
    transform.summarise_runs(detail, outputs, [RUN_DATE, date(2024, 2, 1)])
    expected = {
        "input_rows": 7,
        "exact_duplicates": 1,
        "keyed_duplicates": 0,
        "supervisor_names": 1,
        "supervisor_rows": 2,
        "overlap_rows": 1,
        "direct_only_rows": 1,
        "supervision_only_rows": 1,
        "other_rows": 1,
    }
    assert rows(outputs.metrics.read(), *expected) == [
        (0,) * 9,
        tuple(expected.values()),
    ]
