from datetime import date

import pytest

from tandemhours.jobs.sql import DAILY_REPORT_SQL
from tandemhours.plans.entries import ALL_ROLES, select_entries
from tandemhours.plans.report import build_report_from_entries
from tandemhours.plans.runs import with_run_date
from tandemhours.plans.staff import build_staff_records
from tandemhours.quality.queries import explain_report_gap, high_hours_exceptions
from tandemhours.quality.report_gap import CAUSES, explain_gap
from tandemhours.quality.validation import VIOLATION_CONDITIONS, EntryValidator
from tandemhours.sources.tables import load_parquet_tables
from tests.builders import make_clinic_tables, direct, meeting, supervision
from tests.compare import connect_duckdb, rows


def test_every_entry_is_either_valid_or_quarantined(spark, odd_dir, tmp_path):
    tables = load_parquet_tables(spark, odd_dir)
    validator = EntryValidator(spark, tmp_path)
    violations = validator.run(tables)
    all_entries = validator.sound().unionByName(
        validator.quarantine().drop("broken_rules")
    )
    assert rows(all_entries) == rows(tables["billing_entries"])
    counts = dict(rows(validator.rule_counts.read()))
    assert counts.keys() == VIOLATION_CONDITIONS.keys()
    assert sum(counts.values()) == violations.count()


def test_direct_hours_limit_is_configurable(spark, odd_dir):
    excess = (
        high_hours_exceptions(spark, odd_dir, limit=33.33)
        .select("excess_hours")
        .distinct()
    )
    assert [str(hours) for (hours,) in rows(excess)] == ["166.67", "166.68"]


def test_report_gap_is_attributed_to_correct_causes(spark):
    def make_entry(
        day: int, builder, provider: int, start: str, end: str, **kwargs
    ) -> tuple:
        return builder(
            provider, f"2024-01-{day} {start}", f"2024-01-{day} {end}", **kwargs
        )

    entries = [
        # Duplicate billing.
        *[make_entry(11, direct, 11, "09:00", "13:00")] * 2,
        make_entry(11, supervision, 8, "09:00", "10:00"),
        # Two simultaneous supervisors.
        make_entry(12, direct, 12, "09:00", "10:00"),
        make_entry(12, supervision, 8, "09:00", "10:00"),
        make_entry(12, supervision, 9, "09:00", "09:30"),
        # A provider with two employee records.
        make_entry(13, direct, 5, "09:00", "13:00"),
        # Two supervisors with equal hours.
        make_entry(14, direct, 14, "09:00", "13:00"),
        make_entry(14, supervision, 8, "09:00", "10:00"),
        make_entry(14, supervision, 9, "11:00", "12:00"),
        # A meeting for a provider who works at two clinics.
        make_entry(15, direct, 15, "09:00", "10:00"),
        make_entry(15, direct, 15, "10:00", "11:00", client=2),
        make_entry(15, meeting, 15, "12:00", "12:30"),
        # A one-minute entry, which causes a rounding difference.
        make_entry(16, direct, 16, "09:00", "09:01"),
        # An analyst, who is excluded from the report.
        make_entry(17, direct, 6, "09:00", "10:00"),
        # An entry that ends before it starts.
        make_entry(18, direct, 18, "09:00", "12:00"),
        make_entry(18, direct, 18, "15:00", "14:00"),
    ]
    tables = make_clinic_tables(spark, entries)
    labelled_entries = select_entries(tables, ALL_ROLES)
    report = build_report_from_entries(
        with_run_date(labelled_entries, date(2024, 1, 31)), tables
    )
    gaps = explain_gap(
        report, labelled_entries, tables["therapy_clients"], build_staff_records(tables)
    )
    actual = {
        (row.provider_contact_id, row.measure, cause): float(row[cause])
        for row in gaps.collect()
        for cause in CAUSES
        if row[cause]
    }
    assert actual == {
        (11, "supervision", "double_billing"): 1,
        (12, "supervision", "simultaneous_supervisors"): 0.5,
        (12, "direct", "simultaneous_supervisors"): 0.5,
        (12, "direct", "collapsed_rows"): -0.5,
        (5, "direct", "repeated_employee_records"): 4,
        (14, "direct", "collapsed_rows"): -1,
        (14, "supervision", "collapsed_rows"): -1,
        (15, "supervision", "repeated_meetings"): 0.5,
        (16, "direct", "rounding"): 0.0033,
        (6, "direct", "left_out"): -1,
        (18, "direct", "impossible_times"): -1,
    }


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_gap_causes_reconcile_exact_and_published_hours(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    gaps = explain_report_gap(spark, data_dir).toPandas()
    assert (gaps[list(CAUSES)].sum(axis=1) == gaps.gap_hours).all()
    assert (gaps[["double_billing", "simultaneous_supervisors"]] >= 0).all(axis=None)
    assert (gaps.collapsed_rows <= 0).all()

    published = (
        connect_duckdb(data_dir)
        .sql(DAILY_REPORT_SQL)
        .df()
        .groupby("direct_provider_id")
    )
    for measure, column in [
        ("direct", "direct_hours"),
        ("supervision", "total_supervision_hours"),
    ]:
        reported = (
            gaps[gaps.measure == measure]
            .set_index("provider_contact_id")
            .reported_hours
        )
        assert (
            reported.astype(float)
            .sub(published[column].sum(), fill_value=0)
            .abs()
            .max()
            < 1e-6
        )
