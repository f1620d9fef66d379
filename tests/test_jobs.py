"""End-to-end tests for the batch jobs: output files, reruns, failures and exit codes."""

from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tandemhours import schemas
from tandemhours.cli import QUERIES, main
from tandemhours.errors import MissingInputError
from tandemhours.jobs.backfill import backfill_months
from tandemhours.jobs.daily import run_report
from tandemhours.jobs.extract import run_extract
from tandemhours.jobs.landing import LandingZone, profile_sources
from tandemhours.jobs.lookup import LocationLookup
from tandemhours.jobs.merge import run_merge
from tandemhours.jobs.monitor import RunMonitor
from tandemhours.jobs.outputs import Outputs
from tandemhours.jobs.pulls import load_pulls
from tandemhours.jobs.retention import RawPullStore
from tandemhours.jobs.transform import run_transform, transform
from tandemhours.periods import Period
from tandemhours.quality.queries import row_count_drift
from tandemhours.rules import DIRECT_ONLY_ROW
from tandemhours.sources.tables import load_parquet_tables
from tandemhours.streaming.meetings import MeetingTotals
from tests.builders import make_clinic_tables, direct, make_df, meeting, supervision
from tests.compare import read_csv_records, read_csv_column, rows

YESTERDAY = date(2024, 1, 11)
TODAY = date(2024, 1, 12)

ENTRIES = [
    direct(1, "09:00", "13:00", client=2),
    supervision(8, "10:00", "10:30", client=2),
    meeting(2, "14:00", "15:00"),
    meeting(1, "14:00", "15:00"),
    direct(2, "2024-01-01 00:00", "2024-01-11 10:00"),
    direct(3, "2024-01-12 09:00", "2024-01-12 10:00"),
]
HOURS_COLUMNS = ("direct_provider_id", "direct_hours", "total_supervision_hours")


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("source")
    tables = make_clinic_tables(spark, ENTRIES)
    tables["meeting_pulls"] = make_df(
        spark, [(TODAY, 7, True, 1)], schemas.TABLE_SCHEMAS["meeting_pulls"]
    )
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, source_dir):
    return load_parquet_tables(spark, source_dir)


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, tmp_path / "out")


@pytest.fixture
def command(spark, outputs):
    """Return a helper that runs the CLI on the test's output folder and returns the exit code."""
    return lambda *args: main([*map(str, args), "--output", outputs.folder.path], spark)


def test_daily_run_writes_each_stage_and_records_run_metadata(spark, tables, tmp_path):
    (tmp_path / "blocked").write_text("a file where the shared folder should be")
    outputs = Outputs(spark, tmp_path / "out", shared_path=tmp_path / "blocked")
    run_report(tables, outputs, TODAY)

    assert rows(outputs.reports.current(), *HOURS_COLUMNS) == [(1, 4, 1.5), (2, 250, 1)]
    [detail], [meetings], [summary] = (
        read_csv_records(stage.location(TODAY))
        for stage in (outputs.detail, outputs.meetings, outputs.summary)
    )
    assert [detail[0], meetings[0], summary[0]] == [
        schema.names for schema in (schemas.DETAIL, schemas.MEETINGS, schemas.SUMMARY)
    ]
    names = [(record[1], record[10]) for record in detail[1:]]
    assert names == [("Client 1", ""), ("Client 2", ""), ("Client 2", "Last8")]
    assert meetings[1:] == [["1", "true", "1.00"], ["2", "true", "1.00"]]
    assert [record[0] for record in summary[1:]] == ["North", "South"]
    assert len(read_csv_records(tmp_path / "out/current", "sheet=*")) == 2
    assert read_csv_column(tmp_path / "out/exceptions", "direct_provider_name") == [
        "First2 Last2"
    ]
    counts = dict(rows(outputs.findings(TODAY), "finding", "finding_count"))
    assert (counts["input_rows"], counts["supervisor_names"], counts["high_hours"]) == (
        3,
        1,
        1,
    )

    [run] = outputs.runs().collect()
    assert (run.job, run.run_date, run.status) == ("report", TODAY, "success")
    assert run.started_at < run.finished_at
    assert (run.period_kind, run.window_start.day, run.window_end) == (
        "month_to_date",
        1,
        TODAY,
    )
    assert outputs.reports.sheets.period(TODAY) == Period.month_to_date(TODAY)
    assert run.row_counts == {"detail": 3, "meetings": 2, "summary": 2, "report": 2}
    assert "over 200 direct hours" in run.warnings[0]
    assert "could not be copied" in run.warnings[1]


def test_failed_run_keeps_previous_report_and_rerun_recovers(
    tables, outputs, monkeypatch
):
    def raise_storage_error(*args, **kwargs):
        raise OSError("storage is down")

    run_report(tables, outputs, YESTERDAY)
    with monkeypatch.context() as patch:
        patch.setattr(outputs.reports.sheets, "stage", raise_storage_error)
        with pytest.raises(OSError, match="storage is down"):
            run_report(tables, outputs, TODAY, start_date="2024-01-01")
    assert outputs.detail.read([TODAY]).count() == 4
    assert outputs.reports.current_date() == YESTERDAY
    assert outputs.reports.sheets.dates() == [YESTERDAY]

    run_report(tables, outputs, TODAY)
    assert outputs.detail.read([TODAY]).count() == 3
    report_rows = rows(outputs.reports.shelved(), "shelf", "direct_provider_id")
    assert report_rows == [("archived", 1), ("current", 1), ("current", 2)]
    history = [row[1:] for row in rows(outputs.runs(), "started_at", "status", "error")]
    assert history == [("success", None), ("failure", "OSError"), ("success", None)]


def test_report_on_first_day_of_month_writes_empty_outputs_with_schema(tables, outputs):
    month_start = date(2024, 2, 1)
    assert set(run_report(tables, outputs, month_start).row_counts.values()) == {0}
    assert read_csv_records(outputs.detail.location(month_start)) == [
        [schemas.DETAIL.names]
    ]
    assert read_csv_records(outputs.exceptions.location(month_start)) == [
        [schemas.HIGH_HOURS.names]
    ]
    assert rows(outputs.findings(month_start), "finding_count") == [(0,)] * 11
    assert outputs.reports.current().columns[-1] == "total_supervision_percent"
    assert outputs.reports.current().isEmpty()
    assert outputs.reports.sheets.period(month_start) == Period(
        month_start, month_start
    )


def test_invalid_start_date_fails_the_run(tables, outputs):
    with pytest.raises(ValueError, match="not a calendar date"):
        run_report(tables, outputs, TODAY, start_date="2024-02-30")
    assert rows(outputs.runs(), "status") == [("failure",)]
    assert not outputs.detail.dates()


def test_extract_resumes_from_latest_pull(spark, tables, outputs):
    tomorrow = date(2024, 1, 13)
    older_files_df = make_df(spark, [("detail_2024-01-02.csv",)], "file_name string")
    assert run_extract(tables, outputs, YESTERDAY) == Period(date(2024, 1, 4), TODAY)
    for _ in "first run", "rerun":
        assert run_extract(tables, outputs, TODAY, raw_files=older_files_df) == Period(
            YESTERDAY, tomorrow
        )
    extracted_rows = rows(outputs.detail.read(), "run_date", "direct_provider_id")
    assert extracted_rows == [
        (YESTERDAY, 1),
        (YESTERDAY, 1),
        (YESTERDAY, 2),
        (TODAY, 2),
        (TODAY, 3),
    ]
    assert run_extract(tables, outputs, TODAY, start_date=TODAY) == Period(
        TODAY, tomorrow
    )


def test_stage_fails_when_input_is_missing(spark, outputs, command):
    with pytest.raises(MissingInputError, match="detail"):
        run_transform(outputs, TODAY)
    with pytest.raises(MissingInputError, match="summary"):
        run_merge(outputs, TODAY)
    outputs.summary.write(
        make_df(spark, [], schemas.with_run_date_field(schemas.SUMMARY)), [TODAY]
    )
    with pytest.raises(MissingInputError, match="meetings"):
        run_merge(outputs, TODAY)
    assert command("merge", "--run-date", TODAY) == 1


def test_stages_run_individually_from_cli(source_dir, outputs, command, tmp_path):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text('clinic_suffixes = ["th Clinic"]')
    run_date_args = ("--run-date", TODAY)
    assert (
        command("extract", "--source", source_dir, *run_date_args, "--end-date", TODAY)
        == 0
    )
    assert command("transform", *run_date_args, "--rules", rules_path) == 0
    assert command("merge", *run_date_args) == 0
    published = rows(outputs.reports.current(), "clinic", *HOURS_COLUMNS)
    assert published == [("Nor", 2, 250, 1), ("Sou", 1, 4, 1.5)]
    period = outputs.reports.sheets.period(TODAY)
    assert (period.kind, period.start, period.end) == (
        "resumed",
        date(2024, 1, 5),
        TODAY,
    )


def test_transform_and_merge_accept_external_input_files(
    outputs, command, tmp_path, capsys
):
    detail_path = tmp_path / "detail.csv"
    meetings_path = tmp_path / "meetings.csv"
    detail_path.write_text(
        ",".join(schemas.DETAIL.names[:-1]) + "\n1,C,North,7.0,A,B,Home,8.0,0.5,,,\n"
    )
    meetings_path.write_text(",".join(schemas.MEETINGS.names) + "\n7,True,1.5\n")
    assert command("transform", "--run-date", TODAY, "--detail", detail_path) == 0
    assert command("merge", "--run-date", TODAY, "--meetings", meetings_path) == 0
    assert rows(outputs.reports.current(), *HOURS_COLUMNS) == [(7, 8, 2)]
    assert outputs.reports.sheets.period(TODAY) is None
    assert command("status") == 0
    assert "/out/current" in capsys.readouterr().out


def test_reports_are_replayed_from_raw_pulls(source_dir, outputs, command, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    header = ",".join(schemas.DETAIL.names)
    record = f"1,C,North,7,A,B,,8,0,,,,{DIRECT_ONLY_ROW}"
    (raw_dir / f"detail_{TODAY}.csv").write_text(f"{header}\n{record}\n")
    (raw_dir / f"detail_{YESTERDAY}.csv").write_text(f"{header}\n")
    assert command("load", "--input", raw_dir) == 0
    assert command("replay", "--source", source_dir, "--input", raw_dir) == 0
    assert rows(outputs.reports.read(), "run_date", *HOURS_COLUMNS) == [
        (TODAY, 7, 8, 1)
    ]
    assert read_csv_records(outputs.summary.location(YESTERDAY)) == [
        [schemas.SUMMARY.names]
    ]


def test_load_pulls_is_idempotent_and_corrected_file_clears_quarantine(spark, outputs):
    def load(**client_id_by_file: str) -> tuple[list, list]:
        lines = [
            (f"detail_{TODAY}_{suffix}.csv", line_number, text)
            for suffix, client_id in client_id_by_file.items()
            for line_number, text in [
                (1, ",".join(schemas.DETAIL.names)),
                (2, client_id + "," * 12),
            ]
        ]
        accepted_df, quarantine_df = load_pulls(
            make_df(spark, lines, schemas.PULL_LINES), outputs
        )
        return rows(accepted_df, "client_contact_id"), rows(quarantine_df, "reason")

    assert load(a="1", b="two") == load(a="1", b="two") == ([(1,)], [("number",)])
    assert load(b="2") == ([(1,), (2,)], [])


def test_single_month_backfill_overwrites_only_that_month(spark, outputs):
    january_entry = direct(1, "2024-01-31 09:00", "2024-01-31 10:00")
    february_entry = direct(1, "2024-01-31 23:00", "2024-02-01 01:00")
    march_supervision = supervision(1, "2024-03-01 09:00", "2024-03-01 10:00")
    initial_df = backfill_months(
        make_clinic_tables(spark, [january_entry, february_entry, march_supervision]),
        outputs,
    )
    expected = [(date(2024, 1, 1), 1), (date(2024, 2, 1), 2)]
    assert rows(initial_df, "month_start", "direct_hours") == expected
    updated_df = backfill_months(
        make_clinic_tables(spark, ENTRIES), outputs, month=date(2024, 2, 15)
    )
    assert rows(updated_df, "month_start", "direct_hours") == [(date(2024, 1, 1), 1)]


def test_landing_copies_tables_unchanged_and_rerun_overwrites_them(
    spark, source_dir, odd_dir, outputs, command
):
    assert (
        command("land", "--source", source_dir)
        == command("land", "--source", odd_dir)
        == 0
    )
    source = load_parquet_tables(spark, odd_dir)
    landed = LandingZone(spark, outputs.folder.path).tables()
    for name in schemas.REPORT_SOURCE_TABLES:
        assert rows(landed[name].drop(schemas.END_MONTH_COLUMN)) == rows(source[name])


def test_clean_lookup_does_not_modify_input_file(spark, outputs, command, tmp_path):
    csv_text = 'id,name\n1,A\n1,A\n1,"a\nb"\n,B\n2,\n2,""\n3, \n4,NA\n'
    (tmp_path / "lookup.csv").write_text(csv_text)
    assert command("clean-lookup", "--input", tmp_path / "lookup.csv") == 0
    lookup = LocationLookup(spark, outputs.folder.path)
    expected = [("1", "A"), ("1", "a\nb"), ("3", " "), ("4", "NA")]
    assert rows(lookup.read()) == rows(lookup.clean()) == expected
    assert read_csv_column(tmp_path / "out/location_mapping", "id") == [
        "1",
        "1",
        "3",
        "4",
    ]
    assert (tmp_path / "lookup.csv").read_text() == csv_text


def test_named_queries_run_from_cli(spark, source_dir, outputs, command):
    assert all(query.__doc__ for query in QUERIES.values())
    assert command("query", "overlap_pairs", "--input", source_dir) == 0
    assert rows(spark.read.parquet(outputs.folder.path), "overlap_minutes") == [(30,)]
    assert command("query", "overlap_pairs", "--input", source_dir) == 1


def test_named_queries_accept_parameters(spark, source_dir, outputs, command):
    query_args = ("query", "base_entries", "--input", source_dir, "--set")
    assert command(*query_args, "colour=red") == 1
    assert command(*query_args, "period=2024-01-11/2024-01-12") == 0
    assert rows(spark.read.parquet(outputs.folder.path), "provider_contact_id") == [
        (2,)
    ]


def test_streams_run_from_cli(spark, source_dir, tables, outputs, command):
    input_glob = f"{source_dir}/billing_*"
    assert (
        command("stream", "meetings", "--source", source_dir, "--input", input_glob)
        == 0
    )
    totals_df = MeetingTotals(spark, outputs.folder.path, tables).result()
    assert rows(totals_df, "provider_contact_id", "bacb_supervision_hours") == [
        (1, 1),
        (2, 1),
    ]


def test_report_runs_without_entered_at_column(spark, outputs, command, tmp_path):
    for name, df in make_clinic_tables(spark, ENTRIES).items():
        pq.write_table(df.drop("entered_at").toArrow(), tmp_path / f"{name}.parquet")
    assert command("report", "--source", tmp_path, "--run-date", TODAY) == 0
    assert rows(outputs.reports.current(), *HOURS_COLUMNS) == [(1, 4, 1.5), (2, 250, 1)]


def test_monitor_checks_job_output_folder_and_includes_empty_runs(
    spark, outputs, command
):
    def make_detail_row(run_date: date, provider: int, hours: int) -> tuple:
        unsupervised_fields = 0, None, None, None, DIRECT_ONLY_ROW
        return (
            run_date,
            1,
            "C",
            "North",
            provider,
            "A",
            "B",
            "Home",
            hours,
            *unsupervised_fields,
        )

    monday, friday, saturday = (date(2024, 1, day) for day in (8, 12, 13))
    detail = [
        make_detail_row(monday, 1, 5),
        make_detail_row(monday, 2, 5),
        make_detail_row(monday, 2, 5),
    ]
    detail += [
        make_detail_row(friday, 1, 4),
        make_detail_row(friday, 2, 6),
        make_detail_row(friday, 3, 1),
    ]
    pulls_df = make_df(spark, detail, schemas.with_run_date_field(schemas.DETAIL))
    transform(pulls_df, outputs, [monday, friday, saturday])
    assert command("monitor") == 0
    monitor = RunMonitor(outputs)
    null_metrics = (None,) * 9
    assert [(day.day, *rest) for day, *rest in rows(monitor.run())] == [
        (8, 2, monday, 0, False, *null_metrics[:5], 3, 1, 0, 0),
        (9, 0, monday, 1, False, *null_metrics),
        (10, 0, monday, 2, False, *null_metrics),
        (11, 0, monday, 3, True, *null_metrics),
        (12, 3, friday, 0, False, 0, 1, 0, 1, 1, 3, 0, 0, 0),
        (13, 0, saturday, 0, False, 1, 0, 3, 0, 0, 0, 0, 0, 0),
    ]
    assert monitor.changed_groups.read().count() == 6
    alerts = rows(row_count_drift(spark, outputs.folder.path).filter("is_alert"))
    assert alerts == rows(monitor.alerted_clinics.read())
    assert alerts == [(saturday, "North", friday, 0, 3, True)]


def test_interrupted_expiry_does_not_lose_or_duplicate_lines(
    spark, tmp_path, monkeypatch
):
    file_names = [
        "a_2023-12-31.csv",
        "b_2024-01-01.csv",
        "c_2023-02-30.csv",
        "d_2020-01-01.CSV",
    ]
    lines = [
        (name, n, text)
        for name in file_names
        for n, text in enumerate(["é", "", "é"], start=1)
    ]
    store = RawPullStore(spark, tmp_path)
    store.check_in(make_df(spark, lines, schemas.PULL_LINES))
    with monkeypatch.context() as patch:
        patch.setattr(store.raw, "write", Mock(side_effect=OSError("power cut")))
        with pytest.raises(OSError, match="power cut"):
            store.expire(date(2024, 3, 31))
    # A year later the second file is also past retention, but is kept as the latest pull.
    for run_date in date(2024, 3, 31), date(2025, 3, 31):
        store.expire(run_date)
        inventory = rows(
            store.inventory(), "file_name", "shelf", "line_count", "char_count"
        )
        assert inventory == [
            (name, "archived" if name < "b" else "raw", 3, 2) for name in file_names
        ]


def test_profile_counts_each_column_independently(spark, capsys):
    entries = [
        direct(1, "09:00", "10:00", location=location)
        for location in ("", "", " ", None)
    ]
    tables = make_clinic_tables(spark, entries)
    profile_df = profile_sources(tables | {"contacts": tables["contacts"].limit(0)})
    profile_df.explain()
    assert "Expand" not in capsys.readouterr().out
    counts = {row[:2]: row[2:] for row in rows(profile_df)}
    assert counts["billing_entries", "service_location_name"] == (4, 1, 2)
    assert counts["contacts", "contact_id"] == (0, 0, 0)
