"""Tests for detecting and repairing corrupted sheets, and for diffing republished reports."""

import json
from datetime import date
from pathlib import Path
from shutil import copy, copytree

import pytest
from pyspark.sql.functions import lit

from tandemhours.cli import main
from tandemhours.errors import MissingInputError
from tandemhours.functions.hours import percent_band
from tandemhours.jobs.corrections import find_corrections, diff_sheets
from tandemhours.jobs.verification import SheetVerifier
from tandemhours.periods import Period
from tandemhours.session import settings
from tandemhours.sinks.reports import ReportStore
from tandemhours.sinks.sheets import BROWSABLE_COPIES_SETTING
from tests.builders import make_df, make_report_df
from tests.compare import read_csv_column, read_file_contents, rows

EMPTY_DAY, FLAT_DAY, MONDAY, TUESDAY = (date(2024, 3, day) for day in (1, 2, 4, 5))
SPECIAL_CHARS_CLINIC = ' a "b",\n/é '
SHEET_ROW_SCHEMA = (
    "clinic string, direct_provider_id bigint, direct_provider_name string, direct_hours int,"
    " total_supervision_hours int, total_supervision_percent double"
)


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("published")
    reports = {
        EMPTY_DAY: make_report_df(spark, EMPTY_DAY, []),
        FLAT_DAY: make_report_df(spark, FLAT_DAY, ["North", "South"]).drop("clinic"),
        MONDAY: make_report_df(spark, MONDAY, ["North", "North", "South"]),
        TUESDAY: make_report_df(
            spark, TUESDAY, ["North", "North", "South", SPECIAL_CHARS_CLINIC, "", None]
        ),
    }
    for run_date, report in reports.items():
        ReportStore(spark, folder).publish(
            report, run_date, Period.month_to_date(run_date)
        )
    return folder


@pytest.fixture
def folder(published, tmp_path) -> Path:
    """Copy the output without Hadoop checksum files, as a sync tool would, to a misleading path."""

    def find_checksum_files(_, names: list[str]) -> list[str]:
        return [name for name in names if name.endswith(".crc")]

    return copytree(
        published, tmp_path / "current" / "editions 1", ignore=find_checksum_files
    )


def find_single_file(folder: Path, pattern: str) -> Path:
    (path,) = folder.glob(pattern)
    return path


def collect_integrity_failures(
    spark, folder: Path | str, *run_dates: date
) -> list[tuple]:
    return rows(
        SheetVerifier(spark, folder)
        .findings(run_dates or None)
        .filter("status != 'intact'")
    )


def test_unmodified_sheets_pass_verification_and_repair_is_noop(spark, folder):
    sheets = [(FLAT_DAY, None, 2), (MONDAY, "North", 2), (MONDAY, "South", 1)]
    sheets += [(TUESDAY, clinic, 1) for clinic in ("", SPECIAL_CHARS_CLINIC, "South")]
    expected = {
        (run_date, location, clinic, row_count, row_count, 0, 0, 0, "intact")
        for run_date, clinic, row_count in [*sheets, (TUESDAY, "North", 2)]
        for location in ("copy", "edition")
    }
    files_before = read_file_contents(folder)
    verifier = SheetVerifier(spark, folder)
    assert set(rows(verifier.findings())) == expected
    assert verifier.repair() == []
    assert read_file_contents(folder) == files_before


def test_each_corruption_type_is_located_and_repaired(spark, folder, capsys):
    # Simulate several kinds of corruption.
    edited_file = find_single_file(folder, "current/sheet=North*/*.csv")
    edited_file.write_text(edited_file.read_text().replace("green", "purple", 1))
    copy(
        find_single_file(folder, f"archive/{MONDAY}/sheet=South*/*.csv"),
        folder / "current/stray.csv",
    )
    truncated_file = find_single_file(folder, f"editions/{MONDAY}*/sheet=North*/*.csv")
    truncated_file.write_text(
        "".join(truncated_file.read_text().splitlines(keepends=True)[:-1])
    )
    bad_header_file = find_single_file(folder, f"archive/{MONDAY}/sheet=North*/*.csv")
    bad_header_file.write_text(
        bad_header_file.read_text().replace("direct_hours", "hours")
    )
    find_single_file(folder, f"editions/{EMPTY_DAY}*/*.csv").unlink()
    assert collect_integrity_failures(spark, folder) == [
        (EMPTY_DAY, "edition", None, 0, 0, 0, 0, 1, "incomplete"),
        (MONDAY, "copy", "North", 2, 0, 2, 0, 0, "incomplete"),
        (MONDAY, "edition", "North", 2, 1, 1, 0, 0, "incomplete"),
        (TUESDAY, "copy", "North", 2, 2, 1, 1, 0, "altered"),
        (TUESDAY, "copy", "South", 1, 2, 0, 1, 0, "altered"),
    ]

    assert main(["verify", "--output", str(folder)], spark) == 1
    assert main(["repair", "--output", str(folder)], spark) == 0
    assert f"{EMPTY_DAY}, {MONDAY}, {TUESDAY}" in capsys.readouterr().out
    assert main(["verify", "--output", str(folder)], spark) == 0
    current = json.loads((folder / "current.json").read_text())
    assert (current["run_date"], current["period_kind"]) == (
        str(TUESDAY),
        "month_to_date",
    )
    assert "purple" in read_csv_column(folder / "_superseded", "percent_band")


def test_file_with_checksum_mismatch_is_treated_as_missing(spark, published, tmp_path):
    folder = copytree(published, tmp_path / "main")
    # Overwrite a sheet with arbitrary bytes.
    find_single_file(folder, "current/sheet=South*/*.csv").write_bytes(b'\xff\0"')
    assert collect_integrity_failures(spark, folder, TUESDAY) == [
        (TUESDAY, "copy", "South", 1, 0, 1, 0, 0, "incomplete")
    ]
    with settings(spark, {BROWSABLE_COPIES_SETTING: "false"}):
        assert collect_integrity_failures(spark, folder, TUESDAY) == []


def test_verifier_handles_remote_and_missing_folders(
    spark, published, tmp_path, mounted
):
    copytree(published, tmp_path / "main")
    findings = SheetVerifier(spark, f"{mounted}/main").findings([FLAT_DAY])
    assert rows(findings, "place", "status") == [
        ("copy", "intact"),
        ("edition", "intact"),
    ]
    assert rows(SheetVerifier(spark, tmp_path / "absent").findings()) == []


def test_diff_reports_changes_per_provider_and_clinic(spark):
    def make_sheet_df(*records: tuple):
        return make_df(spark, records, SHEET_ROW_SCHEMA).withColumns(
            {
                "run_date": lit(MONDAY),
                "percent_band": percent_band("total_supervision_percent"),
            }
        )

    old_df = make_sheet_df(
        ("North", 1, "Old Name", 100, 20, 20.0),
        ("North", 2, "Moves", 50, 1, 2.0),
        ("North", 3, "Twice", 100, 20, 20.0),
        ("North", 3, "Twice", 100, 4, 4.0),
        ("North", 4, None, None, 0, None),
    )
    new_df = make_sheet_df(
        ("North", 1, "New Name", 100, 20, 20.0),
        ("South", 2, "Moves", 50, 1, 2.0),
        *[("North", 3, "Again", 100, 12, 12.0)] * 2,
        ("North", 4, None, None, 0, None),
        ("North", 5, None, None, None, None),
    )
    assert rows(diff_sheets(old_df, new_df).drop("run_date")) == [
        ("North", 2, "Moves", "removed", 50, None, 1, None, "red", None),
        ("North", 3, "Again", "changed", 200, 200, 24, 24, "red", "green"),
        ("North", 5, None, "added", *[None] * 6),
        ("South", 2, "Moves", "added", None, 50, None, 1, None, "red"),
    ]
    diff_without_clinic = diff_sheets(old_df.drop("clinic"), new_df.drop("clinic"))
    assert rows(diff_without_clinic, "clinic", "direct_provider_id") == [
        (None, 3),
        (None, 5),
    ]


def test_corrections_compare_only_complete_reports_for_same_period(
    spark, folder, capsys
):
    store = ReportStore(spark, folder)
    assert rows(find_corrections(store.sheets, MONDAY)) == []
    quarter = Period.through(date(2024, 1, 1), MONDAY)
    store.publish(make_report_df(spark, MONDAY, ["West"]), MONDAY, quarter)
    assert rows(find_corrections(store.sheets, MONDAY)) == []
    store.publish(
        make_report_df(spark, MONDAY, ["North"] * 2),
        MONDAY,
        Period.month_to_date(MONDAY),
    )
    changes = find_corrections(store.sheets, MONDAY)
    assert rows(changes, "clinic", "direct_provider_id", "change_kind") == [
        ("South", 2, "removed")
    ]
    assert (
        main(["changes", "--output", str(folder), "--run-date", str(MONDAY)], spark)
        == 0
    )
    assert "removed" in capsys.readouterr().out

    for manifest_number in 4, 5:
        with pytest.raises(ValueError, match="another day or period"):
            find_corrections(store.sheets, MONDAY, since=manifest_number)
    with pytest.raises(MissingInputError):
        find_corrections(store.sheets, MONDAY, since=99)
    (folder / store.sheets.manifests.numbered(3).files[0]).unlink()
    with pytest.raises(MissingInputError):
        find_corrections(store.sheets, MONDAY)
