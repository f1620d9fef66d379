"""Test the report catalog, and publishing as seen by a consumer with only JSON and CSV readers."""

import csv
import json
from datetime import date
from pathlib import Path
from shutil import copytree
from unittest.mock import patch

import pytest

from tandemhours.cli import main
from tandemhours.files import Folder, OutputFolder
from tandemhours.jobs.catalog import list_reports
from tandemhours.periods import Period
from tandemhours.session import settings
from tandemhours.sinks import sheets as sheet_sink
from tandemhours.sinks.reports import ReportStore
from tandemhours.sinks.sheets import BROWSABLE_COPIES_SETTING
from tests.builders import make_report_df
from tests.compare import read_csv_column, read_file_contents, rows

FIRST, MONDAY, TUESDAY = (date(2024, 3, day) for day in (1, 4, 5))
NEW_YEAR = date(2024, 1, 1)
WRITE_METHODS = (
    (Folder, "create_file"),
    (OutputFolder, "put_text"),
    (OutputFolder, "move"),
)


def read_published_report(
    folder: Path, manifest_name: str = "current.json"
) -> tuple[str, str, list[str]]:
    """Return the run date, period start and clinics of the report referenced by a manifest."""
    manifest = json.loads((folder / manifest_name).read_text())
    clinics = []
    for file in manifest["files"]:
        with open(folder / file, newline="") as csv_file:
            clinics += [record["clinic"] for record in csv.DictReader(csv_file)]
    assert len(clinics) == manifest["row_count"]
    return manifest["run_date"], manifest["window_start"], clinics


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> Path:
    """Return a folder with Monday's month-to-date report published as the current report."""
    folder = tmp_path_factory.mktemp("published")
    report = make_report_df(spark, MONDAY, ["North", "South"])
    ReportStore(spark, folder).publish(report, MONDAY, Period.month_to_date(MONDAY))
    return folder


@pytest.mark.parametrize("day", [MONDAY, TUESDAY], ids=["same day", "next day"])
def test_publish_is_atomic_and_recoverable_after_crash_at_any_step(
    spark, published, tmp_path, monkeypatch, day
):
    live_dir = copytree(published, tmp_path / "live")
    snapshots = []

    def with_snapshot(write_method):
        def wrapper(*args):
            snapshots.append(copytree(live_dir, tmp_path / f"stop-{len(snapshots)}"))
            return write_method(*args)

        return wrapper

    with monkeypatch.context() as patcher:
        for cls, method_name in WRITE_METHODS:
            patcher.setattr(cls, method_name, with_snapshot(getattr(cls, method_name)))
        report = make_report_df(spark, day, ["East", "East", "West"])
        ReportStore(spark, live_dir).publish(report, day, Period.through(NEW_YEAR, day))

    old = str(MONDAY), str(FIRST), ["North", "South"]
    new = str(day), str(NEW_YEAR), ["East", "East", "West"]
    observed = [read_published_report(folder) for folder in snapshots]
    assert observed == [old] * observed.count(old) + [new] * observed.count(new)
    assert old in observed and new in observed
    assert any(not (folder / "current").exists() for folder in snapshots)

    for folder in snapshots:
        store = ReportStore(spark, folder)
        store.settle()
        commit_count = store.table.last_commit().number
        assert read_published_report(folder) == [old, new][commit_count - 1]
        assert (
            read_csv_column(folder / "current", "clinic")
            == read_published_report(folder)[2]
        )
        assert len(list(folder.glob("catalog/*.json"))) == commit_count
        assert read_published_report(folder, "catalog/0000000001.json") == old


def test_catalog_retains_report_periods_and_replaced_reports(
    spark, published, tmp_path, capsys
):
    folder = copytree(published, tmp_path / "main")
    store = ReportStore(spark, folder)
    shared_store = ReportStore(spark, tmp_path / "shared")
    quarter = Period.through(NEW_YEAR, MONDAY)
    store.publish(make_report_df(spark, MONDAY, ["", "", None]), MONDAY, quarter)
    assert store.copy_current_to(shared_store)
    store.publish(make_report_df(spark, TUESDAY, []), TUESDAY)
    assert store.copy_current_to(shared_store)

    for store_dir in folder, tmp_path / "shared":
        assert read_published_report(store_dir) == (str(TUESDAY), None, [])
        for manifest_name in (
            f"manifests/{MONDAY}.json",
            f"archive/{MONDAY}/_manifest.json",
        ):
            assert read_published_report(store_dir, manifest_name) == (
                str(MONDAY),
                str(NEW_YEAR),
                ["", ""],
            )

    files_before = read_file_contents(folder)
    replaced_fields = MONDAY, "month_to_date", FIRST, MONDAY, "replaced"
    archived_fields = MONDAY, "from_start_date", NEW_YEAR, TUESDAY, "archived"
    assert rows(list_reports(spark, folder)) == [
        (1, *replaced_fields, "North", 1, 100, 99),
        (1, *replaced_fields, "South", 1, 100, 98),
        (2, *archived_fields, None, 1, 100, 97),
        (2, *archived_fields, "", 2, 200, 197),
        (3, TUESDAY, None, None, None, "current", None, 0, 0, 0),
    ]
    assert main(["catalog", "--output", str(folder)], spark) == 0
    assert "from_start_date" in capsys.readouterr().out
    assert read_file_contents(folder) == files_before


def test_list_reports_is_empty_for_missing_folder(spark, tmp_path):
    assert rows(list_reports(spark, tmp_path / "absent")) == []


def test_backdated_report_is_archived_and_browsable_copies_can_be_disabled(
    spark, published, tmp_path
):
    folder = copytree(published, tmp_path / "main")
    store = ReportStore(spark, folder)
    with settings(spark, {BROWSABLE_COPIES_SETTING: "false"}):
        store.publish(
            make_report_df(spark, FIRST, ["East"]), FIRST, Period.month_to_date(FIRST)
        )
    assert read_published_report(folder)[0] == str(MONDAY)
    assert read_published_report(folder, f"manifests/{FIRST}.json") == (
        str(FIRST),
        str(FIRST),
        ["East"],
    )
    assert read_csv_column(folder / "archive", "clinic") == []
    assert read_csv_column(store.sheets.location(FIRST), "clinic") == ["East"]


def test_manifest_is_overwritten_on_storage_accessible_only_through_spark(
    spark, mounted, tmp_path
):
    folder = OutputFolder(spark, mounted)
    for text in "the first", "second":
        folder.put_text("manifests/day.json", text)
        assert folder.read_text("manifests/day.json") == text
    assert (tmp_path / "manifests/day.json").read_text() == "second"


def test_ranking_is_not_recomputed_for_report_or_browsable_copy(spark, tmp_path):
    with patch.object(
        sheet_sink, "write_files", wraps=sheet_sink.write_files
    ) as write_spy:
        ReportStore(spark, tmp_path).publish(
            make_report_df(spark, MONDAY, ["North"] * 3), MONDAY
        )
    plans = [
        call.args[0]._jdf.queryExecution().analyzed()
        for call in write_spy.call_args_list
    ]
    assert ["row_number" in plan.toString() for plan in plans] == [False, False]
