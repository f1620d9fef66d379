"""Tests for raw pull retention: expiration, idempotency and recovery from interrupted runs."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from shutil import copytree
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr

from tandemhours import schemas
from tandemhours.cli import main
from tandemhours.errors import IncompleteCopyError
from tandemhours.files import OutputFolder
from tandemhours.jobs.outputs import Outputs
from tandemhours.jobs.retention import PullArchive, RawPullStore, find_expired_dates
from tandemhours.periods import Period
from tandemhours.sinks.table import StagedWrite, PartitionedTable
from tests.balance import with_read_counter
from tests.builders import make_df
from tests.compare import read_file_contents, rows, stored_rows

OLD, EMPTY, ON_THE_DAY, NEWEST = RUNS = [
    "2024-01-31",
    "2024-02-01",
    "2024-02-29",
    "2024-03-31",
]
RETENTION_DAY = date(2024, 5, 29)


def make_detail_df(spark, run_dates: list[str], hours: float = 1.25):
    """Build three records per run date, two of them identical, with CSV edge-case strings."""
    edge_values = ' "A",\nB ', "", None
    records = [
        (
            date.fromisoformat(day),
            1,
            *edge_values[:2],
            provider,
            *edge_values,
            hours,
            None,
            *edge_values,
            "Other",
        )
        for day in run_dates
        for provider in (7, 7, None)
    ]
    return make_df(
        spark, records, schemas.with_run_date_field(schemas.DETAIL)
    ).repartition("direct_provider_id")


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("saved")
    outputs = Outputs(spark, folder)
    run_date = date.fromisoformat(OLD)
    detail = make_detail_df(spark, [OLD, ON_THE_DAY, NEWEST]).repartition(3)
    outputs.detail.write(detail, RUNS, Period.month_to_date(run_date))
    outputs.meetings.write(
        make_df(
            spark,
            [(run_date, 7, True, 2)],
            schemas.with_run_date_field(schemas.MEETINGS),
        ),
        RUNS,
    )
    summary = make_df(
        spark,
        [(run_date, "North", 7, "A B", 3, 1)],
        schemas.with_run_date_field(schemas.SUMMARY),
    )
    outputs.summary.write(summary, [OLD])
    return folder


@pytest.fixture
def folder(saved, tmp_path) -> Path:
    return copytree(saved, tmp_path / "out")


@pytest.fixture
def archive(spark, folder) -> PullArchive:
    return PullArchive(Outputs(spark, folder))


def test_pulls_expire_after_retention_period_except_latest():
    assert find_expired_dates(RUNS, RETENTION_DAY, 90) == [OLD, EMPTY]
    assert (
        find_expired_dates(RUNS, RETENTION_DAY, 89)
        == find_expired_dates(RUNS, date(2030, 1, 1), 0)
        == RUNS[:-1]
    )
    assert find_expired_dates([], RETENTION_DAY, 90) == []
    with pytest.raises(ValueError):
        find_expired_dates(RUNS, RETENTION_DAY, -1)


def test_expire_archives_pulls_unchanged_and_is_idempotent(
    spark, folder, archive, capsys
):
    summary_files = read_file_contents(folder / "summary")
    assert archive.expire(RETENTION_DAY) == {
        "detail": [OLD, EMPTY],
        "meetings": [OLD, EMPTY],
    }
    detail = archive.datasets["detail"]
    assert detail.pulls.dates() == [ON_THE_DAY, NEWEST]
    assert rows(detail.table.read()) == rows(make_detail_df(spark, [OLD]))
    assert (
        "month_to_date"
        in (folder / f"pull_archive/detail/_receipts/{OLD}.json").read_text()
    )
    assert read_file_contents(folder / "summary") == summary_files

    files_after_expire = read_file_contents(folder)
    argv = ["expire-pulls", "--output", str(folder), "--run-date", str(RETENTION_DAY)]
    assert main(argv, spark) == 0
    assert "Archived detail: none" in capsys.readouterr().out
    assert read_file_contents(folder) == files_after_expire

    detail_stats = (3, 1, Decimal("3.75"), 0)
    empty_stats = (0, 0, 0, 0)
    assert [(str(day), *rest) for day, *rest in rows(archive.inventory())] == [
        (OLD, "detail", True, *detail_stats),
        (OLD, "meetings", True, 1, 1, 0, 2),
        (OLD, "summary", False, 1, 1, 3, 1),
        (EMPTY, "detail", True, *empty_stats),
        (EMPTY, "meetings", True, *empty_stats),
        (ON_THE_DAY, "detail", False, *detail_stats),
        (ON_THE_DAY, "meetings", False, *empty_stats),
        (NEWEST, "detail", False, *detail_stats),
        (NEWEST, "meetings", False, *empty_stats),
    ]


@pytest.mark.parametrize(
    "step",
    [(StagedWrite, "commit"), (OutputFolder, "put_text"), (OutputFolder, "move")],
    ids=str,
)
def test_retry_after_failure_does_not_lose_or_duplicate_rows(
    spark, archive, monkeypatch, step
):
    detail = archive.datasets["detail"]
    with monkeypatch.context() as patch:
        patch.setattr(*step, Mock(side_effect=OSError("power cut")))
        with pytest.raises(OSError, match="power cut"):
            detail.expire(RETENTION_DAY, 90)
    assert detail.pulls.dates() == RUNS
    if step == (OutputFolder, "move"):
        # Object stores move a folder file by file, so a failure can leave it partially moved.
        Path(detail.pulls.location(OLD), detail.pulls.files(OLD)[0]).unlink()
    assert detail.expire(RETENTION_DAY, 90) == detail.expired_dates() == [OLD, EMPTY]
    assert rows(detail.table.read()) == rows(make_detail_df(spark, [OLD]))


def test_pull_is_retained_if_archive_copy_is_incomplete(archive, monkeypatch):
    original_stage = PartitionedTable.stage
    monkeypatch.setattr(
        PartitionedTable,
        "stage",
        lambda table, df, dates: original_stage(table, df.distinct(), dates),
    )
    detail = archive.datasets["detail"]
    with pytest.raises(IncompleteCopyError):
        detail.expire(RETENTION_DAY, 90)
    assert detail.pulls.dates() == RUNS and detail.expired_dates() == []


@pytest.mark.parametrize(
    ("column", "value"), [("run_date", f"DATE '{EMPTY}'"), ("direct_provider_id", "7L")]
)
def test_pull_is_retained_if_archive_copy_has_mismatched_values(
    archive, monkeypatch, column, value
):
    original_stage = PartitionedTable.stage

    def stage_altered(table, df, dates):
        return original_stage(table, df.withColumn(column, expr(value)), dates)

    monkeypatch.setattr(PartitionedTable, "stage", stage_altered)
    detail = archive.datasets["detail"]
    with pytest.raises(IncompleteCopyError):
        detail.expire(RETENTION_DAY, 90)
    assert detail.pulls.dates() == RUNS and detail.expired_dates() == []


def test_expired_pulls_are_read_once(spark, archive, monkeypatch):
    detail = archive.datasets["detail"]
    expired_df, get_read_count = with_read_counter(detail.pulls.read([OLD, EMPTY]))
    monkeypatch.setattr(detail.pulls, "read", lambda _: expired_df)
    assert detail.expire(RETENTION_DAY, 90) == [OLD, EMPTY]
    assert get_read_count() == 3
    assert rows(detail.table.read()) == rows(make_detail_df(spark, [OLD]))


def test_pulls_expire_even_if_all_are_empty(spark, archive):
    detail = archive.datasets["detail"]
    detail.pulls.write(make_detail_df(spark, []), [OLD])
    assert detail.expire(RETENTION_DAY, 90) == detail.expired_dates() == [OLD, EMPTY]
    assert detail.table.read().isEmpty()


def test_rerun_of_archived_date_overwrites_archive_partition(spark, archive):
    detail = archive.datasets["detail"]
    corrected_df = make_detail_df(spark, [OLD], hours=9)
    detail.expire(RETENTION_DAY, 90)
    detail.pulls.write(corrected_df, [OLD])
    assert detail.expired_dates() == [EMPTY]
    assert detail.expire(RETENTION_DAY, 90) == [OLD]
    assert rows(detail.table.read()) == rows(corrected_df)


def test_reingesting_raw_folder_writes_only_changed_files(spark, tmp_path):
    def ingest_and_expire(**contents: str) -> int:
        file_dates = {"old": "2023-01-01", "new": "2024-03-30", "undated": ""}
        lines = [
            (f"{name}{file_dates[name]}.csv", n, contents[name])
            for name in contents
            for n in (1, 2)
        ]
        store.check_in(make_df(spark, lines, schemas.PULL_LINES))
        store.expire(date(2024, 3, 31))
        return stored_rows(tmp_path)

    store = RawPullStore(spark, tmp_path)
    initial_count = ingest_and_expire(old="a", new="b", undated="c")
    files_before = read_file_contents(tmp_path)
    assert ingest_and_expire(old="a", new="b", undated="c") == initial_count
    assert read_file_contents(tmp_path) == files_before
    # The changed file's two lines are written twice: to the working copy, then to the archive.
    assert ingest_and_expire(old="changed", new="b", undated="c") == initial_count + 4
    inventory = rows(store.inventory(), "shelf", "line_count", "char_count")
    assert inventory == [("archived", 2, 14), ("raw", 2, 2), ("raw", 2, 2)]
