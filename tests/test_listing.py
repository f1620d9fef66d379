"""Tests that compare file listings with the files on disk."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from tandemhours.files import Folder
from tandemhours.jobs.queries import raw_pull_calendar
from tandemhours.sources import listing
from tandemhours.sources.listing import list_files
from tests.compare import rows

TOP_LEVEL_FILES = [
    ("", "a 100%+é#?.csv", 0),
    ("", "b.txt", 3),
    ("", "detail_2024-01-09.csv", 2),
]
PARTITION_FILES = [
    ("year=2024/", "detail_2024-01-12.csv", 0),
    ("year=2024/m=1%/", "x", 1),
]
NESTED_FILES = [
    ("old pulls/", "2023-12-30.csv", 0),
    ("old pulls/a/", "2024-01-09.csv", 5),
]
HIDDEN_FILES = [("", "_SUCCESS", 0), ("", ".crc", 1), ("_drafts/", "2030-01-01.csv", 1)]


def create(root: Path, files: list[tuple[str, str, int]]) -> Path:
    for folder, name, size in files:
        (root / folder).mkdir(parents=True, exist_ok=True)
        (root / folder / name).write_bytes(b"x" * size)
    return root


@pytest.mark.parametrize("by_executors", [True, False])
def test_lists_all_files_including_empty_files(
    spark, tmp_path, mounted, monkeypatch, by_executors
):
    monkeypatch.setattr(listing, "PAGE_ENTRIES", 2)
    if by_executors:
        monkeypatch.setattr(Folder, "entries", Mock(side_effect=AssertionError))
    create(
        tmp_path / "raw 1%",
        TOP_LEVEL_FILES + PARTITION_FILES + NESTED_FILES + HIDDEN_FILES,
    )
    path = f"{tmp_path if by_executors else mounted}/raw 1%"
    assert rows(list_files(spark, path)) == TOP_LEVEL_FILES + PARTITION_FILES
    assert (
        rows(list_files(spark, path, True))
        == TOP_LEVEL_FILES + NESTED_FILES + PARTITION_FILES
    )
    assert rows(list_files(spark, f"{path}/absent")) == []


def test_subfolders_are_listed_in_parallel_without_file_names_in_query_plan(
    spark, tmp_path
):
    files = [
        (f"day={day:02d}/", f"pull-{n:02d}.csv", 0)
        for day in range(40)
        for n in range(25)
    ]
    listing_df = list_files(spark, create(tmp_path, files))
    assert rows(listing_df) == files
    assert len(listing_df.inputFiles()) > 4
    assert "pull-" not in listing_df._jdf.queryExecution().toString()


def test_raw_pull_calendar_reports_gaps_between_pulls(spark, tmp_path):
    create(tmp_path, TOP_LEVEL_FILES + PARTITION_FILES + NESTED_FILES + HIDDEN_FILES)
    assert rows(raw_pull_calendar(spark, "", raw_folder=str(tmp_path))) == [
        (None, 1, None, False),
        (date(2023, 12, 30), 1, None, False),
        (date(2024, 1, 9), 2, 10, False),
        (date(2024, 1, 12), 1, 3, True),
    ]
