"""Tests for how many times the sheet writer scans its ranked rows. All test data is synthetic."""

import pytest

from tandemhours.sinks import sheets
from tandemhours.workspace import materialize_counted
from tests.balance import with_read_counter
from tests.test_storage import MONDAY, read_csv_records, make_report_df


def test_edition_and_copy_each_read_ranked_rows_once(spark, tmp_path, monkeypatch):
    read_counters = []

    def materialize_with_read_counter(df):
        materialized_df, row_count = materialize_counted(df)
        materialized_df, get_read_count = with_read_counter(materialized_df)
        read_counters.append(get_read_count)
        return materialized_df, row_count

    monkeypatch.setattr(sheets, "materialize_counted", materialize_with_read_counter)
    report = make_report_df(spark, MONDAY, ["North"] * 4 + ["South", "", None])
    written = sheets.Sheets(spark, tmp_path).write(report.union(report), MONDAY)
    assert written.count() == 12
    assert [get_read_count() for get_read_count in read_counters] == [2 * 12]


@pytest.mark.parametrize("size", [0, 45])
def test_page_order_is_preserved_with_more_pages_than_tasks(
    spark, tmp_path, monkeypatch, size
):
    monkeypatch.setattr(sheets, "PAGE_ROWS", 2)
    sheets.Sheets(spark, tmp_path).write(
        make_report_df(spark, MONDAY, ["Big"] * size), MONDAY
    )
    files = read_csv_records(tmp_path / "current", "sheet=Big-*")
    assert len(files) == (size + 1) // 2
    assert [int(record[1]) for file in files for record in file[1:]] == list(
        range(1, size + 1)
    )
