"""Tests for table storage, sheet exports, the report store and scratch tables."""

from datetime import date
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr, lit

from tandemhours.errors import ConcurrentWriteError, MissingInputError
from tandemhours.files import OutputFolder
from tandemhours.session import run_concurrently
from tandemhours.sinks import change_log, sheets
from tandemhours.sinks.csv_table import DatePartitionedCsv
from tandemhours.sinks.reports import ReportStore
from tandemhours.sinks.table import PartitionedTable
from tandemhours.sinks.upsert import stage_upsert
from tandemhours.workspace import materialize, scratch_scope, shared_folder
from tests.builders import make_df, make_report_df
from tests.compare import read_csv_records, read_csv_column, read_file_contents, rows

ITEMS_SCHEMA = "id bigint, part bigint, note string"
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def test_write_overwrites_only_targeted_partitions(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, "part")
    table.write(
        make_df(spark, [(1, 1, "a"), (2, 2, "b"), (3, None, "c")], ITEMS_SCHEMA)
    )
    table.write(make_df(spark, [(4, 1, "d")], ITEMS_SCHEMA), replace=[])
    assert rows(table.read()) == [(2, 2, "b"), (3, None, "c"), (4, 1, "d")]
    table.write(make_df(spark, [], ITEMS_SCHEMA), replace=[2, None])
    assert rows(table.read()) == [(4, 1, "d")]
    assert rows(table.read([2])) == []
    table.write(make_df(spark, [(5, 5, "e")], ITEMS_SCHEMA))
    assert rows(table.read()) == [(5, 5, "e")]
    assert len(table.superseded_folders()) == 4


def test_read_raises_for_missing_table_or_partition(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, "part")
    with pytest.raises(MissingInputError):
        table.read()
    table.write(make_df(spark, [(1, 1, "a")], ITEMS_SCHEMA))
    with pytest.raises(MissingInputError, match="nothing for 2"):
        table.read([1, 2])


def test_failed_and_uncommitted_writes_are_not_visible(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, "part")
    original_df = make_df(spark, [(1, 1, "a"), (2, 2, "b")], ITEMS_SCHEMA)
    table.write(original_df)
    failing_expr = expr("IF(id = 2, raise_error('disk full'), '')")
    with pytest.raises(Exception, match="disk full"):
        table.write(table.read().withColumn("note", failing_expr))
    staged_write = table.stage(original_df.withColumn("note", lit("new")))
    assert rows(table.read()) == rows(original_df)
    staged_write.commit()
    assert rows(table.read(), "note") == [("new",), ("new",)]


def test_conflicting_commit_raises_concurrent_write_error(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path)
    first, second = (
        table.stage(make_df(spark, [(n, n, "")], ITEMS_SCHEMA)) for n in (1, 2)
    )
    first.commit()
    with pytest.raises(ConcurrentWriteError):
        second.commit()
    assert rows(table.read(), "id") == [(1,)]


def test_csv_table_round_trips_arbitrary_text(spark, tmp_path):
    rng = Random(6)
    tokens = [*"\",\n\r\\ \t#'\N{BYTE ORDER MARK}\0😀", "NA", "null"]

    def random_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=rng.randrange(5)))] * 9]
        )

    records = [(MONDAY, random_text(), n, random_text()) for n in range(3000)]
    input_df = make_df(spark, records, "run_date date, a string, id bigint, b string")
    table = DatePartitionedCsv(spark, tmp_path, "texts", input_df.schema)
    assert table.write(input_df, [MONDAY]) == {"rows": 3000}
    assert rows(table.read()) == rows(input_df)


def test_csv_partition_holds_latest_rows_sorted_or_header_only(spark, tmp_path):
    shuffled = [(MONDAY, n) for n in Random(7).sample(range(500), 500)]
    items_df = make_df(spark, shuffled, "run_date date, id bigint")
    table = DatePartitionedCsv(spark, tmp_path, "items", items_df.schema)
    monday_dir = f"items/run_date={MONDAY}"
    table.write(items_df.limit(7), [MONDAY])
    assert table.write(items_df, [MONDAY, TUESDAY], order=["id"])["rows"] == 500
    assert [
        int(n) for file in read_csv_records(tmp_path / monday_dir) for (n,) in file[1:]
    ] == [*range(500)]
    assert read_csv_records(table.location(TUESDAY)) == [[["id"]]]
    table.write(items_df.limit(0), [MONDAY])
    assert read_csv_records(tmp_path / "items") == [[["id"]]] * 2


def test_change_log_preserves_rows_across_merges_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "LOADS_PER_FOLD", 2)
    rng = Random(8)
    log = change_log.ChangeLog(spark, tmp_path, "id")
    expected = [(key, 0, "first") for key in (*range(6), 0)]
    log.write(make_df(spark, expected, ITEMS_SCHEMA))
    for load_id in range(1, 6):
        replaced_keys = rng.sample(range(8), 2)
        new_rows = [
            (key, load_id, "")
            for key in (replaced_keys[0], replaced_keys[0], rng.randrange(8))
        ]
        keys_df = make_df(spark, [(key,) for key in replaced_keys], "id bigint")
        log.stage(make_df(spark, new_rows, ITEMS_SCHEMA), keys_df).commit()
        expected = [row for row in expected if row[0] not in replaced_keys] + new_rows
        assert rows(log.read()) == sorted(expected)
    assert PartitionedTable(spark, tmp_path).partitions() == ["0", "4", "5"]
    log.compact()
    assert PartitionedTable(spark, tmp_path).partitions() == ["0"]
    assert rows(log.read()) == sorted(expected)


def test_upsert_moves_rows_without_rewriting_unaffected_partitions(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, "part")
    table.write(
        make_df(
            spark, [(1, 1, "moves"), (2, 2, "stays"), (3, 3, "untouched")], ITEMS_SCHEMA
        )
    )
    unaffected_folder = table.last_commit().folders["3"]
    updates_df = make_df(spark, [(1, 2, "moved")], ITEMS_SCHEMA)
    outdated_df = table.read([1])
    stage_upsert(table, updates_df, ["id"], outdated_df).commit()
    assert rows(table.read()) == [(1, 2, "moved"), (2, 2, "stays"), (3, 3, "untouched")]
    assert table.last_commit().folders["3"] == unaffected_folder


def test_clinics_with_colliding_labels_get_separate_sheets(spark, tmp_path):
    exporter = sheets.Sheets(spark, tmp_path)
    clinics = ["A/B", "A:B", "a:b", "", "É", "Ø", "A/B"]
    written_df = exporter.write(make_report_df(spark, MONDAY, [*clinics, None]), MONDAY)
    assert rows(written_df, "clinic") == sorted((clinic,) for clinic in clinics)
    files = read_csv_records(tmp_path / "current", "sheet=*")
    assert sorted({record[3] for record in file[1:]}.pop() for file in files) == sorted(
        set(clinics)
    )
    assert len(read_csv_records(tmp_path / "current", "sheet=A_B-*")) == 2
    assert dict(rows(exporter.counts(MONDAY), "clinic", "row_count"))["A/B"] == 2

    exporter.write(make_report_df(spark, MONDAY, ["North"]), MONDAY)
    assert read_csv_column(tmp_path / "current", "clinic") == ["North"]
    assert rows(exporter.counts(MONDAY), "clinic") == [("North",)]


def test_large_clinic_is_split_across_files(spark, tmp_path, hot_keys, monkeypatch):
    monkeypatch.setattr(sheets, "PAGE_ROWS", 20)
    exporter = sheets.Sheets(spark, tmp_path)
    exporter.write(make_report_df(spark, MONDAY, ["Big"] * 90 + ["Small"] * 5), MONDAY)
    files = read_csv_records(tmp_path / "current", "sheet=Big-*")
    assert len(files) > 1
    actual = [(int(record[1]), int(record[4])) for file in files for record in file[1:]]
    assert actual == [(position, 90 - position) for position in range(1, 91)]
    assert len(read_csv_records(tmp_path / "current", "sheet=Small-*")) == 1


def test_report_without_clinic_column_is_written_as_one_sheet(spark, tmp_path, caplog):
    exporter = sheets.Sheets(spark, tmp_path)
    for row_count in (5, 3):
        exporter.write(
            make_report_df(spark, MONDAY, [None] * row_count).drop("clinic"), MONDAY
        )
    assert "no clinic column" in caplog.text
    actual = [
        record[:3:2]
        for file in read_csv_records(exporter.location(MONDAY))
        for record in file[1:]
    ]
    assert actual == [["1", "2"], ["2", "1"], ["3", "0"]]


def test_publish_archives_previous_report_unchanged(spark, tmp_path):
    store = ReportStore(spark, tmp_path / "main")
    shared_store = ReportStore(spark, tmp_path / "shared")
    store.publish(make_report_df(spark, MONDAY, ["North"]), MONDAY)
    assert store.copy_current_to(shared_store)
    sheets_before = {
        name: read_file_contents(tmp_path / name / "current")
        for name in ("main", "shared")
    }
    report_files_before = read_file_contents(tmp_path / "main/report")

    store.publish(make_report_df(spark, TUESDAY, ["Wrong"]), TUESDAY)
    store.publish(make_report_df(spark, TUESDAY, ["South", None]), TUESDAY)
    assert store.copy_current_to(shared_store)
    assert (
        report_files_before.items()
        <= read_file_contents(tmp_path / "main/report").items()
    )
    for name, files in sheets_before.items():
        assert read_file_contents(tmp_path / name / f"archive/{MONDAY}") == files
        assert read_csv_column(tmp_path / name / "current", "clinic") == ["South"]
    expected = [
        ("archived", MONDAY, "North"),
        ("current", TUESDAY, None),
        ("current", TUESDAY, "South"),
    ]
    for report_store in (store, shared_store):
        assert rows(report_store.shelved(), "shelf", "run_date", "clinic") == expected
    assert store.current().count() == 2


def test_sheets_stay_in_sync_when_report_is_overwritten(spark, tmp_path):
    store = ReportStore(spark, tmp_path)
    current_dir = tmp_path / "current"
    store.publish(make_report_df(spark, MONDAY, ["Old"]), MONDAY)
    store.publish(make_report_df(spark, TUESDAY, ["Old", "Older"]), TUESDAY)
    replayed_df = make_report_df(spark, MONDAY, ["East"]).union(
        make_report_df(spark, TUESDAY, ["West"])
    )
    store.store(replayed_df, [MONDAY, TUESDAY])
    assert read_csv_column(tmp_path / "archive", "clinic") == ["East"]
    assert read_csv_column(current_dir, "clinic") == ["West"]
    store.publish(make_report_df(spark, TUESDAY, [None] * 2).drop("clinic"), TUESDAY)
    assert read_csv_column(current_dir, "direct_provider_id") == ["0", "1"]
    store.publish(make_report_df(spark, TUESDAY, []), TUESDAY)
    assert [len(file) for file in read_csv_records(current_dir)] == [1]


def test_publish_interrupted_after_commit_is_recovered(spark, tmp_path, monkeypatch):
    store = ReportStore(spark, tmp_path)
    store.publish(make_report_df(spark, MONDAY, ["North"]), MONDAY)
    with monkeypatch.context() as patcher:
        patcher.setattr(OutputFolder, "replace", Mock(side_effect=OSError("power cut")))
        with pytest.raises(OSError, match="power cut"):
            store.publish(make_report_df(spark, TUESDAY, ["South"]), TUESDAY)
    ReportStore(spark, tmp_path).settle()
    assert rows(store.current(), "clinic") == [("South",)]
    assert read_csv_column(tmp_path / "current", "clinic") == ["South"]
    assert read_csv_column(tmp_path / "archive", "clinic") == ["North"]


def test_archived_report_keeps_original_schema(spark, tmp_path):
    store = ReportStore(spark, tmp_path)
    monday_df = make_report_df(spark, MONDAY, ["North"])
    tuesday_df = make_report_df(spark, TUESDAY, ["Blue"]).withColumnRenamed(
        "clinic", "team"
    )
    store.publish(monday_df, MONDAY)
    store.publish(tuesday_df, TUESDAY)
    store.publish(tuesday_df, TUESDAY)
    assert store.read([MONDAY]).columns == monday_df.columns
    assert store.current().columns == tuesday_df.columns
    assert rows(store.read(), "clinic", "team") == [(None, "Blue"), ("North", None)]


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_file = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()[0]
        )[0]
        dir_name = scoped_file.split("/")[-2]
        assert shared_folder(spark).exists(dir_name)
    assert not shared_folder(spark).exists(dir_name)
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
    session.conf.get.return_value = "hdfs:///scratch/"
    assert shared_folder(session).path == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_not_called()
