"""Tests for streaming jobs across micro-batches: output, state eviction and failure recovery."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tandemhours.rules import Rules
from tandemhours.session import settings
from tandemhours.sources.tables import load_parquet_tables
from tandemhours.streaming import busy_clients, overlap
from tandemhours.streaming.high_hours import HighHoursAlerts
from tandemhours.streaming.ingest import SessionIngest
from tandemhours.streaming.job import StreamJob
from tandemhours.streaming.meetings import MeetingTotals
from tandemhours.streaming.overlap import OverlapMatcher
from tandemhours.streaming.report import LiveReport
from tandemhours.streaming.revisions import RevisionUpsert
from tandemhours.streaming.sql import TIMELY_PAIRS_SQL, TIMELY_SESSIONS_SQL
from tandemhours.streaming.work_blocks import WorkBlocks
from tests.builders import (
    make_arrow_table,
    parse_timestamp,
    make_clinic_tables,
    direct,
    meeting,
    numbered,
    make_revision,
    supervision,
)
from tests.compare import assert_matches_sql, rows, stored_rows


class StreamInputFolder:
    """A streaming source directory that tests write to one Parquet file at a time."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.path = str(folder)
        self._delivered = 0

    def put(self, job: StreamJob, *records: tuple) -> None:
        needs_ids = len(records[0]) < len(job.schema)
        input_rows = (
            numbered(list(records), self._delivered + 1) if needs_ids else list(records)
        )
        pq.write_table(
            make_arrow_table(input_rows, job.schema),
            f"{self.path}/{self._delivered}.parquet",
        )
        self._delivered += len(records)

    def deliver(self, job: StreamJob, *records: tuple) -> None:
        """Write an input file and run the job to process it."""
        self.put(job, *records)
        job.run(self.path)

    def deliver_with_crash(self, job: StreamJob, *records: tuple) -> None:
        """Like `deliver`, but fail between the batch write and checkpoint commit, then restart."""
        original_apply = job.apply

        def apply_then_fail(*args) -> None:
            original_apply(*args)
            raise OSError("power cut")

        job.apply = apply_then_fail
        with pytest.raises(StreamingQueryException, match="power cut"):
            self.deliver(job, *records)
        del job.apply
        job.run(self.path)


@pytest.fixture
def inbox(tmp_path) -> StreamInputFolder:
    return StreamInputFolder(tmp_path / "inbox")


@pytest.fixture
def create(spark, tmp_path):
    tables = make_clinic_tables(spark, [])
    return lambda job_type, *args, **kwargs: job_type(
        spark, tmp_path / "out", tables, *args, **kwargs
    )


def test_ingest_deduplicates_entries_within_lateness_threshold(create, inbox):
    job = create(SessionIngest)
    inbox.deliver(
        job,
        direct(1, "09:00", "10:00", location=None),
        direct(2, "2024-01-17 09:00", "2024-01-17 10:00"),
    )
    inbox.deliver(
        job,
        direct(1, "09:00", "10:00", location="(Unknown)", entered="2024-01-17 10:00"),
        direct(3, "09:00", "10:00", entered="2024-01-17 10:00"),
        direct(4, "09:00", "10:00", entered="2024-01-17 10:00:01"),
        direct(5, "2024-01-17 11:00", None),
    )
    assert rows(job.result(), "provider_contact_id") == [(1,), (2,), (3,)]
    assert rows(job.set_aside(), "provider_contact_id") == [(4,), (5,)]


def test_overlap_matches_across_batches_and_evicts_expired_state(create, inbox):
    job = create(OverlapMatcher)
    inbox.deliver(
        job,
        supervision(8, "2024-01-09 09:30", "2024-01-09 10:01"),
        direct(2, "2024-01-17 09:00", "2024-01-17 10:00", client=2),
        supervision(8, "2024-01-17 09:00", "2024-01-17 10:00", client=3),
    )
    assert job.result().isEmpty()
    inbox.put(
        job,
        direct(1, "2024-01-09 10:00", "2024-01-10 10:00", entered="2024-01-17 10:00"),
        direct(2, "2024-03-01 09:00", "2024-03-01 10:00", client=2),
        supervision(8, "2024-03-01 09:00", "2024-03-01 10:00", client=3),
    )
    [query] = job.run(inbox.path)
    assert rows(job.result()) == [(4, 1, 1, 1)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_overlap_packs_daily_entries_into_few_state_rows(
    spark, create, inbox, monkeypatch
):
    monkeypatch.setattr(overlap, "PAIRS_PER_PIECE", 7)
    job = create(OverlapMatcher)
    client_ids = range(200)
    inbox.put(
        job, *(direct(1, "20:00", "2024-01-11 04:00", client=n) for n in client_ids)
    )
    [query] = job.run(inbox.path)
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 2 * 8
    supervision_entries = (
        supervision(8, "20:00", "2024-01-11 00:30", client=n) for n in client_ids
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        inbox.deliver(job, *supervision_entries)
    assert rows(job.result()) == [(n + 1, n + 201, n, 270) for n in client_ids]


def test_entries_before_initial_watermark_match_once(create, inbox):
    job = create(OverlapMatcher)
    times = ("1969-12-31 09:00", "1969-12-31 12:00")
    inbox.deliver(job, direct(1, *times), supervision(8, *times))
    assert rows(job.result()) == [(1, 2, 1, 180)]


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [(SessionIngest, TIMELY_SESSIONS_SQL), (OverlapMatcher, TIMELY_PAIRS_SQL)],
    ids=["ingest", "overlap"],
)
def test_max_files_and_salting_do_not_change_results(
    spark, odd_dir, hot_keys, tmp_path, job_type, sql
):
    tables = load_parquet_tables(spark, odd_dir)
    input_dir = str(tmp_path / "inbox")
    # Write a single delivery in which every file has entries from all three months.
    tables["billing_entries"].repartition(3).write.parquet(input_dir)
    job = job_type(spark, tmp_path / "out", tables)
    with patch.object(busy_clients, "HOURS_PER_BATCH", 1):
        job.run(input_dir, max_files=1)
    assert len(list(tmp_path.glob("out/deliveries/released/*"))) == 3
    assert list(job.busy_clients()) == ["1"]
    assert_matches_sql(job.result(), sql, odd_dir)
    assert job.out_of_order().isEmpty()


def test_client_is_salted_once_it_becomes_hot_key(create, inbox, hot_keys):
    job = create(OverlapMatcher)
    inbox.deliver(job, supervision(8, "09:00", "10:30"))
    assert job.busy_clients() == {}
    inbox.deliver(
        job, *[direct(1, "10:00", "13:00")] * 60, supervision(8, "12:00", "13:00")
    )
    assert [step["ways"] for step in job.busy_clients()["1"]] == [16]
    assert rows(job.result().groupBy("overlap_minutes").count()) == [(30, 60), (60, 60)]


def test_entries_behind_watermark_are_quarantined_immediately(create, inbox, caplog):
    job = create(SessionIngest)
    inbox.deliver(job, direct(1, "2024-01-20 09:00", "2024-01-20 10:00"))
    boundary_entry = direct(3, "2024-01-13 09:00", "2024-01-13 10:00")
    inbox.deliver(job, direct(2, "09:00", "10:00"), boundary_entry)
    assert rows(job.result(), "provider_contact_id") == [(1,), (3,)]
    assert rows(job.out_of_order(), "provider_contact_id") == [(2,)]
    assert "1 rows came out of order" in caplog.text


def test_revision_batch_writes_only_changed_rows(create, inbox, tmp_path):
    job = create(RevisionUpsert)
    session = direct(1, "09:00", "10:00")
    inbox.deliver(job, *(make_revision(n, n, "12:00", session) for n in range(500)))
    inbox.deliver(job, make_revision(500, 7, "13:00", None))
    assert stored_rows(tmp_path / "out") == 500 + 2


def test_live_report_writes_only_rows_affected_by_batch(create, inbox, tmp_path):
    job = create(LiveReport, run_date=date(2024, 1, 20))
    initial_entries = [
        make_entry(n, "09:00", "10:00")
        for n in range(10, 110)
        for make_entry in (direct, meeting)
    ]
    inbox.deliver(job, *initial_entries)
    state_dir = tmp_path / "out/live_report_2024-01-20"
    count_before = stored_rows(state_dir)
    inbox.deliver(
        job, direct(1, "09:00", "10:00", client=2), meeting(10, "11:00", "11:30")
    )
    # Five new rows: an entry, a detail row, a meeting total, and tombstones for the last two.
    assert stored_rows(state_dir) == count_before + 5
    counts_by_hours = rows(job.result().groupBy("bacb_supervision_hours").count())
    assert counts_by_hours == [(0, 1), (1, 99), (1.5, 1)]


def test_meeting_totals_count_late_entries_exactly_once(create, inbox):
    job = create(MeetingTotals)
    inbox.deliver(
        job, meeting(1, "09:00", "10:00"), meeting(1, None, "2024-05-01 10:00")
    )
    inbox.deliver_with_crash(
        job, meeting(1, "09:00", "09:30", entered="2024-09-09 09:00")
    )
    assert rows(job.result()) == [
        (date(2024, 1, 1), 1, 2, 1.5),
        (date(2024, 5, 1), 1, 1, None),
    ]


def test_stale_update_does_not_undo_delete(create, inbox):
    job = create(RevisionUpsert)
    session = direct(1, "09:00", "10:00")
    inbox.deliver(
        job,
        make_revision(1, 1, "2024-02-01 12:00", None),
        make_revision(2, 2, "12:00", session),
    )
    inbox.deliver_with_crash(
        job,
        make_revision(3, 1, "11:00", session),
        make_revision(4, 2, "2024-03-01 12:00", session),
    )
    state = rows(job.result(), "billing_entry_id", "revision_id", "change_kind")
    assert state == [(1, 1, "delete"), (2, 4, "update")]


def test_live_report_removes_provider_who_becomes_supervisor(create, inbox):
    job = create(LiveReport, run_date=date(2024, 1, 20))
    inbox.deliver(
        job, direct(1, "09:00", "10:00"), direct(2, "09:00", "11:00", client=2)
    )
    assert rows(job.result(), "direct_provider_id", "supervision_hours") == [
        (1, 0),
        (2, 0),
    ]
    inbox.deliver_with_crash(job, supervision(1, "10:00", "11:00", client=2))
    assert rows(job.result(), "direct_provider_id", "supervision_hours") == [(2, 1)]


def test_late_session_merges_work_blocks_across_week_boundary(create, inbox):
    job = create(WorkBlocks)
    inbox.deliver(
        job,
        direct(1, "2024-01-14 22:00", "2024-01-14 23:45"),
        direct(1, "2024-01-15 02:00", "2024-01-15 03:00"),
        direct(1, "2024-01-15 03:30:00.000001", "2024-01-15 04:00"),
    )
    assert job.result().count() == 3
    late_session = direct(
        1, "2024-01-15 00:15", "2024-01-15 01:30", entered="2024-01-20 00:00"
    )
    inbox.deliver_with_crash(job, late_session)
    assert rows(job.result()) == [
        (
            1,
            parse_timestamp("2024-01-14 22:00"),
            parse_timestamp("2024-01-15 03:00"),
            3,
        ),
        (
            1,
            parse_timestamp("2024-01-15 03:30:00.000001"),
            parse_timestamp("2024-01-15 04:00"),
            1,
        ),
    ]


def test_high_hours_alert_fires_immediately_and_exactly_once(create, inbox):
    job = create(HighHoursAlerts, Rules(high_hours_limit=2))
    inbox.deliver(job, direct(1, "08:00", "10:00"), direct(2, "08:00", "09:00"))
    assert job.result().isEmpty()
    inbox.deliver_with_crash(
        job,
        direct(1, "10:00", "10:01"),
        direct(1, "20:00", "10:02"),
        direct(2, "10:00", "11:00"),
    )
    expected = [(date(2024, 1, 1), 1, 3, parse_timestamp("10:01"), 121)]
    assert rows(job.result()) == expected
    inbox.deliver(job, direct(1, "00:00", "23:00"), direct(2, "12:00", "12:00"))
    assert rows(job.result()) == expected


def test_replay_into_same_folder_is_idempotent(spark, create):
    history_df = make_clinic_tables(spark, [meeting(1, "09:00", "10:00")])[
        "billing_entries"
    ]
    for _ in range(2):
        assert rows(create(MeetingTotals).replay(history_df), "meeting_count") == [(1,)]
