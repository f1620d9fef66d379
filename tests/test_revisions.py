from datetime import date

from tandemhours import schemas
from tandemhours.operators import skew
from tandemhours.periods import DEFAULT_QUARTER, Period
from tandemhours.plans.entries import CLIENT_ROLES, select_entries
from tandemhours.plans.overlap import overlap_hours
from tandemhours.revisions.current import CurrentEntries
from tandemhours.revisions.history import entry_versions
from tandemhours.revisions.queries import billing_entry_history
from tandemhours.revisions.refresh import OverlapStore
from tandemhours.sinks.change_log import ChangeLog
from tandemhours.sources.tables import load_parquet_tables
from tests.balance import get_shuffle_row_counts
from tests.builders import (
    parse_timestamp,
    make_clinic_tables,
    direct,
    make_df,
    make_revision,
    supervision,
)
from tests.compare import rows, stored_rows

SESSION = direct(1, "09:00", "10:00")


def make_revisions_df(spark, *revisions: tuple):
    return make_df(
        spark, [make_revision(*args) for args in revisions], schemas.BILLING_REVISIONS
    )


def test_merge_is_idempotent_and_handles_out_of_order_revisions(spark, tmp_path):
    current = CurrentEntries(spark, tmp_path)
    current.store(make_clinic_tables(spark, [SESSION] * 3)["billing_entries"])
    updated_entry = direct(2, "2024-02-01 09:00", "2024-02-01 10:00")
    newer_batch = make_revisions_df(
        spark,
        (1, 1, "12:00", None),
        (2, 2, "01:00", updated_entry),
        (3, 9, "12:00", updated_entry),
    )
    older_batch = make_revisions_df(
        spark, (4, 1, "11:00", SESSION), (0, 9, "12:00", None)
    )

    uncommitted_merge = current.stage_merge(newer_batch)
    assert rows(uncommitted_merge.entries(), "billing_entry_id") == [(2,), (3,), (9,)]
    assert rows(current.read(), "billing_entry_id") == [(1,), (2,), (3,)]

    current.merge(newer_batch)
    data_files = set(tmp_path.rglob("*.parquet"))
    current.merge(older_batch.union(newer_batch))
    assert set(tmp_path.rglob("*.parquet")) == data_files
    state = rows(
        current.read(), "billing_entry_id", "provider_contact_id", "revision_id"
    )
    assert state == [(2, 2, 2), (3, 1, None), (9, 2, 3)]


def test_incremental_load_refreshes_only_old_and_new_client(spark, tmp_path):
    entries = [
        supervision(8, "09:00", "09:30"),
        *(direct(1, "09:00", "10:00", client=client) for client in (1, 2, 3)),
        supervision(8, "09:00", "10:00", client=3),
    ]
    january = Period.whole_month(date(2024, 1, 1))
    store = OverlapStore(spark, tmp_path, make_clinic_tables(spark, entries), january)
    store.open()
    assert rows(store.read(), "client_contact_id", "overlap_hours") == [
        (1, 0.5),
        (3, 1),
    ]

    batch = make_revisions_df(
        spark, (1, 1, "12:00", supervision(8, "09:00", "09:15", client=2))
    )
    assert store.apply(batch) == 2
    store.open()
    assert store.apply(batch) == 0
    assert rows(store.read(), "client_contact_id", "overlap_hours") == [
        (2, 0.25),
        (3, 1),
    ]


def test_rows_written_scale_with_batch_size_not_table_size(spark, small_dir, tmp_path):
    tables = load_parquet_tables(spark, small_dir)
    store = OverlapStore(spark, tmp_path, tables, DEFAULT_QUARTER)
    store.open()
    client_id, group_count = (
        store.read().groupBy("client_contact_id").count().orderBy("count").first()
    )
    table_dirs = [
        tmp_path / name
        for name in ("current_entries", "entry_versions", "overlap_hours")
    ]

    def apply_and_count_writes(revision_id: int) -> list[int]:
        counts_before = list(map(stored_rows, table_dirs))
        night_entry = direct(1, "02:00", "02:01", client=client_id)
        assert (
            store.apply(
                make_revisions_df(spark, (revision_id, -1, "12:00", night_entry))
            )
            == 1
        )
        return [
            stored_rows(table_dir) - count
            for table_dir, count in zip(table_dirs, counts_before)
        ]

    # Each table gets the new rows plus a tombstone for the client or entry they replace.
    assert apply_and_count_writes(1) == [1, 1, group_count + 1]
    assert apply_and_count_writes(2) == [2, 1, group_count + 1]
    rows_before_compaction = rows(store.read())
    store.compact()
    assert rows(store.read()) == rows_before_compaction


def test_delete_closes_version_without_opening_new_one(spark):
    events = [(1, 1, "08:00", SESSION), (2, 1, "12:00", None), (3, 1, "13:00", SESSION)]
    versions = entry_versions(
        make_clinic_tables(spark, [SESSION])["billing_entries"],
        make_revisions_df(spark, *events, *events),
    )
    assert rows(versions, "version_no", "valid_from", "valid_to", "is_current") == [
        (1, parse_timestamp("10:00"), parse_timestamp("08:00"), False),
        (2, parse_timestamp("08:00"), parse_timestamp("12:00"), False),
        (3, parse_timestamp("13:00"), None, True),
    ]


def test_history_write_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        rows(billing_entry_history(spark, odd_dir, str(tmp_path))) for _ in range(2)
    )
    assert first == second


def test_unchanged_rows_are_read_without_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    table = ChangeLog(spark, tmp_path, "id")
    table.write(spark.range(5000).selectExpr("id", "false AS is_new"))
    updates = spark.range(0, 5000, 50).selectExpr("id", "true AS is_new")
    table.stage(updates, updates).commit()
    assert sum(get_shuffle_row_counts(table.read())) < 1000
    assert rows(table.read()) == [(n, n % 50 == 0) for n in range(5000)]


def test_overlap_shuffles_entries_of_non_skewed_clients_once(spark):
    direct_entries = [direct(1, f"09:{n:02d}", "11:00") for n in range(60)] + [
        SESSION
    ] * 2
    tables = make_clinic_tables(
        spark, [*direct_entries, supervision(8, "08:00", "09:01")]
    )
    overlap_df = overlap_hours(
        select_entries(tables, CLIENT_ROLES), tables["therapy_clients"]
    )
    assert sum(get_shuffle_row_counts(overlap_df)) < 90
    assert rows(overlap_df, "pair_count") == [(3,)]
