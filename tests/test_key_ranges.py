"""Tests for key lookups: the rows returned and the number of rows scanned."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tandemhours import schemas
from tandemhours.operators import key_ranges
from tandemhours.operators.key_ranges import (
    merge_ranges,
    get_key_layout,
    filter_by_keys,
)
from tandemhours.revisions.current import CurrentEntries
from tandemhours.session import settings
from tandemhours.sinks import change_log
from tandemhours.sinks.writing import write_files
from tests.balance import NO_SKEW_JOIN_CONF
from tests.builders import make_clinic_tables, direct, make_df, make_revision
from tests.compare import rows

CLIENTS, ENTRIES = 40_000, 400_000


def keys(spark, column: str, values: list[int]) -> DataFrame:
    return make_df(spark, [(value,) for value in values], f"{column} bigint")


def make_client_revisions_df(spark, *changes: tuple[int, int, int | None]) -> DataFrame:
    """Build revisions that assign an entry to a client, or delete it if the client is None."""
    revisions = [
        make_revision(
            revision_id,
            entry_id,
            "12:00",
            client_id and direct(1, "09:00", "10:00", client=client_id),
        )
        for revision_id, entry_id, client_id in changes
    ]
    return make_df(spark, revisions, schemas.BILLING_REVISIONS)


def collect_with_scan_count(df: DataFrame) -> tuple[list, int]:
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        result_rows = df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan" in leaf.nodeName()
    )
    return result_rows, sum(scan.longMetric("numOutputRows").value() for scan in scans)


def test_merge_ranges_splits_at_largest_gaps():
    ranges = [(value, value) for value in (90, 1, 2, 3, 3, 7, 20, 21)]
    assert merge_ranges(ranges) == [(1, 3), (7, 7), (20, 21), (90, 90)]
    assert merge_ranges(ranges, 3) == [(1, 7), (20, 21), (90, 90)]
    assert merge_ranges(ranges, 1) == [(1, 90)]


@pytest.mark.parametrize(("ranges", "listed"), [(512, 1000), (4, 1000), (4, 10)])
def test_filter_by_keys_returns_only_requested_keys_regardless_of_limits(
    spark, monkeypatch, ranges, listed
):
    monkeypatch.setattr(key_ranges, "MAX_RANGES", ranges)
    monkeypatch.setattr(key_ranges, "MAX_LISTED_KEYS", listed)
    bigint_bounds = [-(2**63), 2**63 - 1]
    requested_keys = sorted([*Random(1).sample(range(-200, 200), 60), *bigint_bounds])
    df = keys(spark, "id", [None, *range(-200, 200), *bigint_bounds] * 2)
    assert rows(filter_by_keys(df, keys(spark, "id", requested_keys), "id")) == sorted(
        zip(requested_keys * 2)
    )
    assert rows(filter_by_keys(df, keys(spark, "id", []), "id")) == []


def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(9000).selectExpr("IF(id % 2 = 0, 7, id) AS key", "id")
    with settings(spark, NO_SKEW_JOIN_CONF):
        write_files(df, f"{tmp_path}/table", **get_key_layout(df, "key"))
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 9000 / 4
    )


def test_sparse_client_and_entry_lookups_scan_small_fraction_of_table(
    spark, tmp_path, spilling_sorts
):
    template_df = make_clinic_tables(spark, [direct(1, "09:00", "10:00")])[
        "billing_entries"
    ]
    exploded_df = template_df.selectExpr(
        "*", f"explode(sequence(0L, {ENTRIES - 1})) AS id"
    )
    id_columns = {
        "billing_entry_id": exploded_df.id,
        "client_contact_id": exploded_df.id * 7919 % CLIENTS,
    }
    current = CurrentEntries(spark, tmp_path)
    current.store(exploded_df.withColumns(id_columns))
    client_ids, entry_ids = (
        Random(2).sample(range(1, size), 32) for size in (CLIENTS, ENTRIES)
    )
    current.merge(make_client_revisions_df(spark, (1, entry_ids[0], client_ids[0])))

    client_entries_df = current.read(keys(spark, "client_contact_id", client_ids))
    result_rows, scanned_count = collect_with_scan_count(client_entries_df)
    assert len(result_rows) == 32 * ENTRIES // CLIENTS + 1
    assert scanned_count < ENTRIES / 10

    versions_df = current.versions_of(keys(spark, "billing_entry_id", entry_ids))
    assert all("/entry_versions/" in file for file in versions_df.inputFiles())
    result_rows, scanned_count = collect_with_scan_count(versions_df)
    expected = {entry_id: entry_id * 7919 % CLIENTS for entry_id in entry_ids} | {
        entry_ids[0]: client_ids[0]
    }
    assert {
        row.billing_entry_id: row.client_contact_id for row in result_rows
    } == expected
    assert scanned_count < ENTRIES / 10


def test_reassigned_entry_is_excluded_from_previous_clients_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "LOADS_PER_FOLD", 2)
    current = CurrentEntries(spark, tmp_path)
    current.store(
        make_clinic_tables(spark, [direct(1, "09:00", "10:00")] * 2)["billing_entries"]
    )
    current.merge(make_client_revisions_df(spark, (1, 1, 2)))

    # A merge interrupted between its two commits must have no effect.
    interrupted_merge = current.stage_merge(
        make_client_revisions_df(spark, (9, 1, None), (9, 2, None))
    )
    interrupted_merge.versions.follow(interrupted_merge.draft)
    current.merge(make_client_revisions_df(spark, (2, 1, 3)))

    previous_client_entries_df = current.read(keys(spark, "client_contact_id", [1, 2]))
    assert rows(previous_client_entries_df, "billing_entry_id") == [(2,)]
    assert rows(current.read(), "billing_entry_id", "client_contact_id") == [
        (1, 3),
        (2, 1),
    ]


def test_ids_compress_well_with_small_parquet_pages(spark, tmp_path):
    df = spark.range(3_000_000_000, 3_000_200_000)
    write_files(df, f"{tmp_path}/table", **get_key_layout(df, "id"))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 2 * 200_000
    )
