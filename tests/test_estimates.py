"""Tests that compare approximate queries with exact results."""

from math import sqrt

import pytest

from tandemhours.insights import queries
from tandemhours.insights.estimates import FREQUENT_VALUE_COLUMNS, stratified_sample
from tandemhours.plans.entries import select_entries
from tandemhours.plans.sql import label_entries, month
from tandemhours.rules import DIRECT
from tandemhours.sources.tables import load_parquet_tables
from tests.compare import connect_duckdb, rows


def build_office_join_sql(entries_sql: str) -> str:
    return f"""
    SELECT *, client_office_location_name AS office, {month("service_end_time")} AS month_start
    FROM ({entries_sql}) JOIN therapy_clients ON client_id = client_contact_id
    WHERE office IS NOT NULL AND month_start IS NOT NULL
    """


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance_at_every_cube_level(
    spark, data_dir
):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT office, month_start, count(*), count(DISTINCT client_contact_id),
            count(DISTINCT provider_contact_id)
        FROM ({build_office_join_sql("FROM billing_entries")}) GROUP BY CUBE (office, month_start)
        ORDER BY office NULLS FIRST, month_start NULLS FIRST
    """)
    estimates = rows(queries.approx_people_served(spark, data_dir))
    for estimate, expected in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_durations_within_rank_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT service_code_id, {month("service_end_time")}, list(minutes ORDER BY minutes)
        FROM (
            SELECT *, date_diff('minute', service_start_time, service_end_time) AS minutes
            FROM billing_entries
        )
        WHERE minutes > 0 GROUP BY 1, 2 ORDER BY 1, 2
    """)
    estimates = rows(queries.approx_session_quantiles(spark, data_dir))
    for estimate, (*group_key, durations) in zip(
        estimates, exact.fetchall(), strict=True
    ):
        n = len(durations)
        assert estimate[:3] == (*group_key, n)
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            ranks = (
                rank
                for rank, duration in enumerate(durations, start=1)
                if duration == value
            )
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.002 * n + 1


def test_finds_all_frequent_values_and_excludes_rare_values(spark, data_dir):
    conn = connect_duckdb(data_dir)
    [(total,)] = conn.sql("SELECT count(*) FROM billing_entries").fetchall()
    exact_counts = {
        (column, str(value)): count
        for column in FREQUENT_VALUE_COLUMNS
        for value, count in conn.sql(
            f"SELECT {column}, count({column}) FROM billing_entries GROUP BY 1"
        ).fetchall()
    }
    estimates = {
        row[:2]: row[2] for row in rows(queries.approx_frequent_values(spark, data_dir))
    }
    assert {
        value for value, count in exact_counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 0.005 * total
        assert abs(estimate - exact_counts[value]) <= 0.005 * total


def test_sample_has_expected_size_per_stratum_and_is_unbiased(spark, data_dir):
    candidates = connect_duckdb(data_dir).sql(f"""
        SELECT billing_entry_id, office, month_start, count(*) OVER stratum,
            row_number() OVER (stratum ORDER BY billing_entry_id)
        FROM ({build_office_join_sql(label_entries())}) WHERE entry_role = 'direct'
        WINDOW stratum AS (PARTITION BY office, month_start)
    """)
    ranks = {row[:4]: row[4] for row in candidates.fetchall()}
    sample = rows(queries.audit_sample(spark, data_dir))
    assert len(set(sample)) == len(sample)
    assert sorted(row[1:] for row in sample) == sorted(
        row[1:] for row, rank in ranks.items() if rank <= 25
    )
    mean_relative_rank = sum((ranks[row] - 0.5) / row[3] for row in sample) / len(
        sample
    )
    assert mean_relative_rank == pytest.approx(0.5, abs=1.5 / sqrt(len(sample)))


def test_sample_depends_on_seed_but_not_row_order(spark, odd_dir):
    tables = load_parquet_tables(spark, odd_dir)
    entries = select_entries(tables, [DIRECT])
    clients = tables["therapy_clients"]
    baseline = rows(stratified_sample(entries, clients, size=2, seed=1))
    assert (
        rows(stratified_sample(entries.repartition(7), clients, size=2, seed=1))
        == baseline
    )
    assert rows(stratified_sample(entries, clients, size=2, seed=2)) != baseline
