"""Test the physical plan properties needed to scale on a large cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from tandemhours.insights import queries as insights
from tandemhours.insights.timeline import assign_booking_join_sides
from tandemhours.jobs.landing import LandingZone
from tandemhours.jobs.sql import HOURS_DETAIL_SQL
from tandemhours.operators import skew
from tandemhours.operators.interval_join import interval_join
from tandemhours.operators.ordered import row_number, scan_groups
from tandemhours.operators.skew import join_aggregate, salted_join
from tandemhours.periods import DEFAULT_QUARTER, Period
from tandemhours.plans import queries as steps
from tandemhours.plans.detail import build_hours_detail
from tandemhours.plans.entries import CLIENT_ROLES, select_entries, with_client
from tandemhours.plans.locations import find_lookup_conflicts
from tandemhours.plans.meetings import compute_meeting_hours
from tandemhours.quality import queries as quality
from tandemhours.rules import MEETING
from tandemhours.session import settings
from tandemhours.sources.tables import load_parquet_tables
from tests.balance import (
    NO_SKEW_JOIN_CONF,
    NO_BROADCAST_OR_COALESCE_CONF,
    get_largest_task_share,
    get_shuffle_row_counts,
)
from tests.builders import make_clinic_tables, direct
from tests.compare import assert_matches_sql, rows


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        steps.overlap_pairs,
        steps.direct_residual,
        steps.provider_office_hours,
        quality.duplicate_billing,
        quality.daily_volume_anomalies,
        quality.employee_name_near_matches,
        insights.exact_supervision,
        insights.unsupervised_segments,
        insights.provider_double_booking,
        insights.peak_concurrency,
        insights.month_to_date_series,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, odd_dir, hot_keys, plan_of, query
):
    plan = plan_of(query(spark, odd_dir))
    assert not re.search(
        "EvalPython|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_scan_prunes_partitions_and_columns_and_pushes_down_filters(
    spark, odd_dir, tmp_path, plan_of
):
    landing = LandingZone(spark, tmp_path)
    landing.land(load_parquet_tables(spark, odd_dir))
    entries = select_entries(
        landing.tables(), [MEETING], Period.month_to_date(date(2024, 3, 20))
    )
    plan = plan_of(compute_meeting_hours(entries))
    assert re.search(r"PartitionFilters: .*end_month#\d+ >= 2024-03-01", plan)
    assert re.search(
        r"PushedFilters: .*LessThan\(service_end_time.*In\(service_code_id", plan
    )
    assert "service_location_name" not in plan


@pytest.mark.parametrize(
    "query", [insights.audit_sample, insights.supervision_shortfall]
)
def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, odd_dir)))


def test_interval_join_balances_hot_key_and_skips_adjacent_intervals(spark):
    def make_intervals(start_expr: str, end_expr: str, num_rows: int) -> DataFrame:
        return (
            spark.range(num_rows)
            .selectExpr("id div 1000000 AS key", start_expr, end_expr)
            .toDF("key", "start_minute", "end_minute")
        )

    # Ten billion pairs share a boundary at minute 1047 without overlapping.
    before = make_intervals("1000 + id % 40", "1047L", 100_000)
    after = make_intervals("1047L", "1048 + id % 40", 100_000)
    overlapping = make_intervals("2000 + 100 * id", "2050 + 100 * id", 800)
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        pairs = interval_join(
            before.union(overlapping), after.union(overlapping), ["key"]
        )
        assert pairs.count() == 800
        assert get_largest_task_share(pairs) < 0.25


def test_row_number_splits_large_group_of_ties_across_tasks(spark):
    duplicates = spark.range(40_000).selectExpr(
        "id div 1000000 AS key", "id div 1000000 AS value"
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        numbered = scan_groups(
            duplicates, ["key"], ["value"], {"place": row_number()}, has_ties=True
        )
        assert numbered.select("place").distinct().count() == 40_000
        assert get_largest_task_share(numbered.where("place > 0")) < 0.2


def test_join_aggregate_lets_aqe_split_skewed_partition(spark, plan_of):
    facts = spark.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "id"
    )
    low_skew_threshold_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF | low_skew_threshold_conf):
        joined = join_aggregate(facts, facts.groupBy("key").count(), ["key"])
        result = joined.selectExpr("max(count + id)")
        result.collect()
        assert "skew=true" in plan_of(result)


def test_client_join_balances_hot_and_null_keys_without_aqe_skew_join(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    client_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 5000 END AS client_contact_id"
    entries = spark.range(60_000).selectExpr("id AS billing_entry_id", client_expr)
    clients = spark.range(5000).selectExpr("id AS client_id", "-id AS office")
    with settings(spark, NO_SKEW_JOIN_CONF):
        joined = with_client(entries, clients, "left", spread_by="billing_entry_id")
        assert (
            get_largest_task_share(joined.where("office <=> -client_contact_id")) < 0.2
        )
        assert rows(joined.selectExpr("count(*)", "count(office)")) == [
            (60_000, 40_000)
        ]


def test_entries_are_never_hash_partitioned_by_client_alone(
    spark, odd_dir, hot_keys, plan_of, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        plan = plan_of(steps.overlap_pairs(spark, odd_dir))
    assert not re.search(r"hashpartitioning\(client_contact_id#\w+, \d+\)", plan)


def test_salted_join_balances_composite_hot_key_without_aqe_skew_join(spark):
    facts = spark.range(30_000).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id % 100) AS office",
        "nullif(string(id % 3), '1') AS habit",
    )
    totals = facts.groupBy(facts.office.cast("int").alias("office"), "habit").count()
    join_keys = ["office", "habit"]
    with settings(spark, NO_SKEW_JOIN_CONF):
        joined = salted_join(facts, totals, join_keys, "id", "left")
        assert get_largest_task_share(joined.where("nvl(count, 1) > 0")) < 0.25
        assert rows(joined) == rows(facts.join(totals, join_keys, "left"))


def test_lookup_conflicts_balance_hot_location_name_without_aqe_skew_join(spark):
    name_expr = "IF(id % 2 = 0, 'Home', string(id % 1000)) AS location_name"
    with settings(spark, NO_SKEW_JOIN_CONF):
        conflicts = find_lookup_conflicts(
            spark.range(20_000).selectExpr("id AS location_id", name_expr)
        )
        assert get_largest_task_share(conflicts) < 0.25
        assert rows(conflicts.groupBy("ids_for_name").count()) == [
            (20, 10_000),
            (10_000, 10_000),
        ]


def test_hours_detail_matches_sql_when_clients_exceed_broadcast_limit(
    spark, odd_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    tables = load_parquet_tables(spark, odd_dir)
    with settings(spark, NO_SKEW_JOIN_CONF):
        detail = build_hours_detail(
            select_entries(tables, CLIENT_ROLES, DEFAULT_QUARTER), tables
        )
        assert re.search(
            r"hashpartitioning\(client_contact_id#\w+, _salt", plan_of(detail)
        )
        assert_matches_sql(detail, HOURS_DETAIL_SQL, odd_dir)


def test_single_client_bookings_are_filtered_before_pair_join(spark):
    def make_bookings(num_rows: int, client_id: int) -> DataFrame:
        return spark.range(num_rows).selectExpr(
            "id AS billing_entry_id",
            "1L AS provider_contact_id",
            f"{client_id}L AS client_contact_id",
            "id % 200 AS start_minute",
            "600 + id div 200 AS end_minute",
        )

    assert assign_booking_join_sides(make_bookings(40_000, 1)).isEmpty()
    side_counts = (
        assign_booking_join_sides(make_bookings(40_000, 1).union(make_bookings(1, 2)))
        .groupBy("is_upper")
        .count()
    )
    assert rows(side_counts) == [(False, 40_000), (True, 1)]


def test_hours_detail_has_no_extra_shuffles(spark):
    entries = [direct(1, "09:00", "10:00", location=f"Room {n}") for n in range(100)]
    tables = make_clinic_tables(
        spark, entries + [direct(1, "11:00", "12:00", location="Room 0")]
    )
    detail = build_hours_detail(select_entries(tables, CLIENT_ROLES), tables)
    # One shuffle consolidates the detail, two look up names, and one feeds sessions to the interval join.
    assert sum(row_count >= 100 for row_count in get_shuffle_row_counts(detail)) == 4
