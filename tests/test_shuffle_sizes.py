"""Tests for how many rows each job step shuffles. All test data is synthetic."""

import pytest
from pyspark.sql import DataFrame

from tandemhours.operators import screen
from tandemhours.plans import summary
from tandemhours.rules import OVERLAP_ROW
from tests.balance import get_shuffle_row_counts
from tests.compare import rows


@pytest.fixture
def detail(spark) -> DataFrame:
    """Return 1,000 detail rows for ten providers, with no duplicates."""
    return spark.range(1000, numPartitions=4).selectExpr(
        "DATE '2024-01-31' AS run_date",
        "id AS client_contact_id",
        "'North' AS client_office_location_name",
        "id % 10 AS direct_provider_id",
        "'Home' AS direct_service_location_name",
        "CAST(1 AS decimal(10,2)) AS direct_hours",
        "CAST(1 AS decimal(10,2)) AS supervision_hours",
        f"'{OVERLAP_ROW}' AS row_type",
        *(f"'{column}' || id % 10 AS {column}" for column in summary.LABEL_COLUMNS),
    )


def test_merge_duplicates_shuffles_only_duplicated_rows(detail):
    deduplicated = summary.merge_duplicates(
        detail.union(detail.filter("client_contact_id < 3"))
    )
    assert sum(get_shuffle_row_counts(deduplicated)) <= 6
    assert rows(deduplicated, *detail.columns) == rows(detail)


@pytest.mark.parametrize(("blocks", "most"), [(1000, 1500), (1, 10_001)])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, blocks, most
):
    monkeypatch.setattr(screen, "MAX_BLOCKS", blocks)
    df = spark.range(-5000, 5001).selectExpr("nullif(id, 5000) AS id")
    keys_df = spark.range(-5000, 5000, 10).selectExpr("int(id) AS id")
    candidates_df, unmatched_df = screen.split_by_bloom_filter(df, keys_df, "id")
    assert rows(candidates_df.union(unmatched_df)) == rows(df)
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert candidates_df.count() <= most


def test_office_hours_aggregation_shuffles_detail_once_then_totals(detail):
    assert get_shuffle_row_counts(
        summary.compute_office_hours(detail.localCheckpoint())
    ) == [10, 1000]


def test_excluding_small_supervisor_list_does_not_shuffle_detail(detail):
    filtered_df = summary.exclude_supervisors(detail)
    assert get_shuffle_row_counts(filtered_df) == []
    assert filtered_df.count() == 1000
