"""Tests for how many times deduplication scans the detail rows. All test data is synthetic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tandemhours.operators import skew
from tandemhours.plans import summary
from tandemhours.quality.runs import merge_counting
from tests.balance import with_read_counter
from tests.compare import rows


@pytest.fixture
def detail(spark) -> DataFrame:
    """Return 20 rows with nulls. The last five duplicate others, exactly or apart from names."""
    ids_df = spark.range(20, numPartitions=2).selectExpr("id", "id % 15 AS n")
    return ids_df.selectExpr(
        "DATE '2024-01-31' AS run_date",
        "nullif(n, 3) AS client_contact_id",
        "'North' AS client_office_location_name",
        "nullif(n % 3, 0) AS direct_provider_id",
        "IF(n = 1, NULL, 'Home') AS direct_service_location_name",
        "CAST(nullif(n, 2) AS decimal(10,2)) AS direct_hours",
        "CAST(1 AS decimal(10,2)) AS supervision_hours",
        "CAST(NULL AS string) AS row_type",
        *(
            f"'{label}' || IF(n < 2, n, nullif(id, 4)) AS {label}"
            for label in summary.LABEL_COLUMNS
        ),
    )


def test_materialized_merge_scans_detail_twice(detail):
    detail, get_read_count = with_read_counter(detail)
    merged_df = merge_counting(detail)
    assert rows(merged_df.groupBy("copies", "variants").count()) == [
        (1, 1, 12),
        (2, 1, 2),
        (2, 2, 2),
    ]
    assert get_read_count() == 2 * 20


@pytest.mark.parametrize(
    ("kept", "broadcast_rows"),
    [
        ("false", 10),
        ("client_contact_id > 4", 10),
        ("client_contact_id < 2", 10),
        ("true", 0),
    ],
)
def test_materialization_does_not_change_merged_rows(
    detail, monkeypatch, kept, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    detail = detail.filter(kept)
    copies_agg = count("*").alias("copies")
    materialized_df = summary.merge_duplicates(detail, copies_agg, save=True)
    lazy_df = summary.merge_duplicates(detail, copies_agg)
    assert materialized_df.dtypes == lazy_df.dtypes
    assert rows(materialized_df) == rows(lazy_df)
