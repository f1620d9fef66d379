"""Tests for splitting a delivery into slices."""

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from tandemhours.streaming.deliveries import DeliveryStore


def test_slices_are_written_without_sorting_the_delivery(
    spark, tmp_path, spilling_sorts
):
    delivery_df = spark.range(90_000, numPartitions=1).selectExpr(
        "id", "id % 900 AS minute"
    )
    DeliveryStore(spark, tmp_path).add(
        delivery_df, col("minute"), 3, too_late=lit(False)
    )
    slices = [
        pq.read_table(file).to_pandas() for file in sorted(tmp_path.rglob("*.parquet"))
    ]
    first, second, third = (part["minute"] for part in slices)
    assert first.max() < second.min() <= second.max() < third.min()
    assert sum(map(len, slices)) == 90_000
    # Sorting by slice would have reordered the rows within each slice.
    assert all(part["id"].is_monotonic_increasing for part in slices)
