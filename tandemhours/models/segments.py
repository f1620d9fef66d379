"""Cluster providers by work pattern, so that supervision can be scheduled to match.

Implements k-means (Lloyd's algorithm) as a loop of aggregations, because MLlib's random
initialization depends on partitioning. This version initializes from equal-sized buckets of the
first feature and sums in decimals, so the result depends only on the input rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
)

from tandemhours.functions.clock import day_of, time_of_day_bucket
from tandemhours.operators.ordered import row_number, scan_groups
from tandemhours.plans.entries import filter_by_role, get_plausible_spans
from tandemhours.rules import DIRECT
from tandemhours.workspace import materialize_counted

FEATURES = ("morning_share", "midday_share", "late_share", "day_load")

MIN_ENTRIES = 10
FULL_DAY_MINUTES = 480

# K-means has converged when at most this fraction of providers would change cluster.
CONVERGENCE_THRESHOLD = 0.01

Centroid = tuple[float, ...]


def build_work_profiles(entries: DataFrame) -> DataFrame:
    """Compute each provider's direct session start-time distribution and average daily load."""
    time_bucket = time_of_day_bucket("service_start_time")
    bucket_shares = (
        (count_if(time_bucket == name) / count("*")).alias(f"{name}_share")
        for name in ("morning", "midday", "late")
    )
    total_minutes = expr("sum(end_minute - start_minute)")
    day_load = (
        total_minutes / count_distinct(day_of("service_start_time")) / FULL_DAY_MINUTES
    )
    return (
        get_plausible_spans(
            filter_by_role(entries, DIRECT).filter("provider_contact_id IS NOT NULL")
        )
        .groupBy("provider_contact_id")
        .agg(count("*").alias("entries"), *bucket_shares, day_load.alias("day_load"))
        .filter(col("entries") >= MIN_ENTRIES)
        .drop("entries")
    )


def assign_segments(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add a zero-based ``segment_id``. No segment is empty, given enough distinct points."""
    points, num_points = materialize_counted(profiles.withColumn("everyone", lit(True)))
    points = scan_groups(
        points,
        ["everyone"],
        [FEATURES[0], "provider_contact_id"],
        {"place": row_number()},
    )
    assignment = expr(f"int((place - 1) * {num_segments} div {max(num_points, 1)})")
    centroids, _ = _update_centroids(points, assignment, before=assignment)
    while centroids:
        new_centroid = (
            _find_farthest_point(points, centroids)
            if len(centroids) < num_segments
            else None
        )
        new_assignment = _nearest_centroid(
            [*centroids, new_centroid] if new_centroid else centroids
        )
        centroids, num_reassigned = _update_centroids(
            points, new_assignment, before=assignment
        )
        if not new_centroid and num_reassigned <= CONVERGENCE_THRESHOLD * num_points:
            break
        assignment = new_assignment
    return points.select(*profiles.columns, assignment.alias("segment_id"))


def _update_centroids(
    points: DataFrame, assignment: Column, before: Column
) -> tuple[list[Centroid], int]:
    """Return the centroids of non-empty segments and the count of points moved since ``before``."""
    mean_exprs = (
        f"double(sum(CAST({name} AS decimal(24,12)))) / count(*)" for name in FEATURES
    )
    rows = (
        points.withColumns({"segment": assignment, "before": before})
        .groupBy("segment")
        .agg(
            expr(f"array({', '.join(mean_exprs)}) AS mean"),
            expr("count_if(segment != before) AS moved"),
        )
        .collect()
    )
    return [tuple(row.mean) for row in sorted(rows)], sum(row.moved for row in rows)


def _distances_sql(centroids: list[Centroid]) -> str:
    def squared_distance_sql(centroid: Centroid) -> str:
        return " + ".join(
            f"pow({x} - {c!r}D, 2)" for x, c in zip(FEATURES, centroid, strict=True)
        )

    return f"array({', '.join(map(squared_distance_sql, centroids))})"


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    distances = _distances_sql(centroids)
    return expr(f"int(array_position({distances}, array_min({distances})) - 1)")


def _find_farthest_point(
    points: DataFrame, centroids: list[Centroid]
) -> Centroid | None:
    """Return the point farthest from its nearest centroid, to reseed an empty segment.

    Returns None if every point coincides with a centroid.
    """
    distances = points.selectExpr(
        f"array_min({_distances_sql(centroids)}) AS distance", *FEATURES
    )
    farthest = distances.filter("distance > 1e-20").agg(F.max(struct("*"))).first()[0]
    return farthest and tuple(farthest[1:])
