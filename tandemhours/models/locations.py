"""Predict direct session locations, to impute missing values and validate recorded ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct

from tandemhours.functions.clock import time_of_day_bucket
from tandemhours.operators.skew import join_aggregate
from tandemhours.workspace import materialize

# (grouping keys, minimum support) pairs, from most to least specific. Minimum support is the
# number of training sessions that must share a location for it to be used as a prediction.
_BACKOFF_LEVELS = (
    (["client_contact_id", "provider_contact_id", "day_part"], 2),
    (["client_contact_id", "day_part"], 2),
    (["client_contact_id"], 1),
    (["provider_contact_id"], 1),
)


def predict_locations(training: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``predicted_location`` to ``sessions``, ignoring their recorded locations.

    The prediction is the most frequent location among training sessions with the same client,
    provider and time-of-day bucket. It backs off to coarser groups, and finally to the global mode.
    """
    time_bucket = time_of_day_bucket("service_start_time").alias("day_part")
    location_counts = materialize(
        training.filter("service_location_name IS NOT NULL")
        .groupBy(
            "client_contact_id",
            "provider_contact_id",
            time_bucket,
            "service_location_name",
        )
        .count()
    )
    candidates = sessions.select("*", time_bucket)
    candidate_cols = [f"guess_{level}" for level in range(len(_BACKOFF_LEVELS))]
    for candidate_col, (keys, min_support) in zip(
        candidate_cols, _BACKOFF_LEVELS, strict=True
    ):
        group_modes = _get_most_frequent_location(
            location_counts, keys, min_support
        ).withColumnRenamed("location", candidate_col)
        candidates = join_aggregate(candidates, group_modes, keys, "left")
    global_mode = _get_most_frequent_location(location_counts, [], 1).scalar()
    prediction = coalesce(*candidate_cols, global_mode)
    return candidates.select(*sessions.columns, prediction.alias("predicted_location"))


def _get_most_frequent_location(
    location_counts: DataFrame, keys: list[str], min_support: int
) -> DataFrame:
    location_col = "service_location_name"
    return (
        location_counts.groupBy(*keys, location_col)
        .agg(F.sum("count").alias("visits"))
        .filter(col("visits") >= min_support)
        .groupBy(*keys)
        .agg(
            min_by(location_col, struct(-col("visits"), location_col)).alias("location")
        )
    )
