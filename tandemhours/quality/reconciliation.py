"""Reconcile the report's direct hours with billed hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tandemhours.functions.columns import coalesce_zero
from tandemhours.functions.hours import decimal_lit, to_hours
from tandemhours.plans.detail import compute_billed_totals
from tandemhours.rules import DIRECT
from tandemhours.schemas import TOTAL_HOURS

# Differences up to this many hours are treated as rounding error.
TOLERANCE_HOURS = 0.05


def reconcile(report: DataFrame, entries: DataFrame, clients: DataFrame) -> DataFrame:
    """Return billed hours, reported hours and a ``verdict`` for each provider with direct entries.

    ``report`` is the summary or report for a single run, and ``entries`` are the role-labelled
    entries for its period. ``verdict`` is ``match``, ``over``, ``under``, or ``absent`` if the
    provider is missing from the report.
    """
    billed = (
        compute_billed_totals(
            entries.filter("provider_contact_id IS NOT NULL"), clients, DIRECT
        )
        .groupBy("direct_provider_id")
        .agg(
            to_hours(coalesce_zero(F.sum("total_minutes")), TOTAL_HOURS).alias(
                "billed_hours"
            )
        )
    )
    reported = report.groupBy("direct_provider_id").agg(
        F.sum("direct_hours").cast(TOTAL_HOURS).alias("reported_hours")
    )
    difference = expr("reported_hours - billed_hours").cast(TOTAL_HOURS)
    status = (
        when(difference.isNull(), "absent")
        .when(F.abs(difference) <= decimal_lit(TOLERANCE_HOURS), "match")
        .when(difference > 0, "over")
        .otherwise("under")
    )
    return billed.join(reported, "direct_provider_id", "left").select(
        col("direct_provider_id").alias("provider_contact_id"),
        "billed_hours",
        "reported_hours",
        difference.alias("difference_hours"),
        status.alias("verdict"),
    )
