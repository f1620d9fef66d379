"""Aggregate hours for supervision meetings held without the client present."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tandemhours.functions.hours import to_hours
from tandemhours.plans.entries import entry_minutes, filter_by_role
from tandemhours.rules import MEETING


def filter_meeting_entries(entries: DataFrame) -> DataFrame:
    """Filter labelled entries to meetings with a non-null provider, regardless of client."""
    return filter_by_role(entries, MEETING).filter("provider_contact_id IS NOT NULL")


def sum_meeting_hours() -> Column:
    """Return an aggregate expression for total meeting hours; null if no entry has a start time."""
    return to_hours(F.sum(entry_minutes())).alias("bacb_supervision_hours")


def compute_meeting_hours(entries: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum meeting hours per provider. The meeting flag is true even if the total is zero or null."""
    return (
        filter_meeting_entries(entries)
        .groupBy(*per, "provider_contact_id")
        .agg(lit(True).alias("bacb_supervision_codes_binary"), sum_meeting_hours())
    )
