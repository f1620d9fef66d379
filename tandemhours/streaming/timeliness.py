"""Lateness and duration limits for incoming entries, which let streaming jobs evict old state."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from tandemhours.functions.clock import from_minute_index

ARRIVAL_DEADLINE = timedelta(days=7)
MAX_SESSION_DURATION = timedelta(hours=24)

# Event times are truncated to minutes or hours, and rows exactly at the watermark are dropped too.
_WATERMARK_MARGIN = timedelta(hours=2)


def is_timely() -> Column:
    """Return whether an entry arrived between its end time and the deadline. Never null."""
    entered_at = col("entered_at")
    end = col("service_end_time")
    return coalesce(
        (entered_at >= end) & (entered_at - end <= lit(ARRIVAL_DEADLINE)), lit(False)
    )


def is_expired(latest_arrival_minute: int) -> Column:
    """Return whether an entry is timely but its deadline is before the given minute index.

    In a feed ordered by arrival time, no such entry can appear once that minute has been seen.
    """
    deadline = col("service_end_time") + lit(ARRIVAL_DEADLINE)
    return is_timely() & (deadline < from_minute_index(lit(latest_arrival_minute)))


def has_valid_duration() -> Column:
    """Return whether an entry's duration is positive and at most ``MAX_SESSION_DURATION``."""
    start = col("service_start_time")
    end = col("service_end_time")
    return (end > start) & (end - start <= lit(MAX_SESSION_DURATION))


def get_watermark_delay(lead_time: timedelta = timedelta(0)) -> str:
    """Return a watermark delay that never drops a timely entry.

    An entry's event time may precede its end time by up to ``lead_time``. A timely entry never ends
    after it arrives, so in a feed ordered by arrival time, the maximum event time seen is at most
    ``ARRIVAL_DEADLINE`` ahead of the end time of any future timely entry.
    """
    return f"{(ARRIVAL_DEADLINE + lead_time + _WATERMARK_MARGIN).total_seconds():.0f} seconds"
