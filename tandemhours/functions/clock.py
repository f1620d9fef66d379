"""Date and time arithmetic on wall-clock timestamps.

Billing timestamps have no time zone. These functions never convert them using the session time
zone, so results are the same in every environment and unaffected by daylight saving time.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    expr,
    floor,
    greatest,
    least,
    lit,
    minute,
    timestamp_seconds,
    trunc,
    when,
)

from tandemhours.functions.columns import ColumnOrName, as_column

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1440

# Midnight on a Monday that precedes all real timestamps, so offsets from it are positive.
_EPOCH_DATE = "0001-01-01"


def start_of_day(day: date | str) -> Column:
    """Return midnight at the start of ``day`` as a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{day} 00:00:00'")


def to_minute_index(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a minute index: whole minutes since ``_EPOCH_DATE``."""
    days = _to_day_index(day_of(timestamp)).cast("bigint")
    return (
        days * MINUTES_PER_DAY
        + F.hour(timestamp) * MINUTES_PER_HOUR
        + minute(timestamp)
    )


def from_minute_index(minute_index: ColumnOrName) -> Column:
    """Convert a minute index to the timestamp at the start of that minute."""
    return start_of_day(_EPOCH_DATE) + as_column(minute_index) * expr(
        "INTERVAL 1 MINUTE"
    )


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count minute boundaries crossed, as the billing system does: 10:00:59 to 10:01:00 is 1."""
    return to_minute_index(end) - to_minute_index(start)


def align_down(minute_index: Column, width: Column | int) -> Column:
    """Round a minute index down to a multiple of ``width``."""
    return minute_index - minute_index % width


def align_up(minute_index: Column, width: Column | int) -> Column:
    """Round a minute index up to a multiple of ``width``."""
    return align_down(minute_index + width - 1, width)


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(day_of(timestamp), "month")


def time_of_day_bucket(timestamp: ColumnOrName) -> Column:
    """Bucket a timestamp as ``morning`` (before 12:00), ``midday`` (before 16:00) or ``late``."""
    hour = F.hour(timestamp)
    return when(hour < 12, "morning").when(hour < 16, "midday").when(hour >= 16, "late")


def business_days_after(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count Monday-to-Friday dates in the interval ``(start, end]``, with a minimum of 0."""
    return greatest(_business_days_through(end) - _business_days_through(start), lit(0))


def _to_day_index(day: ColumnOrName) -> Column:
    return datediff(day, expr(f"DATE '{_EPOCH_DATE}'"))


def _business_days_through(day: ColumnOrName) -> Column:
    day_index = _to_day_index(day)
    return floor(day_index / 7) * 5 + least(day_index % 7 + 1, lit(5))


def to_event_time(minute_index: ColumnOrName) -> Column:
    """Convert a minute index, interpreted as UTC, to the zoned timestamp that watermarks require.

    Watermarks start at the Unix epoch and drop older rows, so earlier values are clamped to one
    minute after it.
    """
    unix_minutes = as_column(minute_index) - to_minute_index(start_of_day("1970-01-01"))
    return timestamp_seconds(greatest(unix_minutes, lit(1)) * 60)
