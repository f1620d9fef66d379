"""Column expressions for hours, the supervision percentage and status bands."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

from tandemhours.functions.clock import MINUTES_PER_HOUR
from tandemhours.functions.columns import ColumnOrName, as_column
from tandemhours.rules import DEFAULT_RULES, Rules
from tandemhours.schemas import HOURS


def decimal_lit(value: float) -> Column:
    """Create a decimal literal, so arithmetic on hours is not promoted to floating point."""
    return lit(Decimal(str(value)))


def hours_or_zero(hours: ColumnOrName) -> Column:
    """Replace null hours with 0, preserving the data type."""
    return coalesce(hours, decimal_lit(0))


def to_hours(minutes: ColumnOrName, kind=HOURS) -> Column:
    """Convert whole minutes to hours, rounded half away from zero to two decimal places."""
    return (as_column(minutes).cast("decimal(20,0)") / MINUTES_PER_HOUR).cast(kind)


def total_supervision(
    overlap_hours: ColumnOrName, meeting_hours: ColumnOrName
) -> Column:
    """Add client overlap hours and meeting hours, treating nulls as 0."""
    return (hours_or_zero(overlap_hours) + hours_or_zero(meeting_hours)).cast(HOURS)


def supervision_percent(
    total_hours: ColumnOrName, direct_hours: ColumnOrName
) -> Column:
    """Return supervision as a percentage of direct hours, or null if there are no direct hours.

    The result is not capped at 100. It is rounded half to even to two decimal places, so 3.125
    becomes 3.12.
    """
    total, direct = (
        as_column(hours).cast("double") for hours in (total_hours, direct_hours)
    )
    return rint(100 * try_divide(total, direct) * 100) / 100


def yes_no(flag: ColumnOrName) -> Column:
    """Map true to ``Yes``, and false or null to ``No``."""
    return when(as_column(flag), "Yes").otherwise("No")


def percent_band(percent: ColumnOrName, rules: Rules = DEFAULT_RULES) -> Column:
    """Classify a percentage as ``red``, ``yellow`` or ``green``. Null input returns null."""
    value = as_column(percent)
    return (
        when(value <= rules.red_up_to, "red")
        .when(value < rules.green_from, "yellow")
        .when(value >= rules.green_from, "green")
    )


def meeting_band(occurred: ColumnOrName) -> Column:
    """Return ``green`` if a meeting occurred and ``red`` if none did."""
    value = as_column(occurred)
    return when(value == "Yes", "green").when(value == "No", "red")
