"""Reporting periods. The run date is always passed in; nothing here reads the system clock."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

FIRST_PULL_DAYS = 7


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive). It may be empty."""

    start: date
    end: date
    kind: str = field(default="given", compare=False)
    """How the bounds were chosen. Saved as report metadata and not used in calculations."""

    @classmethod
    def month_to_date(cls, run_date: date) -> Period:
        """Return the completed days of the run date's month. Empty on the first of the month."""
        return cls(run_date.replace(day=1), run_date, "month_to_date")

    @classmethod
    def through(cls, start: date, run_date: date) -> Period:
        """Return the period from ``start`` through the run date, inclusive."""
        return cls(start, run_date + timedelta(days=1), "from_start_date")

    @classmethod
    def resumed(cls, last_pull: date | None, run_date: date) -> Period:
        """Return the period from the last pull date through the run date, inclusive.

        If there is no previous pull, the period starts one week before the run date.
        """
        start = last_pull or run_date - timedelta(days=FIRST_PULL_DAYS)
        return replace(cls.through(start, run_date), kind="resumed")

    @classmethod
    def whole_month(cls, day: date) -> Period:
        """Return the calendar month containing ``day``."""
        start = day.replace(day=1)
        return cls(start, (start + timedelta(days=31)).replace(day=1), "whole_month")

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse ``START/END``, where the end date is exclusive."""
        start, _, end = text.partition("/")
        return cls(as_date(start), as_date(end))

    def days(self) -> list[date]:
        """Return every date in the period, in ascending order."""
        return [
            self.start + timedelta(days=n) for n in range((self.end - self.start).days)
        ]


def period_to_fields(period: Period | None) -> dict[str, str | None]:
    """Serialize a period to record fields. All fields are null if the period is None."""
    return {
        "period_kind": period and period.kind,
        "window_start": period and str(period.start),
        "window_end": period and str(period.end),
    }


def period_from_record(record: Mapping) -> Period | None:
    """Deserialize a period from a record with the fields produced by ``period_to_fields``."""
    if record["period_kind"] is None:
        return None
    start = as_date(record["window_start"])
    end = as_date(record["window_end"])
    return Period(start, end, record["period_kind"])


def as_date(value: date | str) -> date:
    """Convert a date or ISO date string to a date. Raise ValueError naming any invalid value."""
    try:
        return date.fromisoformat(str(value))
    except ValueError:
        raise ValueError(f"{value!r} is not a calendar date (YYYY-MM-DD)") from None


# Default run date and reporting periods for the named queries.
DEFAULT_RUN_DATE = date(2024, 3, 31)
DEFAULT_QUARTER = Period.through(date(2024, 1, 1), DEFAULT_RUN_DATE)
DEFAULT_MONTH = DEFAULT_RUN_DATE.replace(day=1)
