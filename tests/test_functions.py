from datetime import date
from decimal import Decimal

import pytest

from tandemhours.functions import clock, hours, text
from tandemhours.periods import Period, as_date
from tandemhours.rules import Rules
from tests.builders import parse_timestamp, make_df


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``(*inputs, expected)`` cases."""

    def assert_cases(column_func, input_types: list[str], cases: list[tuple]) -> None:
        schema = ", ".join(f"x{n} {dtype}" for n, dtype in enumerate(input_types))
        input_df = make_df(spark, [case[:-1] for case in cases], schema)
        result_df = input_df.select("*", column_func(*input_df.columns))
        assert list(map(tuple, result_df.collect())) == cases

    return assert_cases


def test_minutes_between_counts_wall_clock_minute_boundaries(check):
    cases = [
        ("10:00:59", "10:01:00", 1),
        ("10:00:00", "10:00:59.999999", 0),
        ("11:00", "10:00:30", -60),
        ("2024-03-10 01:30", "2024-03-10 02:30", 60),
        ("2024-11-03 00:30", "2024-11-03 02:30", 120),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:10", 1),
        ("0001-01-01 00:00", "9999-12-31 23:59", 3_652_059 * 1440 - 1),
        (None, "10:00", None),
    ]
    check(
        clock.minutes_between,
        ["timestamp_ntz"] * 2,
        [(parse_timestamp(a), parse_timestamp(b), n) for a, b, n in cases],
    )


def test_minute_index_round_trip_truncates_to_minute(check):
    check(
        lambda timestamp: clock.from_minute_index(clock.to_minute_index(timestamp)),
        ["timestamp_ntz"],
        [
            (
                parse_timestamp("2024-03-10 02:30:45.5"),
                parse_timestamp("2024-03-10 02:30"),
            )
        ],
    )


def test_business_days(check):
    friday = date(2024, 3, 1)
    lags = {1: 0, 2: 0, 3: 0, 4: 1, 6: 3, 8: 5, 10: 5, 11: 6}
    cases = [(friday, date(2024, 3, day), lag) for day, lag in lags.items()]
    check(
        clock.business_days_after,
        ["date"] * 2,
        [*cases, (friday, date(2024, 2, 20), 0)],
    )


def test_hours_are_rounded_to_two_decimal_places(check):
    cases = [(1, "0.02"), (2, "0.03"), (-1, "-0.02"), (90, "1.50")]
    check(
        hours.to_hours, ["bigint"], [(n, Decimal(h)) for n, h in cases] + [(None, None)]
    )


def test_supervision_percent(check):
    cases = [
        (0.25, 8, 3.12),
        (0.75, 8, 9.38),
        (3, 2, 150),
        (1, 0, None),
        (1, None, None),
    ]
    check(hours.supervision_percent, ["decimal(10,2)"] * 2, cases)


def test_bands(check):
    cases = [(-1, "red"), (5, "red"), (5.01, "yellow"), (9.99, "yellow"), (10, "green")]
    check(hours.percent_band, ["double"], [*cases, (None, None)])
    check(hours.meeting_band, ["string"], [("Yes", "green"), ("No", "red")])
    check(hours.yes_no, ["boolean"], [(True, "Yes"), (False, "No"), (None, "No")])


def test_clinic_names_are_normalized(check):
    cases = [
        ("ORGANIZATION: North Clinic", "North"),
        ("organization_North Clin", "North"),
        ("North Clinical Lab", "Northal Lab"),
        ("North clinic", "North clinic"),
        (" ORGANIZATION: North", "ORGANIZATION: North"),
        ("\tNorth\xa0 Clinic 4100 Quarr\n", "North"),
        ("ORGANIZATION:", ""),
        ("", ""),
        (None, None),
    ]
    check(text.clean_clinic, ["string"], cases)


def test_address_fragments_are_configurable(check):
    rules = Rules(address_fragments=(" 1 Main",))
    check(
        lambda name: text.clean_clinic(name, rules),
        ["string"],
        [("North 1 Main", "North"), ("North 77 Ma", "North 77 Ma")],
    )


def test_blank_locations_and_incomplete_names_are_null(check):
    check(text.blank_to_null, ["string"], [("", None), ("nan", None), ("NaN", "NaN")])
    name_cases = [("A ", "B", "A  B"), ("", "", " "), ("A", None, None)]
    check(text.display_name, ["string"] * 2, name_cases)


def test_sheet_labels(check):
    cases = [
        (
            "East/West: Early Learning and Family Centre",
            "East_West_ Early Learning and F",
        ),
        ("/\\?*[]:", "_______"),
        ("😀" * 40, "😀" * 31),
    ]
    check(text.sheet_label, ["string"], cases)


def test_periods():
    day = date(2024, 1, 20)
    assert Period.month_to_date(day) == Period(date(2024, 1, 1), day)
    assert Period.month_to_date(date(2024, 2, 1)).days() == []
    assert Period.through(date(2024, 1, 5), day) == Period(
        date(2024, 1, 5), date(2024, 1, 21)
    )
    assert Period.resumed(None, day) == Period(date(2024, 1, 13), date(2024, 1, 21))
    assert Period.whole_month(date(2023, 12, 31)) == Period(
        date(2023, 12, 1), date(2024, 1, 1)
    )
    assert len(Period.whole_month(date(2024, 2, 9)).days()) == 29


@pytest.mark.parametrize("value", ["2024-02-30", "yesterday", "", 5])
def test_as_date_rejects_invalid_dates(value):
    with pytest.raises(ValueError, match="not a calendar date"):
        as_date(value)
