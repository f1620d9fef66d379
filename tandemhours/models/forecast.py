"""Forecast daily direct hours per office, for supervisor capacity planning."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from tandemhours.functions.clock import MINUTES_PER_HOUR, day_of
from tandemhours.periods import Period
from tandemhours.plans.entries import (
    filter_by_period,
    filter_by_role,
    get_plausible_spans,
    with_office,
)
from tandemhours.rules import DIRECT

# Fraction of days dropped from each tail (lowest and highest) for the trimmed mean.
TRIM_FRACTION = 0.2


def forecast_daily_hours(
    entries: DataFrame, clients: DataFrame, history: Period, horizon: Period
) -> DataFrame:
    """Forecast hours on each day of ``horizon`` for every office active during ``history``.

    Therapy schedules have weekly seasonality, so each day's forecast is the trimmed mean of the
    same weekday in the history. Days without entries count as 0. Trimming removes outliers such as
    holidays, closures and bulk corrections.
    """
    office_col = "client_office_location_name"
    spans = get_plausible_spans(
        filter_by_period(filter_by_role(entries, DIRECT), history)
    )
    day = day_of("service_end_time").alias("day")
    client_daily_minutes = spans.groupBy("client_contact_id", day).agg(
        expr("sum(end_minute - start_minute) AS minutes")
    )
    # Collect one array per office, bounded by the number of days in the history.
    office_history = (
        with_office(client_daily_minutes, clients)
        .groupBy(office_col, "day")
        .agg(F.sum("minutes").alias("minutes"))
        .groupBy(office_col)
        .agg(collect_list(struct("day", "minutes")).alias("days"))
    )
    return (
        office_history.withColumn(
            "service_date", explode(lit(horizon.days()).cast("array<date>"))
        )
        .withColumn("precedents", _same_weekday_minutes(history))
        .select(
            office_col,
            "service_date",
            (_trimmed_mean("precedents") / MINUTES_PER_HOUR).alias("forecast_hours"),
        )
    )


def _same_weekday_minutes(history: Period) -> Column:
    """Return the sorted, zero-filled daily minutes in ``history`` for ``service_date``'s weekday."""
    weekday = F.weekday("service_date")
    weekday_counts = Counter(day.weekday() for day in history.days())
    daily_minutes = F.filter("days", lambda item: F.weekday(item["day"]) == weekday)[
        "minutes"
    ]
    num_missing_days = lit([weekday_counts[n] for n in range(7)])[weekday] - size(
        daily_minutes
    )
    return sort_array(concat(daily_minutes, array_repeat(lit(0), num_missing_days)))


def _trimmed_mean(sorted_col: str) -> Column:
    """Return the trimmed mean of a sorted array column, or 0 for an empty array."""
    num_trimmed = floor(size(sorted_col) * TRIM_FRACTION).cast("int")
    num_kept = size(sorted_col) - 2 * num_trimmed
    total = aggregate(
        F.slice(sorted_col, num_trimmed + 1, num_kept), lit(0.0), lambda acc, x: acc + x
    )
    return total / greatest(num_kept, lit(1))
