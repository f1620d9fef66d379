"""Reconcile each provider's reported hours with the time actually worked and supervised.

Hours are measured at several stages between the exact minutes and the final report. Each cause is
the difference between two consecutive stages, so the causes sum to the gap by construction and
none of them is a residual.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, isnotnull, lit, struct, when

from tandemhours.functions.clock import MINUTES_PER_HOUR, minutes_between
from tandemhours.functions.columns import coalesce_zero, sum_where
from tandemhours.functions.hours import to_hours
from tandemhours.operators.coverage import count_covered_minutes, build_minute_masks
from tandemhours.plans.entries import (
    entry_minutes,
    is_plausible_duration,
    filter_by_role,
    get_plausible_spans,
    with_client,
)
from tandemhours.plans.meetings import filter_meeting_entries
from tandemhours.plans.overlap import (
    PAIR_KEY,
    COLUMN_ALIASES_BY_ROLE,
    deduplicate_sessions,
    find_overlapping_sessions,
)
from tandemhours.plans.staff import with_staff_record
from tandemhours.rules import DIRECT, SUPERVISION
from tandemhours.workspace import materialize

_PROVIDER_KEY = "direct_provider_id"
_ACCOUNT_KEY = ("client_contact_id", _PROVIDER_KEY, "direct_service_location_name")

# Two more decimal places than the report, so that its rounding error is visible.
_PRECISE_HOURS_TYPE = "decimal(18,4)"

# Maps each output column to its (direct, supervision) SQL expressions. The expressions reference
# the metrics computed by the functions below.
_COLUMNS = {
    "exact_hours": ("distinct_direct", "distinct_supervised + distinct_meetings"),
    "double_billing": (
        "plausible_direct - distinct_direct + excess_overlap - excess_of_single_pairs",
        "covered_sessions - distinct_supervised + plausible_pairs - single_pairs"
        " + plausible_meetings - distinct_meetings",
    ),
    "simultaneous_supervisors": (
        "excess_of_single_pairs",
        "single_pairs - covered_sessions",
    ),
    "impossible_times": (
        "billed_direct - plausible_direct",
        "all_pairs - plausible_pairs + all_meetings - plausible_meetings",
    ),
    "repeated_employee_records": ("weighted_direct - billed_direct", "0"),
    "rounding": (
        "rounded_direct - weighted_direct",
        "rounded_pairs - all_pairs + rounded_meetings - all_meetings",
    ),
    "left_out": (
        "is_reported * direct_with_office - rounded_direct - excess_overlap",
        "is_reported * (pairs_with_office + rounded_meetings) - rounded_pairs - rounded_meetings",
    ),
    "collapsed_rows": (
        "reported_direct - is_reported * direct_with_office",
        "reported_overlap - is_reported * pairs_with_office",
    ),
    "repeated_meetings": ("0", "reported_meetings - is_reported * rounded_meetings"),
    "reported_hours": ("reported_direct", "reported_overlap + reported_meetings"),
}

CAUSES = tuple(_COLUMNS)[1:-1]


def explain_gap(
    report: DataFrame, entries: DataFrame, clients: DataFrame, staff: DataFrame
) -> DataFrame:
    """Break down the gap between each provider's exact and reported hours by cause.

    Returns two rows per provider, one per ``measure``: ``direct`` and ``supervision`` (including
    meetings). ``report`` holds a single run, and ``entries`` are the labelled entries for its
    period. In each row, ``exact_hours`` and these causes, all in hours, sum to ``reported_hours``:

    * ``double_billing``: duplicate sessions, and a provider's sessions that overlap each other.
    * ``simultaneous_supervisors``: minutes covered by several supervision sessions at once.
    * ``impossible_times``: entries that end before they start or last over a day.
    * ``repeated_employee_records``: direct time multiplied by the provider's weight.
    * ``rounding``: hours rounded per client and location.
    * ``left_out``: analysts, providers sharing a supervisor's name, and clients without an office.
    * ``collapsed_rows``: overlap rows dropped as duplicates or in favour of a longer overlap.
    * ``repeated_meetings``: meeting hours added to more than one of the provider's rows.
    """
    sessions = materialize(deduplicate_sessions(entries))
    metrics = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [
            *_compute_coverage_metrics(sessions),
            _compute_account_metrics(
                sessions, find_overlapping_sessions(sessions), clients, staff
            ),
            _compute_meeting_metrics(entries),
            _compute_report_metrics(report),
        ],
    )
    metric_columns = [name for name in metrics.columns if name != _PROVIDER_KEY]
    measures = [_measure_struct(DIRECT, side=0), _measure_struct(SUPERVISION, side=1)]
    return (
        metrics.filter(isnotnull(_PROVIDER_KEY))
        .groupBy(col(_PROVIDER_KEY).alias("provider_contact_id"))
        .agg(
            *(
                _minutes_to_hours(coalesce_zero(F.sum(name))).alias(name)
                for name in metric_columns
            ),
            expr("int(count(reported_direct) > 0) AS is_reported"),
        )
        .select("provider_contact_id", inline(array(*measures)))
        .withColumn(
            "gap_hours", expr("reported_hours - exact_hours").cast(_PRECISE_HOURS_TYPE)
        )
    )


def _measure_struct(measure: str, side: int) -> Column:
    hour_columns = (
        expr(expressions[side]).cast(_PRECISE_HOURS_TYPE).alias(column)
        for column, expressions in _COLUMNS.items()
    )
    return struct(lit(measure).alias("measure"), *hour_columns)


def _compute_coverage_metrics(sessions: DataFrame) -> list[DataFrame]:
    """Count distinct direct and supervised minutes, and supervised minutes per session."""
    masks = build_minute_masks(get_plausible_spans(sessions))
    direct_masks = filter_by_role(masks, DIRECT).withColumnsRenamed(
        COLUMN_ALIASES_BY_ROLE[DIRECT]
    )

    def count_by(*group_keys: str) -> DataFrame:
        return count_covered_minutes(
            direct_masks,
            filter_by_role(masks, SUPERVISION),
            ["client_contact_id"],
            group_keys,
        )

    return [
        count_by(_PROVIDER_KEY).selectExpr(
            _PROVIDER_KEY,
            "minutes AS distinct_direct",
            "covered_minutes AS distinct_supervised",
        ),
        count_by(
            _PROVIDER_KEY, "direct_start", "direct_end", "direct_service_location_name"
        ).selectExpr(_PROVIDER_KEY, "covered_minutes AS covered_sessions"),
    ]


def _compute_account_metrics(
    sessions: DataFrame, pairs: DataFrame, clients: DataFrame, staff: DataFrame
) -> DataFrame:
    """Sum billed and overlap minutes per client, provider and location, as in the detail table."""
    minutes = coalesce_zero(entry_minutes())
    billed = (
        filter_by_role(sessions, DIRECT)
        .withColumns(
            {
                "billed_direct": minutes,
                "plausible_direct": when(is_plausible_duration(minutes), minutes),
            }
        )
        .withColumnsRenamed(COLUMN_ALIASES_BY_ROLE[DIRECT])
        .select(*_ACCOUNT_KEY, "billed_direct", "plausible_direct")
    )
    is_plausible = is_plausible_duration(
        minutes_between("direct_start", "direct_end")
    ) & is_plausible_duration(minutes_between("supervision_start", "supervision_end"))
    minutes_with_duplicates = expr("pair_count * overlap_minutes")
    pair_totals = (
        pairs.groupBy("client_contact_id", *PAIR_KEY)
        .agg(
            sum_where(is_plausible, "overlap_minutes").alias("single_pairs"),
            sum_where(is_plausible, minutes_with_duplicates).alias("plausible_pairs"),
            F.sum(minutes_with_duplicates).alias("all_pairs"),
        )
        .withColumn("rounded_pairs", _apply_hour_rounding("all_pairs"))
        .drop("supervisor_provider_id", "supervisor_service_location_name")
    )
    metrics = billed.unionByName(pair_totals, allowMissingColumns=True)
    metric_columns = [name for name in metrics.columns if name not in _ACCOUNT_KEY]
    accounts = metrics.groupBy(*_ACCOUNT_KEY).agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in metric_columns)
    )

    has_office = "int(client_office_location_name IS NOT NULL)"
    return (
        with_client(with_staff_record(accounts, staff, _PROVIDER_KEY), clients, "left")
        .withColumn("weighted_direct", expr("billed_direct * greatest(weight, 1)"))
        .withColumn("rounded_direct", _apply_hour_rounding("weighted_direct"))
        .selectExpr(
            _PROVIDER_KEY,
            *metric_columns,
            "weighted_direct",
            "rounded_direct",
            # Overlap beyond the billed time is reported as direct time too, because the negative
            # residual that would offset it is dropped.
            "greatest(rounded_pairs - rounded_direct, 0) AS excess_overlap",
            "least(excess_overlap, greatest(single_pairs - weighted_direct, 0))"
            " AS excess_of_single_pairs",
            f"{has_office} * (rounded_direct + excess_overlap) AS direct_with_office",
            f"{has_office} * rounded_pairs AS pairs_with_office",
        )
    )


def _compute_meeting_metrics(entries: DataFrame) -> DataFrame:
    """Sum meeting minutes per provider, treating identical start and end times as duplicates."""
    minutes = col("minutes")
    minutes_with_duplicates = minutes * col("count")
    return (
        filter_meeting_entries(entries)
        .groupBy("provider_contact_id", "service_start_time", "service_end_time")
        .count()
        .withColumn("minutes", entry_minutes())
        .groupBy(col("provider_contact_id").alias(_PROVIDER_KEY))
        .agg(
            sum_where(is_plausible_duration(minutes), minutes).alias(
                "distinct_meetings"
            ),
            sum_where(is_plausible_duration(minutes), minutes_with_duplicates).alias(
                "plausible_meetings"
            ),
            F.sum(minutes_with_duplicates).alias("all_meetings"),
        )
        .withColumn("rounded_meetings", _apply_hour_rounding("all_meetings"))
    )


def _compute_report_metrics(report: DataFrame) -> DataFrame:
    return report.selectExpr(
        _PROVIDER_KEY,
        f"direct_hours * {MINUTES_PER_HOUR} AS reported_direct",
        f"supervision_hours * {MINUTES_PER_HOUR} AS reported_overlap",
        f"bacb_supervision_hours * {MINUTES_PER_HOUR} AS reported_meetings",
    )


def _apply_hour_rounding(minutes_column: str) -> Column:
    """Convert minutes to hours rounded to two decimal places, then back to minutes."""
    return to_hours(minutes_column) * MINUTES_PER_HOUR


def _minutes_to_hours(minutes: Column) -> Column:
    return (minutes.cast("decimal(20,2)") / MINUTES_PER_HOUR).cast(_PRECISE_HOURS_TYPE)
