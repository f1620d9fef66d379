"""Clinic and provider metrics over time, computed from saved summaries and reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    greatest,
    isnull,
    least,
    row_number,
    when,
)

from tandemhours.functions.columns import sum_where
from tandemhours.functions.hours import decimal_lit, hours_or_zero, percent_band
from tandemhours.plans.report import with_meetings
from tandemhours.plans.runs import compare_with_previous_run, build_run_calendar
from tandemhours.rules import DEFAULT_RULES, Rules
from tandemhours.schemas import HOURS, TOTAL_HOURS

_CLINIC_KEYS = ("run_date", "clinic")


def build_scorecard(reports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute band counts, no-meeting counts and the exact median percentage per run and clinic.

    The median is computed from a histogram of the percentages. They have two decimal places, so
    the histogram stays small even for the largest clinic.
    """
    percent = col("percent")
    band = percent_band("percent", rules)
    clinic_window = Window.partitionBy(*_CLINIC_KEYS)
    rated_count = F.sum(when(percent.isNotNull(), col("rows")))
    median_low = F.min(when(expr("2 * rated_so_far >= rated"), percent))
    median_high = F.min(when(expr("2 * rated_so_far > rated"), percent))
    return (
        reports.filter("clinic IS NOT NULL")
        .groupBy(*_CLINIC_KEYS, col("total_supervision_percent").alias("percent"))
        .agg(
            count("*").alias("rows"),
            expr("count_if(bacb_supervision_codes_occurred = 'No') AS without_meeting"),
        )
        .withColumns(
            {
                "rated": rated_count.over(clinic_window),
                "rated_so_far": rated_count.over(clinic_window.orderBy(percent)),
            }
        )
        .groupBy(*_CLINIC_KEYS)
        .agg(
            F.sum("rows").alias("row_count"),
            *(
                sum_where(band == band_name, "rows").alias(f"{band_name}_rows")
                for band_name in ("red", "yellow", "green")
            ),
            sum_where(percent.isNull(), "rows").alias("unrated_rows"),
            F.sum("without_meeting").alias("no_meeting_rows"),
            ((median_low + median_high) / 2).alias("median_percent"),
        )
    )


def rank_shortfalls(
    summaries: DataFrame,
    meetings: DataFrame,
    top_n: int = 10,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each clinic's ``top_n`` providers by supervision hours needed for the green band."""
    total_hours = col("supervision_hours") + hours_or_zero("bacb_supervision_hours")
    target_hours = (
        col("direct_hours") * decimal_lit(rules.green_from) * decimal_lit(0.01)
    )
    rank_window = Window.partitionBy(*_CLINIC_KEYS).orderBy(
        desc("needed_hours"), "direct_provider_id"
    )
    # Spark also applies the rank limit before the shuffle, so no task processes an entire clinic.
    return (
        with_meetings(_aggregate_provider_clinic_hours(summaries), meetings)
        .withColumn(
            "needed_hours", ceil(target_hours - total_hours, 2).cast(TOTAL_HOURS)
        )
        .filter("needed_hours > 0")
        .withColumn("shortfall_rank", row_number().over(rank_window))
        .filter(col("shortfall_rank") <= top_n)
        .select(
            *_CLINIC_KEYS,
            col("shortfall_rank").cast("bigint"),
            "direct_provider_id",
            "direct_hours",
            total_hours.cast(TOTAL_HOURS).alias("total_supervision_hours"),
            "needed_hours",
        )
    )


def shared_meeting_hours(summaries: DataFrame, meetings: DataFrame) -> DataFrame:
    """Allocate each provider's meeting hours across their clinics in proportion to direct hours.

    Uses the largest remainder method on whole hundredths of an hour, so the allocations sum
    exactly to the total.
    """
    provider_window = Window.partitionBy("run_date", "direct_provider_id")
    numerator = expr("hundredths * direct_hours")
    unallocated = col("hundredths") - F.sum("share").over(provider_window)
    remainder_rank = row_number().over(
        provider_window.orderBy(desc("remainder"), "clinic")
    )
    allocated = (
        col("share") + (remainder_rank <= unallocated).cast("int")
    ) * decimal_lit(0.01)
    return (
        with_meetings(_aggregate_provider_clinic_hours(summaries), meetings)
        .filter("bacb_supervision_hours > 0")
        .withColumn(
            "hundredths", expr("CAST(bacb_supervision_hours * 100 AS decimal(10,0))")
        )
        .withColumns(
            {
                "claim": numerator,
                "all_direct": F.sum("direct_hours").over(provider_window),
            }
        )
        .selectExpr(
            "*", "claim div all_direct AS share", "claim % all_direct AS remainder"
        )
        .select(
            "run_date",
            "direct_provider_id",
            "clinic",
            "direct_hours",
            allocated.cast(HOURS).alias("allocated_hours"),
        )
    )


def find_red_streaks(
    reports: DataFrame, runs: DataFrame, min_runs: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find streaks of at least ``min_runs`` consecutive runs in which a provider had a red row.

    ``runs`` can be any DataFrame whose ``run_date`` values define the set of runs.
    """
    # Gaps and islands: run_no minus the provider's red run number is constant within a streak.
    red_run_no = row_number().over(
        Window.partitionBy("direct_provider_id").orderBy("run_no")
    )
    return (
        reports.filter(percent_band("total_supervision_percent", rules) == "red")
        .join(broadcast(build_run_calendar(runs)), "run_date")
        .groupBy("direct_provider_id", "run_no")
        .agg(
            F.max("run_date").alias("run_date"),
            F.max("next_run_date").alias("next_run_date"),
        )
        .withColumn("streak", col("run_no") - red_run_no)
        .groupBy("direct_provider_id", "streak")
        .agg(
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
            count("*").alias("run_count"),
            bool_or(isnull("next_run_date")).alias("is_open"),
        )
        .filter(col("run_count") >= min_runs)
        .drop("streak")
    )


def diff_consecutive_runs(summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the change type and hour deltas for each provider and clinic changed between runs."""

    def compute_delta(column: str) -> Column:
        return (hours_or_zero(column) - hours_or_zero(f"previous_{column}")).cast(
            TOTAL_HOURS
        )

    direct_delta = compute_delta("direct")
    supervision_delta = compute_delta("supervision")
    change_kind = (
        when(isnull("previous_direct"), "added")
        .when(isnull("direct"), "removed")
        .when(least(direct_delta, supervision_delta) < 0, "reduced")
        .when(greatest(direct_delta, supervision_delta) > 0, "increased")
    )
    keys = ["clinic", "direct_provider_id"]
    totals = {
        "direct": _sum_hours("direct_hours"),
        "supervision": _sum_hours("supervision_hours"),
    }
    return (
        compare_with_previous_run(summaries, runs, keys, **totals)
        .select(
            "run_date",
            *keys,
            change_kind.alias("change_kind"),
            direct_delta.alias("direct_change"),
            supervision_delta.alias("supervision_change"),
        )
        .filter("change_kind IS NOT NULL")
    )


def _aggregate_provider_clinic_hours(summaries: DataFrame) -> DataFrame:
    """Sum hours by run, clinic and provider, keeping groups with positive direct hours."""
    return (
        summaries.filter("clinic IS NOT NULL")
        .groupBy(*_CLINIC_KEYS, "direct_provider_id")
        .agg(
            *(
                _sum_hours(name).alias(name)
                for name in ("direct_hours", "supervision_hours")
            )
        )
        .filter("direct_hours > 0")
    )


def _sum_hours(column: str) -> Column:
    return F.sum(hours_or_zero(column)).cast(TOTAL_HOURS)
