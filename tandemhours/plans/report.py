"""Build the report by adding meeting hours, supervision percentage and status bands to the summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from tandemhours import schemas
from tandemhours.functions.columns import nulls_last
from tandemhours.functions.hours import (
    hours_or_zero,
    meeting_band,
    percent_band,
    supervision_percent,
    total_supervision,
    yes_no,
)
from tandemhours.functions.text import sheet_label
from tandemhours.operators.ordered import row_number, scan_groups
from tandemhours.plans.detail import build_hours_detail
from tandemhours.plans.meetings import compute_meeting_hours
from tandemhours.plans.summary import build_provider_summary
from tandemhours.rules import DEFAULT_RULES, Rules
from tandemhours.sources.tables import Tables

TOTAL_HOURS_COLUMNS = ("direct_hours", "total_supervision_hours")

# Sort by supervision percentage ascending. The remaining columns are tiebreakers.
_SHEET_ORDER = (
    "total_supervision_percent",
    "direct_provider_id",
    "direct_hours",
    "supervision_hours",
    "direct_provider_name",
)


def build_compliance_report(summary: DataFrame, meetings: DataFrame) -> DataFrame:
    """Build one report row per summary row, keeping extra summary columns before the percentage.

    A provider's total meeting hours are repeated on each of their rows in that run. Meetings of
    providers with no summary row are omitted.
    """
    schema_cols = [
        name
        for name in schemas.with_run_date_field(schemas.SUMMARY).names
        if name in summary.columns
    ]
    extra_cols = [f"`{name}`" for name in summary.columns if name not in schema_cols]
    total_hours = total_supervision("supervision_hours", "bacb_supervision_hours")
    return with_meetings(summary, meetings).select(
        *schema_cols,
        yes_no("bacb_supervision_codes_binary").alias(
            "bacb_supervision_codes_occurred"
        ),
        hours_or_zero("bacb_supervision_hours").alias("bacb_supervision_hours"),
        total_hours.alias("total_supervision_hours"),
        *extra_cols,
        supervision_percent(total_hours, "direct_hours").alias(
            "total_supervision_percent"
        ),
    )


def build_report_from_entries(
    entries: DataFrame, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the report end to end from labelled entries that have a ``run_date`` column."""
    detail = build_hours_detail(entries, tables, rules, per=["run_date"])
    meetings = compute_meeting_hours(entries, per=["run_date"])
    return build_compliance_report(build_provider_summary(detail, rules), meetings)


def with_meetings(df: DataFrame, meetings: DataFrame) -> DataFrame:
    """Left-join the meeting flag and hours on run date and provider; null if unmatched."""
    provider_meetings = meetings.selectExpr(
        "run_date",
        "provider_contact_id AS direct_provider_id",
        "bacb_supervision_codes_binary",
        "bacb_supervision_hours",
    )
    return df.join(provider_meetings, ["run_date", "direct_provider_id"], "left")


def find_unreported_meetings(summaries: DataFrame, meetings: DataFrame) -> DataFrame:
    """Return meetings with no matching summary row, flagging whether their run has any summary."""
    reported_keys = summaries.selectExpr(
        "run_date", "direct_provider_id AS provider_contact_id"
    )
    # There is at most one run per day, so this is small enough to broadcast.
    runs = summaries.select("run_date", lit(True).alias("run_has_summary")).distinct()
    return (
        meetings.join(reported_keys.distinct(), reported_keys.columns, "left_anti")
        .join(broadcast(runs), "run_date", "left")
        .fillna({"run_has_summary": False})
    )


def with_bands(report: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the ``percent_band`` and ``meeting_band`` status columns."""
    return report.withColumns(
        {
            "percent_band": percent_band("total_supervision_percent", rules),
            "meeting_band": meeting_band("bacb_supervision_codes_occurred"),
        }
    )


def build_clinic_sheets(report: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return rows that have a clinic, with ``sheet_label`` and ``row_position`` within the sheet."""
    numbered = _with_row_position(
        report.filter("clinic IS NOT NULL"), ["run_date", "clinic"], rules
    )
    return numbered.select(sheet_label("clinic").alias("sheet_label"), "*")


def build_flat_sheet(report: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return all report rows, with ``row_position`` numbered within each run."""
    return _with_row_position(report, ["run_date"], rules)


def _with_row_position(
    report: DataFrame, partition_cols: list[str], rules: Rules
) -> DataFrame:
    order_by = nulls_last(*_SHEET_ORDER)
    numbered = scan_groups(
        report, partition_cols, order_by, {"row_position": row_number()}, has_ties=True
    )
    columns = (f"`{name}`" for name in report.columns)
    return with_bands(numbered.select("row_position", *columns), rules)


def count_clinic_rows(report: DataFrame) -> DataFrame:
    """Count rows per run and clinic as ``row_count``, excluding null clinics."""
    clinic_rows = report.filter("clinic IS NOT NULL")
    return clinic_rows.groupBy("run_date", "clinic").agg(count("*").alias("row_count"))


def compute_clinic_totals(report: DataFrame) -> DataFrame:
    """Compute ``row_count`` and total hours per run and clinic, grouping missing clinics as null."""
    clinic = col("clinic") if "clinic" in report.columns else lit(None).cast("string")
    return report.groupBy("run_date", clinic.alias("clinic")).agg(
        count("*").alias("row_count"),
        *(
            F.sum(name).cast(schemas.TOTAL_HOURS).alias(name)
            for name in TOTAL_HOURS_COLUMNS
        ),
    )
