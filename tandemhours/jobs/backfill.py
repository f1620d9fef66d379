"""Backfill reports for full calendar months, including the month-end days that daily runs miss."""

from datetime import date

from pyspark.sql import DataFrame

from tandemhours.functions.clock import month_of
from tandemhours.jobs.outputs import Outputs
from tandemhours.periods import Period
from tandemhours.plans.entries import ALL_ROLES, select_entries
from tandemhours.plans.report import build_report_from_entries
from tandemhours.sinks.table import PartitionedTable
from tandemhours.sources.tables import Tables
from tandemhours.workspace import scratch_scope


def backfill_months(
    tables: Tables, outputs: Outputs, month: date | None = None
) -> DataFrame:
    """Rebuild the report for ``month`` (default: all months) and return all stored monthly reports.

    All months share one query plan, each with its own ``run_date``, to avoid rescanning the entries
    per month. Rebuilding one month overwrites only that partition, even if the result is empty.
    """
    period = None if month is None else Period.whole_month(month)
    entries = (
        select_entries(tables, ALL_ROLES, period, outputs.rules)
        .filter("service_end_time IS NOT NULL")
        .withColumn("run_date", month_of("service_end_time"))
    )
    table = PartitionedTable(
        outputs.spark, outputs.folder / "monthly_report", "month_start"
    )
    with scratch_scope():
        reports = build_report_from_entries(entries, tables, outputs.rules)
        table.write(
            reports.withColumnRenamed("run_date", "month_start").hint(
                "rebalance", "month_start"
            ),
            replace=None if period is None else [period.start],
        )
    return table.read()
