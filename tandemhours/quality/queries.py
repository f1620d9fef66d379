"""Entry points that run each data quality check on a folder of tables.

If ``output_dir`` is omitted, checks that save their findings write to a new folder inside the
session's shared folder. Checks of saved runs also accept the daily job's output folder as input.
"""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tandemhours.jobs.outputs import read_saved_runs
from tandemhours.periods import DEFAULT_QUARTER, DEFAULT_RUN_DATE, Period
from tandemhours.plans.entries import ALL_ROLES, CLIENT_ROLES, select_entries
from tandemhours.plans.report import build_report_from_entries
from tandemhours.plans.runs import with_run_date
from tandemhours.plans.staff import build_staff_records
from tandemhours.plans.summary import high_hours, roll_up
from tandemhours.quality import billing, names, runs
from tandemhours.quality.lineage import trace_entries
from tandemhours.quality.pulls import PullValidationResult
from tandemhours.quality.reconciliation import reconcile
from tandemhours.quality.report_gap import explain_gap
from tandemhours.quality.validation import EntryValidator
from tandemhours.rules import DEFAULT_RULES
from tandemhours.sinks.table import PartitionedTable, get_partition_values
from tandemhours.sources.tables import load_parquet_tables
from tandemhours.workspace import resolve_output_folder, scratch_scope

# The days of the default quarter that have a complete baseline lookback window.
_DAYS_WITH_BASELINE = Period(
    DEFAULT_QUARTER.start + timedelta(weeks=billing.BASELINE_WEEKS), DEFAULT_QUARTER.end
)


def stage_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return per-run counts of the rows that each transform step removed or changed."""
    table = PartitionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/transform_metrics"
    )
    detail, run_dates = read_saved_runs(spark, data_dir, "detail_pulls")
    with scratch_scope():
        deduplicated = runs.merge_counting(detail)
        table.write(
            runs.compute_transform_metrics(
                deduplicated, roll_up(deduplicated), run_dates
            )
        )
    return table.read()


def high_hours_exceptions(
    spark: SparkSession,
    data_dir: str,
    limit: float = DEFAULT_RULES.high_hours_limit,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the summary rows whose direct hours exceed ``limit``."""
    summaries = load_parquet_tables(spark, data_dir)["summary_archive"]
    exceptions = high_hours(summaries, replace(DEFAULT_RULES, high_hours_limit=limit))
    table = PartitionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/high_hours_exceptions"
    )
    return table.write(exceptions).read()


def validate_billing_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine entries with missing values, unknown IDs or invalid times, recording the reason."""
    return EntryValidator(spark, resolve_output_folder(spark, output_dir)).run(
        load_parquet_tables(spark, data_dir)
    )


def validate_saved_pulls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return saved detail rows whose hours the transform would drop or miscount, with the reason."""
    detail, run_dates = read_saved_runs(spark, data_dir, "detail_pulls")
    validation = PullValidationResult(spark, resolve_output_folder(spark, output_dir))
    return validation.run(detail, get_partition_values(run_dates, "run_date"))


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate billing entries, which inflate overlap and meeting hours."""
    tables = load_parquet_tables(spark, data_dir)
    return billing.find_duplicate_entries(
        tables["billing_entries"], tables["service_codes"]
    )


def reconcile_report_to_source(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Reconcile each provider's direct hours in the daily report with their billed hours."""
    tables = load_parquet_tables(spark, data_dir)
    entries = select_entries(tables, CLIENT_ROLES, Period.month_to_date(run_date))
    report = build_report_from_entries(with_run_date(entries, run_date), tables)
    return reconcile(report, entries, tables["therapy_clients"])


def explain_report_gap(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Break down the difference between each provider's exact and reported hours by cause."""
    tables = load_parquet_tables(spark, data_dir)
    entries = select_entries(tables, ALL_ROLES, Period.month_to_date(run_date))
    report = build_report_from_entries(with_run_date(entries, run_date), tables)
    return explain_gap(
        report, entries, tables["therapy_clients"], build_staff_records(tables)
    )


def trace_entries_to_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Map each billing entry to its daily report rows, or to the reason it was excluded."""
    return trace_entries(load_parquet_tables(spark, data_dir), run_date)


def row_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts per clinic across runs and flag runs that look incomplete."""
    return runs.compute_clinic_row_drift(
        *read_saved_runs(spark, data_dir, "summary_archive")
    )


def run_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of the latest report on each day, and whether it was stale."""
    return runs.compute_freshness(*read_saved_runs(spark, data_dir, "summary_archive"))


def late_entry_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entry lag per office and month, and count entries that miss the month's last report."""
    tables = load_parquet_tables(spark, data_dir)
    return billing.compute_entry_lag(
        tables["billing_entries"], tables["therapy_clients"]
    )


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, period: Period = _DAYS_WITH_BASELINE
) -> DataFrame:
    """Return daily entry counts per office, flagging anomalies against the weekday baseline."""
    tables = load_parquet_tables(spark, data_dir)
    return billing.detect_volume_anomalies(
        tables["billing_entries"], tables["therapy_clients"], period
    )


def service_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service code's role and volume, to surface time billed under unrecognised codes."""
    tables = load_parquet_tables(spark, data_dir)
    return billing.compute_code_coverage(
        tables["billing_entries"], tables["service_codes"]
    )


def namesake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts who share a name, which the report's name-based joins cannot distinguish."""
    tables = load_parquet_tables(spark, data_dir)
    return names.find_duplicate_names(
        tables["contacts"], select_entries(tables, CLIENT_ROLES)
    )


def employee_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate employment records for contacts that may be unmatched because of a typo."""
    tables = load_parquet_tables(spark, data_dir)
    return names.find_near_matches(tables["contacts"], tables["employees"])
