"""Batch job entry points. Each runs on a folder of tables and returns its saved output.

Without ``output_dir``, a job writes to a new folder inside the session's shared folder.
"""

from collections import ChainMap
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tandemhours import schemas
from tandemhours.jobs.backfill import backfill_months
from tandemhours.jobs.corrections import find_corrections
from tandemhours.jobs.daily import run_report
from tandemhours.jobs.extract import (
    run_extract,
    save_detail,
    save_meetings,
    extract_detail,
)
from tandemhours.jobs.landing import LandingZone, open_source, profile_sources
from tandemhours.jobs.lookup import LocationLookup
from tandemhours.jobs.merge import merge_runs, build_latest_report
from tandemhours.jobs.outputs import Outputs
from tandemhours.jobs.pulls import load_pulls, replay_pulls
from tandemhours.jobs.retention import RETENTION_DAYS, RawPullStore
from tandemhours.jobs.transform import transform
from tandemhours.periods import DEFAULT_QUARTER, DEFAULT_RUN_DATE, Period
from tandemhours.plans.entries import CLIENT_ROLES, select_entries
from tandemhours.plans.meetings import compute_meeting_hours
from tandemhours.plans.report import with_bands
from tandemhours.plans.runs import with_run_date
from tandemhours.revisions.queries import apply_billing_revisions
from tandemhours.rules import DEFAULT_RULES, MEETING
from tandemhours.sinks.sheets import Sheets
from tandemhours.sources.listing import list_files
from tandemhours.sources.pull_files import build_pull_calendar
from tandemhours.sources.tables import Database, load_parquet_tables
from tandemhours.workspace import resolve_output_folder, scratch_scope


def daily_report_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the month-to-date report of supervised hours per provider and clinic."""
    outputs = Outputs(spark, resolve_output_folder(spark, output_dir))
    run_report(load_parquet_tables(spark, data_dir), outputs, run_date)
    return with_bands(outputs.reports.read([run_date]))


def audit_daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    limit: float = DEFAULT_RULES.high_hours_limit,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily report and return its dropped row counts and providers over the hours limit."""
    rules = replace(DEFAULT_RULES, high_hours_limit=limit)
    outputs = Outputs(spark, resolve_output_folder(spark, output_dir), rules=rules)
    run_report(load_parquet_tables(spark, data_dir), outputs, run_date)
    return outputs.findings(run_date)


def report_from_start_date(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = DEFAULT_QUARTER.start,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the report from ``start_date`` through the run date, e.g. for a quarter."""
    outputs = Outputs(spark, resolve_output_folder(spark, output_dir))
    run_report(load_parquet_tables(spark, data_dir), outputs, run_date, start_date)
    return outputs.reports.read([run_date])


def report_corrections(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Republish a report with billing revisions applied and list providers whose figures changed.

    If no sheets exist for the run date yet, the uncorrected report is published first.
    """
    tables = load_parquet_tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    outputs = Outputs(spark, folder)
    if run_date not in outputs.reports.sheets.dates():
        run_report(tables, outputs, run_date)
    corrected_tables = {
        "billing_entries": apply_billing_revisions(spark, data_dir, f"{folder}/billing")
    }
    run_report(ChainMap(corrected_tables, tables), outputs, run_date)
    return find_corrections(outputs.reports.sheets, run_date)


def extract_source_tables(
    spark: SparkSession, source: str | Database, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the source tables and return row, null and distinct counts per column."""
    landing = LandingZone(spark, resolve_output_folder(spark, output_dir))
    landing.land(open_source(spark, source))
    return profile_sources(landing.tables())


def extract_hours_detail(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_QUARTER,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Split billed time into direct-only, overlapped and supervision-only hours and save it."""
    tables = load_parquet_tables(spark, data_dir)
    outputs = Outputs(spark, resolve_output_folder(spark, output_dir))
    entries = select_entries(tables, CLIENT_ROLES, period)
    with scratch_scope():
        detail = extract_detail(entries, tables, run_date, outputs.rules)
        save_detail(detail, outputs, run_date, period)
    return outputs.detail.read([run_date]).drop("run_date")


def extract_meeting_hours(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_QUARTER,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute and save each provider's hours in supervision meetings without the client."""
    entries = select_entries(load_parquet_tables(spark, data_dir), [MEETING], period)
    outputs = Outputs(spark, resolve_output_folder(spark, output_dir))
    save_meetings(
        with_run_date(compute_meeting_hours(entries), run_date),
        outputs,
        run_date,
        period,
    )
    return outputs.meetings.read([run_date]).drop("run_date")


def resume_extract(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Resume the extract from the latest raw pull and return the detail with its date window."""
    tables = load_parquet_tables(spark, data_dir)
    outputs = Outputs(spark, resolve_output_folder(spark, output_dir))
    period = run_extract(
        tables, outputs, run_date, start_date, raw_files=tables["pull_lines"]
    )
    detail = outputs.detail.read([run_date]).drop("run_date")
    return detail.select(
        lit(period.start).alias("window_start"),
        lit(period.end).alias("window_end"),
        "*",
    )


def raw_pull_calendar(
    spark: SparkSession, data_dir: str, raw_folder: str | None = None
) -> DataFrame:
    """Return the dates with raw pulls, the gaps between them and the extract's resume date.

    File names come from ``pull_lines``, or from a recursive listing of ``raw_folder`` if given.
    """
    if raw_folder is None:
        return build_pull_calendar(load_parquet_tables(spark, data_dir)["pull_lines"])
    return build_pull_calendar(list_files(spark, raw_folder, recursive=True))


def transform_saved_pulls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each saved detail pull into direct and supervised hours per provider and clinic."""
    detail = load_parquet_tables(spark, data_dir)["detail_pulls"]
    return transform(detail, Outputs(spark, resolve_output_folder(spark, output_dir)))


def merge_saved_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a report from each saved summary, adding meeting hours and the supervised percentage."""
    tables = load_parquet_tables(spark, data_dir)
    outputs = Outputs(spark, resolve_output_folder(spark, output_dir))
    return merge_runs(tables["summary_archive"], tables["meeting_pulls"], outputs)


def monthly_report_backfill(
    spark: SparkSession,
    data_dir: str,
    month: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill one or all full calendar months and return every stored monthly report."""
    outputs = Outputs(spark, resolve_output_folder(spark, output_dir))
    return backfill_months(load_parquet_tables(spark, data_dir), outputs, month)


def clean_location_mapping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop duplicate and incomplete rows from the location lookup and save the result."""
    lookup = LocationLookup(
        spark, resolve_output_folder(spark, output_dir), schemas.LOCATION_MAPPING
    )
    lookup.check_out(load_parquet_tables(spark, data_dir)["location_mapping"])
    return lookup.clean()


def load_pull_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw CSV pulls and return the accepted, typed rows."""
    lines = load_parquet_tables(spark, data_dir)["pull_lines"]
    accepted, _ = load_pulls(
        lines, Outputs(spark, resolve_output_folder(spark, output_dir))
    )
    return accepted


def rejected_pull_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw CSV pulls and return the quarantined files and lines with rejection reasons."""
    lines = load_parquet_tables(spark, data_dir)["pull_lines"]
    _, quarantine = load_pulls(
        lines, Outputs(spark, resolve_output_folder(spark, output_dir))
    )
    return quarantine


def archive_expired_pulls(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    retention_days: int = RETENTION_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive expired raw pulls and return each file's storage tier and size."""
    pull_store = RawPullStore(spark, resolve_output_folder(spark, output_dir))
    pull_store.check_in(load_parquet_tables(spark, data_dir)["pull_lines"])
    pull_store.expire(run_date, retention_days)
    return pull_store.inventory()


def replay_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild past reports from the raw CSV pulls without accessing the billing database."""
    tables = load_parquet_tables(spark, data_dir)
    outputs = Outputs(spark, resolve_output_folder(spark, output_dir))
    return replay_pulls(tables["pull_lines"], tables["meeting_pulls"], outputs)


def export_report_by_clinic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the latest report as one sheet per clinic, least supervised providers first."""
    tables = load_parquet_tables(spark, data_dir)
    summaries = tables["summary_archive"]
    meetings = tables["meeting_pulls"]
    report, run_date = build_latest_report(
        summaries, meetings, if_none=DEFAULT_RUN_DATE
    )
    return Sheets(spark, resolve_output_folder(spark, output_dir)).write(
        report, run_date
    )
