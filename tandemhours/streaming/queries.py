"""Entry points that replay historical tables through a streaming job and return its final result.

If ``output_dir`` is omitted, a job writes to a new subfolder of the session's shared folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tandemhours.periods import DEFAULT_RUN_DATE
from tandemhours.sources.tables import load_parquet_tables
from tandemhours.streaming.high_hours import HighHoursAlerts
from tandemhours.streaming.ingest import SessionIngest
from tandemhours.streaming.meetings import MeetingTotals
from tandemhours.streaming.overlap import OverlapMatcher
from tandemhours.streaming.report import LiveReport
from tandemhours.streaming.revisions import RevisionUpsert
from tandemhours.streaming.work_blocks import WorkBlocks
from tandemhours.workspace import resolve_output_folder


def stream_billing_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate timely direct and supervision sessions."""
    tables = load_parquet_tables(spark, data_dir)
    job = SessionIngest(spark, resolve_output_folder(spark, output_dir), tables)
    return job.replay(tables["billing_entries"])


def stream_overlap_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match overlapping direct and supervision entries as they arrive."""
    tables = load_parquet_tables(spark, data_dir)
    job = OverlapMatcher(spark, resolve_output_folder(spark, output_dir), tables)
    return job.replay(tables["billing_entries"])


def stream_meeting_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate monthly meeting hours per provider."""
    tables = load_parquet_tables(spark, data_dir)
    job = MeetingTotals(spark, resolve_output_folder(spark, output_dir), tables)
    return job.replay(tables["billing_entries"])


def stream_revision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming revisions, keeping the latest one for each revised entry."""
    tables = load_parquet_tables(spark, data_dir)
    job = RevisionUpsert(spark, resolve_output_folder(spark, output_dir), tables)
    return job.replay(tables["billing_revisions"])


def stream_daily_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Republish the month-to-date report as entries arrive."""
    tables = load_parquet_tables(spark, data_dir)
    job = LiveReport(
        spark, resolve_output_folder(spark, output_dir), tables, run_date=run_date
    )
    return job.replay(tables["billing_entries"])


def stream_work_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge each provider's sessions into continuous work blocks."""
    tables = load_parquet_tables(spark, data_dir)
    job = WorkBlocks(spark, resolve_output_folder(spark, output_dir), tables)
    return job.replay(tables["billing_entries"])


def stream_high_hours_alert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the entry at which each provider's monthly direct time first exceeds the threshold."""
    tables = load_parquet_tables(spark, data_dir)
    job = HighHoursAlerts(spark, resolve_output_folder(spark, output_dir), tables)
    return job.replay(tables["billing_entries"])
