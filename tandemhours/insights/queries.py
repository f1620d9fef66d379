"""Entry points that run each analysis on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tandemhours.insights import clinics, estimates, networks, timeline, workload
from tandemhours.jobs.outputs import read_saved_runs
from tandemhours.periods import DEFAULT_QUARTER, Period
from tandemhours.plans.entries import ALL_ROLES, CLIENT_ROLES, select_entries
from tandemhours.plans.report import build_compliance_report
from tandemhours.plans.staff import build_staff_records
from tandemhours.rules import DIRECT
from tandemhours.sinks.table import PartitionedTable
from tandemhours.sources.tables import load_parquet_tables
from tandemhours.workspace import resolve_output_folder


def exact_supervision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the supervised percentage per provider and month from deduplicated minutes."""
    entries = select_entries(load_parquet_tables(spark, data_dir), CLIENT_ROLES)
    return timeline.compute_supervision_coverage(
        timeline.build_client_minute_masks(entries)
    )


def unsupervised_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unsupervised intervals within each direct session."""
    entries = select_entries(load_parquet_tables(spark, data_dir), CLIENT_ROLES)
    return timeline.find_unsupervised_segments(entries)


def provider_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entry pairs in which a provider billed overlapping direct time for two clients."""
    return timeline.find_double_bookings(
        select_entries(load_parquet_tables(spark, data_dir), [DIRECT])
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each office's daily peak of concurrent sessions and the supervision count at the peak."""
    tables = load_parquet_tables(spark, data_dir)
    return timeline.compute_peak_concurrency(
        select_entries(tables, CLIENT_ROLES), tables["therapy_clients"]
    )


def last_supervision_before_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the client's latest supervision before each direct session and the minutes elapsed."""
    entries = select_entries(load_parquet_tables(spark, data_dir), CLIENT_ROLES)
    return timeline.find_previous_supervision(entries)


def month_to_date_series(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_QUARTER
) -> DataFrame:
    """Compute daily month-to-date totals of direct, overlap and meeting minutes per provider."""
    tables = load_parquet_tables(spark, data_dir)
    entries = select_entries(tables, ALL_ROLES, period)
    return workload.compute_month_to_date_minutes(entries, tables["therapy_clients"])


def window_edge_losses(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_QUARTER
) -> DataFrame:
    """Sum the supervision that daily runs miss: on a month's last day or across two months."""
    tables = load_parquet_tables(spark, data_dir)
    entries = select_entries(tables, CLIENT_ROLES, period)
    return workload.compute_month_boundary_losses(entries, tables["therapy_clients"])


def supervisor_caseload(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_QUARTER
) -> DataFrame:
    """Compute each supervisor's monthly provider and client counts and most supervised provider."""
    tables = load_parquet_tables(spark, data_dir)
    entries = select_entries(tables, CLIENT_ROLES, period)
    return workload.compute_caseloads(entries, tables["therapy_clients"])


def hours_rollup(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_QUARTER
) -> DataFrame:
    """Aggregate billed time by office and month, with subtotals and a grand total."""
    tables = load_parquet_tables(spark, data_dir)
    entries = select_entries(tables, CLIENT_ROLES, period)
    return workload.rollup_by_office_month(entries, tables["therapy_clients"])


def clinic_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count report rows in each band and rows without meetings, per saved run and clinic."""
    tables = load_parquet_tables(spark, data_dir)
    return clinics.build_scorecard(
        build_compliance_report(tables["summary_archive"], tables["meeting_pulls"])
    )


def supervision_shortfall(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Rank each clinic's providers by the supervision still needed to reach the green band."""
    tables = load_parquet_tables(spark, data_dir)
    return clinics.rank_shortfalls(
        tables["summary_archive"], tables["meeting_pulls"], top
    )


def red_streaks(spark: SparkSession, data_dir: str, min_runs: int = 3) -> DataFrame:
    """Find providers who were in the red band for at least ``min_runs`` consecutive runs."""
    tables = load_parquet_tables(spark, data_dir)
    summaries = tables["summary_archive"]
    reports = build_compliance_report(summaries, tables["meeting_pulls"])
    return clinics.find_red_streaks(reports, summaries, min_runs)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each run against the previous one by provider and clinic, flagging reduced hours."""
    return clinics.diff_consecutive_runs(
        *read_saved_runs(spark, data_dir, "summary_archive")
    )


def allocate_meeting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each provider's meeting hours across their clinics to avoid double counting."""
    tables = load_parquet_tables(spark, data_dir)
    return clinics.shared_meeting_hours(
        tables["summary_archive"], tables["meeting_pulls"]
    )


def care_team_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of providers linked by shared clients."""
    return networks.find_care_teams(
        select_entries(load_parquet_tables(spark, data_dir), [DIRECT])
    )


def supervision_chains(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_QUARTER
) -> DataFrame:
    """Count the supervision hops between each provider and the nearest certified analyst."""
    tables = load_parquet_tables(spark, data_dir)
    entries = select_entries(tables, CLIENT_ROLES, period)
    return networks.find_supervision_chains(
        entries, tables["therapy_clients"], build_staff_records(tables)
    )


def approx_people_served(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write headcount sketches, then estimate client and provider counts per office and month."""
    tables = load_parquet_tables(spark, data_dir)
    sketches = estimates.build_headcount_sketches(
        tables["billing_entries"], tables["therapy_clients"]
    )
    table = PartitionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/people_sketches"
    )
    return estimates.estimate_headcounts(table.write(sketches).read())


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session duration quantiles per service code and month."""
    return estimates.estimate_duration_quantiles(
        load_parquet_tables(spark, data_dir)["billing_entries"]
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: catch-all clients, providers, codes and locations in billing entries."""
    return estimates.find_frequent_values(
        load_parquet_tables(spark, data_dir)["billing_entries"], share
    )


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of direct entries, stratified by office and month."""
    tables = load_parquet_tables(spark, data_dir)
    entries = select_entries(tables, [DIRECT])
    return estimates.stratified_sample(entries, tables["therapy_clients"], size, seed)
