"""Standalone queries that run each report step against a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tandemhours.periods import DEFAULT_QUARTER, Period
from tandemhours.plans import detail, locations, overlap, report, staff, summary
from tandemhours.plans.entries import CLIENT_ROLES, enrich_entries, select_entries
from tandemhours.rules import DIRECT, OVERLAP_ROW, SUPERVISION
from tandemhours.sources.tables import load_parquet_tables


def base_entries(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_QUARTER
) -> DataFrame:
    """Return a period's direct and supervision entries with role, client, location and duration."""
    tables = load_parquet_tables(spark, data_dir)
    return enrich_entries(
        select_entries(tables, CLIENT_ROLES, period), tables["therapy_clients"]
    )


def overlap_pairs(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_QUARTER
) -> DataFrame:
    """Return all pairs of overlapping direct and supervision entries for the same client."""
    tables = load_parquet_tables(spark, data_dir)
    entries = select_entries(tables, CLIENT_ROLES, period)
    return overlap.find_overlapping_entries(entries, tables["therapy_clients"])


def overlap_by_pair(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_QUARTER
) -> DataFrame:
    """Return overlap hours per client, provider, supervisor and location pair."""
    tables = load_parquet_tables(spark, data_dir)
    entries = select_entries(tables, CLIENT_ROLES, period)
    return overlap.overlap_hours(entries, tables["therapy_clients"])


def provider_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each billing provider's employment record counts and the resulting hours weight."""
    tables = load_parquet_tables(spark, data_dir)
    providers = staff.get_billing_providers(tables["billing_entries"])
    return staff.with_staff_record(
        providers, staff.build_staff_records(tables), "provider_contact_id"
    )


def direct_totals(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_QUARTER
) -> DataFrame:
    """Return weighted minutes of deduplicated direct sessions per client, provider and location."""
    tables = load_parquet_tables(spark, data_dir)
    entries = select_entries(tables, [DIRECT], period)
    totals = detail.compute_billed_totals(entries, tables["therapy_clients"], DIRECT)
    return detail.apply_weights(totals, staff.build_staff_records(tables)).select(
        *totals.columns
    )


def supervision_totals(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_QUARTER
) -> DataFrame:
    """Return billed supervision minutes per client, supervisor and location."""
    tables = load_parquet_tables(spark, data_dir)
    entries = select_entries(tables, [SUPERVISION], period)
    return detail.compute_billed_totals(entries, tables["therapy_clients"], SUPERVISION)


def direct_residual(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_QUARTER
) -> DataFrame:
    """Return unsupervised direct hours per client, provider and location."""
    tables = load_parquet_tables(spark, data_dir)
    accounts = detail.aggregate_accounts(select_entries(tables, CLIENT_ROLES, period))
    return detail.compute_direct_residuals(
        accounts, tables["therapy_clients"], staff.build_staff_records(tables)
    )


def supervision_residual(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_QUARTER
) -> DataFrame:
    """Return supervision hours with no direct overlap, per client, supervisor and location."""
    tables = load_parquet_tables(spark, data_dir)
    accounts = detail.aggregate_accounts(select_entries(tables, CLIENT_ROLES, period))
    return detail.compute_supervision_residuals(accounts, tables["therapy_clients"])


def dedup_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the saved detail and merge rows with duplicate keys."""
    return summary.merge_duplicates(
        load_parquet_tables(spark, data_dir)["detail_pulls"]
    )


def supervisor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved run's supervisor names, which are excluded from that run's report."""
    return summary.supervisor_names(dedup_detail(spark, data_dir))


def drop_supervisors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved detail, excluding rows whose direct provider is also a supervisor."""
    return summary.exclude_supervisors(
        load_parquet_tables(spark, data_dir)["detail_pulls"]
    )


def collapse_supervisors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate saved overlap by provider, client and location: max direct, summed supervision."""
    collapsed = summary.collapse_supervisors(
        load_parquet_tables(spark, data_dir)["detail_pulls"]
    )
    overlaps = collapsed.filter(collapsed.row_type == OVERLAP_ROW).drop(
        "row_type", "location_rank"
    )
    return overlaps.dropna(subset=["client_office_location_name"])


def provider_office_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the saved detail by provider and raw office name."""
    office_hours = summary.compute_office_hours(
        load_parquet_tables(spark, data_dir)["detail_pulls"]
    )
    return office_hours.drop("direct_provider_name")


def clean_clinic_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw office and service location to the cleaned name shown in reports."""
    tables = load_parquet_tables(spark, data_dir)
    return locations.build_clinic_name_map(
        tables["therapy_clients"], tables["billing_entries"]
    )


def clinic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows on each clinic's sheet for every saved run."""
    return report.count_clinic_rows(
        load_parquet_tables(spark, data_dir)["summary_archive"]
    )


def unreported_meeting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return saved meeting hours that are unreported because the provider has no summary row."""
    tables = load_parquet_tables(spark, data_dir)
    return report.find_unreported_meetings(
        tables["summary_archive"], tables["meeting_pulls"]
    )


def stale_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs with multiple names and names with multiple IDs in the cleaned location lookup."""
    return locations.find_lookup_conflicts(
        load_parquet_tables(spark, data_dir)["location_mapping"]
    )
