"""Entry points for the revision jobs, each of which reads a directory of Parquet tables.

If ``output_dir`` is omitted, a job writes to a new directory under the session's shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tandemhours.functions.clock import start_of_day
from tandemhours.periods import DEFAULT_MONTH, DEFAULT_QUARTER, Period
from tandemhours.revisions.current import CurrentEntries
from tandemhours.revisions.history import entry_versions, compute_restatements
from tandemhours.revisions.refresh import OverlapStore
from tandemhours.sinks.table import PartitionedTable
from tandemhours.sources.tables import load_parquet_tables
from tandemhours.workspace import resolve_output_folder


def apply_billing_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late, corrected and voided billing entries into the stored table and return it."""
    tables = load_parquet_tables(spark, data_dir)
    current_entries = CurrentEntries(spark, resolve_output_folder(spark, output_dir))
    if not current_entries.exists():
        current_entries.store(tables["billing_entries"])
    current_entries.merge(tables["billing_revisions"])
    return current_entries.read()


def billing_entry_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the history table: every version of each entry with its validity period."""
    tables = load_parquet_tables(spark, data_dir)
    versions = entry_versions(tables["billing_entries"], tables["billing_revisions"])
    history = PartitionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/entry_history"
    )
    return history.write(versions).read()


def incremental_overlap_refresh(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_QUARTER,
    second_load_from: date = DEFAULT_MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the revisions in two incremental loads and return the refreshed overlap hours."""
    tables = load_parquet_tables(spark, data_dir)
    store = OverlapStore(
        spark, resolve_output_folder(spark, output_dir), tables, period
    )
    store.open()
    revisions = tables["billing_revisions"]
    is_first_load = revisions.revised_at < start_of_day(second_load_from)
    store.apply(revisions.filter(is_first_load))
    store.apply(revisions.filter(~is_first_load))
    return store.read()


def restated_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how late entries and corrections changed providers' direct time in closed months."""
    tables = load_parquet_tables(spark, data_dir)
    versions = entry_versions(tables["billing_entries"], tables["billing_revisions"])
    return compute_restatements(versions, tables["service_codes"])
