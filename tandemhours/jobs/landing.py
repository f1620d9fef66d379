"""Full snapshot of the source tables, which keeps report queries off the billing database."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tandemhours import schemas
from tandemhours.files import Folder
from tandemhours.plans.entries import with_end_month
from tandemhours.session import settings, run_concurrently
from tandemhours.sinks.table import PartitionedTable
from tandemhours.sinks.writing import CONCURRENT_WRITER_CONF
from tandemhours.sources.tables import (
    ValidatedTables,
    Database,
    Tables,
    load_parquet_tables,
)


class LandingZone:
    """Source table snapshot. Entries are partitioned by month, so a daily run reads one month."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def land(self, source: Tables) -> None:
        """Copy the report's source tables in full and unchanged, replacing any previous snapshot.

        All tables are validated before any is written, and all are staged before any is committed.
        """
        tables = {name: source[name] for name in schemas.REPORT_SOURCE_TABLES}
        tables["billing_entries"] = with_end_month(tables["billing_entries"])
        copy_tasks = (
            partial(self._table(name).stage, df) for name, df in tables.items()
        )
        with settings(self._spark, CONCURRENT_WRITER_CONF):
            staged_writes = run_concurrently(self._spark, *copy_tasks)
        for staged_write in staged_writes:
            staged_write.commit()

    def exists(self) -> bool:
        """Return whether the folder contains a snapshot."""
        return self._table(schemas.REPORT_SOURCE_TABLES[0]).exists()

    def tables(self) -> Tables:
        """Return the snapshot as source tables for any job."""
        return ValidatedTables(
            lambda name: self._table(name).read(), keep=[schemas.END_MONTH_COLUMN]
        )

    def _table(self, name: str) -> PartitionedTable:
        partition_by = schemas.END_MONTH_COLUMN if name == "billing_entries" else None
        return PartitionedTable(self._spark, self._folder / name, partition_by)


def open_source(spark: SparkSession, source: str | Database) -> Tables:
    """Open the source tables from a database, a landing zone or a folder of Parquet tables."""
    if isinstance(source, Database):
        return source.tables(spark)
    landing = LandingZone(spark, source)
    return landing.tables() if landing.exists() else load_parquet_tables(spark, source)


def profile_sources(tables: Tables) -> DataFrame:
    """Return row, null and exact distinct counts per source column, for verifying a snapshot."""
    return reduce(
        DataFrame.union,
        (_profile_table(tables, name) for name in schemas.REPORT_SOURCE_TABLES),
    )


def _profile_table(tables: Tables, name: str) -> DataFrame:
    """Profile columns separately, so each task holds one column's values in narrow rows."""
    df = tables[name]
    column_profiles = (
        df.groupBy(column)
        .count()
        .selectExpr(
            f"'{name}' AS table_name",
            f"'{column}' AS column_name",
            "coalesce(sum(count), 0) AS row_count",
            f"coalesce(sum(count) FILTER (WHERE {column} IS NULL), 0) AS null_count",
            f"count({column}) AS distinct_count",
        )
        for column in schemas.TABLE_SCHEMAS[name].names
        if column in df.columns
    )
    return reduce(DataFrame.union, column_profiles)
