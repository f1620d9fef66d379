"""Retention for raw pulls: keep them for a fixed period, then move them to an archive.

``RawPullStore`` handles a folder of dated external files, and ``PullArchive`` handles the daily
job's own output folder. Both commit to the archive before removing the originals, so an
interrupted run is safe to retry. Nothing is written when there is nothing to do.
"""

import json
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    length,
    lit,
    struct,
    xxhash64,
)

from tandemhours.errors import IncompleteCopyError
from tandemhours.files import Folder, OutputFolder
from tandemhours.functions.columns import coalesce_zero
from tandemhours.jobs.outputs import Outputs
from tandemhours.periods import period_to_fields
from tandemhours.plans.runs import create_run_dates_df
from tandemhours.schemas import TOTAL_HOURS
from tandemhours.session import run_concurrently
from tandemhours.sinks.csv_table import DatePartitionedCsv
from tandemhours.sinks.table import (
    PartitionedTable,
    partition_text,
    get_partition_values,
)
from tandemhours.sinks.upsert import stage_upsert
from tandemhours.sources.pull_files import extract_file_date
from tandemhours.workspace import materialize, materialize_counted, scratch_scope

RETENTION_DAYS = 90

# SQL expressions for the provider ID, direct hours and supervision hours in each dataset.
_METRIC_COLUMNS = {
    "detail": ("direct_provider_id", "direct_hours", "supervision_hours"),
    "meetings": ("provider_contact_id", "NULL", "bacb_supervision_hours"),
    "summary": ("direct_provider_id", "direct_hours", "supervision_hours"),
    "report": ("direct_provider_id", "direct_hours", "supervision_hours"),
}


def find_expired_dates(
    dates: Sequence[str], as_of_date: date, retention_days: int
) -> list[str]:
    """Return the dates more than ``retention_days`` before ``as_of_date``.

    The latest date in ``dates`` never expires, because the extract resumes from it.
    """
    if retention_days < 0:
        raise ValueError("The days to keep must not be negative")
    cutoff_date = str(as_of_date - timedelta(days=retention_days))
    return [pull_date for pull_date in sorted(dates)[:-1] if pull_date < cutoff_date]


def compute_checksums(df: DataFrame, *keys: str) -> DataFrame:
    """Compute an order-independent ``checksum`` over the rows of each key."""
    return df.groupBy(*keys).agg(struct(*_checksum_aggregates(df)).alias("checksum"))


def _checksum_aggregates(df: DataFrame) -> list[Column]:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*(expr for name in df.columns for expr in (isnull(name), name)))
    return [
        count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(38,0)")).alias("hashes"),
    ]


class RawPullStore:
    """A working copy of the raw folder and its archive, as numbered lines partitioned by file date.

    Expiry moves whole partitions, so only the expired files are read and written.
    """

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self.raw = PartitionedTable(spark, folder / "raw_pulls", "file_date")
        self.archive = PartitionedTable(spark, folder / "archived_pulls", "file_date")

    def check_in(self, lines: DataFrame) -> None:
        """Upsert new and changed files into the working copy, keyed by file name."""
        dated_lines = lines.withColumn(
            "file_date", extract_file_date().try_cast("date")
        )
        _shelve(dated_lines, self.raw, also_held_in=[self.archive])

    def expire(self, run_date: date, retention_days: int = RETENTION_DAYS) -> None:
        """Archive the files that have expired as of ``run_date``. Undated files never expire."""
        file_dates = [
            partition
            for partition in self.raw.partitions()
            if partition != partition_text(None)
        ]
        if expired_dates := find_expired_dates(file_dates, run_date, retention_days):
            lines = self.raw.read(expired_dates)
            _shelve(lines, self.archive)
            self.raw.write(lines.limit(0), replace=[], drop=expired_dates)

    def inventory(self) -> DataFrame:
        """Return each file's date, storage tier (``shelf``), line count and character count."""
        lines = self.raw.read().withColumn("shelf", lit("raw"))
        if self.archive.exists():
            lines = lines.unionByName(
                self.archive.read().withColumn("shelf", lit("archived"))
            )
        return lines.groupBy("file_name", "file_date", "shelf").agg(
            count("*").alias("line_count"),
            F.sum(length("line_text")).alias("char_count"),
        )


def _shelve(
    lines: DataFrame,
    target: PartitionedTable,
    also_held_in: Sequence[PartitionedTable] = (),
) -> None:
    """Upsert new and changed files into ``target``, detecting changes by checksum.

    A file that is missing from ``target`` is compared with its copy in ``also_held_in``, if any.
    """
    if not target.exists():
        stage_upsert(target, lines, ["file_name"]).commit()
        return
    with scratch_scope():
        file_checksums = materialize(compute_checksums(lines, "file_name", "file_date"))
        file_dates = set(get_partition_values(file_checksums, "file_date"))
        stored_checksum_cols = []
        for table in filter(PartitionedTable.exists, [target, *also_held_in]):
            stored_lines = table.read(
                file_dates.intersection(table.partitions())
            ).select(*lines.columns)
            stored_checksum_cols.append(f"stored_{len(stored_checksum_cols)}")
            stored_checksums = compute_checksums(stored_lines, "file_name").toDF(
                "file_name", stored_checksum_cols[-1]
            )
            file_checksums = file_checksums.join(stored_checksums, "file_name", "left")
        is_changed = ~col("checksum").eqNullSafe(coalesce(*stored_checksum_cols))
        changed_files, changed_count = materialize_counted(
            file_checksums.filter(is_changed).select("file_name", "file_date")
        )
        if changed_count:
            changed_lines = lines.join(changed_files, "file_name", "left_semi")
            stage_upsert(target, changed_lines, ["file_name"], changed_files).commit()


class DatasetArchive:
    """Moves one dataset's expired CSV pulls into a Parquet table partitioned by run date.

    Each archived pull has a manifest in ``_receipts`` that lists its source CSV files. This
    distinguishes an archived pull whose files are not yet fully removed from a later rerun of the
    same date.
    """

    def __init__(self, spark: SparkSession, path: str, pulls: DatePartitionedCsv):
        self.pulls = pulls
        self.table = PartitionedTable(spark, path, "run_date")
        self._receipts = OutputFolder(spark, self.table.folder / "_receipts")

    def expire(self, as_of_date: date, retention_days: int) -> list[str]:
        """Archive expired pulls, remove their CSV files and return their run dates."""
        expired_dates = find_expired_dates(
            self.pulls.dates(), as_of_date, retention_days
        )
        if unarchived_dates := [
            run_date for run_date in expired_dates if not self._is_packed(run_date)
        ]:
            self._pack(unarchived_dates)
        for run_date in expired_dates:
            self.pulls.withdraw(run_date)
        return expired_dates

    def expired_dates(self) -> list[str]:
        """Return the run dates whose pulls should be read from the archive."""
        archived_dates = self.table.partitions()
        csv_dates = set(self.pulls.dates())
        return [
            run_date
            for run_date in archived_dates
            if run_date not in csv_dates or self._is_packed(run_date)
        ]

    def _pack(self, run_dates: list[str]) -> None:
        """Stage the pulls in the archive and commit only if the source and staged checksums match.

        The source checksum is observed during the write. Each row hash includes the run date, so
        a single checksum covers all runs.
        """
        records = self.pulls.read(run_dates)
        source_checksum = Observation()
        staged_write = self.table.stage(
            records.observe(source_checksum, *_checksum_aggregates(records)), run_dates
        )
        if (
            compute_checksums(staged_write.read(run_dates)).first().checksum.asDict()
            != source_checksum.get
        ):
            raise IncompleteCopyError(
                f"The copy in {self.table.folder.path} is not complete"
            )
        staged_write.commit()
        for run_date in run_dates:
            manifest = {
                "files": self.pulls.files(run_date),
                **period_to_fields(self.pulls.period(run_date)),
            }
            self._receipts.put_text(f"{run_date}.json", json.dumps(manifest))

    def _is_packed(self, run_date: str) -> bool:
        if not self._receipts.exists(f"{run_date}.json"):
            return False
        manifest = json.loads(self._receipts.read_text(f"{run_date}.json"))
        return set(self.pulls.files(run_date)) <= set(manifest["files"])


class PullArchive:
    """Retention for the daily job's output folder. Only detail and meeting hours expire."""

    def __init__(self, outputs: Outputs):
        self._outputs = outputs
        self.datasets = {
            name: DatasetArchive(
                outputs.spark, outputs.folder / f"pull_archive/{name}", pulls
            )
            for name, pulls in (
                ("detail", outputs.detail),
                ("meetings", outputs.meetings),
            )
        }

    def expire(
        self, as_of_date: date, retention_days: int = RETENTION_DAYS
    ) -> dict[str, list[str]]:
        """Archive expired pulls and return their run dates by dataset."""
        tasks = (
            partial(archive.expire, as_of_date, retention_days)
            for archive in self.datasets.values()
        )
        return dict(zip(self.datasets, run_concurrently(self._outputs.spark, *tasks)))

    def inventory(self) -> DataFrame:
        """Return row counts, provider counts and hours per run and dataset, archived or not."""
        summary = self._outputs.summary
        reports = self._outputs.reports.table
        sources = [("summary", False, summary, summary.dates())]
        if reports.exists():
            sources.append(("report", False, reports, reports.partitions()))
        for name, archive in self.datasets.items():
            expired_dates = archive.expired_dates()
            sources.append(
                (
                    name,
                    False,
                    archive.pulls,
                    sorted({*archive.pulls.dates()} - {*expired_dates}),
                )
            )
            if expired_dates:
                sources.append((name, True, archive.table, expired_dates))
        return (
            reduce(DataFrame.union, (self._figures(*source) for source in sources))
            .groupBy("run_date", "dataset", "is_expired")
            .agg(
                count("is_record").alias("row_count"),
                count_distinct("provider").alias("provider_count"),
                coalesce_zero(F.sum("direct")).cast(TOTAL_HOURS).alias("direct_hours"),
                coalesce_zero(F.sum("supervision"))
                .cast(TOTAL_HOURS)
                .alias("supervision_hours"),
            )
        )

    def _figures(
        self,
        dataset: str,
        is_expired: bool,
        store: DatePartitionedCsv | PartitionedTable,
        run_dates: list[str],
    ) -> DataFrame:
        """Return each record's metrics, plus a placeholder row per run so empty runs are listed."""
        records = store.read(run_dates).selectExpr(
            "run_date", "true", *_METRIC_COLUMNS[dataset]
        )
        return (
            records.toDF("run_date", "is_record", "provider", "direct", "supervision")
            .unionByName(
                create_run_dates_df(self._outputs.spark, run_dates),
                allowMissingColumns=True,
            )
            .withColumns({"dataset": lit(dataset), "is_expired": lit(is_expired)})
        )
