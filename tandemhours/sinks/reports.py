"""Storage for published reports. The latest report is current and all earlier ones are archived."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tandemhours.errors import MissingInputError
from tandemhours.files import OutputFolder
from tandemhours.functions.hours import hours_or_zero
from tandemhours.periods import Period, as_date
from tandemhours.rules import DEFAULT_RULES, Rules
from tandemhours.schemas import TOTAL_HOURS
from tandemhours.sinks.sheets import Sheets
from tandemhours.sinks.table import StagedWrite, PartitionedTable

log = logging.getLogger(__name__)


class ReportStore:
    """Stores reports by run date, both in a Parquet table and as CSV sheets.

    Both formats are staged under the same version, and the table commit is the commit point for
    both. The manifests are then updated to reference the new sheets. If a job fails in between,
    sheet readers still see the complete previous report, and the next job on the store finishes
    publishing.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self._root = OutputFolder(spark, path)
        self.table = PartitionedTable(spark, self._root / "report", "run_date")
        self.sheets = Sheets(spark, path, rules)

    def publish(
        self, report_df: DataFrame, run_date: date, period: Period | None = None
    ) -> int:
        """Publish a report, overwriting any with the same run date, and return its row count."""
        self.settle()
        staged_write = self.table.stage(report_df, [run_date])
        self._commit(staged_write, [run_date], period)
        return staged_write.rows_written

    def store(self, reports_df: DataFrame, run_dates: Sequence[date | str]) -> None:
        """Write the reports for multiple run dates in a single pass.

        Sheets are exported only for a date that becomes current or that already has sheets.
        """
        self.settle()
        staged_write = self.table.stage(
            reports_df.hint("rebalance", "run_date"), run_dates
        )
        sheet_dates = {
            *map(as_date, sorted(staged_write.content.folders)[-1:]),
            *self.sheets.dates(),
        }
        self._commit(staged_write, sheet_dates & set(map(as_date, run_dates)))

    def settle(self) -> None:
        """Finish publishing the last commit's sheets, if any are still pending."""
        self.sheets.show(self._root.draft(self.table.last_commit().version))

    def _commit(
        self,
        staged_write: StagedWrite,
        sheet_dates: Iterable[date],
        period: Period | None = None,
    ) -> None:
        with self._root.drafting(staged_write.content.version) as staging_dir:
            for run_date in sheet_dates:
                self.sheets.stage(
                    staged_write.read([run_date]), run_date, staging_dir, period
                )
            staged_write.commit()
            self.sheets.show(staging_dir)

    def copy_current_to(self, target_store: ReportStore) -> bool:
        """Publish the current report to another store, which maintains its own archive.

        The copy is best-effort: on failure, log a warning and return False.
        """
        run_date = self.current_date()
        try:
            target_store.publish(
                self.read([run_date]), run_date, self.sheets.period(run_date)
            )
        except Exception as error:
            log.warning("The report of %s could not be copied: %s", run_date, error)
            return False
        return True

    def current_date(self) -> date:
        """Return the run date of the current report."""
        run_dates = self.table.partitions()
        if not run_dates:
            raise MissingInputError(
                f"No report is published in {self.table.folder.path}"
            )
        return as_date(run_dates[-1])

    def current(self) -> DataFrame:
        """Read the current report."""
        return self.read([self.current_date()])

    def read(self, run_dates: Iterable[date | str] | None = None) -> DataFrame:
        """Read the reports for the given run dates, or all by default."""
        return self.table.read(run_dates)

    def shelved(self) -> DataFrame:
        """Return all reports with a leading ``shelf`` column set to ``current`` or ``archived``."""
        is_current = col("run_date") == self.current_date()
        archive_status = when(is_current, "current").otherwise("archived")
        return self.read().select(archive_status.alias("shelf"), "*")

    def inventory(self) -> DataFrame:
        """Return the archive status, row and clinic counts and total hours per non-empty report."""
        hour_totals = [
            F.sum(hours_or_zero(column)).cast(TOTAL_HOURS).alias(column)
            for column in ("direct_hours", "total_supervision_hours")
        ]
        return (
            self.shelved()
            .groupBy("run_date", "shelf")
            .agg(
                count("*").alias("row_count"),
                count_distinct("clinic").alias("clinic_count"),
                *hour_totals,
            )
        )
