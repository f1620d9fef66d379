"""Export the report as human-readable CSV sheets, with the least supervised providers first.

The published output is an immutable edition referenced by ``manifests``. Executors also write a
browsable copy, which is moved to ``current`` for the latest run date and to ``archive/DATE`` for
earlier ones. Only these copies are ever renamed, and no manifest depends on them.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.types import StructType

from tandemhours.errors import MissingInputError
from tandemhours.files import OutputFolder
from tandemhours.functions.text import sheet_folder_name
from tandemhours.periods import Period, period_to_fields
from tandemhours.plans.report import (
    build_clinic_sheets,
    compute_clinic_totals,
    build_flat_sheet,
)
from tandemhours.rules import DEFAULT_RULES, Rules
from tandemhours.session import estimate_shuffle_partitions, run_concurrently
from tandemhours.sinks.manifests import Manifest, ManifestStore
from tandemhours.sinks.writing import create_empty_df, write_files, write_header
from tandemhours.sources.csv_files import LOSSLESS_READ_OPTIONS
from tandemhours.workspace import materialize_counted, scratch_scope

log = logging.getLogger(__name__)

CURRENT = "current"
ARCHIVE = "archive"
EDITIONS = "editions"

# Set to false on storage where a folder rename is a copy, such as an object store.
BROWSABLE_COPIES_SETTING = "spark.tandemhours.browsableSheets"

# A clinic's sheet is a single file up to this many rows. Larger sheets may span multiple files.
PAGE_ROWS = 100_000

_MANIFEST = "_manifest.json"
_TOTALS = "clinic_totals"
_TOTALS_SCHEMA = (
    "run_date date, clinic string, row_count bigint, direct_hours decimal(18,2),"
    " total_supervision_hours decimal(18,2), edition string"
)


class Sheets:
    """CSV exports by run date. A date's sheets are always replaced or archived together."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self._spark = spark
        self._root = OutputFolder(spark, path)
        self._rules = rules
        self.manifests = ManifestStore(spark, path)

    def write(
        self, report: DataFrame, run_date: date, period: Period | None = None
    ) -> DataFrame:
        """Export a report, replacing any export for that run date, and return the written rows."""
        with self._root.drafting() as staging_dir:
            self.stage(report, run_date, staging_dir, period)
            self.show(staging_dir)
        return self.read(run_date)

    def stage(
        self,
        report: DataFrame,
        run_date: date,
        staging_dir: str,
        period: Period | None = None,
    ) -> None:
        """Stage a run date's sheets: one folder per clinic, or one sheet without a clinic column."""
        edition_name = f"{run_date}-{staging_dir.rpartition('/')[2]}"
        edition_dir = f"{EDITIONS}/{edition_name}"
        staged_copy_dir = f"{staging_dir}/{run_date}"
        output_dirs = (
            [edition_dir, staged_copy_dir] if self.wants_copies() else [edition_dir]
        )
        totals_df = compute_clinic_totals(report).withColumn(
            "edition", lit(edition_dir)
        )
        with scratch_scope():
            if "clinic" in report.columns:
                sheets_df = build_clinic_sheets(report, self._rules)
                # Materialize so the rows are ranked only once, then read once per output folder.
                materialized_df, row_count = materialize_counted(
                    sheets_df.withColumn("sheet", sheet_folder_name("clinic"))
                )
                # Hash the sheet name to pick its first task, then assign pages to consecutive tasks.
                num_buckets = estimate_shuffle_partitions(self._spark, row_count)
                page_index = expr(f"int((row_position - 1) div {PAGE_ROWS})")
                task_id = pmod(F.hash("sheet"), num_buckets) + page_index
                num_tasks = num_buckets + row_count // PAGE_ROWS
                write_sheets = partial(
                    write_files,
                    materialized_df,
                    folder_by="sheet",
                    task=task_id,
                    tasks=num_tasks,
                )
            else:
                log.warning(
                    "The report of %s has no clinic column; writing one sheet", run_date
                )
                sheets_df = build_flat_sheet(report, self._rules)
                write_sheets = partial(write_files, sheets_df)
            write_sheets = partial(write_sheets, csv=True, order=["row_position"])
            metrics, *_ = run_concurrently(
                self._spark,
                *(partial(write_sheets, self._root / folder) for folder in output_dirs),
                lambda: totals_df.write.parquet(
                    self._root / f"{_TOTALS}/{edition_name}"
                ),
            )
        if not metrics["rows"]:
            for folder in output_dirs:
                write_header(sheets_df.columns, self._root, folder)
        manifest = Manifest(
            str(run_date),
            **period_to_fields(period),
            edition=edition_dir,
            files=self._csv_files(edition_dir),
            row_count=metrics["rows"],
            schema=sheets_df.schema.jsonValue(),
        )
        self._root.create_text(f"{staged_copy_dir}/{_MANIFEST}", manifest.text())

    def show(self, staging_dir: str) -> None:
        """Publish every run date in a staging directory. Safe to retry if interrupted."""
        for staged_copy_dir in self._root.glob(f"{staging_dir}/*"):
            if manifest := self._manifest_in(staged_copy_dir):
                self.manifests.publish(manifest)
                self._shelve(staged_copy_dir, manifest.run_date)

    def dates(self) -> list[date]:
        """Return the sorted run dates that have sheets."""
        return self.manifests.dates()

    def period(self, run_date: date) -> Period | None:
        """Return a run date's reporting period, or None if it has no sheets or recorded period."""
        return self.manifests.of(run_date).period if run_date in self.dates() else None

    def location(self, run_date: date) -> str | None:
        """Return the folder for browsing a run date's sheets, or None if it has no sheets."""
        run_dates = self.dates()
        if run_date not in run_dates:
            return None
        copy_dir = CURRENT if run_date == run_dates[-1] else f"{ARCHIVE}/{run_date}"
        return self._root / (
            copy_dir
            if self._csv_files(copy_dir)
            else self.manifests.of(run_date).edition
        )

    def read(self, run_date: date) -> DataFrame:
        """Read the sheets for a run date."""
        return self._read(self.manifests.of(run_date))

    def read_whole(self, manifest: Manifest) -> DataFrame:
        """Read any publication, even a superseded one. Raise if its files differ from the manifest."""
        if self._csv_files(manifest.edition) != manifest.files:
            raise MissingInputError(
                f"{self._root / manifest.edition} has lost or gained files"
            )
        return self._read(manifest)

    def wants_copies(self) -> bool:
        """Return whether browsable copies are enabled in the session config."""
        return self._spark.conf.get(BROWSABLE_COPIES_SETTING, "true").lower() != "false"

    def totals(self) -> DataFrame:
        """Return row counts and hours per clinic and ``edition``, including superseded editions."""
        if not self._root.exists(_TOTALS):
            return create_empty_df(self._spark, StructType.fromDDL(_TOTALS_SCHEMA))
        reader = self._spark.read.schema(_TOTALS_SCHEMA)
        return reader.parquet(self._root / _TOTALS, recursiveFileLookup=True)

    def counts(self, run_date: date) -> DataFrame:
        """Return the recorded row count per clinic for a run date."""
        edition_totals_df = self.totals().filter(
            col("edition") == self.manifests.of(run_date).edition
        )
        return edition_totals_df.filter("clinic IS NOT NULL").select(
            "run_date", "clinic", "row_count"
        )

    def _shelve(self, staged_copy_dir: str, day: str) -> None:
        """Move a staged copy to current or archive. It holds only the manifest if copies are off."""
        if day < str(self.dates()[-1]):
            self._root.replace(f"{ARCHIVE}/{day}", staged_copy_dir)
            return
        if (
            current_manifest := self._manifest_in(CURRENT)
        ) and current_manifest.run_date < day:
            self._root.replace(f"{ARCHIVE}/{current_manifest.run_date}", CURRENT)
        self._root.replace(CURRENT, staged_copy_dir)

    def _read(self, manifest: Manifest) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.options(recursiveFileLookup=True, **LOSSLESS_READ_OPTIONS).csv(
            self._root / manifest.edition
        )

    def _csv_files(self, folder: str) -> list[str]:
        return self._root.glob(f"{folder}/sheet=*/*.csv") or self._root.glob(
            f"{folder}/*.csv"
        )

    def _manifest_in(self, folder: str) -> Manifest | None:
        manifest_path = f"{folder}/{_MANIFEST}"
        return (
            Manifest.parse(self._root.read_text(manifest_path))
            if self._root.exists(manifest_path)
            else None
        )
