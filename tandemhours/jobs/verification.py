"""Verify the integrity of published sheets and republish any that are corrupted.

Sheets are plain files in folders that users open and sync, so they can be overwritten, partially
copied or mixed up with another date's files. They are reconciled against the Parquet report stored
alongside them, which is the source of truth.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    regexp_replace,
    split,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from tandemhours.files import Folder
from tandemhours.functions.columns import coalesce_zero
from tandemhours.plans.report import with_bands
from tandemhours.rules import DEFAULT_RULES, Rules
from tandemhours.sinks.manifests import Manifest
from tandemhours.sinks.reports import ReportStore
from tandemhours.sinks.sheets import ARCHIVE, CURRENT, EDITIONS
from tandemhours.sinks.writing import create_empty_df
from tandemhours.sources.csv_files import LOSSLESS_READ_OPTIONS
from tandemhours.sources.listing import list_files
from tandemhours.workspace import scratch_scope

EDITION, COPY = "edition", "copy"
INTACT = "intact"

_SHEET_KEYS = ["run_date", "place", "clinic"]
_COUNT_COLUMNS = [
    "expected_rows",
    "found_rows",
    "missing_rows",
    "unexpected_rows",
    "lost_files",
]
_COUNTS_SCHEMA = f"run_date date, place string, clinic string, {', '.join(f'{n} bigint' for n in _COUNT_COLUMNS)}"

# Corruption must be counted rather than fail the read. Rows in an unreadable file count as missing.
_PERMISSIVE_READ_OPTIONS = {
    **LOSSLESS_READ_OPTIONS,
    "mode": "PERMISSIVE",
    "ignoreCorruptFiles": True,
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.csv",
}
_SCHEME_AND_HOST_PATTERN = "^[^:/]+:(//[^/]*)?"


class SheetVerifier:
    """Verifies the sheets in an output or shared folder, using the rules they were published with."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self._spark = spark
        self._root = Folder(spark, path)
        self._rules = rules
        self._store = ReportStore(spark, path, rules)
        self._sheets = self._store.sheets

    def findings(self, run_dates: Iterable[date] | None = None) -> DataFrame:
        """Return reconciliation counts per run date, ``place`` and clinic.

        ``run_dates`` defaults to all dates that have sheets. ``place`` is either the ``edition``
        referenced by the date's manifest or its browsable ``copy``. Rows are compared on all
        columns, counting duplicates and ignoring order, so a modified row is both missing and
        unexpected. Files that are listed in a manifest but do not exist count as ``lost_files``
        under a null clinic, which is also used for flat sheets. An empty report whose files all
        exist produces no row.

        ``status`` is ``altered`` if any row is unexpected, ``incomplete`` if rows or files are only
        missing, and ``intact`` otherwise. The folder is not modified.
        """
        dates = self._sheets.dates() if run_dates is None else sorted(set(run_dates))
        manifests_by_schema: dict[str, list[Manifest]] = defaultdict(list)
        for manifest in map(self._sheets.manifests.of, dates):
            manifests_by_schema[json.dumps(manifest.schema)].append(manifest)
        count_dfs = [create_empty_df(self._spark, StructType.fromDDL(_COUNTS_SCHEMA))]
        if dates:
            count_dfs += [
                self._lost_files(dates),
                *map(self._compare, manifests_by_schema.values()),
            ]

        status = (
            when(col("unexpected_rows") > 0, "altered")
            .when(col("missing_rows") + col("lost_files") > 0, "incomplete")
            .otherwise(INTACT)
        )
        return (
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
            )
            .groupBy(*_SHEET_KEYS)
            .agg(*(F.sum(coalesce_zero(name)).alias(name) for name in _COUNT_COLUMNS))
            .withColumn("status", status)
        )

    def repair(self, run_dates: Iterable[date] | None = None) -> list[date]:
        """Republish each corrupted run date from its Parquet report and return those dates.

        Each date keeps its reporting period. The corrupted copy is moved to ``_superseded`` so that
        manual edits are not lost. Nothing is written if all sheets are intact.
        """
        self._store.settle()
        with scratch_scope():
            corrupted_df = self.findings(run_dates).filter(col("status") != INTACT)
            # Safe to collect: at most one row per calendar day.
            dates = sorted(
                run_date
                for (run_date,) in corrupted_df.select("run_date").distinct().collect()
            )
        for run_date in dates:
            self._store.publish(
                self._store.read([run_date]), run_date, self._sheets.period(run_date)
            )
        return dates

    def _compare(self, manifests: list[Manifest]) -> DataFrame:
        """Count expected and actual occurrences of each distinct row in sheets that share a schema."""
        schema = StructType.fromJson(manifests[0].schema)
        locations = [EDITION, COPY] if self._sheets.wants_copies() else [EDITION]
        report_df = with_bands(
            self._store.read([manifest.run_date for manifest in manifests]), self._rules
        )
        clinic = lit(None).cast("string")
        if "clinic" in schema.names:
            report_df, clinic = report_df.filter("clinic IS NOT NULL"), col("clinic")
        content = struct(
            *(f"`{name}`" for name in schema.names if name in report_df.columns)
        )

        def tag_rows(
            df: DataFrame, run_date: Column, location: Column, is_found: bool
        ) -> DataFrame:
            columns = run_date, location, clinic, content, lit(is_found)
            return df.select(*columns).toDF(*_SHEET_KEYS, "content", "is_found")

        tagged_df = tag_rows(
            report_df, col("run_date"), explode(lit(locations)), is_found=False
        )
        if folders := self._folders(manifests, locations):
            actual_df = (
                self._spark.read.schema(schema)
                .options(**_PERMISSIVE_READ_OPTIONS)
                .csv(folders)
            )
            tagged_df = tagged_df.union(
                tag_rows(actual_df, *self._day_and_place(), is_found=True)
            )
        return (
            tagged_df.groupBy(*_SHEET_KEYS, "content")
            .agg(
                expr("count_if(NOT is_found) AS expected_rows"),
                expr("count_if(is_found) AS found_rows"),
            )
            .selectExpr(
                "* EXCEPT (content)",
                "greatest(expected_rows - found_rows, 0) AS missing_rows",
                "greatest(found_rows - expected_rows, 0) AS unexpected_rows",
            )
        )

    def _folders(self, manifests: list[Manifest], locations: list[str]) -> list[str]:
        """Return the paths of the existing sheet folders for these manifests."""
        names, latest_date = [manifest.edition for manifest in manifests], str(
            self._sheets.dates()[-1]
        )
        if COPY in locations:
            dates = (manifest.run_date for manifest in manifests)
            names += [
                CURRENT if run_date == latest_date else f"{ARCHIVE}/{run_date}"
                for run_date in dates
            ]
        return [self._root / name for name in names if self._root.exists(name)]

    def _day_and_place(self) -> tuple[Column, Column]:
        """Derive the run date and ``place`` from each row's file path.

        Rows from a misplaced file therefore count against the folder in which it was found.
        """
        depth = (
            re.sub(_SCHEME_AND_HOST_PATTERN, "", self._root.uri())
            .rstrip("/")
            .count("/")
        )
        segments = split(
            regexp_replace("_metadata.file_path", _SCHEME_AND_HOST_PATTERN, ""), "/"
        )
        top_folder = segments[depth + 1]
        date_prefix = substring(segments[depth + 2], 1, len("YYYY-MM-DD"))
        run_date = when(top_folder == CURRENT, self._sheets.dates()[-1]).otherwise(
            date_prefix.try_cast("date")
        )
        return run_date, when(top_folder == EDITIONS, EDITION).otherwise(COPY)

    def _lost_files(self, run_dates: list[date]) -> DataFrame:
        listing_df = list_files(self._spark, self._root / EDITIONS, recursive=True)
        existing_files_df = listing_df.selectExpr(
            f"concat('{EDITIONS}/', folder, file_name) AS file"
        )
        return (
            self._sheets.manifests.named_files(run_dates)
            .join(existing_files_df, "file", "left_anti")
            .selectExpr("run_date", f"'{EDITION}' AS place", "1L AS lost_files")
        )
