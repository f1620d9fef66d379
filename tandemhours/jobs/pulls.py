"""Jobs that load and replay raw CSV pulls without accessing the billing database."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tandemhours.jobs.merge import merge_runs, read_saved_summaries
from tandemhours.jobs.outputs import Outputs
from tandemhours.jobs.transform import transform
from tandemhours.rules import DIRECT_ONLY_ROW
from tandemhours.sinks.table import PartitionedTable
from tandemhours.sinks.upsert import stage_upsert
from tandemhours.sources.pull_files import parse_pulls
from tandemhours.workspace import scratch_scope

log = logging.getLogger(__name__)


def load_pulls(lines: DataFrame, outputs: Outputs) -> tuple[DataFrame, DataFrame]:
    """Load pulls into a table partitioned by run date and return the accepted and quarantined rows.

    Rows are upserted by file name, so reloading a file is idempotent and loading a corrected copy
    clears its quarantine records.
    """
    accepted = PartitionedTable(outputs.spark, outputs.folder / "pulls", "run_date")
    quarantine = PartitionedTable(
        outputs.spark, outputs.folder / "pull_quarantine", "run_date"
    )
    with scratch_scope():
        pulls = parse_pulls(lines)
        staged_writes = [
            stage_upsert(table, df, ["file_name"], outdated=pulls.files)
            for table, df in ((quarantine, pulls.rejected), (accepted, pulls.rows))
        ]
    for staged_write in staged_writes:
        staged_write.commit()
    return accepted.read(), quarantine.read()


def replay_pulls(lines: DataFrame, meetings: DataFrame, outputs: Outputs) -> DataFrame:
    """Rebuild and store the report for every date that has an accepted file.

    All files with the same date are treated as one pull. The merge reads the saved summary files,
    as a standalone merge does.
    """
    with scratch_scope():
        pulls = parse_pulls(lines)
        # Safe to collect: at most one row per calendar day.
        row_type_flags = (
            pulls.files.filter("is_accepted")
            .groupBy("run_date")
            .agg(F.max("has_row_type"))
        )
        has_row_type_by_date = dict(row_type_flags.collect())
        detail = pulls.rows
        if untyped_dates := sorted(
            day
            for day, has_row_type in has_row_type_by_date.items()
            if not has_row_type
        ):
            log.warning(
                "%d pulls have no row_type; overlap hours may count twice",
                len(untyped_dates),
            )
            row_type = when(detail.run_date.isin(untyped_dates), DIRECT_ONLY_ROW)
            detail = detail.withColumn("row_type", row_type.otherwise(detail.row_type))
        run_dates = sorted(has_row_type_by_date)
        transform(detail, outputs, run_dates)
    return merge_runs(
        read_saved_summaries(outputs, run_dates), meetings, outputs, run_dates
    )
