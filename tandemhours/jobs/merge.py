"""Merge stage: combine the summary with the meeting hours and publish the report."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tandemhours import schemas
from tandemhours.jobs.outputs import Outputs, RunRecord
from tandemhours.periods import as_date
from tandemhours.plans.report import build_compliance_report
from tandemhours.plans.runs import with_run_date
from tandemhours.sinks.table import get_partition_values
from tandemhours.sources.csv_files import empty_as_null, read_csv


def publish(report: DataFrame, outputs: Outputs, run: RunRecord) -> None:
    """Publish the run's report and copy the current report to the shared folder, if configured."""
    run.row_counts["report"] = outputs.reports.publish(report, run.run_date, run.period)
    if outputs.shared_reports and not outputs.reports.copy_current_to(
        outputs.shared_reports
    ):
        run.warnings.append("The report could not be copied to the shared folder")


def run_merge(
    outputs: Outputs,
    run_date: date,
    summary_path: str | None = None,
    meetings_path: str | None = None,
) -> RunRecord:
    """Run only the merge stage.

    Each input is read from the run date's saved output unless a CSV path is given for it.
    """
    spark = outputs.spark
    with outputs.recorded_run("merge", run_date) as run:
        if summary_path is None:
            summary = read_saved_summaries(outputs, [run_date])
            run.period = outputs.summary.period(run_date)
        else:
            summary = with_run_date(
                read_csv(spark, summary_path, schemas.SUMMARY, ["clinic"]), run_date
            )
        if meetings_path is None:
            meetings = outputs.meetings.read([run_date])
        else:
            meetings = with_run_date(
                read_csv(spark, meetings_path, schemas.MEETINGS), run_date
            )
        publish(build_compliance_report(summary, meetings), outputs, run)
    return run


def read_saved_summaries(
    outputs: Outputs, run_dates: Sequence[date | str]
) -> DataFrame:
    """Read the saved summaries for a file-based merge, converting empty strings to null."""
    return empty_as_null(outputs.summary.read(run_dates))


def merge_runs(
    summaries: DataFrame,
    meetings: DataFrame,
    outputs: Outputs,
    run_dates: Sequence[date | str] | None = None,
) -> DataFrame:
    """Merge any number of runs in one pass, store a report per run and return the stored rows.

    ``run_dates`` defaults to the run dates in ``summaries``.
    """
    if run_dates is None:
        run_dates = get_partition_values(summaries, "run_date")
    outputs.reports.store(build_compliance_report(summaries, meetings), run_dates)
    return outputs.reports.read(run_dates)


def build_latest_report(
    summaries: DataFrame, meetings: DataFrame, if_none: date
) -> tuple[DataFrame, date]:
    """Return the report for the latest run in ``summaries``, along with its run date.

    If there are no runs, return an empty report dated ``if_none``.
    """
    run_date = as_date(
        max(get_partition_values(summaries, "run_date"), default=if_none)
    )
    return (
        build_compliance_report(
            summaries.filter(summaries.run_date == run_date), meetings
        ),
        run_date,
    )
