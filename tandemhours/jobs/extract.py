"""Extract stage: compute and save the hours detail and meeting hours from billing entries."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tandemhours.jobs.outputs import Outputs, RunRecord
from tandemhours.periods import Period, as_date
from tandemhours.plans.detail import DETAIL_ORDER, build_hours_detail
from tandemhours.plans.entries import ALL_ROLES, select_entries
from tandemhours.plans.meetings import compute_meeting_hours
from tandemhours.plans.overlap import SESSION_KEY
from tandemhours.plans.runs import with_run_date
from tandemhours.rules import Rules
from tandemhours.session import run_concurrently
from tandemhours.sources.pull_files import get_latest_pull_date
from tandemhours.sources.tables import Tables
from tandemhours.workspace import (
    materialize_and_clean_up,
    materialize,
    materialize_partitioned,
    scratch_scope,
)


def extract_detail(
    entries: DataFrame, tables: Tables, run_date: date, rules: Rules
) -> DataFrame:
    """Build a run's hours detail from labelled entries and materialize it in the shared folder."""
    return materialize_and_clean_up(
        lambda: with_run_date(build_hours_detail(entries, tables, rules), run_date)
    )


def extract_pulls(
    tables: Tables, period: Period, run_date: date, rules: Rules
) -> list[DataFrame]:
    """Compute and materialize the hours detail and meeting hours for a period.

    Source entries are scanned once and partitioned by role, so each downstream step reads only
    the partitions it needs.
    """
    selected_entries = select_entries(tables, ALL_ROLES, period, rules)
    entries = materialize_partitioned(
        selected_entries.select(*SESSION_KEY), "entry_role"
    )
    return run_concurrently(
        entries.sparkSession,
        lambda: extract_detail(entries, tables, run_date, rules),
        lambda: materialize(with_run_date(compute_meeting_hours(entries), run_date)),
    )


def save_detail(
    detail: DataFrame, outputs: Outputs, run_date: date, period: Period
) -> int:
    """Write a run's hours detail as CSV and return the row count."""
    return outputs.detail.write(detail, [run_date], period, order=DETAIL_ORDER)["rows"]


def save_meetings(
    meetings: DataFrame, outputs: Outputs, run_date: date, period: Period
) -> int:
    """Write a run's meeting hours as CSV and return the row count."""
    write_metrics = outputs.meetings.write(
        meetings, [run_date], period, order=["provider_contact_id"]
    )
    return write_metrics["rows"]


def save_pulls(
    detail: DataFrame, meetings: DataFrame, outputs: Outputs, run: RunRecord
) -> None:
    """Write both pulls concurrently and record their row counts on ``run``."""
    run.row_counts["detail"], run.row_counts["meetings"] = run_concurrently(
        outputs.spark,
        lambda: save_detail(detail, outputs, run.run_date, run.period),
        lambda: save_meetings(meetings, outputs, run.run_date, run.period),
    )


def get_last_pull_date(
    outputs: Outputs, run_date: date, raw_files: DataFrame | None = None
) -> date | None:
    """Return the latest pull date in the output folder or in the file names of ``raw_files``.

    Pulls in the output folder are considered only if they precede the run date. Otherwise a rerun
    would resume from the pull it is about to overwrite and lose that pull's earlier days.
    """
    pull_dates = [
        pull_date
        for pull_date in map(as_date, outputs.detail.dates())
        if pull_date < run_date
    ]
    if raw_files is not None:
        pull_dates.append(get_latest_pull_date(raw_files))
    return max(filter(None, pull_dates), default=None)


def run_extract(
    tables: Tables,
    outputs: Outputs,
    run_date: date,
    start_date: date | str | None = None,
    end_date: date | str | None = None,
    raw_files: DataFrame | None = None,
) -> Period:
    """Run only the extract stage and return the period it covered.

    The period starts at ``start_date`` if given, and otherwise resumes from the latest pull. It
    includes the run date unless an exclusive ``end_date`` is given. Pulls for other run dates are
    not modified.
    """
    with outputs.recorded_run("extract", run_date) as run, scratch_scope():
        if start_date is None:
            period = Period.resumed(
                get_last_pull_date(outputs, run_date, raw_files), run_date
            )
        else:
            period = Period.through(as_date(start_date), run_date)
        if end_date is not None:
            period = replace(period, end=as_date(end_date))
        run.period = period
        save_pulls(
            *extract_pulls(tables, period, run_date, outputs.rules), outputs, run
        )
    return period
