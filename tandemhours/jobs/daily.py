"""Daily pipeline that builds and publishes the report from billing entries."""

from datetime import date

from tandemhours.jobs.extract import save_pulls, extract_pulls
from tandemhours.jobs.merge import publish
from tandemhours.jobs.outputs import Outputs, RunRecord
from tandemhours.jobs.transform import summarise_runs
from tandemhours.periods import Period, as_date
from tandemhours.plans.report import build_compliance_report
from tandemhours.session import run_concurrently
from tandemhours.sources.tables import Tables
from tandemhours.workspace import scratch_scope


def run_report(
    tables: Tables,
    outputs: Outputs,
    run_date: date,
    start_date: date | str | None = None,
) -> RunRecord:
    """Run the extract, transform, merge and publish stages for one run date.

    The report covers the month to date, excluding the run date. If ``start_date`` is given, it
    covers that date through the run date instead. Intermediate results are materialized as Parquet
    in the shared folder, which avoids recomputation and limits the cost of a lost executor to one
    stage. Each stage's CSV output is written concurrently, and the report is published only after
    all of those writes succeed.

    A failed run leaves the previous report current. To recover, rerun the same date, which
    overwrites any output already saved for it.
    """
    with outputs.recorded_run("report", run_date) as run, scratch_scope():
        if start_date is None:
            run.period = Period.month_to_date(run_date)
        else:
            run.period = Period.through(as_date(start_date), run_date)
        detail, meetings = extract_pulls(tables, run.period, run_date, outputs.rules)
        _, summary = run_concurrently(
            outputs.spark,
            lambda: save_pulls(detail, meetings, outputs, run),
            lambda: summarise_runs(detail, outputs, [run_date], run),
        )
        publish(build_compliance_report(summary, meetings), outputs, run)
    return run
