"""Command-line interface. Each command runs one job and exits with 0 on success or 1 on failure."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tandemhours.errors import CorruptOutputError
from tandemhours.insights import queries as insight_queries
from tandemhours.jobs import queries as job_queries
from tandemhours.jobs.backfill import backfill_months
from tandemhours.jobs.catalog import list_reports
from tandemhours.jobs.corrections import find_corrections
from tandemhours.jobs.daily import run_report
from tandemhours.jobs.extract import run_extract
from tandemhours.jobs.landing import LandingZone, open_source
from tandemhours.jobs.lookup import LocationLookup
from tandemhours.jobs.merge import run_merge
from tandemhours.jobs.monitor import RunMonitor
from tandemhours.jobs.outputs import Outputs
from tandemhours.jobs.pulls import load_pulls, replay_pulls
from tandemhours.jobs.retention import RETENTION_DAYS, PullArchive, RawPullStore
from tandemhours.jobs.transform import run_transform
from tandemhours.jobs.verification import INTACT, SheetVerifier
from tandemhours.models import queries as model_queries
from tandemhours.periods import Period, as_date
from tandemhours.plans import queries as step_queries
from tandemhours.quality import queries as quality_queries
from tandemhours.quality.pulls import PullValidationResult
from tandemhours.revisions import queries as revision_queries
from tandemhours.revisions.current import CurrentEntries
from tandemhours.rules import DEFAULT_RULES, Rules
from tandemhours.session import build_session
from tandemhours.sources.csv_files import read_csv
from tandemhours.sources.listing import list_files
from tandemhours.sources.pull_files import read_lines
from tandemhours.sources.tables import Database, Tables
from tandemhours.streaming import queries as stream_queries
from tandemhours.streaming.high_hours import HighHoursAlerts
from tandemhours.streaming.ingest import SessionIngest
from tandemhours.streaming.meetings import MeetingTotals
from tandemhours.streaming.overlap import OverlapMatcher
from tandemhours.streaming.report import LiveReport
from tandemhours.streaming.revisions import RevisionUpsert
from tandemhours.streaming.work_blocks import WorkBlocks
from tandemhours.workspace import materialize_counted, scratch_scope

log = logging.getLogger(__name__)

STREAMING_JOBS = {
    "ingest": SessionIngest,
    "overlap": OverlapMatcher,
    "meetings": MeetingTotals,
    "revisions": RevisionUpsert,
    "report": LiveReport,
    "work-blocks": WorkBlocks,
    "high-hours": HighHoursAlerts,
}

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        job_queries,
        step_queries,
        revision_queries,
        quality_queries,
        insight_queries,
        model_queries,
        stream_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def report(spark: SparkSession, args: Namespace) -> None:
    """Extract, transform, merge and publish the month-to-date report."""
    run_report(
        _open_source_tables(spark, args),
        _outputs(spark, args),
        args.run_date,
        args.start_date,
    )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the hours detail and meeting hours, resuming from the latest pull."""
    tables = _open_source_tables(spark, args)
    outputs = _outputs(spark, args)
    with scratch_scope():
        raw_files = (
            list_files(spark, args.raw_folder, args.subfolders)
            if args.raw_folder
            else None
        )
        run_extract(
            tables, outputs, args.run_date, args.start_date, args.end_date, raw_files
        )


def transform(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the saved hours detail by provider and clinic."""
    run_transform(_outputs(spark, args), args.run_date, args.detail)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Add meeting hours to a saved summary and publish the report."""
    run_merge(_outputs(spark, args), args.run_date, args.summary, args.meetings)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill reports for full calendar months."""
    backfill_months(_open_source_tables(spark, args), _outputs(spark, args), args.month)


def land(spark: SparkSession, args: Namespace) -> None:
    """Copy the source tables to a landing zone that can be used as a source."""
    LandingZone(spark, args.output).land(_open_source_tables(spark, args))


def load(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of raw CSV pulls, quarantining invalid files and lines."""
    load_pulls(read_lines(spark, args.input), _outputs(spark, args))


def replay(spark: SparkSession, args: Namespace) -> None:
    """Rebuild past reports from a folder of raw CSV pulls and the source's meeting_pulls."""
    meetings = _open_source_tables(spark, args)["meeting_pulls"]
    replay_pulls(read_lines(spark, args.input), meetings, _outputs(spark, args))


def expire(spark: SparkSession, args: Namespace) -> None:
    """Create a working copy of a raw pull folder and archive files past the retention period."""
    pull_store = RawPullStore(spark, args.output)
    with scratch_scope():
        pull_store.check_in(read_lines(spark, args.input))
    pull_store.expire(args.run_date, args.retention_days)


def expire_pulls(spark: SparkSession, args: Namespace) -> None:
    """Archive the daily job's detail and meeting hours that are past the retention period."""
    expired = PullArchive(_outputs(spark, args)).expire(
        args.run_date, args.retention_days
    )
    for dataset, run_dates in expired.items():
        print(f"Archived {dataset}: {', '.join(run_dates) or 'none'}")


def check_pulls(spark: SparkSession, args: Namespace) -> None:
    """List the saved detail rows that the transform would drop or miscount."""
    detail = _outputs(spark, args).detail
    validation = PullValidationResult(spark, args.output)
    validation.run(detail.read(), detail.dates())
    validation.rule_counts.read().orderBy(
        "run_date", "row_count", ascending=False
    ).show(truncate=False)


def catalog(spark: SparkSession, args: Namespace) -> None:
    """Show the latest reports in an output folder and their reporting periods."""
    clinic_reports = list_reports(spark, args.output)
    report_keys = (
        "run_no",
        "run_date",
        "period_kind",
        "window_start",
        "window_end",
        "shelf",
    )
    totals = clinic_reports.groupBy(*report_keys).sum("row_count", "direct_hours")
    totals.toDF(*report_keys, "rows", "direct_hours").orderBy(
        "run_no", ascending=False
    ).show(args.last)


def changes(spark: SparkSession, args: Namespace) -> None:
    """Show providers whose hours or status band changed when a report was republished."""
    corrections = find_corrections(
        _outputs(spark, args).reports.sheets, args.run_date, args.since
    )
    if args.save_to:
        corrections.write.parquet(args.save_to)
    corrections.orderBy("clinic", "direct_provider_id").show(truncate=False)


def verify(spark: SparkSession, args: Namespace) -> None:
    """Compare all published sheets with the stored reports and fail on any mismatch."""
    with scratch_scope():
        findings = SheetVerifier(spark, args.output, args.rules).findings()
        mismatches, count = materialize_counted(
            findings.filter(findings.status != INTACT)
        )
        if count:
            mismatches.orderBy("run_date", "place", "clinic").show(truncate=False)
            raise CorruptOutputError(
                f"{count} sheets in {args.output} differ from their report"
            )
    print("All sheets are intact")


def repair(spark: SparkSession, args: Namespace) -> None:
    """Republish the stored reports for run dates with corrupt sheets."""
    repaired_dates = SheetVerifier(spark, args.output, args.rules).repair()
    print(f"Published again: {', '.join(map(str, repaired_dates)) or 'none'}")


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Check an output folder for missed runs and drops in clinic size or hours."""
    RunMonitor(_outputs(spark, args)).run().orderBy(
        "calendar_date", ascending=False
    ).show()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the current entries table by removing superseded versions."""
    CurrentEntries(spark, args.output).compact()


def clean_lookup(spark: SparkSession, args: Namespace) -> None:
    """Save a copy of a CSV lookup table with duplicate and incomplete rows removed."""
    lookup = LocationLookup(spark, args.output)
    lookup.check_out(read_csv(spark, args.input, StructType()))
    lookup.clean()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in the input folder."""
    job_kwargs = {"run_date": args.run_date} if args.job == "report" else {}
    job = STREAMING_JOBS[args.job](
        spark, args.output, _open_source_tables(spark, args), args.rules, **job_kwargs
    )
    job.run(args.input, args.every, args.max_files)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables and write its result to a new Parquet folder."""
    query_fn = QUERIES[args.name]
    with scratch_scope():
        query_fn(
            spark, args.input, **_parse_parameters(query_fn, args.set)
        ).write.parquet(args.output)


def status(spark: SparkSession, args: Namespace) -> None:
    """Show the current report's period and sheets, and the status of recent runs."""
    outputs = _outputs(spark, args)
    outputs.reports.settle()
    run_date = outputs.reports.current_date()
    print(f"Current report: {run_date}")
    if period := outputs.reports.sheets.period(run_date):
        print(f"Period: {period.kind}, from {period.start} until before {period.end}")
    print(f"Sheets: {outputs.reports.sheets.location(run_date) or 'none'}")
    if outputs.folder.exists("runs"):
        outputs.runs().orderBy("started_at", ascending=False).show(truncate=False)


def _parse_parameters(query_fn: Callable, pairs: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` pairs into keyword arguments using the type hints of ``query_fn``."""
    type_hints = get_type_hints(query_fn)
    parameters = {}
    for name, text in (pair.split("=", 1) for pair in pairs):
        if name not in type_hints:
            raise ValueError(f"{query_fn.__name__} has no parameter {name}")
        param_type = next(iter(get_args(type_hints[name])), type_hints[name])
        parameters[name] = {date: as_date, Period: Period.parse}.get(
            param_type, param_type
        )(text)
    return parameters


def _pause(text: str) -> timedelta:
    """Parse a duration such as ``5 minutes``."""
    amount, unit = text.split()
    return timedelta(**{f"{unit.removesuffix('s')}s": float(amount)})


def _open_source_tables(spark: SparkSession, args: Namespace) -> Tables:
    source = args.source
    if source == "database":
        relations = dict(pair.split("=", 1) for pair in args.relation)
        source = Database.from_environment(relations=relations)
    return open_source(spark, source)


def _outputs(spark: SparkSession, args: Namespace) -> Outputs:
    return Outputs(spark, args.output, args.shared_folder, args.rules)


_ARGUMENTS = {
    "job": dict(choices=STREAMING_JOBS),
    "name": dict(choices=QUERIES, metavar="NAME", help="one of: %(choices)s"),
    "--source": dict(
        required=True, help="a folder of tables, a landing folder, or 'database'"
    ),
    "--relation": dict(
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="the database's name for a table",
    ),
    "--input": dict(required=True, help="the file or folder to read"),
    "--output": dict(required=True, help="the folder of the results"),
    "--shared-folder": dict(help="a second folder that gets a copy of the report"),
    "--rules": dict(
        type=Rules.from_file, help="a TOML file that overrides the default rules"
    ),
    "--run-date": dict(type=as_date, help="the run day (default: today)"),
    "--start-date": dict(
        type=as_date, help="cover the days from this one through the run day"
    ),
    "--end-date": dict(type=as_date, help="stop before this day"),
    "--month": dict(
        type=as_date, help="any day of the one month to rebuild (default: all)"
    ),
    "--raw-folder": dict(help="a folder of older CSV pulls whose dates also count"),
    "--subfolders": dict(
        action="store_true", help="also look into the raw folder's subfolders"
    ),
    "--last": dict(type=int, default=40, help="how many reports to show"),
    "--since": dict(
        type=int, help="the run_no to compare with (default: the day's first)"
    ),
    "--save-to": dict(help="a new Parquet folder for the whole result"),
    "--detail": dict(help="a CSV to read instead of the run day's saved detail"),
    "--summary": dict(help="a CSV to read instead of the run day's saved summary"),
    "--meetings": dict(
        help="a CSV to read instead of the run day's saved meeting hours"
    ),
    "--every": dict(
        type=_pause, help="keep running with this pause, such as '5 minutes'"
    ),
    "--max-files": dict(
        type=int, help="about how many files' rows to take into one micro-batch"
    ),
    "--retention-days": dict(
        type=int, default=RETENTION_DAYS, help="how long pulls stay at hand"
    ),
    "--set": dict(
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query, such as top=5 or period=2025-01-01/2025-04-01",
    ),
}

_SOURCE_OPTIONS = ("--source", "--relation")

_COMMANDS = {
    report: (
        *_SOURCE_OPTIONS,
        "--output",
        "--shared-folder",
        "--rules",
        "--run-date",
        "--start-date",
    ),
    extract: (
        *_SOURCE_OPTIONS,
        "--output",
        "--rules",
        "--run-date",
        "--start-date",
        "--end-date",
        "--raw-folder",
        "--subfolders",
    ),
    transform: ("--output", "--rules", "--run-date", "--detail"),
    merge: (
        "--output",
        "--shared-folder",
        "--rules",
        "--run-date",
        "--summary",
        "--meetings",
    ),
    backfill: (*_SOURCE_OPTIONS, "--output", "--rules", "--month"),
    land: (*_SOURCE_OPTIONS, "--output"),
    load: ("--input", "--output"),
    replay: (*_SOURCE_OPTIONS, "--input", "--output", "--rules"),
    expire: ("--input", "--output", "--run-date", "--retention-days"),
    expire_pulls: ("--output", "--run-date", "--retention-days"),
    check_pulls: ("--output",),
    catalog: ("--output", "--last"),
    changes: ("--output", "--run-date", "--since", "--save-to"),
    verify: ("--output", "--rules"),
    repair: ("--output", "--rules"),
    monitor: ("--output",),
    compact: ("--output",),
    clean_lookup: ("--input", "--output"),
    stream: (
        "job",
        *_SOURCE_OPTIONS,
        "--input",
        "--output",
        "--rules",
        "--run-date",
        "--every",
        "--max-files",
    ),
    query: ("name", "--input", "--output", "--set"),
    status: ("--output",),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = ArgumentParser(prog="tandemhours", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(
            run=handler, run_date=date.today(), rules=DEFAULT_RULES, shared_folder=None
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tandemhours").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(f"tandemhours {args.run.__name__}"), args)
    except Exception:
        log.exception("%s failed", args.run.__name__)
        return 1
    return 0
