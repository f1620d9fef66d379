"""Output datasets and per-run audit records for the report jobs."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tandemhours import schemas
from tandemhours.files import Folder
from tandemhours.periods import Period, period_to_fields
from tandemhours.plans.runs import create_run_dates_df
from tandemhours.rules import DEFAULT_RULES, Rules
from tandemhours.sinks.csv_table import DatePartitionedCsv
from tandemhours.sinks.reports import ReportStore
from tandemhours.sinks.table import PartitionedTable
from tandemhours.sources.tables import load_parquet_tables

log = logging.getLogger(__name__)

_RUN_SCHEMA = (
    "job string, run_date date, started_at timestamp, finished_at timestamp, status string,"
    " error string, row_counts map<string, bigint>, warnings array<string>,"
    " period_kind string, window_start date, window_end date"
)


@dataclass
class RunRecord:
    """Audit record for one run. Stores counts only, never names or connection details."""

    job: str
    run_date: date
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    finished_at: datetime | None = None
    status: str = "failure"
    error: str | None = None
    row_counts: dict[str, int] = field(default_factory=dict)
    warnings: list[str] = field(default_factory=list)
    period: Period | None = None
    """The period the run covers. Downstream stages inherit it from their saved input."""

    def text(self) -> str:
        """Serialize the record as a single line of JSON."""
        record = asdict(self) | period_to_fields(self.period)
        del record["period"]
        return json.dumps(record, default=lambda value: value.isoformat())


class Outputs:
    """The output datasets of each stage and the business rules used to produce them.

    ``shared_path`` is an optional second folder that receives a copy of each published report.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shared_path: str | None = None,
        rules: Rules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.rules = rules
        self.folder = Folder(spark, path)
        self.detail = DatePartitionedCsv(
            spark, path, "detail", schemas.with_run_date_field(schemas.DETAIL)
        )
        self.meetings = DatePartitionedCsv(
            spark, path, "meetings", schemas.with_run_date_field(schemas.MEETINGS)
        )
        self.summary = DatePartitionedCsv(
            spark, path, "summary", schemas.with_run_date_field(schemas.SUMMARY)
        )
        self.exceptions = DatePartitionedCsv(
            spark, path, "exceptions", schemas.with_run_date_field(schemas.HIGH_HOURS)
        )
        self.metrics = PartitionedTable(spark, self.folder / "metrics", "run_date")
        self.reports = ReportStore(spark, path, rules)
        self.shared_reports = (
            ReportStore(spark, shared_path, rules) if shared_path else None
        )

    @contextmanager
    def recorded_run(self, job: str, run_date: date) -> Iterator[RunRecord]:
        """Record the block's success or failure in ``runs/``. Exceptions are re-raised."""
        run = RunRecord(job, run_date)
        try:
            yield run
            run.status = "success"
        except Exception as error:
            run.error = type(error).__name__
            raise
        finally:
            run.finished_at = datetime.now(UTC)
            log.info(
                "%s for %s: %s, rows %s", job, run_date, run.status, run.row_counts
            )
            record_path = (
                f"runs/{run.started_at:%Y%m%dT%H%M%S}-{job}-{uuid.uuid4().hex[:8]}.json"
            )
            self.folder.create_text(record_path, run.text())

    def runs(self) -> DataFrame:
        """Return one row per recorded run."""
        return self.spark.read.schema(_RUN_SCHEMA).json(self.folder / "runs")

    def findings(self, run_date: date) -> DataFrame:
        """Return the union of a run's metrics and exceptions, each with a ``finding_count``."""
        metric_findings = self.metrics.read([run_date]).unpivot(
            "run_date", None, "finding", "finding_count"
        )
        exceptions = self.exceptions.read([run_date]).drop("excess_hours")
        exception_findings = exceptions.selectExpr(
            "*", "'high_hours' AS finding", "1L AS finding_count"
        )
        return metric_findings.unionByName(exception_findings, allowMissingColumns=True)


def read_saved_runs(
    spark: SparkSession, path: str, table_name: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of ``detail_pulls`` or ``summary_archive`` and a DataFrame of run dates.

    ``path`` is either an output folder or a folder of Parquet tables. For an output folder, the
    run dates include runs that produced no rows.
    """
    outputs = Outputs(spark, path)
    dataset = {"detail_pulls": outputs.detail, "summary_archive": outputs.summary}[
        table_name
    ]
    if run_dates := dataset.dates():
        return dataset.read(run_dates), create_run_dates_df(spark, run_dates)
    df = load_parquet_tables(spark, path)[table_name]
    return df, df
