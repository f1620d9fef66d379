"""Transform job (stage two): aggregate the hours detail by provider and clinic and save the summary."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tandemhours import schemas
from tandemhours.jobs.outputs import Outputs, RunRecord
from tandemhours.plans.runs import with_run_date, create_run_dates_df
from tandemhours.plans.summary import (
    select_summary_columns,
    high_hours,
    roll_up,
    summary_order,
    supervisor_names,
)
from tandemhours.quality.runs import merge_counting, compute_transform_metrics
from tandemhours.session import run_concurrently
from tandemhours.sinks.table import get_partition_values
from tandemhours.sources.csv_files import empty_as_null, read_csv
from tandemhours.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


def summarise_runs(
    detail: DataFrame,
    outputs: Outputs,
    run_dates: Sequence[date | str],
    run: RunRecord | None = None,
) -> DataFrame:
    """Write each run's summary, dropped-row metrics and high-hours exceptions.

    The supervisor list is materialized once and reused for the summary and the metrics. The
    returned summary is backed by a materialized table in the shared folder.
    """
    spark = outputs.spark
    rules = outputs.rules
    period = run and run.period
    merged_df = merge_counting(detail)
    supervisors_df = materialize(supervisor_names(merged_df))
    hours_df = materialize(roll_up(merged_df, rules, supervisors_df))
    summary_df = select_summary_columns(hours_df)
    metrics_df = compute_transform_metrics(
        merged_df, hours_df, create_run_dates_df(spark, run_dates), supervisors_df
    )
    summary_stats, exception_stats, _ = run_concurrently(
        spark,
        lambda: outputs.summary.write(
            summary_df, run_dates, period, order=summary_order()
        ),
        lambda: outputs.exceptions.write(
            high_hours(summary_df, rules).hint("rebalance"), run_dates
        ),
        lambda: outputs.metrics.write(metrics_df, run_dates),
    )
    warnings = []
    if exception_count := exception_stats["rows"]:
        warnings.append(
            f"{exception_count} summary rows have over {rules.high_hours_limit} direct hours"
        )
        log.warning(warnings[-1])
    if run is not None:
        run.row_counts["summary"] = summary_stats["rows"]
        run.warnings += warnings
    return summary_df


def transform(
    detail: DataFrame,
    outputs: Outputs,
    run_dates: Sequence[date | str] | None = None,
    run: RunRecord | None = None,
) -> DataFrame:
    """Apply ``summarise_runs`` to any number of runs in one pass and read back the saved summaries.

    ``run_dates`` defaults to the run dates in ``detail``. A file is written for every run date,
    even if it has no output rows.
    """
    if run_dates is None:
        run_dates = get_partition_values(detail, "run_date")
    with scratch_scope():
        summarise_runs(detail, outputs, run_dates, run)
    return outputs.summary.read(run_dates)


def run_transform(
    outputs: Outputs, run_date: date, detail_path: str | None = None
) -> RunRecord:
    """Run only the transform stage, on the saved detail for ``run_date`` or the CSV at ``detail_path``."""
    with outputs.recorded_run("transform", run_date) as run:
        if detail_path is None:
            detail = empty_as_null(outputs.detail.read([run_date]))
            run.period = outputs.detail.period(run_date)
        else:
            raw_df = read_csv(
                outputs.spark, detail_path, schemas.DETAIL, optional=["row_type"]
            )
            detail = with_run_date(raw_df, run_date)
        transform(detail, outputs, [run_date], run)
    return run
