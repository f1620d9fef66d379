"""Data quality checks for saved runs: transform row counts, completeness and freshness.

``runs`` is any table whose ``run_date`` column lists the runs. A run may have no summary rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr, size, struct

from tandemhours.functions.clock import business_days_after
from tandemhours.functions.columns import coalesce_zero
from tandemhours.plans import summary
from tandemhours.plans.runs import compare_with_previous_run, build_run_calendar
from tandemhours.quality.billing import ALLOWED_LAG_DAYS
from tandemhours.rules import DIRECT_ONLY_ROW, OVERLAP_ROW, SUPERVISION_ONLY_ROW
from tandemhours.workspace import materialize

# Flag a run as possibly incomplete if a clinic has under this percentage of its previous row count.
MIN_COMPLETENESS_PERCENT = 80

_ROW_TYPES = {
    "overlap_rows": OVERLAP_ROW,
    "direct_only_rows": DIRECT_ONLY_ROW,
    "supervision_only_rows": SUPERVISION_ONLY_ROW,
}


def merge_counting(detail: DataFrame) -> DataFrame:
    """Materialize ``merge_duplicates`` with per-row counts of ``copies`` and distinct ``variants``.

    Both counts reuse the deduplication shuffle. A row's variants differ only in the supervisor and
    in the spelling of names, so the collected set stays small regardless of the duplicate count.
    """
    variant_count = size(collect_set(struct(*summary.LABEL_COLUMNS))).cast("bigint")
    aggregations = count("*").alias("copies"), variant_count.alias("variants")
    return summary.merge_duplicates(
        summary.with_row_type(detail), *aggregations, save=True
    )


def compute_transform_metrics(
    deduplicated: DataFrame,
    summaries: DataFrame,
    runs: DataFrame,
    supervisors: DataFrame | None = None,
) -> DataFrame:
    """Count the rows that each transform step removed, kept or relabelled, per run.

    Takes the output of ``merge_counting`` and its ``roll_up``. Dates in ``runs`` with no rows get
    zero counts. Scans ``deduplicated`` once if its materialized ``supervisor_names`` result is
    passed as ``supervisors``, and twice otherwise.
    """
    if supervisors is None:
        supervisors = materialize(summary.supervisor_names(deduplicated))
    row_type_flags = (
        f"int(NOT is_supervisor AND row_type = '{row_type}') AS {name}"
        for name, row_type in _ROW_TYPES.items()
    )
    counts = summary.with_supervisor_flag(deduplicated, supervisors).selectExpr(
        "run_date",
        "copies",
        "variants",
        "1 AS merged",
        "int(NOT is_supervisor) AS kept",
        *row_type_flags,
    )
    for step_counts in (
        runs.select("run_date"),
        supervisors.selectExpr("run_date", "1 AS supervisor_names"),
        summaries.selectExpr(
            "run_date", "1 AS summary_rows", "int(is_relabelled) AS relabelled"
        ),
    ):
        counts = counts.unionByName(step_counts, allowMissingColumns=True)
    return (
        counts.groupBy("run_date")
        .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in counts.columns[1:]))
        .selectExpr(
            "run_date",
            "copies AS input_rows",
            "copies - variants AS exact_duplicates",
            "variants - merged AS keyed_duplicates",
            "supervisor_names",
            "merged - kept AS supervisor_rows",
            *_ROW_TYPES,
            f"kept - {' - '.join(_ROW_TYPES)} AS other_rows",
            "summary_rows",
            "relabelled AS relabelled_rows",
        )
    )


def compute_clinic_row_drift(summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each clinic's row count with the previous run and flag sharp drops."""
    current_count = coalesce_zero("row_count")
    previous_count = coalesce_zero("previous_row_count")
    return compare_with_previous_run(
        summaries, runs, ["clinic"], row_count=count("*")
    ).select(
        "run_date",
        "clinic",
        "previous_run_date",
        current_count.alias("row_count"),
        previous_count.alias("previous_count"),
        (current_count * 100 < previous_count * MIN_COMPLETENESS_PERCENT).alias(
            "is_alert"
        ),
    )


def compute_freshness(summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the report's age in business days for each day from the first run to the last."""
    active_dates = "sequence(run_date, coalesce(next_run_date - 1, run_date))"
    lag = business_days_after("run_date", "calendar_date")
    return (
        build_run_calendar(runs)
        .join(summaries.groupBy("run_date").count(), "run_date", "left")
        .withColumn("calendar_date", explode(expr(active_dates)))
        .select(
            "calendar_date",
            expr("IF(calendar_date = run_date, coalesce(count, 0), 0) AS row_count"),
            col("run_date").alias("latest_run_date"),
            lag.alias("lag_business_days"),
            (lag > ALLOWED_LAG_DAYS).alias("is_breach"),
        )
    )
