"""Monitor the daily job's output for missed runs, drops in clinic row counts and reduced hours."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tandemhours.files import Folder
from tandemhours.functions.columns import coalesce_zero
from tandemhours.insights.clinics import diff_consecutive_runs
from tandemhours.jobs.outputs import Outputs
from tandemhours.plans.runs import (
    IS_SAME_MONTH,
    create_run_dates_df,
    build_run_calendar,
)
from tandemhours.quality.runs import compute_clinic_row_drift, compute_freshness
from tandemhours.session import run_concurrently
from tandemhours.sinks.table import PartitionedTable
from tandemhours.workspace import materialize, scratch_scope

# Maps each finding type to its count column.
_FINDING_COUNT_COLUMNS = {
    "alert": "drift_alerts",
    "added": "added_groups",
    "removed": "removed_groups",
    "reduced": "reduced_groups",
    "increased": "increased_groups",
}
_AUDIT_COUNT_COLUMNS = (
    "input_rows",
    "exact_duplicates",
    "keyed_duplicates",
    "supervisor_rows",
)


class RunMonitor:
    """Checks runs using only their saved summaries and metrics, without modifying their files.

    Findings are written to ``path``, which defaults to ``monitor`` in the output folder. Each
    execution overwrites the previous findings.
    """

    def __init__(self, outputs: Outputs, path: str | None = None):
        folder = Folder(outputs.spark, path or outputs.folder / "monitor")
        self._outputs = outputs
        self.alerted_clinics = PartitionedTable(
            outputs.spark, folder / "alerted_clinics"
        )
        self.changed_groups = PartitionedTable(outputs.spark, folder / "changed_groups")
        self.days = PartitionedTable(outputs.spark, folder / "days")

    def run(self) -> DataFrame:
        """Save the findings and return one row per day from the first run to the last.

        Runs with an empty summary are included. Alert and change counts are null when there is no
        earlier run in the same month to compare with. Audit counts are null on days without a run.
        """
        spark = self._outputs.spark
        metrics = self._outputs.metrics.read().select("run_date", *_AUDIT_COUNT_COLUMNS)
        runs = create_run_dates_df(spark, self._outputs.summary.dates())
        with scratch_scope():
            summaries = materialize(self._outputs.summary.read())
            drift_alerts = compute_clinic_row_drift(summaries, runs).filter("is_alert")
            staged_alerts, staged_changes = run_concurrently(
                spark,
                lambda: self.alerted_clinics.stage(drift_alerts),
                lambda: self.changed_groups.stage(
                    diff_consecutive_runs(summaries, runs)
                ),
            )
            run_stats = metrics.join(
                _count_findings(staged_alerts.read(), staged_changes.read(), runs),
                "run_date",
                "full",
            )
            freshness = compute_freshness(summaries, runs)
            staged_days = self.days.stage(
                freshness.join(
                    run_stats, expr("calendar_date = run_date"), "left"
                ).select(
                    *freshness.columns,
                    *_FINDING_COUNT_COLUMNS.values(),
                    *_AUDIT_COUNT_COLUMNS
                )
            )
        for staged_write in staged_alerts, staged_changes, staged_days:
            staged_write.commit()
        return self.days.read()


def _count_findings(
    alerts: DataFrame, changes: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count findings by type for each run that has a previous run in the same month."""
    alert_findings = alerts.selectExpr("run_date", "'alert' AS change_kind")
    findings = alert_findings.union(changes.select(*alert_findings.columns))
    finding_counts = (
        findings.groupBy("run_date")
        .pivot("change_kind", list(_FINDING_COUNT_COLUMNS))
        .count()
    )
    return (
        build_run_calendar(runs)
        .filter(IS_SAME_MONTH)
        .join(finding_counts, "run_date", "left")
        .select(
            "run_date",
            *(
                coalesce_zero(kind).alias(name)
                for kind, name in _FINDING_COUNT_COLUMNS.items()
            )
        )
    )
