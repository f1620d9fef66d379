"""Alert once per provider and month, on the entry that takes their direct time over the limit."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from tandemhours.functions.clock import MINUTES_PER_HOUR, month_of
from tandemhours.operators.ordered import running_sum, scan_groups
from tandemhours.plans.entries import entry_minutes, with_role
from tandemhours.rules import DIRECT
from tandemhours.sinks.table import PartitionedTable, get_partition_values
from tandemhours.streaming.job import StreamJob, for_each_batch
from tandemhours.workspace import materialize

_KEY_COLUMNS = ["month_start", "provider_contact_id"]
_ARRIVAL_ORDER = ["entered_at", "billing_entry_id"]


class HighHoursAlerts(StreamJob):
    """Appends each alert in the batch that triggers it, and never duplicates or retracts one.

    The state is a persisted total per provider and month. Most totals cannot reach the limit in a
    given batch and are simply incremented. Only entries for the remaining totals are sorted.
    """

    needs_order = True

    @cached_property
    def totals(self) -> PartitionedTable:
        """The cumulative ``minutes`` and ``is_alerted`` flag per provider and month."""
        return PartitionedTable(
            self.spark, self.folder / "direct_totals", "month_start"
        )

    @cached_property
    def alerts(self) -> PartitionedTable:
        """The alerts, partitioned by the batch that raised them."""
        return PartitionedTable(self.spark, self.folder / "high_hours_alerts", "batch")

    def writers(self, arrivals: DataFrame) -> dict[str, DataStreamWriter]:
        entries = with_role(
            arrivals, self.tables["service_codes"], [DIRECT], self.rules
        )
        return {"high_hours_alerts": for_each_batch(entries, self.apply)}

    def apply(self, entries: DataFrame, batch_id: int) -> None:
        """Apply a batch of direct entries, skipping it if it is already committed to the totals.

        The totals are committed last. If the job stops before that, the retried batch produces
        the same alerts and overwrites the earlier ones.
        """
        last_commit = self.totals.last_commit()
        if batch_id <= last_commit.batch_id:
            return
        increments = (
            entries.withColumn("month_start", month_of("service_end_time"))
            .select(*_KEY_COLUMNS, *_ARRIVAL_ORDER, entry_minutes().alias("step"))
            .dropna()
        )
        months = last_commit.folders.keys() & get_partition_values(
            increments, "month_start"
        )
        summary_df = materialize(
            _summarize_batch_changes(
                increments, self.totals.read(months) if months else None
            )
        )

        alerts = _find_first_limit_breach(
            increments, summary_df, self.rules.high_hours_limit * MINUTES_PER_HOUR
        )
        write_result = self.alerts.write(
            alerts.withColumn("batch", lit(batch_id)), replace=[]
        )
        new_alerts = write_result.read([batch_id] if write_result.rows_written else [])
        totals = summary_df.join(new_alerts, _KEY_COLUMNS, "left").selectExpr(
            *_KEY_COLUMNS,
            "before + change AS minutes",
            "is_alerted OR batch IS NOT NULL AS is_alerted",
        )
        self.totals.write(
            totals.hint("rebalance", "month_start"), months, batch_id=batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch")


def _summarize_batch_changes(
    increments: DataFrame, totals: DataFrame | None
) -> DataFrame:
    """Return each total ``before`` the batch, its net ``change`` and its maximum ``rise``."""
    combined_df = increments.selectExpr(
        *_KEY_COLUMNS, "step", "0L AS minutes", "false AS is_alerted"
    )
    if totals is not None:
        combined_df = combined_df.unionByName(totals.withColumn("step", lit(0)))
    return combined_df.groupBy(*_KEY_COLUMNS).agg(
        F.sum("minutes").alias("before"),
        F.sum("step").alias("change"),
        expr("sum(greatest(step, 0)) AS rise"),
        bool_or("is_alerted").alias("is_alerted"),
    )


def _find_first_limit_breach(
    increments: DataFrame, summary_df: DataFrame, limit: float
) -> DataFrame:
    candidate_totals = summary_df.filter(f"NOT is_alerted AND before + rise > {limit}")
    candidates = increments.join(
        candidate_totals.select(*_KEY_COLUMNS, "before"), _KEY_COLUMNS
    )
    return (
        scan_groups(
            candidates, _KEY_COLUMNS, _ARRIVAL_ORDER, {"so_far": running_sum("step")}
        )
        .withColumn("running_minutes", expr("before + so_far"))
        .filter(col("running_minutes") > limit)
        .groupBy(*_KEY_COLUMNS)
        .agg(F.min(struct(*_ARRIVAL_ORDER, "running_minutes")).alias("first"))
        .select(
            *_KEY_COLUMNS,
            "first.billing_entry_id",
            "first.entered_at",
            "first.running_minutes",
        )
    )
