"""Monthly meeting hours, updated incrementally as entries arrive."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from tandemhours.functions.clock import month_of
from tandemhours.plans.entries import with_role
from tandemhours.plans.meetings import filter_meeting_entries, sum_meeting_hours
from tandemhours.rules import MEETING
from tandemhours.sinks.table import PartitionedTable
from tandemhours.sinks.upsert import stage_upsert
from tandemhours.streaming.job import StreamJob, for_each_batch
from tandemhours.workspace import materialize

_KEY_COLUMNS = ("month_start", "provider_contact_id")


class MeetingTotals(StreamJob):
    """Maintains the meeting count and hours per provider and month.

    A meeting counts however late it arrives, so there is no watermark. The state is two numbers
    per provider and month, and a batch rewrites only the month partitions whose totals changed.
    """

    @cached_property
    def table(self) -> PartitionedTable:
        """The stored totals, partitioned by month."""
        return PartitionedTable(
            self.spark, self.folder / "meeting_totals", "month_start"
        )

    def writers(self, arrivals: DataFrame) -> dict[str, DataStreamWriter]:
        entries = with_role(
            arrivals, self.tables["service_codes"], [MEETING], self.rules
        )
        totals = (
            filter_meeting_entries(entries)
            .filter("service_end_time IS NOT NULL")
            .withColumn("month_start", month_of("service_end_time"))
            .groupBy(*_KEY_COLUMNS)
            .agg(count("*").alias("meeting_count"), sum_meeting_hours())
        )
        return {
            "meeting_totals": for_each_batch(totals, self.apply).outputMode("update")
        }

    def apply(self, updated_totals: DataFrame, batch_id: int) -> None:
        """Upsert the updated totals. They are full totals, not deltas, so this is idempotent."""
        stage_upsert(self.table, materialize(updated_totals), _KEY_COLUMNS).commit()

    def result(self) -> DataFrame:
        return self.table.read()
