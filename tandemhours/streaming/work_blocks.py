"""Incremental sessionization of direct sessions into continuous work blocks."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, trunc
from pyspark.sql.streaming import DataStreamWriter

from tandemhours.functions.clock import align_down, day_of, to_minute_index
from tandemhours.plans.entries import with_role
from tandemhours.rules import DIRECT
from tandemhours.sinks.table import PartitionedTable
from tandemhours.streaming.job import StreamJob, for_each_batch
from tandemhours.streaming.timeliness import has_valid_duration, is_timely

MAX_BREAK_MINUTES = 30


class WorkBlocks(StreamJob):
    """Maintains each provider's work blocks: runs of sessions at most ``MAX_BREAK_MINUTES`` apart.

    Spark's session windows would not emit the latest blocks until the watermark passes them.
    Instead, every block is written immediately, partitioned by the week in which it ends, and each
    micro-batch is merged with the stored partitions that its sessions could affect.
    """

    @cached_property
    def table(self) -> PartitionedTable:
        """The target table of work blocks."""
        return PartitionedTable(self.spark, self.folder / "work_blocks", "end_week")

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = stream_df.filter(is_timely() & has_valid_duration()).dropna(
            subset=["provider_contact_id"]
        )
        sessions = with_role(
            valid_df, self.tables["service_codes"], [DIRECT], self.rules
        )
        return {"work_blocks": for_each_batch(sessions, self.apply)}

    def apply(self, sessions: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of sessions into the table, unless it is already committed."""
        last_commit = self.table.last_commit()
        if batch_id <= last_commit.batch_id:
            return
        blocks = sessions.selectExpr(
            "provider_contact_id",
            "service_start_time AS block_start",
            "service_end_time AS block_end",
            "1L AS entry_count",
        )
        affected_weeks = []
        if last_commit.folders:
            min_week = blocks.agg(
                F.min(_truncate_to_week(col("block_start") - _max_break_interval()))
            ).first()[0]
            affected_weeks = [
                week
                for week in last_commit.folders
                if min_week and week >= min_week.isoformat()
            ]
            blocks = blocks.unionByName(
                self.table.read(affected_weeks).drop("end_week")
            )
        merged_df = merge_blocks(blocks).withColumn(
            "end_week", _truncate_to_week(col("block_end"))
        )
        self.table.write(
            merged_df.hint("rebalance", "end_week"), affected_weeks, batch_id=batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("end_week")


def merge_blocks(blocks: DataFrame) -> DataFrame:
    """Merge each provider's blocks that overlap or are at most ``MAX_BREAK_MINUTES`` apart.

    Blocks that start in the same half-hour slot always merge. They are pre-aggregated, so the
    window function processes at most 48 rows per provider and day.
    """

    def aggregate_blocks(df: DataFrame, group_key: Column) -> DataFrame:
        return (
            df.withColumn("group", group_key)
            .groupBy("provider_contact_id", "group")
            .agg(
                F.min("block_start").alias("block_start"),
                F.max("block_end").alias("block_end"),
                F.sum("entry_count").alias("entry_count"),
            )
            .drop("group")
        )

    provider_window = Window.partitionBy("provider_contact_id").orderBy("block_start")
    prev_max_end = F.max("block_end").over(
        provider_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    slots_df = aggregate_blocks(
        blocks, align_down(to_minute_index("block_start"), MAX_BREAK_MINUTES)
    )
    flagged_df = slots_df.withColumn(
        "after_break", col("block_start") > prev_max_end + _max_break_interval()
    )
    return aggregate_blocks(flagged_df, count_if("after_break").over(provider_window))


def _max_break_interval() -> Column:
    return lit(timedelta(minutes=MAX_BREAK_MINUTES))


def _truncate_to_week(timestamp: Column) -> Column:
    return trunc(day_of(timestamp), "week")
