"""Incremental refresh of the month-to-date report from streaming entries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tandemhours.functions.hours import to_hours
from tandemhours.periods import Period
from tandemhours.plans.detail import build_hours_detail
from tandemhours.plans.entries import (
    ALL_ROLES,
    CLIENT_ROLES,
    entry_minutes,
    filter_by_period,
    filter_by_role,
    with_role,
)
from tandemhours.plans.meetings import filter_meeting_entries
from tandemhours.plans.overlap import SESSION_KEY
from tandemhours.plans.report import build_compliance_report
from tandemhours.plans.runs import with_run_date
from tandemhours.plans.summary import select_summary_columns, merge_duplicates, roll_up
from tandemhours.rules import DEFAULT_RULES, Rules
from tandemhours.session import run_concurrently
from tandemhours.sinks.change_log import ChangeLog
from tandemhours.sinks.reports import ReportStore
from tandemhours.sources.tables import Tables
from tandemhours.streaming.job import StreamJob, for_each_batch
from tandemhours.workspace import materialize, materialize_counted

_CLIENT = "client_contact_id"
_PROVIDER = "provider_contact_id"


class LiveReport(StreamJob):
    """Publishes the full report for one run date after each micro-batch that affects it.

    A client's detail rows depend only on that client's entries, so only the clients in a batch are
    recomputed and deduplicated. Meeting minutes are running totals. Only the final roll-up is fully
    recomputed, because a single new supervisor can remove rows anywhere in it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Tables,
        rules: Rules = DEFAULT_RULES,
        *,
        run_date: date,
    ):
        super().__init__(spark, path, tables, rules)
        self.run_date = run_date
        self.reports = ReportStore(spark, path, rules)
        # Each run date covers a different period, so it needs its own checkpoint and state.
        self._name = f"live_report_{run_date}"
        state_dir = self.folder / self._name
        self._entries = ChangeLog(
            spark, f"{state_dir}/entries", _CLIENT, ranged_by=_CLIENT
        )
        self._merged = ChangeLog(spark, f"{state_dir}/merged_detail", _CLIENT)
        self._meetings = ChangeLog(
            spark, f"{state_dir}/meetings", _PROVIDER, ranged_by=_PROVIDER
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        month_to_date_df = filter_by_period(
            stream_df, Period.month_to_date(self.run_date)
        )
        entries = with_role(
            month_to_date_df, self.tables["service_codes"], ALL_ROLES, self.rules
        )
        return {self._name: for_each_batch(entries.select(*SESSION_KEY), self.apply)}

    def apply(self, entries: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of role-labelled entries. Each table skips committed batches."""
        entries, row_count = materialize_counted(entries)
        if not row_count and batch_id > 0:
            return
        run_concurrently(
            self.spark,
            lambda: self._refresh_clients(
                filter_by_role(entries, *CLIENT_ROLES), batch_id
            ),
            lambda: self._add_meetings(filter_meeting_entries(entries), batch_id),
        )
        meetings = self._meetings.read().select(
            _PROVIDER,
            lit(True).alias("bacb_supervision_codes_binary"),
            to_hours("minutes").alias("bacb_supervision_hours"),
        )
        summary = select_summary_columns(roll_up(self._merged.read(), self.rules))
        report = build_compliance_report(
            summary, with_run_date(meetings, self.run_date)
        )
        self.reports.publish(report, self.run_date, Period.month_to_date(self.run_date))

    def _refresh_clients(self, entries: DataFrame, batch_id: int) -> None:
        new_entries = entries.dropna(subset=[_CLIENT])
        if batch_id > self._entries.last_batch_id():
            self._entries.stage(new_entries, new_entries.limit(0), batch_id).commit()
        if batch_id > self._merged.last_batch_id():
            affected_clients = materialize(new_entries.select(_CLIENT).distinct())
            client_entries = self._entries.read(only=affected_clients)
            detail = with_run_date(
                build_hours_detail(client_entries, self.tables, self.rules),
                self.run_date,
            )
            self._merged.stage(
                merge_duplicates(materialize(detail)), affected_clients, batch_id
            ).commit()

    def _add_meetings(self, meetings: DataFrame, batch_id: int) -> None:
        if batch_id <= self._meetings.last_batch_id():
            return
        minutes_df = meetings.select(_PROVIDER, entry_minutes().alias("minutes"))
        affected_providers = minutes_df.select(_PROVIDER).distinct()
        if self._meetings.exists():
            minutes_df = minutes_df.union(self._meetings.read(only=affected_providers))
        totals = minutes_df.groupBy(_PROVIDER).agg(F.sum("minutes").alias("minutes"))
        self._meetings.stage(totals, affected_providers, batch_id).commit()

    def result(self) -> DataFrame:
        return self.reports.read([self.run_date])
