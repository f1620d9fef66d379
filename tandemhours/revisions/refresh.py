"""Incrementally refresh stored overlap hours from revisions, avoiding a full recompute."""

from pyspark.sql import DataFrame, SparkSession

from tandemhours.files import Folder
from tandemhours.periods import Period
from tandemhours.plans.entries import CLIENT_ROLES, filter_by_period, with_role
from tandemhours.plans.overlap import SESSION_KEY, overlap_hours
from tandemhours.revisions.current import CurrentEntries
from tandemhours.rules import DEFAULT_RULES, Rules
from tandemhours.session import run_concurrently
from tandemhours.sinks.change_log import ChangeLog
from tandemhours.sources.tables import Tables
from tandemhours.workspace import materialize, materialize_counted, scratch_scope

_CLIENT_ID_COLUMN = "client_contact_id"


class OverlapStore:
    """Stores a period's overlap hours alongside the current entries they are derived from."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Tables,
        period: Period,
        rules: Rules = DEFAULT_RULES,
    ):
        self._entries = CurrentEntries(spark, path)
        self._overlap = ChangeLog(
            spark, Folder(spark, path) / "overlap_hours", _CLIENT_ID_COLUMN
        )
        self._tables = tables
        self._period = period
        self._rules = rules

    def open(self) -> None:
        """Initialize the entries and overlap tables if they do not already exist."""
        if not self._entries.exists():
            entries = self._tables["billing_entries"]
            staged_overlap, _ = run_concurrently(
                entries.sparkSession,
                lambda: self._overlap.stage_all(
                    self._overlap_of(self._labelled(entries))
                ),
                lambda: self._entries.store(entries),
            )
            staged_overlap.commit()
        elif not self._overlap.exists():
            self._overlap.write(self._overlap_of(self._labelled(self._entries.read())))

    def apply(self, revisions: DataFrame) -> int:
        """Merge a load of revisions, refresh the affected clients and return their count.

        The entries are committed last, so a load that fails earlier is treated as new on retry and
        refreshes the same clients again.
        """
        with scratch_scope():
            pending_merge = self._entries.stage_merge(revisions)
            affected_clients, client_count = materialize_counted(
                pending_merge.touched_clients()
            )

            def refresh_overlap() -> None:
                if client_count:
                    client_entries = materialize(
                        self._labelled(pending_merge.entries(affected_clients))
                    )
                    self._overlap.stage(
                        self._overlap_of(client_entries), replaced=affected_clients
                    ).commit()

            pending_merge.commit(refresh_overlap)
        return client_count

    def compact(self) -> None:
        """Rewrite both tables without superseded rows. Query results are unchanged."""
        self._entries.compact()
        self._overlap.compact()

    def read(self) -> DataFrame:
        """Return the stored overlap hours."""
        return self._overlap.read()

    def _labelled(self, entries: DataFrame) -> DataFrame:
        codes = self._tables["service_codes"]
        labelled = with_role(
            filter_by_period(entries, self._period), codes, CLIENT_ROLES, self._rules
        )
        return labelled.select(*SESSION_KEY)

    def _overlap_of(self, entries: DataFrame) -> DataFrame:
        return overlap_hours(entries, self._tables["therapy_clients"])
