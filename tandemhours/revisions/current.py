"""The current-state table of billing entries, maintained by merging in revisions."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from tandemhours.files import Folder
from tandemhours.revisions.versions import ENTRY_ID_COLUMN, EntryVersionIndex
from tandemhours.schemas import ENTRY_CONTENT_COLUMNS
from tandemhours.session import run_concurrently
from tandemhours.sinks.change_log import ChangeLog, filter_superseding_changes
from tandemhours.sinks.table import StagedWrite
from tandemhours.workspace import scratch_scope

# Sort key for an entry's revisions. The latest revision takes precedence.
REVISION_ORDER = ("revised_at", "revision_id")

IS_DELETE = "change_kind = 'delete'"

# The equivalent sort key for stored rows. Any revision supersedes the original entry.
_STORED_ORDER = ("revision_id IS NOT NULL", "updated_at", "revision_id")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each entry, regardless of duplicates or delivery order."""
    value_columns = [name for name in revisions.columns if name != ENTRY_ID_COLUMN]
    latest = max_by(struct(*value_columns), struct(*REVISION_ORDER))
    return (
        revisions.groupBy(ENTRY_ID_COLUMN)
        .agg(latest.alias("last"))
        .select(ENTRY_ID_COLUMN, "last.*")
    )


@dataclass(frozen=True)
class PendingMerge:
    """Revisions staged as a separate load and not yet visible to readers."""

    table: ChangeLog
    versions: EntryVersionIndex
    draft: StagedWrite
    changes: DataFrame

    def entries(self, clients: DataFrame | None = None) -> DataFrame:
        """Return the post-merge entries. If ``clients`` is given, only their entries are read."""
        return _exclude_deleted(self.table.read(self.draft.content, clients))

    def commit(self, *pre_commit_actions: Callable[[], object]) -> None:
        """Make the merge visible to readers once all ``pre_commit_actions`` have succeeded."""
        run_concurrently(
            self.changes.sparkSession,
            partial(self.versions.follow, self.draft),
            *pre_commit_actions,
        )
        self.draft.commit()

    def touched_clients(self) -> DataFrame:
        """Return the distinct clients of the changed entries, both before and after the merge."""
        client_ids_expr = (
            "explode(array(client_contact_id, replaced.client_contact_id))"
        )
        return (
            self.changes.selectExpr(f"{client_ids_expr} AS client_contact_id")
            .dropna()
            .distinct()
        )


class CurrentEntries:
    """Billing entries with all merged revisions applied.

    A merge reads and writes only the entries that it changes. A deleted entry is kept as a
    tombstone, so that an older, late-arriving update cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self._table = ChangeLog(
            spark, folder / "current_entries", ENTRY_ID_COLUMN, "client_contact_id"
        )
        self._versions = EntryVersionIndex(spark, folder / "entry_versions")

    def exists(self) -> bool:
        """Return whether the table has been initialized."""
        return self._table.exists()

    def store(self, entries: DataFrame) -> None:
        """Initialize the table from the original, unrevised entries."""
        self._rewrite(
            entries.selectExpr(
                ENTRY_ID_COLUMN,
                *ENTRY_CONTENT_COLUMNS,
                "bigint(NULL) AS revision_id",
                "entered_at AS updated_at",
                "false AS is_deleted",
            )
        )

    def stage_merge(self, revisions: DataFrame) -> PendingMerge:
        """Stage a merge of the revisions, skipping any that are already merged or superseded."""
        updates = get_latest_revisions(revisions).selectExpr(
            ENTRY_ID_COLUMN,
            *ENTRY_CONTENT_COLUMNS,
            "revision_id",
            "revised_at AS updated_at",
            f"{IS_DELETE} AS is_deleted",
        )
        changes = filter_superseding_changes(
            updates, self.versions_of, ENTRY_ID_COLUMN, _STORED_ORDER
        )
        replaced = changes.filter("replaced IS NOT NULL").select("replaced.*")
        staged_write = self._table.stage(changes.drop("replaced"), replaced)
        return PendingMerge(self._table, self._versions, staged_write, changes)

    def versions_of(self, entry_ids: DataFrame) -> DataFrame:
        """Look up the stored client and latest change for the given ids, including tombstones."""
        return self._versions.look_up(entry_ids, self._table.loads())

    def merge(self, revisions: DataFrame) -> None:
        """Apply revisions. Readers see the previous snapshot until the merge commits."""
        with scratch_scope():
            self.stage_merge(revisions).commit()

    def compact(self) -> None:
        """Rewrite the table without superseded versions. Query results are unchanged."""
        self._rewrite(self._table.read())

    def read(self, clients: DataFrame | None = None) -> DataFrame:
        """Return non-deleted entries with their latest change, optionally filtered by client."""
        return _exclude_deleted(self._table.read(only=clients))

    def _rewrite(self, df: DataFrame) -> None:
        staged_write = self._table.stage_all(df)
        self._versions.follow(staged_write)
        staged_write.commit()


def _exclude_deleted(df: DataFrame) -> DataFrame:
    return df.filter("NOT is_deleted").drop("is_deleted")
