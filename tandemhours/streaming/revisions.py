"""Streaming upsert of entry revisions from a feed with duplicate and out-of-order records."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tandemhours import schemas
from tandemhours.revisions.current import (
    ENTRY_ID_COLUMN,
    REVISION_ORDER,
    get_latest_revisions,
)
from tandemhours.sinks.change_log import ChangeLog, filter_superseding_changes
from tandemhours.streaming.job import StreamJob, for_each_batch


class RevisionUpsert(StreamJob):
    """Maintains the latest revision of each entry.

    Deletes are kept as tombstones, so an older revision cannot undo them. The target table is the
    only state, and each batch writes only revisions that are new or supersede the stored ones.
    """

    schema = schemas.BILLING_REVISIONS
    arrival = "revision_id"

    @cached_property
    def table(self) -> ChangeLog:
        """The target table of latest revisions."""
        return ChangeLog(
            self.spark,
            self.folder / "latest_revisions",
            ENTRY_ID_COLUMN,
            ranged_by=ENTRY_ID_COLUMN,
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"latest_revisions": for_each_batch(stream_df, self.apply)}

    def apply(self, revisions: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Replays are idempotent, as a revision never supersedes itself."""
        latest_df = get_latest_revisions(revisions)

        def read_stored_versions(entry_ids: DataFrame) -> DataFrame:
            stored_df = (
                self.table.read(only=entry_ids)
                if self.table.exists()
                else latest_df.limit(0)
            )
            return stored_df.select(ENTRY_ID_COLUMN, *REVISION_ORDER)

        upserts_df = filter_superseding_changes(
            latest_df, read_stored_versions, ENTRY_ID_COLUMN, REVISION_ORDER
        )
        self.table.stage(
            upserts_df.drop("replaced"), upserts_df.filter("replaced IS NOT NULL")
        ).commit()

    def result(self) -> DataFrame:
        return self.table.read()
