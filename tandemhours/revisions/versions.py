"""A narrow index of each entry's storage location and version, keyed by entry id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from tandemhours.operators.key_ranges import get_key_layout, filter_by_keys
from tandemhours.sinks.change_log import IS_MARKER, LOAD
from tandemhours.sinks.table import StagedWrite, PartitionedTable

ENTRY_ID_COLUMN = "billing_entry_id"

_VERSION_COLUMNS = ("client_contact_id", "revision_id", "updated_at")


class EntryVersionIndex:
    """A secondary index with four columns from each load of the current entries, sorted by entry id.

    The entries table is sorted by client, but a revision identifies its entry only by id.

    Each load is committed to the index first, and lookups read only loads that also exist in the
    entries table. The entries commit is therefore the commit point for both, even if a job fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, LOAD)

    def follow(self, staged_entries: StagedWrite) -> None:
        """Index the load added by a staged write and drop loads that were already compacted."""
        load_number = max(map(int, staged_entries.content.folders))
        load_df = (
            staged_entries.read([load_number])
            .filter(~col(IS_MARKER))
            .select(ENTRY_ID_COLUMN, *_VERSION_COLUMNS, LOAD)
        )
        compacted_loads = set(self._table.partitions()) - set(
            staged_entries.table.partitions()
        )
        self._table.write(
            load_df,
            [load_number],
            drop=compacted_loads,
            **get_key_layout(load_df, ENTRY_ID_COLUMN)
        )

    def look_up(
        self, entry_ids_df: DataFrame, load_numbers: Sequence[int]
    ) -> DataFrame:
        """Return the latest version of each requested entry within the given loads."""
        matched_df = filter_by_keys(
            self._table.read(load_numbers), entry_ids_df, ENTRY_ID_COLUMN
        )
        latest_df = matched_df.groupBy(ENTRY_ID_COLUMN).agg(
            max_by(struct(*_VERSION_COLUMNS), LOAD).alias("latest")
        )
        return latest_df.select(ENTRY_ID_COLUMN, "latest.*")
