"""A merge-on-read table whose update cost scales with the size of the change, not of the table.

Each load appends its new rows plus a tombstone for every key it replaces. A tombstone deletes that
key's rows from all earlier loads and is applied at read time. ``compact`` applies the tombstones
permanently.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit, struct, xxhash64

from tandemhours.operators.key_ranges import get_key_layout, filter_by_keys
from tandemhours.operators.screen import split_by_bloom_filter
from tandemhours.operators.skew import is_broadcastable
from tandemhours.sinks.table import Commit, StagedWrite, PartitionedTable
from tandemhours.workspace import materialize

# Tiered compaction fan-in: this many loads are merged into one at each tier. This keeps a streaming
# table's folder count low while rewriting each row only a logarithmic number of times.
LOADS_PER_FOLD = 16

LOAD, IS_MARKER = "load_number", "is_marker"


class ChangeLog:
    """A table of rows with a non-null integer ``key``, which need not be unique.

    If reads typically filter on a few values of one column, pass that column as ``ranged_by``.
    Loads are then range-partitioned on it, with each tombstone colocated with the rows it deletes.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, ranged_by: str | None = None
    ):
        self._table = PartitionedTable(spark, path, LOAD)
        self._key = key
        self._ranged_by = ranged_by

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._table.exists()

    def loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        return sorted(map(int, self._table.partitions()))

    def last_batch_id(self) -> int:
        """Return the id of the last committed micro-batch, or -1 if there is none."""
        return self._table.last_commit().batch_id

    def write(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self.stage_all(rows).commit()

    def stage_all(self, rows: DataFrame) -> StagedWrite:
        """Stage a full load that replaces all existing loads."""
        return self._stage_load(
            rows.withColumn(IS_MARKER, lit(False)), 0, drop=self.loads()
        )

    def stage(
        self, rows: DataFrame, replaced: DataFrame, batch_id: int | None = None
    ) -> StagedWrite:
        """Stage a load that deletes the keys in ``replaced`` and appends ``rows``.

        ``replaced`` must also contain each key's currently stored ``ranged_by`` value.
        """
        tombstone_columns = sorted({self._key, self._ranged_by or self._key})
        tombstones_df = replaced.select(*tombstone_columns, lit(True).alias(IS_MARKER))
        load_df = rows.withColumn(IS_MARKER, lit(False)).unionByName(
            tombstones_df, True
        )
        load_numbers = self.loads()
        number, compaction_span = max(load_numbers, default=0) + 1, 1
        while number % (compaction_span * LOADS_PER_FOLD) == 0:
            compaction_span *= LOADS_PER_FOLD
        if loads_to_compact := [
            n for n in load_numbers if n > number - compaction_span
        ]:
            new_load_df = materialize(load_df).withColumn(LOAD, lit(number))
            combined_df = new_load_df.unionByName(self._table.read(loads_to_compact))
            tombstones_df = combined_df.filter(IS_MARKER).drop(LOAD).distinct()
            load_df = self._unvoided(combined_df).drop(LOAD).unionByName(tombstones_df)
        return self._stage_load(
            load_df, number, drop=loads_to_compact, batch_id=batch_id
        )

    def read(
        self, content: Commit | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the live rows as of the latest commit, or of a staged write's ``content``.

        If ``only`` is given, read just the Parquet pages that contain its ``ranged_by`` values.
        """
        stored_df = self._table.read(content=content)
        if only is not None:
            stored_df = filter_by_keys(stored_df, only, self._ranged_by)
        return self._unvoided(stored_df).drop(LOAD, IS_MARKER)

    def compact(self) -> None:
        """Rewrite the table without its deleted rows to speed up reads."""
        self.write(self.read())

    def _unvoided(self, stored_df: DataFrame) -> DataFrame:
        tombstones_df = stored_df.filter(col(IS_MARKER) & (col(LOAD) > 0)).select(
            self._key, LOAD
        )
        tombstones_df = tombstones_df.toDF("_voided", "_since")
        rows = stored_df.filter(~col(IS_MARKER))
        is_deleted = (col(self._key) == col("_voided")) & (col(LOAD) < col("_since"))
        if is_broadcastable(tombstones_df):
            return rows.join(broadcast(tombstones_df), is_deleted, "left_anti")
        candidates_df, unmatched_df = split_by_bloom_filter(
            rows, tombstones_df.withColumnRenamed("_voided", self._key), self._key
        )
        latest_tombstones_df = tombstones_df.groupBy("_voided").agg(
            F.max("_since").alias("_since")
        )
        # Discard the aggregation's partitioning so AQE can split skewed partitions in the join.
        tombstones_df = latest_tombstones_df.repartition(xxhash64("_voided"))
        return unmatched_df.union(
            candidates_df.join(tombstones_df, is_deleted, "left_anti")
        )

    def _stage_load(self, rows: DataFrame, number: int, **options) -> StagedWrite:
        if self._ranged_by:
            options |= get_key_layout(rows, self._ranged_by)
        return self._table.stage(
            rows.withColumn(LOAD, lit(number)), [number], **options
        )


def filter_superseding_changes(
    changes_df: DataFrame,
    lookup_fn: Callable[[DataFrame], DataFrame],
    key: str,
    rank: Sequence[str],
) -> DataFrame:
    """Return the changes that rank higher than their key's stored row or have no stored row.

    ``changes_df`` must have one row per key. ``lookup_fn`` returns the stored rows for a DataFrame
    of keys, and rows are compared by the SQL expressions in ``rank``. The stored row is added as the
    struct column ``replaced``. Already applied changes tie with the stored row and are dropped, so
    replays are idempotent.
    """
    rank_struct = F.expr(
        f"struct({', '.join(f'{expr} AS r{i}' for i, expr in enumerate(rank))})"
    )
    changes_df = materialize(changes_df)
    stored_df = lookup_fn(changes_df)
    stored_ranks_df = stored_df.select(
        key,
        struct(*stored_df.columns).alias("replaced"),
        rank_struct.alias("rank_to_beat"),
    )
    return materialize(
        changes_df.join(stored_ranks_df, key, "left")
        .filter(isnull("rank_to_beat") | (rank_struct > col("rank_to_beat")))
        .select(*changes_df.columns, "replaced")
    )
