"""Upsert rows into a stored table by rewriting only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tandemhours.sinks.table import StagedWrite, PartitionedTable, get_partition_values


def stage_upsert(
    table: PartitionedTable,
    updates_df: DataFrame,
    key_columns: Sequence[str],
    outdated: DataFrame | None = None,
) -> StagedWrite:
    """Stage an upsert that deletes the keys in ``outdated`` and inserts ``updates_df``.

    ``outdated`` holds the keys to delete and the current partition of each, and defaults to
    ``updates_df``. Partitions that appear in neither input are not read or rewritten. Both inputs
    are evaluated twice, so they should be cheap to compute. Keys must not be null.
    """
    partition_column = table.partition_by
    if not table.exists():
        return table.stage(updates_df.hint("rebalance", partition_column))
    outdated = updates_df if outdated is None else outdated
    affected_partitions = get_partition_values(
        outdated.select(partition_column).union(updates_df.select(partition_column)),
        partition_column,
    )
    if not affected_partitions:
        return table.stage(updates_df.limit(0), replace=[])
    stored_df = table.read(set(affected_partitions) & set(table.partitions()))
    unchanged_df = stored_df.join(
        outdated.select(*key_columns), list(key_columns), "left_anti"
    )
    return table.stage(
        updates_df.hint("rebalance", partition_column).unionByName(unchanged_df),
        replace=affected_partitions,
    )
