"""Skew-tolerant window functions over ordered groups.

Spark evaluates each window partition in a single task, which is fine for groups of normal size. A
hot group, one with more rows than an average task, is instead range-partitioned into slices. The
window is evaluated on each slice independently, and a summary table with one row per slice supplies
the values carried across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tandemhours.functions.columns import ColumnOrName, coalesce_zero
from tandemhours.operators.skew import IS_HOT, HotKeys, KeyCounts, find_hot_keys
from tandemhours.session import get_shuffle_partitions
from tandemhours.workspace import materialize

HOT_GROUP_ROWS_SETTING = "spark.tandemhours.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 10_000


@dataclass(frozen=True)
class Scan:
    """A window function and the steps that combine its partial results across slices."""

    within: Callable[[WindowSpec], Column]
    """Computes each row's partial result, given the window over the rows of its slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice into the value other slices need, given the sort key of its rows."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over from the other summaries, given the window over the slices."""
    combine: Callable[[Column, Column], Column]
    """Computes the final value from ``within`` and ``across``. The latter may be null."""


def row_number() -> Scan:
    """Return a scan for the 1-based row number within each group."""
    return Scan(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda order: count("*"),
        across=lambda sizes, window: F.sum(sizes).over(_cumulative_frame(window, -1)),
        combine=lambda partial, offset: partial + coalesce_zero(offset),
    )


def running_sum(value: ColumnOrName) -> Scan:
    """Return a scan for the cumulative sum of a non-null integer, including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        summary=lambda order: F.sum(value),
        across=lambda sums, window: F.sum(sums).over(_cumulative_frame(window, -1)),
        combine=lambda partial, offset: partial + coalesce_zero(offset),
    )


def running_max(value: ColumnOrName) -> Scan:
    """Return a scan for the cumulative maximum of non-null values, including the current row."""
    return Scan(
        within=lambda window: F.max(value).over(_cumulative_frame(window, 0)),
        summary=lambda order: F.max(value),
        across=lambda maxima, window: F.max(maxima).over(_cumulative_frame(window, -1)),
        combine=greatest,
    )


def lead(value: ColumnOrName) -> Scan:
    """Return a scan for the next row's value, which must be non-null. The last row gets null."""
    return Scan(
        within=lambda window: F.lead(value).over(window),
        summary=lambda order: min_by(value, order),
        across=lambda first_values, window: F.lead(first_values).over(window),
        combine=coalesce,
    )


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a group is never split."""
    return int(spark.conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def find_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    tasks: int | None = None,
    counts: KeyCounts | None = None,
) -> HotKeys | None:
    """Return the groups with more rows than an average task, or None if there are none.

    ``tasks`` defaults to the session's number of shuffle partitions.
    """
    spark = df.sparkSession
    min_fraction = 1 / (tasks or get_shuffle_partitions(spark))
    return find_hot_keys(df, keys, get_hot_group_threshold(spark), min_fraction, counts)


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    scans: dict[str, Scan],
    *,
    census: DataFrame | None = None,
    has_ties: bool = False,
) -> DataFrame:
    """Add a column for each of ``scans``, partitioned by ``keys`` in ascending ``order``.

    Hot groups are detected eagerly, from ``census`` if provided. Pass a DataFrame that has the same
    hot keys but is cheaper to compute. Set ``has_ties`` unless the sort key is unique within each
    group, so that a long run of tied rows can also be split across slices.
    """
    hot_keys = find_hot_groups(df if census is None else census, keys)
    if hot_keys is None:
        return _scan_with_window(df, keys, order, scans)
    marked_df = hot_keys.mark(df)
    regular_df = _scan_with_window(
        marked_df.filter(~col(IS_HOT)).drop(IS_HOT), keys, order, scans
    )
    hot_df = marked_df.filter(IS_HOT).drop(IS_HOT)
    if has_ties:
        # Sort first so that the tiebreaker IDs are deterministic across task retries.
        sorted_df = hot_df.sortWithinPartitions(*(f"`{name}`" for name in df.columns))
        hot_df = sorted_df.withColumn("_tie", monotonically_increasing_id())
        order = [*order, "_tie"]
    return regular_df.unionByName(
        _scan_with_slices(hot_df, keys, order, scans).drop("_tie")
    )


def _scan_with_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    scans: dict[str, Scan],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({name: scan.within(window) for name, scan in scans.items()})


def _scan_with_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    scans: dict[str, Scan],
) -> DataFrame:
    # Range boundaries are sampled. Materialize the slices so that both reads below, and any
    # retried task, see the same boundaries.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionByRange(num_partitions, *keys, *order)
    sliced_df = materialize(partitioned_df.withColumn("_slice", spark_partition_id()))

    # Wrap the keys in a struct to make the join null-safe.
    group_key = struct(*keys).alias("_group")
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_cols = {name: f"_carried_{name}" for name in scans}
    carry_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(
            *(scan.summary(struct(*order)).alias(name) for name, scan in scans.items())
        )
        .select(
            group_key,
            "_slice",
            *(
                scans[name].across(col(name), slice_window).alias(carry_cols[name])
                for name in scans
            ),
        )
        .dropna(how="all", subset=list(carry_cols.values()))
    )
    # Only groups that cross a range boundary have carry-over values, so the broadcast has at most
    # two rows per partition.
    return (
        _scan_with_window(
            sliced_df.repartitionById(num_partitions, "_slice"),
            [*keys, "_slice"],
            order,
            scans,
        )
        .select("*", group_key)
        .join(broadcast(carry_df), ["_group", "_slice"], "left")
        .withColumns(
            {
                name: scan.combine(col(name), col(carry_cols[name]))
                for name, scan in scans.items()
            }
        )
        .drop("_group", "_slice", *carry_cols.values())
    )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
