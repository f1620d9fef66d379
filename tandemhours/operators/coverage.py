"""Interval coverage and subtraction at minute granularity.

Spans are half-open intervals ``[start_minute, end_minute)`` lasting from one minute to one day.
These operators avoid pairwise range joins. The covering side is pre-aggregated to one row per key
and time block, so the cost per row does not grow for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tandemhours.functions.clock import MINUTES_PER_DAY, MINUTES_PER_HOUR, align_down
from tandemhours.operators.skew import join_aggregate

# One bitmask column per hour of a block, with one bit per minute. Blocks are sized so that a
# typical session takes one or two rows. The block length must divide a day evenly.
_MASK_COLUMNS = tuple(f"_hour_{n}" for n in range(4))


def overlapping_cells(start: Column, end: Column, width: int) -> Column:
    """Return the start minutes of all ``width``-minute buckets that overlap ``[start, end)``."""
    return sequence(align_down(start, width), end - 1, lit(width))


def build_minute_masks(spans: DataFrame) -> DataFrame:
    """Explode spans into one row per time block, with bitmasks of the minutes each span covers.

    The ``block`` column holds the block's start minute.
    """
    start = col("start_minute")
    end = col("end_minute")
    blocks = overlapping_cells(start, end, len(_MASK_COLUMNS) * MINUTES_PER_HOUR)

    def minute_bit_sql(minute_col: str, hour: int) -> str:
        offset = f"{minute_col} - block - {hour * MINUTES_PER_HOUR}"
        return f"shiftleft(1L, int(greatest(0, least({offset}, {MINUTES_PER_HOUR}))))"

    return spans.withColumn("block", explode(blocks)).withColumns(
        {
            mask_col: expr(
                f"{minute_bit_sql('end_minute', hour)} - {minute_bit_sql('start_minute', hour)}"
            )
            for hour, mask_col in enumerate(_MASK_COLUMNS)
        }
    )


def count_covered_minutes(
    masks: DataFrame,
    cover_masks: DataFrame,
    join_keys: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Count distinct minutes in ``masks``, and how many overlap ``cover_masks`` on the same keys.

    Both inputs come from ``build_minute_masks``. Returns ``minutes`` and ``covered_minutes``,
    grouped by ``join_keys``, ``group_cols`` and ``block``.
    """
    merged_masks = masks.groupBy(*join_keys, *group_cols, "block").agg(
        *(bit_or(m).alias(m) for m in _MASK_COLUMNS)
    )
    merged_cover = cover_masks.groupBy(*join_keys, "block").agg(
        *(bit_or(m).alias(f"{m}_cover") for m in _MASK_COLUMNS)
    )
    minutes_sql = " + ".join(f"bit_count({m})" for m in _MASK_COLUMNS)
    overlap_sql = " + ".join(f"bit_count({m} & {m}_cover)" for m in _MASK_COLUMNS)
    return join_aggregate(
        merged_masks, merged_cover, [*join_keys, "block"], "left"
    ).selectExpr(
        *join_keys,
        *group_cols,
        "block",
        f"{minutes_sql} AS minutes",
        f"coalesce({overlap_sql}, 0) AS covered_minutes",
    )


def subtract_spans(
    spans: DataFrame, cover_spans: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Subtract from each span all ``cover_spans`` with the same join keys.

    Returns one row per maximal remaining interval, preserving the span's other columns.
    """
    start = col("start_minute")
    end = col("end_minute")
    full_span = array(_gap_struct(start, end))
    overlapping_gaps = F.filter(
        "_gaps", lambda gap: (gap["_from"] < end) & (gap["_until"] > start)
    )
    spans_with_day = spans.withColumn("_day", align_down(start, MINUTES_PER_DAY))
    return (
        join_aggregate(
            spans_with_day,
            _find_daily_gaps(cover_spans, join_keys),
            [*join_keys, "_day"],
            "left",
        )
        .select(*spans.columns, inline(coalesce(overlapping_gaps, full_span)))
        .withColumns(
            {
                "start_minute": greatest(start, "_from"),
                "end_minute": least(end, "_until"),
            }
        )
        .drop("_from", "_until")
    )


def _find_daily_gaps(cover_spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the uncovered intervals per key and day, over a window of that day and the next.

    A two-day window contains any span that starts on its first day. Covering spans are reduced to
    one per start minute before ``collect_list``, which bounds each array at three days of minutes.
    """
    day = col("_day")
    window_end = day + 2 * MINUTES_PER_DAY
    days = overlapping_cells(
        col("start_minute") - MINUTES_PER_DAY, col("end_minute"), MINUTES_PER_DAY
    )

    def merge_span(state: Column, span: Column) -> Column:
        with_new_gap = array_append(
            state["gaps"], _gap_struct(state["reach"], span["start_minute"])
        )
        gaps = when(span["start_minute"] > state["reach"], with_new_gap).otherwise(
            state["gaps"]
        )
        return _sweep_state(greatest(state["reach"], span["end_minute"]), gaps)

    def append_trailing_gap(state: Column) -> Column:
        return array_append(state["gaps"], _gap_struct(state["reach"], window_end))

    empty_gaps = array().cast("array<struct<_from:bigint,_until:bigint>>")
    return (
        cover_spans.withColumn("_day", explode(days))
        .groupBy(*keys, "_day", "start_minute")
        .agg(F.max("end_minute").alias("end_minute"))
        .groupBy(*keys, "_day")
        .agg(
            sort_array(collect_list(struct("start_minute", "end_minute"))).alias(
                "spans"
            )
        )
        .select(
            *keys,
            "_day",
            aggregate(
                "spans", _sweep_state(day, empty_gaps), merge_span, append_trailing_gap
            ).alias("_gaps"),
        )
    )


def _gap_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("_from"), end.alias("_until"))


def _sweep_state(max_end: Column, gaps: Column) -> Column:
    return struct(max_end.alias("reach"), gaps.alias("gaps"))
