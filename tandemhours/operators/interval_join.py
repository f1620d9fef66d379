"""An interval overlap join whose cost is proportional to the size of its input and output.

Spans are half-open intervals ``[start_minute, end_minute)`` of integer minutes.

Keys with few spans use an equi-join on the key followed by an overlap filter. For a hot key, that
would compare every pair of spans in a single task, so its spans are also joined on time buckets
(cells):

* Two spans overlap if and only if the later start lies inside the other span.
* Each span is decomposed into tiles: cells that cover it exactly, in a few widths ranging from
  years down to single minutes. Its start lies in one cell of each width.
* A start therefore lies inside a span if and only if one of its cells is a tile of that span.

Every match on a cell is thus a true overlap, nearby non-overlapping spans are never compared, and
a hot key is distributed over as many tasks as it has cells. Even a century-long span expands to
fewer than 200 rows. Spans of other keys remain one row each, regardless of the number of hot keys.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    greatest,
    inline,
    least,
    posexplode,
    sequence,
    when,
)

from tandemhours.functions.clock import align_down, align_up
from tandemhours.operators.skew import IS_HOT, HotKeys, KeyCounts, find_hot_keys

HOT_KEY_SPANS_SETTING = "spark.tandemhours.crowdedKeySpans"
DEFAULT_HOT_KEY_SPANS = 1_000

# In minutes. Each width evenly divides the previous one.
CELL_WIDTHS = (1024 * 1440, 32 * 1440, 1440, 60, 15, 5, 1)

_CELL_KEY = ["_width", "_cell", "_left_is_later"]


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    census: DataFrame | None = None,
    counts: KeyCounts | None = None,
) -> DataFrame:
    """Join left and right spans that have equal keys and overlap by at least one minute.

    Both sides need the join keys, ``start_minute`` and ``end_minute``; their other column names
    must not collide. The result has the keys, those other columns and ``overlap_minutes``.
    Duplicate rows produce duplicate pairs. Null keys and open-ended, empty or inverted spans never
    match.

    Hot keys are detected eagerly, from ``census`` if provided. Pass a DataFrame that has the same
    keys as the two sides but is cheaper to compute, or precomputed ``counts`` of such a DataFrame.
    """
    if census is None:
        census = left.select(*keys).unionByName(right.select(*keys))
    hot_keys = find_hot_span_keys(census, keys, counts)

    left, right = (side.filter("start_minute < end_minute") for side in (left, right))
    if hot_keys is not None:
        # Force a sort-merge join: Spark's size estimates ignore the exploded tiles, so it could
        # wrongly choose a broadcast.
        left = with_cells(left, hot_keys, is_left=True).hint("merge")
        right = with_cells(right, hot_keys, is_left=False)
        keys = [*keys, *_CELL_KEY]
    pairs = _rename_bounds(left, "left").join(
        _rename_bounds(right, "right"), list(keys)
    )
    if hot_keys is not None:
        # Spans with equal starts match twice, once in each direction. Keep only one match.
        pairs = pairs.filter(
            "_width = 0 OR _left_is_later = (_left_start > _right_start)"
        )
    overlap = least("_left_end", "_right_end") - greatest("_left_start", "_right_start")
    return (
        pairs.withColumn("overlap_minutes", overlap)
        .filter("overlap_minutes > 0")
        .drop("_left_start", "_left_end", "_right_start", "_right_end", *_CELL_KEY)
    )


def get_hot_span_threshold(spark: SparkSession) -> int:
    """Return the maximum number of spans a key can have and still be joined without cells."""
    return int(spark.conf.get(HOT_KEY_SPANS_SETTING, str(DEFAULT_HOT_KEY_SPANS)))


def find_hot_span_keys(
    spans: DataFrame, keys: Sequence[str], counts: KeyCounts | None = None
) -> HotKeys | None:
    """Return the keys with too many spans for pairwise comparison, or None if there are none."""
    return find_hot_keys(
        spans, keys, get_hot_span_threshold(spans.sparkSession), counts=counts
    )


def _rename_bounds(spans: DataFrame, side: str) -> DataFrame:
    renames = {"start_minute": f"_{side}_start", "end_minute": f"_{side}_end"}
    return spans.withColumnsRenamed(renames)


def with_cells(spans: DataFrame, hot_keys: HotKeys, is_left: bool) -> DataFrame:
    """Explode hot-key spans into a row per start cell and tile. Others get one row of width 0."""
    hot_levels = _levels(pairwise(("NULL", *CELL_WIDTHS)))
    default_levels = _levels([("NULL", 0)])
    start = col("start_minute")
    end = col("end_minute")
    width = col("_width")
    coarser_width = col("_coarser")

    # Each level tiles the head and tail not covered by the next coarser level. At the coarsest
    # level the coarser width is null, which least and greatest skip, so its head is the whole span.
    head_end = least(align_up(start, coarser_width), align_down(end, width))
    tail_start = greatest(align_down(end, coarser_width), head_end)
    start_cell_and_tiles = concat(
        array(align_down(start, width)),
        _steps(align_up(start, width), head_end, width),
        _steps(tail_start, align_down(end, width), width),
    )
    cells = when(width > 0, start_cell_and_tiles).otherwise(expr("array(0L)"))
    left_is_later = "_width > 0 AND " + ("_place = 0" if is_left else "_place > 0")
    return (
        hot_keys.mark(spans)
        .select("*", inline(when(col(IS_HOT), hot_levels).otherwise(default_levels)))
        .select("*", posexplode(cells).alias("_place", "_cell"))
        .withColumn("_left_is_later", expr(left_is_later))
        .drop("_coarser", "_place", IS_HOT)
    )


def _levels(widths) -> Column:
    structs = (
        f"struct(int({coarser}) _coarser, {width} _width)" for coarser, width in widths
    )
    return expr(f"array({', '.join(structs)})")


def _steps(start: Column, stop: Column, width: Column) -> Column:
    return when(start < stop, sequence(start, stop - 1, width)).otherwise(array())
