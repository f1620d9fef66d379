"""Cluster rows by an integer key on write, and skip unneeded key ranges on read.

Parquet stores min/max statistics for each file and page. If a table is sorted by key and written
in small pages, a pushed-down range predicate skips nearly all of it. A long ``IN`` list would not,
because only its minimum and maximum are compared with those statistics.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftright, xxhash64

from tandemhours.operators.screen import split_by_bloom_filter
from tandemhours.operators.skew import is_broadcastable

PAGE_ROWS = 1000
MAX_RANGES = 512
MAX_LISTED_KEYS = 50_000

Range = tuple[int, int]


def get_key_layout(rows: DataFrame, key: str) -> dict:
    """Return the ``write_files`` arguments that cluster rows by key. A hot key can span files."""
    row_hash = xxhash64(*(f"`{name}`" for name in rows.columns))
    # The default codec barely compresses small pages of IDs and timestamps.
    options = {"parquet.page.row.count.limit": str(PAGE_ROWS), "compression": "zstd"}
    return {"order": [key, row_hash], "options": options}


def filter_by_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` appears in ``wanted``, which must not contain null keys.

    At most ``MAX_RANGES`` ranges covering the keys are pushed down to the scan. If they also cover
    other keys, a semi join removes those.
    """
    keys = wanted.select(key)
    collected_keys = keys.take(MAX_LISTED_KEYS + 1)
    if not collected_keys:
        return rows.filter("false")
    if len(collected_keys) > MAX_LISTED_KEYS:
        spans = _collect_bucket_ranges(keys, key)
        if is_broadcastable(keys):
            keys = broadcast(keys)
        else:
            rows, _ = split_by_bloom_filter(rows, keys, key)
    else:
        spans = merge_ranges([(value, value) for (value,) in collected_keys])
        keys = broadcast(keys)
        if len(spans) <= MAX_RANGES:
            return rows.filter(_build_range_predicate(key, spans))
    ranges = merge_ranges(spans, MAX_RANGES)
    # Fall back to a single range if the ranges are not selective enough to justify evaluating them.
    if 3 * sum(high - low for low, high in ranges) > 2 * (ranges[-1][1] - ranges[0][0]):
        ranges = merge_ranges(ranges, 1)
    return (
        rows.filter(_build_range_predicate(key, ranges))
        .join(keys, key, "left_semi")
        .select(*rows.columns)
    )


def merge_ranges(spans: Sequence[Range], max_ranges: int | None = None) -> list[Range]:
    """Merge adjacent disjoint spans, then the closest ones until at most ``max_ranges`` remain."""
    spans = sorted(set(spans))
    gaps = {i: spans[i][0] - spans[i - 1][1] - 1 for i in range(1, len(spans))}
    split_points = sorted(filter(gaps.get, gaps), key=gaps.get, reverse=True)
    starts = [
        0,
        *sorted(split_points if max_ranges is None else split_points[: max_ranges - 1]),
    ]
    return [
        (spans[start][0], spans[end - 1][1])
        for start, end in zip(starts, [*starts[1:], 0])
    ]


def _collect_bucket_ranges(keys: DataFrame, key: str) -> list[Range]:
    """Collect the min and max key of each of at most ``MAX_LISTED_KEYS`` equal-width buckets."""
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    shift_bits = min(((max_key - min_key) // MAX_LISTED_KEYS).bit_length() + 1, 63)
    buckets = keys.groupBy(shiftright(col(key).cast("bigint"), shift_bits))
    return [
        (low, high) for _, low, high in buckets.agg(F.min(key), F.max(key)).collect()
    ]


def _build_range_predicate(key: str, ranges: Sequence[Range]) -> str:
    """Build the SQL predicate as a binary search tree, so each row needs only a few comparisons."""

    def exclude_gaps(ranges: Sequence[Range]) -> str:
        if len(ranges) == 1:
            return ""
        lower = ranges[: len(ranges) // 2]
        upper = ranges[len(ranges) // 2 :]
        return (
            f" AND ({key} <= {lower[-1][1]}L{exclude_gaps(lower)}"
            f" OR {key} >= {upper[0][0]}L{exclude_gaps(upper)})"
        )

    return (
        f"{key} >= {ranges[0][0]}L AND {key} <= {ranges[-1][1]}L{exclude_gaps(ranges)}"
    )
