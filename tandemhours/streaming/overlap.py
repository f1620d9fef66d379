"""Stateful streaming interval join of direct and supervision entries."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tandemhours.functions.clock import (
    MINUTES_PER_DAY,
    to_event_time,
    start_of_day,
    to_minute_index,
)
from tandemhours.operators.coverage import overlapping_cells
from tandemhours.plans.entries import CLIENT_ROLES, with_role, with_span
from tandemhours.rules import DIRECT
from tandemhours.session import get_shuffle_partitions
from tandemhours.streaming.busy_clients import compute_entry_salt, get_salt_bucket_count
from tandemhours.streaming.job import WatermarkedStreamJob
from tandemhours.streaming.timeliness import (
    MAX_SESSION_DURATION,
    has_valid_duration,
    is_timely,
    get_watermark_delay,
)

# Maximum number of pairs per output chunk, regardless of how many pairs a group produces.
PAIRS_PER_PIECE = 100_000

_BUCKETS_FILE = "overlap_buckets.txt"
# pandas timestamps overflow in 2262, so state for later days expires as if it were for this date.
_LAST_DAY = "2262-01-01"

# Layout of an entry in the state store. Start and end are minute offsets from the start of the day.
_SPAN_DTYPE = np.dtype(
    [
        ("entry", "<i8"),
        ("client", "<i8"),
        ("start", "<i2"),
        ("end", "<i2"),
        ("is_direct", "?"),
    ]
)
_PAIR_COLUMNS = (
    "direct_entry_id",
    "supervision_entry_id",
    "client_contact_id",
    "overlap_minutes",
)


class OverlapMatcher(WatermarkedStreamJob):
    """Appends each overlapping pair of timely entries as soon as its second entry arrives.

    Entries are grouped by day and client hash bucket. Each group is serialized into one state row,
    which the watermark evicts once no further timely entry can overlap that day. The days of a
    skewed client are also salted across a grid whose size grows with the client's volume.
    """

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = stream_df.where(
            is_timely() & has_valid_duration() & isnotnull("client_contact_id")
        )
        entries = with_role(
            valid_df, self.tables["service_codes"], CLIENT_ROLES, self.rules
        )
        start = col("start_minute")
        end = col("end_minute")
        day = col("day")
        bucket = pmod(
            F.hash("client_contact_id"), lit(self._buckets(stream_df.sparkSession))
        )
        pairs = (
            with_span(entries)
            .withColumn(
                "days",
                when(start < end, overlapping_cells(start, end, MINUTES_PER_DAY)),
            )
            # A plain explode would add a filter that evaluates the minute expressions twice.
            .withColumn("day", explode_outer("days"))
            .where(day.isNotNull())
            .withColumn(
                "grid_side",
                sqrt(get_salt_bucket_count(self.busy_clients(), day)).cast("int"),
            )
            .select(
                "day",
                bucket.alias("bucket"),
                explode(_get_salt_grid_cells()).alias("square"),
                to_event_time(
                    least(day, to_minute_index(start_of_day(_LAST_DAY)))
                ).alias("day_began"),
                col("billing_entry_id").alias("entry"),
                col("client_contact_id").alias("client"),
                (start - day).cast("smallint").alias("start"),
                (end - day).cast("smallint").alias("end"),
                (col("entry_role") == DIRECT).alias("is_direct"),
            )
            .withColumn("day_millis", unix_millis("day_began"))
            .withWatermark("day_began", get_watermark_delay(MAX_SESSION_DURATION))
            .groupBy("bucket", "day", "square")
            .applyInPandasWithState(
                _make_state_update_fn(),
                ", ".join(f"{name} bigint" for name in _PAIR_COLUMNS),
                "spans binary",
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        return {"overlap_pairs": self.append_to(pairs, "overlap_pairs")}

    def result(self) -> DataFrame:
        return self.appended("overlap_pairs")

    def _buckets(self, spark: SparkSession) -> int:
        """Return the bucket count. The first run fixes it, as state cannot be repartitioned."""
        if not self.folder.exists(_BUCKETS_FILE):
            self.folder.create_text(_BUCKETS_FILE, str(get_shuffle_partitions(spark)))
        return int(self.folder.read_text(_BUCKETS_FILE))


def _get_salt_grid_cells() -> Column:
    """Return a row of the salt grid for a direct entry, or a column for a supervision entry.

    A row and a column share exactly one cell, so each pair is matched only once.
    """
    grid_side = col("grid_side")
    salt = compute_entry_salt(grid_side)
    row_cells = sequence(salt * grid_side, salt * grid_side + grid_side - 1)
    column_cells = sequence(salt, grid_side * grid_side - 1, grid_side)
    return when(col("entry_role") == DIRECT, row_cells).otherwise(column_cells)


def _make_state_update_fn() -> Callable:
    """Build the per-group state update as a closure, so executors don't need this package."""

    def match_starts_within(
        spans: np.ndarray, candidates: np.ndarray, side: str
    ) -> Iterator[tuple]:
        """Pair each span with the same client's candidates that start within it, in chunks.

        ``side`` is passed to ``np.searchsorted`` and controls whether equal starts match.
        """
        # A pair appears in the group of every day it shares, so emit it only on the first day.
        candidates = candidates[candidates["start"] >= 0]
        _, client_ranks = np.unique(
            np.append(spans["client"], candidates["client"]), return_inverse=True
        )
        # Offset each client to a disjoint range of one axis, padded by a day on either side.
        span_offsets, candidate_offsets = np.split(
            client_ranks * 3 * MINUTES_PER_DAY, [len(spans)]
        )
        starts = candidate_offsets + candidates["start"]
        order = np.argsort(starts)
        lower_bounds = np.searchsorted(
            starts[order], span_offsets + spans["start"], side
        )
        upper_bounds = np.searchsorted(starts[order], span_offsets + spans["end"])
        pair_offsets = np.append(0, np.cumsum(upper_bounds - lower_bounds))
        for chunk_start, chunk_end in pairwise(
            [*range(0, pair_offsets[-1], PAIRS_PER_PIECE), pair_offsets[-1]]
        ):
            pair_idx = np.arange(chunk_start, chunk_end)
            span_idx = np.searchsorted(pair_offsets, pair_idx, "right") - 1
            yield spans[span_idx], candidates[
                order[lower_bounds[span_idx] + pair_idx - pair_offsets[span_idx]]
            ]

    def build_pairs_pdf(direct: np.ndarray, supervision: np.ndarray) -> pd.DataFrame:
        overlap_start = np.maximum(direct["start"], supervision["start"])
        overlap_minutes = np.minimum(direct["end"], supervision["end"]) - overlap_start
        columns = (
            direct["entry"],
            supervision["entry"],
            direct["client"],
            overlap_minutes,
        )
        return pd.DataFrame(np.stack(columns).T, columns=_PAIR_COLUMNS)

    def find_overlaps(
        direct: np.ndarray, supervision: np.ndarray
    ) -> Iterator[pd.DataFrame]:
        if len(direct) and len(supervision):
            for earlier, later in match_starts_within(direct, supervision, "left"):
                yield build_pairs_pdf(earlier, later)
            for earlier, later in match_starts_within(supervision, direct, "right"):
                yield build_pairs_pdf(later, earlier)

    def update_state(
        _, pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        batch_pdf = pd.concat(pdf_iter)
        new_spans = np.empty(len(batch_pdf), _SPAN_DTYPE)
        for name in _SPAN_DTYPE.names:
            new_spans[name] = batch_pdf[name]
        stored_spans = np.frombuffer(state.get[0] if state.exists else b"", _SPAN_DTYPE)
        all_spans = np.append(stored_spans, new_spans)
        state.update((all_spans.tobytes(),))
        day_start_ms = int(batch_pdf["day_millis"].iat[0])
        state.setTimeoutTimestamp(max(day_start_ms, state.getCurrentWatermarkMs()))
        yield from find_overlaps(
            new_spans[new_spans["is_direct"]], all_spans[~all_spans["is_direct"]]
        )
        yield from find_overlaps(
            stored_spans[stored_spans["is_direct"]], new_spans[~new_spans["is_direct"]]
        )

    return update_state
