"""Repair conversation structure by streaming over sorted turns.

Turns are shuffled once, by conversation. Spark flags their faults and sorts them in descending
order. The first pass carries the ``turn_order`` state across batches and emits each turn with one
byte of backpointers. Spark then reverses the stream with a sort, spilling turns and backpointers to
disk if a conversation does not fit in memory, and the second pass follows the backpointers. Python
therefore holds at most one batch at a time, regardless of conversation length.

All functions take a DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns and ignore
any others:

- Turns are ordered by ``turn``, nulls first, with ties broken by role and then text.
- A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation.
- A turn has at most one fault, in this order of precedence: *blank* if it contains only ASCII
  whitespace, *duplicate* if its role and text occurred earlier (as with a duplicate row), and
  *truncated* if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate turns are always
  deleted.
- Text of any length is preserved in full, and empty input produces empty output.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    length,
    lit,
    max_by,
    right,
    row_number,
    rtrim,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tandemhours.llm import turn_order
from tandemhours.llm.support.shipping import ship_package
from tandemhours.llm.support.utf8 import sanitize_utf8
from tandemhours.llm.turn_order import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    KEEP,
    TRUNCATED,
    EditCosts,
)

# Approximate size of each batch returned to Spark, in characters, including a per-row overhead.
_MAX_BATCH_CHARS = 1 << 21
_ROW_OVERHEAD_CHARS = 200

_WHITESPACE = " \t\n\x0b\x0c\r"
_INT64_MAX = np.iinfo(np.int64).max
_COUNT_COLUMNS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")

# Pass ids and turn numbers as strings: pandas converts integer columns that contain nulls to
# floats, which loses precision.
_BACKPOINTER_SCHEMA = (
    "conv_id string, turn string, role string, text string, fault string,"
    " pointers tinyint, place bigint"
)
_STEP_SCHEMA = (
    "conv_id string, step bigint, edit string, cost bigint, turn string, role string, text string,"
    " fault string, new_turn bigint, new_role string"
)
_AUDIT_SCHEMA = (
    f"conv_id string, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)},"
    " audit string, repaired_sha256 string"
)


class _EditStep(NamedTuple):
    conv_id: str | None
    step: int
    edit: str
    cost: int
    turn: str | None
    role: str | None
    text: str
    fault: str | None
    new_turn: int
    new_role: str | None


def plan_repairs(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Return each conversation's minimum-cost edit sequence, one row per edit, numbered by ``step``.

    ``edit`` is K (keep the turn), R (reassign its role), D (delete it) or I (insert an empty turn).
    Ties are broken by the lexicographically smallest edit sequence. ``turn``, ``role`` and
    ``fault`` are null for insertions; ``new_turn`` and ``new_role`` are null for deletions.
    """
    return _run_repair_passes(turns, costs, iter, _STEP_SCHEMA).withColumns(
        {
            "turn": col("turn").cast("bigint"),
            "new_turn": when(col("edit") != DELETE, col("new_turn")),
        }
    )


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Apply the edits from ``plan_repairs`` and renumber each conversation's turns from 0."""
    repaired_df = plan_repairs(turns, costs).where(col("edit") != DELETE)
    return repaired_df.selectExpr(
        "conv_id", "new_turn AS turn", "new_role AS role", "text"
    )


def audit_repairs(
    turns: DataFrame, costs: EditCosts = EditCosts(), expected: DataFrame | None = None
) -> DataFrame:
    """Summarise the edits from ``plan_repairs`` in one row per conversation.

    Each row counts the ``gaps`` in turn numbers, the turns with each fault and the ``illegal`` role
    transitions, all before repair. ``cost`` is the total edit cost, ``audit`` is the sequence of
    edit codes, and ``repaired_sha256`` is the checksum of the repaired ``role:text`` lines.

    Any ``conv_id`` in ``expected`` that has no turns is reported as an empty conversation.
    """
    audits_df = _run_repair_passes(turns, costs, _build_audit_rows, _AUDIT_SCHEMA)
    if expected is None:
        return audits_df
    # Union instead of joining so that the passes run only once and null ids need no special case.
    empty_audit = struct(
        *(lit(0).cast("bigint").alias(name) for name in _COUNT_COLUMNS),
        lit("").alias("audit"),
        lit(sha256().hexdigest()).alias("repaired_sha256"),
    )
    return (
        audits_df.select("conv_id", struct(*audits_df.columns[1:]).alias("found"))
        .union(expected.select("conv_id").distinct().select("conv_id", empty_audit))
        .groupBy("conv_id")
        .agg(max_by("found", length("found.audit")).alias("found"))
        .select("conv_id", "found.*")
    )


def _run_repair_passes(
    turns: DataFrame,
    costs: EditCosts,
    build_rows: Callable[[Iterator[_EditStep]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Run both passes and convert each partition's edit steps to output rows with ``build_rows``."""
    ship_package(turns.sparkSession)
    column_names = StructType.fromDDL(schema).names

    def run_second_pass(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        return _batch_rows(build_rows(_steps(costs, rows)), column_names)

    return (
        _sort_turns_descending(turns)
        .mapInPandas(partial(_compute_backpointers, costs), _BACKPOINTER_SCHEMA)
        .sortWithinPartitions(desc("place"))
        .mapInPandas(run_second_pass, schema)
        .withColumn(
            "conv_id", col("conv_id").cast(turns.select("conv_id").schema[0].dataType)
        )
    )


def _sort_turns_descending(turns: DataFrame) -> DataFrame:
    """Partition by conversation, sort the turns in descending order and add a ``fault`` column."""
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    fault = (
        when(col("last") == "", BLANK)
        .when(col("copy") > 1, DUPLICATE)
        .when(~col("last").isin(*".!?"), TRUNCATED)
    )
    return (
        turns.select(
            "conv_id",
            col("turn").cast("bigint"),
            sanitize_utf8("role"),
            sanitize_utf8("text"),
        )
        .withColumn("last", last_char)
        .repartition("conv_id")
        .withColumn("copy", row_number().over(duplicate_window))
        .sortWithinPartitions(
            "conv_id", "turn", "role", "text", "copy", ascending=False
        )
        .withColumn("fault", fault)
        .selectExpr("string(conv_id)", "string(turn)", "role", "text", "fault")
    )


def _compute_backpointers(
    costs: EditCosts, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Add each turn's backpointers (``pointers``) and row index within the partition (``place``)."""
    terminal_costs = turn_order.get_terminal_costs(costs)
    current_conv_id = None
    suffix_costs = terminal_costs
    offset = 0
    for batch in batches:
        pointers = bytearray()
        for conv_id, role, fault in zip(batch.conv_id, batch.role, batch.fault):
            if conv_id != current_conv_id:
                current_conv_id = conv_id
                suffix_costs = terminal_costs
            suffix_costs, turn_pointers = turn_order.step_back(
                costs, suffix_costs, role[:1], fault
            )
            pointers.append(turn_pointers)
        row_indices = np.arange(offset, offset := offset + len(batch))
        yield batch.assign(pointers=np.frombuffer(pointers, np.int8), place=row_indices)


def _steps(costs: EditCosts, rows: Iterable) -> Iterator[_EditStep]:
    for conv_id, conv_rows in groupby(rows, attrgetter("conv_id")):
        new_turn = 0
        for step, (edit, new_role, row) in enumerate(_backtrack_edits(conv_rows)):
            turn_fields = (
                (row.turn, row.role, row.text, row.fault)
                if row
                else (None, None, "", None)
            )
            yield _EditStep(
                conv_id,
                step,
                edit,
                costs.of(edit, turn_fields[-1]),
                *turn_fields,
                new_turn,
                new_role,
            )
            new_turn += edit != DELETE


def _backtrack_edits(rows: Iterable) -> Iterator[tuple[str, str | None, tuple | None]]:
    """Follow one conversation's backpointers, yielding ``(edit, new_role, row)`` for each edit."""
    state = turn_order.START
    for row in rows:
        edit = INSERT
        while edit == INSERT:
            edit = turn_order.get_best_edit(row.pointers, state)
            role = None
            if edit != DELETE:
                role = row.role if edit == KEEP else turn_order.get_expected_role(state)
                state = turn_order.get_next_state(state, role)
            yield edit, role, None if edit == INSERT else row
    for role in turn_order.get_closing_roles(state):
        yield INSERT, role, None


def _build_audit_rows(steps: Iterator[_EditStep]) -> Iterator[tuple]:
    for conv_id, conv_steps in groupby(steps, attrgetter("conv_id")):
        counts, edit_codes, digest, prev_step = Counter(), bytearray(), sha256(), None
        for step in conv_steps:
            counts["cost"] += step.cost
            edit_codes.append(ord(step.edit))
            if step.edit != DELETE:
                digest.update(
                    b"\n" * (step.new_turn > 0)
                    + f"{step.new_role}:{step.text}".encode()
                )
            if step.edit != INSERT:
                counts[step.fault] += 1
                if prev_step:
                    counts["illegal"] += not turn_order.is_valid_transition(
                        prev_step.role, step.role
                    )
                if prev_step and prev_step.turn:
                    counts["gaps"] += max(int(step.turn) - int(prev_step.turn) - 1, 0)
                prev_step = step
        totals = (min(counts[name], _INT64_MAX) for name in _COUNT_COLUMNS)
        yield conv_id, *totals, edit_codes.decode(), digest.hexdigest()


def _batch_rows(
    rows: Iterable[tuple], column_names: list[str]
) -> Iterator[pd.DataFrame]:
    batch, batch_chars = [], 0
    for row in rows:
        batch.append(row)
        batch_chars += _ROW_OVERHEAD_CHARS + sum(
            len(value) for value in row if isinstance(value, str)
        )
        if batch_chars >= _MAX_BATCH_CHARS:
            yield pd.DataFrame(batch, columns=column_names)
            batch, batch_chars = [], 0
    if batch:
        yield pd.DataFrame(batch, columns=column_names)
