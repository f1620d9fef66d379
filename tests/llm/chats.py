"""Brute-force reference implementation of conversation repair, for testing the streaming one."""

import heapq
import re
from collections import defaultdict
from collections.abc import Iterable
from hashlib import sha256
from itertools import pairwise

from tandemhours.llm.turn_order import EditCosts

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def classify_turn_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    faults = []
    for index, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in turns[:index]:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def find_min_cost_repair(
    turns: list[tuple[str, str]], costs: EditCosts
) -> tuple[int, str, list]:
    """Find the cheapest edit script that gives a valid role order, breaking ties alphabetically."""
    faults = classify_turn_faults(turns)
    heap = [(0, "", 0, [])]
    visited = set()
    while True:
        cost, edit_script, position, repaired = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edit_script, repaired
        if (position, role_initials) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        visited.add((position, role_initials))
        candidate_edits = [
            (costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")
        ]
        if position < len(turns):
            candidate_edits.append((costs.delete, "D", 1, []))
            if faults[position] in (None, "truncated"):
                penalty = costs.truncated * bool(faults[position])
                text = turns[position][1]
                candidate_edits.append((penalty, "K", 1, [turns[position]]))
                for role in "user", "assistant":
                    candidate_edits.append(
                        (penalty + costs.rerole, "R", 1, [(role, text)])
                    )
        for edit_cost, op_code, consumed, emitted in candidate_edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edit_script + op_code,
                    position + consumed,
                    repaired + emitted,
                ),
            )


def group_sorted_turns(rows: Iterable[tuple]) -> dict[int | None, list[tuple]]:
    """Group ``(turn, role, text)`` tuples by conversation, sorted by ID and turn, nulls first."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(grouped[conv_id], key=lambda row: (row[0] is not None, *row))
        for conv_id in sorted(
            grouped, key=lambda conv_id: (conv_id is not None, conv_id)
        )
    }


def brute_force_audit(
    conv_id: int | None, rows: list, costs: EditCosts = EditCosts()
) -> tuple:
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    cost, edit_script, repaired = find_min_cost_repair(turns, costs)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(classify_turn_faults(turns).count, ("blank", "duplicate", "truncated")),
        sum(
            prev_role[:1] + next_role[:1] not in ("su", "ua", "au")
            for (prev_role, _), (next_role, _) in pairwise(turns)
        ),
        cost,
        edit_script,
        sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
