"""Find the minimum-cost edits that repair a conversation's role order, by dynamic programming.

A conversation is valid if it is empty, or has an optional leading system turn followed by one or
more user/assistant pairs. Roles are identified by their first letter.

The DP runs from the last turn to the first. It tracks only the remaining cost from each of four
states, and stores one byte of backpointers per turn: the best edit from each state. Following the
backpointers from the first turn yields the edits in order. Ties are broken alphabetically, which
gives the lexicographically smallest minimum-cost edit string.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"
EDITS = DELETE, INSERT, KEEP, REROLE = "DIKR"

_STATES = START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}

RemainingCosts = tuple[int, ...]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation. Keeping a turn is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3
    """Penalty added for a truncated turn that is not deleted."""

    def __post_init__(self):
        if self.insert <= 0 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "No cost may be negative, and inserting must cost something"
            )

    def of(self, edit: str, fault: str | None = None) -> int:
        """Return the cost of applying ``edit`` to a turn with the given ``fault``."""
        if edit in (DELETE, INSERT):
            return self.delete if edit == DELETE else self.insert
        return self.rerole * (edit == REROLE) + self.truncated * (fault == TRUNCATED)


def is_valid_transition(previous_role: str, role: str) -> bool:
    """Return whether ``role`` may directly follow ``previous_role`` in a valid conversation."""
    return (previous_role[:1], role[:1]) in _VALID_ROLE_TRANSITIONS


def get_expected_role(state: int) -> str:
    """Return the role for a turn that is inserted or reassigned in ``state``."""
    return "assistant" if state == _AFTER_USER else "user"


def get_next_state(state: int, role: str) -> int | None:
    """Return the state after a turn with ``role``, or None if the transition is invalid."""
    if role[:1] == get_expected_role(state)[0]:
        return _AFTER_ASSISTANT if state == _AFTER_USER else _AFTER_USER
    return _AFTER_SYSTEM if role[:1] == "s" and state == START else None


def get_closing_roles(state: int) -> Iterator[str]:
    """Yield the roles that must be appended to complete a conversation ending in ``state``."""
    while state not in (START, _AFTER_ASSISTANT):
        yield (role := get_expected_role(state))
        state = get_next_state(state, role)


def get_terminal_costs(costs: EditCosts) -> RemainingCosts:
    """Return the DP base case: the cost of ending in each state."""
    return tuple(
        sum(costs.insert for _ in get_closing_roles(state)) for state in _STATES
    )


@cache
def step_back(
    costs: EditCosts, ahead: RemainingCosts, initial: str, fault: str | None
) -> tuple[RemainingCosts, int]:
    """Return the remaining costs before a turn and its backpointers, given the costs ``ahead``.

    Costs are stored relative to their minimum. The differences are bounded, so the cache is small.
    """

    def iter_candidates(state: int) -> Iterator[tuple[int, str]]:
        yield costs.delete + ahead[state], DELETE
        if fault not in (BLANK, DUPLICATE):
            for edit, role in (KEEP, initial), (REROLE, get_expected_role(state)):
                if (next_state := get_next_state(state, role)) is not None:
                    yield costs.of(edit, fault) + ahead[next_state], edit

    best = [min(iter_candidates(state)) for state in _STATES]
    # Two passes suffice: a third consecutive insertion would return to the state after the first.
    for _ in range(2):
        costs_after_insert = (
            best[get_next_state(state, get_expected_role(state))][0]
            for state in _STATES
        )
        best = [
            min(current, (costs.insert + remaining, INSERT))
            for current, remaining in zip(best, costs_after_insert)
        ]
    min_cost, _ = min(best)
    backpointers = sum(
        EDITS.index(edit) << 2 * state for state, (_, edit) in enumerate(best)
    )
    return tuple(cost - min_cost for cost, _ in best), backpointers


def get_best_edit(backpointers: int, state: int) -> str:
    """Decode a turn's best edit from ``state``. After an insertion, query the same turn again."""
    return EDITS[backpointers >> 2 * state & 3]
