"""A state machine for valid chat role order, and the minimum-cost edits that make a conversation conform to it.

A valid conversation is an optional system turn followed by alternating user and assistant turns, ending with
the assistant. The state is the role of the previous turn. Each turn, and likewise any sequence of turns, is
represented as a matrix of state transition costs, so a long conversation can be solved in chunks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

import numpy as np

STATES = ("start", "system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(len(STATES))

_ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
# The empty turns needed to complete a conversation from each state.
CLOSING_TURNS = {
    START: (USER, ASSISTANT),
    SYSTEM: (USER, ASSISTANT),
    USER: (ASSISTANT,),
    ASSISTANT: (),
}
# Names used for the three roles in common chat export formats.
_ROLE_ALIASES = {
    "system": SYSTEM,
    "developer": SYSTEM,
    "user": USER,
    "human": USER,
    "assistant": ASSISTANT,
    "bot": ASSISTANT,
    "model": ASSISTANT,
}


@dataclass(frozen=True)
class RepairCosts:
    """Costs of merging a turn into the previous one, inserting an empty turn, changing a role and inferring a missing role."""

    merge: float = 3.0
    insert: float = 4.0
    relabel: float = 5.0
    guess: float = 1.0


class Transition(NamedTuple):
    """A transition for one turn: the empty turns `inserted` before it, and whether it is `merged` into the previous turn."""

    cost: float
    inserted: tuple[int, ...]
    merged: bool


def role_sql(column: str) -> str:
    """Build SQL that maps a role name to its id, ignoring case and surrounding spaces. Unknown names map to null."""
    cases = " ".join(
        f"WHEN '{name}' THEN {role}" for name, role in _ROLE_ALIASES.items()
    )
    return f"CASE lower(trim({column})) {cases} END"


@cache
def cheapest_moves(
    role: int | None, costs: RepairCosts
) -> dict[tuple[int, int], Transition]:
    """Return the minimum-cost transition per state pair for a turn of this role. No turn is relabelled as system."""
    transitions: dict[tuple[int, int], Transition] = {}
    for source in range(len(STATES)):
        for target, inserted, merged in _candidate_transitions(source):
            if target == role or target in (USER, ASSISTANT):
                label_cost = (
                    0
                    if target == role
                    else costs.guess if role is None else costs.relabel
                )
                candidate = Transition(
                    label_cost + costs.insert * len(inserted) + costs.merge * merged,
                    inserted,
                    merged,
                )
                transitions[source, target] = min(
                    candidate, transitions.get((source, target), candidate)
                )
    return transitions


@cache
def turn_matrix(role: int | None, costs: RepairCosts) -> np.ndarray:
    matrix = np.full((len(STATES), len(STATES)), np.inf)
    for state_pair, transition in cheapest_moves(role, costs).items():
        matrix[state_pair] = transition.cost
    return matrix


def min_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Combine consecutive cost matrices into one using the min-plus product."""
    return reduce(lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), matrices)


def find_min_cost_path(
    matrices: Sequence[np.ndarray],
    start_state: int,
    end_state: int | None,
    costs: RepairCosts,
) -> list[int]:
    """Return the states before, between and after the matrices on a minimum-cost path from `start_state` to `end_state`.

    If `end_state` is None, use the state with the lowest total cost, including the cost of its closing turns.
    """
    path_costs = np.full(len(STATES), np.inf)
    backpointers = []
    path_costs[start_state] = 0
    for matrix in matrices:
        candidate_costs = path_costs[:, None] + matrix
        backpointers.append(candidate_costs.argmin(axis=0))
        path_costs = candidate_costs.min(axis=0)
    if end_state is None:
        end_state = int(
            np.argmin(
                path_costs
                + [
                    costs.insert * len(CLOSING_TURNS[state])
                    for state in range(len(STATES))
                ]
            )
        )
    states = [end_state]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return states[::-1]


def _candidate_transitions(state: int) -> Iterator[tuple[int, tuple[int, ...], bool]]:
    """Yield the transitions from `state` that insert at most one empty turn. Inserting more reaches no new states."""
    yield state, (), True
    for next_state in _ALLOWED_TRANSITIONS[state]:
        yield next_state, (), False
        for state_after_next in _ALLOWED_TRANSITIONS[next_state]:
            yield state_after_next, (next_state,), False
