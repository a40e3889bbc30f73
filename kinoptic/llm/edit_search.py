"""Find the minimum-cost edits that make a conversation's role sequence valid, using depth-first branch and bound.

A valid sequence is either empty or an optional system message followed by user/assistant pairs. A four-state
machine tracks progress through this pattern. A *step* is a transition table that lists, for each state, the moves
that consume one message. A range of messages can be condensed into a table of the same form, so ranges can be
searched independently and then combined by the same search.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import lru_cache
from typing import NamedTuple

START, BRIEFED, ASKED, ANSWERED = STATES = range(4)
# A message is encoded as the initial of its role, or as OTHER. The code is uppercase if the message is truncated.
OTHER, UNUSABLE, END = "o", "x", "$"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit and the penalty for keeping a truncated message. Keeping any other message is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"costs must be positive: {self}")


class Transition(NamedTuple):
    """A move that consumes one step. Ties on cost are broken by the lexicographically smaller ``audit``."""

    cost: int
    audit: str
    state: int


Step = Sequence[Sequence[Transition]]


def find_best_path(
    steps: Sequence[Step], entry: int = START, goal: int = ANSWERED
) -> list[Transition] | None:
    """Return the optimal path from ``entry`` to ``goal`` as one move per step, or None if there is no path."""
    bounds = _suffix_lower_bounds(steps, goal)
    incumbent, best_path = (math.inf, ""), None
    best_seen: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(bounds[0][entry == ASKED], "", 0, 0, entry, ())]
    while stack:
        estimate, audit, cost, depth, state, path = stack.pop()
        if (estimate, audit) >= incumbent or best_seen.get(
            (depth, state), (math.inf, "")
        ) <= (cost, audit):
            continue
        best_seen[depth, state] = cost, audit
        if depth == len(steps):
            if state == goal:
                incumbent, best_path = (cost, audit), path
            continue
        children = []
        for move in steps[depth][state]:
            # No move leads back to START or BRIEFED, so prune moves that overshoot such a goal.
            if goal >= ASKED or move.state <= goal:
                new_cost = cost + move.cost
                remaining_bound = bounds[depth + 1][move.state == ASKED]
                children.append(
                    (
                        new_cost + remaining_bound,
                        audit + move.audit,
                        new_cost,
                        depth + 1,
                        move.state,
                        (path, move),
                    )
                )
        stack += sorted(children, key=lambda child: child[:2], reverse=True)
    return None if best_path is None else _backtrack(best_path)


def condense_steps(steps: Sequence[Step]) -> list[list[Transition]]:
    """Condense steps into one that holds the best path between each pair of states, with audits replaced by rank."""
    step = []
    for entry in STATES:
        paths = [
            path for goal in STATES if (path := find_best_path(steps, entry, goal))
        ]
        paths.sort(key=audit_of)
        step.append(
            [
                Transition(total_cost(path), str(rank), path[-1].state)
                for rank, path in enumerate(paths)
            ]
        )
    return step


def total_cost(moves: Sequence[Transition]) -> int:
    """Return the sum of the move costs."""
    return sum(move.cost for move in moves)


def audit_of(moves: Sequence[Transition]) -> str:
    """Return the edits in order as a string of initials: K (keep), R (rerole), D (delete) and I (insert)."""
    return "".join(move.audit for move in moves)


def expected_role(state: int) -> str:
    """Return the role expected next in the given state."""
    return "assistant" if state == ASKED else "user"


def advance_turn(state: int) -> int:
    """Return the state after a message with the expected role."""
    return ANSWERED if state == ASKED else ASKED


@lru_cache(maxsize=256)
def step_of(code: str, costs: EditCosts) -> Step:
    """Return the transition table for a message code. For :data:`END`, its moves complete the conversation.

    Insertions are only considered before a retained message and at the end. Inserting before a deletion would cost
    the same but give a larger audit, and two consecutive insertions before a message would add a redundant pair.
    """
    if code == END:
        n_missing = {START: 0, BRIEFED: 2, ASKED: 1, ANSWERED: 0}
        return [
            [
                Transition(
                    n_missing[state] * costs.insert, n_missing[state] * "I", ANSWERED
                )
            ]
            for state in STATES
        ]
    penalty = costs.truncated * code.isupper()
    initial = code.lower()

    def keep_or_rerole(state: int, cost: int, audit: str) -> Transition:
        role_matches = initial == expected_role(state)[0]
        return Transition(
            cost + penalty + costs.rerole * (not role_matches),
            audit + ("K" if role_matches else "R"),
            advance_turn(state),
        )

    step = [[Transition(costs.delete, "D", state)] for state in STATES]
    if code != UNUSABLE:
        for state, moves in enumerate(step):
            moves += [
                keep_or_rerole(state, 0, ""),
                keep_or_rerole(advance_turn(state), costs.insert, "I"),
            ]
        if initial == "s":
            step[START].append(Transition(penalty, "K", BRIEFED))
    return step


def _suffix_lower_bounds(steps: Sequence[Step], goal: int) -> list[list[float]]:
    """Return lower bounds on the cost of each suffix of ``steps``, indexed by the expected role (user, assistant).

    Each bound is the optimum of a relaxed problem that tracks only the expected role, and therefore allows a
    system message before any user message.
    """
    bounds = [[math.inf, 0] if goal == ASKED else [0, math.inf]]
    for step in reversed(steps):
        next_bounds = bounds[-1]
        step_bounds = [math.inf, math.inf]
        for state, moves in enumerate(step):
            for cost, _, next_state in moves:
                step_bounds[state == ASKED] = min(
                    step_bounds[state == ASKED], cost + next_bounds[next_state == ASKED]
                )
        bounds.append(step_bounds)
    return bounds[::-1]


def _backtrack(path: tuple) -> list[Transition]:
    moves = []
    while path:
        path, move = path
        moves.append(move)
    return moves[::-1]
