"""Minimum-cost repair of a sequence of turns (Knuth, "A generalization of Dijkstra's algorithm", 1977).

A prefix item (i, p) means that the first i steps can be repaired so that the conversation ends in state p.
A move is a transition from state p to state q at step i. A step is either a single turn or a span of turns
whose moves have already been derived. Each deduction combines one prefix item with one move:

    (i, p) : (cost, audit)      step i, p to q : (move_cost, edits)
    ---------------------------------------------------------------
               (i + 1, q) : (cost + move_cost, audit + edits)

The weight function is superior because appending never lowers a weight. It is monotone because every move
ends with the edit of a turn, so no audit of an item is a prefix of another. The first derivation of an item
popped from the agenda (a priority queue) therefore has the minimum weight.
"""

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

from crossweave.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)


class Move(NamedTuple):
    entry: int
    exit: int
    cost: int
    audit: str


def iter_derivations(
    steps: Sequence[Sequence[Move]], start_state: int
) -> Iterator[tuple[Move, list[Move]]]:
    """Yield each item spanning all `steps` once it is finalized, as a combined move and its per-step moves."""
    agenda = [(0, "", 0, start_state, ())]
    backpointers = {}
    while agenda:
        cost, audit, position, state, last_move = heappop(agenda)
        if (position, state) in backpointers:
            continue
        backpointers[position, state] = last_move
        if position == len(steps):
            yield Move(start_state, state, cost, audit), _backtrack_moves(
                backpointers, position, state
            )
            continue
        for move in steps[position]:
            if move.entry == state and (position + 1, move.exit) not in backpointers:
                heappush(
                    agenda,
                    (
                        cost + move.cost,
                        audit + move.audit,
                        position + 1,
                        move.exit,
                        move,
                    ),
                )


def find_min_cost_path(
    steps: Sequence[Sequence[Move]], start_state: int, goal_state: int
) -> list[Move]:
    """Return the moves on the minimum-cost path from `start_state` to `goal_state`, stopping once it is found."""
    return next(
        moves
        for combined, moves in iter_derivations(steps, start_state)
        if combined.exit == goal_state
    )


def collapse_steps(steps: Sequence[Sequence[Move]]) -> list[Move]:
    """Collapse `steps` into one minimum-cost move per reachable pair of entry and exit states.

    Higher levels only need the relative order of the audits, so each is replaced by its single-digit rank.
    """
    moves = []
    for start_state in sorted({move.entry for move in steps[0]}):
        paths = sorted(
            (combined for combined, _ in iter_derivations(steps, start_state)),
            key=lambda path: path.audit,
        )
        moves += [path._replace(audit=str(rank)) for rank, path in enumerate(paths)]
    return moves


def _backtrack_moves(backpointers: dict, end_position: int, state: int) -> list[Move]:
    moves = []
    for position in range(end_position, 0, -1):
        moves.append(backpointers[position, state])
        state = moves[-1].entry
    return moves[::-1]
