"""Fault detection and minimum-cost repair for the turns in a conversation segment."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa

from crossweave.functions.workers import register_pickle_by_value
from crossweave.llm.kernels.agenda import Move, collapse_steps, find_min_cost_path

register_pickle_by_value(__name__)

# Dialogue states, in order: no turns yet, after a system turn, after a user turn, after an assistant turn, complete.
EMPTY, BRIEFED, ASKED, ANSWERED, CLOSED = range(5)
FAULT_TYPES = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
MOVES_SCHEMA = "array<struct<entry: int, exit: int, cost: bigint, audit: string>>"

_MOVES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "entry": pa.int32(),
            "exit": pa.int32(),
            "cost": pa.int64(),
            "audit": pa.string(),
        }
    )
)
_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = ".!?"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_MAX_INT64 = 2**63 - 1
_BATCH_ROWS = 256


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; `truncated` is an extra penalty for retaining a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def repair_pieces(
    batches: Iterator[pa.RecordBatch], costs: EditCosts, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Repair each segment's `turns` to form a valid path from its `entry` to its `exit` state, and add its metrics."""
    return _repair_segments(_rows(batches), costs, schema)


def repair_whole(
    batches: Iterator[pa.RecordBatch], costs: EditCosts, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Repair sorted turns as in `repair_pieces`, treating each conversation as a single segment."""
    defaults = {
        "piece": 0,
        "is_last": True,
        "before": None,
        "entry": EMPTY,
        "exit": CLOSED,
    }
    conversations = groupby(_rows(batches), itemgetter("conv_id"))
    return _repair_segments(
        (
            {"conv_id": key, "turns": list(turns), **defaults}
            for key, turns in conversations
        ),
        costs,
        schema,
    )


def piece_moves(turns: pa.Array, is_last: pa.Array, costs: EditCosts) -> pa.Array:
    """Collapse each segment's candidate edits into a single step."""
    segments = zip(turns.to_pylist(), is_last.to_pylist())
    return pa.array(
        [
            collapse_steps(_build_steps(_classify_turns(rows), last, costs))
            for rows, last in segments
        ],
        _MOVES_ARROW_TYPE,
    )


def stretch_moves(steps: pa.Array) -> pa.Array:
    """Collapse each sequence of steps into a single step."""
    return pa.array(
        [collapse_steps(_parse_moves(sequence)) for sequence in steps],
        _MOVES_ARROW_TYPE,
    )


def chosen_moves(steps: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
    """Return each sequence's minimum-cost path from its entry to its exit state, as one move per step."""
    problems = zip(steps, entries.to_pylist(), exits.to_pylist())
    return pa.array(
        [
            find_min_cost_path(_parse_moves(sequence), entry, goal)
            for sequence, entry, goal in problems
        ],
        _MOVES_ARROW_TYPE,
    )


def sum_up_pieces(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Aggregate ordered segments into per-conversation metrics, audit and SHA-256, without buffering transcripts."""

    def aggregate_conversation(conv_id, segments: Iterator[dict]) -> dict:
        metrics, audits, digest, separator = (
            dict.fromkeys(METRIC_COLUMNS, 0),
            [],
            hashlib.sha256(),
            "",
        )
        for segment in segments:
            metrics = {
                name: min(total + segment[name], _MAX_INT64)
                for name, total in metrics.items()
            }
            audits.append(segment["audit"])
            if segment["transcript"]:
                digest.update((separator + segment["transcript"]).encode())
                separator = "\n"
        return {
            "conv_id": conv_id,
            **metrics,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }

    conversations = groupby(_rows(batches), itemgetter("conv_id"))
    for rows in batched(
        (aggregate_conversation(*conversation) for conversation in conversations),
        _BATCH_ROWS,
    ):
        yield pa.RecordBatch.from_pylist(list(rows), schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _repair_segments(
    segments: Iterator[dict], costs: EditCosts, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    # Cache the solutions, since most conversations share a few role/fault patterns.
    @lru_cache(4096)
    def find_best_moves(
        pattern: tuple, is_last: bool, entry: int, goal: int
    ) -> list[Move]:
        return find_min_cost_path(_build_steps(pattern, is_last, costs), entry, goal)

    def repair_segment(segment: dict) -> dict:
        pattern = _classify_turns(segment["turns"])
        moves = find_best_moves(
            pattern, segment["is_last"], segment["entry"], segment["exit"]
        )
        return (
            segment
            | _compute_fault_metrics(segment, pattern)
            | _apply_moves(segment["turns"], moves)
        )

    return (
        pa.RecordBatch.from_pylist(list(rows), schema)
        for rows in batched(map(repair_segment, segments), _BATCH_ROWS)
    )


def _classify_turns(turns: list[dict]) -> tuple[tuple[str, str | None], ...]:
    """Return each turn's role initial and first matching fault type, or None if it has no fault."""
    seen, pattern = set(), []
    for turn in turns:
        dedup_key = (turn["role"], turn["text"])
        last_char = turn["text"].rstrip(_WHITESPACE)[-1:]
        fault_flags = (
            not last_char,
            turn.get("repeats") or dedup_key in seen,
            last_char not in _SENTENCE_ENDS,
        )
        pattern.append(
            (
                turn["role"][:1],
                FAULT_TYPES[fault_flags.index(True)] if any(fault_flags) else None,
            )
        )
        seen.add(dedup_key)
    return tuple(pattern)


def _build_steps(pattern: tuple, is_last: bool, costs: EditCosts) -> list[list[Move]]:
    moves_by_type = {
        turn_type: _turn_moves(*turn_type, costs) for turn_type in set(pattern)
    }
    missing_turns = {EMPTY: 0, BRIEFED: 2, ASKED: 1, ANSWERED: 0}
    closing_moves = [
        Move(state, CLOSED, n_turns * costs.insert, n_turns * "I")
        for state, n_turns in missing_turns.items()
    ]
    return [moves_by_type[turn_type] for turn_type in pattern] + [
        closing_moves
    ] * is_last


def _turn_moves(role_initial: str, fault: str | None, costs: EditCosts) -> list[Move]:
    """List the possible edits of a turn from each state, with and without a preceding insertion.

    One insertion is enough, because a pair of insertions can be deferred to the end at the same cost.
    """
    penalty = costs.truncated * (fault == "truncated")
    moves = []
    for entry in (EMPTY, BRIEFED, ASKED, ANSWERED):
        for state, cost, audit in ((entry, 0, ""), (_due(entry)[1], costs.insert, "I")):
            moves.append(Move(entry, state, cost + costs.delete, audit + "D"))
            if fault in ("blank", "duplicate"):
                continue
            expected_role, next_state = _due(state)
            if role_initial == expected_role[0]:
                moves.append(Move(entry, next_state, cost + penalty, audit + "K"))
            else:
                moves.append(
                    Move(entry, next_state, cost + penalty + costs.rerole, audit + "R")
                )
            if role_initial == "s" and state == EMPTY:
                moves.append(Move(entry, BRIEFED, cost + penalty, audit + "K"))
    return moves


def _due(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after its turn."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)


def _compute_fault_metrics(segment: dict, pattern: tuple) -> dict:
    turns = (
        [segment["before"], *segment["turns"]]
        if segment["before"]
        else segment["turns"]
    )
    turn_numbers = {turn["turn"] for turn in turns} - {None}
    faults = [fault for _, fault in pattern]
    return {
        "gaps": (
            min(
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers),
                _MAX_INT64,
            )
            if turn_numbers
            else 0
        ),
        **{fault: faults.count(fault) for fault in FAULT_TYPES},
        "illegal": sum(
            a["role"][:1] + b["role"][:1] not in _VALID_ROLE_TRANSITIONS
            for a, b in pairwise(turns)
        ),
    }


def _apply_moves(turns: list[dict], moves: list[Move]) -> dict:
    repaired, remaining_turns = [], iter(turns)
    for move in moves:
        state = move.entry
        for edit in move.audit:
            role, state = _due(state)
            turn = {"turn": None, "text": ""} if edit == "I" else next(remaining_turns)
            if edit != "D":
                repaired.append(turn if edit == "K" else turn | {"role": role})
    return {
        "cost": sum(move.cost for move in moves),
        "audit": "".join(move.audit for move in moves),
        "turns": repaired,
    }


def _parse_moves(sequence: pa.ListScalar) -> list[list[Move]]:
    return [[Move(**move) for move in step] for step in sequence.as_py()]
