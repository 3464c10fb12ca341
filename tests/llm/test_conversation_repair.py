"""Tests for conversation repair. All chat turns in this module, and their defects, are synthetic."""

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product

import pytest

from crossweave.llm import (
    EditCosts,
    Repair,
    jobs,
    repair_conversations,
    repaired_turns,
    summarize_repairs,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.plain import EDGE_CASE_TEXTS, words

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["system", "user", "user", "assistant", "assistant", "tool", None]


def find_turn_errors(turns):
    for index, (role, text) in enumerate(turns):
        if not words(text):
            yield "blank"
        elif (role, text) in turns[:index]:
            yield "duplicate"
        else:
            yield None if words(text)[-1][-1] in ".!?" else "truncated"


def brute_force_min_cost_repair(turns, costs):
    """Find the minimum-cost repair by exhaustive search, pruning edit sequences with an invalid role prefix."""
    errors = list(find_turn_errors(turns))

    @cache
    def search(index, role_prefix):
        if (
            not re.fullmatch("s?(ua)*u?", role_prefix)
            or len(role_prefix) > 2 * len(turns) + 2
        ):
            return float("inf"), "", ()
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            (role, text), penalty = turns[index], costs.truncated * (
                errors[index] == "truncated"
            )
            edits.append((costs.delete, "D", 1, []))
            if errors[index] in (None, "truncated"):
                edits += [
                    (penalty + costs.rerole, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
                edits += [(penalty, "K", 1, [(role, text)])] if role else []
        candidates = (
            [(0, "", ())]
            if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_prefix)
            else []
        )
        for cost, op_code, step, emitted in edits:
            suffix_cost, audit, suffix = search(
                index + step, role_prefix + "".join(role[0] for role, _ in emitted)
            )
            candidates.append(
                (cost + suffix_cost, op_code + audit, (*emitted, *suffix))
            )
        return min(candidates)

    return search(0, "")


def expected_repair_summary(conv_id, rows, costs=EditCosts()):
    conv_rows = sorted(
        (turn is not None, turn, role or "", text or "")
        for key, turn, role, text in rows
        if key == conv_id
    )
    turns = [row[2:] for row in conv_rows]
    turn_numbers = {row[1] for row in conv_rows if row[0]}
    error_counts = [
        list(find_turn_errors(turns)).count(error)
        for error in ("blank", "duplicate", "truncated")
    ]
    illegal_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, repaired = brute_force_min_cost_repair(turns, costs)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    return conv_id, gaps, *error_counts, illegal_transitions, cost, audit, digest


def random_turns(seed, sizes):
    rng = random.Random(seed)

    def sample_text():
        return rng.choice(
            [
                *EDGE_CASE_TEXTS[:4],
                "Yes.",
                "Yes.",
                *(f"Say {rng.random()}{end}" for end in ".!?...."),
            ]
        )

    turn_keys = (
        (conv_id, rng.choice([None, *range(2 * size)]))
        for conv_id, size in sizes
        for _ in range(size)
    )
    return [
        (conv_id, turn, rng.choice(ROLES), sample_text()) for conv_id, turn in turn_keys
    ]


def test_finds_min_cost_repair_for_all_short_conversations(spark):
    turn_types = list(product(["system", "user", "assistant"], [".", ""])) + [
        ("tool", ".")
    ]
    patterns = [
        pattern for size in range(1, 5) for pattern in product(turn_types, repeat=size)
    ]
    rows = [
        (n, turn, role, f"Turn {turn}{end}")
        for n, pattern in enumerate(patterns)
        for turn, (role, end) in enumerate(pattern)
    ]
    summary_df = summarize_repairs(
        repair_conversations(spark.createDataFrame(rows, SCHEMA))
    )
    assert_rows_equal(
        summary_df, [expected_repair_summary(n, rows) for n in range(len(patterns))]
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=3, insert=1, truncated=0)]
)
def test_chunked_repair_matches_full_conversation_repair(spark, layout, costs):
    sizes = [(None, 7), *((n, 1 + n % 26) for n in range(80))]
    rows = random_turns(1, sizes)
    rows += rows[::9]
    chunks_df = repair_conversations(
        spark.createDataFrame(rows, SCHEMA), Repair(costs, piece_turns=3)
    )
    assert_rows_equal(
        summarize_repairs(chunks_df),
        [expected_repair_summary(conv_id, rows, costs) for conv_id, _ in sizes],
    )


def test_splits_skewed_conversation_into_bounded_chunks(spark):
    turns_df = spark.createDataFrame(
        random_turns(2, [(0, 3000), *((n, 6) for n in range(1, 1001))]), SCHEMA
    )
    chunks_df = repair_conversations(turns_df)
    chunk_sizes = [
        len(row.audit.replace("I", ""))
        for row in chunks_df.where("conv_id = 0").collect()
    ]
    assert sum(chunk_sizes) == 3000 and max(chunk_sizes) == Repair.piece_turns
    unchunked_df = summarize_repairs(
        repair_conversations(turns_df, Repair(piece_turns=3000))
    )
    assert_rows_equal(summarize_repairs(chunks_df), collect_rows(unchunked_df))


def test_repair_preserves_turn_numbers_and_full_text(spark):
    long_text = "word " * 200_000 + "end."
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", long_text),
        (1, 1, "user", long_text),
        (1, 4, "user", "Fine."),
    ]
    rows.append((1, 5, "user", "And then?"))
    turns_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'mine' AS audit", "'mine' AS n_turns"
    )
    (row,) = repair_conversations(
        turns_df, Repair(EditCosts(delete=3, insert=2))
    ).collect()
    assert (row.audit, row.cost, row.gaps, row.duplicate, row.illegal) == (
        "KKDIKR",
        6,
        2,
        1,
        3,
    )
    expected = [
        rows[0][1:],
        rows[1][1:],
        (None, "assistant", ""),
        rows[3][1:],
        (5, "assistant", "And then?"),
    ]
    assert list(map(tuple, row.turns)) == expected


def test_repaired_turns_are_renumbered_across_chunks(spark):
    valid_turns = [
        (10 * n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(12)
    ]
    rows = [(1, *turn) for turn in [*valid_turns, valid_turns[2], valid_turns[7]]] + [
        (None, 7, "assistant", "Hello."),
        (2, 0, "user", " "),
    ]
    turns_df = repaired_turns(
        repair_conversations(spark.createDataFrame(rows, SCHEMA), Repair(piece_turns=4))
    )
    expected = [
        (1, index, role, text, turn)
        for index, (turn, role, text) in enumerate(valid_turns)
    ]
    assert_rows_equal(turns_df, expected)
    cheap_insert_config = Repair(EditCosts(insert=1))
    turns_df = repaired_turns(
        repair_conversations(
            spark.createDataFrame(rows[-2:], SCHEMA), cheap_insert_config
        )
    )
    assert_rows_equal(
        turns_df, [(None, 0, "user", "", None), (None, 1, "assistant", "Hello.", 7)]
    )


def test_empty_conversation_needs_no_repair(spark):
    turns_df = spark.createDataFrame([], SCHEMA)
    assert not repair_conversations(turns_df).collect()
    assert_rows_equal(
        jobs.audit_repairs(
            turns_df, spark.createDataFrame([(7,), (7,)], "conv_id long")
        ),
        [expected_repair_summary(7, [])],
    )
