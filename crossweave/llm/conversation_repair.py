"""Minimum-cost repair of conversations into an optional system turn followed by alternating user and assistant turns.

The cheapest repair is the minimum-weight derivation in a weighted hypergraph; see `kernels.agenda`. A typical
conversation is shuffled once and repaired whole. A long one is split into segments, which separate tasks
reduce to the minimum-cost path between each pair of dialogue states. These form the steps of a smaller
instance of the same problem, whose solution gives each segment its entry and exit state. The result is
identical, and no agenda ever spans more steps than fit in one segment.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, posexplode, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crossweave.llm.columns import digest_sql, sanitize_text_sql
from crossweave.llm.kernels import turn_edits
from crossweave.llm.kernels.turn_edits import (
    CLOSED,
    EMPTY,
    METRIC_COLUMNS,
    MOVES_SCHEMA,
    EditCosts,
)
from crossweave.operators.joins import broadcast_if_small, lookup_join
from crossweave.operators.ordered import BlockedWindow
from crossweave.scratch import materialize, measure, release

_FINDINGS_SCHEMA = ", ".join(
    [*(f"{name} long" for name in METRIC_COLUMNS), "audit string"]
)


@dataclass(frozen=True)
class Repair:
    """Edit `costs` and the maximum number of turns per segment. `piece_turns` does not affect the chosen repair."""

    costs: EditCosts = EditCosts()
    piece_turns: int = 256

    def __post_init__(self):
        if (
            min(astuple(self.costs)) < 0
            or self.costs.insert < 1
            or self.piece_turns < 2
        ):
            raise ValueError(
                f"No cost may be negative, no insertion free, and a piece needs two turns: {self}"
            )


def repair_conversations(turns: DataFrame, repair: Repair = Repair()) -> DataFrame:
    """Return the repaired `turns` of each conversation in a table of `conv_id`, `turn`, `role` and `text`.

    A conversation produces one row with `is_whole` set or, if it is long, one row per segment (`piece`).
    `audit` lists the edits in order: Keep, Rerole, Delete, or Insert an empty turn, which has no turn number.
    Cost ties are broken by the alphabetically first audit. Roles are identified by their first letter.

    Metrics are additive across a conversation's segments: `cost`, `gaps` in the turn numbering, `illegal` role
    transitions, and turn counts by first defect. The defects are `blank`, `duplicate` (same role and text as an
    earlier turn) and `truncated` (not ending in `.`, `!` or `?`). Blank and duplicate turns are always deleted.

    Turns are ordered by number, nulls first, with ties broken by role and text. A repeated row counts as a
    duplicate. A null role or text is treated as empty, null IDs form one conversation, and text is never
    truncated. Empty input produces no rows. Other columns are ignored.
    """
    sanitized_columns = (
        f"{sanitize_text_sql(name)} AS {name}" for name in ("role", "text")
    )
    sanitized_df = turns.selectExpr(
        "conv_id", "bigint(turn) AS turn", *sanitized_columns
    )
    turn_counts_df = sanitized_df.groupBy("conv_id").agg(count("*").alias("n_turns"))
    long_conversations = measure(
        turn_counts_df.where(f"n_turns > {repair.piece_turns}"), longest="max(n_turns)"
    )
    if not long_conversations.count:
        return _repair_segments(
            _collect_conversations(sanitized_df), repair, is_whole=True
        )
    with_counts_df = lookup_join(
        sanitized_df, broadcast_if_small(long_conversations), ["conv_id"]
    )
    segments_df = _pieces(
        with_counts_df.where("n_turns IS NOT NULL"),
        long_conversations.figures["longest"],
        repair,
    )
    whole_df = _repair_segments(
        _collect_conversations(with_counts_df.where("n_turns IS NULL")),
        repair,
        is_whole=True,
    )
    return whole_df.union(_repair_segments(segments_df, repair, is_whole=False))


def summarize_repairs(segments: DataFrame) -> DataFrame:
    """Return one row per repaired conversation with its metrics, audit and the SHA-256 of its `role:text` lines."""
    transcript_sql = r"concat_ws('\n', transform(turns, turn -> concat(turn.role, ':', turn.text))) AS transcript"
    transcripts_df = segments.selectExpr("* EXCEPT (turns)", transcript_sql)
    schema = StructType(
        [
            segments.schema["conv_id"],
            *StructType.fromDDL(f"{_FINDINGS_SCHEMA}, repaired_sha256 string"),
        ]
    )
    sorted_df = (
        transcripts_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
    )
    return (
        transcripts_df.where("is_whole")
        .select(
            "conv_id",
            *METRIC_COLUMNS,
            "audit",
            sha2("transcript", 256).alias("repaired_sha256"),
        )
        .union(
            sorted_df.mapInArrow(
                partial(turn_edits.sum_up_pieces, schema=to_arrow_schema(schema)),
                schema,
            )
        )
    )


def repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode the output of `repair_conversations` into one row per turn, as `format_conversations` expects.

    `turn` is renumbered consecutively from 0 in each conversation. `original_turn` is the input turn number, or
    null for inserted and unnumbered turns. A conversation whose turns were all deleted produces no rows.
    """
    turns_df = segments.select("conv_id", "piece", "turns", "is_whole")
    window = BlockedWindow(["conv_id"], "piece")
    cumulative_df = window.running(
        window.cut(turns_df.where("NOT is_whole")), "sum", "size(turns)", "so_far"
    )
    return (
        cumulative_df.drop(window.block)
        .unionByName(
            turns_df.where("is_whole").selectExpr("*", "bigint(size(turns)) AS so_far")
        )
        .selectExpr(
            "conv_id",
            "so_far - size(turns) AS earlier",
            "posexplode(turns) AS (place, said)",
        )
        .selectExpr(
            "conv_id",
            "earlier + place AS turn",
            "said.role",
            "said.text",
            "said.turn AS original_turn",
        )
    )


def _collect_conversations(df: DataFrame) -> DataFrame:
    """Partition and sort the turns so that each conversation is contiguous and in order."""
    sort_columns = ["conv_id", "turn", "role", "text"]
    return (
        df.select(sort_columns)
        .repartition("conv_id")
        .sortWithinPartitions(sort_columns)
    )


def _pieces(df: DataFrame, max_turns: int, repair: Repair) -> DataFrame:
    """Split long conversations into segments, each with its preceding turn (`before`) and `entry` and `exit` states."""
    segment_size = repair.piece_turns
    costs = repair.costs
    piece_moves = turn_edits.piece_moves
    positioned_df = _with_turn_positions(df)
    dedup_keys = ["conv_id", "digest", "digest2"]
    occurrences_df = positioned_df.groupBy(dedup_keys).agg(
        F.min("place").alias("first_place"), count("*").alias("copies")
    )
    grouped_df = (
        lookup_join(positioned_df, occurrences_df.where("copies > 1"), dedup_keys)
        .groupBy("conv_id", expr(f"place DIV {segment_size} AS piece"))
        .agg(
            expr(
                "sort_array(collect_list(struct(turn, role, text, place > first_place AS repeats))) AS turns"
            ),
            expr("max(place + 1 = n_turns) AS is_last"),
        )
    )
    boundaries_df = positioned_df.where(f"(place + 1) % {segment_size} = 0").selectExpr(
        "conv_id",
        f"(place + 1) DIV {segment_size} AS piece",
        "struct(turn, role) AS before",
    )
    segments_df = materialize(
        lookup_join(grouped_df, boundaries_df, ["conv_id", "piece"])
    )
    release(positioned_df)
    transitions = arrow_udf(
        lambda turns, is_last: piece_moves(turns, is_last, costs), MOVES_SCHEMA
    )("turns", "is_last")
    steps_df = segments_df.select(
        "conv_id", col("piece").alias("place"), transitions.alias("moves")
    )
    states_df = _resolve_step_states(
        steps_df, -(-max_turns // segment_size), segment_size
    )
    return lookup_join(
        segments_df, states_df.withColumnRenamed("place", "piece"), ["conv_id", "piece"]
    )


def _with_turn_positions(df: DataFrame) -> DataFrame:
    """Add each turn's zero-based position (`place`) and content digests. Conversations are sorted in range blocks."""
    sort_key_sql = (
        "struct(turn, role, text, monotonically_increasing_id() AS serial) AS spoken"
    )
    materialized_df = materialize(df.selectExpr("conv_id", "n_turns", sort_key_sql))
    window = BlockedWindow(["conv_id"], "spoken")
    blocked_df = window.cut(materialized_df)
    numbered_df = window.running(blocked_df, "sum", "1L", "number")
    flattened_df = numbered_df.selectExpr(
        "conv_id", "n_turns", "spoken.*", "number - 1 AS place"
    ).drop("serial")
    positioned_df = materialize(
        flattened_df.selectExpr("*", *digest_sql("role, length(role), text"))
    )
    release(materialized_df, blocked_df)
    return positioned_df


def _resolve_step_states(
    steps_df: DataFrame, max_steps: int, group_size: int
) -> DataFrame:
    """Return the `entry` and `exit` state of each step on its conversation's minimum-cost path.

    No conversation may have more than `max_steps` steps.
    """
    collected_steps = expr(
        "sort_array(collect_list(struct(place, moves))).moves AS steps"
    )
    groups_df = steps_df.groupBy(
        "conv_id", expr(f"place DIV {group_size} AS stretch")
    ).agg(collected_steps)
    if max_steps <= group_size:
        subproblems_df = groups_df.selectExpr(
            "*", f"{EMPTY} AS entry", f"{CLOSED} AS exit"
        )
    else:
        groups_df = materialize(groups_df)
        transitions = arrow_udf(turn_edits.stretch_moves, MOVES_SCHEMA)("steps").alias(
            "moves"
        )
        states_df = _resolve_step_states(
            groups_df.select("conv_id", expr("stretch AS place"), transitions),
            -(-max_steps // group_size),
            group_size,
        )
        subproblems_df = lookup_join(
            groups_df,
            states_df.withColumnRenamed("place", "stretch"),
            ["conv_id", "stretch"],
        )
    best_path = arrow_udf(turn_edits.chosen_moves, MOVES_SCHEMA)(
        "steps", "entry", "exit"
    )
    return subproblems_df.select(
        "conv_id", "stretch", posexplode(best_path).alias("at", "move")
    ).selectExpr(
        "conv_id", f"stretch * {group_size} + at AS place", "move.entry", "move.exit"
    )


def _repair_segments(df: DataFrame, repair: Repair, is_whole: bool) -> DataFrame:
    result_ddl = f"piece long, {_FINDINGS_SCHEMA}, turns array<struct<turn: bigint, role: string, text: string>>"
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(result_ddl)])
    repair_func = turn_edits.repair_whole if is_whole else turn_edits.repair_pieces
    kernel = partial(repair_func, costs=repair.costs, schema=to_arrow_schema(schema))
    return df.mapInArrow(kernel, schema).withColumn("is_whole", lit(is_whole))
