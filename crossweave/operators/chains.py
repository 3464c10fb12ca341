"""Resolve transitive replacement chains to their final values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crossweave.operators.joins import lookup_join
from crossweave.scratch import measure

# Each iteration multiplies the traversed path length by this factor.
HOPS_PER_ROUND = 4


def resolve_chains(replacements: DataFrame) -> DataFrame:
    """Resolve an `old` to `new` mapping, returning `final`, `steps` and `endless` for each `old` value.

    A chain terminates at a value that has no replacement or maps to itself. A chain that enters a
    cycle is flagged `endless` and has no final value. Uses pointer jumping, so a chain of n steps
    takes about log n iterations.
    """
    initial_paths = replacements.selectExpr(
        "old", "new AS reached", "bigint(old != new) AS steps", "old = new AS ended"
    )
    paths = measure(initial_paths, open="count_if(NOT ended)")
    prev_unresolved_count = None
    # If an iteration resolves no chain, all remaining chains lead into cycles.
    while paths.figures["open"] not in (0, prev_unresolved_count):
        prev_unresolved_count = paths.figures["open"]
        next_hops = paths.rows.toDF("reached", "further", "more_steps", "ends")
        unresolved = paths.rows.where("NOT ended")
        for _ in range(HOPS_PER_ROUND - 1):
            unresolved = lookup_join(unresolved, next_hops, ["reached"]).selectExpr(
                "old",
                "coalesce(further, reached) AS reached",
                "steps + coalesce(more_steps, 0) AS steps",
                "coalesce(ends, true) AS ended",
            )
        paths = measure(
            paths.rows.where("ended").union(unresolved), open="count_if(NOT ended)"
        )
    return paths.rows.selectExpr(
        "old",
        "IF(ended, reached, NULL) AS final",
        "IF(ended, steps, NULL) AS steps",
        "NOT ended AS endless",
    )
