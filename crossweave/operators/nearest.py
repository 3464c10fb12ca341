"""Nearest-neighbour search on a numeric column within a group, without comparing all pairs in the group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crossweave.functions.sql import other, quoted
from crossweave.operators.joins import lookup_join
from crossweave.scratch import materialize, measure

# Values are bucketed on a logarithmic scale, starting with cells about 3% wide. Each cell is split into
# `BRANCHING_FACTOR` finer ones as long as any cell holds more values than that.
INITIAL_RESOLUTION = 32
BRANCHING_FACTOR = 128
MAX_DEPTH = 7


def nearby_values(
    queries: DataFrame, values: DataFrame, on: Sequence[str], number: str
) -> DataFrame:
    """Pair each query with a few candidates from its `on` group, including all values nearest in `number`.

    `values` must have one row per group and number. The result has the columns of `queries`, the columns
    of `values` not in `on` as `other_<name>`, and the absolute difference as `gap`. Rows with a null
    `number` are never paired.
    """
    number_col = quoted(number)
    values = materialize(values.where(f"{number_col} IS NOT NULL"))
    query_cells = queries.where(f"{number_col} IS NOT NULL").selectExpr(
        "*", "0L AS _cell"
    )
    cell_sql = "0L"
    for depth in range(MAX_DEPTH):
        parent_sql = cell_sql
        cell_sql = f"floor(sign({number_col}) * log1p(abs({number_col})) * {INITIAL_RESOLUTION * BRANCHING_FACTOR**depth})"
        spans = measure(
            values.groupBy(
                *map(quoted, on),
                expr(f"{parent_sql} AS _cell"),
                expr(f"{cell_sql} AS _child"),
            )
            .agg(
                expr(f"min({number_col}) AS _low"),
                expr(f"max({number_col}) AS _high"),
                expr("count(*) AS _size"),
            )
            .groupBy(*map(quoted, on), "_cell")
            .agg(
                expr("collect_list(struct(_child, _low, _high)) AS _spans"),
                expr("max(_size) AS _size"),
            ),
            fullest="coalesce(max(_size), 0)",
        )
        # Span endpoints are actual values, so any span farther away than the nearest endpoint can be pruned.
        min_endpoint_distance = f"array_min(transform(_spans, s -> least(abs({number_col} - s._low), abs({number_col} - s._high))))"
        query_cells = (
            lookup_join(query_cells, spans.rows.drop("_size"), [*on, "_cell"], "inner")
            .selectExpr("*", f"{min_endpoint_distance} AS _reach")
            .selectExpr(
                "* EXCEPT (_cell, _spans, _reach)",
                f"explode_outer(filter(_spans, s -> greatest(s._low - {number_col}, {number_col} - s._high) <= _reach)._child) AS _cell",
            )
        )
        if spans.figures["fullest"] <= BRANCHING_FACTOR:
            break
    column_renames = {name: other(name) for name in values.columns if name not in on}
    value_cells = values.selectExpr("*", f"{cell_sql} AS _cell").withColumnsRenamed(
        column_renames
    )
    pairs = lookup_join(query_cells, value_cells, [*on, "_cell"], "inner")
    return pairs.selectExpr(
        "* EXCEPT (_cell)", f"abs({number_col} - {quoted(other(number))}) AS gap"
    )
