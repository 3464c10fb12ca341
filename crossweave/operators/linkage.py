"""Link an anchor registry to its targets: take the first match per target, then backfill through the bridge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crossweave.functions.sql import column_list_sql, other, quoted
from crossweave.operators.bridge import Bridge
from crossweave.operators.containment import MatchRule, OverlapIndex
from crossweave.operators.joins import lookup_join
from crossweave.operators.registry import Registry, union_registries
from crossweave.scratch import measure, run_concurrently


def build_value_index(df: DataFrame, rule: MatchRule) -> OverlapIndex:
    """Index the distinct values of the rule's columns in `df` as the left side of a search."""
    return OverlapIndex(
        df.selectExpr(*map(quoted, rule.columns)).distinct(), rule, "left"
    )


class Linker:
    """Aggregates and indexes the targets once, so that any number of batches can be linked to them.

    Each distinct name is searched once, however many rows share it, and row-level pairs are never generated.
    `bridge_key` requires exactly two targets. `carry` lists additional columns to copy from a match.
    Set `once` for a single-use linker, which evaluates a large bridge only for the links that need it.
    """

    def __init__(
        self,
        targets: Sequence[Registry],
        rule: MatchRule,
        bridge_key: str | None = None,
        carry: Sequence[str] = (),
        once: bool = False,
    ):
        if bridge_key and len(targets) != 2:
            raise ValueError(f"A bridge joins two targets, not {len(targets)}.")
        self.targets = targets
        self.rule = rule
        self.carry = carry
        self._bridge = Bridge(*targets, bridge_key) if bridge_key else None
        first_value_exprs = (
            f"min_by({quoted(name)}, pos) AS {quoted(name)}"
            for name in ["record_id", *carry]
        )
        candidates = (
            union_registries(targets, [*rule.columns, *carry])
            .groupBy(*map(quoted, rule.columns), "registry")
            .agg(
                *map(
                    expr,
                    ["min(pos) AS first_pos", "count(*) AS n_rows", *first_value_exprs],
                )
            )
        )
        self._index, self._offers = run_concurrently(
            candidates.sparkSession,
            lambda: OverlapIndex(candidates, rule, "right"),
            lambda: (
                measure(self._bridge.offers())
                if bridge_key and (not once or self._bridge.is_small())
                else None
            ),
        )

    def link(self, df: DataFrame, value_index: OverlapIndex | None = None) -> DataFrame:
        """Link each row of `df` independently. For each target, add its id column and these name-prefixed columns:

        - `<name>_direct`: the id of the first matching row, before the bridge backfill;
        - `<name>_matches`: the number of matching rows;
        - `<name>_<column>`: each `carry` column of the first matching row.

        Pass `value_index` to reuse the result of `build_value_index` for these rows or a superset of them.
        """
        first_row_sql = f"struct({column_list_sql(map(other, ['first_pos', 'record_id', *self.carry]))})"
        agg_exprs, output_exprs = [], []
        for target in self.targets:
            name, is_target = target.name, f"other_registry = '{target.name}'"
            agg_exprs += [
                f"min(IF({is_target}, {first_row_sql}, NULL)) AS _{name}",
                f"sum(IF({is_target}, other_n_rows, 0)) AS _{name}_rows",
            ]
            output_exprs += [
                f"_{name}.other_record_id AS {quoted(target.id)}",
                f"_{name}.other_record_id AS {name}_direct",
                f"coalesce(_{name}_rows, 0) AS {name}_matches",
                *(
                    f"_{name}.{quoted(other(column))} AS {quoted(f'{name}_{column}')}"
                    for column in self.carry
                ),
            ]
        value_index = value_index or build_value_index(df, self.rule)
        first_matches = (
            value_index.pairs(self._index)
            .groupBy(*map(quoted, self.rule.columns))
            .agg(*map(expr, agg_exprs))
        )
        links = lookup_join(df, first_matches, self.rule.columns).selectExpr(
            *map(quoted, df.columns), *output_exprs
        )
        return self._bridge.backfill(links, self._offers) if self._bridge else links


def link(
    anchor: Registry,
    targets: Sequence[Registry],
    rule: MatchRule,
    bridge_key: str | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the first row for each anchor id, with the columns added by `Linker.link`."""
    linker, value_index = run_concurrently(
        anchor.rows.sparkSession,
        lambda: Linker(targets, rule, bridge_key, carry, once=True),
        lambda: build_value_index(anchor.rows, rule),
    )
    return linker.link(anchor.deduplicated().rows, value_index)
