"""Match rows on a combination of equality and substring containment conditions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from crossweave.functions.overlap import (
    CaseFoldMode,
    contains_either,
    contains_sql,
    casefold_sql,
    overlaps_sql,
)
from crossweave.functions.sql import all_non_empty_sql, other, quoted
from crossweave.operators.candidates import BlockingColumns
from crossweave.operators.grams import SearchPatterns, SearchTexts
from crossweave.operators.joins import spread_join
from crossweave.operators.registry import Registry, union_registries
from crossweave.scratch import materialize, measure, run_concurrently


@dataclass(frozen=True)
class MatchRule:
    """Two rows match when they are equal in all `equal` columns and overlap in all `overlap` columns.

    Two strings overlap when either contains the other. Null and empty values never match. The
    search is driven by the first `overlap` column, so that should be the most selective one.
    """

    overlap: Sequence[str]
    equal: Sequence[str] = ()
    wildcards: bool = True
    case: CaseFoldMode = "ascii"

    def __post_init__(self):
        if not self.overlap:
            raise ValueError(
                "A rule needs a column that must overlap; without one it is a plain join."
            )

    @property
    def columns(self) -> list[str]:
        return [*self.overlap, *self.equal]


class OverlapIndex:
    """Materialized index of one side of a containment join. Each row is both a search pattern and a text.

    Every row is searched for, so deduplicate the input first, computing any aggregates needed
    downstream. A right-side index can be reused across many left sides, which only read it.
    Column names that start with `_` are reserved.
    """

    def __init__(
        self, rows: DataFrame, rule: MatchRule, side: Literal["left", "right"]
    ):
        rename = other if side == "right" else str
        self._rule = rule
        self._blocks = BlockingColumns.of(rows, rule.equal)
        self._columns = [quoted(rename(name)) for name in rows.columns]
        self._equal = [quoted(rename(name)) for name in rule.equal]
        self._folded = [f"_{side}_{index}" for index in range(len(rule.overlap))]
        table = measure(
            rows.where(all_non_empty_sql(rule.columns)).selectExpr(
                f"monotonically_increasing_id() AS _{side}_row",
                *(
                    f"{quoted(name)} AS {alias}"
                    for name, alias in zip(rows.columns, self._columns)
                ),
                *(
                    f"{casefold_sql(quoted(name), rule.case)} AS {alias}"
                    for name, alias in zip(rule.overlap, self._folded)
                ),
            )
        )
        self.count = table.count
        text_column = self._folded[0]
        block_sql = f"{self._blocks.key_sql(rename)} AS _block"
        parts_sql = (
            f"split({text_column}, '[%_]+')"
            if rule.wildcards
            else f"array({text_column})"
        )
        self._needles = SearchPatterns(
            table.rows.selectExpr("*", block_sql, f"{parts_sql} AS _parts"),
            table.count,
            table.bytes,
        )
        self._texts = SearchTexts(
            table.rows.selectExpr("*", block_sql, f"{text_column} AS _text"),
            f"_{side}_row",
            table.count,
        )

    def pairs(self, right: OverlapIndex) -> DataFrame:
        """Return one row per matching pair, with this side's columns and those of `right` as `other_<name>`."""
        return self._search(right, each_direction=False).drop("left_is_inside")

    def containments(self, right: OverlapIndex) -> DataFrame:
        """Like `pairs`, but return one row per direction of containment in the first `overlap` column.

        `left_is_inside` is true when this side's text is contained in the right side's.
        """
        return self._search(right, each_direction=True)

    def _search(self, right: OverlapIndex, each_direction: bool) -> DataFrame:
        self._blocks.check_comparable(right._blocks)
        wildcards = self._rule.wildcards
        (left_column, right_column), *remaining_pairs = zip(self._folded, right._folded)
        conditions = [
            overlaps_sql(*column_pair, wildcards) for column_pair in remaining_pairs
        ]
        conditions += [
            f"{left_key} = {right_key}"
            for left_key, right_key in zip(self._equal, right._equal)
        ]
        left_in_right = contains_sql(right_column, left_column, wildcards)
        right_in_left = contains_sql(left_column, right_column, wildcards)
        if not each_direction:
            right_in_left += f" AND NOT {left_in_right}"

        def search_direction(
            pattern_index: OverlapIndex, text_index: OverlapIndex, containment_sql: str
        ) -> DataFrame:
            matches = pattern_index._needles.found_in(
                text_index._texts, " AND ".join([*conditions, containment_sql])
            )
            return matches.selectExpr(
                *self._columns,
                *right._columns,
                f"{pattern_index is self} AS left_is_inside",
            )

        return search_direction(self, right, left_in_right).union(
            search_direction(right, self, right_in_left)
        )


def _build_indexes(
    left: DataFrame, right: DataFrame, rule: MatchRule
) -> list[OverlapIndex]:
    return run_concurrently(
        left.sparkSession,
        lambda: OverlapIndex(left, rule, "left"),
        lambda: OverlapIndex(right, rule, "right"),
    )


def match_pairs(left: DataFrame, right: DataFrame, rule: MatchRule) -> DataFrame:
    """Return one row per matching pair, with the columns of `left` and those of `right` as `other_<name>`.

    Both sides should be deduplicated; use `containment_join` to join full rows.
    """
    return OverlapIndex.pairs(*_build_indexes(left, right, rule))


def pairs_by_key(left: DataFrame, right: DataFrame, rule: MatchRule) -> DataFrame:
    """Like `match_pairs`, but use an equi-join, for rules whose `equal` columns are selective enough to need no index."""
    key_exprs = [
        f"{quoted(name)} AS _equal_{index}" for index, name in enumerate(rule.equal)
    ]
    left, right = (df.where(all_non_empty_sql(rule.columns)) for df in (left, right))
    aliased_right = right.selectExpr(
        *(f"{quoted(name)} AS {quoted(other(name))}" for name in right.columns),
        *key_exprs,
    )
    join_keys = aliased_right.columns[len(right.columns) :]
    pairs = spread_join(
        left.selectExpr("*", *key_exprs), aliased_right, join_keys
    ).drop(*join_keys)
    for name in rule.overlap:
        pairs = pairs.where(
            contains_either(name, other(name), rule.wildcards, rule.case)
        )
    return pairs


def containments(left: DataFrame, right: DataFrame, rule: MatchRule) -> DataFrame:
    """Index two deduplicated DataFrames and return their `OverlapIndex.containments`."""
    return OverlapIndex.containments(*_build_indexes(left, right, rule))


def containment_join(
    left: DataFrame, right: DataFrame, rule: MatchRule, how: str = "left"
) -> DataFrame:
    """Join full rows on `rule`, keeping every match. Columns are named as in `match_pairs`."""
    return spread_join(
        left, _match_distinct_values(left, right, rule), rule.columns, how
    )


def match_targets(
    anchor: Registry, targets: Sequence[Registry], rule: MatchRule
) -> DataFrame:
    """Left join the anchor to each target on `rule`, returning one row per combination of matches.

    The result has the rule's columns, and each registry's ID and `<name>_pos` (null if unmatched).
    """
    all_matches = _match_distinct_values(
        anchor.rows, union_registries(targets, rule.columns), rule
    )
    rule_columns = [*map(quoted, rule.columns)]
    result = anchor.rows.selectExpr(
        *rule_columns,
        f"{quoted(anchor.order_by)} AS {anchor.name}_pos",
        quoted(anchor.id),
    )
    for index, target in enumerate(targets):
        target_matches = all_matches.where(
            f"other_registry = '{target.name}'"
        ).selectExpr(
            *rule_columns,
            f"other_pos AS {target.name}_pos",
            f"other_record_id AS {quoted(target.id)}",
        )
        result = spread_join(
            materialize(result) if index else result,
            target_matches,
            rule.columns,
            "left",
        )
    return result


def _match_distinct_values(
    left: DataFrame, right: DataFrame, rule: MatchRule
) -> DataFrame:
    """Join the distinct left values of the rule's columns to all matching right rows."""
    value_pairs = materialize(
        match_pairs(
            left.select(rule.columns).distinct(),
            right.select(rule.columns).distinct(),
            rule,
        )
    )
    return materialize(
        spread_join(
            value_pairs,
            right.toDF(*map(other, right.columns)),
            [*map(other, rule.columns)],
        )
    )
