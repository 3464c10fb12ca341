"""Find the best fuzzy matches for each name without enumerating all pairs of similar names.

Names in dense groups are searched in bands of decreasing score, each doubling the maximum edit distance,
and a name's search stops as soon as its best matches are final. The first band runs in the same join as all
other names, and the right-side index is reused across bands.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, explode, expr, lit

from crossweave.functions.sql import other, quoted
from crossweave.operators.components import ConnectedComponents
from crossweave.operators.crowds import DenseNameGroups
from crossweave.operators.joins import lookup_join
from crossweave.operators.ranking import keep_last, top_k
from crossweave.operators.similarity import (
    DEFAULT_CUTOFF,
    MAX_EDIT_TIERS,
    NameIndex,
    part_sql,
)
from crossweave.scratch import materialize, measure, run_concurrently

DEFAULT_LIMIT = 5
# Candidates scored per name in the first round of `find_latest_pairs`, and the growth factor for later rounds.
FIRST_TRIES = 16


def top_matches(
    names: DataFrame,
    rows: DataFrame,
    on: str,
    cutoff: int = DEFAULT_CUTOFF,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the top `limit` matching `rows` per `registry` for each of the distinct `names`.

    Ties go to the lower `pos`. The result has the columns of `names`, plus `registry`, `match_rank`,
    `target_pos`, `target_name` and `score`.
    """
    group_keys = [quoted(on), "registry"]
    first_rows = top_k(rows.select(*group_keys, "pos"), group_keys, ["pos"], limit)
    targets = first_rows.groupBy(group_keys).agg(expr("collect_list(pos) AS positions"))
    stop_condition = f"sum(size(other_positions)) >= {limit}"
    matches = find_best_pairs(
        names, targets, on, cutoff, enough=stop_condition, per="registry"
    ).selectExpr(
        *map(quoted, names.columns),
        "other_registry AS registry",
        "explode(other_positions) AS target_pos",
        f"{quoted(other(on))} AS target_name",
        "score",
    )
    return top_k(
        matches, group_keys, [desc("score"), "target_pos"], limit, "match_rank"
    )


def find_best_pairs(
    left: DataFrame,
    right: DataFrame,
    on: str,
    cutoff: int = DEFAULT_CUTOFF,
    equal: Sequence[str] = (),
    where: Column | None = None,
    enough: str = "count(*) > 0",
    per: str | None = None,
) -> DataFrame:
    """Return each left row's highest-scoring `similar_pairs`: all of them, or at least those that satisfy `enough`.

    `enough` is the early-stopping condition, an SQL aggregate over a left row's pairs. If `per` names a
    low-cardinality column of `right`, the condition is evaluated separately for each of its values.
    """
    search = _SearchParams(on, cutoff, equal, where, enough, per)
    left_index, right_index, dense_groups = search.prepare(left, right)
    if not dense_groups:
        return left_index.pairs(right_index, where)
    return reduce(
        DataFrame.union, search.bands(left_index.rows, right_index, dense_groups)
    )


def find_spanning_pairs(
    left: DataFrame, right: DataFrame, on: str, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Return a subset of `similar_pairs`, as `node` and `other_node`, with the same connected components.

    Names in dense groups are first linked to their closest matches. Pairs that are already connected are
    then not scored, and pairs within a dense group's largest component are never generated.
    """
    edge_columns = ["node", other("node")]
    search = _SearchParams(
        on,
        cutoff,
        where=expr("node != other_node"),
        enough=f"count(*) >= {DEFAULT_LIMIT}",
    )
    left_index, right_index, dense_groups = search.prepare(left, right)
    if not dense_groups:
        return left_index.pairs(right_index, search.where).select(edge_columns)
    closest = materialize(
        reduce(
            DataFrame.union, search.bands(left_index.rows, right_index, dense_groups)
        ).select(edge_columns)
    )
    components = ConnectedComponents(closest)
    left, right = (
        components.label(index.rows, "node") for index in (left_index, right_index)
    )
    component_sizes = (
        lookup_join(right, dense_groups.members(right), [on], "inner")
        .groupBy("_crowd", "component")
        .count()
    )
    largest_components = component_sizes.groupBy("_crowd").agg(
        expr("max_by(component, count) AS component")
    )
    group_by_component = materialize(
        largest_components.groupBy("component").agg(expr("min(_crowd) AS _crowd"))
    )
    sides = (
        lookup_join(side, group_by_component, ["component"]) for side in (left, right)
    )
    return closest.union(
        dense_groups.pairs_across(
            *sides, cutoff, expr("component != other_component")
        ).select(edge_columns)
    )


def find_latest_pairs(names: DataFrame, right: NameIndex, order_by: str) -> DataFrame:
    """For each of the distinct `names`, return the similar pair with the highest right-side `order_by` value.

    Candidates are scored in batches, in descending `order_by` order, until one reaches the cutoff.
    """
    name_col = quoted(right.on)
    batch_size = FIRST_TRIES
    results = []
    while True:
        index = NameIndex(names, right.on, "left", right.cutoff)
        latest = top_k(
            index.candidates(right),
            [name_col],
            [desc(other(order_by))],
            batch_size,
            "_try",
        )
        batch = measure(latest, cut_short=f"count_if(_try = {batch_size})")
        matches = keep_last(
            index.scored(batch.rows, right), [right.on], [other(order_by)]
        )
        if not batch.figures["cut_short"]:
            return reduce(DataFrame.union, results, matches)
        results.append(materialize(matches))
        truncated_names = batch.rows.where(f"_try = {batch_size}").select(
            *map(quoted, names.columns)
        )
        pending = measure(
            lookup_join(
                truncated_names, results[-1].select(name_col), [right.on], "anti"
            )
        )
        if not pending.count:
            return reduce(DataFrame.union, results)
        names = pending.rows
        batch_size = FIRST_TRIES * batch_size


@dataclass(frozen=True)
class _SearchParams:
    """The search parameters of `find_best_pairs`."""

    on: str
    cutoff: int
    equal: Sequence[str] = ()
    where: Column | None = None
    enough: str = "count(*) > 0"
    per: str | None = None

    def prepare(
        self, left: DataFrame, right: DataFrame
    ) -> tuple[NameIndex, NameIndex, DenseNameGroups]:
        """Build the indexes for both sides and find the dense name groups on the right."""
        return run_concurrently(
            left.sparkSession,
            partial(self._left_index, left),
            partial(
                NameIndex,
                right,
                self.on,
                "right",
                self.cutoff,
                self.equal,
                per=self.per,
            ),
            partial(DenseNameGroups, right, self.on),
        )

    def bands(
        self,
        left: DataFrame,
        right: NameIndex,
        dense_groups: DenseNameGroups,
        reaches: Sequence[int] = MAX_EDIT_TIERS,
    ) -> Iterator[DataFrame]:
        """Yield the pairs for `left`, limiting names in dense groups to each edit distance in `reaches` in turn."""
        if not (dense_groups and reaches):
            yield self._left_index(left).pairs(right, self.where)
            return
        edit_limits = dense_groups.members(left).selectExpr(
            quoted(self.on), f"{reaches[0]} AS _edits"
        )
        build_left_index = partial(
            self._left_index, lookup_join(left, edit_limits, [self.on]), "_edits"
        )
        index, right = run_concurrently(
            left.sparkSession, build_left_index, right.for_all_reaches
        )
        pairs = materialize(index.pairs(right, self.where))

        search_keys = [*left.columns, "_part"]
        pairs_with_part = pairs.withColumn(
            "_part", expr(part_sql(self.per and other(self.per)))
        )
        search_status = pairs_with_part.groupBy(*map(quoted, search_keys)).agg(
            expr(f"{self.enough} AS _enough")
        )
        limited_searches = index.narrowed_rows.withColumn(
            "_part", explode(lit(right.parts).cast("array<bigint>"))
        )
        pending = measure(
            lookup_join(
                limited_searches, search_status.where("_enough"), search_keys, "anti"
            ),
            parts="collect_set(_part)",
        )
        yield (
            lookup_join(pairs_with_part, pending.rows, search_keys, "anti").drop(
                "_part"
            )
            if pending.count
            else pairs
        )
        for part_id in pending.figures["parts"]:
            rows = pending.rows.where(f"_part = {part_id}").drop("_part")
            part_index = right.part(part_id)
            yield from self.bands(
                rows,
                part_index,
                (
                    dense_groups
                    if part_index is right
                    else DenseNameGroups(part_index.rows, self.on)
                ),
                reaches[1:],
            )

    def _left_index(self, rows: DataFrame, reach: str | None = None) -> NameIndex:
        return NameIndex(rows, self.on, "left", self.cutoff, self.equal, reach=reach)
