"""Record linkage with manual overrides: confirmed links take precedence and vetoed links are skipped."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from crossweave.functions.sql import other, quoted
from crossweave.operators.bridge import Bridge
from crossweave.operators.containment import MatchRule, match_pairs
from crossweave.operators.joins import lookup_join
from crossweave.operators.ranking import keep_last, top_k
from crossweave.operators.registry import Registry, explode_registries, union_registries
from crossweave.scratch import materialize, measure


def link_under_rulings(
    anchor: Registry,
    bridge: Bridge,
    rule: MatchRule,
    decisions: DataFrame,
    order_by: Sequence[str],
) -> DataFrame:
    """Return one row per anchor id, with the linked id from each of the bridge's two targets.

    `decisions` has the anchor id, both target ids, `is_veto` and the `order_by` columns. A decision
    applies to each non-null target id in its row, and only the latest decision on a link counts.
    The order of precedence is the latest confirmed id, then the first non-vetoed match, then the
    first non-vetoed bridge candidate.
    """
    targets = [bridge.left, bridge.right]
    anchor_id = quoted(anchor.id)
    link_decisions = explode_registries(decisions, targets, record_id="{id}").where(
        f"{anchor_id} IS NOT NULL AND record_id IS NOT NULL"
    )
    link_decisions = link_decisions.selectExpr(
        f"{anchor_id} AS unit",
        "registry",
        "record_id",
        "is_veto",
        *map(quoted, order_by),
    )
    latest_decisions = materialize(
        keep_last(link_decisions, ["unit", "registry", "record_id"], order_by)
    )
    vetoes = _Vetoes(
        latest_decisions.where("is_veto").select("unit", "registry", "record_id")
    )
    confirmed = keep_last(
        latest_decisions.where("NOT is_veto"), ["unit", "registry"], order_by
    )

    anchor_df = materialize(
        anchor.deduplicated().rows.selectExpr(
            f"{anchor_id} AS unit", *map(quoted, rule.columns)
        )
    )
    matched = _first_allowed_match(anchor_df, targets, rule, vetoes)
    direct_links = materialize(_coalesce_ids(targets, confirmed, matched))
    bridged = _first_allowed_offer(direct_links, bridge, vetoes)
    links = _coalesce_ids(
        targets, explode_registries(direct_links, targets, record_id="{id}"), bridged
    )
    return lookup_join(anchor_df.select("unit"), links, ["unit"]).withColumnRenamed(
        "unit", anchor.id
    )


class _Vetoes:
    """Filters vetoed links out of ranked candidate lists.

    An anchor id (`unit`) with n vetoes only needs the first n + 1 distinct ids of any list.
    Each list is identified by `registry` and some key columns, and ordered by `rank`.
    """

    def __init__(self, vetoes: DataFrame):
        counts = measure(
            vetoes.groupBy("unit", "registry").count(), most="coalesce(max(count), 0)"
        )
        self._vetoes = vetoes
        self._counts = counts.rows
        self._depth = counts.figures["most"] + 1

    def ranked(self, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Rank each list's distinct ids by their lowest `pos`, keeping only as many as any `unit` can need."""
        distinct_ids = candidates.groupBy(
            *map(quoted, keys), "registry", "record_id"
        ).agg(expr("min(pos) AS pos"))
        return top_k(distinct_ids, [*keys, "registry"], ["pos"], self._depth)

    def places(self, requests: DataFrame) -> DataFrame:
        """Explode each (`unit`, `registry`) row into one row per `rank` that may need checking."""
        ranks_sql = "explode(sequence(1, int(coalesce(count, 0)) + 1)) AS rank"
        return lookup_join(requests, self._counts, ["unit", "registry"]).selectExpr(
            "* EXCEPT (count)", ranks_sql
        )

    def first_allowed(
        self, required_ranks: DataFrame, candidates: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the first non-vetoed id within `required_ranks` for each `unit` and `registry`."""
        ranked_df = lookup_join(
            required_ranks,
            self.ranked(candidates, keys),
            [*keys, "registry", "rank"],
            "inner",
        )
        allowed_df = ranked_df.join(
            self._vetoes, ["unit", "registry", "record_id"], "anti"
        )
        return allowed_df.groupBy("unit", "registry").agg(
            expr("min_by(record_id, rank) AS record_id")
        )


def _first_allowed_match(
    anchor_df: DataFrame, targets: Sequence[Registry], rule: MatchRule, vetoes: _Vetoes
) -> DataFrame:
    """Find the first non-vetoed match by merging the candidate lists of all matching values, up to the rank needed."""
    match_keys = [*rule.columns, "registry"]
    ranked_ids = materialize(
        vetoes.ranked(union_registries(targets, rule.columns), rule.columns)
    )
    pairs = match_pairs(
        anchor_df.select(rule.columns).distinct(),
        ranked_ids.where("rank = 1").select(match_keys),
        rule,
    )
    required_ranks = vetoes.places(explode_registries(anchor_df, targets))
    lookups = pairs.withColumnRenamed("other_registry", "registry").join(
        required_ranks.drop("unit").distinct(), match_keys
    )
    target_aliases = {name: other(name) for name in rule.columns}
    candidates = lookup_join(
        lookups,
        ranked_ids.withColumnsRenamed(target_aliases),
        [*target_aliases.values(), "registry", "rank"],
        "inner",
    )
    return vetoes.first_allowed(required_ranks, candidates, rule.columns)


def _first_allowed_offer(
    links: DataFrame, bridge: Bridge, vetoes: _Vetoes
) -> DataFrame:
    """Find the first non-vetoed id for a missing target by merging the candidate lists of the known id's bridge keys."""
    left, right = bridge.left, bridge.right
    required_ranks = vetoes.places(
        links.where(
            f"{quoted(left.id)} IS NULL OR {quoted(right.id)} IS NULL"
        ).selectExpr(
            "unit",
            f"IF({quoted(left.id)} IS NULL, '{left.name}', '{right.name}') AS registry",
            f"coalesce({quoted(left.id)}, {quoted(right.id)}) AS known_id",
        )
    )
    bridge_df = bridge.keyed_rows()
    opposite_registry = expr(
        f"IF(registry = '{left.name}', '{right.name}', '{left.name}') AS registry"
    )
    bridge_keys = bridge_df.groupBy(
        expr("record_id AS known_id"), opposite_registry, quoted(bridge.key)
    ).agg(F.min("pos").alias("own"))
    lookups = bridge_keys.join(
        required_ranks.drop("unit").distinct(), ["known_id", "registry"]
    )
    pairs = lookup_join(
        lookups,
        vetoes.ranked(bridge_df, [bridge.key]),
        [bridge.key, "registry", "rank"],
        "inner",
    )
    sort_key = expr(f"IF(registry = '{left.name}', array(pos, own), array(own, pos))")
    return vetoes.first_allowed(
        required_ranks, pairs.withColumn("pos", sort_key), ["known_id"]
    )


def _coalesce_ids(targets: Sequence[Registry], *sources: DataFrame) -> DataFrame:
    """Return one row per `unit`, taking each target's id from the first source that has one."""
    ranked_dfs = (
        df.selectExpr("unit", "registry", "record_id", f"{rank} AS rank")
        for rank, df in enumerate(sources)
    )
    id_exprs = (
        f"min_by(record_id, IF(registry = '{target.name}', rank, NULL)) AS {quoted(target.id)}"
        for target in targets
    )
    return (
        reduce(DataFrame.union, ranked_dfs)
        .where("record_id IS NOT NULL")
        .groupBy("unit")
        .agg(*map(expr, id_exprs))
    )
