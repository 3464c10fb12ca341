"""Greedy one-to-one assignment by smallest numeric difference, using each row at most once."""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from crossweave.functions.greedy import (
    ALLOWED,
    LEFT,
    PAIR_SCHEMA,
    RIGHT,
    match_greedily,
    match_in_stretch,
)
from crossweave.functions.sql import quoted
from crossweave.operators.components import (
    ConnectedComponents,
    group_by_component_bucket,
    find_oversized_components,
)
from crossweave.operators.containment import MatchRule, match_pairs
from crossweave.operators.joins import lookup_join, spread_join
from crossweave.operators.nearest import nearby_values
from crossweave.operators.ordered import BlockedWindow
from crossweave.operators.ranking import keep_first, keep_last
from crossweave.operators.registry import Registry
from crossweave.scratch import (
    MaterializedTable,
    materialize,
    measure,
    release,
    run_concurrently,
)
from crossweave.settings import task_rows

_ROW_COLUMNS = ["kind", "group", "pos", "number"]
# Rows with the same group and number have the same candidates, so they form a queue matched in position order.
_QUEUE_KEY = ["group", "number"]


def assign_one_to_one(
    left: Registry, right: Registry, rule: MatchRule, number: str
) -> DataFrame:
    """Return the matched pairs as `left_pos`, `right_pos` and `gap`, the absolute difference in `number`.

    This is equivalent to sorting all pairs that satisfy `rule` by gap (nulls last), left position and right
    position, then accepting each pair whose rows are both still unmatched. The candidate pairs are never
    enumerated: rows are grouped by the rule's columns, and the rule is evaluated only between groups.
    """

    def select_side(registry: Registry, kind: int) -> DataFrame:
        return registry.select([*rule.columns, number]).selectExpr(
            f"{kind} AS kind",
            "bigint(pos) AS pos",
            f"double({quoted(number)}) AS number",
            *map(quoted, rule.columns),
        )

    rows = materialize(select_side(left, LEFT).union(select_side(right, RIGHT)))
    group_keys = ["kind", *rule.columns]
    groups = materialize(
        rows.select(group_keys)
        .distinct()
        .selectExpr("*", "monotonically_increasing_id() AS group")
    )
    allowed = match_pairs(
        groups.where(f"kind = {LEFT}"), groups.where(f"kind = {RIGHT}"), rule
    )
    return assign_groups(
        lookup_join(rows, groups, group_keys),
        allowed.selectExpr("group", "other_group AS partner"),
    )


def assign_groups(rows: DataFrame, allowed: DataFrame) -> DataFrame:
    """Match `rows` (`kind`, `group`, `pos`, `number`) given the `allowed` pairs of left `group` and right `partner`.

    Connected components that fit in one task are solved locally. Larger ones are range-partitioned by number
    and the ranges solved in parallel, except near their boundaries. Fully tied rows are paired by rank. Each
    iteration also resolves as many of the earliest pairs as one task can handle, until the remainder fits.
    """
    accepted, rows = [], rows.select(_ROW_COLUMNS)
    while True:
        allowed = materialize(allowed)
        components = ConnectedComponents(allowed)
        inputs = _build_component_inputs(rows, allowed, components)
        oversized = find_oversized_components(inputs.rows, inputs.count)
        if oversized is None:
            return reduce(
                DataFrame.union, accepted, _solve_small_components(inputs, oversized)
            )

        to_release = (rows, allowed, inputs.rows, oversized)
        oversized_inputs = lookup_join(inputs.rows, oversized, ["component"], "semi")
        allowed = materialize(
            oversized_inputs.where(f"kind = {ALLOWED}").selectExpr(
                "group", "pos AS partner"
            )
        )
        pending = _with_best_candidates(
            _drop_unused_numbers(oversized_inputs.where(f"kind != {ALLOWED}"), allowed),
            allowed,
        )
        strategies = (
            _match_within_ranges,
            _match_tied_rows,
            partial(_match_earliest_pairs, components=components),
        )
        strategy_results = run_concurrently(
            rows.sparkSession,
            *(partial(strategy, pending, allowed) for strategy in strategies),
        )
        combined_pairs = reduce(
            DataFrame.union, strategy_results, _mutual_pairs(pending)
        )
        new_pairs = materialize(combined_pairs.distinct())
        accepted += [materialize(_solve_small_components(inputs, oversized)), new_pairs]

        matched_rows = new_pairs.selectExpr(
            f"stack(2, {LEFT}, left_pos, {RIGHT}, right_pos) AS (kind, pos)"
        )
        rows = materialize(
            pending.join(matched_rows, ["kind", "pos"], "anti").select(_ROW_COLUMNS)
        )
        allowed = _filter_allowed_pairs(allowed, rows)
        components.release()
        release(*to_release, pending)


def _symmetrize_pairs(allowed: DataFrame) -> DataFrame:
    return allowed.selectExpr(
        "stack(2, group, partner, partner, group) AS (group, partner)"
    )


def _filter_allowed_pairs(allowed: DataFrame, rows: DataFrame) -> DataFrame:
    """Keep the allowed pairs whose groups both appear in `rows`."""
    for column in allowed.columns:
        allowed = lookup_join(
            allowed, rows.select("group").distinct().toDF(column), [column], "semi"
        )
    return allowed


def _build_component_inputs(
    rows: DataFrame, allowed: DataFrame, components: ConnectedComponents
) -> MaterializedTable:
    matchable_rows = lookup_join(
        rows.select(_ROW_COLUMNS),
        _symmetrize_pairs(allowed).select("group").distinct(),
        ["group"],
        "semi",
    )
    edges = allowed.selectExpr(str(ALLOWED), "group", "partner", "NULL")
    return measure(components.label(matchable_rows.union(edges), "group"))


def _solve_small_components(
    facts: MaterializedTable, oversized: DataFrame | None
) -> DataFrame:
    small_inputs = (
        facts.rows
        if oversized is None
        else lookup_join(facts.rows, oversized, ["component"], "anti")
    )
    return group_by_component_bucket(small_inputs, facts.count).applyInArrow(
        match_greedily, PAIR_SCHEMA
    )


def _drop_unused_numbers(rows: DataFrame, allowed: DataFrame) -> DataFrame:
    """Set `number` to null in groups whose partners have only null numbers, so each forms a single queue."""
    numeric_partners = (
        rows.where("number IS NOT NULL").select("group").distinct().toDF("partner")
    )
    comparable_groups = lookup_join(
        _symmetrize_pairs(allowed), numeric_partners, ["partner"], "semi"
    ).selectExpr("group", "true AS compares")
    masked = lookup_join(rows, comparable_groups.distinct(), ["group"]).withColumn(
        "number", expr("IF(compares, number, NULL)")
    )
    return materialize(masked.drop("compares"))


def _with_best_candidates(rows: DataFrame, allowed: DataFrame) -> DataFrame:
    """Add each row's minimum `gap` and, as `wanted`, the position of its best candidate at that gap."""
    queues = materialize(rows.groupBy(_QUEUE_KEY).agg(expr("min(pos) AS pos")))
    probes = materialize(
        spread_join(queues.drop("pos"), _symmetrize_pairs(allowed), ["group"])
    )
    partner_queues = queues.withColumnRenamed("group", "partner")
    first_per_partner = keep_first(partner_queues, ["partner"], ["pos"]).toDF(
        "partner", "other_number", "other_pos"
    )
    by_position = lookup_join(
        probes, first_per_partner, ["partner"], "inner"
    ).selectExpr("*", "abs(number - other_number) AS gap")
    candidates = nearby_values(
        probes, partner_queues, ["partner"], "number"
    ).unionByName(by_position)
    candidates = candidates.selectExpr(
        *_QUEUE_KEY, "gap IS NULL AS last", "gap", "other_pos AS wanted"
    )
    return materialize(
        lookup_join(
            rows,
            keep_first(candidates, _QUEUE_KEY, ["last", "gap", "wanted"]).drop("last"),
            _QUEUE_KEY,
        )
    )


def _mutual_pairs(rows: DataFrame) -> DataFrame:
    """Return the mutual best matches. Every component has at least one, so each iteration makes progress."""
    left = rows.where(f"kind = {LEFT}").selectExpr(
        "pos AS left_pos", "wanted AS right_pos", "gap"
    )
    right = rows.where(f"kind = {RIGHT}").selectExpr(
        "wanted AS left_pos", "pos AS right_pos"
    )
    return left.join(right, right.columns)


def _match_within_ranges(rows: DataFrame, allowed: DataFrame) -> DataFrame:
    """Split each component into task-sized ranges of `number` and return the matches away from range boundaries.

    A number with too many rows to fit belongs to no range and acts as a boundary between its neighbours.
    """
    point_key = ["component", "number"]
    range_key = ["component", "stretch"]
    max_load = task_rows(rows.sparkSession) // 2 + 1
    queues = rows.where("number IS NOT NULL").groupBy("group", *point_key).count()
    queues = lookup_join(
        queues, allowed.groupBy("group").agg(expr("count(*) AS degree")), ["group"]
    )
    number_window = BlockedWindow(["component"], "number")
    points = number_window.cut(
        queues.groupBy(point_key).agg(expr("sum(count + coalesce(degree, 0)) AS load"))
    )
    eligible_points = number_window.running(points, "sum", "load", "total").where(
        f"load <= {max_load}"
    )
    ranges = eligible_points.selectExpr(
        *point_key, f"(total - load) DIV {max_load} AS stretch"
    )
    partitioned_rows = materialize(
        lookup_join(rows, ranges, point_key, "inner").select(*_ROW_COLUMNS, *range_key)
    )
    release(points)

    range_groups = partitioned_rows.select("group", *range_key).distinct()
    partners = range_groups.withColumnRenamed("group", "partner")
    edges = lookup_join(
        spread_join(range_groups, allowed, ["group"]),
        partners,
        partners.columns,
        "semi",
    )
    inputs = partitioned_rows.union(
        edges.selectExpr(str(ALLOWED), "group", "partner", "NULL", *range_key)
    )
    return inputs.groupBy(range_key).applyInArrow(match_in_stretch, PAIR_SCHEMA)


def _match_tied_rows(rows: DataFrame, allowed: DataFrame) -> DataFrame:
    """Match tie groups in skewed components, where one number (or null) has too many rows to fit in a range.

    Within a tie group the n-th left row matches the n-th right row, so ranking can be distributed across tasks.
    """
    points = rows.groupBy("component", "number").count()
    skewed_components = measure(
        points.where(f"count > {task_rows(rows.sparkSession) // 2}")
        .select("component")
        .distinct()
    )
    if not skewed_components.count:
        return rows.selectExpr("pos AS left_pos", "wanted AS right_pos", "gap").limit(0)
    rows = lookup_join(rows, skewed_components.rows, ["component"], "semi").select(
        *_ROW_COLUMNS, "gap"
    )
    tie_window = BlockedWindow(["tie", "kind"], "pos")
    ranked = tie_window.running(
        tie_window.cut(
            lookup_join(rows, _find_tie_groups(rows, allowed), _QUEUE_KEY, "inner")
        ),
        "sum",
        "1L",
        "place",
    )
    left = ranked.where(f"kind = {LEFT}").selectExpr("tie", "place", "pos AS left_pos")
    right = ranked.where(f"kind = {RIGHT}").selectExpr(
        "tie", "place", "pos AS right_pos", "gap"
    )
    return left.join(right, ["tie", "place"]).drop("tie", "place")


def _find_tie_groups(rows: DataFrame, allowed: DataFrame) -> DataFrame:
    """Return the queues of each `tie`: a complete bipartite set with no outside candidates at its minimum gap."""
    distinct_queues = rows.selectExpr("kind", *_QUEUE_KEY, "gap AS least").distinct()
    queues = materialize(
        distinct_queues.withColumn("node", monotonically_increasing_id())
    )
    probes = materialize(spread_join(queues, _symmetrize_pairs(allowed), ["group"]))
    partner_queues = queues.selectExpr("group AS partner", "number", "node", "least")
    closest = nearby_values(probes, partner_queues, ["partner"], "number").where(
        "gap = least"
    )
    # With a null gap, all of a partner's queues rank equally. One with a number rules out a tie, so it represents them.
    last_per_partner = keep_last(partner_queues, ["partner"], ["number"])
    representatives = last_per_partner.selectExpr(
        "partner", "node AS other_node", "least AS other_least"
    )
    null_gap_candidates = lookup_join(
        probes.where("least IS NULL"), representatives, ["partner"], "inner"
    )
    edge_exprs = ["kind", "node", "other_node", "least <=> other_least AS is_mutual"]
    edges = materialize(
        closest.selectExpr(edge_exprs)
        .union(null_gap_candidates.selectExpr(edge_exprs))
        .distinct()
    )

    mutual_components = ConnectedComponents(
        edges.where("is_mutual").select("node", "other_node")
    )
    node_stats = edges.groupBy("kind", "node").agg(
        expr("count(*) AS n"), expr("min(is_mutual) AS is_closed")
    )
    is_tie = f"min(is_closed) AND sum(n) = 2 * count_if(kind = {LEFT}) * count_if(kind = {RIGHT}) AS is_tie"
    ties = (
        mutual_components.label(node_stats, "node")
        .groupBy("component")
        .agg(expr(is_tie))
        .where("is_tie")
    )
    return lookup_join(
        mutual_components.label(queues, "node"), ties, ["component"], "semi"
    ).selectExpr(*_QUEUE_KEY, "component AS tie")


def _match_earliest_pairs(
    rows: DataFrame, allowed: DataFrame, components: ConnectedComponents
) -> DataFrame:
    """Return each component's matches that sort before a cutoff (`stop`), ordered by gap and left position.

    Only rows whose best candidate sorts before the cutoff can take part. The cutoff is the latest at which one
    side's rows still fit in a task, budgeting for the two rows each may need from every partner group.
    """

    def sort_key_sql(left_pos: str) -> str:
        return f"struct(gap IS NULL AS last, gap, {left_pos} AS pos)"

    # Defer pairs with a null gap until their component has no other pairs left.
    phases = rows.groupBy("component").agg(expr("min(gap) IS NULL AS last"))
    degrees = (
        _symmetrize_pairs(allowed).groupBy("group").agg(expr("count(*) AS degree"))
    )
    pending = lookup_join(
        rows.selectExpr("*", "gap IS NULL AS last"),
        phases,
        ["component", "last"],
        "semi",
    )
    pending = lookup_join(pending, degrees, ["group"]).selectExpr(
        "*",
        f"{sort_key_sql(f'IF(kind = {LEFT}, pos, NULL)')} AS turn",
        "struct(turn, pos) AS place",
    )
    priority_window = BlockedWindow(["component", "kind"], "place")
    pending = priority_window.cut(materialize(pending))
    cutoffs = materialize(
        priority_window.running(pending, "sum", "1 + 3 * degree", "load")
        .where(f"load > {task_rows(rows.sparkSession)}")
        .groupBy("component", "kind")
        .agg(expr("min(turn) AS stop"))
        .groupBy("component")
        .agg(expr("IF(count(*) = 2, max(stop), NULL) AS stop"))
    )
    rows_before_cutoff = (
        lookup_join(pending, cutoffs, ["component"])
        .where("stop IS NULL OR turn < stop")
        .select(_ROW_COLUMNS)
    )
    matchable_rows = _prune_unmatchable_rows(materialize(rows_before_cutoff), allowed)
    inputs = _build_component_inputs(
        matchable_rows, _filter_allowed_pairs(allowed, matchable_rows), components
    )
    pairs = _solve_small_components(
        inputs, find_oversized_components(inputs.rows, inputs.count)
    )
    left_components = inputs.rows.where(f"kind = {LEFT}").selectExpr(
        "pos AS left_pos", "component"
    )
    pairs_with_cutoff = lookup_join(
        pairs.join(left_components, "left_pos"), cutoffs, ["component"]
    )
    return pairs_with_cutoff.where(
        f"stop IS NULL OR {sort_key_sql('left_pos')} < stop"
    ).select(pairs.columns)


def _prune_unmatchable_rows(rows: DataFrame, allowed: DataFrame) -> DataFrame:
    """Drop rows that can never be matched because closer rows in their group exhaust all its partners.

    Along a group's sorted numbers, partner rows add demand and the group's own rows supply it. A queue's
    `reach` is the demand at its number plus the unmet demand carried over from lower and higher numbers.
    """
    queues = measure(
        rows.groupBy("group", expr("coalesce(number, 0) AS x")).count(),
        largest="coalesce(max(abs(x)), 0)",
    )
    number_window = BlockedWindow(["group"], "x")
    points = number_window.cut(
        queues.rows.selectExpr("group", "x", "0L AS demand", "count AS supply")
        .union(
            spread_join(queues.rows, _symmetrize_pairs(allowed), ["group"]).selectExpr(
                "partner", "x", "count", "0L"
            )
        )
        .groupBy("group", "x")
        .agg(expr("sum(demand) AS demand"), expr("sum(supply) AS supply"))
    )
    points = materialize(
        number_window.reversed().previous(
            number_window.previous(points, "x", "below"), "x", "above"
        )
    )
    # Very close numbers may have equal gaps after floating-point rounding, so they are not matched strictly in order.
    is_within_tolerance = (
        f"least(x - below, above - x) <= {math.ulp(4 * queues.figures['largest'])}D"
    )
    points = points.selectExpr(
        "*", f"demand - IF({is_within_tolerance}, 0, supply) AS excess"
    )
    points = materialize(number_window.running(points, "sum", "excess", "total"))
    points = number_window.reversed().running(
        number_window.running(points, "min", "total - excess", "low"),
        "max",
        "total",
        "high",
    )
    max_demand = points.selectExpr(
        "group", "x", "(total - excess - low) + demand + (high - total) AS reach"
    )

    queue_window = BlockedWindow(_QUEUE_KEY, "pos")
    ranked = queue_window.running(
        queue_window.cut(rows), "sum", "1", "place"
    ).selectExpr("*", "coalesce(number, 0) AS x")
    return materialize(
        lookup_join(ranked, max_demand, ["group", "x"])
        .where("place <= reach")
        .select(_ROW_COLUMNS)
    )
