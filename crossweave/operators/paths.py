"""Shortest paths between given node pairs, in a graph whose dense subgraphs are never expanded into explicit edges.

Each node has ports, and two nodes are adjacent if a link connects a port of one to a port of the other. A port
linked to itself therefore represents a clique, and a link between two ports a complete bipartite subgraph. All
pairs are searched together using bidirectional breadth-first search. A side whose next expansion would be
expensive waits for the other, so the two searches can meet at a hub without expanding its neighbours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crossweave.operators.joins import broadcast_if_small, lookup_join, spread_join
from crossweave.scratch import (
    MaterializedTable,
    materialize,
    measure,
    release,
    run_concurrently,
)

# A frontier with at most this many edges to traverse is expanded regardless of the other side's cost.
CHEAP_STEPS = 64
# Iterations that traverse more edges than this use salted joins, so that no single task handles a whole hub.
MANY_STEPS = 1 << 22

_ENDPOINT_KEY = ["pair", "is_forward"]


def find_shortest_paths(
    pairs: DataFrame, ports: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each `pair` whose `source` and `goal` nodes are connected, with the labels on a shortest path as `chain`.

    `ports` has `node`, its `label` and one `port` per row. `links` has `port` and `next_port`, and lists each link
    in both directions. Ties between shortest paths are broken deterministically, from the graph and labels alone.
    """
    port_sizes = ports.groupBy(expr("port AS next_port")).count()
    port_degrees = (
        lookup_join(links, port_sizes, ["next_port"], "inner")
        .groupBy("port")
        .agg(expr("sum(count) AS steps"))
    )
    node_degrees = (
        lookup_join(ports, port_degrees, ["port"])
        .groupBy("node")
        .agg(expr("coalesce(sum(steps), 0) AS steps"))
    )
    graph = run_concurrently(
        pairs.sparkSession,
        lambda: measure(lookup_join(ports, node_degrees, ["node"])),
        lambda: measure(links),
    )
    endpoints = pairs.selectExpr(
        "pair", "stack(2, true, source, false, goal) AS (is_forward, node)"
    )
    start_nodes = lookup_join(
        endpoints, graph[0].rows.drop("port").distinct(), ["node"], "inner"
    )

    # Keep only the last two BFS levels in each direction, since earlier levels cannot be reached again.
    reached = materialize(
        start_nodes.selectExpr(
            *_ENDPOINT_KEY, "node", "array(label) AS way", "steps", "true AS is_edge"
        )
    )
    path_dfs = []
    while True:
        plans = measure(
            _plans(reached),
            searching="count_if(go_forward OR go_back)",
            steps="sum(steps)",
        )
        path_dfs.append(plans.rows.where("chain IS NOT NULL").select("pair", "chain"))
        if not plans.figures["searching"]:
            release(reached, *(table.rows for table in graph))
            return reduce(DataFrame.union, path_dfs)
        reached, previous_reached = (
            materialize(_expand_frontier(reached, plans, *graph)),
            reached,
        )
        release(previous_reached)


def _plans(reached: DataFrame) -> DataFrame:
    """Return each pair's `chain` if its searches have met, or else the directions to expand and the cost in `steps`."""
    by_node = reached.groupBy("pair", "node").agg(
        expr("min(IF(is_forward, way, NULL)) AS there"),
        expr("min(IF(is_forward, NULL, reverse(way))) AS onward"),
        expr("sum(IF(is_edge AND is_forward, steps, 0)) AS forward"),
        expr("sum(IF(is_edge AND NOT is_forward, steps, 0)) AS back"),
    )
    is_active = "chain IS NULL AND forward > 0 AND back > 0"
    return (
        by_node.selectExpr(
            "*", "concat(there, slice(onward, 2, size(onward))) AS chain"
        )
        .groupBy("pair")
        .agg(
            expr(
                "min(IF(chain IS NULL, NULL, struct(size(chain), chain))).chain AS chain"
            ),
            expr("sum(forward) AS forward"),
            expr("sum(back) AS back"),
        )
        .selectExpr(
            "pair",
            "chain",
            f"{is_active} AND forward <= greatest(back, {CHEAP_STEPS}) AS go_forward",
            f"{is_active} AND back <= greatest(forward - 1, {CHEAP_STEPS}) AS go_back",
            "IF(go_forward, forward, 0) + IF(go_back, back, 0) AS steps",
        )
    )


def _expand_frontier(
    reached: DataFrame,
    plans: MaterializedTable,
    ports: MaterializedTable,
    links: MaterializedTable,
) -> DataFrame:
    """Advance each active pair's search by one BFS level in the directions selected by `plans`."""

    def join_graph_table(
        df: DataFrame, table: MaterializedTable, join_key: str
    ) -> DataFrame:
        if plans.figures["steps"] > MANY_STEPS:
            return spread_join(materialize(df), table.rows, [join_key])
        return df.join(broadcast_if_small(table), join_key)

    active_df = lookup_join(
        reached,
        broadcast_if_small(plans.select("pair", "go_forward", "go_back")),
        ["pair"],
        "inner",
    )
    active_df = active_df.where("go_forward OR go_back").withColumn(
        "moves", expr("IF(is_forward, go_forward, go_back)")
    )
    frontier_ports = join_graph_table(
        active_df.where("moves AND is_edge").drop("steps"),
        ports.select("node", "port"),
        "node",
    )
    min_path = expr("min(way) AS way")
    frontier_links = join_graph_table(
        frontier_ports.groupBy(*_ENDPOINT_KEY, "port").agg(min_path), links, "port"
    )
    neighbours = join_graph_table(
        frontier_links.groupBy(*_ENDPOINT_KEY, expr("next_port AS port")).agg(min_path),
        ports,
        "port",
    )
    discovered_df = neighbours.selectExpr(
        *_ENDPOINT_KEY,
        "node",
        "array_append(way, label) AS way",
        "steps",
        "true AS is_edge",
        "true",
    )
    visited_df = active_df.selectExpr(
        *_ENDPOINT_KEY,
        "node",
        "way",
        "steps",
        "is_edge AND NOT moves",
        "is_edge OR NOT moves",
    )
    return (
        discovered_df.union(visited_df)
        .toDF(*reached.columns, "stays")
        .groupBy(*_ENDPOINT_KEY, "node")
        .agg(
            expr("min(struct(size(way) AS hops, way, steps, is_edge, stays)) AS first")
        )
        .where("first.stays")
        .select(*_ENDPOINT_KEY, "node", "first.way", "first.steps", "first.is_edge")
    )
