"""Shortest-path tracing that shows data stewards why two records are in the same cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crossweave.operators.components import ConnectedComponents
from crossweave.operators.joins import lookup_join, sparse_lookup_join
from crossweave.operators.paths import find_shortest_paths
from crossweave.operators.ranking import keep_first
from crossweave.plans.clusters import DESCRIPTION, matching_descriptions, numbered_rows
from crossweave.plans.plants import BRIDGE_KEY, Plants
from crossweave.scratch import materialize, run_concurrently
from crossweave.sources.tables import REVIEW_PAIRS, read_table

_RECORD_KEY = ["registry", "record_id"]


def trace_false_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shortest path for each pair that reviewers labelled a non-match but that shares a cluster."""
    non_matches = read_table(spark, data_dir, REVIEW_PAIRS).where("NOT is_match")
    return trace_connections(Plants.load(spark, data_dir), non_matches)


def trace_connections(plants: Plants, pairs: DataFrame) -> DataFrame:
    """Return a shortest path for each `pair_id` whose unit and gppd plant have their first rows in the same cluster.

    `chain` lists the rows on the path as `registry:pos`. `reasons` gives the edge type for each of the `hops`:
    'match', 'same_id' or 'shared_key'. Pairs with a null or unknown id are dropped.
    """
    rows, matches = _with_representatives(plants)
    node_ports = rows.where("node = stand_in").selectExpr(
        "node", "label", "explode(ports) AS port"
    )
    clique_edges = (
        node_ports.where("port % 3 != 0")
        .selectExpr("port", "port AS next_port")
        .distinct()
    )
    match_edges = matches.selectExpr(
        "stack(2, 3 * head, 3 * other_head, 3 * other_head, 3 * head)"
    )
    first_rows = keep_first(
        rows.where("record_id IS NOT NULL").drop("ports", "node"),
        _RECORD_KEY,
        ["label"],
    )
    node_ports, port_edges, first_rows = run_concurrently(
        rows.sparkSession,
        lambda: materialize(node_ports),
        lambda: materialize(clique_edges.union(match_edges)),
        lambda: materialize(first_rows),
    )

    clusters = ConnectedComponents(
        node_ports.selectExpr("-1 - node", "port").union(port_edges)
    )
    first_rows = clusters.label(
        first_rows.withColumn("vertex", expr("-1 - stand_in")), "vertex"
    )
    for registry, endpoint_column in ((plants.entso, "source"), (plants.gppd, "goal")):
        registry_rows = first_rows.where(f"registry = '{registry.name}'")
        endpoint_lookup = registry_rows.selectExpr(
            f"record_id AS {registry.id}",
            f"struct(stand_in, label, component) AS {endpoint_column}",
        )
        pairs = lookup_join(pairs, endpoint_lookup, [registry.id], "inner")
    same_cluster = pairs.where("source.component = goal.component")
    connected_pairs = materialize(
        same_cluster.selectExpr("pair_id AS pair", "source", "goal")
    )
    endpoints = connected_pairs.selectExpr(
        "pair", "source.stand_in AS source", "goal.stand_in AS goal"
    )

    reason_expr = f"""CASE WHEN (a.registry = '{plants.entso.name}') != (b.registry = '{plants.entso.name}') THEN 'match'
        WHEN a.registry = b.registry AND a.record_id = b.record_id THEN 'same_id' ELSE 'shared_key' END"""
    path_expr = "concat(array(source.label), slice(chain, 2, size(chain) - 2), array(goal.label)) AS way"
    return (
        find_shortest_paths(endpoints, node_ports, port_edges)
        .join(connected_pairs, "pair")
        .selectExpr("pair AS pair_id", "size(chain) - 1 AS hops", path_expr)
        .selectExpr(
            "pair_id",
            "hops",
            "transform(way, row -> concat(row.registry, ':', row.pos)) AS chain",
            f"zip_with(slice(way, 1, hops), slice(way, 2, hops), (a, b) -> {reason_expr}) AS reasons",
        )
    )


def _with_representatives(plants: Plants) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their `ports` and representative node (`stand_in`), and the matching description pairs.

    A port is an auxiliary vertex for a value that connects rows. A row has one for its description if that has any
    match, one for its bridge key, and one for its id if the rows with that id differ in the other two ports. A port
    is encoded as 3 * node + type, where node is one of the port's nodes and type is 0, 1 or 2 respectively.
    Rows in the same registry with the same ports are interchangeable on a shortest path, so the first one
    represents the group: a million equivalent units collapse into a single node.
    """
    nodes = numbered_rows(plants)
    descriptions, matches = matching_descriptions(plants, nodes)
    key_ports = (
        nodes.where(f"{BRIDGE_KEY} IS NOT NULL")
        .groupBy(BRIDGE_KEY)
        .agg(expr("3 * min(node) + 1 AS key_port"))
    )
    with_match_ports = sparse_lookup_join(
        nodes,
        descriptions.selectExpr(*DESCRIPTION, "3 * head AS match_port"),
        DESCRIPTION,
    )
    rows = materialize(
        lookup_join(with_match_ports, key_ports, [BRIDGE_KEY]).select(
            *_RECORD_KEY, "pos", "node", "match_port", "key_port"
        )
    )
    ports_differ = " OR ".join(
        f"min(nvl({port}, -1)) != max(nvl({port}, -1))"
        for port in ("match_port", "key_port")
    )
    id_port = expr(f"IF({ports_differ}, 3 * min(node) + 2, NULL) AS id_port")
    id_ports = rows.where("record_id IS NOT NULL").groupBy(_RECORD_KEY).agg(id_port)
    rows = sparse_lookup_join(
        rows, id_ports.where("id_port IS NOT NULL"), _RECORD_KEY
    ).selectExpr(
        *_RECORD_KEY,
        "node",
        "struct(registry, pos, record_id) AS label",
        "array_compact(array(match_port, key_port, id_port)) AS ports",
    )
    representatives = rows.groupBy("registry", "ports").agg(
        expr("min_by(node, label.pos) AS stand_in")
    )
    return (
        materialize(lookup_join(rows, representatives, ["registry", "ports"])),
        matches,
    )
