"""Tests for shortest paths between records in the same cluster."""

import random
from functools import cache
from itertools import pairwise

import pytest

from crossweave.operators import paths
from crossweave.plans.tracing import trace_false_merges
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows
from tests.conftest import CLUSTER_LIKE_CONF
from tests.odd_tables import create_df, write_tables


def get_edge_reason(a, b):
    """Return the reason two rows share an edge, or None if they do not."""
    if (a["registry"] == "entso") != (b["registry"] == "entso"):
        return "match" if brute_force.matches(a, b) else None
    if a["registry"] == b["registry"] and a["id"] and a["id"] == b["id"]:
        return "same_id"
    return (
        "shared_key"
        if a.get("platts_plant_id") and a["platts_plant_id"] == b["platts_plant_id"]
        else None
    )


def assert_traces_are_shortest(traces, data_dir):
    reference = brute_force.Expected(data_dir)
    rows = {
        f"{row['registry']}:{row['pos']}": row
        for registry in reference.rows.values()
        for row in registry
    }
    first_nodes = {
        (row["registry"], row["id"]): node
        for node, row in reversed(rows.items())
        if row["id"]
    }

    @cache
    def get_neighbours(node):
        return {
            neighbour
            for neighbour, row in rows.items()
            if get_edge_reason(rows[node], row)
        }

    expected = []
    for pair in reference.table("review_pairs"):
        source = first_nodes.get(("entso", pair["entso_unit_id"]))
        target = first_nodes.get(("gppd", pair["gppd_plant_id"]))
        hops, visited, frontier = (
            0,
            set(),
            {source} if source and target and pair["is_match"] is False else set(),
        )
        while frontier and target not in frontier:
            hops, visited = hops + 1, visited | frontier
            frontier = set().union(*map(get_neighbours, frontier)) - visited
        expected += [(pair["pair_id"], hops, source, target)] if frontier else []
    assert (
        sorted((pair_id, hops, path[0], path[-1]) for pair_id, hops, path, _ in traces)
        == expected
    )
    for _, hops, path, reasons in traces:
        assert (
            reasons == [get_edge_reason(rows[a], rows[b]) for a, b in pairwise(path)]
            and len(reasons) == hops
        )


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_traces_match_breadth_first_search(request, spark, data):
    data_dir = request.getfixturevalue(data)
    assert_traces_are_shortest(
        collect_rows(trace_false_merges(spark, data_dir)), data_dir
    )


def test_long_paths_with_all_edge_types_are_independent_of_partitioning(
    spark, configure, tmp_path
):
    rng = random.Random(1)

    def generate_rows(count, id_col, country_col="country", fuel_col="unit_fuel"):
        for pos in range(count):
            name = f"Site {rng.randrange(150):03}"
            key = rng.choice([None, f"K{rng.randrange(60)}"])
            attributes = {
                "plant_name": name,
                country_col: "Oman",
                fuel_col: "Gas",
                "platts_plant_id": key,
            }
            yield {"pos": pos, id_col: str(rng.randrange(2 * count)), **attributes}

    entso, platts = list(generate_rows(90, "entso_unit_id")), list(
        generate_rows(140, "platts_unit_id")
    )
    platts += [
        {**platts[pos % 3], "pos": pos, "platts_unit_id": f"pool {pos}"}
        for pos in range(200, 260)
    ]
    gppd = list(
        generate_rows(90, "gppd_plant_id", "country_long", "plant_primary_fuel")
    )
    pairs = [
        {**rng.choice(entso), **rng.choice(gppd), "pair_id": n, "is_match": n % 9 == 0}
        for n in range(300)
    ]
    data_dir = write_tables(
        tmp_path, entso=entso, platts=platts, gppd=gppd, review_pairs=pairs
    )
    traces = collect_rows(trace_false_merges(spark, data_dir))
    assert_traces_are_shortest(traces, data_dir)
    assert len(traces) > 30 and max(hops for _, hops, _, _ in traces) > 8
    for name, value in CLUSTER_LIKE_CONF.items():
        configure(name, value)
    assert_rows_equal(trace_false_merges(spark, data_dir), traces)


@pytest.mark.parametrize("many_steps", [paths.MANY_STEPS, 0])
def test_bidirectional_search_meets_at_hub_without_expanding_it(
    spark, monkeypatch, many_steps
):
    """Node 0 has 3,000 neighbours. One endpoint is adjacent to it, and the other is three hops away."""
    edges = [
        *((0, leaf) for leaf in range(1, 3001)),
        (2, 4000),
        (4000, 4001),
        (5000, 5001),
    ]
    ports_df = create_df(
        spark,
        "node long, label long, port long",
        [(node,) * 3 for node in {*sum(edges, ())}],
    )
    links_df = create_df(
        spark, "port long, next_port long", edges + [edge[::-1] for edge in edges]
    )
    pairs_df = create_df(
        spark,
        "pair long, source long, goal long",
        [(1, 1, 4001), (2, 7, 7), (3, 1, 5000), (4, 1, 9999)],
    )
    reached_counts, original_plans = [], paths._plans
    monkeypatch.setattr(paths, "MANY_STEPS", many_steps)
    monkeypatch.setattr(
        paths,
        "_plans",
        lambda df: reached_counts.append(df.count()) or original_plans(df),
    )
    assert_rows_equal(
        paths.find_shortest_paths(pairs_df, ports_df, links_df),
        [(1, [1, 0, 2, 4000, 4001]), (2, [7])],
    )
    assert max(reached_counts) < 10
