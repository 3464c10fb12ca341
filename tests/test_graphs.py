"""Tests for connected components, chain resolution and assignment, including graphs too large for one task."""

import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crossweave.functions.greedy import (
    ALLOWED,
    LEFT,
    RIGHT,
    match_greedily,
    match_in_stretch,
)
from crossweave.operators import assignment
from crossweave.operators.assignment import assign_groups
from crossweave.operators.chains import resolve_chains
from crossweave.operators.components import ConnectedComponents
from crossweave.settings import TASK_ROWS
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows
from tests.odd_tables import CAPACITIES, create_df


@pytest.mark.parametrize("task_rows", [10_000, 60])
def test_connected_components_on_long_path_star_and_random_edges(
    spark, configure, task_rows
):
    configure(TASK_ROWS, task_rows)
    rng = random.Random(1)
    nodes = [rng.randrange(-(2**63), 2**63) for _ in range(900)]
    edges = [
        *zip(nodes[:500], nodes[1:500]),
        *((nodes[500], node) for node in nodes[500:800]),
    ]
    edges += [rng.choices(nodes[800:], k=2) for _ in range(45)]
    rng.shuffle(edges)

    components = ConnectedComponents(
        create_df(spark, "a long, b long", edges).repartition(4)
    )
    labels = dict(
        collect_rows(
            components.label(create_df(spark, "node long", zip(nodes)), "node")
        )
    )
    expected = brute_force.connected_components(nodes, edges)
    label_pairs = {(labels[node], min(expected[node])) for node in nodes}
    assert (
        len(label_pairs)
        == len(set(labels.values()))
        == len({min(cluster) for cluster in expected.values()})
    )


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    edges = [(n, n + 1) for n in range(70)] + [
        (100, 101),
        (101, 101),
        (200, 201),
        (201, 202),
        (202, 201),
    ]
    expected = [(n, 70, 70 - n, False) for n in range(70)] + [
        (100, 101, 1, False),
        (101, 101, 0, False),
    ]
    expected += [(n, None, None, True) for n in (200, 201, 202)]
    assert_rows_equal(
        resolve_chains(create_df(spark, "old int, new int", edges)), expected
    )


def brute_force_greedy_matching(rows, allowed):
    pairs = (
        (a[2], b[2], brute_force.gap(a[3], b[3]))
        for a in rows
        for b in rows
        if (a[1], b[1]) in allowed
    )
    return brute_force.greedy_pairs(pairs)


@pytest.mark.parametrize(
    ("task_rows", "groups", "count"), [(10_000, 12, 400), (35, 3, 60)]
)
def test_assign_groups_matches_brute_force(spark, configure, task_rows, groups, count):
    configure(TASK_ROWS, task_rows)
    rng = random.Random(2)
    capacities = [None, 9.0, 10.0, 10.0, 11.0, 12.0, 0.3, 0.1 + 0.2, 500.0]
    rows, allowed = [], set()
    for subgraph in range(6):
        left, right = (
            [100 * subgraph + 2 * n + kind for n in range(groups)]
            for kind in (LEFT, RIGHT)
        )
        allowed |= {(rng.choice(left), rng.choice(right)) for _ in range(2 * groups)}
        for pos, group in enumerate(
            rng.choices(left + right, k=count), subgraph * count
        ):
            rows.append((group % 2, group, pos, rng.choice(capacities)))

    actual = assign_groups(
        create_df(spark, "kind int, group long, pos long, number double", rows),
        create_df(spark, "group long, partner long", allowed),
    )
    assert_rows_equal(actual, brute_force_greedy_matching(rows, allowed))


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.sampled_from(CAPACITIES)), max_size=25),
    st.sets(
        st.tuples(st.sampled_from([0, 2, 4]), st.sampled_from([1, 3, 5])), min_size=1
    ),
)
def test_single_task_assignment_matches_brute_force(members, allowed):
    rows = [
        (group % 2, group, pos, capacity)
        for pos, (group, capacity) in enumerate(members)
    ]
    assert_rows_equal(
        match_greedily(build_facts_table(rows, allowed)),
        brute_force_greedy_matching(rows, allowed),
    )


def build_facts_table(rows, allowed):
    facts = [*rows, *((ALLOWED, *pair, None) for pair in allowed)]
    return pa.table([*map(list, zip(*facts))], names=["kind", "group", "pos", "number"])


def test_matching_within_range_returns_only_pairs_unaffected_by_outside_rows():
    rng = random.Random(3)
    actual_inexact_count = 0
    expected_inexact_count = 0
    for _ in range(600):
        values = [rng.randrange(-20, 60) / 10 for _ in range(rng.choice([4, 12, 40]))]
        rows = [
            (group % 2, group, pos, rng.choice(values))
            for pos, group in enumerate(rng.choices(range(4), k=40))
        ]
        allowed = set(rng.sample([(0, 1), (0, 3), (2, 1), (2, 3)], rng.randint(1, 4)))
        low, high = sorted(row[3] for row in rng.sample(rows, 2))
        range_rows = {row[2]: row for row in rows if low <= row[3] <= high}
        expected = {
            pair
            for pair in brute_force_greedy_matching(rows, allowed)
            if pair[0] in range_rows and pair[1] in range_rows
        }
        actual = set(
            collect_rows(
                match_in_stretch(build_facts_table(range_rows.values(), allowed))
            )
        )
        assert {pair for pair in expected if pair[2] == 0} <= actual <= expected
        actual_inexact_count += sum(pair[2] > 0 for pair in actual)
        expected_inexact_count += sum(pair[2] > 0 for pair in expected)
    assert actual_inexact_count > expected_inexact_count / 4


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per assignment pass over the large components."""
    calls, mutual_pairs = [], assignment._mutual_pairs
    monkeypatch.setattr(
        assignment,
        "_mutual_pairs",
        lambda best_candidates: calls.append(best_candidates)
        or mutual_pairs(best_candidates),
    )
    return calls


def test_name_skewed_on_both_sides_is_assigned_across_tasks_in_one_pass(
    spark, configure, passes
):
    """Many units share each capacity, and none has an exact match on the other side. One task holds 75 pairs."""
    configure(TASK_ROWS, 300)
    rows = [(LEFT, 0, pos, float(pos % 60)) for pos in range(360)]
    rows += [(RIGHT, 1, pos, pos % 60 + 0.125) for pos in range(420)]
    actual = assign_groups(
        create_df(spark, "kind int, group long, pos long, number double", rows),
        create_df(spark, "group long, partner long", [(0, 1)]),
    )
    assert_rows_equal(actual, brute_force_greedy_matching(rows, {(0, 1)}))
    assert len(passes) == 1


def test_tied_rows_are_assigned_in_one_pass(spark, configure, passes):
    """Each component has two spellings per side and enough rows for five tasks. Each side's capacity is constant or null."""
    configure(TASK_ROWS, 80)
    rng, rows, allowed = random.Random(4), [], set()
    for component, capacities in enumerate(
        [(5.0, 5.0), (5.0, 7.5), (None, None), (5.0, None)]
    ):
        groups = range(4 * component, 4 * component + 4)
        allowed |= set(product(groups[LEFT::2], groups[RIGHT::2]))
        members = rng.sample([*groups] * 100 + [groups[component % 2]] * 3, 403)
        rows += [
            (group % 2, group, pos, capacities[group % 2])
            for pos, group in enumerate(members, 1000 * component)
        ]
    actual = assign_groups(
        create_df(spark, "kind int, group long, pos long, number double", rows),
        create_df(spark, "group long, partner long", allowed),
    )
    assert_rows_equal(actual, brute_force_greedy_matching(rows, allowed))
    assert len(passes) == 1


def test_match_tied_rows_returns_subset_of_greedy_matching(spark, configure, layout):
    configure(TASK_ROWS, 1000)
    rng = random.Random(5)
    rows = []
    allowed = set()
    expected = set()
    for subgraph in range(600):
        groups, capacities = range(6 * subgraph, 6 * subgraph + 6), rng.choices(
            CAPACITIES, k=rng.randint(1, 3)
        )
        edges = set(
            rng.sample(
                [*product(groups[LEFT::2], groups[RIGHT::2])],
                rng.choice([1, 2, 4, 8, 9]),
            )
        )
        members = enumerate(rng.choices(groups, k=14), 14 * subgraph)
        subgraph_rows = [
            (group % 2, group, pos, rng.choice(capacities)) for pos, group in members
        ]
        rows = rows + subgraph_rows
        allowed = allowed | edges
        expected = expected | set(brute_force_greedy_matching(subgraph_rows, edges))
    allowed_df = create_df(spark, "group long, partner long", allowed)
    single_component_df = create_df(
        spark, "kind int, group long, pos long, number double", rows
    ).selectExpr("*", "0L AS component")
    best_candidates = assignment._with_best_candidates(
        assignment._drop_unused_numbers(single_component_df, allowed_df), allowed_df
    )
    actual = collect_rows(assignment._match_tied_rows(best_candidates, allowed_df))
    assert (
        set(actual) <= expected and len(set(actual)) == len(actual) > len(expected) / 3
    )
    assert {None, 0.0, 1.0} <= {gap for _, _, gap in actual}
