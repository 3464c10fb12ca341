import random

from crossweave.llm.union_find import find_roots
from tests.compare import assert_rows_equal
from tests.llm.plain import components


def test_root_is_component_minimum_for_path_star_and_random_graphs(spark, layout):
    rng = random.Random(1)
    path = rng.sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (7, 7),
        *zip(path[1:9], path),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    undirected_edges = {frozenset(edge) for edge in edges if edge[0] != edge[1]}
    expected = components(
        {node for edge in undirected_edges for node in edge},
        lambda a, b: frozenset((a, b)) in undirected_edges,
    )
    roots = find_roots(spark.createDataFrame(edges, "a long, b long"))
    assert_rows_equal(
        roots.rows, [(node, min(component)) for node, component in expected.items()]
    )
