"""Union-find (connected components) over edge lists and candidate buckets, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from crossweave.functions.sql import other
from crossweave.operators.joins import broadcast_if_small, lookup_join
from crossweave.scratch import MaterializedTable, measure, release, task_count

# Matches an `outsider` row with a member of its bucket from another component. Each pair matches only once.
CROSS_COMPONENT_CONDITION = (
    "root != other_root AND (NOT other_outsider OR node < other_node)"
)


def find_roots(edges_df: DataFrame) -> MaterializedTable:
    """Return `(node, root)` for every node in a two-column edge list; the root is the component's smallest node.

    Each iteration attaches a node's larger neighbours to its smallest one, and then merges each node's
    parents (Kiveris et al., "Connected components in MapReduce and beyond", 2014). The edge count
    never grows, a path of n nodes converges in about log n iterations, and a high-degree node
    costs only one partial aggregate per task.
    """
    oriented_df = (
        edges_df.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    graph = measure(oriented_df)
    while True:
        current_edges_df = graph.rows
        n_partitions = task_count(
            edges_df.sparkSession, graph.count, least=100_000, most=2_000_000
        )
        adjacency_df = current_edges_df.selectExpr(
            "stack(2, node, parent, parent, node) AS (node, neighbour)"
        )
        summary_df = adjacency_df.groupBy("node").agg(
            expr("least(node, min(neighbour)) AS root"),
            expr("min(neighbour) > node OR min(neighbour) = max(neighbour) AS settled"),
        )
        nodes = measure(
            summary_df.coalesce(n_partitions), unsettled="count_if(NOT settled)"
        )
        roots = nodes.select("node", "root")
        if not nodes.figures["unsettled"]:
            release(current_edges_df)
            return roots
        reparented_df = lookup_join(
            current_edges_df,
            broadcast_if_small(roots).toDF("parent", "root"),
            ["parent"],
        ).select("node", "root")
        merged_df = lookup_join(
            reparented_df,
            reparented_df.groupBy("node").agg(F.min("root").alias("parent")),
            ["node"],
        )
        next_edges_df = merged_df.selectExpr(
            "IF(root = parent, node, root) AS node", "parent"
        ).distinct()
        graph = measure(next_edges_df.coalesce(n_partitions))
        release(current_edges_df, nodes.rows)


def with_root(df: DataFrame, roots: MaterializedTable) -> DataFrame:
    """Add the `root` of each row's `node`. An isolated node is its own root."""
    return lookup_join(df, broadcast_if_small(roots), ["node"]).withColumn(
        "root", coalesce("root", "node")
    )


def merge_roots(roots: MaterializedTable, edges_df: DataFrame) -> MaterializedTable:
    """Return `roots` updated with the additional edges in `edges_df`."""
    new_edges = measure(edges_df.toDF("node", "root").distinct())
    return find_roots(roots.rows.union(new_edges.rows)) if new_edges.count else roots


def find_unresolved_members(
    members_df: DataFrame, roots: MaterializedTable
) -> DataFrame:
    """Return the members of each `bucket` that still spans multiple components, with `root` and `outsider` columns.

    `outsider` flags members outside the bucket's largest component. Any edge that could still merge two
    components has such a member as an endpoint, so pairs within the largest component are never compared.
    """
    labeled_df = with_root(members_df, roots)
    unresolved_buckets = measure(
        labeled_df.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(expr("max_by(root, count) AS main_root"), expr("count(*) AS n_roots"))
        .where("n_roots > 1")
        .drop("n_roots")
    )
    unresolved_df = lookup_join(
        labeled_df, broadcast_if_small(unresolved_buckets), ["bucket"], "inner"
    )
    return unresolved_df.selectExpr(
        "* EXCEPT (main_root)", "root != main_root AS outsider"
    )


def with_other_prefix(df: DataFrame) -> DataFrame:
    """Rename every column except `bucket` to `other_<name>`, for use as the right side of a self-join."""
    return df.withColumnsRenamed(
        {name: other(name) for name in df.columns if name != "bucket"}
    )
