"""Connected components of a graph of any size or diameter."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, expr

from crossweave.functions.graphs import stars
from crossweave.functions.sql import quoted
from crossweave.operators.joins import lookup_join
from crossweave.scratch import materialize, measure, release, task_count
from crossweave.settings import task_rows

# Below this many edges, task startup overhead exceeds the processing time.
MIN_EDGES_PER_TASK = 50_000


class ConnectedComponents:
    """Connected components of the graph whose edge list is the two bigint columns of `edges`.

    Each task contracts its local edges into stars. A node in several stars links their centres to the one with
    the lowest random priority. Only those links form the next iteration's graph, so it shrinks by a constant
    factor (based on Lacki et al., "Connected components at scale via local contractions", 2018). The algorithm
    converges when no stars share a node. A high-degree node costs one row per task.
    """

    def __init__(self, edges: DataFrame):
        spark = edges.sparkSession
        graph = edges.toDF("a", "b")
        label_history = []
        to_release = []
        max_task_rows = task_rows(spark)
        while True:
            members = materialize(
                graph.mapInArrow(
                    partial(stars, limit=max_task_rows), "node long, centre long"
                )
            )
            release(*to_release)
            label_expr = expr(
                f"min_by(centre, xxhash64(centre, {len(label_history)})) AS label"
            )
            link_count_expr = expr(
                "IF(min(centre) = max(centre), 0, count(*) - 1) AS ties"
            )
            nodes = measure(
                members.groupBy("node").agg(label_expr, link_count_expr),
                ties="coalesce(sum(ties), 0)",
            )
            if not nodes.figures["ties"]:
                break
            label_history.append(nodes.rows)
            shared_nodes = lookup_join(
                members, nodes.rows.where("ties > 0"), ["node"], "inner"
            )
            contracted_edges = (
                shared_nodes.where("centre != label")
                .selectExpr("centre AS a", "label AS b")
                .distinct()
            )
            num_partitions = task_count(
                spark,
                nodes.figures["ties"],
                least=MIN_EDGES_PER_TASK,
                most=max_task_rows,
            )
            graph = contracted_edges.repartitionByRange(num_partitions, "b", "a")
            to_release = [members]

        release(members)
        labels = nodes.rows
        for earlier_labels in reversed(label_history):
            labels, later_labels = (
                materialize(_relabel(earlier_labels.drop("ties"), "label", labels)),
                labels,
            )
            release(earlier_labels, later_labels)
        self._labels = labels

    def release(self) -> None:
        """Delete the materialized labels. Call only after all dependent results have been materialized."""
        release(self._labels)

    def label(self, df: DataFrame, node_column: str) -> DataFrame:
        """Add a `component` ID that two rows share if and only if their nodes are connected."""
        return _relabel(
            df.selectExpr("*", f"{quoted(node_column)} AS component"),
            "component",
            self._labels,
        )

    def describe(
        self, df: DataFrame, node_column: str, order_by: str, alias: str
    ) -> DataFrame:
        """Add each component's minimum of the SQL expression `order_by` as `alias`, and its row count as `<alias>_size`."""
        members = self.label(df, node_column)
        summary = members.groupBy("component").agg(
            expr(f"min({order_by}) AS {alias}"), expr(f"count(*) AS {alias}_size")
        )
        return lookup_join(members, summary, ["component"]).drop("component")


def find_oversized_components(df: DataFrame, num_rows: int) -> DataFrame | None:
    """Return each `component` whose `count` exceeds the per-task row limit, or None if there are none.

    `num_rows` is an upper bound on the row count of `df`.
    """
    max_task_rows = task_rows(df.sparkSession)
    if num_rows <= max_task_rows:
        return None
    oversized = measure(
        df.groupBy("component").count().where(f"count > {max_task_rows}")
    )
    return oversized.rows if oversized.count else None


def group_by_component_bucket(df: DataFrame, num_rows: int) -> GroupedData:
    """Group about `num_rows` rows into hash buckets of whole components, to avoid a UDF call per small component."""
    max_task_rows = task_rows(df.sparkSession)
    num_partitions = task_count(
        df.sparkSession, num_rows, least=min(10_000, max_task_rows // 4 + 1)
    )
    bucketed_df = df.selectExpr(
        "* EXCEPT (component)",
        f"pmod(xxhash64(component), {4 * num_partitions}) AS bundle",
    )
    return bucketed_df.repartition(num_partitions, "bundle").groupBy("bundle")


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        df, labels.select("node", "label").toDF(column, "_label"), [column]
    )
    return joined_df.withColumn(column, coalesce("_label", column)).drop("_label")
