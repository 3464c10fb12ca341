"""Keep cluster ids stable across reclustering, so that references to them stay valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crossweave.operators.joins import lookup_join
from crossweave.operators.ranking import keep_first
from crossweave.scratch import materialize

RECORD_KEY = ["registry", "record_id"]
_MIN_RECORD_SQL = f"min(struct({', '.join(RECORD_KEY)}))"


def generate_cluster_ids(members: DataFrame, generation: int) -> DataFrame:
    """Return a `fresh_id` for each `component` of `members`, built from the generation and its minimum record key."""
    id_sql = f"concat_ws(':', '{generation}', {_MIN_RECORD_SQL}.registry, {_MIN_RECORD_SQL}.record_id) AS fresh_id"
    return members.groupBy("component").agg(expr(id_sql))


def carry_over_ids(old_df: DataFrame, new_df: DataFrame, generation: int) -> DataFrame:
    """Return each record of either table with its `old_cluster_id` and `new_cluster_id`, null where it is absent.

    `old_df` maps records to a `cluster_id`, and `new_df` to a `component`. A cluster's best match is the
    cluster on the other side that shares the most records with it, with ties broken by the lowest shared
    record key. An id carries over only between mutual best matches, so at most one new cluster inherits
    it. Every other new cluster gets a new id for this `generation`.
    """
    records = materialize(old_df.join(new_df, RECORD_KEY, "full"))
    overlaps = materialize(
        records.dropna(subset=["cluster_id", "component"])
        .groupBy("cluster_id", "component")
        .agg(
            expr(
                f"struct(-count(*) AS fewer, {_MIN_RECORD_SQL} AS lowest) AS preference"
            )
        )
    )
    best_per_old, best_per_new = (
        keep_first(overlaps, [id_col], ["preference"])
        for id_col in ("cluster_id", "component")
    )
    inherited_ids = best_per_old.join(
        best_per_new, ["cluster_id", "component"], "semi"
    ).selectExpr("component", "cluster_id AS kept")
    component_ids = generate_cluster_ids(
        records.where("component IS NOT NULL"), generation
    ).join(inherited_ids, "component", "left")
    return lookup_join(records, component_ids, ["component"]).selectExpr(
        *RECORD_KEY,
        "cluster_id AS old_cluster_id",
        "coalesce(kept, fresh_id) AS new_cluster_id",
    )
