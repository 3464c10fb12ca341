"""Canonicalize the names in target registries to the spelling used by an anchor registry.

The anchor's names, in order and including duplicates, form the dictionary. Each entry matches the
names of its top-k target rows, and every row with a matched name is rewritten to the entry's name.

- `snapshot` matches all entries against the original names, and the last entry to match a name wins.
- `sequential` matches each entry against the output of the preceding entries, so renames can chain.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from crossweave.functions.sql import quoted
from crossweave.functions.text import clean_name_sql
from crossweave.operators.best_pairs import (
    DEFAULT_LIMIT,
    find_spanning_pairs,
    top_matches,
)
from crossweave.operators.crowds import DenseNameGroups
from crossweave.operators.joins import (
    exceeds_broadcast_limit,
    lookup_join,
    prefilter_for_join,
)
from crossweave.operators.ranking import top_k
from crossweave.operators.registry import Registry, union_registries
from crossweave.operators.replays import MEMBER_LOAD, ReplayInputs
from crossweave.operators.similarity import DEFAULT_CUTOFF, similar_pairs
from crossweave.operators.values import rewrite_values
from crossweave.operators.waves import replay_in_order
from crossweave.scratch import materialize, measure, run_concurrently

Mode = Literal["sequential", "snapshot"]


def canonicalize(
    anchor: Registry,
    targets: Sequence[Registry],
    on: str,
    mode: Mode = "sequential",
    cutoff: int = DEFAULT_CUTOFF,
    limit: int = DEFAULT_LIMIT,
) -> list[Registry]:
    """Return the target registries with the names in column `on` canonicalized."""
    replacements = materialize(
        compute_replacements(anchor, targets, on, mode, cutoff, limit)
    )
    return [
        target.with_rows(
            rewrite_values(
                target.rows,
                target.own(on),
                replacements.where(f"registry = '{target.name}'"),
            )
        )
        for target in targets
    ]


def compute_replacements(
    anchor: Registry,
    targets: Sequence[Registry],
    on: str,
    mode: Mode = "sequential",
    cutoff: int = DEFAULT_CUTOFF,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return a mapping of the names that change, with columns `registry`, `old` and `new`."""
    dictionary = (
        anchor.select([on])
        .withColumnRenamed(on, "spelling")
        .where("spelling IS NOT NULL")
    )
    target_df = (
        union_registries(targets, [on])
        .where(f"{quoted(on)} IS NOT NULL")
        .withColumnRenamed(on, "spelling")
    )
    if mode == "snapshot":
        return _snapshot_replacements(dictionary, target_df, cutoff, limit)
    if mode == "sequential":
        return _sequential_replacements(
            dictionary, target_df, [target.name for target in targets], cutoff, limit
        )
    raise ValueError(f"mode must be 'sequential' or 'snapshot', not {mode!r}")


def _snapshot_replacements(
    dictionary: DataFrame, target_df: DataFrame, cutoff: int, limit: int
) -> DataFrame:
    entries = dictionary.groupBy("spelling").agg(expr("max(pos) AS last_pos"))
    return (
        top_matches(entries, target_df, "spelling", cutoff, limit)
        .groupBy(expr("target_name AS old"), "registry")
        .agg(expr("max_by(spelling, last_pos) AS new"))
        .where("old != new")
    )


def _sequential_replacements(
    dictionary: DataFrame,
    target_df: DataFrame,
    registry_names: list[str],
    cutoff: int,
    limit: int,
) -> DataFrame:
    """Compute replacements by applying the dictionary entries in order.

    A row only ever has its original name or an entry's name, so all candidate pairs are known up front.
    One similarity join scores them, except for pairs within a dense group of similar names. Nearly all of
    those would go unused, so they are scored lazily while the entries are applied.
    """
    registries_sql = f"array({', '.join(map(repr, registry_names))})"
    top_rows = top_k(
        target_df.drop("record_id"), ["spelling", "registry"], ["pos"], limit
    ).selectExpr(
        "spelling",
        f"struct(array_position({registries_sql}, registry) AS target, bigint(pos) AS pos) AS head",
    )
    names_with_ids = (
        top_rows.unionByName(dictionary.select("spelling"), allowMissingColumns=True)
        .groupBy("spelling")
        .agg(
            expr("collect_list(head) AS heads"),
            expr("count_if(head IS NULL) AS n_entries"),
        )
        .selectExpr("*", "monotonically_increasing_id() AS name")
    )
    names, dense_groups = run_concurrently(
        target_df.sparkSession,
        lambda: measure(
            names_with_ids, facts="coalesce(sum(n_entries + size(heads)), 0)"
        ),
        lambda: _crowds(
            target_df.select("spelling")
            .union(dictionary.select("spelling"))
            .distinct(),
            cutoff,
        ),
    )
    scored_pairs, members, num_members = _scores(
        names.rows.select("name", "spelling", "n_entries"), dense_groups, cutoff
    )
    pairs_table = measure(
        scored_pairs.selectExpr("name", "other_name AS partner", "score")
    )
    anchor_names = names.rows.where("n_entries > 0").select("name", "spelling")
    entries = lookup_join(dictionary, anchor_names, ["spelling"], "inner").selectExpr(
        "name", "bigint(pos) AS pos"
    )
    candidate_names = names.rows
    if exceeds_broadcast_limit(target_df.sparkSession, names.count):
        candidate_ids = pairs_table.rows.selectExpr(
            "explode(array(name, partner)) AS name"
        ).union(members.select("name"))
        candidate_names = materialize(
            prefilter_for_join(names.rows, measure(candidate_ids.distinct()), ["name"])
        )
    initial_state = candidate_names.selectExpr(
        "name AS origin", "name", "inline(heads)"
    )

    estimated_load = (
        names.figures["facts"] + pairs_table.count + MEMBER_LOAD * num_members
    )
    spellings = candidate_names.select("name", "spelling")
    return (
        replay_in_order(
            ReplayInputs(
                entries, pairs_table.rows, initial_state, members, cutoff, limit
            ),
            estimated_load,
        )
        .where("origin != name")
        .select("target", "origin", "name")
        .distinct()
        .join(spellings.toDF("origin", "old"), "origin")
        .join(spellings.toDF("name", "new"), "name")
        .selectExpr(
            f"element_at({registries_sql}, int(target)) AS registry", "old", "new"
        )
    )


def _crowds(names: DataFrame, cutoff: int) -> DenseNameGroups:
    """Find dense name groups and merge similar ones, e.g. when each registry spells a series' stem differently."""
    dense_groups = DenseNameGroups(names, "spelling")
    if not dense_groups.are_several:
        return dense_groups
    return dense_groups.united(
        find_spanning_pairs(
            dense_groups.examples, dense_groups.examples, "example", cutoff
        )
    )


def _scores(
    names: DataFrame, dense_groups: DenseNameGroups, cutoff: int
) -> tuple[DataFrame, DataFrame, int]:
    """Score each entry against the names outside its dense group.

    Returns the similar pairs, the dense group members (see `Replay.members`) and the member count.
    """
    member_exprs = [
        "name",
        "_crowd AS crowd",
        "spelling AS written",
        f"{clean_name_sql('spelling')} AS spelling",
    ]
    if not dense_groups:
        empty_members = (
            names.limit(0)
            .withColumn("_crowd", lit(0).cast("bigint"))
            .selectExpr(*member_exprs)
        )
        return (
            similar_pairs(names.where("n_entries > 0"), names, "spelling", cutoff),
            empty_members,
            0,
        )
    assignments = measure(
        lookup_join(names, dense_groups.members(names), ["spelling"]),
        members="count(_crowd)",
    )
    scored_pairs = dense_groups.pairs_across(
        assignments.rows.where("n_entries > 0"), assignments.rows, cutoff
    )
    return (
        scored_pairs,
        assignments.rows.where("_crowd IS NOT NULL").selectExpr(*member_exprs),
        assignments.figures["members"],
    )
