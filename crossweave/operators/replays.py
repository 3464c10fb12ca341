"""Replay dictionary entries in order, processing each connected component of names in a single task."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crossweave.functions.replay import (
    KIND_ENTRY,
    KIND_EXISTING,
    KIND_MEMBER,
    OUTCOME_SCHEMA,
    KIND_SIMILAR,
    replay,
)
from crossweave.operators.components import (
    ConnectedComponents,
    group_by_component_bucket,
)
from crossweave.operators.joins import lookup_join
from crossweave.operators.ranking import top_k

# Cost of a cluster member relative to an ordinary fact row, as it also carries its spelling and character counts.
MEMBER_LOAD = 4


@dataclass(frozen=True)
class ReplayInputs:
    """All inputs needed to replay a set of dictionary entries, with names encoded as numeric ids.

    - `entries`: the `name` at each `pos` of the dictionary;
    - `similar`: the similarity `score` between an entry's `name` and a `partner`;
    - `held`: the first few `pos` of each `origin` name in each `target`, with their current `name`;
    - `members`: each `name` in a dense cluster (`crowd`), in raw (`written`) and cleaned (`spelling`) form. `similar`
      omits pairs within a cluster; the task scores the few that each entry needs on demand.
    """

    entries: DataFrame
    similar: DataFrame
    held: DataFrame
    members: DataFrame
    cutoff: int
    limit: int

    def groups(self) -> ConnectedComponents:
        """Connect names by similarity or shared cluster. Names in different components cannot affect each other."""
        return ConnectedComponents(
            self.similar.select("name", "partner").union(
                self._searched().selectExpr("name", "-crowd")
            )
        )

    def facts(self, components: ConnectedComponents) -> DataFrame:
        """Build the input rows for the replay tasks, each labeled with its `component`."""
        members = self._searched()
        candidate_names = (
            self.similar.selectExpr("partner AS name")
            .union(members.select("name"))
            .distinct()
        )
        existing_df = top_k(
            lookup_join(self.held, candidate_names, ["name"], "semi"),
            ["name", "target"],
            ["pos"],
            self.limit,
        )
        facts = (
            members.selectExpr(
                f"{KIND_MEMBER} AS kind",
                "name",
                "crowd AS other",
                "0L AS value",
                "spelling",
            )
            .union(
                self.entries.selectExpr(str(KIND_ENTRY), "name", "0L", "pos", "NULL")
            )
            .union(
                self.similar.selectExpr(
                    str(KIND_SIMILAR), "name", "partner", "score", "NULL"
                )
            )
            .union(
                existing_df.selectExpr(
                    str(KIND_EXISTING), "name", "target", "pos", "NULL"
                )
            )
        )
        return components.label(facts, "name")

    def outcomes(self, facts: DataFrame, total_load: int) -> DataFrame:
        """Replay `facts`, bucketed according to their estimated `total_load`. See `functions.replay`."""
        cutoff, limit = self.cutoff, self.limit
        return group_by_component_bucket(facts, total_load).applyInPandas(
            lambda pdf: replay(pdf, cutoff, limit), OUTCOME_SCHEMA
        )

    def _searched(self) -> DataFrame:
        """Return the members of every cluster that contains a dictionary entry."""
        entry_members = lookup_join(
            self.members, self.entries.select("name").distinct(), ["name"], "semi"
        )
        return lookup_join(
            self.members, entry_members.select("crowd").distinct(), ["crowd"], "semi"
        )


def compute_component_loads(facts: DataFrame) -> DataFrame:
    """Compute the task `load` of each `component` as a weighted count of its fact rows."""
    return facts.groupBy("component").agg(
        expr(f"sum(IF(kind = {KIND_MEMBER}, {MEMBER_LOAD}, 1)) AS load")
    )


def apply_outcomes(held: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return `held` with each `name` updated according to the replay `outcomes`."""
    renames = outcomes.where("moved_to != name").select("target", "name", "moved_to")
    return lookup_join(held, renames, ["target", "name"]).selectExpr(
        "origin", "coalesce(moved_to, name) AS name", "target", "pos"
    )
