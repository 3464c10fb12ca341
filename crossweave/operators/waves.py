"""Apply dictionary entries in order when a connected component of similar names is too large for one task.

Oversized components are processed in waves (batches) of consecutive entries. Within a wave, each entry
shortlists only its top candidates among the names that currently hold rows. Entries with disjoint shortlists
cannot claim the same rows, so the wave splits into many groups that are replayed in parallel. A wave is committed
once no omitted candidate could have been selected; until then, the shortlists are extended or the wave is halved.
A single-entry wave is always correct, which guarantees termination.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from crossweave.operators.best_pairs import find_best_pairs
from crossweave.operators.joins import broadcast_if_small, lookup_join
from crossweave.operators.ordered import BlockedWindow
from crossweave.operators.ranking import top_k
from crossweave.operators.replays import (
    MEMBER_LOAD,
    ReplayInputs,
    compute_component_loads,
    apply_outcomes,
)
from crossweave.scratch import (
    MaterializedTable,
    materialize,
    measure,
    release,
    run_concurrently,
)
from crossweave.settings import task_rows

log = logging.getLogger(__name__)

# Initial number of shortlisted names for each match an entry is allowed.
NAMES_PER_POSITION = 3


def replay_in_order(inputs: ReplayInputs, max_load: int) -> DataFrame:
    """Return `inputs.held` with all entries applied to `name`. `max_load` bounds the total load of all facts."""
    spark = inputs.held.sparkSession
    components = inputs.groups()
    facts = inputs.facts(components)
    oversized = (
        measure(compute_component_loads(facts).where(f"load > {task_rows(spark)}"))
        if max_load > task_rows(spark)
        else None
    )
    if oversized is None or not oversized.count:
        return apply_outcomes(inputs.held, inputs.outcomes(facts, max_load))

    def join_oversized(df: DataFrame, how: str = "semi") -> DataFrame:
        labelled = df if "component" in df.columns else components.label(df, "name")
        return lookup_join(labelled, broadcast_if_small(oversized), ["component"], how)

    def materialize_oversized(df: DataFrame, **metrics: str) -> MaterializedTable:
        return measure(join_oversized(df).drop("component"), **metrics)

    def number_entries() -> MaterializedTable:
        # Number entries from 0 within each component so that every wave advances all components.
        window = BlockedWindow(["component"], "pos")
        numbered = window.running(
            window.cut(join_oversized(inputs.entries)), "sum", "1L", "turn"
        )
        return measure(
            numbered.selectExpr("name", "turn - 1 AS pos"), most="max(pos) + 1"
        )

    entries, similar, held, members = run_concurrently(
        spark,
        number_entries,
        partial(materialize_oversized, inputs.similar),
        partial(materialize_oversized, inputs.held, targets="collect_set(target)"),
        partial(materialize_oversized, inputs.members),
    )
    large_inputs = replace(
        inputs, entries=entries.rows, similar=similar.rows, members=members.rows
    )
    inputs_per_target = (
        replace(large_inputs, held=held.rows.where(f"target = {target}"))
        for target in held.figures["targets"]
    )
    small_result = apply_outcomes(
        join_oversized(inputs.held, "anti"),
        inputs.outcomes(join_oversized(facts, "anti"), max_load),
    )
    steps = (
        partial(_replay_in_waves, target_inputs, entries.figures["most"])
        for target_inputs in inputs_per_target
    )
    return reduce(
        DataFrame.union,
        run_concurrently(spark, partial(materialize, small_result), *steps),
    )


def _replay_in_waves(rest: ReplayInputs, turns: int) -> DataFrame:
    """Return one target's `held` rows after applying all entries. Waves grow while each group fits in a task."""
    start = 0
    width = max(
        1, task_rows(rest.held.sparkSession) // (NAMES_PER_POSITION * rest.limit)
    )
    while start < turns:
        width = min(width, turns - start)
        wave = _Wave(rest, start, width)
        rest, previous_held = replace(rest, held=wave.apply()), rest.held
        release(previous_held)
        start = start + wave.width
        width = wave.width * (4 if wave.width == width else 1)
    return rest.held


class _Wave:
    """A batch of up to `width` entries per component, beginning at position `start`. Shrinks as needed."""

    def __init__(self, rest: ReplayInputs, start: int, width: int):
        self._rest = rest
        self._start = start
        self.width = width
        self._depth = NAMES_PER_POSITION * rest.limit
        self._tables = []
        self._holders = self._stored(
            rest.held.groupBy(expr("name AS partner")).agg(expr("min(pos) AS pos"))
        ).rows
        self._members, scores = self._fetch()
        self._scores = self._stored(scores).rows

    def apply(self) -> DataFrame:
        """Apply this wave and return the materialized `held` rows."""
        shortlists = self._longer(
            self._scores.where("listed"),
            lookup_join(self._scores, self._holders, ["partner"], "inner"),
        )
        while True:
            outcomes = self._outcomes(shortlists)
            missed_candidates = (
                self._doubts(shortlists, outcomes) if outcomes is not None else None
            )
            if missed_candidates is None or missed_candidates.figures["exhausted"]:
                self.width //= 2
            elif missed_candidates.count:
                self._depth *= 4
                shortlists = self._longer(shortlists, missed_candidates.rows)
            else:
                held = materialize(apply_outcomes(self._rest.held, outcomes))
                release(*self._tables)
                return held

    def _due(self) -> DataFrame:
        return self._rest.entries.where(
            f"pos >= {self._start} AND pos < {self._start + self.width}"
        )

    def _in_play(self, df: DataFrame, column: str) -> DataFrame:
        """Filter `df` to names in `column` that hold rows (`holds`) or may gain some in this wave (`is_due`)."""
        roles = self._holders.selectExpr(f"partner AS {column}", "true AS holds")
        roles = roles.union(self._due().selectExpr("name", "false")).groupBy(column)
        active_names = roles.agg(
            expr("max(holds) AS holds"), expr("NOT min(holds) AS is_due")
        )
        return lookup_join(df, active_names, [column], "inner")

    def _of_this_wave(self, pairs: DataFrame) -> DataFrame:
        return self._in_play(
            lookup_join(pairs, self._due().select("name").distinct(), ["name"], "semi"),
            "partner",
        )

    def _fetch(self) -> tuple[DataFrame, DataFrame]:
        """Return the members of blocks (`crowd`) that fit in a task, and all other scores the entries may need.

        Scores flagged `listed` start on their entry's shortlist. For an oversized block, only each entry's
        top scores are fetched, and a sentinel row with a null partner represents all lower scores.
        """
        members = self._in_play(self._rest.members, "name")
        max_block_size = task_rows(members.sparkSession) // (
            2 * (MEMBER_LOAD + self._rest.limit)
        )
        oversized_blocks = self._stored(
            members.where("holds")
            .groupBy("crowd")
            .count()
            .where(f"count > {max_block_size}")
        )
        known_pairs = self._of_this_wave(self._rest.similar)
        scores = lookup_join(
            known_pairs, known_pairs.groupBy("name").count(), ["name"]
        ).selectExpr(
            "name",
            "partner",
            "score",
            f"count <= {self._depth} OR name = partner AS listed",
        )
        if not oversized_blocks.count:
            return self._rest.members, scores

        candidates = lookup_join(
            members, broadcast_if_small(oversized_blocks), ["crowd"], "semi"
        ).drop("spelling")
        queries = candidates.where("is_due").select("name", "crowd", "written")
        stop_condition = f"count_if(other_holds) >= {self._depth}"
        top_pairs = self._stored(
            find_best_pairs(
                queries,
                candidates,
                "written",
                self._rest.cutoff,
                ["crowd"],
                enough=stop_condition,
            )
        ).rows
        min_scores = top_pairs.groupBy("name").agg(
            expr("min(score) AS score"), expr(f"{stop_condition} AS may_go_on")
        )
        truncated = min_scores.where(f"may_go_on AND score > {self._rest.cutoff}")
        scores = scores.union(
            top_pairs.select("name", "other_name", "score", "other_is_due")
        )
        scores = scores.union(
            truncated.selectExpr("name", "NULL", "score - 1", "false")
        )
        return (
            lookup_join(
                self._rest.members,
                broadcast_if_small(oversized_blocks),
                ["crowd"],
                "anti",
            ),
            scores,
        )

    def _longer(self, shortlists: DataFrame, candidates: DataFrame) -> DataFrame:
        """Extend `shortlists` with each entry's top `candidates`."""
        columns = ["name", "partner", "score"]
        top_candidates = top_k(
            candidates, ["name"], [desc("score"), "pos"], self._depth
        )
        return self._stored(
            shortlists.select(columns).union(top_candidates.select(columns)).distinct()
        ).rows

    def _outcomes(self, shortlists: DataFrame) -> DataFrame | None:
        """Replay the entries against their `shortlists`; return None if a group is too large and the wave can shrink."""
        members = self._in_play(self._members, "name")
        wave_inputs = replace(
            self._rest,
            entries=self._due(),
            similar=self._of_this_wave(shortlists),
            members=members,
        )
        groups = wave_inputs.groups()
        facts = self._stored(wave_inputs.facts(groups)).rows
        groups.release()
        n_groups, max_load, total_load = (
            compute_component_loads(facts)
            .agg(count("*"), F.max("load"), F.sum("load"))
            .first()
        )
        if max_load > task_rows(facts.sparkSession) and self.width > 1:
            return None
        log.debug(
            "%d entries from %d on: %d groups of at most %d rows",
            self.width,
            self._start,
            n_groups,
            max_load,
        )
        return self._stored(wave_inputs.outcomes(facts, total_load)).rows

    def _doubts(self, shortlists: DataFrame, outcomes: DataFrame) -> MaterializedTable:
        """Find omitted candidates that ever held a row ranking above their entry's threshold (`bar_score`, `bar_pos`).

        `exhausted` counts the sentinels for unfetched scores. An empty result means the wave matches a full replay.
        """
        all_holders = self._holders.union(outcomes.select("name", "earliest"))
        first_positions = all_holders.groupBy("partner").agg(expr("min(pos) AS pos"))
        wave_scores = lookup_join(
            self._scores, self._due().select("name").distinct(), ["name"], "semi"
        )
        omitted = lookup_join(
            lookup_join(
                wave_scores, shortlists.drop("score"), ["name", "partner"], "anti"
            ),
            first_positions,
            ["partner"],
        )
        with_thresholds = lookup_join(
            omitted, outcomes.select("name", "bar_score", "bar_pos"), ["name"]
        )
        above_threshold = "score > coalesce(bar_score, 0) OR score = bar_score AND coalesce(pos < bar_pos, true)"
        missed_candidates = with_thresholds.where(
            "partner IS NULL OR pos IS NOT NULL"
        ).where(above_threshold)
        return self._stored(missed_candidates, exhausted="count_if(partner IS NULL)")

    def _stored(self, df: DataFrame, **metrics: str) -> MaterializedTable:
        """Materialize `df` and track it for release once the wave has been applied."""
        table = measure(df, **metrics)
        self._tables.append(table.rows)
        return table
