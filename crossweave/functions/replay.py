"""Applies dictionary entries in order to the groups of related names assigned to one Spark task."""

from collections import defaultdict
from collections.abc import Iterator
from heapq import nsmallest

import pandas as pd

from crossweave.functions.crowd_search import NameClusterIndex
from crossweave.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Record kinds. Each record describes a `name`, and its kind determines what the other columns mean.
KIND_ENTRY = 0  # dictionary entry at position `value`
KIND_SIMILAR = 1  # has similarity score `value` with the name `other`
KIND_EXISTING = 2  # occurs at position `value` in the target with ID `other`
KIND_MEMBER = 3  # member of cluster `other`, whose names are scored against each other here by cleaned `spelling`

OUTCOME_COLUMNS = ["target", "name", "moved_to", "earliest", "bar_score", "bar_pos"]
OUTCOME_SCHEMA = ", ".join(f"{name} long" for name in OUTCOME_COLUMNS)

# (negated score, position, name), so that better matches sort first.
Row = tuple[int, int, int]


def replay(facts: pd.DataFrame, cutoff: int, limit: int) -> pd.DataFrame:
    """Apply the dictionary entries and return the outcome for each name that ever has rows in a target.

    `moved_to` is the final name of its original rows, and `earliest` is the lowest position it ever has.
    For an entry that always matched `limit` rows, `bar_score` and `bar_pos` identify its worst match:
    no lower-ranked row could have changed the result. Otherwise `bar_score` is 0.
    """

    def iter_facts(
        kind: int, ascending: bool = True, value_column: str = "value"
    ) -> Iterator[tuple]:
        selected = facts[facts["kind"] == kind].sort_values(
            "value", ascending=ascending
        )
        return zip(
            *(selected[column].tolist() for column in ("name", "other", value_column))
        )

    entries = [name for name, _, _ in iter_facts(KIND_ENTRY)]
    similar_names = defaultdict(lambda: defaultdict(list))
    for name, other_name, score in iter_facts(KIND_SIMILAR, ascending=False):
        similar_names[name][score].append(other_name)
    positions_by_target = defaultdict(lambda: defaultdict(list))
    for name, target, position in iter_facts(KIND_EXISTING):
        positions_by_target[target][name].append(position)
    clusters = defaultdict(dict)
    for name, cluster_id, spelling in iter_facts(KIND_MEMBER, value_column="spelling"):
        clusters[cluster_id][name] = spelling

    outcomes = []
    for target_id, positions in positions_by_target.items():
        target = _TargetState(dict(positions), list(clusters.values()), cutoff, limit)
        for entry in entries:
            target.apply(entry, similar_names[entry])
        outcomes += [(target_id, *outcome) for outcome in target.outcomes()]
    return pd.DataFrame(outcomes, columns=OUTCOME_COLUMNS, dtype="int64")


class _TargetState:
    """Tracks the first `positions` of each name in one target as dictionary entries rename its rows."""

    def __init__(
        self,
        positions: dict[int, list[int]],
        clusters: list[dict[int, str]],
        cutoff: int,
        limit: int,
    ):
        self._positions = positions
        self._cutoff = cutoff
        self._limit = limit
        self._origins = {name: [name] for name in positions}
        self._earliest = {
            name: name_positions[0] for name, name_positions in positions.items()
        }
        self._bars, self._crowds = {}, {}
        for spellings in clusters:
            self._crowds |= dict.fromkeys(spellings, NameClusterIndex(spellings))
        self._tell_crowds(*self._crowds)

    def apply(self, entry: int, names_by_score: dict[int, list[int]]) -> None:
        """Rename the top matches to `entry`, given its precomputed similar names in descending score order."""
        top_rows = self._best_listed(names_by_score)
        if entry in self._crowds:
            top_rows = self._with_best_of_crowd(entry, top_rows)
        threshold = top_rows[-1][:2] if len(top_rows) == self._limit else (0, 0)
        self._bars[entry] = max(threshold, self._bars.get(entry, threshold))
        for name in {name for _, _, name in top_rows} - {entry}:
            self._rename(name, entry)

    def outcomes(self) -> Iterator[tuple[int, ...]]:
        final_names = {
            origin: name
            for name, origins in self._origins.items()
            for origin in origins
        }
        for name, position in self._earliest.items():
            negated_score, threshold_position = self._bars.get(name, (0, 0))
            yield name, final_names.get(
                name, name
            ), position, -negated_score, threshold_position

    def _best_listed(self, names_by_score: dict[int, list[int]]) -> list[Row]:
        top_rows = []
        for score, names in names_by_score.items():
            rows = [
                (-score, position, name)
                for name in names
                for position in self._positions.get(name, ())
            ]
            top_rows += nsmallest(self._limit - len(top_rows), rows)
            if len(top_rows) == self._limit:
                break
        return top_rows

    def _with_best_of_crowd(self, entry: int, top_rows: list[Row]) -> list[Row]:
        cluster = self._crowds[entry]
        for max_score, first_position, name in cluster.prospects(entry, self._cutoff):
            if (
                len(top_rows) == self._limit
                and (-max_score, first_position) > top_rows[-1][:2]
            ):
                break
            if (score := cluster.score(entry, name)) >= self._cutoff:
                top_rows = sorted(
                    top_rows
                    + [(-score, position, name) for position in self._positions[name]]
                )[: self._limit]
        return top_rows

    def _rename(self, name: int, entry: int) -> None:
        merged = sorted(self._positions.get(entry, []) + self._positions.pop(name))
        self._positions[entry] = merged[: self._limit]
        self._earliest[entry] = min(merged[0], self._earliest.get(entry, merged[0]))
        smaller, larger = sorted(
            (self._origins.pop(name), self._origins.get(entry, [])), key=len
        )
        larger.extend(smaller)
        self._origins[entry] = larger
        self._tell_crowds(name, entry)

    def _tell_crowds(self, *names: int) -> None:
        for name in names:
            if name in self._crowds:
                self._crowds[name].update(name, self._positions.get(name, ()))
