"""Similarity join that finds every pair of names meeting a score cutoff without scoring all pairs.

A pair can meet the cutoff in only a few ways, and each has a candidate join with no false negatives:

- the names are within a small edit distance, as written or with their words sorted: they share a signature
  or, if they are too long for signatures, several of their rarest n-grams;
- one name, or nearly all of its words, is approximately contained in the other: one of its segments
  or words is then an exact substring, which the substring index finds.

Only the candidate pairs from these joins are scored. The result is exact for any cutoff, but the
joins become much less selective below 87, where one shared word is enough for a match.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from dataclasses import replace
from fractions import Fraction
from functools import cache, partial, reduce
from itertools import accumulate
from math import prod
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, greatest, lit

from crossweave.functions import signatures
from crossweave.functions.alignment import text_ratio
from crossweave.functions.name_score import (
    FAR_LENGTH_RATIO,
    FAR_WINDOW_WEIGHT,
    WINDOW_WEIGHT,
    WORD_WEIGHT,
)
from crossweave.functions.needles import (
    RatioThresholds,
    name_forms_sql,
    search_patterns_sql,
)
from crossweave.functions.signatures import UNBOUNDED_EDIT_DISTANCE
from crossweave.functions.sql import all_non_empty_sql, other, quoted
from crossweave.functions.text import clean_name_sql
from crossweave.operators.candidates import (
    BlockingColumns,
    fetch_pairs,
    numbered,
    ensure_parallelism,
)
from crossweave.operators.grams import SearchPatterns, SearchTexts
from crossweave.operators.joins import apply_in_cells, bloom_filter_by_key
from crossweave.operators.long_names import find_long_name_candidates
from crossweave.operators.scoring import score_pairs
from crossweave.scratch import materialize, run_concurrently
from crossweave.settings import broadcast_bytes

DEFAULT_CUTOFF = 90
# Maximum edit distances (insertions and deletions) to which the search for a name can be restricted.
MAX_EDIT_TIERS = (2, 4, 8)

# Size of a search pattern row in a join, excluding its text.
_ROW_BYTES = 56
# Estimated number of routing keys across all forms of a name.
_ROUTE_COUNT_SQL = "least(2 + _length DIV 2, 48)"
# Bloom filter the right side when it has over this many times the left side's routing keys, as most cannot match.
_SMALL_ROUTE_COUNT = 50
# Number of a search pattern's parts to check against a text before emitting a candidate pair.
_CHECKED_PARTS = 3


def similar_pairs(
    left: DataFrame,
    right: DataFrame,
    on: str,
    cutoff: int = DEFAULT_CUTOFF,
    equal: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Return one row per pair whose names in the column `on` score at least `cutoff`.

    The result has the columns of `left`, those of `right` as `other_<name>`, and `score`. A pair
    must also match on the `equal` columns and satisfy `where`, which is applied before scoring. Every
    input row is searched for, so deduplicate both sides first.
    """
    left_index, right_index = run_concurrently(
        left.sparkSession,
        lambda: NameIndex(left, on, "left", cutoff, equal),
        lambda: NameIndex(right, on, "right", cutoff, equal),
    )
    return left_index.pairs(right_index, where)


class NameIndex:
    """One side of a similarity join, materialized with its cleaned names and their search patterns.

    A right index can be reused for any left index with the same `cutoff` and `equal` columns. It can be
    searched by partition (see `parts`), one for each value of the column `per`, which must have low cardinality.

    On the left side, the column `reach` may hold one of `MAX_EDIT_TIERS` for a row. That row then only gets pairs
    down to the score implied by that edit distance, and requires a right index built with `for_all_reaches`.
    Column names that start with `_` are reserved.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: str,
        side: Literal["left", "right"],
        cutoff: int = DEFAULT_CUTOFF,
        equal: Sequence[str] = (),
        *,
        reach: str | None = None,
        per: str | None = None,
    ):
        if not 1 <= cutoff <= 100:
            raise ValueError(f"cutoff must lie between 1 and 100, not {cutoff}")
        self.on, self.cutoff = on, cutoff
        self._columns = [name for name in rows.columns if name != reach]
        self._side = side
        self._blocks = BlockingColumns.of(rows, equal)
        self._ratios = _compute_min_ratios(cutoff)
        self._is_long = f"_reach = {UNBOUNDED_EDIT_DISTANCE} AND _length >= {max(signatures.min_uncovered_length(cutoff), 1)}"
        max_edits_sql = quoted(reach) if reach else "int(NULL)"
        names_df = (
            ensure_parallelism(rows.where(all_non_empty_sql([on, *equal])))
            .selectExpr(
                "*",
                f"{clean_name_sql(quoted(on))} AS _clean",
                *name_forms_sql(self._ratios),
            )
            .selectExpr(
                *map(quoted, [*self._columns, "_clean", "_length", "_word_forms"]),
                f"{self._blocks.key_sql()} AS _block",
                f"{search_patterns_sql(self._ratios)} AS _needles",
                f"{part_sql(per)} AS _part",
                f"greatest({signatures.min_covered_ratio_sql(max_edits_sql, '_length')}, {cutoff}) AS _floor",
                f"IF(_floor > {cutoff}, {max_edits_sql}, {UNBOUNDED_EDIT_DISTANCE}) AS _reach",
            )
        )
        self._names = numbered(
            names_df,
            signature_bytes=f"coalesce(sum({_ROW_BYTES} * {_max_keys_sql(self._ratios)}), 0)",
            routes=f"coalesce(sum({_ROUTE_COUNT_SQL}), 0)",
            needle_bytes=f"coalesce(sum(size(_needles) * ({_ROW_BYTES}L + octet_length(_clean))), 0)",
            long_characters=f"coalesce(sum(IF({self._is_long}, _length, 0)), 0)",
            lowest_floor=f"coalesce(min(_floor), {cutoff})",
            narrowed=f"count_if(_reach < {UNBOUNDED_EDIT_DISTANCE})",
            parts="collect_set(_part)",
        )
        patterns_df = self._names.rows.selectExpr(
            "*", "posexplode(_needles) AS (_number, _needle)"
        )
        patterns_df = patterns_df.where("_needle.ceiling >= _floor").selectExpr(
            "_block",
            "_needle.parts AS _parts",
            f"_row AS {side}_row",
            "_number",
            "_needle.shortest",
            "_needle.longest",
            "_needle.ceiling",
            *(
                f"coalesce(get(_needle.parts, {i}), '') AS part{i}"
                for i in range(_CHECKED_PARTS)
            ),
            *(["_part AS index_part"] if per else []),
        )
        self._needles = SearchPatterns(
            patterns_df, self._names.count, self._names.figures["needle_bytes"]
        )
        self._stored_keys: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """The indexed rows that are eligible for matching."""
        return self._names.rows.select(*map(quoted, self._columns))

    @property
    def narrowed_rows(self) -> DataFrame:
        """The subset of `rows` whose edit distance limit implies a minimum score above the cutoff."""
        return self._names.rows.where(f"_reach < {UNBOUNDED_EDIT_DISTANCE}").select(
            *map(quoted, self._columns)
        )

    @property
    def parts(self) -> list[int]:
        """The partition id (see `part_sql`) for each value of the column `per`."""
        return self._names.figures["parts"]

    def part(self, number: int) -> NameIndex:
        """Return a view of this index filtered to one of its `parts`, backed by the same materialized tables."""
        if len(self.parts) == 1:
            return self
        view = copy(self)
        stats = {**self._names.figures, "parts": [number]}
        view._names = replace(
            self._names, rows=self._names.rows.where(f"_part = {number}"), figures=stats
        )
        view._needles = self._needles.where(f"index_part = {number}")
        if self._stored_keys is not None:
            view._stored_keys = self._stored_keys.where(f"part = {number}")
        return view

    def for_all_reaches(self) -> NameIndex:
        """Return this index with signatures precomputed and materialized for every edit distance tier."""
        if self._stored_keys is not None:
            return self
        view = copy(self)
        view._stored_keys = materialize(self._signatures(MAX_EDIT_TIERS))
        return view

    def pairs(self, right: NameIndex, where: Column | None = None) -> DataFrame:
        """Join this left index with `right`. See `similar_pairs` for the result."""
        return self.scored(self.candidates(right, where), right)

    def candidates(self, right: NameIndex, where: Column | None = None) -> DataFrame:
        """Return the unscored candidate pairs, with the columns of both sides and some reserved columns."""
        if (self._side, right._side, self._ratios) != ("left", "right", right._ratios):
            raise ValueError(
                "A similarity join needs a left and a right index with the same cutoff."
            )
        if self._names.figures["narrowed"] and right._stored_keys is None:
            raise ValueError("A narrowed search needs a right index for all reaches.")
        self._blocks.check_comparable(right._blocks)
        strategies = [partial(self._few_edits_from, right)]
        if self._names.figures["lowest_floor"] <= WORD_WEIGHT:
            strategies += [partial(self._held_by, right), partial(right._held_by, self)]
        if (
            self._names.figures["long_characters"]
            and right._names.figures["long_characters"]
        ):
            strategies.append(partial(self._long_and_close_to, right))
        candidate_ids = reduce(
            DataFrame.union,
            run_concurrently(self._names.rows.sparkSession, *strategies),
        )
        # Only names within a small edit distance, in their original word order, can score above WORD_WEIGHT.
        max_edits_sql = "int((201 - 2 * _floor) * (_length + other__length) DIV 200)"
        distance_filter = f"_floor <= {WORD_WEIGHT} OR levenshtein(_clean, other__clean, greatest({max_edits_sql}, 0)) >= 0"
        pairs = fetch_pairs(candidate_ids, self._names, right._names).where(
            distance_filter
        )
        for name in self._blocks.types:
            pairs = pairs.where(f"{quoted(name)} = {quoted(other(name))}")
        return pairs if where is None else pairs.where(where)

    def scored(self, candidates: DataFrame, right: NameIndex) -> DataFrame:
        """Score the `candidates` found against `right` and keep those that meet their minimum score."""
        scored_df = score_pairs(
            candidates, "_clean", other("_clean"), cleaned=True
        ).where("score >= _floor")
        return scored_df.selectExpr(
            *map(quoted, [*self._columns, *map(other, right._columns), "score"])
        )

    def _few_edits_from(self, right: NameIndex) -> DataFrame:
        can_broadcast = self._names.figures["signature_bytes"] <= broadcast_bytes(
            self._names.rows.sparkSession
        )
        return (
            self._met_in_place(right)
            if can_broadcast and right._stored_keys is None
            else self._met_on_routes(right)
        )

    def _met_in_place(self, right: NameIndex) -> DataFrame:
        key_sql = "explode(keys) AS _key"
        left_signatures, right_signatures = (
            index._forms().mapInArrow(
                signatures.signatures, signatures.SIGNATURE_SCHEMA
            )
            for index in (self, right)
        )
        probes = left_signatures.selectExpr(
            "row_id AS left_row", "length AS a", "tally AS left_tally", "reach", key_sql
        )
        postings = right_signatures.selectExpr(
            "row_id AS right_row", "tolerance", "length", "tally", key_sql
        )
        min_edits_sql = "greatest(bit_count(tally ^ left_tally), abs(length - a))"
        return (
            postings.join(broadcast(probes), "_key")
            .where(f"{min_edits_sql} <= least(tolerance * (length + a) DIV 200, reach)")
            .select("left_row", "right_row")
        )

    def _met_on_routes(self, right: NameIndex) -> DataFrame:
        """Join on routing keys. False positives grow quadratically with the name count, so each task drops its own."""
        right_signatures = (
            right._signatures() if right._stored_keys is None else right._stored_keys
        )
        probes, postings = (
            df.selectExpr("row_id", "form", reach_sql, "explode(routes) AS _key")
            for df, reach_sql in (
                (self._signatures(), "reach"),
                (right_signatures, "0 AS reach"),
            )
        )
        probe_count = self._names.figures["routes"]
        posting_count = right._names.figures["routes"]
        if _SMALL_ROUTE_COUNT * probe_count < posting_count:
            postings = bloom_filter_by_key(postings, probes, probe_count)
        min_whole_ratio = self._ratios.whole
        min_word_ratio = self._ratios.words or 100
        generate_pairs = signatures.make_candidate_pair_generator(
            [
                signatures.edit_tolerance(min_whole_ratio),
                signatures.edit_tolerance(min_word_ratio),
            ]
        )
        candidates = apply_in_cells(
            probes,
            postings,
            "row_id",
            probe_count + posting_count,
            generate_pairs,
            signatures.CANDIDATE_PAIR_SCHEMA,
        )
        unequal_forms = (
            expr(f"IF(left_form = right_form, '', {form})")
            for form in ("left_form", "right_form")
        )
        form_ratio = greatest(
            text_ratio(*unequal_forms, lit(False)),
            expr("IF(left_form = right_form, 100, 0)"),
        )
        word_set_ratio = text_ratio(
            _shared_words_first("left_form"),
            _shared_words_first("right_form"),
            lit(False),
        )
        meets_threshold = greatest(form_ratio, word_set_ratio) >= expr(
            f"IF(any_order, {min_word_ratio}, {min_whole_ratio})"
        )
        return candidates.where(meets_threshold).select("left_row", "right_row")

    def _signatures(self, also: Sequence[int] = ()) -> DataFrame:
        """Return compact signatures: each form of each name, with the routing keys for its signature keys."""
        return self._forms().mapInArrow(
            partial(signatures.routes, also=also), signatures.ROUTE_SCHEMA
        )

    def _forms(self) -> DataFrame:
        form_exprs = [f"_clean, {signatures.edit_tolerance(self._ratios.whole)}, false"]
        if self._ratios.words:
            form_exprs += [
                f"get(_word_forms, {i}), {signatures.edit_tolerance(self._ratios.words)}, true"
                for i in (0, 1)
            ]
        stack_sql = f"stack({len(form_exprs)}, {', '.join(form_exprs)}) AS (form, tolerance, any_order)"
        passthrough_cols = [
            "_row AS row_id",
            "_block AS block",
            "_part AS part",
            "_reach AS reach",
        ]
        return (
            self._names.rows.selectExpr(*passthrough_cols, "_floor", stack_sql)
            .where(f"form != '' AND (NOT any_order OR _floor <= {WORD_WEIGHT})")
            .selectExpr("* EXCEPT (_floor)", "length(form) AS length")
        )

    def _held_by(self, text_index: NameIndex) -> DataFrame:
        texts_df = text_index._names.rows.where(f"_floor <= {WORD_WEIGHT}").selectExpr(
            "_block",
            "' ' || _clean || ' ' AS _text",
            f"_row AS {text_index._side}_row",
            "_length",
            "_floor",
        )
        contains_parts = " AND ".join(
            f"contains(_text, part{i})" for i in range(_CHECKED_PARTS)
        )
        within_bounds = "_length BETWEEN shortest AND longest AND ceiling >= _floor"
        search_texts = SearchTexts(
            texts_df, f"{text_index._side}_row", text_index._names.count
        )
        return self._needles.found_in(
            search_texts, f"{within_bounds} AND {contains_parts}", within_bounds
        ).select("left_row", "right_row")

    def _long_and_close_to(self, right: NameIndex) -> DataFrame:
        long_name_dfs = (
            index._names.rows.where(index._is_long) for index in (self, right)
        )
        # Materialize now so that its many small stages run concurrently with the other candidate searches.
        return materialize(
            find_long_name_candidates(
                *long_name_dfs, self._ratios, self._names.figures["long_characters"]
            )
        )


def part_sql(column: str | None) -> str:
    """Return SQL that maps `column` to an index partition id. Without a column, all rows share one partition."""
    return f"xxhash64({quoted(column)})" if column else "0L"


def _compute_min_ratios(cutoff: int) -> RatioThresholds:
    def find_min_ratio(*weights: int) -> int | None:
        combined_weight = prod(Fraction(weight, 100) for weight in weights)
        return next(
            (
                ratio
                for ratio in range(cutoff, 101)
                if round(combined_weight * ratio) >= cutoff
            ),
            None,
        )

    return RatioThresholds(
        whole=cutoff,
        words=find_min_ratio(WORD_WEIGHT),
        window=find_min_ratio(WINDOW_WEIGHT),
        word_window=find_min_ratio(WINDOW_WEIGHT, WORD_WEIGHT),
        length_ratio=None if find_min_ratio(FAR_WINDOW_WEIGHT) else FAR_LENGTH_RATIO,
    )


@cache
def _max_keys_sql(ratios: RatioThresholds) -> str:
    """Return SQL for an upper bound on a name's signature key count, given that no form is longer than the name."""

    def build_length_lookup_sql(ratio: int) -> str:
        counts = (
            signatures.count_signature_keys(length, signatures.edit_tolerance(ratio))
            for length in range(64)
        )
        return f"coalesce(get(array{tuple(accumulate(counts, max))}, _length), {signatures.max_signature_keys(UNBOUNDED_EDIT_DISTANCE)})"

    tier_cases = " ".join(
        f"WHEN {max_edits} THEN {3 * signatures.max_signature_keys(max_edits)}"
        for max_edits in MAX_EDIT_TIERS
    )
    default_sql = f"{build_length_lookup_sql(ratios.whole)} + size(_word_forms) * {build_length_lookup_sql(ratios.words) if ratios.words else 0}"
    return f"CASE _reach {tier_cases} ELSE {default_sql} END"


def _shared_words_first(form: str) -> Column:
    """Move the words shared by both sorted forms to the front of `form`, as the scorer does to compare word sets."""
    shared_sql = "array_intersect(split(left_form, ' '), split(right_form, ' '))"
    reordered_sql = f"concat_ws(' ', array_union({shared_sql}, split({form}, ' ')))"
    return expr(
        f"IF(any_order AND contains(left_form || right_form, ' '), {reordered_sql}, '')"
    )
