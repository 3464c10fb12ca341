"""Substring search between two tables, implemented as an equi-join on n-grams.

A text can contain a pattern only if it contains every n-gram (short sequence of UTF-8 bytes) of that
pattern. Each pattern is therefore indexed by a single rare n-gram, and each text by all of its n-grams.
The choice of n-gram affects only performance: no pair is missed or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr
from pyspark.sql.types import NumericType

from crossweave.functions.sql import quoted
from crossweave.operators.joins import broadcast_if_small, probe_join
from crossweave.operators.values import fill_missing
from crossweave.scratch import materialize, measure
from crossweave.settings import broadcast_bytes

# A pattern uses the widest n-gram that fits it. Width 0 handles patterns made up entirely of wildcards.
# A short pattern is its own n-gram, because a substring of it would match a large fraction of all texts.
GRAM_WIDTHS = (16, 12, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1, 0)
# Few patterns use n-grams this narrow, but most texts contain one, so these patterns are broadcast.
NARROW_GRAM_WIDTHS = (5, 4, 3, 2, 1, 0)
# Approximate factor by which each additional byte reduces an n-gram's frequency.
BYTE_SELECTIVITY = 8
# Maximum number of evenly spaced n-grams per pattern part to consider when selecting the rarest.
MAX_CANDIDATE_GRAMS = 32
# An n-gram shared by more patterns than this is considered frequent and avoided as a join key.
CROWD = 4
# Maximum number of frequent n-grams to avoid. Using one beyond this limit is slower but still correct.
MAX_FREQUENT_GRAMS = 100_000
# Up to this many rows per side, an unselective n-gram costs less than computing n-gram frequencies.
UNCOUNTED_ROWS = 100_000

_IS_LONG = "(octet_length(_text) > 100)"
_IS_FIRST_OCCURRENCE = """(_start = 1 OR NOT contains(
    substring(binary(_text), 1, _start + _width - 2), substring(binary(_text), _start, _width)))"""
_SEARCH_COLUMNS = ("_block", "_parts")


@dataclass(frozen=True)
class SearchTexts:
    """Texts to search in: `count` rows with the columns `_block` and `_text`, and a unique `key` column."""

    rows: DataFrame
    key: str
    count: int


class SearchPatterns:
    """Substring patterns, indexed for reuse across searches.

    `rows` has the columns `_block` and `_parts`, a non-empty array of substrings that must all occur
    in a matching text. The remaining columns uniquely identify each row and total at most `size` bytes.
    `count` is the number of names the patterns derive from. `rows` should come from a materialized
    table: each search scans it several times, and only the patterns reassigned from a frequent n-gram
    are materialized here.
    """

    def __init__(self, rows: DataFrame, count: int, size: float):
        self._rows, self._size = rows, size
        self._filed = (
            _select_rare_gram(rows, count, count) if count > UNCOUNTED_ROWS else None
        )
        self._by_width = (
            {}
            if self._filed is None
            else dict(self._filed.groupBy("_filed").count().collect())
        )

    def where(self, condition: str) -> SearchPatterns:
        """Filter the patterns by a SQL predicate on columns other than `_block` and `_parts`."""
        filtered = copy(self)
        filtered._rows = self._rows.where(condition)
        if self._filed is not None:
            filtered._filed = self._filed.where(condition)
        return filtered

    def found_in(
        self, texts: SearchTexts, condition: str, prefilter: str = "true"
    ) -> DataFrame:
        """Return the (pattern, text) pairs that share a block and satisfy the SQL predicate `condition`.

        `condition` must imply both that the text contains the pattern's parts and that `prefilter` is
        true. `prefilter` is a predicate that reads only the numeric columns of a text. The result has
        the columns of both sides, excluding the search columns.
        """
        if self._filed is not None:
            probes = self._filed
        else:
            has_many_texts = texts.count > UNCOUNTED_ROWS
            probes = (
                _select_rare_gram(self._rows, 0, texts.count)
                if has_many_texts
                else _select_arbitrary_gram(self._rows).drop(*_SEARCH_COLUMNS)
            )
        # As a single expression, the predicates run in order after the join, and the n-gram stays the only join key.
        match_sql = f"coalesce({condition} AND {_IS_FIRST_OCCURRENCE}, false)"
        broadcast_limit = broadcast_bytes(probes.sparkSession)
        if self._size <= broadcast_limit:
            pairs = probe_join(
                probes, _explode_grams(texts.rows, GRAM_WIDTHS), self._size
            )
        else:
            narrow_widths = [
                width
                for width in NARROW_GRAM_WIDTHS
                if self._share_up_to(width) * self._size <= broadcast_limit
            ]
            num_wide_patterns = sum(
                count
                for width, count in self._by_width.items()
                if width not in narrow_widths
            )
            is_narrow = col("_filed").isin(narrow_widths)
            # Postings are written out on this path, so null out long texts to avoid copying them for each n-gram.
            postings = _explode_grams(
                texts.rows,
                [width for width in GRAM_WIDTHS if width not in narrow_widths],
            )
            numeric_columns = [
                field.name
                for field in texts.rows.schema
                if isinstance(field.dataType, NumericType)
            ]
            payload_columns = [
                name
                for name in texts.rows.columns
                if name not in ("_block", texts.key, *numeric_columns)
            ]
            pruned_postings = postings.where(
                f"NOT {_IS_LONG} OR _width > 2 OR {_IS_FIRST_OCCURRENCE}"
            ).withColumns(
                {
                    name: expr(f"IF({_IS_LONG}, NULL, {quoted(name)})")
                    for name in payload_columns
                }
            )
            candidates = probe_join(
                probes.where(~is_narrow),
                pruned_postings,
                self._size,
                stored=self._filed is not None,
                count=num_wide_patterns,
            )
            filtered_candidates = candidates.where(
                f"IF(_text IS NULL, {prefilter}, {match_sql})"
            )
            long_texts = broadcast_if_small(measure(texts.rows.where(_IS_LONG)))
            pairs = fill_missing(
                filtered_candidates, long_texts, [texts.key], payload_columns
            )
            if narrow_widths:
                narrow_pairs = _explode_grams(texts.rows, narrow_widths).join(
                    broadcast(probes.where(is_narrow)), "_key"
                )
                pairs = pairs.unionByName(narrow_pairs)
        return pairs.where(match_sql).drop(
            "_key", "_filed", "_text", "_start", "_width"
        )

    def _share_up_to(self, max_width: int) -> float:
        """Return the fraction of patterns with an n-gram width of at most `max_width`, or 1 if counts are unavailable."""
        if not self._by_width:
            return 1
        return sum(
            count for width, count in self._by_width.items() if width <= max_width
        ) / sum(self._by_width.values())


def _width(part: str) -> str:
    cases = " ".join(
        f"WHEN octet_length({part}) >= {width} THEN {width}" for width in GRAM_WIDTHS
    )
    return f"CASE {cases} END AS _width"


def _key(gram_sql: str) -> str:
    return f"xxhash64(_block, {gram_sql}) AS _key"


def _explode_grams(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    return (
        texts.selectExpr(
            "*",
            "binary(_text) AS _bytes",
            f"explode(array({', '.join(map(str, widths))})) AS _width",
        )
        .where("_width <= length(_bytes)")
        .selectExpr(
            "*",
            "explode_outer(sequence(1, IF(_width = 0, 1, length(_bytes) - _width + 1))) AS _start",
        )
        .selectExpr(
            "* EXCEPT (_block, _bytes)", _key("substring(_bytes, _start, _width)")
        )
    )


def _select_arbitrary_gram(patterns: DataFrame) -> DataFrame:
    # In names with serial numbers, the number is more selective than any word.
    selectivity_sql = (
        f"octet_length(part) + IF(part RLIKE '[0-9]{{3}}', {GRAM_WIDTHS[0]}, 0)"
    )
    best_part_sql = f"array_max(transform(_parts, part -> struct({selectivity_sql} AS promise, part AS text))).text"
    return patterns.selectExpr(
        "*",
        f"binary(IF(size(_parts) = 1, get(_parts, 0), {best_part_sql})) AS _part",
        _width("_part"),
        "substring(_part, 1 + pmod(hash(_part), length(_part) - _width + 1), _width) AS _gram",
    ).selectExpr("* EXCEPT (_part, _width, _gram)", _key("_gram"), "_width AS _filed")


def _explode_candidate_grams(patterns: DataFrame) -> DataFrame:
    return (
        patterns.selectExpr("* EXCEPT (_parts)", "explode_outer(_parts) AS _part")
        .selectExpr("*", _width("_part"), "octet_length(_part) - _width + 1 AS _last")
        .selectExpr(
            "*",
            f"explode_outer(sequence(1, _last, 1 + int(_last DIV {MAX_CANDIDATE_GRAMS}))) AS _start",
        )
        .selectExpr(
            "* EXCEPT (_block, _part, _last, _start)",
            _key("substring(binary(_part), _start, _width)"),
        )
    )


def _select_rare_gram(
    patterns: DataFrame, pattern_count: int, text_count: int
) -> DataFrame:
    """Assign each pattern a rare n-gram as its join key.

    A pattern keeps its initial n-gram unless it is frequent. Only the rest are shuffled to find their rarest n-gram.
    """
    sample_fraction = min(1.0, CROWD * MAX_FREQUENT_GRAMS / max(pattern_count, 1))
    frequent_grams = broadcast(
        materialize(
            _explode_candidate_grams(patterns.sample(sample_fraction, seed=0))
            .groupBy("_key")
            .agg(expr(f"count(*) / {sample_fraction}D AS _crowd"))
            .where(f"_crowd > {CROWD} / {sample_fraction}D")
            .orderBy(desc("_crowd"), "_key")
            .limit(MAX_FREQUENT_GRAMS)
        )
    )
    keyed_patterns = _select_arbitrary_gram(patterns)
    expected_matches_sql = (
        f"coalesce(_crowd, 0) + {text_count} * pow({BYTE_SELECTIVITY}, 1 - _width)"
    )
    rekeyed_patterns = materialize(
        _explode_candidate_grams(
            keyed_patterns.join(frequent_grams, "_key", "semi").drop("_key", "_filed")
        )
        .join(frequent_grams, "_key", "left")
        .groupBy(
            *(quoted(name) for name in patterns.columns if name not in _SEARCH_COLUMNS)
        )
        .agg(
            expr(
                f"min_by(struct(_key, _width AS _filed), {expected_matches_sql}) AS _rarest"
            )
        )
        .selectExpr("* EXCEPT (_rarest)", "_rarest.*")
    )
    return (
        keyed_patterns.join(frequent_grams, "_key", "anti")
        .drop(*_SEARCH_COLUMNS)
        .unionByName(rekeyed_patterns)
    )
