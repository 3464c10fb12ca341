"""SQL builders for the search patterns used to generate a name's candidate matches.

These cover matches that reach the score cutoff despite more than a few edits: one name is almost a substring of
the other, or nearly all of its words appear in the other. Each case produces a set of patterns, and any such
match must contain at least one pattern and have a length within that pattern's range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from crossweave.functions.name_score import WINDOW_WEIGHT, WORD_WEIGHT
from crossweave.functions.signatures import edit_tolerance
from crossweave.functions.text import sorted_words_sql


@dataclass(frozen=True)
class RatioThresholds:
    """The minimum ratio each score component needs to reach a cutoff, or None if it cannot reach it."""

    whole: int
    words: int | None
    window: int | None
    word_window: int | None
    # Maximum ratio of a match's length to the name's length, or None if unbounded.
    length_ratio: int | None


def name_forms_sql(thresholds: RatioThresholds) -> list[str]:
    """Return SQL for the columns that `search_patterns_sql` needs, derived from the normalized name `_clean`."""
    tolerance = edit_tolerance(thresholds.words or 100)
    return [
        "length(_clean) AS _length",
        f"{sorted_words_sql('_clean')} AS _all_words",
        "array_distinct(_all_words) AS _words",
        "concat_ws(' ', _words) AS _word_set",
        "array_distinct(array(concat_ws(' ', _all_words), _word_set)) AS _word_forms",
        f"{2 * tolerance} * length(_word_set) DIV {200 + tolerance} AS _slack",
    ]


def search_patterns_sql(thresholds: RatioThresholds) -> str:
    """Return SQL for an array of patterns: `parts`, `shortest`, `longest`, and `ceiling`, the case's maximum score.

    Parts are searched for in the candidate name padded with a space at each end.
    """
    empty_array = "CAST(array() AS array<struct<parts: array<string>, shortest: int, longest: int, ceiling: int>>)"
    return f"IF(_length = 0, {empty_array}, concat({', '.join([empty_array, *_containment_patterns_sql(thresholds)])}))"


_SIMILAR_LENGTH_BOUNDS = ("2 * _length DIV 3", "3 * _length DIV 2")

# For the shared words to cover nearly all of a name, its unshared words must fit within `_slack` characters,
# so any word too long to fit must be shared. If there is no such word, take just enough of the longest words
# to exceed the slack; at least one of them must be shared. In a long name, every third word is enough to exceed
# it, so a match must contain all three words of some triple, which rarely happens by chance.
_REQUIRED_WORD_COUNT = "int(_slack * size(_words) DIV length(_word_set)) + 1"
_SELECTIVE_WORDS = f"""IF(exists(_words, word -> length(word) >= _slack),
    array(transform(filter(_words, word -> length(word) >= _slack), word -> ' ' || word || ' ')),
    transform(
        array(transform(array_sort(_words, (a, b) -> length(b) - length(a)), word -> ' ' || word || ' ')),
        padded -> IF(
            aggregate(sequence(1, {_REQUIRED_WORD_COUNT}), 0, (total, k) -> total + length(get(padded, 3 * k - 1)) - 1) > _slack,
            transform(sequence(1, {_REQUIRED_WORD_COUNT}), k -> slice(padded, 3 * k - 2, 3)),
            transform(slice(padded, 1, {_REQUIRED_WORD_COUNT}), word -> array(word))))[0])"""


def _containment_patterns_sql(thresholds: RatioThresholds) -> Iterator[str]:
    max_length = (
        f"{thresholds.length_ratio} * _length"
        if thresholds.length_ratio
        else str(2**31 - 1)
    )

    def max_edits_sql(ratio: int) -> str:
        return f"{edit_tolerance(ratio)} * length(form) DIV 100"

    if thresholds.words:
        yield _pattern_group_sql(_SELECTIVE_WORDS, *_SIMILAR_LENGTH_BOUNDS, WORD_WEIGHT)
    if thresholds.window:
        segments = _pieces(
            "array(_clean)", max_edits_sql(thresholds.window), any_order=False
        )
        yield _pattern_group_sql(
            segments, "(3 * _length + 1) DIV 2", max_length, WINDOW_WEIGHT
        )
    if thresholds.word_window:
        max_score = round(WINDOW_WEIGHT * WORD_WEIGHT / 100)
        yield _pattern_group_sql(
            _pieces(
                "_word_forms", max_edits_sql(thresholds.word_window), any_order=True
            ),
            "1",
            max_length,
            max_score,
        )
        yield _pattern_group_sql(
            "transform(_words, word -> array(' ' || word || ' '))",
            "_length",
            max_length,
            max_score,
        )


def _pattern_group_sql(
    alternatives: str, min_length: str, max_length: str, max_score: int
) -> str:
    limits = f"int({min_length}) AS shortest, int({max_length}) AS longest, {max_score} AS ceiling"
    return f"transform({alternatives}, parts -> struct(parts AS parts, {limits}))"


def _pieces(forms: str, max_edits: str, any_order: bool) -> str:
    """Return SQL that splits each form into `max_edits + 1` segments, so at least one is left unedited.

    See Li et al., "Pass-Join", 2011. With `any_order`, words may be reordered, so segments are also split on spaces.
    """
    num_segments = f"least({max_edits} + 1, length(form))"
    split_specs = f"transform({forms}, form -> struct(form AS form, length(form) AS size, {num_segments} AS count))"
    start = "int(k * cut.size DIV cut.count)"
    end = "int((k + 1) * cut.size DIV cut.count)"
    segment = f"substring(cut.form, {start} + 1, {end} - {start})"
    parts = f"split({segment}, ' ')" if any_order else f"array({segment})"
    return f"flatten(transform({split_specs}, cut -> transform(sequence(0, cut.count - 1), k -> {parts})))"
