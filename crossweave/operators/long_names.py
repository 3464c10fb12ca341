"""Generate candidate pairs for names too long for signatures, such as pasted notes, using q-gram prefix filtering.

The edits allowed by a threshold can affect only a bounded number of a name's q-grams (short substrings), so a match
contains all but that many of any larger subset. Each name selects the grams that are rarest on the other side,
and extends this prefix beyond the minimum length, so that a candidate pair must share several grams (Wang et
al., "Can we beat the prefix filtering?", 2012). Frequent grams, such as those in boilerplate, stay out of the join.
Individual rare grams still match by chance, so the join cost is the sum of the products of their frequencies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crossweave.functions.needles import RatioThresholds
from crossweave.functions.signatures import min_uncovered_length, edit_tolerance
from crossweave.operators.joins import lookup_join, probe_join

MAX_GRAM_WIDTH = 4
# Upper bound on the probe size per character of a name, which has up to three forms.
PROBE_BYTES = 3 * 104

# Sentinel position indexed for every name, as a fallback for probes whose grams could all be affected by edits.
_NO_GRAM = -1
_FORM_COLUMNS = ["left_row", "form_no", "length", "partner_scale", "spoiled"]


def find_long_name_candidates(
    left: DataFrame, right: DataFrame, thresholds: RatioThresholds, left_char_count: int
) -> DataFrame:
    """Return the `left_row` and `right_row` of long names that may match, as written or with their words reordered.

    Both sides must have `_row`, `_block`, the cleaned name `_clean`, its `_length` and its `_word_forms`.
    """
    tolerance = edit_tolerance(thresholds.whole)
    # Use the widest grams that leave a fifth of them unaffected by edits.
    gram_width = max(1, min(MAX_GRAM_WIDTH, 2 * (200 + tolerance) // (5 * tolerance)))
    postings = (
        _explode_form_grams(
            right.selectExpr(
                "_row AS right_row", "_block", "_length", "_clean AS form"
            ),
            gram_width,
        )
        .groupBy("_key", "right_row", "_length")
        .agg(expr("min(at) AS right_first"), expr("max(at) AS right_last"))
    )
    probes = _select_prefix_grams(
        left,
        postings.groupBy("_key").agg(expr("count(*) AS frequency")),
        thresholds,
        gram_width,
    )

    # In the original word order, a gram shifts left by at most the deletions and right by at most the insertions.
    max_edits = f"({tolerance} * (length + _length) DIV 200)"
    position_filter = f"""abs(length - _length) <= {max_edits}
        AND right_last >= left_first - ({max_edits} + length - _length) DIV 2
        AND right_first <= left_last + ({max_edits} - length + _length) DIV 2"""
    length_filter = (
        "2 * greatest(_length, partner_scale) < 3 * least(_length, partner_scale)"
    )
    return (
        probe_join(probes, postings, PROBE_BYTES * left_char_count)
        .where(f"IF(form_no = 0, {position_filter}, {length_filter})")
        .groupBy("left_row", "right_row", "form_no", "needed")
        .agg(expr("sum(weight) AS shared"))
        .where("shared >= needed")
        .select("left_row", "right_row")
    )


def _select_prefix_grams(
    names: DataFrame,
    frequencies: DataFrame,
    thresholds: RatioThresholds,
    gram_width: int,
) -> DataFrame:
    """Select the rarest grams of each name form, with their `weight` and the total weight `needed` for a match."""
    word_forms_sql = "array()"
    if thresholds.words:
        word_forms_sql = f"filter(_word_forms, form -> length(form) >= {min_uncovered_length(thresholds.words)})"
    max_affected_exprs = (
        _max_affected_grams_sql(threshold or thresholds.whole, gram_width)
        for threshold in (thresholds.whole, thresholds.words)
    )
    forms = names.selectExpr(
        "_row AS left_row",
        "_block",
        "_length AS partner_scale",
        f"posexplode(concat(array(_clean), {word_forms_sql})) AS (form_no, form)",
    ).selectExpr(
        "*",
        "length(form) AS length",
        f"IF(form_no = 0, {', '.join(max_affected_exprs)}) AS spoiled",
    )
    # If the words may be reordered, only grams within a single word are guaranteed to be preserved.
    is_within_word = " AND ".join(
        [
            "true",
            *(
                f"get(letters, at + {offset}) != ' '"
                for offset in range(1, gram_width - 1)
            ),
        ]
    )
    grams = (
        _explode_form_grams(forms, gram_width)
        .where(f"form_no = 0 OR at = {_NO_GRAM} OR {is_within_word}")
        .groupBy(*_FORM_COLUMNS, "_key")
        .agg(
            *map(
                expr,
                [
                    f"count_if(at != {_NO_GRAM}) AS weight",
                    "min(at) AS left_first",
                    "max(at) AS left_last",
                ],
            )
        )
    )
    frequency_window = (
        "PARTITION BY left_row, form_no ORDER BY frequency NULLS FIRST, _key"
    )
    ranked_grams = lookup_join(grams, frequencies, ["_key"]).selectExpr(
        "*",
        f"sum(weight) OVER ({frequency_window} ROWS UNBOUNDED PRECEDING) - weight AS rarer",
        f"sum(weight) OVER ({frequency_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS usable",
    )
    return (
        ranked_grams.withColumn(
            "needed", expr("greatest(usable - spoiled + 1, 0) DIV 2")
        )
        .where(
            "frequency IS NOT NULL AND IF(needed = 0, weight = 0, weight > 0 AND rarer < spoiled + needed)"
        )
        .drop("frequency", "rarer", "usable", "spoiled")
    )


def _max_affected_grams_sql(threshold: int, gram_width: int) -> str:
    """Return SQL for the maximum number of grams edits can affect: `gram_width` per deletion, one fewer per insertion."""
    tolerance = edit_tolerance(threshold)
    by_deletions = f"{2 * tolerance * gram_width}L * length(form) DIV {200 + tolerance}"
    by_insertions = (
        f"{2 * tolerance * (gram_width - 1)}L * length(form) DIV {200 - tolerance}"
    )
    return f"greatest({by_deletions}, {by_insertions})"


def _explode_form_grams(forms: DataFrame, gram_width: int) -> DataFrame:
    """Pad each `form` with a space at both ends and emit one row per gram, with its start position `at` and `_key`."""
    gram_chars_sql = ", ".join(
        f"get(letters, at + {offset})" for offset in range(gram_width)
    )
    return (
        forms.selectExpr("* EXCEPT (form)", "split(' ' || form || ' ', '') AS letters")
        .selectExpr(
            "*",
            f"explode_outer(sequence({_NO_GRAM}, greatest(size(letters) - {gram_width}, {_NO_GRAM}))) AS at",
        )
        .selectExpr(
            "*",
            f"IF(at = {_NO_GRAM}, _block, xxhash64(_block, {gram_chars_sql})) AS _key",
        )
    )
