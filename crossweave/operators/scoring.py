"""Weighted fuzzy similarity score for two names, from 0 to 100.

Both names are cleaned first. Names of similar length are compared in full. If one is at least 1.5 times
as long, the shorter is also compared with its best-matching window in the longer (partial ratio), at a lower
weight. The comparison is repeated, weighted lower again, on sorted words (token sort) and word sets (token set).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from crossweave.functions.alignment import text_ratio
from crossweave.functions.name_score import (
    FAR_LENGTH_RATIO,
    FAR_WINDOW_WEIGHT,
    WINDOW_WEIGHT,
    WORD_WEIGHT,
)
from crossweave.functions.sql import quoted
from crossweave.functions.text import clean_name_sql, sorted_words_sql


def score_pairs(
    pairs: DataFrame, left_col: str, right_col: str, cleaned: bool = False
) -> DataFrame:
    """Add the similarity `score` of two name columns. It is 0 if either name is null or empty after cleaning.

    Set `cleaned` when the columns already hold cleaned names.
    """
    left_sql, right_sql = (
        quoted(name) if cleaned else clean_name_sql(quoted(name))
        for name in (left_col, right_col)
    )
    features_df = pairs.selectExpr(
        "*",
        f"coalesce({left_sql}, '') AS _a",
        f"coalesce({right_sql}, '') AS _b",
        "least(length(_a), length(_b)) AS _short",
        "greatest(length(_a), length(_b)) AS _long",
        "2 * _long >= 3 * _short AS _windowed",
        f"{sorted_words_sql('_a')} AS _words_a",
        f"{sorted_words_sql('_b')} AS _words_b",
        "array_intersect(_words_a, _words_b) AS _shared",
        "length(concat_ws(' ', _shared)) AS _shared_length",
        "concat_ws(' ', _words_a) AS _sorted_a",
        "concat_ws(' ', _words_b) AS _sorted_b",
        "concat_ws(' ', _shared, array_except(_words_a, _shared)) AS _set_a",
        "concat_ws(' ', _shared, array_except(_words_b, _shared)) AS _set_b",
    )

    # Pass empty strings to skip any comparison that cannot improve on an earlier one.
    def compute_ratio_if(x: str, y: str, condition: str):
        return text_ratio(
            expr(f"IF({condition}, {x}, '')"),
            expr(f"IF({condition}, {y}, '')"),
            "_windowed",
        )

    needs_word_ratios = "NOT (_windowed AND _shared_length > 0)"
    ratios_df = features_df.withColumns(
        {
            "_whole": text_ratio("_a", "_b", lit(False)),
            "_window": compute_ratio_if("_a", "_b", "_windowed"),
            "_sorted": compute_ratio_if(
                "_sorted_a",
                "_sorted_b",
                f"{needs_word_ratios} AND (_sorted_a != _a OR _sorted_b != _b)",
            ),
            "_sets": compute_ratio_if(
                "_set_a",
                "_set_b",
                f"{needs_word_ratios} AND (_set_a != _sorted_a OR _set_b != _sorted_b)",
            ),
        }
    )
    # The shared words are a prefix of both word sets, so their ratio to either set depends only on lengths.
    shared_ratio_sql = """CASE WHEN _shared_length = 0 THEN 0 WHEN _windowed THEN 100
        ELSE rint(200 * _shared_length / (_shared_length + least(length(_set_a), length(_set_b)))) END"""
    weight_sql = f"""CASE WHEN NOT _windowed THEN 100
        WHEN _long > {FAR_LENGTH_RATIO} * _short THEN {FAR_WINDOW_WEIGHT} ELSE {WINDOW_WEIGHT} END"""
    weighted_ratio_sql = f"{weight_sql} * greatest(100 * _window, {WORD_WEIGHT} * greatest(_sorted, _sets, {shared_ratio_sql}))"
    score_sql = f"int(rint(greatest(10000 * _whole, {weighted_ratio_sql}) / 10000))"
    return ratios_df.selectExpr(*map(quoted, pairs.columns), f"{score_sql} AS score")
