"""Split names into distinctive and common words by document frequency."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from crossweave.functions.sql import quoted
from crossweave.functions.text import clean_name_sql, sorted_words_sql
from crossweave.scratch import measure

COMMON_WORD_SHARE = Fraction(2, 1000)
MIN_COMMON_WORD_COUNT = 5


def split_names(
    df: DataFrame,
    on: str,
    share: Fraction = COMMON_WORD_SHARE,
    least: int = MIN_COMMON_WORD_COUNT,
    per_row: bool = False,
) -> DataFrame:
    """Return each distinct name in `on` that contains words, with its `signature` and `common_words`.

    A word is common if its fraction of the distinct names exceeds `share` and it occurs in `least` or more of them.
    The signature is the name's remaining words, sorted and joined by spaces, or null if there are none.
    With `per_row`, both columns are added to every row of `df` instead, and are null for names without words.

    Regardless of input size, the number of common words is at most the mean words per name divided by `share`.
    """
    name_col = quoted(on)
    normalized_sql = f"replace({clean_name_sql(name_col)}, '_', ' ')"
    words_sql = f"array_distinct({sorted_words_sql(normalized_sql)})"
    names = measure(df.where(f"{name_col} != ''").select(name_col).distinct())
    word_counts = (
        names.rows.selectExpr(f"explode({words_sql}) AS word").groupBy("word").count()
    )
    common_words = word_counts.where(
        f"count >= {max(least, math.floor(share * names.count) + 1)}"
    )
    split_df = (
        (df if per_row else names.rows)
        .selectExpr("*", f"{words_sql} AS _words")
        .crossJoin(broadcast(common_words.selectExpr("collect_list(word) AS _common")))
        .selectExpr(
            "* EXCEPT (_common)",
            "filter(_words, word -> array_contains(_common, word)) AS _found",
        )
        .selectExpr(
            "* EXCEPT (_words, _found)",
            "nullif(concat_ws(' ', array_except(_words, _found)), '') AS signature",
            "IF(size(_words) > 0, _found, NULL) AS common_words",
        )
    )
    return split_df if per_row else split_df.where("common_words IS NOT NULL")
