"""Look up each word of a name in a vocabulary of any size."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crossweave.operators.joins import lookup_join
from crossweave.scratch import materialize

# Vocabularies up to this size are inlined in the query plan. Larger ones use a join, with the same result.
INLINE_WORDS = 500


class Vocabulary:
    """A materialized lookup table that maps each alphanumeric `word` to a small integer label, `mark`."""

    def __init__(self, words: DataFrame, stored: bool = False):
        self.rows = words if stored else materialize(words)
        self._by_mark = None
        if (
            len(head_rows := self.rows.select("word", "mark").take(INLINE_WORDS + 1))
            <= INLINE_WORDS
        ):
            self._by_mark = defaultdict(list)
            for word, mark in sorted(head_rows):
                self._by_mark[mark].append(f"'{word}'")

    def with_marks(self, rows: DataFrame, words: str) -> DataFrame:
        """Add `marks`: the label of each word in the array column `words`, or null for out-of-vocabulary words."""
        if self._by_mark is not None:
            cases = (
                f"WHEN word IN ({', '.join(literals)}) THEN {mark}"
                for mark, literals in self._by_mark.items()
            )
            mark = f"CASE {' '.join(cases)} END" if self._by_mark else "int(NULL)"
            return rows.selectExpr("*", f"transform({words}, word -> {mark}) AS marks")
        keyed_df = rows.selectExpr("*", f"xxhash64(concat_ws(' ', {words})) AS _phrase")
        exploded_df = (
            keyed_df.select("_phrase", words)
            .distinct()
            .selectExpr("_phrase", f"posexplode({words}) AS (place, word)")
        )
        marks_expr = expr("sort_array(collect_list(struct(place, mark))).mark AS marks")
        marks_df = (
            lookup_join(exploded_df, self.rows, ["word"])
            .groupBy("_phrase")
            .agg(marks_expr)
        )
        return lookup_join(keyed_df, marks_df, ["_phrase"]).drop("_phrase")
