"""Approximate trigram similarity join using MinHash locality-sensitive hashing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from crossweave.functions.minhash import (
    BAND_PAIR_SCHEMA,
    NUM_BANDS,
    band_keys,
    make_band_pair_generator,
)
from crossweave.functions.sql import other, quoted
from crossweave.operators.joins import group_by_cell
from crossweave.scratch import MaterializedTable, measure, run_concurrently, task_count

# Band keys are truncated to this many bits for the shuffle. A collision costs only an extra comparison.
_KEY_BITS = 40


def find_trigram_pairs(
    left: DataFrame, right: DataFrame, on: str, threshold: float = 0.6
) -> DataFrame:
    """Return pairs whose texts in `on` have a trigram Jaccard `similarity` of at least `threshold`.

    The similarity is exact, and identical texts are always found. About 0.5% of pairs with similarity 0.6
    are missed, and more at lower similarities. Columns are named as in `similar_pairs`.

    Each text is shuffled along with its band keys, so the many pairs below the threshold are never shuffled.
    """
    spark, text_col = left.sparkSession, quoted(on)
    sides = run_concurrently(
        spark,
        *(
            partial(measure, df.where(f"length({text_col}) >= 3"))
            for df in (left, right)
        ),
    )

    def explode_band_keys(side: MaterializedTable) -> DataFrame:
        texts_df = side.rows.selectExpr(f"{text_col} AS text").repartition(
            task_count(spark, side.count, least=10_000), "text"
        )
        banded_df = texts_df.distinct().select("text", band_keys("text").alias("keys"))
        keys_df = banded_df.selectExpr("text", "explode_outer(keys) AS key")
        return keys_df.selectExpr(
            "text", f"shiftrightunsigned(key, {64 - _KEY_BITS}) AS _key"
        )

    def trigrams_sql(column: str) -> str:
        return f"array_distinct(transform(sequence(1, length({column}) - 2), at -> substring({column}, at, 3)))"

    cells = group_by_cell(
        *map(explode_band_keys, sides),
        "text",
        NUM_BANDS * sum(side.count for side in sides),
    )
    jaccard_sql = "size(array_intersect(_a, _b)) / size(array_union(_a, _b))"
    scored_pairs = (
        cells.applyInArrow(make_band_pair_generator(threshold), BAND_PAIR_SCHEMA)
        .selectExpr(
            "*",
            f"{trigrams_sql('left_text')} AS _a",
            f"{trigrams_sql('right_text')} AS _b",
        )
        .selectExpr("left_text", "right_text", f"{jaccard_sql} AS similarity")
    )
    pairs = (
        scored_pairs.union(sides[0].rows.selectExpr(text_col, text_col, "1D"))
        .where(f"similarity >= {threshold}D")
        .distinct()
    )
    return (
        pairs.toDF(on, other(on), "similarity")
        .join(sides[0].rows, on)
        .join(sides[1].rows.toDF(*map(other, right.columns)), other(on))
        .selectExpr(
            *map(quoted, [*left.columns, *map(other, right.columns)]), "similarity"
        )
    )
