"""Deduplication and top-k per group, with rows reduced on the map side before any shuffle.

Both sort by their keys, which is several times faster when the highest-cardinality key comes first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from crossweave.functions.sql import column_list_sql, quoted

SALT_BUCKETS = 256


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the lowest `order_by`. Null keys form one group."""
    return _deduplicate_by("min_by", df, keys, order_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the highest `order_by`."""
    return _deduplicate_by("max_by", df, keys, order_by)


def _deduplicate_by(
    agg_func: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    agg_expr = expr(
        f"{agg_func}(struct({column_list_sql(value_cols)}), struct({column_list_sql(order_by)})) AS _kept"
    )
    return (
        df.groupBy(*map(quoted, keys))
        .agg(agg_expr)
        .selectExpr(*map(quoted, keys), "_kept.*")
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    For a small limit, Spark truncates every group in each map task. Above its window group limit
    threshold, a salted first pass does this instead, so no single task receives all rows of a skewed key.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")

    def rank_and_limit(candidates: DataFrame, *salt: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *salt).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).where(
            f"{quoted(rank_col)} <= {limit}"
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df, expr(f"pmod(xxhash64({column_list_sql(df.columns)}), {SALT_BUCKETS})")
        )
    return rank_and_limit(df)
