"""Replace values and fill nulls from a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from crossweave.functions.sql import quoted
from crossweave.operators.joins import lookup_join, sparse_lookup_join


def rewrite_values(
    rows: DataFrame,
    column: str,
    replacements: DataFrame,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace the values of `column` that exactly match an entry in `replacements`. Replacements do not chain.

    `replacements` has the columns `old`, `new` and any `scope_cols`, which restrict a replacement
    to rows that match on them. It must be unique on `old` and `scope_cols`.
    """
    lookup_df = replacements.where("old IS NOT NULL").selectExpr(
        *map(quoted, scope_cols), f"old AS {quoted(column)}", "new AS _new"
    )
    joined_df = sparse_lookup_join(rows, lookup_df, [*scope_cols, column])
    return joined_df.withColumn(column, coalesce("_new", quoted(column))).drop("_new")


def fill_missing(
    rows: DataFrame, fallback: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in `columns` from `fallback`, which must be unique on `keys`. Non-null values are unchanged."""
    aliases = {name: f"_spare_{index}" for index, name in enumerate(columns)}
    joined_df = lookup_join(
        rows, fallback.select(*keys, *columns).withColumnsRenamed(aliases), keys
    )
    return joined_df.withColumns(
        {name: coalesce(quoted(name), aliases[name]) for name in columns}
    ).drop(*aliases.values())
