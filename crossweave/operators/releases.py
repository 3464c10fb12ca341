"""Diff two full releases of a registry and convert the result into a change data capture (CDC) feed.

A record is the unordered set of distinct rows that share an id. Rows with a null id are ignored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, posexplode

from crossweave.functions.sql import quoted
from crossweave.operators.joins import broadcast_if_small, lookup_join
from crossweave.operators.ordered import BlockedWindow
from crossweave.operators.registry import Registry
from crossweave.scratch import measure


def diff_releases(old: Registry, new: Registry) -> DataFrame:
    """Return each changed `record_id` with its `change_type`: 'insert', 'update' or 'delete'.

    For an update, `changed_columns` is the sorted list of columns whose sets of values differ. It can be empty if
    values only moved between a record's rows. Comparisons are exact and null-safe. The full releases are
    compared by 128-bit row hashes, so only the values of changed records are shuffled.
    """
    columns = _value_columns(old)
    value_aliases = [f"_value{index}" for index in range(len(columns))]

    def tag_release(release: Registry, is_new: bool) -> DataFrame:
        selected_df = release.identified().rows.select(
            *map(quoted, [release.id, *columns]), lit(is_new)
        )
        return selected_df.toDF("record_id", *value_aliases, "is_new")

    combined_df = tag_release(old, False).union(tag_release(new, True))
    # xxhash64 skips nulls, so hash a null indicator along with each value.
    hash_args = "".join(f", {alias} IS NULL, {alias}" for alias in value_aliases)
    presence_flags = [expr("NOT min(is_new) AS in_old"), expr("max(is_new) AS in_new")]
    change_type_sql = "CASE WHEN NOT max(in_old) THEN 'insert' WHEN NOT max(in_new) THEN 'delete' ELSE 'update' END"
    changed_ids = measure(
        combined_df.groupBy(
            "record_id", *(expr(f"xxhash64({seed}{hash_args})") for seed in (0, 1))
        )
        .agg(*presence_flags)
        .groupBy("record_id")
        .agg(
            expr(f"{change_type_sql} AS change_type"),
            expr("max(in_old != in_new) AS differs"),
        )
        .where("differs")
        .drop("differs")
    )
    # Unpivot to one row per cell, with all other value columns null, so that values keep their types.
    cell_exprs = (
        f"IF(_column = {index}, {alias}, NULL) AS {alias}"
        for index, alias in enumerate(value_aliases)
    )
    column_names = lit(columns).cast("array<string>")
    changed_columns_df = (
        lookup_join(
            combined_df, broadcast_if_small(changed_ids), ["record_id"], "inner"
        )
        .where("change_type = 'update'")
        .select("*", posexplode(column_names).alias("_column", "name"))
        .groupBy("record_id", "name", *map(expr, cell_exprs))
        .agg(*presence_flags)
        .where("in_old != in_new")
        .groupBy("record_id")
        .agg(expr("sort_array(collect_set(name)) AS names"))
    )
    diff_df = lookup_join(changed_ids.rows, changed_columns_df, ["record_id"])
    return diff_df.selectExpr(
        "record_id", "change_type", "coalesce(names, array()) AS changed_columns"
    )


def change_feed(
    diff_df: DataFrame, new: Registry, released_at: datetime, first_change_id: int = 1
) -> DataFrame:
    """Convert `diff_releases` output into a feed for the incremental jobs: full records for upserts, ids for deletes.

    Change ids are consecutive, in record id order. A multi-row record produces one change per row. Its first
    row is emitted last, because incremental jobs keep an id's latest change while a full run keeps its first row.
    """
    key = quoted(new.id)
    columns = [*map(quoted, _value_columns(new))]
    changed_ids = diff_df.selectExpr(
        f"record_id AS {key}", "change_type = 'delete' AS is_delete"
    )
    grouped_upserts = lookup_join(
        new.rows, changed_ids.select(key), [new.id], "semi"
    ).groupBy(key, *columns)
    changes = grouped_upserts.agg(
        expr(f"min({quoted(new.order_by)}) AS _first"), lit(False).alias("is_delete")
    )
    changes = changes.unionByName(
        changed_ids.where("is_delete"), allowMissingColumns=True
    )
    window = BlockedWindow(["_feed"], "_order")
    keyed_df = changes.selectExpr(
        "*",
        "0 AS _feed",
        f"struct({', '.join([key, '-1 - _first', *columns])}) AS _order",
    )
    return window.running(window.cut(keyed_df), "sum", "1L", "_number").select(
        expr(f"_number - 1 + {first_change_id} AS change_id"),
        lit(released_at).alias("changed_at"),
        lit(released_at).alias("received_at"),
        "is_delete",
        key,
        *columns,
    )


def _value_columns(release: Registry) -> list[str]:
    return [
        name
        for name in release.rows.columns
        if name not in (release.id, release.order_by)
    ]
