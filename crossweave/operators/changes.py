"""Apply change data capture (CDC) feeds that may contain duplicate or out-of-order events.

Each stored row carries the version of its last change, and deleted rows are kept as tombstones. A change
is applied only if it is newer, so the result is independent of arrival order and batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from crossweave.functions.sql import quoted
from crossweave.operators.joins import lookup_join
from crossweave.operators.ranking import keep_last

VERSION_COLUMNS = ["changed_at", "change_id", "is_delete"]


def with_initial_version(df: DataFrame) -> DataFrame:
    """Add the version columns, initialized for records that have never been changed."""
    return df.selectExpr(
        "*",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
        "false AS is_delete",
    )


def get_active_records(stored_df: DataFrame) -> DataFrame:
    """Return the non-deleted rows, replacing the version columns with `last_change_id`."""
    return stored_df.where("NOT is_delete").selectExpr(
        f"* EXCEPT ({', '.join(VERSION_COLUMNS)})", "change_id AS last_change_id"
    )


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each non-null `key`."""
    return keep_last(
        changes.where(f"{quoted(key)} IS NOT NULL"), [key], ["changed_at", "change_id"]
    )


def apply_changes(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply the latest upsert or delete for each `key`. Columns missing from the feed are null in upserted rows."""
    latest_changes = get_latest_changes(changes, key)
    unchanged_df = lookup_join(df, latest_changes.select(quoted(key)), [key], "anti")
    merged_df = unchanged_df.unionByName(
        latest_changes.where("NOT is_delete"), allowMissingColumns=True
    )
    return merged_df.select(*map(quoted, df.columns))


def get_newer_changes(changes: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each non-null `key`, if it is newer than the stored version."""
    latest_changes = get_latest_changes(changes, key)
    stored_versions = stored_df.where("change_id IS NOT NULL").selectExpr(
        quoted(key), "struct(changed_at, change_id) AS _applied"
    )
    is_newer = "_applied IS NULL OR struct(changed_at, change_id) > _applied"
    return (
        latest_changes.join(stored_versions, key, "left")
        .where(is_newer)
        .drop("_applied")
    )
