"""Ingest registries that are released as full snapshots."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from crossweave.operators.registry import Registry
from crossweave.operators.releases import change_feed, diff_releases
from crossweave.scratch import materialize, scratch_path, run_concurrently
from crossweave.sources.stored import replace_table

log = logging.getLogger(__name__)


def compare_releases(
    releases: Sequence[tuple[Registry, Registry]],
    output: str | None = None,
    released_at: datetime | None = None,
    first_change_id: int = 1,
) -> DataFrame:
    """Return the records that differ between the old and new release of each registry, with a `registry` column.

    Each change feed is written under `output` as `<name>_changes.parquet`, where the incremental jobs
    expect it. Changes take effect at `released_at`, which defaults to now. Rows without an id cannot be tracked
    across releases; their counts are logged and written to `<name>_without_id.parquet`.
    """
    spark = releases[0][0].rows.sparkSession
    output, released_at = output or scratch_path(
        spark, "releases"
    ), released_at or datetime.now(UTC)

    def diff_and_write_feed(old: Registry, new: Registry) -> DataFrame:
        differences = materialize(diff_releases(old, new))
        feed = change_feed(differences, new, released_at, first_change_id)
        replace_table(feed, f"{output}/{new.name}_changes.parquet")
        return differences.selectExpr(f"'{new.name}' AS registry", "*")

    def report_missing_ids(old: Registry, new: Registry) -> None:
        count_dfs = (
            release.select([]).selectExpr(
                f"'{label}' AS release", "count_if(record_id IS NULL) AS n_rows"
            )
            for label, release in (("old", old), ("new", new))
        )
        null_counts = dict(
            replace_table(
                DataFrame.union(*count_dfs), f"{output}/{new.name}_without_id.parquet"
            ).collect()
        )
        log.info(
            "%s: %d old and %d new row(s) have no id",
            new.name,
            null_counts["old"],
            null_counts["new"],
        )

    tasks = (
        partial(func, *pair)
        for func in (diff_and_write_feed, report_missing_ids)
        for pair in releases
    )
    return reduce(DataFrame.union, run_concurrently(spark, *tasks)[: len(releases)])
