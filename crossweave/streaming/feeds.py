"""Streaming jobs over the change feeds. Late, duplicate and out-of-order events do not affect the results."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crossweave.operators.best_pairs import find_latest_pairs
from crossweave.operators.changes import get_active_records
from crossweave.operators.containment import containment_join
from crossweave.operators.joins import lookup_join
from crossweave.operators.linkage import Linker
from crossweave.operators.similarity import NameIndex
from crossweave.plans.incremental import link_newer_changes, get_or_create_crosswalk
from crossweave.plans.plants import (
    CROSSWALK_DDL,
    MATCH_RULE,
    Plants,
    load_targets,
    plant_linker,
    registry_of,
)
from crossweave.scratch import scratch_path
from crossweave.sources.stored import BatchTable, KeyedTable, empty_table
from crossweave.sources.tables import (
    ENTSO,
    ENTSO_CHANGES,
    GPPD,
    GPPD_CHANGES,
    Layout,
    read_table,
    table_path,
)
from crossweave.streaming.batches import StreamJob, deduplicate_changes, read_stream

PAIRING_WINDOW = timedelta(days=14)

_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(changed_at) / 86400)))"


def build_arrival_links_job(
    changes_df: DataFrame, linker: Linker, job_dir: str
) -> StreamJob:
    """Build a job that links each incoming unit record and appends it to the `links` table exactly once."""
    ddl = f"change_id bigint, changed_at timestamp, {CROSSWALK_DDL}"
    links_table = BatchTable(changes_df.sparkSession, f"{job_dir}/links", ddl)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        links_table.write(
            batch_id, linker.link(deduplicate_changes(batch_df, links_table, batch_id))
        )

    return StreamJob(
        changes_df.where("NOT is_delete"), job_dir, process_batch, links_table.read
    )


def build_live_crosswalk_job(
    changes_df: DataFrame, registries: Plants, job_dir: str
) -> StreamJob:
    """Build a job that initializes the `crosswalk` table with a full run, then applies upserts and deletes per batch."""
    linker = plant_linker(registries.targets)
    crosswalk_table = get_or_create_crosswalk(
        registries, f"{job_dir}/crosswalk", linker
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        crosswalk_table.upsert(
            link_newer_changes(batch_df, crosswalk_table.read(), linker)
        )

    return StreamJob(
        changes_df,
        job_dir,
        process_batch,
        lambda: get_active_records(crosswalk_table.read()),
    )


def build_daily_unmatched_job(
    changes_df: DataFrame, linker: Linker, job_dir: str
) -> StreamJob:
    """Build a job that maintains the `counts` table of unmatched unit records per UTC day and country.

    Each row stores the ID of the last batch that updated it, so a replayed batch is not counted twice.
    """
    spark = changes_df.sparkSession
    key_columns = ["change_date", "country"]
    unmatched_exprs = {
        f"unmatched_{target.name}": f"count_if({target.id} IS NULL)"
        for target in linker.targets
    }
    metrics = {"n_changes": "count(*)", **unmatched_exprs}
    processed_table = BatchTable(spark, f"{job_dir}/counted", "change_id bigint")
    counts_table = KeyedTable(spark, f"{job_dir}/counts", key_columns)
    ddl = ", ".join(
        [
            "change_date date",
            "country string",
            *(f"{name} bigint" for name in [*metrics, "last_batch"]),
        ]
    )

    def read_counts() -> DataFrame:
        return counts_table.read() if counts_table.exists() else empty_table(spark, ddl)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_changes_df = deduplicate_changes(batch_df, processed_table, batch_id)
        batch_counts_df = (
            linker.link(new_changes_df)
            .groupBy(expr(f"{_UTC_DAY} AS change_date"), "country")
            .agg(*(expr(f"{sql} AS added_{name}") for name, sql in metrics.items()))
        )
        joined_df = lookup_join(batch_counts_df, read_counts(), key_columns).where(
            f"NOT last_batch <=> {batch_id}"
        )
        total_exprs = (
            f"coalesce({name}, 0) + added_{name} AS {name}" for name in metrics
        )
        counts_table.upsert(
            joined_df.selectExpr(
                *key_columns, *total_exprs, f"{batch_id}L AS last_batch"
            )
        )
        processed_table.write(batch_id, new_changes_df)

    return StreamJob(
        changes_df.where("NOT is_delete"),
        job_dir,
        process_batch,
        lambda: read_counts().drop("last_batch"),
    )


def build_unit_plant_pairs_job(
    units_df: DataFrame,
    plants_df: DataFrame,
    job_dir: str,
    window: timedelta = PAIRING_WINDOW,
) -> StreamJob:
    """Build a job that appends matching unit and plant changes at most `window` apart to the `pairs` table.

    All changes are retained in the `seen` table, so arbitrarily late events are still matched. Each
    batch reads only the stored changes within `window` of its own event time range.
    """
    spark = units_df.sparkSession
    window_micros = window // timedelta(microseconds=1)
    attributes_ddl = ", ".join(
        f"{name} string" for name in ["registry", "record_id", *MATCH_RULE.columns]
    )
    seen_table = BatchTable(
        spark, f"{job_dir}/seen", f"change_id bigint, moment bigint, {attributes_ddl}"
    )
    pairs_table = BatchTable(
        spark,
        f"{job_dir}/pairs",
        "entso_change_id bigint, gppd_change_id bigint, entso_unit_id string, gppd_plant_id string",
    )

    def normalize_feed(layout: Layout, changes_df: DataFrame) -> DataFrame:
        registry = replace(
            registry_of(layout, changes_df.where("NOT is_delete")), order_by="change_id"
        )
        df = registry.select([*MATCH_RULE.columns, "changed_at"])
        return df.selectExpr(
            "* EXCEPT (pos, changed_at)",
            "pos AS change_id",
            "unix_micros(changed_at) AS moment",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = seen_table.write(
            batch_id,
            deduplicate_changes(batch_df, seen_table, batch_id, within=["registry"]),
        )
        min_ts, max_ts = new_df.selectExpr(
            "coalesce(min(moment), 0)", "coalesce(max(moment), 0)"
        ).first()
        history_df = seen_table.read(before=batch_id).where(
            f"moment BETWEEN {min_ts - window_micros} AND {max_ts + window_micros}"
        )
        candidates_df = new_df.selectExpr("*", "true AS is_new").unionByName(
            history_df.selectExpr("*", "false AS is_new")
        )
        pairs_table.write(batch_id, _find_new_pairs(candidates_df, window_micros))

    return StreamJob(
        normalize_feed(ENTSO, units_df).union(normalize_feed(GPPD, plants_df)),
        job_dir,
        process_batch,
        pairs_table.read,
    )


def _find_new_pairs(changes_df: DataFrame, window_micros: int) -> DataFrame:
    """Return pairs of matching changes at most `window_micros` apart, where at least one side has `is_new` set.

    Both conditions are encoded as join keys. `period` is a time bucket the size of the window. `lane` 0
    joins new units to all plants, and `lane` 1 joins previously seen units to new plants.
    """

    def time_bucket_sql(offset: int) -> str:
        return f"(moment + {offset}) DIV {window_micros + 1}"

    units_df = changes_df.where(f"registry = '{ENTSO.name}'").selectExpr(
        "*", "IF(is_new, 0, 1) AS lane", f"{time_bucket_sql(0)} AS period"
    )
    plants_df = (
        changes_df.where(f"registry = '{GPPD.name}'")
        .selectExpr("*", "explode(IF(is_new, array(0, 1), array(0))) AS lane")
        .selectExpr(
            "*",
            f"explode(sequence({time_bucket_sql(-window_micros)}, {time_bucket_sql(window_micros)})) AS period",
        )
    )
    matches_df = containment_join(
        units_df,
        plants_df,
        replace(MATCH_RULE, equal=[*MATCH_RULE.equal, "lane", "period"]),
        how="inner",
    )
    return matches_df.where(
        f"abs(moment - other_moment) <= {window_micros}"
    ).selectExpr(
        "change_id AS entso_change_id",
        "other_change_id AS gppd_change_id",
        "record_id AS entso_unit_id",
        "other_record_id AS gppd_plant_id",
    )


def build_canonical_names_job(
    changes_df: DataFrame, anchor_df: DataFrame, job_dir: str
) -> StreamJob:
    """Build a job that appends incoming plant records to the `names` table, renamed to the last similar anchor name."""
    name_index = NameIndex(
        anchor_df.groupBy("plant_name").agg(expr("max(pos) AS pos")),
        "plant_name",
        "right",
    )
    names_table = BatchTable(
        changes_df.sparkSession,
        f"{job_dir}/names",
        "change_id bigint, gppd_plant_id string, original_name string, plant_name string, score int",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches_df = find_latest_pairs(
            batch_df.select("plant_name").distinct(), name_index, "pos"
        )
        joined_df = lookup_join(
            deduplicate_changes(batch_df, names_table, batch_id),
            matches_df,
            ["plant_name"],
        )
        canonical_name_sql = "coalesce(other_plant_name, plant_name) AS plant_name"
        names_table.write(
            batch_id,
            joined_df.selectExpr(
                "* EXCEPT (plant_name)",
                "plant_name AS original_name",
                canonical_name_sql,
            ),
        )

    return StreamJob(
        changes_df.where("NOT is_delete"), job_dir, process_batch, names_table.read
    )


def _read_feed(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    return read_stream(spark, table_path(data_dir, layout), layout)


def stream_link_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Link each available unit record against the two stored target registries exactly once."""
    linker = plant_linker(load_targets(spark, data_dir))
    job_dir = output or scratch_path(spark, "arrivals")
    return build_arrival_links_job(
        _read_feed(spark, data_dir, ENTSO_CHANGES), linker, job_dir
    ).catch_up()


def stream_crosswalk_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all available unit changes to the live crosswalk and return it."""
    job_dir = output or scratch_path(spark, "live-crosswalk")
    return build_live_crosswalk_job(
        _read_feed(spark, data_dir, ENTSO_CHANGES),
        Plants.load(spark, data_dir),
        job_dir,
    ).catch_up()


def stream_daily_unmatched(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all available unit records and return the unmatched counts per day and country."""
    linker = plant_linker(load_targets(spark, data_dir))
    job_dir = output or scratch_path(spark, "daily-unmatched")
    return build_daily_unmatched_job(
        _read_feed(spark, data_dir, ENTSO_CHANGES), linker, job_dir
    ).catch_up()


def stream_pair_units_with_plants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the two change feeds to link new units to plants announced within `PAIRING_WINDOW` of them."""
    feeds = (
        _read_feed(spark, data_dir, layout) for layout in (ENTSO_CHANGES, GPPD_CHANGES)
    )
    return build_unit_plant_pairs_job(
        *feeds, output or scratch_path(spark, "feed-pairs")
    ).catch_up()


def stream_canonicalize_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all available plant records with their names canonicalized to the anchor registry's spelling."""
    job_dir = output or scratch_path(spark, "canonical-names")
    return build_canonical_names_job(
        _read_feed(spark, data_dir, GPPD_CHANGES),
        read_table(spark, data_dir, ENTSO),
        job_dir,
    ).catch_up()
