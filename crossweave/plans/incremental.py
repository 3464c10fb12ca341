"""Incrementally update stored registries and crosswalks from change feeds.

Each job stores its tables in a directory. The first run seeds them from the registries; every run
applies only the changes that are newer than the stored records.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from crossweave.operators.changes import (
    VERSION_COLUMNS,
    get_active_records,
    get_newer_changes,
    with_initial_version,
)
from crossweave.operators.containment import match_pairs
from crossweave.operators.joins import lookup_join
from crossweave.operators.linkage import Linker
from crossweave.operators.ordered import BlockedWindow
from crossweave.operators.ranking import keep_last
from crossweave.plans.plants import (
    BRIDGE_KEY,
    CROSSWALK_COLUMNS,
    MATCH_RULE,
    TARGET_IDS,
    Plants,
    load_registry,
    plant_linker,
)
from crossweave.scratch import materialize, measure, scratch_path, run_concurrently
from crossweave.sources.stored import KeyedTable, replace_table
from crossweave.sources.tables import ENTSO, ENTSO_CHANGES, GPPD_CHANGES, read_table

UNIT_KEY = "entso_unit_id"
# Added to `change_id` so that appended rows sort after every 64-bit position.
_APPENDED_POS_OFFSET = f"{2**64}BD"
_IS_REGISTRY_ROW = f"pos < {2**63}BD"


def merge_unit_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed of inserts, updates and deletes into the stored anchor and return its active records."""
    output = output or scratch_path(spark, "anchor")
    changes = read_table(spark, data_dir, ENTSO_CHANGES)
    units = KeyedTable(spark, f"{output}/units", [UNIT_KEY])
    units.seed(
        lambda: with_initial_version(
            load_registry(spark, data_dir, ENTSO).deduplicated().rows.drop("pos")
        )
    )
    KeyedTable(spark, f"{output}/without_id", ["change_id"]).upsert(
        changes.where(f"{UNIT_KEY} IS NULL").distinct()
    )
    units.upsert(get_newer_changes(changes.drop("received_at"), units.read(), UNIT_KEY))
    return get_active_records(units.read())


def get_or_create_crosswalk(plants: Plants, path: str, linker: Linker) -> KeyedTable:
    """Return the crosswalk table at `path`, seeding it with a full linkage run if it does not exist."""
    table = KeyedTable(plants.entso.rows.sparkSession, path, [UNIT_KEY])
    table.seed(
        lambda: with_initial_version(
            linker.link(plants.units).select(CROSSWALK_COLUMNS)
        )
    )
    return table


def link_newer_changes(
    changes: DataFrame, stored: DataFrame, linker: Linker
) -> DataFrame:
    """Return the crosswalk rows and tombstones to upsert for the changes that are newer than `stored`."""
    newer_changes = materialize(
        get_newer_changes(
            changes.select(UNIT_KEY, *MATCH_RULE.columns, *VERSION_COLUMNS),
            stored,
            UNIT_KEY,
        )
    )
    id_exprs = (f"IF(is_delete, NULL, {name}) AS {name}" for name in TARGET_IDS)
    return linker.link(newer_changes).selectExpr(UNIT_KEY, *id_exprs, *VERSION_COLUMNS)


def relink_changed_units(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Relink only the changed units, upsert them into the stored crosswalk, and return the diff."""
    output = output or scratch_path(spark, "relinked")
    plants = Plants.load(spark, data_dir)
    linker = plant_linker(plants.targets)
    crosswalk = get_or_create_crosswalk(plants, f"{output}/crosswalk", linker)
    stored = crosswalk.read()
    updates = measure(
        link_newer_changes(read_table(spark, data_dir, ENTSO_CHANGES), stored, linker)
    )
    diff = materialize(_diff_crosswalk(stored, updates.rows))
    if updates.count:
        # Write the diff first: a restart cannot recompute it once the crosswalk has been updated.
        replace_table(diff, f"{output}/last_difference")
        crosswalk.upsert(updates.rows)
    return diff


def _diff_crosswalk(stored: DataFrame, updates: DataFrame) -> DataFrame:
    def select_ids(df: DataFrame, side: str) -> DataFrame:
        return df.selectExpr(
            UNIT_KEY, f"IF(is_delete, NULL, struct({', '.join(TARGET_IDS)})) AS {side}"
        )

    return (
        select_ids(updates, "new")
        .join(select_ids(stored, "old"), UNIT_KEY, "left")
        .where("NOT old <=> new")
        .selectExpr(
            UNIT_KEY,
            "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS effect",
            *(
                f"{side}.{name} AS {side}_{name}"
                for side in ("old", "new")
                for name in TARGET_IDS
            ),
        )
    )


def relink_after_plant_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the gppd change feed to a stored copy of gppd and relink the units it may affect.

    Returns the full stored crosswalk, with `changed` flagging units whose links changed in this run.
    A run that resumes an interrupted one also reports the interrupted run's changes.
    """
    output = output or scratch_path(spark, "relinked")
    plants = Plants.load(spark, data_dir)
    crosswalk = KeyedTable(spark, f"{output}/crosswalk", [UNIT_KEY])
    gppd = KeyedTable(spark, f"{output}/gppd", ["gppd_plant_id"])
    columns = [*CROSSWALK_COLUMNS, *MATCH_RULE.columns]
    ids_sql = f"array({', '.join(TARGET_IDS)})"
    run_concurrently(
        spark,
        # `ids_then` is a snapshot of each unit's ids as of the gppd table version in `version`.
        lambda: crosswalk.seed(
            lambda: plants.link().selectExpr(
                *columns, f"{ids_sql} AS ids_then", "0 AS version"
            )
        ),
        lambda: gppd.seed(
            lambda: with_initial_version(
                plants.gppd.rows.withColumn("pos", col("pos").cast("decimal(21)"))
            )
        ),
    )

    old_rows = gppd.read()
    newer_changes = get_newer_changes(
        read_table(spark, data_dir, GPPD_CHANGES).drop("received_at"),
        old_rows,
        "gppd_plant_id",
    )
    positions = (
        old_rows.where(_IS_REGISTRY_ROW)
        .groupBy("gppd_plant_id")
        .agg(expr("min(pos) AS pos"))
    )
    changes_with_pos = newer_changes.join(positions, "gppd_plant_id", "left")
    new_rows = materialize(
        changes_with_pos.withColumn(
            "pos", expr(f"coalesce(pos, {_APPENDED_POS_OFFSET} + change_id)")
        )
    )
    unchanged_rows = lookup_join(
        old_rows, new_rows.select("gppd_plant_id"), ["gppd_plant_id"], "anti"
    )
    updated_gppd = plants.gppd.with_rows(
        unchanged_rows.unionByName(new_rows).where("NOT is_delete")
    )

    version = gppd.version()
    previous_ids_sql = f"IF(version = {version}, ids_then, {ids_sql})"
    affected = _find_affected_units(crosswalk.read(), plants, old_rows, new_rows)
    affected = affected.selectExpr(
        UNIT_KEY,
        *MATCH_RULE.columns,
        f"{ids_sql} AS stored_ids",
        f"{previous_ids_sql} AS ids_then",
    )
    targets = [plants.platts, updated_gppd]
    affected, linker = run_concurrently(
        spark, partial(materialize, affected), partial(plant_linker, targets)
    )
    relinked = linker.link(affected).where(f"stored_ids != {ids_sql}")
    # Upsert the registry last: until it commits, a restart still sees the changes as new and reprocesses them.
    crosswalk.upsert(relinked.selectExpr(*columns, "ids_then", f"{version} AS version"))
    gppd.upsert(new_rows)
    return crosswalk.read().selectExpr(
        *CROSSWALK_COLUMNS, f"{ids_sql} != {previous_ids_sql} AS changed"
    )


def _find_affected_units(
    links: DataFrame, plants: Plants, old_rows: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Return units that link to a changed plant, match a new record, or connect to either via the bridge key."""
    changed_ids = new_rows.select("gppd_plant_id")
    new_records = plants.gppd.with_rows(new_rows.where("NOT is_delete"))
    replaced_rows = lookup_join(old_rows, changed_ids, ["gppd_plant_id"], "semi")
    bridge_keys = (
        replaced_rows.select(BRIDGE_KEY)
        .union(new_records.rows.select(BRIDGE_KEY))
        .dropna()
        .distinct()
    )
    bridged_ids = lookup_join(
        plants.platts.identified().rows, bridge_keys, [BRIDGE_KEY], "semi"
    ).select("platts_unit_id")
    new_match_keys = (
        new_records.select(MATCH_RULE.columns).select(MATCH_RULE.columns).distinct()
    )
    matched_keys = match_pairs(
        links.select(MATCH_RULE.columns).distinct(), new_match_keys, MATCH_RULE
    ).select(MATCH_RULE.columns)

    keys_by_reason = {
        "holds": changed_ids,
        "reaches": bridged_ids.distinct(),
        "matches": matched_keys.distinct(),
    }
    for reason, keys_df in keys_by_reason.items():
        links = lookup_join(
            links, keys_df.withColumn(reason, lit(True)), keys_df.columns
        )
    return links.where(" OR ".join(keys_by_reason))


def crosswalk_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each unit's linked ids from its change feed."""
    plants = Plants.load(spark, data_dir)
    columns = [UNIT_KEY, *MATCH_RULE.columns, *VERSION_COLUMNS]
    records = (
        with_initial_version(plants.units)
        .select(columns)
        .union(read_table(spark, data_dir, ENTSO_CHANGES).select(columns))
    )
    window = BlockedWindow([UNIT_KEY], "changed_at")
    states = window.cut(
        keep_last(
            records.where(f"{UNIT_KEY} IS NOT NULL"),
            [UNIT_KEY, "changed_at"],
            ["change_id"],
        )
    )
    linked = plant_linker(plants.targets).link(states)
    ids_sql = f"IF(is_delete, NULL, struct({', '.join(TARGET_IDS)})) AS ids"
    linked = materialize(
        linked.selectExpr(UNIT_KEY, "changed_at", window.block, ids_sql)
    )

    transitions = materialize(
        window.previous(linked, "ids", "before")
        .where("NOT ids <=> before")
        .drop("before")
    )
    periods = materialize(
        window.reversed()
        .previous(transitions, "changed_at", "valid_to")
        .where("ids IS NOT NULL")
    )
    history = window.running(periods, "sum", "1", "version_no").selectExpr(
        UNIT_KEY,
        "int(version_no) AS version_no",
        "changed_at AS valid_from",
        "valid_to",
        "ids.*",
    )
    return replace_table(history, output or scratch_path(spark, "history"))
