"""Jobs for the tables that data stewards maintain manually: link decisions and plant name aliases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crossweave.operators.bridge import Bridge
from crossweave.operators.chains import resolve_chains
from crossweave.operators.joins import lookup_join, spread_join
from crossweave.operators.ranking import keep_last
from crossweave.operators.registry import Registry, explode_registries, union_registries
from crossweave.operators.rulings import link_under_rulings
from crossweave.operators.values import fill_missing
from crossweave.plans.plants import (
    BRIDGE_KEY,
    CROSSWALK_COLUMNS,
    MATCH_RULE,
    TARGET_IDS,
    Plants,
    load_bridge,
    load_targets,
    apply_plant_renames,
)
from crossweave.scratch import materialize
from crossweave.sources.tables import MANUAL_LINKS, NAME_ALIASES, read_table


def _load_confirmed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MANUAL_LINKS).where("NOT is_veto")


def _load_latest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    aliases = read_table(spark, data_dir, NAME_ALIASES).dropna()
    return keep_last(aliases, ["old_name"], ["alias_id"]).selectExpr(
        "old_name AS old", "new_name AS new"
    )


def backfill_manual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the missing id of manual links that reference only one target, using the bridge key."""
    ids_expr = f"array({', '.join(TARGET_IDS)})"
    links = _load_confirmed_links(spark, data_dir).selectExpr(
        "link_id", *CROSSWALK_COLUMNS, f"{ids_expr} AS given"
    )
    filled = load_bridge(spark, data_dir).backfill(links)
    return filled.selectExpr(
        "link_id", *CROSSWALK_COLUMNS, f"given != {ids_expr} AS was_filled"
    )


def fill_missing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null ids in the crosswalk from the latest manual links. Computed ids are never overwritten."""
    latest_id_exprs = (
        f"max_by({column}, IF({column} IS NULL, NULL, struct(decided_at, link_id))) AS {column}"
        for column in TARGET_IDS
    )
    confirmed_links = _load_confirmed_links(spark, data_dir).where(
        "entso_unit_id IS NOT NULL"
    )
    fallback = confirmed_links.groupBy("entso_unit_id").agg(*map(expr, latest_id_exprs))
    return fill_missing(
        Plants.load(spark, data_dir).link().select(CROSSWALK_COLUMNS),
        fallback,
        ["entso_unit_id"],
        TARGET_IDS,
    )


def link_with_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crosswalk with manual overrides: confirmed links take precedence and vetoed links are excluded."""
    plants = Plants.load(spark, data_dir)
    decisions = read_table(spark, data_dir, MANUAL_LINKS)
    bridge = Bridge(*plants.targets, BRIDGE_KEY)
    return link_under_rulings(
        plants.entso, bridge, MATCH_RULE, decisions, order_by=["decided_at", "link_id"]
    )


def check_manual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate manual links, reporting missing or unknown ids and conflicts with the bridge key or a veto."""
    plants = Plants.load(spark, data_dir)
    decisions = read_table(spark, data_dir, MANUAL_LINKS)
    links = decisions.where("NOT is_veto")
    record_key = ["registry", "record_id"]

    def explode_target_ids(df: DataFrame) -> DataFrame:
        return explode_registries(df, plants.targets, record_id="{id}").where(
            "record_id IS NOT NULL"
        )

    referenced_rows = lookup_join(
        union_registries(plants.targets, [BRIDGE_KEY]),
        explode_target_ids(links).select(record_key).distinct(),
        record_key,
        "semi",
    )
    bridge_keys = materialize(referenced_rows.drop("pos").distinct())

    def get_bridge_keys(target: Registry) -> DataFrame:
        return bridge_keys.where(f"registry = '{target.name}'").selectExpr(
            f"record_id AS {target.id}", BRIDGE_KEY
        )

    links_with_known_ids = links
    for target in plants.targets:
        links_with_known_ids = lookup_join(
            links_with_known_ids,
            get_bridge_keys(target).select(target.id).distinct(),
            [target.id],
            "semi",
        )
    bridged_pairs = (
        spread_join(
            links.select(TARGET_IDS).dropna().distinct(),
            get_bridge_keys(plants.platts),
            [plants.platts.id],
        )
        .join(get_bridge_keys(plants.gppd), [plants.gppd.id, BRIDGE_KEY], "semi")
        .select(TARGET_IDS)
        .distinct()
    )
    unit_ids = plants.entso.identified().rows.select("entso_unit_id").distinct()
    decision_key = ["entso_unit_id", *record_key]
    vetoes = (
        explode_target_ids(decisions.where("is_veto AND entso_unit_id IS NOT NULL"))
        .select(decision_key)
        .distinct()
    )
    violations = {
        "'unknown_unit'": lookup_join(links, unit_ids, ["entso_unit_id"], "anti"),
        "'no_target'": links.where(f"coalesce({', '.join(TARGET_IDS)}) IS NULL"),
        "concat('unknown_', registry)": lookup_join(
            explode_target_ids(links),
            bridge_keys.select(record_key).distinct(),
            record_key,
            "anti",
        ),
        "'not_bridged'": lookup_join(
            links_with_known_ids, bridged_pairs, TARGET_IDS, "anti"
        ),
        "'vetoed'": lookup_join(explode_target_ids(links), vetoes, decision_key, "semi")
        .select("link_id")
        .distinct(),
    }
    labelled_violations = (
        df.selectExpr("link_id", f"{problem_expr} AS problem")
        for problem_expr, df in violations.items()
    )
    return reduce(DataFrame.union, labelled_violations)


def rewrite_plant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the name aliases once to each target row's plant name, without following alias chains."""
    return apply_plant_renames(
        load_targets(spark, data_dir), _load_latest_aliases(spark, data_dir)
    )


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias transitively to the current name, and flag chains that lead into a cycle."""
    return resolve_chains(_load_latest_aliases(spark, data_dir)).selectExpr(
        "old AS old_name", "final AS final_name", "int(steps) AS n_renames", "endless"
    )
