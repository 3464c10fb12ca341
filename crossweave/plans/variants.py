"""Alternative linkage strategies, and jobs that refine and publish the links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crossweave.functions.sql import other
from crossweave.functions.text import strip_accents
from crossweave.operators.containment import MatchRule, match_pairs, pairs_by_key
from crossweave.operators.joins import lookup_join, spread_join
from crossweave.operators.nearest import nearby_values
from crossweave.operators.ranking import keep_first, keep_last
from crossweave.operators.registry import Registry, union_registries
from crossweave.operators.values import fill_missing, rewrite_values
from crossweave.operators.words import split_names
from crossweave.plans.plants import (
    BRIDGE_KEY,
    CROSSWALK_COLUMNS,
    MATCH_RULE,
    TARGET_IDS,
    Plants,
    load_registry,
    load_targets,
)
from crossweave.scratch import materialize, scratch_path, run_concurrently
from crossweave.sources.stored import replace_table
from crossweave.sources.tables import ENTSO, GPPD, SPELLINGS, read_table


def link_without_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crosswalk with accent-insensitive matching, for registries that write accents inconsistently."""

    def normalize_accents(registry: Registry) -> DataFrame:
        columns = [registry.own(name) for name in MATCH_RULE.overlap]
        return registry.rows.withColumns(
            {name: strip_accents(name) for name in columns}
        )

    return (
        Plants.load(spark, data_dir)
        .transformed(normalize_accents)
        .link()
        .select(CROSSWALK_COLUMNS)
    )


def _load_with_preferred_spellings(spark: SparkSession, data_dir: str) -> Plants:
    all_spellings = read_table(spark, data_dir, SPELLINGS).dropna(
        subset=["spelling", "preferred"]
    )
    latest_spellings = keep_last(all_spellings, ["topic", "spelling"], ["spelling_id"])
    spellings = materialize(
        latest_spellings.selectExpr("topic", "spelling AS old", "preferred AS new")
    )

    def normalize_spellings(registry: Registry) -> DataFrame:
        rows = rewrite_values(
            registry.rows, registry.own("country"), spellings.where("topic = 'country'")
        )
        return rewrite_values(
            rows, registry.own("unit_fuel"), spellings.where("topic = 'fuel'")
        )

    return Plants.load(spark, data_dir).transformed(normalize_spellings)


def preferred_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the three registries with country and fuel normalized to the preferred spelling."""
    return union_registries(
        _load_with_preferred_spellings(spark, data_dir).all, ["country", "unit_fuel"]
    )


def link_with_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crosswalk after normalizing country and fuel spellings, so that synonyms match."""
    links = _load_with_preferred_spellings(spark, data_dir).link()
    return links.select("entso_unit_id", "country", "unit_fuel", *TARGET_IDS)


def link_on_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link units to gppd plants on the distinctive words in their names, ignoring common words and word order."""
    registries = [load_registry(spark, data_dir, layout) for layout in (ENTSO, GPPD)]
    signatures = materialize(
        split_names(union_registries(registries, ["plant_name"]), "plant_name").drop(
            "common_words"
        )
    )
    entso, gppd = (
        registry.with_rows(lookup_join(registry.rows, signatures, ["plant_name"]))
        for registry in registries
    )
    rule = MatchRule(overlap=["country"], equal=["signature", "unit_fuel"])
    units, plants = run_concurrently(
        spark,
        lambda: materialize(entso.deduplicated().select(rule.columns)),
        lambda: materialize(
            keep_first(gppd.select(rule.columns), rule.columns, ["pos"])
        ),
    )
    pairs = pairs_by_key(units.select(rule.columns).distinct(), plants, rule)
    first_matches = pairs.groupBy(rule.columns).agg(
        expr("min_by(other_record_id, other_pos) AS gppd_plant_id")
    )
    return lookup_join(units, first_matches, rule.columns).selectExpr(
        "record_id AS entso_unit_id", "signature", "gppd_plant_id"
    )


def link_unit_by_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each linked unit, select the unit of its platts plant that best matches on fuel, then capacity."""
    plants = Plants.load(spark, data_dir)
    platts = plants.platts.identified()
    platts_lookup = platts.deduplicated().rows.selectExpr(
        "platts_unit_id", BRIDGE_KEY, "unit_capacity AS first_capacity"
    )
    links = plants.link().select(
        "entso_unit_id", "platts_unit_id", "unit_fuel", "unit_capacity"
    )
    units = materialize(lookup_join(links, platts_lookup, ["platts_unit_id"], "inner"))
    query_columns = [BRIDGE_KEY, "unit_fuel", "unit_capacity"]
    closest_units = _find_closest_units(
        units.where(f"{BRIDGE_KEY} IS NOT NULL").select(query_columns).distinct(),
        platts.rows,
    )
    return lookup_join(units, closest_units, query_columns).selectExpr(
        "entso_unit_id",
        "platts_unit_id AS first_unit_id",
        "coalesce(closest_id, platts_unit_id) AS best_unit_id",
        "IF(closest_id IS NULL, abs(unit_capacity - first_capacity), gap) AS capacity_gap",
    )


def _find_closest_units(queries: DataFrame, platts: DataFrame) -> DataFrame:
    """For each plant key, fuel and capacity, return that plant's closest unit (`closest_id`) and its capacity `gap`.

    Candidates come from four searches, in priority order: same fuel by nearest capacity, same fuel, any fuel
    by nearest capacity, and any unit. Columns that a search ignores are set to a constant for all its rows.
    """
    searches_expr = """stack(4, 0, unit_fuel, unit_capacity, 1, unit_fuel, 0D, 2, '', unit_capacity, 3, '', 0D)
                  AS (search, fuel, capacity)"""
    group_keys = [BRIDGE_KEY, "search", "fuel"]
    plant_units = lookup_join(
        platts, queries.select(BRIDGE_KEY).distinct(), [BRIDGE_KEY], "semi"
    )
    candidates = plant_units.selectExpr(
        BRIDGE_KEY, "pos", "platts_unit_id AS id", searches_expr
    ).dropna()
    candidates = keep_first(candidates, [*group_keys, "capacity"], ["pos"])
    neighbours = nearby_values(
        queries.selectExpr("*", searches_expr), candidates, group_keys, "capacity"
    )
    best_matches = keep_first(
        neighbours, queries.columns, ["search", "gap", "other_pos"]
    )
    return best_matches.selectExpr(
        *queries.columns,
        "other_id AS closest_id",
        "IF(search IN (0, 2), gap, NULL) AS gap",
    )


def spread_links_within_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each missing gppd plant id with the most frequent one among units with the same plant name and country."""
    group_keys = ["plant_name", "country"]
    units = materialize(
        Plants.load(spark, data_dir)
        .link()
        .select("entso_unit_id", "gppd_plant_id", *group_keys)
    )
    votes = (
        units.groupBy(*group_keys, "gppd_plant_id")
        .agg(expr("-count(*) AS fewer_votes"))
        .dropna()
    )
    most_frequent_ids = keep_first(votes, group_keys, ["fewer_votes", "gppd_plant_id"])
    filled = fill_missing(
        units.selectExpr("*", "gppd_plant_id AS own_id"),
        most_frequent_ids,
        group_keys,
        ["gppd_plant_id"],
    )
    return filled.selectExpr(
        "entso_unit_id", "gppd_plant_id", "NOT gppd_plant_id <=> own_id AS inherited"
    )


def repair_bridge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a bridge key for each gppd row whose key is missing or unknown, by matching it to platts."""
    platts, gppd = load_targets(spark, data_dir)
    keyed_rows = platts.rows.where(f"{BRIDGE_KEY} IS NOT NULL")
    plants = materialize(
        keyed_rows.groupBy(BRIDGE_KEY, *MATCH_RULE.columns).agg(expr("min(pos) AS pos"))
    )
    gppd_rows = gppd.select([*MATCH_RULE.columns, BRIDGE_KEY])
    orphan_rows = materialize(
        lookup_join(
            gppd_rows, plants.select(BRIDGE_KEY).distinct(), [BRIDGE_KEY], "anti"
        )
    )

    # Pre-aggregate counts for keys with a single description; only the other keys can match twice and need a distinct count.
    repeated_keys = (
        plants.groupBy(BRIDGE_KEY, *MATCH_RULE.equal).count().where("count > 1")
    )
    key_groups = materialize(
        lookup_join(plants, repeated_keys, [BRIDGE_KEY, *MATCH_RULE.equal])
        .groupBy(
            *MATCH_RULE.columns,
            expr(f"IF(count IS NULL, NULL, {BRIDGE_KEY}) AS shared_key"),
        )
        .agg(
            expr("count_if(count IS NULL) AS sole_keys"),
            expr(f"min(struct(pos, {BRIDGE_KEY})) AS first"),
        )
    )
    pairs = materialize(
        match_pairs(
            *(
                df.select(MATCH_RULE.columns).distinct()
                for df in (orphan_rows, key_groups)
            ),
            MATCH_RULE,
        )
    )
    key_groups = key_groups.withColumnsRenamed(
        {name: other(name) for name in MATCH_RULE.columns}
    )
    proposals = (
        spread_join(pairs, key_groups, [*map(other, MATCH_RULE.columns)])
        .groupBy(MATCH_RULE.columns)
        .agg(
            expr("min(first) AS first"),
            expr("sum(sole_keys) + count(DISTINCT shared_key) AS n_keys"),
        )
    )
    return lookup_join(orphan_rows, proposals, MATCH_RULE.columns).selectExpr(
        "pos",
        "record_id AS gppd_plant_id",
        f"{BRIDGE_KEY} AS old_key",
        f"first.{BRIDGE_KEY} AS proposed_key",
        "coalesce(n_keys, 0) AS n_keys",
    )


def fill_bridge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gppd registry with null bridge keys filled in where matching yields exactly one candidate."""
    unambiguous_keys = (
        repair_bridge_keys(spark, data_dir)
        .where("n_keys = 1")
        .withColumnRenamed("proposed_key", BRIDGE_KEY)
    )
    return fill_missing(
        read_table(spark, data_dir, GPPD), unambiguous_keys, ["pos"], [BRIDGE_KEY]
    )


def merged_unit_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one golden record per unit, merging attributes from the three registries."""
    plants = Plants.load(spark, data_dir)
    records = plants.link()
    for target, extra_columns in (
        (plants.platts, "unit_name, unit_capacity"),
        (plants.gppd, "plant_capacity"),
    ):
        target_rows = target.identified().rows.selectExpr(
            "pos",
            target.id,
            f"struct(plant_name, {BRIDGE_KEY}, {extra_columns}) AS {target.name}",
        )
        records = lookup_join(
            records,
            keep_first(target_rows, [target.id], ["pos"]).drop("pos"),
            [target.id],
        )
    merged = records.selectExpr(
        *CROSSWALK_COLUMNS,
        f"coalesce(platts.{BRIDGE_KEY}, gppd.{BRIDGE_KEY}) AS {BRIDGE_KEY}",
        "plant_name",
        "sort_array(array_except(array(platts.plant_name, gppd.plant_name), array(plant_name, NULL))) AS other_names",
        "country",
        "unit_fuel",
        "coalesce(unit_name, platts.unit_name) AS unit_name",
        "coalesce(unit_capacity, platts.unit_capacity) AS unit_capacity",
        "coalesce(plant_capacity, gppd.plant_capacity) AS plant_capacity",
    )
    return replace_table(merged, output or scratch_path(spark, "unit-records"))
