"""Audit reports on crosswalk provenance, coverage and accuracy."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crossweave.functions.sql import other
from crossweave.operators.containment import match_pairs
from crossweave.operators.joins import lookup_join, spread_join
from crossweave.operators.linkage import link
from crossweave.operators.ranking import keep_first, top_k
from crossweave.operators.registry import explode_registries, union_registries
from crossweave.operators.reports import unmatched, with_blank_row
from crossweave.operators.scoring import score_pairs
from crossweave.plans.plants import (
    BRIDGE_KEY,
    COUNTRY_RULE,
    CROSSWALK_COLUMNS,
    MATCH_RULE,
    Plants,
)
from crossweave.scratch import materialize, run_concurrently
from crossweave.sources.tables import REVIEW_PAIRS, read_table

SAMPLE_SIZE = 10
SAMPLE_SEED = 42


def _with_link_methods(plants: Plants) -> DataFrame:
    method_exprs = (
        f"""CASE WHEN {target.name}_direct IS NOT NULL THEN 'direct' WHEN {target.id} IS NOT NULL THEN 'bridge'
            ELSE 'none' END AS {target.name}_method"""
        for target in plants.targets
    )
    return plants.link().selectExpr("*", *method_exprs)


def link_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the method that produced each link and its number of candidate matches."""
    links = _with_link_methods(Plants.load(spark, data_dir))
    return links.select(
        *CROSSWALK_COLUMNS,
        "platts_method",
        "gppd_method",
        "platts_matches",
        "gppd_matches",
    )


def unmatched_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched units for each target, with the first match condition they failed."""
    plants = Plants.load(spark, data_dir)
    anchor = plants.entso.with_rows(
        plants.entso.rows.select("pos", "entso_unit_id", *MATCH_RULE.columns)
    )
    links = replace(plants, entso=anchor).link()
    unmatched_df = materialize(
        unmatched(links, plants.targets).select(
            "entso_unit_id", "registry", *MATCH_RULE.columns
        )
    )
    unit_keys = unmatched_df.select(MATCH_RULE.columns).dropna().distinct()
    target_keys = (
        union_registries(plants.targets, MATCH_RULE.columns)
        .select("registry", *MATCH_RULE.columns)
        .distinct()
    )
    country_dfs = (
        unit_keys.select("country").distinct(),
        target_keys.select("registry", "country").distinct(),
    )
    country_pairs, name_pairs = run_concurrently(
        spark,
        lambda: match_pairs(*country_dfs, COUNTRY_RULE),
        lambda: match_pairs(unit_keys, target_keys, replace(MATCH_RULE, equal=())),
    )
    countries = country_pairs.selectExpr(
        "other_registry AS registry", "country", "true AS country_known"
    ).distinct()
    names = name_pairs.groupBy(
        expr("other_registry AS registry"), *MATCH_RULE.columns
    ).agg(expr("bool_or(unit_fuel <=> other_unit_fuel) AS fuel_known"))
    return lookup_join(
        lookup_join(unmatched_df, countries, ["registry", "country"]),
        names,
        ["registry", *MATCH_RULE.columns],
    ).selectExpr(
        *unmatched_df.columns,
        """CASE WHEN plant_name IS NULL OR country IS NULL OR unit_fuel IS NULL THEN 'missing_field'
                WHEN country_known IS NULL THEN 'unknown_country'
                WHEN fuel_known IS NULL THEN 'unknown_name'
                WHEN NOT fuel_known THEN 'other_fuel'
                ELSE 'match_without_id' END AS reason""",
    )


def ambiguous_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units that match multiple distinct plants in a target, where the first match may be wrong."""
    plants = Plants.load(spark, data_dir)
    key_columns = ["registry", *MATCH_RULE.columns]
    plant_records = union_registries(
        [replace(plants.platts, id=BRIDGE_KEY).identified(), plants.gppd.identified()],
        MATCH_RULE.columns,
    )
    candidates = materialize(
        plant_records.groupBy(*key_columns, "record_id").agg(expr("min(pos) AS pos"))
    )
    unit_keys = plants.entso.rows.select(MATCH_RULE.columns).distinct()
    pairs = materialize(
        match_pairs(unit_keys, candidates.select(key_columns).distinct(), MATCH_RULE)
    )
    ambiguous_keys = (
        spread_join(
            pairs,
            candidates.toDF(*map(other, candidates.columns)),
            [*map(other, key_columns)],
        )
        .groupBy(
            *MATCH_RULE.columns,
            expr("other_registry AS registry"),
            expr("other_record_id AS plant"),
        )
        .agg(expr("min(other_pos) AS pos"))
        .groupBy(key_columns)
        .agg(
            expr("count(*) AS n_plants"),
            expr("sort_array(collect_list(struct(pos, plant))).plant AS plant_ids"),
        )
        .where("n_plants > 1")
    )
    ambiguous_units = lookup_join(
        plants.units, ambiguous_keys, MATCH_RULE.columns, "inner"
    )
    return ambiguous_units.select("entso_unit_id", "registry", "n_plants", "plant_ids")


def bridge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units whose two direct matches disagree on the bridge key shared by the targets."""
    plants = Plants.load(spark, data_dir)
    direct_links = link(plants.entso, plants.targets, MATCH_RULE, carry=[BRIDGE_KEY])
    key_exprs = (
        f"{target.name}_{BRIDGE_KEY} AS key_in_{target.name}"
        for target in plants.targets
    )
    return direct_links.selectExpr(*CROSSWALK_COLUMNS, *key_exprs).where(
        "key_in_platts != key_in_gppd"
    )


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate linked unit counts and capacity (MW) by country and fuel, by country, and overall."""
    units = (
        Plants.load(spark, data_dir)
        .link()
        .selectExpr(
            "country",
            "unit_fuel",
            "unit_capacity",
            "platts_unit_id IS NOT NULL AS in_platts",
            "gppd_plant_id IS NOT NULL AS in_gppd",
        )
    )
    return (
        with_blank_row(units)
        .rollup("country", "unit_fuel")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'country_fuel' WHEN 1 THEN 'country' ELSE 'total' END AS grain"
            ),
            expr("count(in_platts) AS n_units"),
            expr("count_if(in_platts) AS with_platts"),
            expr("count_if(in_gppd) AS with_gppd"),
            expr("count_if(in_platts AND in_gppd) AS with_both"),
            expr("coalesce(sum(unit_capacity), 0) AS capacity_mw"),
            expr(
                "coalesce(sum(IF(in_platts AND in_gppd, unit_capacity, NULL)), 0) AS linked_capacity_mw"
            ),
        )
        .where("n_units > 0 OR grain = 'total'")
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def unlinked_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target records in the anchor's countries that no unit links to."""
    plants = Plants.load(spark, data_dir)
    target_rows = union_registries(
        [target.identified() for target in plants.targets], MATCH_RULE.columns
    )
    country_dfs = (
        df.select("country").distinct() for df in (target_rows, plants.entso.rows)
    )
    countries, links = run_concurrently(
        spark, lambda: match_pairs(*country_dfs, COUNTRY_RULE), plants.link
    )
    record_key = ["record_id", "registry"]
    linked_ids = (
        explode_registries(links, plants.targets, record_id="{id}")
        .select(record_key)
        .distinct()
    )
    in_scope = lookup_join(
        keep_first(target_rows, record_key, ["pos"]),
        countries.select("country").distinct(),
        ["country"],
        "semi",
    )
    return lookup_join(in_scope, linked_ids, record_key, "anti").selectExpr(
        "registry",
        "record_id AS target_id",
        "plant_name",
        "country",
        "unit_fuel AS fuel",
    )


def capacity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each linked gppd plant's capacity with the sum of its units to detect wrong or missing links."""
    plants = Plants.load(spark, data_dir)
    linked_capacity = (
        plants.link()
        .where("gppd_plant_id IS NOT NULL")
        .groupBy("gppd_plant_id")
        .agg(expr("count(*) AS n_units"), expr("sum(unit_capacity) AS units_mw"))
    )
    reported_capacity = plants.gppd.rows.groupBy("gppd_plant_id").agg(
        expr("min_by(plant_capacity, pos) AS plant_mw")
    )
    ratio_expr = "IF(plant_mw > 0, units_mw / plant_mw, NULL) AS capacity_ratio"
    return linked_capacity.join(reported_capacity, "gppd_plant_id").selectExpr(
        "*", ratio_expr
    )


def crosswalk_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the gppd links against the labelled pairs, before and after bridging."""
    units = Plants.load(spark, data_dir).link()
    links = units.selectExpr(
        "entso_unit_id", "gppd_direct AS direct", "gppd_plant_id AS final"
    )
    labelled = (
        read_table(spark, data_dir, REVIEW_PAIRS)
        .select("entso_unit_id", "gppd_plant_id", "is_match")
        .dropna()
    )

    def confusion_matrix_sql(phase: str) -> str:
        predicted = f"({phase} <=> gppd_plant_id)"
        return f"""struct('{phase}' AS phase,
            count_if({predicted} AND is_match) AS true_pos,
            count_if({predicted} AND NOT is_match) AS false_pos,
            count_if(NOT {predicted} AND is_match) AS false_neg,
            count_if(NOT {predicted} AND NOT is_match) AS true_neg)"""

    return (
        lookup_join(labelled, links, ["entso_unit_id"])
        .selectExpr(
            f"inline(array({confusion_matrix_sql('direct')}, {confusion_matrix_sql('final')}))"
        )
        .selectExpr(
            "*",
            "try_divide(true_pos, true_pos + false_pos) AS link_precision",
            "try_divide(true_pos, true_pos + false_neg) AS link_recall",
        )
    )


def score_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against the labelled pairs at each name score cutoff from 0 to 100."""
    labelled = read_table(spark, data_dir, REVIEW_PAIRS).where("is_match IS NOT NULL")
    scored = score_pairs(labelled, "entso_name", "gppd_name").select(
        "score", "is_match"
    )
    return (
        with_blank_row(scored)
        .groupBy("score")
        .agg(expr("count(is_match) AS pairs"), expr("count_if(is_match) AS matches"))
        .selectExpr("*", "explode(sequence(0, 100)) AS cutoff")
        .groupBy("cutoff")
        .agg(
            expr("sum(IF(score >= cutoff, pairs, 0)) AS n_accepted"),
            expr("sum(IF(score >= cutoff, matches, 0)) AS true_pos"),
            expr("sum(matches) AS all_matches"),
        )
        .selectExpr(
            "* EXCEPT (all_matches)",
            "try_divide(true_pos, n_accepted) AS link_precision",
            "try_divide(true_pos, all_matches) AS link_recall",
        )
    )


def sample_links_for_review(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Draw a stratified sample of up to `size` units per country and link method, with weights, for manual review.

    Units are ranked by a hash of their id and the seed, so the sample is independent of partitioning and row order.
    """
    strata_columns = ["country", "gppd_method"]
    units = materialize(
        _with_link_methods(Plants.load(spark, data_dir)).select(
            "entso_unit_id", *strata_columns, "gppd_plant_id"
        )
    )
    sample = top_k(
        units,
        strata_columns,
        [expr(f"xxhash64({seed}L, entso_unit_id)"), "entso_unit_id"],
        size,
    )
    with_counts = lookup_join(
        sample, units.groupBy(strata_columns).count(), strata_columns
    )
    return with_counts.selectExpr(
        *units.columns, f"count / least(count, {size}) AS sample_weight"
    )
