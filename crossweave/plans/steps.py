"""Individual steps of the linkage job, exposed for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crossweave.functions.overlap import contains_either
from crossweave.operators import containment, reports
from crossweave.operators.containment import MatchRule, match_pairs
from crossweave.operators.linkage import link
from crossweave.operators.ranking import keep_first
from crossweave.operators.registry import union_registries
from crossweave.plans.plants import (
    BRIDGE_KEY,
    MATCH_RULE,
    TARGET_IDS,
    Plants,
    load_bridge,
    load_registry,
    load_targets,
)
from crossweave.scratch import scratch_path
from crossweave.sources.csv_tables import read_csv, write_csv
from crossweave.sources.tables import ENTSO, GPPD, REVIEW_PAIRS, read_table


def count_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each registry."""
    return reports.source_counts(Plants.load(spark, data_dir).all)


def keep_first_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the anchor registry by unit id, keeping the first row with all its columns."""
    return load_registry(spark, data_dir, ENTSO).deduplicated().rows


def keep_first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate both target registries by id, keeping the first row and the columns used for linking."""
    target_rows = union_registries(
        load_targets(spark, data_dir), [*MATCH_RULE.columns, BRIDGE_KEY]
    )
    return keep_first(target_rows, ["record_id", "registry"], ["pos"]).select(
        target_rows.columns
    )


def with_rule_conditions(pairs: DataFrame) -> DataFrame:
    """Add a boolean column to the labelled pairs for each of the match rule's three conditions."""
    return pairs.withColumns(
        {
            "name_overlaps": contains_either("entso_name", "gppd_name"),
            "country_overlaps": contains_either("entso_country", "gppd_country"),
            "fuel_equal": expr("coalesce(entso_fuel = gppd_fuel, false)"),
        }
    )


def explain_match_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which match rule conditions hold for each review pair, and whether the match relies on a wildcard."""
    literal_name_match = contains_either("entso_name", "gppd_name", wildcards=False)
    literal_country_match = contains_either(
        "entso_country", "gppd_country", wildcards=False
    )
    return (
        with_rule_conditions(read_table(spark, data_dir, REVIEW_PAIRS))
        .withColumn("literally", literal_name_match & literal_country_match)
        .selectExpr(
            "pair_id",
            "name_overlaps",
            "country_overlaps",
            "fuel_equal",
            "name_overlaps AND country_overlaps AND fuel_equal AS rule_matches",
            "rule_matches AND NOT literally AS needs_wildcard",
        )
    )


def overlapping_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of anchor and gppd plant names where one contains the other, regardless of country."""
    entso, gppd = (
        read_table(spark, data_dir, layout).select("plant_name").distinct()
        for layout in (ENTSO, GPPD)
    )
    return match_pairs(entso, gppd, MatchRule(overlap=["plant_name"])).toDF(
        "entso_name", "gppd_name"
    )


def matching_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of anchor and target (name, country, fuel) combinations that satisfy the match rule.

    Each pair includes the number of source rows on both sides.
    """
    plants = Plants.load(spark, data_dir)
    n_rows = expr("count(*) AS n_rows")
    anchor_counts = plants.entso.rows.groupBy(MATCH_RULE.columns).agg(n_rows)
    target_counts = (
        union_registries(plants.targets, MATCH_RULE.columns)
        .groupBy("registry", *MATCH_RULE.columns)
        .agg(n_rows)
    )
    return match_pairs(anchor_counts, target_counts, MATCH_RULE).selectExpr(
        "other_registry AS registry",
        *MATCH_RULE.columns,
        "other_plant_name AS target_name",
        "other_country AS target_country",
        "n_rows AS entso_rows",
        "other_n_rows AS target_rows",
    )


def containment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each anchor row to all matching gppd rows, keeping unmatched anchor rows."""
    entso = read_table(spark, data_dir, ENTSO).select(
        "pos", "entso_unit_id", *MATCH_RULE.columns
    )
    gppd = (
        load_registry(spark, data_dir, GPPD).select(MATCH_RULE.columns).drop("registry")
    )
    return containment.containment_join(entso, gppd, MATCH_RULE).selectExpr(
        "pos AS entso_pos",
        "other_pos AS gppd_pos",
        "entso_unit_id",
        "other_record_id AS gppd_plant_id",
    )


def chained_containment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every combination of matching gppd and platts rows for each anchor row."""
    plants = Plants.load(spark, data_dir)
    matches = containment.match_targets(
        plants.entso, [plants.gppd, plants.platts], MATCH_RULE
    )
    return matches.select(
        "entso_pos",
        "gppd_pos",
        "platts_pos",
        "entso_unit_id",
        "gppd_plant_id",
        "platts_unit_id",
    )


def units_with_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of each unit, plus the id of the first gppd plant that it matches directly."""
    entso, gppd = (load_registry(spark, data_dir, layout) for layout in (ENTSO, GPPD))
    return link(entso, [gppd], MATCH_RULE).select(*entso.rows.columns, gppd.id)


def bridge_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join platts rows to gppd rows on the bridge key, the plant key that both registries share."""
    return (
        load_bridge(spark, data_dir)
        .pairs()
        .select("platts_pos", "gppd_pos", BRIDGE_KEY, *TARGET_IDS)
    )


def export_bridge_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the platts-to-gppd crosswalk derived from the bridge key as CSV, and read it back."""
    output = output or scratch_path(spark, "bridge")
    crosswalk = (
        bridge_join(spark, data_dir).select(BRIDGE_KEY, *TARGET_IDS).dropna().distinct()
    )
    write_csv(crosswalk, output)
    return read_csv(spark, output, crosswalk.schema)


def plants_by_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platts unit id with the gppd plant id backfilled from the bridge."""
    return _backfill_ids(spark, data_dir, known="platts")


def units_by_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gppd plant id with the platts unit id backfilled from the bridge."""
    return _backfill_ids(spark, data_dir, known="gppd")


def _backfill_ids(spark: SparkSession, data_dir: str, known: str) -> DataFrame:
    bridge = load_bridge(spark, data_dir)
    source, target = (
        (bridge.left, bridge.right)
        if known == bridge.left.name
        else (bridge.right, bridge.left)
    )
    ids = (
        source.identified()
        .rows.selectExpr(source.id, f"string(NULL) AS {target.id}")
        .distinct()
    )
    return bridge.backfill(ids)


def unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each unit and target registry in which the linkage job found no id."""
    plants = Plants.load(spark, data_dir)
    return reports.unmatched(plants.link(), plants.targets).select(
        "registry", *plants.entso.rows.columns
    )


def count_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the units that the linkage job leaves unmatched in each target registry."""
    plants = Plants.load(spark, data_dir)
    return reports.unmatched_counts(plants.link(), plants.targets)
