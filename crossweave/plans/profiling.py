"""Profile the registries before linkage: data quality issues, sources of false matches, and expected cost."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from crossweave.operators.containment import (
    MatchRule,
    containments,
    match_pairs,
    pairs_by_key,
)
from crossweave.operators.joins import lookup_join, spread_join
from crossweave.operators.ranking import keep_first
from crossweave.operators.registry import Registry, explode_registries, union_registries
from crossweave.operators.reports import with_blank_row
from crossweave.plans.plants import (
    BRIDGE_KEY,
    COUNTRY_RULE,
    MATCH_RULE,
    Plants,
    load_targets,
)
from crossweave.scratch import materialize, run_concurrently

MIN_CATCH_ALL_COUNT = 10


def registry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column: null and distinct counts, and values with characters that affect matching."""

    def unpivot_strings(registry: Registry) -> DataFrame:
        string_cols = [
            name for name, dtype in registry.rows.dtypes if dtype == "string"
        ]
        df = with_blank_row(registry.rows.selectExpr(*string_cols, "1 AS weight"))
        return df.unpivot("weight", string_cols, "column_name", "value").selectExpr(
            f"'{registry.name}' AS registry", "*"
        )

    def count_rows_where(condition: str, alias: str) -> Column:
        return expr(f"sum(IF({condition}, n, 0)) AS {alias}")

    return (
        reduce(DataFrame.union, map(unpivot_strings, Plants.load(spark, data_dir).all))
        .groupBy("registry", "column_name", "value")
        .agg(expr("count(weight) AS n"))
        .groupBy("registry", "column_name")
        .agg(
            expr("sum(n) AS n_rows"),
            count_rows_where("value IS NULL", "n_missing"),
            expr("count(value) AS n_distinct"),
            count_rows_where(
                "contains(value, '%') OR contains(value, '_')", "n_wildcard"
            ),
            count_rows_where("octet_length(value) > length(value)", "n_non_ascii"),
            count_rows_where(r"value != btrim(value, ' \t')", "n_padded"),
            expr("max(length(value)) AS max_length"),
        )
    )


def repeated_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate ids in each registry, with the number of distinct versions of each record."""

    def find_duplicate_ids(registry: Registry) -> DataFrame:
        group_cols = [registry.id, *map(registry.own, MATCH_RULE.columns)]
        aggregations = [
            expr("sum(n_rows) AS n_rows"),
            expr("min(first_pos) AS first_pos"),
        ]
        return (
            registry.rows.groupBy(
                [name for name in registry.rows.columns if name != "pos"]
            )
            .agg(expr("count(*) AS n_rows"), expr("min(pos) AS first_pos"))
            .groupBy(group_cols)
            .agg(*aggregations, expr("count(*) AS n_versions"))
            .groupBy(col(registry.id).alias("record_id"))
            .agg(
                *aggregations,
                expr("sum(n_versions) AS n_versions"),
                expr("count(*) AS n_match_versions"),
            )
            .where("n_rows > 1")
            .selectExpr(f"'{registry.name}' AS registry", "*")
        )

    return reduce(
        DataFrame.union, map(find_duplicate_ids, Plants.load(spark, data_dir).all)
    )


def country_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of country spellings that match by containment, plus unmatched entso countries."""
    plants = Plants.load(spark, data_dir)
    anchor = plants.entso.rows.where("country IS NOT NULL").groupBy("country").count()
    targets = (
        union_registries(plants.targets, ["country"])
        .groupBy("registry", "country")
        .count()
    )
    pairs = (
        match_pairs(anchor, targets, COUNTRY_RULE)
        .drop("count")
        .withColumnRenamed("other_registry", "registry")
    )
    return (
        explode_registries(anchor, plants.targets)
        .join(pairs, ["registry", "country"], "left")
        .selectExpr(
            "registry",
            "country AS entso_country",
            "other_country AS target_country",
            "count AS entso_rows",
            "coalesce(other_count, 0) AS target_rows",
        )
    )


def match_block_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate linkage cost by counting the candidate pairs that need a name comparison per country and fuel block."""
    plants = Plants.load(spark, data_dir)
    rule = replace(COUNTRY_RULE, equal=MATCH_RULE.equal)
    blocks = materialize(
        plants.units.groupBy(rule.columns).agg(expr("count(*) AS n_units")).dropna()
    )
    targets = (
        union_registries(plants.targets, rule.columns)
        .groupBy("registry", *rule.columns)
        .count()
    )
    sizes = (
        match_pairs(blocks, targets, rule)
        .groupBy(expr("other_registry AS registry"), *rule.columns)
        .agg(expr("sum(other_count) AS size"))
    )
    return lookup_join(
        explode_registries(blocks, plants.targets), sizes, ["registry", *rule.columns]
    ).selectExpr(
        "registry",
        *blocks.columns,
        "coalesce(size, 0) AS n_target_rows",
        "n_units * n_target_rows AS n_pairs",
    )


def catch_all_names(
    spark: SparkSession, data_dir: str, least: int = MIN_CATCH_ALL_COUNT
) -> DataFrame:
    """Find short, generic or wildcard names contained in `least` or more names on the other side of the linkage."""
    plants = Plants.load(spark, data_dir)
    names = materialize(
        union_registries(plants.all, ["plant_name"])
        .groupBy("registry", "plant_name")
        .count()
    )
    names = names.selectExpr("*", f"registry = '{plants.entso.name}' AS left_is_inside")
    anchor = names.where("left_is_inside").select("plant_name")
    targets = names.where("NOT left_is_inside").select("plant_name").distinct()
    containment_counts = (
        containments(anchor, targets, MatchRule(overlap=["plant_name"]))
        .selectExpr(
            "left_is_inside",
            "IF(left_is_inside, plant_name, other_plant_name) AS plant_name",
        )
        .groupBy("left_is_inside", "plant_name")
        .agg(expr("count(*) AS n_containing"))
        .where(f"n_containing >= {least}")
    )
    catch_alls = names.join(containment_counts, ["left_is_inside", "plant_name"])
    return catch_alls.selectExpr(
        "registry", "plant_name", "n_containing", "count AS n_rows"
    )


def bridge_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each gppd row's bridge key against the names and countries of the platts rows it references."""
    name_rule, country_rule = (
        replace(rule, equal=[BRIDGE_KEY]) for rule in (MATCH_RULE, COUNTRY_RULE)
    )
    platts, gppd = (
        target.select(name_rule.columns) for target in load_targets(spark, data_dir)
    )
    platts_counts = materialize(
        platts.where(f"{BRIDGE_KEY} IS NOT NULL").groupBy(name_rule.columns).count()
    )

    def flag_matches(
        find_pairs: Callable[..., DataFrame], rule: MatchRule, flag_col: str
    ) -> DataFrame:
        pairs = find_pairs(
            gppd.select(rule.columns).distinct(),
            platts_counts.select(rule.columns).distinct(),
            rule,
        )
        return pairs.selectExpr(*rule.columns, f"true AS {flag_col}").distinct()

    name_matches, country_matches = run_concurrently(
        spark,
        lambda: flag_matches(match_pairs, name_rule, "name_agrees"),
        lambda: flag_matches(pairs_by_key, country_rule, "country_agrees"),
    )
    with_counts = lookup_join(
        gppd,
        platts_counts.groupBy(BRIDGE_KEY).agg(expr("sum(count) AS n_rows")),
        [BRIDGE_KEY],
    )
    flagged = lookup_join(
        lookup_join(with_counts, name_matches, name_rule.columns),
        country_matches,
        country_rule.columns,
    )
    return flagged.selectExpr(
        "pos",
        "record_id AS gppd_plant_id",
        BRIDGE_KEY,
        "coalesce(n_rows, 0) AS n_platts_rows",
        f"""CASE WHEN {BRIDGE_KEY} IS NULL THEN 'missing' WHEN n_rows IS NULL THEN 'unknown'
                 WHEN name_agrees THEN 'confirmed' WHEN country_agrees THEN 'other_name'
                 ELSE 'other_country' END AS status""",
    )


def mine_spelling_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent gppd spelling of each platts fuel and country, over plants joined on the bridge key."""
    unpivot_expr = "stack(2, 'fuel', unit_fuel, 'country', country) AS (topic, value)"
    targets = union_registries(
        load_targets(spark, data_dir), [BRIDGE_KEY, "unit_fuel", "country"]
    )
    values = materialize(
        targets.selectExpr("registry", BRIDGE_KEY, unpivot_expr).dropna().distinct()
    )
    platts, gppd = (
        values.where(f"registry = '{name}'").selectExpr(
            BRIDGE_KEY, "topic", f"value AS {name}_value"
        )
        for name in ("platts", "gppd")
    )
    join_keys = [BRIDGE_KEY, "topic"]
    group_cols = ["topic", "platts_value"]
    pair_counts = (
        spread_join(platts, gppd, join_keys)
        .groupBy(*group_cols, "gppd_value")
        .agg(expr("-count(*) AS fewer_plants"))
    )
    totals = (
        lookup_join(platts, gppd.select(join_keys).distinct(), join_keys, "semi")
        .groupBy(group_cols)
        .count()
    )
    return (
        keep_first(pair_counts, group_cols, ["fewer_plants", "gppd_value"])
        .join(totals, group_cols)
        .selectExpr(
            *group_cols,
            "gppd_value",
            "-fewer_plants AS n_plants",
            "n_plants / count AS agreement",
        )
    )
