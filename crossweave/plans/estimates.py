"""Low-cost approximations of the results of the exact jobs."""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from crossweave.functions.text import clean_name
from crossweave.operators.containment import match_pairs, pairs_by_key
from crossweave.operators.joins import broadcast_if_small, lookup_join
from crossweave.operators.lookalikes import find_trigram_pairs
from crossweave.operators.registry import explode_registries, union_registries
from crossweave.plans.fuzzy import most_similar
from crossweave.plans.plants import COUNTRY_RULE, MATCH_RULE, Plants
from crossweave.scratch import materialize, measure
from crossweave.sources.tables import ENTSO, GPPD, read_table

# 2^16 registers give a HyperLogLog sketch a standard error of 0.4%.
SKETCH_BITS = 16
# This sample size keeps the standard error of a proportion at or below 0.005 for any population size.
SAMPLE_UNITS = 10_000


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of cleaned anchor and gppd names with at least 60% trigram similarity. May miss a few pairs."""
    entso, gppd = (
        read_table(spark, data_dir, layout)
        .select(clean_name("plant_name").alias("name"))
        .distinct()
        for layout in (ENTSO, GPPD)
    )
    return find_trigram_pairs(entso, gppd, "name").toDF(
        "entso_clean_name", "gppd_clean_name", "similarity"
    )


def approx_registry_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many cleaned plant names each pair of registries shares, in one pass without shuffling names."""
    registries = Plants.load(spark, data_dir).all
    labels = sorted(registry.name for registry in registries)
    names = union_registries(registries, ["plant_name"]).select(
        "registry", clean_name("plant_name").alias("name")
    )
    name_exprs = {
        label: f"IF(registry = '{label}' AND name != '', name, NULL)"
        for label in labels
    }
    sketches = names.selectExpr(
        *(
            f"hll_sketch_agg({name_exprs[label]}, {SKETCH_BITS}) AS {label}"
            for label in labels
        )
    )
    pair_exprs = (
        f"""struct('{left}' AS left_registry, '{right}' AS right_registry,
                   hll_sketch_estimate({left}) AS left_names, hll_sketch_estimate({right}) AS right_names,
                   hll_sketch_estimate(hll_union({left}, {right})) AS union_names)"""
        for left, right in combinations(labels, 2)
    )
    cardinalities = sketches.selectExpr(f"inline(array({', '.join(pair_exprs)}))")
    return cardinalities.selectExpr(
        "*", "greatest(left_names + right_names - union_names, 0) AS shared_names"
    )


def estimate_match_rate(
    spark: SparkSession, data_dir: str, sample_units: int = SAMPLE_UNITS
) -> DataFrame:
    """Estimate each target's direct match rate, and the gain from fuzzy matching, from a sample of units.

    Units are sampled by a hash of their id and matched against all target rows for their countries
    and fuels. Fuzzy matching runs only for units without a direct match.
    """
    plants = Plants.load(spark, data_dir)
    units = measure(plants.units.select("entso_unit_id", *MATCH_RULE.columns))
    sampled_units = units.rows.orderBy(
        xxhash64("entso_unit_id"), "entso_unit_id"
    ).limit(sample_units)
    sample = materialize(sampled_units.groupBy(MATCH_RULE.columns).count())
    targets = materialize(
        _filter_candidate_targets(
            union_registries(plants.targets, MATCH_RULE.columns), sample
        )
    )

    def label_matches(pairs: DataFrame, is_direct: bool) -> DataFrame:
        return pairs.selectExpr(
            "other_registry AS registry", *sample.columns, f"{is_direct} AS direct"
        ).distinct()

    direct_matches = materialize(
        label_matches(match_pairs(sample, targets, MATCH_RULE), is_direct=True)
    )
    totals = (
        direct_matches.union(
            label_matches(
                most_similar(sample, direct_matches, targets, plants.targets),
                is_direct=False,
            )
        )
        .groupBy("registry")
        .agg(
            expr("sum(IF(direct, count, 0)) AS direct"),
            expr("sum(IF(direct, 0, count)) AS fuzzy_extra"),
        )
    )
    sample_size = min(sample_units, units.count)
    return lookup_join(
        explode_registries(spark.range(1, numPartitions=1), plants.targets),
        totals,
        ["registry"],
    ).selectExpr(
        "registry",
        f"{units.count}L AS n_units",
        *(
            f"try_divide(coalesce({name}, 0), {sample_size}) AS {name}_rate"
            for name in ("direct", "fuzzy_extra")
        ),
    )


def _filter_candidate_targets(targets: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the distinct match keys of `targets` whose country and fuel match at least one sampled unit."""
    rule = replace(COUNTRY_RULE, equal=MATCH_RULE.equal)
    blocks = (df.select(rule.columns).distinct() for df in (targets, sample))
    matching_blocks = measure(
        pairs_by_key(*blocks, rule).select(rule.columns).distinct()
    )
    return (
        targets.join(broadcast_if_small(matching_blocks), rule.columns, "semi")
        .select("registry", *MATCH_RULE.columns)
        .distinct()
    )
