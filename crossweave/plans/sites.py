"""Split record clusters into sites, each representing one physical plant.

Clusters are the transitive closure of all matches and keys, so one generic name or incorrect key can merge
unrelated plants. Sites are built bottom-up instead. The platts rows that share a plant key form a core, and
every other record links to at most one record in its cluster, using evidence that a generic name cannot
provide. As a result, a site never contains two platts plants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, regexp_replace

from crossweave.functions.overlap import contains_either
from crossweave.functions.sql import other
from crossweave.functions.text import strip_accents
from crossweave.operators.components import ConnectedComponents
from crossweave.operators.joins import lookup_join, sparse_lookup_join
from crossweave.operators.ranking import keep_first
from crossweave.operators.registry import Registry, union_registries
from crossweave.operators.scoring import score_pairs
from crossweave.operators.similarity import similar_pairs
from crossweave.operators.words import split_names
from crossweave.plans.clusters import connect_records
from crossweave.plans.plants import BRIDGE_KEY, MATCH_RULE, Plants
from crossweave.scratch import (
    materialize_scoped,
    materialize,
    scratch_path,
    run_concurrently,
)
from crossweave.sources.stored import replace_table

# Minimum similarity score between the distinctive words of two names for their shared key to be trusted.
MIN_KEY_CONFIRMATION_SCORE = 70


def split_overmerged_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's cluster and its site, the subcluster that represents one physical plant.

    Clusters and sites are identified by their first record, ordered by registry and then `pos`.
    """
    return _assign_sites(Plants.load(spark, data_dir)).selectExpr(
        "registry",
        "pos",
        *(
            f"{group}.{name} AS {group}_{name}"
            for group in ("cluster", "site")
            for name in ("registry", "pos")
        ),
        "cluster_size",
        "site_size",
        "site_size < cluster_size AS was_split",
    )


def consolidate_plants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one golden record per site, with its ids from all three registries and its consolidated attributes.

    Name, country, fuel and capacity each take the first non-null value, ordered by registry and then `pos`.
    A site with no plant capacity falls back to the total capacity of its platts units.
    """
    plants = Plants.load(spark, data_dir)
    plant_records = union_registries(
        [plants.entso, plants.gppd], [*MATCH_RULE.columns, "plant_capacity"]
    )
    units = plants.platts.select([*MATCH_RULE.columns, BRIDGE_KEY, "unit_capacity"])
    sites = _assign_sites(plants).selectExpr(
        "registry", "pos", "site.registry AS site_registry", "site.pos AS site_pos"
    )
    records = materialize(
        plant_records.unionByName(units, allowMissingColumns=True).join(
            sites, ["registry", "pos"]
        )
    )
    site_keys = ["site_registry", "site_pos"]

    def collect_ids(registry: Registry) -> Column:
        return expr(
            f"sort_array(collect_set(IF(registry = '{registry.name}', record_id, NULL))) AS {registry.id}s"
        )

    def first_non_null(column: str, alias: str) -> Column:
        return expr(
            f"min_by({column}, IF({column} IS NULL, NULL, struct(registry, pos))) AS {alias}"
        )

    aliases = {
        "plant_name": "plant_name",
        "country": "country",
        "unit_fuel": "fuel",
        "plant_capacity": "capacity_mw",
    }
    site_attributes = records.groupBy(site_keys).agg(
        expr("count(*) AS n_rows"),
        collect_ids(plants.entso),
        collect_ids(plants.gppd),
        F.min(BRIDGE_KEY).alias(BRIDGE_KEY),
        *map(first_non_null, aliases, aliases.values()),
    )
    units_with_id = records.where(
        f"registry = '{plants.platts.name}' AND record_id IS NOT NULL"
    )
    unit_totals = (
        keep_first(
            units_with_id.select(*site_keys, "record_id", "pos", "unit_capacity"),
            ["record_id", *site_keys],
            ["pos"],
        )
        .groupBy(site_keys)
        .agg(expr("sum(unit_capacity) AS of_units"))
    )
    consolidated = site_attributes.join(unit_totals, site_keys, "left").withColumn(
        "capacity_mw", coalesce("capacity_mw", "of_units")
    )
    return replace_table(
        consolidated.drop("of_units"), output or scratch_path(spark, "plants")
    )


def _assign_sites(plants: Plants) -> DataFrame:
    """Return each row's `registry` and `pos`, with its `cluster`, its `site` and their sizes."""

    def split_clusters() -> DataFrame:
        nodes, components = connect_records(plants)
        node_keys = nodes.select("node", "registry", "pos")
        records, clusters = run_concurrently(
            nodes.sparkSession,
            lambda: _with_name_tokens(nodes),
            lambda: materialize(
                components.describe(
                    node_keys, "node", "struct(registry, pos)", "cluster"
                )
            ),
        )
        representatives = materialize(_select_key_representatives(records))
        key_matches = materialize(
            lookup_join(
                records.where("NOT in_core"), representatives, [BRIDGE_KEY], "inner"
            )
        )
        key_edges, qualifiers = run_concurrently(
            records.sparkSession,
            lambda: materialize(_build_trusted_key_edges(key_matches)),
            lambda: _find_qualifier_words(records, key_matches),
        )
        named_records = lookup_join(
            records.where("signature IS NOT NULL"), qualifiers, ["common_words"]
        )
        name_edges = _build_name_match_edges(
            _filter_to_unanchored_clusters(
                named_records.fillna({"qualifiers": "-"}), key_edges, clusters
            )
        )
        core_pairs = lookup_join(
            records.where("in_core"), representatives, [BRIDGE_KEY], "inner"
        ).where("node != other_node")
        edges = (
            core_pairs.select("node", "other_node").union(key_edges).union(name_edges)
        )
        sites = ConnectedComponents(edges).describe(
            clusters, "node", "struct(registry, pos)", "site"
        )
        return sites.select(
            "registry", "pos", "cluster", "cluster_size", "site", "site_size"
        )

    return materialize_scoped(plants.entso.rows.sparkSession, split_clusters).rows


def _with_name_tokens(records: DataFrame) -> DataFrame:
    """Tokenize each name into distinctive and common words, after stripping accents and unit numbers."""
    columns = {
        "plant_name": regexp_replace(strip_accents("plant_name"), r"\d+", " "),
        "country": strip_accents("country"),
        "in_core": expr(f"registry = 'platts' AND {BRIDGE_KEY} IS NOT NULL"),
    }
    normalized = materialize(records.withColumns(columns).drop("record_id"))
    return materialize(
        split_names(normalized, "plant_name", per_row=True).drop("plant_name")
    )


def _select_key_representatives(records: DataFrame) -> DataFrame:
    """Select one representative platts row per plant key, preferring the first with both a name and a country."""
    aliased_cols = [
        f"{name} AS {other(name)}"
        for name in ("node", "signature", "common_words", "country")
    ]
    core_records = records.where("in_core").selectExpr(
        BRIDGE_KEY, *aliased_cols, "signature || country IS NULL AS lacking", "pos"
    )
    return keep_first(core_records, [BRIDGE_KEY], ["lacking", "pos"]).drop(
        "lacking", "pos"
    )


def _build_trusted_key_edges(key_matches: DataFrame) -> DataFrame:
    """Build edges from gppd rows to their key's core if the names are similar, or by country if a name is missing."""
    scored = score_pairs(key_matches, "signature", "other_signature", cleaned=True)
    country_fallback = expr(
        "signature IS NULL OR other_signature IS NULL"
    ) & contains_either("country", "other_country")
    return scored.where(
        (col("score") >= MIN_KEY_CONFIRMATION_SCORE) | country_fallback
    ).select("node", "other_node")


def _find_qualifier_words(records: DataFrame, key_matches: DataFrame) -> DataFrame:
    """Find the words in each set of common words that distinguish nearby plants, such as "west" but not "station".

    A word qualifies if gppd and platts names with the same key agree on it more than half the time.
    """
    on_both_sides = "array_contains(common_words, word) AND array_contains(other_common_words, word)"
    qualifiers = (
        key_matches.where("signature = other_signature")
        .selectExpr(
            "*", "explode(array_union(common_words, other_common_words)) AS word"
        )
        .groupBy("word")
        .agg(expr(f"avg(int({on_both_sides})) AS agreement"))
        .where("agreement > 0.5")
    )
    words = (
        records.select("common_words")
        .distinct()
        .selectExpr("*", "explode(common_words) AS word")
    )
    qualifiers_agg = expr(
        "concat_ws(' ', sort_array(collect_list(word))) AS qualifiers"
    )
    return materialize(
        lookup_join(words, qualifiers, ["word"], "semi")
        .groupBy("common_words")
        .agg(qualifiers_agg)
    )


def _filter_to_unanchored_clusters(
    records: DataFrame, key_edges: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Filter `records` to the clusters that contain an unanchored record, adding `cluster` and `is_loose`.

    A record is unanchored (`is_loose`) if it is not a singleton, is not in a core, and has no trusted key.
    Filtering is done on node ids to avoid shuffling the names of all other records.
    """
    unattached_nodes = (
        records.where("NOT in_core").select("node").join(key_edges, "node", "anti")
    )
    members = clusters.where("cluster_size > 1").select("node", "cluster")
    unanchored = materialize(
        sparse_lookup_join(members, unattached_nodes, ["node"], "semi")
    )
    affected_members = sparse_lookup_join(
        members, unanchored.select("cluster").distinct(), ["cluster"], "semi"
    )
    flagged = affected_members.join(
        unanchored.selectExpr("node", "true AS is_loose"), "node", "left"
    )
    return materialize(
        sparse_lookup_join(
            records.drop(BRIDGE_KEY, "common_words"), flagged, ["node"], "inner"
        )
    )


def _build_name_match_edges(records: DataFrame) -> DataFrame:
    """Build an edge from each unanchored record to its preferred name match in the same cluster and country."""
    block_keys = ["cluster", "qualifiers"]
    match_cols = ["signature", "country", "unit_fuel", *block_keys]
    unanchored = records.where("is_loose")
    block_records = sparse_lookup_join(
        records, unanchored.select(block_keys).distinct(), block_keys, "semi"
    ).selectExpr(
        *match_cols,
        "node",
        "struct(NOT in_core, registry = 'entso') AS standing",
        "struct(registry, pos) AS place",
    )
    candidates = keep_first(block_records, match_cols, ["standing", "place"])

    same_country = contains_either("country", "other_country") | expr(
        "country IS NULL OR other_country IS NULL"
    )
    unanchored_keys = unanchored.select(match_cols).distinct()
    matches = similar_pairs(
        unanchored_keys, candidates, "signature", equal=block_keys, where=same_country
    )
    preference = "struct(other_standing, -score, NOT unit_fuel <=> other_unit_fuel, other_place) AS preference"
    best_matches = keep_first(
        matches.selectExpr(*match_cols, "other_node", preference),
        match_cols,
        ["preference"],
    )
    return lookup_join(unanchored, best_matches, match_cols, "inner").select(
        "node", "other_node"
    )
