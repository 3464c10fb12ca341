"""Record matching with models trained on the labelled pairs. Every fifth pair is held out of training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossweave.functions.sql import other
from crossweave.operators.estimation import fit_agreement_weights
from crossweave.operators.joins import lookup_join, spread_join, prefilter_for_join
from crossweave.operators.matcher import FIELDS, Matcher, find_abbreviations
from crossweave.operators.nearest import nearby_values
from crossweave.operators.ranking import keep_first
from crossweave.operators.registry import Registry
from crossweave.operators.similarity import DEFAULT_CUTOFF, similar_pairs
from crossweave.plans.plants import MATCH_RULE, load_registry
from crossweave.plans.steps import with_rule_conditions
from crossweave.scratch import materialize, measure, scratch_path, run_concurrently
from crossweave.settings import shuffle_tasks
from crossweave.sources.stored import replace_table
from crossweave.sources.tables import ENTSO, GPPD, REVIEW_PAIRS, read_table

REVIEW_QUEUE_SIZE = 100


def _load_review_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVIEW_PAIRS).selectExpr(
        "pair_id",
        "pair_id % 5 = 0 AS held_out",
        "is_match",
        *(f"entso_{name} AS {name}" for name in FIELDS),
        *(f"gppd_{name} AS {other(name)}" for name in FIELDS),
    )


def _train(pairs: DataFrame) -> Matcher:
    return Matcher.train(pairs.where("NOT held_out AND is_match IS NOT NULL"))


def learn_pair_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier that predicts whether two records match, save it to `output`, and score every pair."""
    output = output or scratch_path(spark, "matcher")
    _train(_load_review_pairs(spark, data_dir)).save(spark, output)
    return score_with_saved_model(spark, data_dir, output)


def score_with_saved_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """Score every pair with a previously saved model, without retraining."""
    scored = Matcher.load(spark, model).score(_load_review_pairs(spark, data_dir))
    return scored.selectExpr(
        "pair_id",
        "held_out",
        "match_probability",
        "match_probability >= 0.5 AS predicted_match",
    )


def choose_pairs_to_review(
    spark: SparkSession, data_dir: str, length: int = REVIEW_QUEUE_SIZE
) -> DataFrame:
    """Return the unlabelled pairs with the most uncertain predictions (uncertainty sampling for active learning)."""
    pairs = _load_review_pairs(spark, data_dir)
    scored = _train(pairs).score(pairs.where("is_match IS NULL"))
    return (
        scored.selectExpr(
            "struct(abs(match_probability - 0.5D) AS certainty, pair_id, match_probability) AS pair"
        )
        .orderBy("pair")
        .limit(length)
        .selectExpr("posexplode(sort_array(collect_list(pair))) AS (place, pair)")
        .selectExpr(
            "place + 1 AS review_rank", "pair.pair_id", "pair.match_probability"
        )
    )


def learn_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match weights for agreement on name, country, fuel and capacity, without using labels."""
    min_capacity, max_capacity = (
        f"{func}(entso_capacity, gppd_capacity)" for func in ("least", "greatest")
    )
    agreements = with_rule_conditions(
        read_table(spark, data_dir, REVIEW_PAIRS)
    ).selectExpr(
        "name_overlaps AS name",
        "country_overlaps AS country",
        "fuel_equal AS fuel",
        f"coalesce(entso_capacity > 0 AND gppd_capacity > 0 AND {max_capacity} <= 2 * {min_capacity}, false) AS capacity",
    )
    return fit_agreement_weights(agreements, agreements.columns)


def link_with_learned_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    candidate_cutoff: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Link each unit to the gppd plant with the highest match probability, provided it is at least 0.5.

    A plant is a candidate if its core name scores at least `candidate_cutoff` against the unit's, or if one
    name abbreviates the other. A lower cutoff lets country, fuel and capacity compensate for a weaker name match,
    but generates many more pairs. Among plants with the same name, country and fuel, only those nearest to the
    unit by capacity ratio are scored, along with the first plant that has a capacity and the first that has none.
    """
    entso, gppd = (load_registry(spark, data_dir, layout) for layout in (ENTSO, GPPD))
    matcher, units, plants = run_concurrently(
        spark,
        lambda: _train(_load_review_pairs(spark, data_dir)),
        lambda: materialize(_select_matcher_fields(entso.deduplicated())),
        lambda: materialize(
            keep_first(_select_matcher_fields(gppd.identified()), FIELDS, ["pos"])
        ),
    )
    candidates = _generate_candidates(matcher, units, plants, candidate_cutoff)
    scored = matcher.score(materialize(candidates.repartition(shuffle_tasks(spark))))
    best_matches = keep_first(
        scored.selectExpr("*", "-match_probability AS doubt"),
        FIELDS,
        ["doubt", "other_pos"],
    )
    links = lookup_join(
        units, best_matches.where("match_probability >= 0.5"), FIELDS
    ).selectExpr(
        "record_id AS entso_unit_id",
        "other_record_id AS gppd_plant_id",
        "match_probability",
    )
    return replace_table(links, output or scratch_path(spark, "learned-links"))


def _select_matcher_fields(registry: Registry) -> DataFrame:
    return (
        registry.select([*MATCH_RULE.columns, "plant_capacity"])
        .drop("registry")
        .toDF("pos", "record_id", *FIELDS)
    )


def _generate_candidates(
    matcher: Matcher, units: DataFrame, plants: DataFrame, cutoff: int
) -> DataFrame:
    key_cols = ["name", "country", "fuel"]
    other_key_cols = [*map(other, key_cols)]
    all_keys = units.selectExpr(*key_cols, "true AS is_unit").union(
        plants.selectExpr(*key_cols, "false")
    )
    core_names = materialize(matcher.with_core(all_keys.distinct()))
    unit_names, plant_names = (
        core_names.where(condition).drop("is_unit")
        for condition in ("is_unit", "NOT is_unit")
    )

    def match_abbreviations() -> DataFrame:
        abbreviations = materialize(
            find_abbreviations(core_names).selectExpr(
                "stack(2, short, long, long, short) AS (core, other_core)"
            )
        )
        unit_variants = materialize(spread_join(unit_names, abbreviations, ["core"]))
        return spread_join(
            unit_variants,
            plant_names.toDF(*map(other, plant_names.columns)),
            ["other_core"],
        )

    name_matches = run_concurrently(
        units.sparkSession,
        lambda: similar_pairs(unit_names, plant_names, "core", cutoff),
        match_abbreviations,
    )
    key_pairs = measure(
        DataFrame.union(
            *(pairs.select(*key_cols, *other_key_cols) for pairs in name_matches)
        ).distinct()
    )
    unit_candidates = materialize(
        spread_join(units.select(FIELDS).distinct(), key_pairs.rows, key_cols)
    )
    plant_keys = key_pairs.select(*(f"{other(name)} AS {name}" for name in key_cols))
    plants = materialize(prefilter_for_join(plants, plant_keys, key_cols))

    scaled_units, scaled_plants = (
        df.selectExpr("*", "ln(capacity) AS scale") for df in (unit_candidates, plants)
    )
    renamed_plants = scaled_plants.withColumnsRenamed(
        dict(zip(key_cols, other_key_cols))
    )
    nearest_pairs = nearby_values(
        scaled_units, renamed_plants, other_key_cols, "scale"
    ).drop("gap", "scale", other("scale"))
    flagged_plants = plants.selectExpr("*", "ln(capacity) IS NULL AS unknown")
    first_plants = keep_first(flagged_plants, [*key_cols, "unknown"], ["pos"]).drop(
        "unknown"
    )
    first_pairs = lookup_join(
        unit_candidates,
        first_plants.toDF(*map(other, first_plants.columns)),
        other_key_cols,
        "inner",
    )
    return nearest_pairs.unionByName(first_pairs).distinct()
