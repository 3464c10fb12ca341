"""DuckDB reference queries for the jobs in `audits`."""

from crossweave.plans.plants_sql import (
    IDS,
    WITH_LINKS,
    WITH_REGISTRIES,
    first,
    match_condition_sql,
    overlap,
    table,
)
from crossweave.sources.tables import REVIEW_PAIRS

_SAME_COUNTRY = overlap("u.country", "t.country")

LINK_PROVENANCE = f"""{WITH_LINKS}
SELECT {IDS},
       IF(platts_unit_id IS NULL, 'none', IF(platts_direct IS NULL, 'bridge', 'direct')) AS platts_method,
       IF(gppd_plant_id IS NULL, 'none', IF(gppd_direct IS NULL, 'bridge', 'direct')) AS gppd_method,
       platts_matches, gppd_matches
FROM links"""

UNMATCHED_UNITS = f"""{WITH_LINKS},
    u AS (FROM target_links WHERE id IS NULL),
    passed AS (SELECT u.pos, u.registry, bool_or({overlap("u.plant_name", "t.plant_name")}) AS name_test,
                      bool_or({match_condition_sql("u", "t")}) AS fuel_test
               FROM u JOIN t ON u.registry = t.registry AND {_SAME_COUNTRY} GROUP BY ALL)
SELECT entso_unit_id, registry, plant_name, country, unit_fuel,
       CASE WHEN plant_name || country || unit_fuel IS NULL THEN 'missing_field'
            WHEN passed.pos IS NULL THEN 'unknown_country' WHEN name_test IS NOT TRUE THEN 'unknown_name'
            WHEN fuel_test IS NOT TRUE THEN 'other_fuel' ELSE 'match_without_id' END AS reason
FROM u LEFT JOIN passed USING (pos, registry)"""

AMBIGUOUS_LINKS = f"""{WITH_REGISTRIES}
SELECT entso_unit_id, registry, count(*) AS n_plants, list(plant ORDER BY place) AS plant_ids
FROM (SELECT entso_unit_id, registry, IF(registry = 'platts', platts_plant_id, id) AS plant, min(t.pos) AS place
      FROM units u JOIN t ON {match_condition_sql("u", "t")} GROUP BY ALL)
WHERE plant IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

BRIDGE_CONFLICTS = f"""{WITH_LINKS}
SELECT entso_unit_id, platts_direct AS platts_unit_id, gppd_direct AS gppd_plant_id, key_in_platts, key_in_gppd
FROM links WHERE key_in_platts != key_in_gppd"""

COVERAGE = f"""{WITH_LINKS}
SELECT CASE grouping(country, unit_fuel) WHEN 0 THEN 'country_fuel' WHEN 1 THEN 'country' ELSE 'total' END AS grain,
       country, unit_fuel, count(*) AS n_units, count(platts_unit_id) AS with_platts, count(gppd_plant_id) AS with_gppd,
       count(platts_unit_id || gppd_plant_id) AS with_both, coalesce(sum(unit_capacity), 0) AS capacity_mw,
       coalesce(sum(unit_capacity) FILTER (platts_unit_id || gppd_plant_id IS NOT NULL), 0) AS linked_capacity_mw
FROM links GROUP BY ROLLUP (country, unit_fuel)"""

UNLINKED_TARGETS = f"""{WITH_LINKS}
SELECT registry, id AS target_id, plant_name, country, unit_fuel AS fuel
FROM {first("t WHERE id IS NOT NULL", "registry, id")} t ANTI JOIN target_links USING (registry, id)
SEMI JOIN (SELECT DISTINCT country FROM e) u ON {_SAME_COUNTRY}"""

CAPACITY_COMPARISON = f"""{WITH_LINKS}
SELECT gppd_plant_id, count(*) AS n_units, sum(unit_capacity) AS units_mw, x.plant_capacity AS plant_mw,
       IF(plant_mw > 0, units_mw / plant_mw, NULL) AS capacity_ratio
FROM links JOIN {first("g", "gppd_plant_id")} x USING (gppd_plant_id) GROUP BY gppd_plant_id, x.plant_capacity"""

CROSSWALK_ACCURACY = f"""{WITH_LINKS},
    judged AS (SELECT is_match, r.gppd_plant_id IS NOT DISTINCT FROM gppd_direct AS by_match,
                      r.gppd_plant_id IS NOT DISTINCT FROM links.gppd_plant_id AS in_the_end
               FROM {table(REVIEW_PAIRS)} r LEFT JOIN links USING (entso_unit_id)
               WHERE r.entso_unit_id IS NOT NULL AND r.gppd_plant_id IS NOT NULL),
    phases AS (SELECT phase, is_match, IF(phase = 'direct', by_match, in_the_end) AS predicted
               FROM (VALUES ('direct'), ('final')) v(phase) LEFT JOIN judged ON true)
SELECT phase, count(*) FILTER (predicted AND is_match) AS true_pos,
       count(*) FILTER (predicted AND NOT is_match) AS false_pos,
       count(*) FILTER (NOT predicted AND is_match) AS false_neg,
       count(*) FILTER (NOT predicted AND NOT is_match) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS link_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS link_recall
FROM phases GROUP BY phase"""
