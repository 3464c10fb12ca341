"""DuckDB reference queries for the jobs in `profiling`."""

from crossweave.plans.plants_sql import WITH_REGISTRIES, ascii_lower_sql, overlap
from crossweave.sources.tables import REGISTRIES

COLUMN_PROFILE = "\nUNION ALL\n".join(
    rf"""SELECT '{layout.name}' AS registry, '{name}' AS column_name, count(*) AS n_rows,
       count(*) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct,
       count(*) FILTER (regexp_matches(v, '[%_]')) AS n_wildcard,
       count(*) FILTER (regexp_matches(v, '[^\x00-\x7F]')) AS n_non_ascii,
       count(*) FILTER (regexp_matches(v, '\A[ \t]|[ \t]\z')) AS n_padded, max(length(v))::INTEGER AS max_length
FROM (SELECT nullif({name}, '') AS v FROM {layout.name})"""
    for layout in REGISTRIES
    for name, dtype in layout.columns.items()
    if dtype == "string"
)

REPEATED_IDS = f"""{WITH_REGISTRIES}
SELECT registry, id AS record_id, count(*) AS n_rows, min(pos) AS first_pos,
       count(DISTINCT (plant_name, country, unit_fuel, platts_plant_id, unit_name, unit_capacity, plant_capacity))
           AS n_versions,
       count(DISTINCT (plant_name, country, unit_fuel)) AS n_match_versions
FROM everything GROUP BY registry, id HAVING count(*) > 1"""

COUNTRY_PAIRS = f"""{WITH_REGISTRIES},
    a AS (SELECT registry, country, count(*) AS n FROM e, targets WHERE country IS NOT NULL GROUP BY ALL),
    b AS (SELECT registry, country, count(*) AS n FROM t GROUP BY ALL)
SELECT a.registry, a.country AS entso_country, b.country AS target_country,
       a.n AS entso_rows, coalesce(b.n, 0) AS target_rows
FROM a LEFT JOIN b ON a.registry = b.registry AND {overlap("a.country", "b.country")}"""

BLOCK_SIZES = f"""{WITH_REGISTRIES},
    a AS (SELECT registry, country, unit_fuel, count(*) AS n_units FROM units, targets
          WHERE country IS NOT NULL AND unit_fuel IS NOT NULL GROUP BY ALL)
SELECT a.registry, a.country, a.unit_fuel, n_units, count(pos) AS n_target_rows, n_units * count(pos) AS n_pairs
FROM a LEFT JOIN t ON a.registry = t.registry AND a.unit_fuel = t.unit_fuel AND {overlap("a.country", "t.country")}
GROUP BY a.registry, a.country, a.unit_fuel, n_units"""

CATCH_ALL_NAMES = f"""{WITH_REGISTRIES},
    own AS (SELECT registry, plant_name, '%' || {ascii_lower_sql("plant_name")} || '%' AS pattern, count(*) AS n_rows
            FROM everything GROUP BY ALL),
    sides AS (SELECT DISTINCT registry != 'entso' AS faces_anchor, plant_name AS name, {ascii_lower_sql("plant_name")} AS folded
              FROM everything)
SELECT registry, plant_name, count(*) AS n_containing, n_rows
FROM own JOIN sides ON faces_anchor = (registry = 'entso') AND folded LIKE pattern
GROUP BY registry, plant_name, n_rows HAVING count(*) >= 10"""

BRIDGE_KEY_GRADES = f"""{WITH_REGISTRIES}
SELECT g.pos, gppd_plant_id, g.platts_plant_id, count(p.pos) AS n_platts_rows,
       CASE WHEN g.platts_plant_id IS NULL THEN 'missing' WHEN count(p.pos) = 0 THEN 'unknown'
            WHEN bool_or({overlap("g.country", "p.country")} AND {overlap("g.plant_name", "p.plant_name")})
                THEN 'confirmed'
            WHEN bool_or({overlap("g.country", "p.country")}) THEN 'other_name' ELSE 'other_country' END AS status
FROM g LEFT JOIN p ON g.platts_plant_id = p.platts_plant_id GROUP BY g.pos, gppd_plant_id, g.platts_plant_id"""

SPELLING_PAIRS = f"""{WITH_REGISTRIES},
    paired AS (SELECT platts_plant_id AS plant, unnest(['fuel', 'country']) AS topic,
                      unnest([p.unit_fuel, p.country]) AS platts_value, unnest([g.unit_fuel, g.country]) AS gppd_value
               FROM p JOIN g USING (platts_plant_id)),
    seen AS (FROM paired WHERE platts_value IS NOT NULL AND gppd_value IS NOT NULL),
    totals AS (SELECT topic, platts_value, count(DISTINCT plant) AS n FROM seen GROUP BY ALL),
    votes AS (SELECT topic, platts_value, gppd_value, count(DISTINCT plant) AS n_plants FROM seen GROUP BY ALL)
SELECT votes.*, n_plants / n AS agreement FROM votes JOIN totals USING (topic, platts_value)
QUALIFY row_number() OVER (PARTITION BY topic, platts_value ORDER BY n_plants DESC, gppd_value) = 1"""
