"""DuckDB SQL reference queries for the jobs in `steps`."""

from crossweave.plans.plants_sql import (
    WITH_LINKS,
    WITH_REGISTRIES,
    first,
    match_condition_sql,
    overlap,
    table,
)
from crossweave.sources.tables import ENTSO, REVIEW_PAIRS

_UNIT_COLUMNS = ", ".join(ENTSO.columns)


def _escape_wildcards(expr: str) -> str:
    """Return SQL that replaces LIKE wildcards with private-use characters, so they match literally."""
    return f"translate({expr}, '_%', chr(57344) || chr(57345))"


SOURCE_COUNTS = """SELECT 'entso' AS source, count(*) AS n_rows FROM entso
UNION ALL SELECT 'platts', count(*) FROM platts
UNION ALL SELECT 'gppd', count(*) FROM gppd"""

FIRST_UNIT_ROWS = (
    f"{WITH_REGISTRIES} SELECT entso_unit_id, * EXCLUDE (entso_unit_id) FROM units"
)

FIRST_TARGET_ROWS = f"""{WITH_REGISTRIES}
SELECT registry, pos, id AS record_id, plant_name, country, unit_fuel, platts_plant_id
FROM {first("t", "registry, id")}"""

RULE_CONDITIONS = f"""SELECT pair_id,
       coalesce({overlap("entso_name", "gppd_name")}, false) AS name_overlaps,
       coalesce({overlap("entso_country", "gppd_country")}, false) AS country_overlaps,
       coalesce(entso_fuel = gppd_fuel, false) AS fuel_equal,
       name_overlaps AND country_overlaps AND fuel_equal AS rule_matches,
       rule_matches AND NOT ({overlap(_escape_wildcards("entso_name"), _escape_wildcards("gppd_name"))}
                         AND {overlap(_escape_wildcards("entso_country"), _escape_wildcards("gppd_country"))}) AS needs_wildcard
FROM {table(REVIEW_PAIRS)}"""

OVERLAPPING_NAMES = f"""{WITH_REGISTRIES}
SELECT * FROM (SELECT DISTINCT plant_name AS entso_name FROM e), (SELECT DISTINCT plant_name AS gppd_name FROM g)
WHERE {overlap("entso_name", "gppd_name")}"""

MATCHING_DESCRIPTIONS = f"""{WITH_REGISTRIES}
SELECT registry, e.plant_name, e.country, e.unit_fuel, t.plant_name AS target_name, t.country AS target_country,
       count(DISTINCT e.pos) AS entso_rows, count(DISTINCT t.pos) AS target_rows
FROM e JOIN t ON {match_condition_sql("e", "t")} GROUP BY ALL"""

_WITH_MATCHES = f"""{WITH_REGISTRIES},
    m AS (SELECT e.pos AS entso_pos, registry, t.pos, id FROM e JOIN t ON {match_condition_sql("e", "t")})"""

PLANT_MATCHES = f"""{_WITH_MATCHES}
SELECT e.pos AS entso_pos, m.pos AS gppd_pos, entso_unit_id, m.id AS gppd_plant_id
FROM e LEFT JOIN (FROM m WHERE registry = 'gppd') m ON entso_pos = e.pos"""

MATCH_COMBINATIONS = f"""{_WITH_MATCHES}
SELECT e.pos AS entso_pos, mg.pos AS gppd_pos, mp.pos AS platts_pos,
       entso_unit_id, mg.id AS gppd_plant_id, mp.id AS platts_unit_id
FROM e LEFT JOIN (FROM m WHERE registry = 'gppd') mg ON mg.entso_pos = e.pos
       LEFT JOIN (FROM m WHERE registry = 'platts') mp ON mp.entso_pos = e.pos"""

UNITS_WITH_PLANT = (
    f"{WITH_LINKS} SELECT {_UNIT_COLUMNS}, gppd_direct AS gppd_plant_id FROM links"
)

BRIDGE_PAIRS = f"{WITH_REGISTRIES} SELECT * FROM bridge"

BRIDGED_IDS = f"""{WITH_REGISTRIES}
SELECT DISTINCT platts_plant_id, platts_unit_id, gppd_plant_id FROM bridge
WHERE platts_unit_id IS NOT NULL AND gppd_plant_id IS NOT NULL"""

PLANTS_BY_BRIDGE = f"""{WITH_REGISTRIES}
SELECT platts_unit_id, first(gppd_plant_id ORDER BY platts_pos, gppd_pos) AS gppd_plant_id
FROM p LEFT JOIN bridge USING (platts_unit_id) WHERE platts_unit_id IS NOT NULL GROUP BY 1"""

UNITS_BY_BRIDGE = f"""{WITH_REGISTRIES}
SELECT gppd_plant_id, first(platts_unit_id ORDER BY platts_pos, gppd_pos) AS platts_unit_id
FROM g LEFT JOIN bridge USING (gppd_plant_id) WHERE gppd_plant_id IS NOT NULL GROUP BY 1"""

UNMATCHED_IDS = (
    f"{WITH_LINKS} SELECT registry, {_UNIT_COLUMNS} FROM target_links WHERE id IS NULL"
)

UNMATCHED_COUNTS = f"""{WITH_LINKS}
SELECT count(*) AS crosswalk_rows, count(*) - count(platts_unit_id) AS unmatched_platts,
       count(*) - count(gppd_plant_id) AS unmatched_gppd
FROM links"""
