"""DuckDB SQL reference queries for the jobs in `stewardship`."""

from crossweave.plans.plants_sql import (
    WITH_LINKS,
    WITH_REGISTRIES,
    first,
    match_condition_sql,
    table,
)
from crossweave.sources.tables import MANUAL_LINKS, NAME_ALIASES

_DECISIONS = (
    f"decisions AS {table(MANUAL_LINKS)}, m AS (FROM decisions WHERE NOT is_veto)"
)
_LATEST_FIRST = "decided_at DESC, link_id DESC"
_ALIASES = f"""aliases AS (SELECT old_name, max_by(new_name, alias_id) AS new_name FROM {table(NAME_ALIASES)}
    WHERE old_name IS NOT NULL AND new_name IS NOT NULL GROUP BY old_name)"""

BACKFILLED_LINKS = f"""{WITH_REGISTRIES}, {_DECISIONS}
SELECT link_id, entso_unit_id, coalesce(m.platts_unit_id, b.platts_unit_id) AS platts_unit_id,
       coalesce(m.gppd_plant_id, a.gppd_plant_id) AS gppd_plant_id,
       (m.platts_unit_id IS NULL AND b.platts_unit_id IS NOT NULL)
           OR (m.gppd_plant_id IS NULL AND a.gppd_plant_id IS NOT NULL) AS was_filled
FROM m LEFT JOIN {first("bridge", "platts_unit_id", "platts_pos, gppd_pos")} a ON a.platts_unit_id = m.platts_unit_id
       LEFT JOIN {first("bridge", "gppd_plant_id", "platts_pos, gppd_pos")} b ON b.gppd_plant_id = m.gppd_plant_id"""


def _coalesce_latest_decision(column: str) -> str:
    from_clause = (
        f"FROM m WHERE m.entso_unit_id = u.entso_unit_id AND m.{column} IS NOT NULL"
    )
    return f"coalesce(u.{column}, (SELECT first(m.{column} ORDER BY {_LATEST_FIRST}) {from_clause})) AS {column}"


FILLED_CROSSWALK = f"""{WITH_LINKS}, {_DECISIONS}
SELECT entso_unit_id, {_coalesce_latest_decision("platts_unit_id")}, {_coalesce_latest_decision("gppd_plant_id")} FROM links u"""

CROSSWALK_WITH_OVERRIDES = f"""{WITH_REGISTRIES}, {_DECISIONS},
    named AS (SELECT *, IF(registry = 'platts', platts_unit_id, gppd_plant_id) AS id FROM decisions, targets
              WHERE id IS NOT NULL),
    rulings AS {first("named", "entso_unit_id, registry, id", _LATEST_FIRST)},
    vetoes AS (FROM rulings WHERE is_veto),
    confirmed AS {first("rulings WHERE NOT is_veto", "entso_unit_id, registry", _LATEST_FIRST)},
    matched AS (FROM (SELECT u.pos, entso_unit_id, registry, id, t.pos AS place
                      FROM units u JOIN t ON {match_condition_sql("u", "t")})
                ANTI JOIN vetoes USING (entso_unit_id, registry, id)),
    first_pass AS (SELECT u.pos, u.entso_unit_id, u.registry, coalesce(c.id, d.id) AS id FROM (FROM units, targets) u
                   LEFT JOIN confirmed c ON c.entso_unit_id = u.entso_unit_id AND c.registry = u.registry
                   LEFT JOIN {first("matched", "pos, registry", "place")} d
                          ON d.pos = u.pos AND d.registry = u.registry),
    offers AS (SELECT pos, entso_unit_id, 'gppd' AS registry, gppd_plant_id AS id, platts_pos, gppd_pos
               FROM first_pass f JOIN bridge ON f.id = platts_unit_id WHERE f.registry = 'platts'
               UNION ALL SELECT pos, entso_unit_id, 'platts', platts_unit_id, platts_pos, gppd_pos
               FROM first_pass f JOIN bridge ON f.id = gppd_plant_id WHERE f.registry = 'gppd'),
    allowed AS (FROM offers ANTI JOIN vetoes USING (entso_unit_id, registry, id))
SELECT f.entso_unit_id, max(coalesce(f.id, o.id)) FILTER (registry = 'platts') AS platts_unit_id,
       max(coalesce(f.id, o.id)) FILTER (registry = 'gppd') AS gppd_plant_id
FROM first_pass f LEFT JOIN {first("allowed", "pos, registry", "platts_pos, gppd_pos")} o USING (pos, registry)
GROUP BY f.entso_unit_id"""

MANUAL_LINK_PROBLEMS = f"""{WITH_REGISTRIES}, {_DECISIONS}
SELECT link_id, 'unknown_unit' AS problem FROM m ANTI JOIN e USING (entso_unit_id)
UNION SELECT link_id, 'no_target' FROM m WHERE platts_unit_id IS NULL AND gppd_plant_id IS NULL
UNION SELECT link_id, 'unknown_platts' FROM m ANTI JOIN p USING (platts_unit_id) WHERE platts_unit_id IS NOT NULL
UNION SELECT link_id, 'unknown_gppd' FROM m ANTI JOIN g USING (gppd_plant_id) WHERE gppd_plant_id IS NOT NULL
UNION SELECT link_id, 'not_bridged' FROM m SEMI JOIN p USING (platts_unit_id) SEMI JOIN g USING (gppd_plant_id)
      ANTI JOIN bridge USING (platts_unit_id, gppd_plant_id)
UNION SELECT m.link_id, 'vetoed' FROM m JOIN decisions v USING (entso_unit_id)
      WHERE v.is_veto AND (v.platts_unit_id = m.platts_unit_id OR v.gppd_plant_id = m.gppd_plant_id)"""

RENAMED_PLANTS = f"""{WITH_REGISTRIES}, {_ALIASES}
SELECT registry, pos, coalesce(new_name, t.plant_name) AS plant_name, coalesce(new_name != old_name, false) AS changed
FROM t LEFT JOIN aliases ON old_name = t.plant_name"""

RESOLVED_ALIASES = f"""WITH RECURSIVE {_ALIASES},
    moves AS (FROM aliases WHERE old_name != new_name),
    walk AS (SELECT old_name AS origin, old_name AS name, [old_name] AS path FROM aliases
             UNION ALL SELECT origin, new_name, list_append(path, new_name) FROM walk JOIN moves ON old_name = name
             WHERE NOT list_contains(path, new_name)),
    ends AS (FROM walk ANTI JOIN moves ON old_name = name)
SELECT old_name, name AS final_name, (len(path) - 1)::INTEGER AS n_renames, name IS NULL AS endless
FROM aliases LEFT JOIN ends ON origin = old_name"""
