"""DuckDB SQL reference queries for the jobs in `variants`."""

from crossweave.plans.plants_sql import (
    IDS,
    WITH_LINKS,
    WITH_REGISTRIES,
    clean_name_sql,
    first,
    link_sql,
    match_condition_sql,
    overlap,
    registry_ctes,
    table,
)
from crossweave.sources.tables import ENTSO, GPPD, PLATTS, SPELLINGS, Layout


def _strip_accents_sql(layout: Layout, *columns: str) -> str:
    template = "nullif(translate(lower(strip_accents({0})), 'łøđ', 'lod'), '') AS {0}"
    return f"(SELECT * REPLACE ({', '.join(map(template.format, columns))}) FROM {table(layout)})"


def _normalize_spellings_sql(
    layout: Layout, country_column: str, fuel_column: str
) -> str:
    def normalize_column(topic: str, column: str) -> str:
        from_clause = f"FROM {table(SPELLINGS)} WHERE topic = '{topic}' AND spelling = {column} AND preferred IS NOT NULL"
        return f"coalesce((SELECT max_by(preferred, spelling_id) {from_clause}), {column}) AS {column}"

    return f"(SELECT * REPLACE ({normalize_column('country', country_column)}, {normalize_column('fuel', fuel_column)}) FROM {table(layout)})"


_WITHOUT_ACCENTS = registry_ctes(
    _strip_accents_sql(ENTSO, "plant_name", "country"),
    _strip_accents_sql(PLATTS, "plant_name", "country"),
    _strip_accents_sql(GPPD, "plant_name", "country_long"),
)
_WITH_SPELLINGS = registry_ctes(
    _normalize_spellings_sql(ENTSO, "country", "unit_fuel"),
    _normalize_spellings_sql(PLATTS, "country", "unit_fuel"),
    _normalize_spellings_sql(GPPD, "country_long", "plant_primary_fuel"),
)

CROSSWALK_WITHOUT_ACCENTS = f"{_WITHOUT_ACCENTS} SELECT {IDS} FROM {link_sql('units')}"

PREFERRED_SPELLINGS = f"{_WITH_SPELLINGS} SELECT registry, pos, id AS record_id, country, unit_fuel FROM everything"

CROSSWALK_WITH_SPELLINGS = f"""{_WITH_SPELLINGS}
SELECT entso_unit_id, country, unit_fuel, platts_unit_id, gppd_plant_id FROM {link_sql("units")}"""

DISTINCTIVE_WORD_LINKS = f"""{WITH_REGISTRIES},
    names AS (SELECT plant_name FROM e WHERE plant_name IS NOT NULL
              UNION SELECT plant_name FROM g WHERE plant_name IS NOT NULL),
    words AS (SELECT DISTINCT plant_name, unnest(regexp_extract_all({clean_name_sql("plant_name")}, '[^ _]+')) AS word
              FROM names),
    common AS (SELECT word FROM words GROUP BY word
               HAVING count(*) >= 5 AND 500 * count(*) > (SELECT count(*) FROM names)),
    signed AS (SELECT plant_name, string_agg(word, ' ' ORDER BY word) AS signature
               FROM words ANTI JOIN common USING (word) GROUP BY plant_name),
    u AS (FROM units LEFT JOIN signed USING (plant_name)),
    x AS (FROM g JOIN signed USING (plant_name))
SELECT entso_unit_id, u.signature, first(gppd_plant_id ORDER BY x.pos) AS gppd_plant_id
FROM u LEFT JOIN x ON u.signature = x.signature AND u.unit_fuel = x.unit_fuel AND {overlap("u.country", "x.country")}
GROUP BY ALL"""

UNITS_BY_CAPACITY = f"""{WITH_LINKS},
    lead AS {first("p", "platts_unit_id")},
    candidates AS (SELECT lead.platts_unit_id AS first_unit_id, p.* FROM lead JOIN p USING (platts_plant_id)
                   WHERE p.platts_unit_id IS NOT NULL
                   UNION ALL SELECT platts_unit_id, * FROM lead WHERE platts_plant_id IS NULL)
SELECT entso_unit_id, first_unit_id, c.platts_unit_id AS best_unit_id,
       abs(u.unit_capacity - c.unit_capacity) AS capacity_gap
FROM links u JOIN candidates c ON first_unit_id = u.platts_unit_id
QUALIFY row_number() OVER (PARTITION BY entso_unit_id
    ORDER BY coalesce(u.unit_fuel = c.unit_fuel, false) DESC, capacity_gap NULLS LAST, c.pos) = 1"""

LINKS_SPREAD_TO_SISTERS = f"""{WITH_LINKS},
    votes AS (SELECT plant_name, country, gppd_plant_id AS id, count(*) AS n FROM links
              WHERE gppd_plant_id IS NOT NULL GROUP BY ALL)
SELECT entso_unit_id, coalesce(gppd_plant_id, id) AS gppd_plant_id,
       links.gppd_plant_id IS NULL AND id IS NOT NULL AS inherited
FROM links LEFT JOIN {first("votes", "plant_name, country", "n DESC, id")} USING (plant_name, country)"""

PROPOSED_BRIDGE_KEYS = f"""{WITH_REGISTRIES},
    broken AS (FROM g ANTI JOIN p USING (platts_plant_id)),
    found AS (SELECT b.pos, min_by(p.platts_plant_id, p.pos) AS proposed_key, count(DISTINCT p.platts_plant_id) AS n
              FROM broken b JOIN p ON {match_condition_sql("b", "p")} WHERE p.platts_plant_id IS NOT NULL GROUP BY b.pos)
SELECT pos, gppd_plant_id, platts_plant_id AS old_key, proposed_key, coalesce(n, 0) AS n_keys
FROM broken LEFT JOIN found USING (pos)"""

FILLED_BRIDGE_KEYS = f"""SELECT x.* REPLACE (coalesce(platts_plant_id, proposed_key) AS platts_plant_id)
FROM {table(GPPD)} x LEFT JOIN (FROM ({PROPOSED_BRIDGE_KEYS}) WHERE n_keys = 1) USING (pos)"""

MERGED_UNIT_RECORDS = f"""{WITH_LINKS}
SELECT entso_unit_id, u.platts_unit_id, u.gppd_plant_id,
       coalesce(a.platts_plant_id, b.platts_plant_id) AS platts_plant_id, u.plant_name,
       list_sort(list_distinct([nullif(a.plant_name, u.plant_name), nullif(b.plant_name, u.plant_name)]))
           AS other_names,
       u.country, u.unit_fuel, coalesce(u.unit_name, a.unit_name) AS unit_name,
       coalesce(u.unit_capacity, a.unit_capacity) AS unit_capacity,
       coalesce(u.plant_capacity, b.plant_capacity) AS plant_capacity
FROM links u LEFT JOIN {first("p", "platts_unit_id")} a ON a.platts_unit_id = u.platts_unit_id
             LEFT JOIN {first("g", "gppd_plant_id")} b ON b.gppd_plant_id = u.gppd_plant_id"""
