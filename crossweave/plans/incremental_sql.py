"""DuckDB reference queries for the first run of each job in `incremental`, computed by a full relink."""

from crossweave.plans.linking_sql import CROSSWALK
from crossweave.plans.plants_sql import (
    IDS,
    WITH_LINKS,
    WITH_REGISTRIES,
    first,
    link_sql,
    registry_ctes,
    table,
)
from crossweave.sources.tables import ENTSO_CHANGES, GPPD, GPPD_CHANGES, Layout

_UNIT_COLUMNS = "entso_unit_id, unit_capacity, unit_fuel, country, unit_name, plant_name, plant_capacity"
_IDS_DIFFER = "(a.platts_unit_id IS DISTINCT FROM b.platts_unit_id OR a.gppd_plant_id IS DISTINCT FROM b.gppd_plant_id)"


def _latest_changes_sql(feed: Layout, key: str) -> str:
    return first(
        f"{table(feed)} WHERE {key} IS NOT NULL", key, "changed_at DESC, change_id DESC"
    )


_WITH_MERGED = f"""{WITH_LINKS}, latest AS {_latest_changes_sql(ENTSO_CHANGES, "entso_unit_id")},
    merged AS (SELECT {_UNIT_COLUMNS}, change_id AS last_change_id FROM latest WHERE NOT is_delete
               UNION ALL SELECT {_UNIT_COLUMNS}, NULL FROM units ANTI JOIN latest USING (entso_unit_id)),
    numbered AS (SELECT *, row_number() OVER (ORDER BY entso_unit_id) AS pos FROM merged)"""

MERGED_UNITS = f"{_WITH_MERGED} SELECT * FROM merged"

MERGED_CROSSWALK = (
    f"{_WITH_MERGED} SELECT {IDS}, last_change_id FROM {link_sql('numbered')}"
)

CROSSWALK_DIFFERENCE = f"""{_WITH_MERGED}
SELECT entso_unit_id,
       CASE WHEN a.pos IS NULL THEN 'inserted' WHEN b.pos IS NULL THEN 'deleted' ELSE 'updated' END AS effect,
       a.platts_unit_id AS old_platts_unit_id, a.gppd_plant_id AS old_gppd_plant_id,
       b.platts_unit_id AS new_platts_unit_id, b.gppd_plant_id AS new_gppd_plant_id
FROM links a FULL JOIN {link_sql("numbered")} b USING (entso_unit_id)
WHERE entso_unit_id IS NOT NULL AND (a.pos IS NULL OR b.pos IS NULL OR {_IDS_DIFFER})"""

_CHANGED_GPPD = f"""(WITH latest AS {_latest_changes_sql(GPPD_CHANGES, "gppd_plant_id")}, was AS {table(GPPD)}
    SELECT * REPLACE ([0, pos] AS pos) FROM was ANTI JOIN latest USING (gppd_plant_id)
    UNION ALL BY NAME
    SELECT latest.*, IF(pos IS NULL, [1, change_id], [0, pos]) AS pos
    FROM latest LEFT JOIN (SELECT gppd_plant_id, min(pos) AS pos FROM was GROUP BY 1) USING (gppd_plant_id)
    WHERE NOT is_delete)"""

CROSSWALK_AFTER_PLANT_CHANGES = f"""SELECT b.*, {_IDS_DIFFER} AS changed
FROM ({CROSSWALK}) a JOIN ({registry_ctes(gppd=_CHANGED_GPPD)} SELECT {IDS} FROM {link_sql("units")}) b
    ON a.entso_unit_id IS NOT DISTINCT FROM b.entso_unit_id"""

CROSSWALK_HISTORY = f"""{WITH_REGISTRIES},
    records AS (SELECT * EXCLUDE (pos), false AS is_delete FROM units
                UNION ALL BY NAME FROM {first(table(ENTSO_CHANGES), "entso_unit_id, changed_at", "change_id DESC")}),
    states AS (SELECT *, row_number() OVER (ORDER BY entso_unit_id, changed_at NULLS FIRST) AS pos FROM records
               WHERE entso_unit_id IS NOT NULL),
    links AS {link_sql("states")},
    turns AS (SELECT b.*, lead(b.changed_at) OVER (PARTITION BY b.entso_unit_id ORDER BY b.pos) AS valid_to
              FROM links b LEFT JOIN links a ON a.pos = b.pos - 1 AND a.entso_unit_id = b.entso_unit_id
              WHERE a.pos IS NULL OR a.is_delete OR b.is_delete OR {_IDS_DIFFER})
SELECT entso_unit_id, row_number() OVER (PARTITION BY entso_unit_id ORDER BY pos)::INTEGER AS version_no,
       changed_at AS valid_from, valid_to, platts_unit_id, gppd_plant_id
FROM turns WHERE NOT is_delete"""
