"""DuckDB SQL for the expected output of the jobs in `feeds` once all input has been processed."""

from crossweave.plans.plants_sql import (
    IDS,
    WITH_REGISTRIES,
    link_sql,
    match_condition_sql,
    table,
)
from crossweave.sources.tables import ENTSO_CHANGES, GPPD_CHANGES

_ARRIVALS = f"arrivals AS (SELECT DISTINCT *, change_id AS pos FROM {table(ENTSO_CHANGES)} WHERE NOT is_delete)"

ARRIVAL_LINKS = f"{WITH_REGISTRIES}, {_ARRIVALS} SELECT change_id, changed_at, {IDS} FROM {link_sql('arrivals')}"

DAILY_UNMATCHED = f"""{WITH_REGISTRIES}, {_ARRIVALS}
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, country, count(*) AS n_changes,
       count(*) - count(platts_unit_id) AS unmatched_platts, count(*) - count(gppd_plant_id) AS unmatched_gppd
FROM {link_sql("arrivals")} GROUP BY ALL"""

UNIT_PLANT_PAIRS = f"""WITH {_ARRIVALS},
    plants AS (SELECT DISTINCT *, country_long AS country, plant_primary_fuel AS unit_fuel
               FROM {table(GPPD_CHANGES)} WHERE NOT is_delete)
SELECT a.change_id AS entso_change_id, b.change_id AS gppd_change_id, entso_unit_id, gppd_plant_id
FROM arrivals a JOIN plants b ON {match_condition_sql("a", "b")}
WHERE abs(epoch_us(a.changed_at) - epoch_us(b.changed_at)) <= 336 * 3600 * 1000000::BIGINT"""
