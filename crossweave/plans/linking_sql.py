"""DuckDB reference queries for the jobs in `linking` and `resumable`."""

from crossweave.plans.plants_sql import IDS, WITH_LINKS, WITH_REGISTRIES, link_sql


def _literal_overlap(a: str, b: str) -> str:
    return f"(contains(lower({a}), lower({b})) OR contains(lower({b}), lower({a})))"


def _csv_field_sql(value: str) -> str:
    quoted = f"""('"' || replace({value}, '"', '""') || '"')"""
    return (
        rf"""IF(regexp_matches({value}, '[",\r\n]'), {quoted}, coalesce({value}, ''))"""
    )


CROSSWALK = f"{WITH_LINKS} SELECT {IDS} FROM links"

LITERAL_CROSSWALK = (
    f"{WITH_REGISTRIES} SELECT {IDS} FROM {link_sql('units', _literal_overlap)}"
)

CROSSWALK_BY_COUNTRY = f"{WITH_LINKS} SELECT entso_unit_id, country, platts_unit_id, gppd_plant_id FROM links"

RUN_REPORT = f"""{WITH_LINKS}
SELECT (SELECT count(*) FROM e) AS entso_rows, (SELECT count(*) FROM p) AS platts_rows,
       (SELECT count(*) FROM g) AS gppd_rows, count(*) AS crosswalk_rows,
       count(*) - count(platts_unit_id) AS unmatched_platts, count(*) - count(gppd_plant_id) AS unmatched_gppd
FROM links"""

CROSSWALK_FILE_LINES = f"""{WITH_LINKS}
SELECT 1::BIGINT AS line_no, 'entso_unit_id,platts_unit_id,gppd_plant_id' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY pos), concat_ws(',', {", ".join(map(_csv_field_sql, IDS.split(", ")))}) FROM links"""
