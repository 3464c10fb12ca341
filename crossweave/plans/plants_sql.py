"""The power-plant linkage in plain DuckDB SQL, comparing all pairs.

The `*_sql` modules state what the jobs beside them return, as simply as SQL can, and the tests
hold the jobs to that. They expect each table as a view under its own name.
"""

from crossweave.sources.tables import ENTSO, GPPD, PLATTS, Layout


def table(layout: Layout) -> str:
    """A table with empty text as null."""
    columns = (
        f"nullif({name}, '') AS {name}" if kind == "string" else name
        for name, kind in layout.columns.items()
    )
    return f"(SELECT {', '.join(columns)} FROM {layout.name})"


def ascii_lower_sql(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def overlap(a: str, b: str) -> str:
    """The test on `lower` is implied by the exact one, and spares most pairs the slow `translate`."""
    loosely, exactly = (
        f"({x} LIKE '%' || {y} || '%' OR {y} LIKE '%' || {x} || '%')"
        for x, y in (
            (f"lower({a})", f"lower({b})"),
            (ascii_lower_sql(a), ascii_lower_sql(b)),
        )
    )
    return f"IF({loosely}, {exactly}, false)"


def match_condition_sql(a: str, b: str, test=overlap) -> str:
    names, countries = (
        test(f"{a}.{column}", f"{b}.{column}") for column in ("plant_name", "country")
    )
    return f"({a}.unit_fuel = {b}.unit_fuel AND {countries} AND {names})"


def clean_name_sql(text: str) -> str:
    kept = rf"regexp_replace({text}, '[\x{{80}}-\x{{FF}}]', '', 'g')"
    return rf"trim(lower(regexp_replace({kept}, '[^\p{{L}}\p{{N}}_]', ' ', 'g')), ' ')"


def first(source: str, keys: str, order: str = "pos") -> str:
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1)"


def registry_ctes(
    entso: str = table(ENTSO), platts: str = table(PLATTS), gppd: str = table(GPPD)
) -> str:
    """Opens a statement with `e`, `p` and `g`, both targets as `t`, the `units` and the `bridge`."""
    return f"""WITH e AS {entso}, p AS {platts},
    g AS (SELECT * RENAME (country_long AS country, plant_primary_fuel AS unit_fuel) FROM {gppd}),
    t AS (SELECT 'platts' AS registry, platts_unit_id AS id, * FROM p
          UNION ALL BY NAME SELECT 'gppd' AS registry, gppd_plant_id AS id, * FROM g),
    everything AS (FROM t UNION ALL BY NAME SELECT 'entso' AS registry, entso_unit_id AS id, * FROM e),
    targets AS (SELECT unnest(['platts', 'gppd']) AS registry),
    units AS {first("e", "entso_unit_id")},
    bridge AS (SELECT p.pos AS platts_pos, g.pos AS gppd_pos, platts_plant_id, platts_unit_id, gppd_plant_id
               FROM p JOIN g USING (platts_plant_id))"""


def link_sql(rows: str, test=overlap) -> str:
    """`rows`, which `pos` tells apart, with their direct and their final ids."""

    def direct(target: str, id_column: str) -> str:
        return f"""(SELECT u.pos, first({id_column} ORDER BY x.pos) AS id, count(*) AS n,
                           first(platts_plant_id ORDER BY x.pos) AS plant_key
                    FROM {rows} u JOIN {target} x ON {match_condition_sql("u", "x", test)} GROUP BY u.pos)"""

    return f"""(SELECT u.*, dp.id AS platts_direct, dg.id AS gppd_direct,
               dp.plant_key AS key_in_platts, dg.plant_key AS key_in_gppd,
               coalesce(dp.n, 0) AS platts_matches, coalesce(dg.n, 0) AS gppd_matches,
               coalesce(dp.id, by_plant.platts_unit_id) AS platts_unit_id,
               coalesce(dg.id, by_unit.gppd_plant_id) AS gppd_plant_id
        FROM {rows} u
        LEFT JOIN {direct("p", "platts_unit_id")} dp ON dp.pos = u.pos
        LEFT JOIN {direct("g", "gppd_plant_id")} dg ON dg.pos = u.pos
        LEFT JOIN {first("bridge", "platts_unit_id", "platts_pos, gppd_pos")} by_unit ON by_unit.platts_unit_id = dp.id
        LEFT JOIN {first("bridge", "gppd_plant_id", "platts_pos, gppd_pos")} by_plant
               ON by_plant.gppd_plant_id = dg.id)"""


IDS = "entso_unit_id, platts_unit_id, gppd_plant_id"
WITH_REGISTRIES = registry_ctes()
WITH_LINKS = f"""{WITH_REGISTRIES}, links AS {link_sql("units")},
    target_links AS (SELECT *, IF(registry = 'platts', platts_unit_id, gppd_plant_id) AS id FROM links, targets)"""
