"""DuckDB reference queries for the jobs in `fuzzy` that do not need a name similarity score."""

from crossweave.plans.plants_sql import WITH_REGISTRIES, clean_name_sql

CLEAN_NAMES = f"""{WITH_REGISTRIES}
SELECT plant_name, clean_name,
       coalesce(array_to_string(list_sort(regexp_extract_all(clean_name, '[^ ]+')), ' '), '') AS sorted_words, n_rows
FROM (SELECT plant_name, {clean_name_sql("plant_name")} AS clean_name, count(*) AS n_rows
      FROM everything WHERE plant_name IS NOT NULL GROUP BY plant_name)"""
