"""Resumable linkage for long runs, with output partitioned and checkpointed by country."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crossweave.operators.joins import lookup_join
from crossweave.operators.linkage import Linker
from crossweave.plans.plants import TARGET_IDS, Plants, plant_linker
from crossweave.scratch import measure, scratch_path, scratch_scope
from crossweave.sources.stored import read_or_empty, replace_partitions

# A path-safe partition value for each country, unique even when spellings differ only in case or whitespace.
_PARTITION_DIR_SQL = """IF(country IS NULL, 'none',
    concat(left(regexp_replace(country, '[^A-Za-z]+', '_'), 24), '-', md5(country))) AS country_folder"""
_LINK_COLUMNS = ["entso_unit_id", "country", *TARGET_IDS]


@dataclass(frozen=True)
class CountryCrosswalk:
    """A crosswalk stored in `links`, partitioned by country, with completed countries tracked in `complete`."""

    spark: SparkSession
    path: str

    def complete_countries(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/complete", "country string")

    def read(self) -> DataFrame:
        """Return the links for completed countries only."""
        links = read_or_empty(
            self.spark,
            f"{self.path}/links",
            ", ".join(f"{name} string" for name in _LINK_COLUMNS),
        )
        return lookup_join(
            links.select(_LINK_COLUMNS), self.complete_countries(), ["country"], "semi"
        )

    def fill(
        self, plants: Plants, steps: int = 8, stop_after: int | None = None
    ) -> None:
        """Link the remaining countries in up to `steps` batches, marking each batch complete once it is written.

        Partially written countries are overwritten. `stop_after` limits the number of batches,
        for runs that must fit within a time window.
        """
        with scratch_scope(self.spark):
            pending_units = lookup_join(
                plants.units, self.complete_countries(), ["country"], "anti"
            )
            units = measure(
                pending_units.selectExpr(
                    "*", f"pmod(xxhash64(country), {steps}) AS step"
                ),
                steps="to_json(sort_array(collect_set(step)))",
            )
            pending_steps = json.loads(units.figures["steps"])[:stop_after]
            linker = plant_linker(plants.targets, once=len(pending_steps) < 2)
            for step in pending_steps:
                self._store(units.rows.where(f"step = {step}"), linker)

    def _store(self, units: DataFrame, linker: Linker) -> None:
        with scratch_scope(self.spark):
            links = linker.link(units).selectExpr(*_LINK_COLUMNS, _PARTITION_DIR_SQL)
            replace_partitions(links, f"{self.path}/links", "country_folder")
        units.select("country").distinct().write.mode("append").parquet(
            f"{self.path}/complete"
        )


def link_resumable_by_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the crosswalk by country in two runs: the first stops halfway, and the second resumes and finishes."""
    plants = Plants.load(spark, data_dir)
    path = output or scratch_path(spark, "by-country")
    CountryCrosswalk(spark, path).fill(plants, steps=2, stop_after=1)
    resumed = CountryCrosswalk(spark, path)
    resumed.fill(plants, steps=1)
    return resumed.read()
