"""The power-plant preset: the role of each registry and the rule used to match them.

`entso` lists generating units and is the anchor. `platts` lists units and `gppd` lists plants; they are
the targets, and share the join key `platts_plant_id`. A unit is the first `entso` row for each id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crossweave.operators.bridge import Bridge
from crossweave.operators.canonicalize import Mode, canonicalize
from crossweave.operators.containment import MatchRule
from crossweave.operators.linkage import Linker, link
from crossweave.operators.registry import Registry, union_registries
from crossweave.operators.values import rewrite_values
from crossweave.scratch import run_concurrently
from crossweave.sources.tables import (
    ENTSO,
    GPPD,
    PLATTS,
    REGISTRIES,
    Layout,
    read_table,
)

MATCH_RULE = MatchRule(overlap=("plant_name", "country"), equal=("unit_fuel",))
COUNTRY_RULE = MatchRule(overlap=("country",))
BRIDGE_KEY = "platts_plant_id"
TARGET_IDS = ["platts_unit_id", "gppd_plant_id"]
CROSSWALK_COLUMNS = ["entso_unit_id", *TARGET_IDS]
CROSSWALK_DDL = ", ".join(f"{name} string" for name in CROSSWALK_COLUMNS)

_ID_COLUMNS = {
    ENTSO.name: "entso_unit_id",
    PLATTS.name: "platts_unit_id",
    GPPD.name: "gppd_plant_id",
}
_SOURCE_COLUMN_NAMES = {
    GPPD.name: {"country": "country_long", "unit_fuel": "plant_primary_fuel"}
}


def registry_of(layout: Layout, rows: DataFrame) -> Registry:
    return Registry(
        layout.name,
        rows,
        _ID_COLUMNS[layout.name],
        columns=_SOURCE_COLUMN_NAMES.get(layout.name, {}),
    )


def load_registry(spark: SparkSession, data_dir: str, layout: Layout) -> Registry:
    return registry_of(layout, read_table(spark, data_dir, layout))


def load_targets(spark: SparkSession, data_dir: str) -> list[Registry]:
    return [load_registry(spark, data_dir, layout) for layout in (PLATTS, GPPD)]


def load_bridge(spark: SparkSession, data_dir: str) -> Bridge:
    return Bridge(*load_targets(spark, data_dir), BRIDGE_KEY)


def plant_linker(targets: Sequence[Registry], once: bool = False) -> Linker:
    """Build a linker that applies the unit match rule to any rows with a plant name, country and fuel."""
    return Linker(targets, MATCH_RULE, BRIDGE_KEY, once=once)


def apply_plant_renames(
    targets: Sequence[Registry], replacements: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return each target row's `plant_name` after applying the replacements, with a `changed` flag."""
    names = union_registries(targets, ["plant_name"]).selectExpr(
        "*", "plant_name AS original"
    )
    renamed = rewrite_values(names, "plant_name", replacements, within)
    return renamed.selectExpr(
        "registry", "pos", "plant_name", "NOT plant_name <=> original AS changed"
    )


@dataclass(frozen=True)
class Plants:
    """The entso, platts and gppd registries."""

    entso: Registry
    platts: Registry
    gppd: Registry

    @classmethod
    def of(cls, entso: DataFrame, platts: DataFrame, gppd: DataFrame) -> Plants:
        """Build the registries from DataFrames that follow the layouts in `sources.tables`."""
        return cls(*map(registry_of, REGISTRIES, (entso, platts, gppd)))

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Plants:
        return cls(
            *run_concurrently(
                spark,
                *(
                    partial(load_registry, spark, data_dir, layout)
                    for layout in REGISTRIES
                ),
            )
        )

    @property
    def all(self) -> list[Registry]:
        return [self.entso, self.platts, self.gppd]

    @property
    def targets(self) -> list[Registry]:
        return [self.platts, self.gppd]

    @property
    def units(self) -> DataFrame:
        return self.entso.deduplicated().rows

    def transformed(self, transform: Callable[[Registry], DataFrame]) -> Plants:
        """Return a copy with each registry's rows replaced by `transform(registry)`."""
        return Plants(
            *(registry.with_rows(transform(registry)) for registry in self.all)
        )

    def canonicalized(self, fuzzy: bool | Mode = True) -> Plants:
        """Canonicalize target plant names to the anchor's spelling in the given mode; `True` means 'sequential'."""
        if not fuzzy:
            return self
        platts, gppd = canonicalize(
            self.entso,
            self.targets,
            "plant_name",
            "sequential" if fuzzy is True else fuzzy,
        )
        return replace(self, platts=platts, gppd=gppd)

    def link(
        self, rule: MatchRule = MATCH_RULE, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return every unit with its two target ids and the detail columns added by `Linker.link`."""
        return link(self.entso, self.targets, rule, BRIDGE_KEY, carry)


def link_plants(
    entso: DataFrame,
    platts: DataFrame,
    gppd: DataFrame,
    fuzzy: bool | Mode = False,
    rule: MatchRule = MATCH_RULE,
) -> DataFrame:
    """Build the crosswalk of the three registries: one row per unit id, with null for unmatched target ids.

    If `fuzzy` is set, target names are first canonicalized in that mode; `True` means 'sequential'.
    """
    plants = Plants.of(*map(Layout.conform, REGISTRIES, (entso, platts, gppd)))
    return plants.canonicalized(fuzzy).link(rule).select(CROSSWALK_COLUMNS)
