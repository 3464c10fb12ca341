"""Source tables and the metadata that operators need to process them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame

from crossweave.functions.sql import quoted
from crossweave.operators.ranking import keep_first


@dataclass(frozen=True)
class Registry:
    """A table of records with its id column and ordering column.

    Ids may be duplicated or null. `order_by` must be non-null and unique, as it defines which row is first.
    `columns` maps anchor column names to this registry's column names where the two differ.
    """

    name: str
    rows: DataFrame
    id: str
    order_by: str = "pos"
    columns: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(
                f"A registry's name becomes part of column names; {self.name!r} cannot."
            )

    def own(self, column: str) -> str:
        """Map an anchor column name to its name in this registry."""
        return self.columns.get(column, column)

    def with_rows(self, df: DataFrame) -> Registry:
        return replace(self, rows=df)

    def deduplicated(self) -> Registry:
        """Return a copy with only the first row for each id. Null ids form one group."""
        return self.with_rows(keep_first(self.rows, [self.id], [self.order_by]))

    def identified(self) -> Registry:
        """Return a copy with only the rows that have a non-null id."""
        return self.with_rows(self.rows.where(f"{quoted(self.id)} IS NOT NULL"))

    def select(self, columns: Sequence[str]) -> DataFrame:
        """Select `registry`, `pos`, `record_id` and `columns`, aliased to the anchor's column names."""
        return self.rows.selectExpr(
            f"'{self.name}' AS registry",
            f"{quoted(self.order_by)} AS pos",
            f"{quoted(self.id)} AS record_id",
            *(f"{quoted(self.own(name))} AS {quoted(name)}" for name in columns),
        )


def union_registries(
    registries: Sequence[Registry], columns: Sequence[str]
) -> DataFrame:
    """Union the registries into one DataFrame so that a single job can process them all."""
    return reduce(
        DataFrame.union, (registry.select(columns) for registry in registries)
    )


def explode_registries(
    df: DataFrame, registries: Sequence[Registry], **column_templates: str
) -> DataFrame:
    """Repeat each row once per registry, adding `registry` and a column for each SQL template.

    In a template, `{name}` is replaced with the registry's name and `{id}` with its id column.
    """

    def build_fields_sql(registry: Registry) -> str:
        templates = {"registry": "'{name}'", **column_templates}.items()
        return ", ".join(
            f"{sql.format(name=registry.name, id=quoted(registry.id))} AS {name}"
            for name, sql in templates
        )

    return df.selectExpr(
        "*",
        f"inline(array({', '.join(f'struct({build_fields_sql(reg)})' for reg in registries)}))",
    )
