"""Schemas and Parquet readers for the power plant tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class InputError(ValueError):
    """Raised when an input is missing or invalid. The message starts with the table name."""

    def __init__(self, table: str, reason: str):
        super().__init__(f"{table}: {reason}")
        self.table = table


@dataclass(frozen=True)
class Layout:
    """A table schema: column names and types. Columns are required unless listed in `optional`.

    Empty strings are converted to null except in `verbatim` columns, which allows predicate pushdown on those.
    """

    name: str
    columns: Mapping[str, str]
    optional: Sequence[str] = ()
    verbatim: Sequence[str] = ()

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the schema's columns by name, converting empty strings to null unless `verbatim`."""
        input_columns = set(rows.columns)
        if missing := [name for name in self.required if name not in input_columns]:
            raise InputError(self.name, f"missing column(s) {', '.join(missing)}")

        def build_column_expr(name: str, dtype: str) -> str:
            cast_sql = f"CAST({name if name in input_columns else 'NULL'} AS {dtype})"
            empty_as_null = dtype == "string" and name not in self.verbatim
            return (
                f"IF({cast_sql} = '', NULL, {cast_sql}) AS {name}"
                if empty_as_null
                else f"{cast_sql} AS {name}"
            )

        return rows.selectExpr(
            *(build_column_expr(name, dtype) for name, dtype in self.columns.items())
        )


def _columns(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


_ENTSO_DDL = """entso_unit_id string, unit_capacity double, unit_fuel string, country string, unit_name string,
    plant_name string, plant_capacity double"""
_PLATTS_DDL = """platts_unit_id string, platts_plant_id string, plant_name string, country string, unit_fuel string,
    unit_name string, unit_capacity double"""
_GPPD_DDL = """gppd_plant_id string, plant_name string, country_long string, plant_primary_fuel string,
    platts_plant_id string, plant_capacity double"""
_CHANGE_DDL = (
    "change_id bigint, changed_at timestamp, received_at timestamp, is_delete boolean"
)

ENTSO = Layout("entso", _columns(f"pos bigint, {_ENTSO_DDL}"))
PLATTS = Layout(
    "platts",
    _columns(f"pos bigint, {_PLATTS_DDL}"),
    optional=("unit_name", "unit_capacity"),
)
GPPD = Layout(
    "gppd", _columns(f"pos bigint, {_GPPD_DDL}"), optional=("plant_capacity",)
)
REGISTRIES = (ENTSO, PLATTS, GPPD)

ENTSO_CHANGES = Layout("entso_changes", _columns(f"{_CHANGE_DDL}, {_ENTSO_DDL}"))
GPPD_CHANGES = Layout(
    "gppd_changes", _columns(f"{_CHANGE_DDL}, {_GPPD_DDL}"), optional=GPPD.optional
)
REGISTRY_LINES = Layout(
    "registry_lines",
    _columns("line_id bigint, registry string, file_name string, raw_line string"),
    verbatim=("registry", "raw_line"),
)
REVIEW_PAIRS = Layout(
    "review_pairs",
    _columns(
        """pair_id bigint, entso_unit_id string, gppd_plant_id string, entso_name string, gppd_name string,
        entso_country string, gppd_country string, entso_fuel string, gppd_fuel string,
        entso_capacity double, gppd_capacity double, is_match boolean"""
    ),
)
MANUAL_LINKS = Layout(
    "manual_links",
    _columns(
        """link_id bigint, decided_at timestamp, is_veto boolean, entso_unit_id string,
        platts_unit_id string, gppd_plant_id string"""
    ),
)
NAME_ALIASES = Layout(
    "name_aliases", _columns("alias_id bigint, old_name string, new_name string")
)
SPELLINGS = Layout(
    "spellings",
    _columns("spelling_id bigint, topic string, spelling string, preferred string"),
)


def table_path(data_dir: str, layout: Layout) -> str:
    """Return the path of a table in `data_dir`, which may be a single file or a directory."""
    return f"{data_dir}/{layout.name}.parquet"


def read_parquet(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    try:
        df = spark.read.parquet(path)
    except (AnalysisException, Py4JJavaError) as error:
        raise InputError(layout.name, f"no readable Parquet table at {path}") from error
    return layout.conform(df)


def read_table(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, layout), layout)
