"""Validate, load and export registry files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from crossweave.operators.ordered import BlockedWindow
from crossweave.scratch import materialize, scratch_path, run_concurrently
from crossweave.sources.delivered import (
    CsvOptions,
    as_registry,
    check_files,
    load_registries,
    parse_lines,
    readable,
)
from crossweave.sources.registries import EXPORTED, export_registry, read_registry
from crossweave.sources.stored import replace_table
from crossweave.sources.tables import (
    ENTSO,
    REGISTRIES,
    REGISTRY_LINES,
    Layout,
    read_table,
    table_path,
)


def _load_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, REGISTRY_LINES)
    return parse_lines(lines, check_files(lines))


def validate_registry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before a run that each input file is non-empty and its header has the required columns."""
    files = check_files(read_table(spark, data_dir, REGISTRY_LINES))
    return files.select(
        "registry", "file_name", "status", "missing_columns", "data_lines"
    )


def read_registry_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records from all usable files, with the three registries mapped to a common schema."""
    return _standardize_columns(
        readable(_load_parsed_lines(spark, data_dir)), "line_id", "registry"
    )


def read_numbered_records(
    spark: SparkSession, paths: Mapping[str, str], options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Read each registry from its path into a common schema, with `record_no` numbering its records in file order."""

    def load(layout: Layout) -> DataFrame:
        return read_registry(spark, paths[layout.name], layout, options).selectExpr(
            "*", f"'{layout.name}' AS registry"
        )

    registries = run_concurrently(
        spark, *(partial(load, layout) for layout in REGISTRIES)
    )
    window = BlockedWindow(["registry"], "pos")
    records = window.cut(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), registries)
    )
    return _standardize_columns(
        window.running(records, "sum", "1L", "record_no"), "registry", "record_no"
    )


def _standardize_columns(records: DataFrame, *keys: str) -> DataFrame:
    return records.selectExpr(
        *keys,
        """CASE registry WHEN 'entso' THEN entso_unit_id WHEN 'platts' THEN platts_unit_id
           ELSE gppd_plant_id END AS record_id""",
        "plant_name",
        "IF(registry = 'gppd', country_long, country) AS country",
        "IF(registry = 'gppd', plant_primary_fuel, unit_fuel) AS fuel",
        "platts_plant_id",
        "unit_name",
        "unit_capacity",
        "plant_capacity",
    )


def load_anchor_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the anchor registry from the input files exactly as the linkage job does."""
    return load_registries(read_table(spark, data_dir, REGISTRY_LINES), [ENTSO])[0]


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid records to one table per registry and return the quarantine table of invalid lines.

    `output` can then be used as the `data_dir` of other jobs.
    """
    output = output or scratch_path(spark, "intake")
    parsed = materialize(_load_parsed_lines(spark, data_dir))
    for layout in REGISTRIES:
        replace_table(
            as_registry(parsed.where("flaw IS NULL"), layout),
            table_path(output, layout),
        )
    lines = parsed.selectExpr(
        "line_id", "registry", "file_name", "flaw AS reason", "raw_line"
    )
    return replace_table(
        lines.where("reason IS NOT NULL"), f"{output}/quarantine.parquet"
    )


def export_registry_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the anchor as CSV files in the job's input format and return the records read back from them."""
    output = output or scratch_path(spark, "export")
    export_registry(read_table(spark, data_dir, ENTSO), output, ENTSO)
    return read_registry(spark, output, ENTSO, EXPORTED)
