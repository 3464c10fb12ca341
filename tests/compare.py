"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa


def collect_rows(result) -> list[tuple]:
    """Collect the rows of a DataFrame or an Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime):
        return value.timestamp()
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def assert_rows_equal(result, expected_rows) -> None:
    actual, expected = (
        Counter(map(_normalize_value, rows))
        for rows in (collect_rows(result), expected_rows)
    )
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:5]}, missing: {list(expected - actual)[:5]}"


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result, sql: str, data_dir) -> None:
    expected = run_sql(sql, data_dir)
    assert result.schema.names == expected.schema.names
    assert_rows_equal(result, collect_rows(expected))
