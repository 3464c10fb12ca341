"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a result and reading it back truncates its lineage, makes it survive executor loss, and
gives the optimizer accurate size statistics. Tables are stored in a per-application directory under
`spark.checkpoint.dir`, which is deleted when the application exits.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, replace
from threading import Thread
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from crossweave.files import FileSystemPath, remove_temp_subfolder
from crossweave.functions.sql import quoted
from crossweave.settings import CLEANING_INTERVAL, SHUFFLE_CLEANUP

OBSERVATION_TIMEOUT_SECONDS = 30
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Dictionary encoding is slow on hashes and distinct names, and makes file size understate in-memory size.
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can read and write."
    )


def _get_scratch_folder(spark: SparkSession) -> str:
    if scope_folder := _scope_folder.get():
        return scope_folder
    root = _get_scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = str(
            FileSystemPath(spark, root).new_temporary_folder("crossweave")
        )
    return _application_folders[cache_key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared scratch directory."""
    return f"{_get_scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit. Required for long-running jobs."""
    folder = FileSystemPath(spark, _get_scratch_folder(spark)).new_temporary_folder(
        "scope"
    )
    token = _scope_folder.set(str(folder))
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads from it."""
    return _store(rows, scratch_path(rows.sparkSession, "table"))


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _table_folders[stored_df] = path
    return stored_df


def release(*dfs: DataFrame) -> None:
    """Delete tables materialized by this module, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _table_folders.pop(df, None):
            remove_temp_subfolder(df.sparkSession, path)


def materialize_scoped(
    spark: SparkSession, work: Callable[[], DataFrame]
) -> MaterializedTable:
    """Materialize the result of `work` with metrics, then free its scratch tables, shuffle files and broadcasts."""
    path = scratch_path(spark, "table")
    with _eager_shuffle_cleanup(spark), scratch_scope(spark):
        result = _write_with_metrics(work(), path, {})
    _release_unused_broadcasts(spark)
    return result


def _release_unused_broadcasts(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection so that Spark frees unused broadcasts.

    By default, Spark may retain them for up to 30 minutes. Skipped if the session configures its own
    periodic GC interval, as `build_session` does.
    """
    if spark.conf.get(CLEANING_INTERVAL, None) is None:
        spark._jvm.System.gc()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session already sets that option."""
    was_unset = spark.conf.get(SHUFFLE_CLEANUP, None) is None
    if was_unset:
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized table and the metrics collected while writing it.

    `bytes` is the estimated in-memory size. It is infinite if the table contains maps or
    non-numeric arrays, whose size is not estimated.
    """

    rows: DataFrame
    count: int
    bytes: float
    figures: dict[str, Any]

    def select(self, *columns: str) -> MaterializedTable:
        """Select existing columns or numeric SQL expressions, adding 8 bytes per row for each new column."""
        num_added = len(set(columns) - set(self.rows.columns))
        return replace(
            self,
            rows=self.rows.selectExpr(*columns),
            bytes=self.bytes + 8 * num_added * self.count,
        )


def measure(rows: DataFrame, **figures: str) -> MaterializedTable:
    """Materialize `rows`, collecting the row count, size and given SQL aggregates in the same pass."""
    return _write_with_metrics(rows, scratch_path(rows.sparkSession, "table"), figures)


def _write_with_metrics(
    rows: DataFrame, path: str, figures: dict[str, str]
) -> MaterializedTable:
    row_size_sql = " + ".join(
        [
            "8D",
            *(_size_sql(quoted(field.name), field.dataType) for field in rows.schema),
        ]
    )
    metric_exprs = {
        "count": "count(*)",
        "bytes": f"coalesce(sum({row_size_sql}), 0)",
        **figures,
    }
    aggregates = [expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()]
    observation = Observation()
    stored_df = _store(rows.observe(observation, *aggregates), path)
    metrics = _observed(observation) or stored_df.agg(*aggregates).first().asDict()
    return MaterializedTable(
        stored_df,
        metrics["count"],
        metrics["bytes"],
        {name: metrics[name] for name in figures},
    )


def _size_sql(column_sql: str, kind: DataType) -> str:
    if isinstance(kind, (StringType, BinaryType)):
        return f"coalesce(octet_length({column_sql}) + 15, 8)"
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"coalesce(8.125D * array_size({column_sql}) + 24, 8)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _size_sql(f"{column_sql}.{quoted(field.name)}", field.dataType)
                    for field in kind
                ),
            ]
        )
    return "8" if isinstance(kind, AtomicType) else "double('inf')"


def _observed(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics, or an empty dict on timeout, since Spark may drop the listener event."""
    metrics = {}
    thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    thread.start()
    thread.join(OBSERVATION_TIMEOUT_SECONDS)
    return metrics


def task_count(
    spark: SparkSession, rows: int, least: int = 2_000, most: int = 200_000
) -> int:
    """Return the task count for an expensive stage: one per core, adjusted for `least` to `most` rows per task."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(1, min(num_cores, math.ceil(rows / least)), math.ceil(rows / most))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent materialization steps concurrently and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
