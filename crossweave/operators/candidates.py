"""Shared helpers for candidate pair generation: blocking keys and late materialization of candidate rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, IntegralType

from crossweave.files import FileSystemPath
from crossweave.functions.sql import other, quoted
from crossweave.operators.joins import exceeds_broadcast_limit, prefilter_for_join
from crossweave.scratch import MaterializedTable, measure, task_count
from crossweave.settings import shuffle_tasks

# Input bytes per core at which Spark keeps all cores busy without a repartition.
BYTES_PER_CORE = 4 << 20


@dataclass(frozen=True)
class BlockingColumns:
    """Names and types of the columns a pair must match on exactly. Their hash is part of every search key."""

    types: Mapping[str, str]

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> BlockingColumns:
        def widen_type(data_type: DataType) -> str:
            return (
                "bigint"
                if isinstance(data_type, IntegralType)
                else data_type.simpleString()
            )

        return cls({name: widen_type(rows.schema[name].dataType) for name in columns})

    def key_sql(self, rename: Callable[[str], str] = str) -> str:
        cast_exprs = (
            f"CAST({quoted(rename(name))} AS {data_type})"
            for name, data_type in self.types.items()
        )
        return f"xxhash64({', '.join(['0', *cast_exprs])})"

    def check_comparable(self, right: BlockingColumns) -> None:
        """Raise `TypeError` if the blocking columns of the two sides differ.

        Equal values of different types hash differently, which would silently drop their pairs.
        """
        if list(self.types.items()) != list(right.types.items()):
            raise TypeError(
                f"Columns that must be equal need the same types, not {self.types} and {right.types}."
            )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition `rows` for expensive per-row work. Skip the shuffle if the input files are large or numerous."""
    spark = rows.sparkSession
    files = rows.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = shuffle_tasks(spark)
    cumulative_sizes = accumulate(
        FileSystemPath(spark, unquote(path)).size() for path in files
    )
    is_large = len(files) > 8 * num_partitions or any(
        total >= num_cores * BYTES_PER_CORE for total in cumulative_sizes
    )
    return rows if is_large else rows.repartition(num_partitions)


def numbered(rows: DataFrame, **figures: str) -> MaterializedTable:
    """Add a unique `_row` ID to `rows` and materialize the result with `measure`."""
    return measure(
        rows.selectExpr("monotonically_increasing_id() AS _row", "*"), **figures
    )


def fetch_pairs(
    candidates: DataFrame, left: MaterializedTable, right: MaterializedTable
) -> DataFrame:
    """Join each distinct pair of `_row` IDs in `candidates` to its rows, aliasing right columns as `other_<name>`."""
    spark = candidates.sparkSession
    id_columns = ["_row", other("_row")]
    pairs = candidates.toDF(*id_columns).distinct()
    right_df = right.rows.toDF(*map(other, right.rows.columns))
    if exceeds_broadcast_limit(spark, right.count):
        pairs_table = measure(pairs)
        pairs = pairs_table.rows
        if pairs_table.count < right.count:
            right_df = prefilter_for_join(right_df, pairs_table, id_columns[1:])
    num_partitions = task_count(spark, left.count + right.count, least=10_000)
    if 1 < num_partitions <= shuffle_tasks(spark):
        # Verifying a pair is expensive, but Spark would coalesce this little data into a single partition.
        pairs = pairs.repartition(num_partitions)
    return pairs.join(left.rows, id_columns[0]).join(right_df, id_columns[1])
