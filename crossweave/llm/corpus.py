"""Reading tables from a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossweave.files import FileSystemPath

# A Parquet file up to this size usually has a single row group, which only one task can read.
ROW_GROUP_BYTES = 128 << 20
MIN_TASK_BYTES = 1 << 20


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, repartitioning a single small file across the available cores."""
    location = FileSystemPath(spark, path := f"{data_dir}/{table}.parquet")
    df = spark.read.parquet(path)
    if (
        location.is_file()
        and 2 * MIN_TASK_BYTES <= (size := location.size()) <= ROW_GROUP_BYTES
    ):
        return df.repartition(
            min(spark.sparkContext.defaultParallelism, size // MIN_TASK_BYTES)
        )
    return df
