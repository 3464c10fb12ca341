"""Helpers for reading tables as streams and processing each micro-batch with `foreachBatch`.

Matching requires several shuffles and cannot be expressed as a stream-static join without
comparing all pairs, so each micro-batch runs the batch operators instead. Spark may replay a
micro-batch after a restart, so all writes are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from crossweave.files import FileSystemPath
from crossweave.scratch import measure, scratch_path, scratch_scope
from crossweave.sources.stored import BatchTable
from crossweave.sources.tables import Layout, read_parquet


def read_stream(
    spark: SparkSession, path: str, layout: Layout, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream with the schema of `layout`."""
    reader = spark.readStream.schema(layout.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source_path = FileSystemPath(spark, path)
    if not source_path.exists() or any(source_path.data_files()):
        read_parquet(spark, path, layout)
    if source_path.is_file():
        # The file source requires a directory or a glob, so express the file name as a glob.
        parent_dir, file_name = str(source_path).rsplit("/", 1)
        path = f"{parent_dir}/{{{file_name}}}"
    return layout.conform(reader.parquet(path))


@dataclass(frozen=True)
class StreamJob:
    """A streaming source, its micro-batch handler, and a callable that reads the current result.

    Each micro-batch gets a `serial` column that increases in read order. Checkpoints are stored
    under `folder`, and a job started with the same folder resumes from them.
    """

    stream: DataFrame
    folder: str
    handle: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the job with a trigger such as `processingTime="1 minute"`."""
        writer = self.stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.foreachBatch(self._run_batch).trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write and re-read the micro-batch so it runs in the job's own session, with adaptive query execution.
        spark = self.stream.sparkSession
        with scratch_scope(spark):
            path = scratch_path(spark, "batch")
            batch_df.selectExpr(
                "*", "monotonically_increasing_id() AS serial"
            ).write.parquet(path)
            self.handle(spark.read.parquet(path), batch_id)


def deduplicate_changes(
    changes_df: DataFrame,
    history: BatchTable,
    batch_id: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate changes within the batch and against earlier batches in `history`.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound a state store of IDs. The
    persisted table is used instead, and only files that overlap the batch's ID range are read.
    """
    key_columns = [*within, "change_id"]
    deduped = measure(
        changes_df.dropDuplicates(key_columns),
        low="min(change_id)",
        high="max(change_id)",
    )
    seen_df = history.read(before=batch_id).where(
        col("change_id").between(*deduped.figures.values())
    )
    return deduped.rows.join(seen_df, key_columns, "anti")
