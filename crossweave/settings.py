"""Spark session settings, including limits on task and broadcast size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.crossweave.broadcastBytes"
TASK_ROWS = "spark.crossweave.taskRows"
CLEANING_INTERVAL = "spark.cleaner.periodicGC.interval"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every Column more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single linkage run generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Run GC more often so that multi-step jobs free the broadcasts of earlier steps.
    CLEANING_INTERVAL: "5min",
}

# Local mode runs everything in one JVM. A small, fixed young generation and a small page size let
# it reuse memory across short stages instead of growing its footprint.
LOCAL_DEFAULTS = {
    "spark.driver.memory": "8g",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:-UseAdaptiveSizePolicy -Xms2g -Xmn700m "
    "-XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "2m",
    "spark.sql.shuffle.partitions": "8",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for linkage jobs. The library also works with any existing session."""
    local_conf = LOCAL_DEFAULTS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("crossweave").config(
        map={**SESSION_DEFAULTS, **local_conf, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes for measured tables, or -1 if the session disables broadcast joins."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES, str(48 << 20)))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows (a few numeric columns each) that a Python task may hold in memory."""
    return int(spark.conf.get(TASK_ROWS, "2000000"))


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy shuffles that Spark should not coalesce by data size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
