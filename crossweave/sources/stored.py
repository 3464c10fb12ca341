"""Parquet tables with idempotent overwrite, append and upsert operations."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from crossweave.files import FileSystemPath
from crossweave.operators.joins import lookup_join
from crossweave.operators.ranking import keep_first
from crossweave.scratch import measure, release


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return a DataFrame that reads from it."""
    FileSystemPath(rows.sparkSession, path).check_replaceable()
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitions(rows: DataFrame, path: str, partition: str) -> None:
    """Overwrite only the partitions present in `rows`. Large partitions are split across tasks."""
    rebalanced_df = rows.hint("rebalance", partition)
    rebalanced_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(partition).parquet(path)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).parquet().limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if FileSystemPath(spark, path).exists():
        return spark.read.schema(schema).parquet(path)
    return empty_table(spark, schema)


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by batch ID. Rewriting a batch overwrites its partition."""

    spark: SparkSession
    path: str
    ddl: str

    def write(self, batch: int, rows: DataFrame) -> DataFrame:
        return replace_table(
            rows.select(StructType.fromDDL(self.ddl).names),
            f"{self.path}/batch={batch}",
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with a batch ID less than `before`."""
        df = read_or_empty(self.spark, self.path, f"{self.ddl}, batch bigint")
        return (df if before is None else df.where(f"batch < {before}")).drop("batch")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of layers, where each key resolves to its rows in the newest layer containing it.

    An upsert writes its rows as a new layer, compacting into it the preceding layers that are at most twice
    its size. This keeps the layer count low and rewrites each row O(log n) times. A layer is committed only
    once the state file lists it, so an interrupted write leaves the table unchanged. Single writer only.

    Each layer is stored in a directory named after the version that wrote it and is never modified or deleted,
    which gives readers snapshot isolation. `retired_layers` lists the layers the current version no longer uses.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]

    def exists(self) -> bool:
        return self._state_file().exists()

    def version(self) -> int:
        """Return the number of committed writes."""
        return self._state()["version"]

    def create(self, rows: DataFrame) -> None:
        self._add_layer(
            rows,
            {"version": 0, "schema": rows.schema.jsonValue(), "layers": []},
            replacing=0,
        )

    def seed(self, build_initial_df: Callable[[], DataFrame]) -> None:
        """Create the table if it does not already exist."""
        if not self.exists():
            self.create(build_initial_df())

    def read(self) -> DataFrame:
        return self._merged(self._layers(self._state()))

    def upsert(self, rows: DataFrame) -> None:
        """Upsert `rows`, replacing all stored rows with matching keys. The input must have one row per key."""
        if not self.exists():
            self.create(rows)
            return
        state, updates = self._state(), measure(rows)
        if updates.count:
            layers = self._layers(state)
            row_count = updates.count
            layers_to_merge = [updates.rows.to(layers[0].schema)]
            while (
                layers
                and (layer_row_count := state["layers"][len(layers) - 1]["rows"])
                <= 2 * row_count
            ):
                layers_to_merge.insert(0, layers.pop())
                row_count += layer_row_count
            self._add_layer(
                self._merged(layers_to_merge), state, replacing=len(layers_to_merge) - 1
            )
        release(updates.rows)

    def retired_layers(self) -> list[str]:
        """Return the layer directories that are safe to delete once no reader is using an earlier version."""
        state = self._state()
        retired = set(range(state["version"])) - {
            layer["number"] for layer in state["layers"]
        }
        return [
            path
            for path in map(self._layer_path, sorted(retired))
            if FileSystemPath(self.spark, path).exists()
        ]

    def _layer_path(self, number: int) -> str:
        return f"{self.path}/rows/{number}"

    def _add_layer(self, rows: DataFrame, state: dict, replacing: int) -> None:
        layers, number = state["layers"], state["version"]
        new_layer = {
            "number": number,
            "rows": replace_table(rows, self._layer_path(number)).count(),
        }
        retained = layers[: len(layers) - replacing]
        self._state_file().write_text(
            json.dumps(
                {
                    **state,
                    "version": state["version"] + 1,
                    "layers": [*retained, new_layer],
                }
            )
        )

    def _layers(self, state: dict) -> list[DataFrame]:
        reader = self.spark.read.schema(StructType.fromJson(state["schema"]))
        return [
            reader.parquet(self._layer_path(layer["number"]))
            for layer in state["layers"]
        ]

    def _merged(self, layers: list[DataFrame]) -> DataFrame:
        base_df, *deltas = layers
        if not deltas:
            return base_df
        latest_df = deltas[0]
        if len(deltas) > 1:
            union_df = reduce(
                DataFrame.union,
                (df.withColumn("_age", lit(-i)) for i, df in enumerate(deltas)),
            )
            latest_df = keep_first(union_df, self.keys, ["_age"]).drop("_age")
        return lookup_join(
            base_df, latest_df.select(*self.keys), self.keys, "anti"
        ).unionByName(latest_df)

    def _state_file(self) -> FileSystemPath:
        return FileSystemPath(self.spark, f"{self.path}/_state.json")

    def _state(self) -> dict:
        return json.loads(self._state_file().read_text())
