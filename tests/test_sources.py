"""Tests for reading registries by path and for the tables that jobs persist. All file contents are synthetic."""

import logging
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crossweave import Layout, scratch
from crossweave.sources import stored
from crossweave.sources.stored import BatchTable, KeyedTable
from tests.compare import assert_rows_equal
from tests.odd_tables import create_df

SHOPS = Layout(
    "shops",
    {"pos": "bigint", "id": "string", "name": "string", "size": "double"},
    optional=["size"],
)


def write_files(tmp_path, **files):
    delivery_dir = tmp_path / "delivery"
    for name, content in files.items():
        (delivery_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (delivery_dir / f"{name}.csv").write_bytes(content.encode())
    return str(delivery_dir)


def test_upsert_write_amplification_is_bounded(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"])
    expected = dict.fromkeys(range(50_000), -1)
    table.create(create_df(spark, "id long, note int", expected.items()))
    initial_files, row_counts = set(tmp_path.glob("table/rows/*/*.parquet")), {}
    for batch_id in range(9):
        changes = {key: batch_id for key in [None, *range(batch_id % 3, 60_000, 3_000)]}
        table.upsert(
            create_df(spark, "note int, id long", zip(changes.values(), changes))
        )
        expected |= changes
        row_counts |= {
            path: pq.read_metadata(path).num_rows
            for path in tmp_path.glob("table/rows/*/*.parquet")
        }
    assert_rows_equal(table.read(), expected.items())
    active_layers = set(map(str, tmp_path.glob("table/rows/*"))) - set(
        table.retired_layers()
    )
    assert (
        all(str(path.parent) in active_layers for path in initial_files)
        and len(active_layers) <= 4
    )
    assert (
        sum(
            num_rows
            for path, num_rows in row_counts.items()
            if path not in initial_files
        )
        <= 3 * 9 * 21
    )


def test_readers_keep_their_snapshot_across_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"])
    snapshots = []
    for version in range(4):
        table.upsert(spark.range(3).selectExpr("id", f"{version} AS note"))
        snapshots.append(table.read())
    for version, snapshot_df in enumerate(snapshots):
        assert_rows_equal(snapshot_df, [(n, version) for n in range(3)])
    assert table.retired_layers() == [
        f"{tmp_path}/table/rows/{version}" for version in range(3)
    ]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"])
    table.create(spark.range(20).selectExpr("id", "'old' AS note"))
    replace_table = stored.replace_table
    batch_df = spark.range(15, 25).selectExpr("id", "'new' AS note")

    def fail_after_partial_write(df, path):
        replace_table(df.limit(1), path)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(stored, "replace_table", fail_after_partial_write)
        table.upsert(batch_df)
    assert_rows_equal(table.read(), [(n, "old") for n in range(20)])
    table.upsert(batch_df)
    assert_rows_equal(
        table.read(), [(n, "new" if n >= 15 else "old") for n in range(25)]
    )


def test_writing_same_batch_id_overwrites_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), "id bigint")
    assert_rows_equal(table.read(), [])
    for batch_id, start in [(0, 0), (1, 10), (1, 20)]:
        table.write(batch_id, spark.range(start, start + 2))
    assert_rows_equal(table.read(), zip([0, 1, 20, 21]))
    assert_rows_equal(table.read(before=1), zip([0, 1]))


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_tables(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    outer_paths = get_input_paths(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_paths = get_input_paths(scratch.materialize(spark.range(3)))
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in outer_paths + scoped_paths
    )
    assert all(path.exists() for path in outer_paths) and not any(
        path.exists() for path in scoped_paths
    )


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    intermediate_files = []

    def materialize_source():
        intermediate_files.extend((df := scratch.materialize(source_df)).inputFiles())
        return df

    result = scratch.materialize_scoped(spark, materialize_source)
    assert result.count == result.rows.count() == 3
    scratch_files = intermediate_files + result.rows.inputFiles()
    scratch.release(source_df, result.rows)
    assert source_df.count() == 3 and not any(
        Path(uri.removeprefix("file://")).exists() for uri in scratch_files
    )


def test_metrics_are_recomputed_when_observation_event_is_lost(spark, monkeypatch):
    df = create_df(spark, "id long, name string", [(1, "ż"), (5, None)])
    observed = scratch.measure(df, top="max(id)")
    monkeypatch.setattr(scratch, "_observed", lambda observation: {})
    recomputed = scratch.measure(df, top="max(id)")
    for table in (observed, recomputed):
        assert (table.count, table.bytes, table.figures) == (2, 57, {"top": 5})


def test_checkpoint_dir_is_required_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(spark, "table")
