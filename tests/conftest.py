import os
from pathlib import Path

import pytest

from crossweave import score_pairs, scratch
from crossweave.operators import grams, similarity
from crossweave.scratch import measure
from crossweave.settings import BROADCAST_BYTES, build_session
from tests import odd_tables

CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone far from UTC to expose jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # Test stages are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture(params=["small", "large"])
def way(request, configure, monkeypatch):
    """Run the test on both code paths: small inputs, and inputs too large to broadcast."""
    if request.param == "large":
        configure(BROADCAST_BYTES, -1)
        monkeypatch.setattr(grams, "UNCOUNTED_ROWS", 0)


@pytest.fixture(params=["local", "cluster"])
def layout(request, configure):
    """Run the test with local defaults and with cluster-like config: more partitions, no coalescing or broadcasts."""
    if request.param == "cluster":
        for name, value in CLUSTER_LIKE_CONF.items():
            configure(name, value)


@pytest.fixture
def scored(monkeypatch):
    """Record the number of pairs scored by each similarity join."""
    pair_counts = []

    def score_pairs_spy(pairs_df, *args, **kwargs):
        materialized = measure(pairs_df)
        pair_counts.append(materialized.count)
        return score_pairs(materialized.rows, *args, **kwargs)

    monkeypatch.setattr(similarity, "score_pairs", score_pairs_spy)
    return pair_counts


@pytest.fixture
def written(monkeypatch):
    """Record the columns and row count of each materialized intermediate table."""
    tables, original_store = [], scratch._store

    def store_spy(df, path):
        stored_df = original_store(df, path)
        tables.append((stored_df.columns, stored_df.count()))
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_spy)
    return tables


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory):
    """Return the path to a copy of the smallest dataset with edge-case rows added to every table."""
    output_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_with_edge_case_rows(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def larger_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"))
