"""Tests that the core operators match plain Spark results and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from crossweave import fill_missing, keep_first, rewrite_values, top_k
from crossweave.operators.joins import lookup_join, spread_join
from crossweave.operators.nearest import nearby_values
from crossweave.operators.ordered import BlockedWindow
from crossweave.plans.incremental import crosswalk_history
from crossweave.plans.incremental_sql import CROSSWALK_HISTORY
from crossweave.settings import BROADCAST_BYTES
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.odd_tables import create_df


@pytest.fixture
def without_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def largest_partition_fraction(df):
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_matches_plain_join_and_balances_partitions(
    spark, configure, without_broadcasts, how
):
    left_df = spark.range(6000).selectExpr(
        "id AS a", "CASE WHEN id < 2000 THEN 0 WHEN id < 5000 THEN id END AS key"
    )
    right_df = spark.range(4000).selectExpr(
        "id AS b", "int(IF(id < 1500, 0, IF(id < 3000, id, NULL))) AS key"
    )
    joined_df = spread_join(left_df, right_df, ["key"], how)
    checksum = ["count(*)", "sum(hash(key, a, b))"]
    assert_rows_equal(
        joined_df.selectExpr(*checksum),
        collect_rows(left_df.join(right_df, "key", how).selectExpr(*checksum)),
    )
    assert largest_partition_fraction(joined_df) < 0.4


def test_aqe_splits_hot_key_in_lookup_join_with_aggregate(
    spark, configure, without_broadcasts
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, id % 500, 0) AS key"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_blocked_window_matches_plain_windows_and_splits_hot_key(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_key_expr = "nullif(IF(id % 4 = 0, id % 5, 0), 1)"
    df = spark.range(3000).selectExpr(
        f"{skewed_key_expr} AS key", "id", "nullif(id % 7, 3) AS value"
    )
    window = BlockedWindow(["key"], "id")
    blocked_df = window.cut(df)
    assert blocked_df.where("key = 0").select(window.block).distinct().count() > 4

    actual_df = window.running(
        window.previous(blocked_df, "value", "before"),
        "sum",
        "coalesce(value, 0)",
        "total",
    )
    desc_window = window.reversed()
    actual_df = desc_window.running(
        desc_window.previous(actual_df, "value", "after"), "max", "hash(id)", "peak"
    ).drop(window.block)
    sort_orders = {
        "lag(value)": "ASC",
        "sum(coalesce(value, 0))": "ASC",
        "lag(value, 1)": "DESC",
        "max(hash(id))": "DESC",
    }
    window_exprs = (
        f"{expr} OVER (PARTITION BY key ORDER BY id {order})"
        for expr, order in sort_orders.items()
    )
    assert_rows_equal(actual_df, collect_rows(df.selectExpr("*", *window_exprs)))


def test_blocked_window_handles_null_sort_key_at_block_end(spark):
    records = [(1, 0, None, "a"), (1, 1, 5, "b"), (1, 1, 6, "c")]
    df = create_df(spark, "key int, _block int, at int, value string", records)
    window = BlockedWindow(["key"], "at")
    actual_df = window.reversed().previous(
        window.previous(df, "value", "before"), "value", "after"
    )
    assert_rows_equal(
        actual_df.select("before", "value", "after"),
        [(None, "a", "b"), ("a", "b", "c"), ("b", "c", None)],
    )


@pytest.mark.parametrize("partitions", [1, 8, 64])
def test_crosswalk_history_is_independent_of_partition_boundaries(
    spark, configure, larger_dir, partitions
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", partitions)
    assert_matches_sql(
        crosswalk_history(spark, larger_dir), CROSSWALK_HISTORY, larger_dir
    )


def test_spread_join_splits_any_number_of_hot_keys(
    spark, configure, without_broadcasts
):
    configure("spark.sql.shuffle.partitions", 32)
    left_df, right_df = (
        spark.range(440_000).selectExpr("id DIV 4 AS key", f"id AS {name}")
        for name in "ab"
    )
    key_partitions_df = spread_join(left_df, right_df, ["key"], cell_rows=1).select(
        "key", spark_partition_id().alias("task")
    )
    key_stats_df = key_partitions_df.groupBy("key").agg(
        F.expr("count(*) AS pairs"), F.expr("min(task) < max(task) AS is_split")
    )
    num_complete_keys, num_split_keys = key_stats_df.selectExpr(
        "count_if(pairs = 16)", "count_if(is_split)"
    ).first()
    assert num_complete_keys == 110_000 and num_split_keys > 109_000


def test_nearby_values_returns_all_nearest_neighbours_with_few_extras(spark):
    rng = random.Random(3)
    values = {100 + rng.random() for _ in range(5000)} | {
        -4.0,
        0.0,
        0.3,
        0.1 + 0.2,
        9.0,
        11.0,
    }
    queries = {100 + rng.random() for _ in range(40)} | {-2.0, 4.0, 10.0, 1e6, -1e6}
    input_dfs = (
        create_df(spark, "key int, x double", [(1, x) for x in [*side, None]])
        for side in (queries, values)
    )
    nearby_df = nearby_values(*input_dfs, ["key"], "x")
    actual = set(collect_rows(nearby_df.select("x", "other_x")))
    for query in queries:
        min_distance = min(abs(query - value) for value in values)
        assert {
            (query, value) for value in values if abs(query - value) == min_distance
        } <= actual
    assert len(actual) < 200 * len(queries)


@pytest.mark.parametrize("limit", [2, 1500])
def test_top_k(spark, limit):
    df = spark.range(4000).selectExpr("id", "nullif(id % 2, 0) AS key")
    expected = [(n, n % 2 or None, n // 2 + 1) for n in range(2 * limit)]
    assert_rows_equal(top_k(df, ["key"], ["id"], limit), expected)


def test_keep_first_returns_entire_first_row_per_key(spark):
    records = [("a", 2, "x"), ("a", 1, None), (None, 4, "y"), (None, 3, "z")]
    df = create_df(spark, "id string, pos long, note string", records)
    assert_rows_equal(keep_first(df, ["id"], ["pos"]), [("a", 1, None), (None, 3, "z")])


def test_rewrite_values_is_not_transitive(spark):
    df = create_df(spark, "name string", zip(["a", "b", "A", None]))
    replacements_df = create_df(
        spark, "old string, new string", [("a", "b"), ("b", "c"), (None, "d")]
    )
    assert_rows_equal(
        rewrite_values(df, "name", replacements_df), zip(["b", "c", "A", None])
    )


def test_rewrite_values_does_not_shuffle_unmatched_rows(spark, configure, layout):
    configure(BROADCAST_BYTES, -1)
    df = spark.range(5000, numPartitions=1).selectExpr("id", "nullif(id, 7) AS value")
    rewritten_df = rewrite_values(
        df, "value", spark.range(50).selectExpr("int(id) AS old", "-id AS new")
    )
    assert_rows_equal(
        rewritten_df,
        [(n, None if n == 7 else -n if n < 50 else n) for n in range(5000)],
    )
    assert largest_partition_fraction(rewritten_df) > 0.95


def test_fill_missing_preserves_non_null_values(spark):
    df = create_df(
        spark,
        "key int, value string",
        [(1, "kept"), (2, None), (3, None), (None, None)],
    )
    fallback_df = create_df(
        spark, "key int, value string", [(1, "unused"), (2, "filled"), (None, "too")]
    )
    filled_df = fill_missing(df, fallback_df, ["key"], ["value"])
    assert_rows_equal(filled_df, [(1, "kept"), (2, "filled"), (3, None), (None, "too")])
