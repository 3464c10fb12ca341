"""Tests for release diffs and the change feed generated from them."""

import logging
from datetime import UTC, datetime

from crossweave import Registry, diff_releases
from crossweave.operators.changes import apply_changes
from crossweave.plans.plants import load_registry
from crossweave.plans.releases import compare_releases
from crossweave.sources.tables import ENTSO, ENTSO_CHANGES, read_table
from tests.compare import assert_rows_equal, collect_rows
from tests.odd_tables import create_df


def test_diff_compares_records_as_row_sets_with_exact_values(spark, layout):
    records = {
        "reordered": (
            [("A", "x", 1.0), ("B", None, None)],
            [("B", None, None), ("A", "x", 1.0), ("A", "x", 1.0)],
        ),
        "zero": ([("A", "x", 0.0)], [("A", "x", -0.0)]),
        "case": ([("A", "é", 1.0)], [("a", "é", 1.0)]),
        "shifted": ([("A", None, 1.0)], [(None, "A", 1.0)]),
        "swapped": (
            [("A", "x", 1.0), ("B", "y", 1.0)],
            [("A", "y", 1.0), ("B", "x", 1.0)],
        ),
        "grown": ([("A", "x", 1.0)], [("A", "x", 1.0), ("A", "x", None)]),
        "gone": ([("A", "x", 1.0)] * 2, []),
        "new": ([], [(None, None, None)]),
        None: ([("A", "x", 1.0)], [("B", "x", 1.0)]),
    }

    def build_release(version):
        rows = enumerate(
            (key, *row)
            for key, versions in records.items()
            for row in versions[version]
        )
        ddl = "pos long, id string, name string, is_new string, size double"
        return Registry(
            "shops", create_df(spark, ddl, [(pos, *row) for pos, row in rows]), "id"
        )

    expected = [(key, "update", ["is_new", "name"]) for key in ("case", "shifted")]
    expected += [("swapped", "update", []), ("grown", "update", ["size"])]
    expected += [("gone", "delete", []), ("new", "insert", [])]
    assert_rows_equal(diff_releases(build_release(0), build_release(1)), expected)


def test_applying_change_feed_to_old_release_yields_new_release(
    spark, odd_dir, tmp_path, caplog
):
    registry = load_registry(spark, odd_dir, ENTSO)
    old = registry.with_rows(registry.rows.where("pmod(pos, 5) != 0"))
    name_expr = "IF(pmod(pos, 3) = 0, upper(plant_name), plant_name) AS plant_name"
    new = registry.with_rows(
        registry.rows.where("pmod(pos, 7) != 0").selectExpr(
            "* EXCEPT (plant_name)", name_expr
        )
    )
    with caplog.at_level(logging.INFO, "crossweave"):
        diff_df = compare_releases(
            [(old, new)], str(tmp_path), datetime(2024, 7, 1, tzinfo=UTC), 1000
        )

    feed_df = read_table(spark, str(tmp_path), ENTSO_CHANGES)
    assert sorted(row.change_id for row in feed_df.collect()) == list(
        range(1000, 1000 + feed_df.count())
    )
    delete_flags_df = diff_df.selectExpr("record_id", "change_type = 'delete'")
    assert_rows_equal(
        feed_df.select(old.id, "is_delete").distinct(), collect_rows(delete_flags_df)
    )
    old_df, new_df = (
        release.identified().deduplicated().rows.drop("pos") for release in (old, new)
    )
    assert_rows_equal(
        apply_changes(old_df, feed_df, old.id).select(new_df.columns),
        collect_rows(new_df),
    )
    null_id_counts = tuple(
        release.rows.where(f"{old.id} IS NULL").count() for release in (old, new)
    )
    assert (
        "entso: %d old and %d new row(s) have no id" % null_id_counts in caplog.messages
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/entso_without_id.parquet"),
        zip(("old", "new"), null_id_counts),
    )
