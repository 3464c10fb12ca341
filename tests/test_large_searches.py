"""Searches between tables too large to broadcast stay exact without materializing or shuffling false-positive candidates.

All names are synthetic.
"""

import random
from string import ascii_lowercase

import pytest

from crossweave import similar_pairs
from crossweave.operators import similarity
from crossweave.operators.candidates import fetch_pairs
from crossweave.operators.joins import group_by_cell
from crossweave.scratch import measure
from crossweave.settings import BROADCAST_BYTES, TASK_ROWS
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.odd_tables import create_df


@pytest.fixture(autouse=True)
def too_large_to_broadcast(configure):
    configure(BROADCAST_BYTES, -1)


def create_name_dfs(spark, *name_lists):
    return [create_df(spark, "name string", zip(names)) for names in name_lists]


def test_signatures_are_not_materialized_and_collisions_are_not_shuffled(
    spark, monkeypatch, written
):
    """All names use the same letters, so every pair shares a signature."""
    rng, candidate_counts = random.Random(5), []
    left = ["".join(rng.sample(ascii_lowercase[:14], 14)) for _ in range(150)]
    right = [name[:6] + name[7:] for name in left]

    def spy_fetch_pairs(candidates, *sides):
        candidate_counts.append((measured := measure(candidates)).count)
        return fetch_pairs(measured.rows, *sides)

    monkeypatch.setattr(similarity, "fetch_pairs", spy_fetch_pairs)
    expected = [
        (a, b, score)
        for a in left
        for b in right
        if (score := brute_force.score_above_cutoff(a, b))
    ]
    assert_rows_equal(
        similar_pairs(*create_name_dfs(spark, left, right), "name"), expected
    )
    assert candidate_counts[0] <= 2 * len(expected)
    assert max(count for _, count in written) <= 4 * len(left)


def test_group_by_cell_joins_each_pair_once_and_splits_hot_key(spark, configure):
    configure(TASK_ROWS, 400)
    left, right = (
        spark.range(count).selectExpr("id", "IF(id < 600, 0, id) AS _key")
        for count in (700, 900)
    )

    def join_cell(pdf):
        pairs = pdf[pdf.is_left].merge(pdf[~pdf.is_left], on="_key")
        return pairs[["id_x", "id_y"]].assign(held=len(pdf))

    pairs = group_by_cell(left, right, "id", 1600).applyInPandas(
        join_cell, "id_x long, id_y long, held long"
    )
    pair_count, distinct_count, max_cell_rows = pairs.selectExpr(
        "count(*)", "count(DISTINCT id_x, id_y)", "max(held)"
    ).first()
    assert pair_count == distinct_count == 600**2 + 100 and max_cell_rows <= 400
