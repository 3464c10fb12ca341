"""Sampling and sketching jobs stay within their error bounds."""

import random
from collections import Counter, defaultdict
from statistics import mean
from string import ascii_lowercase

import pytest

from crossweave.operators.lookalikes import find_trigram_pairs
from crossweave.plans import audits, audits_sql, estimates
from crossweave.settings import BROADCAST_BYTES
from tests.brute_force import Expected, clean
from tests.compare import assert_rows_equal, collect_rows, run_sql
from tests.odd_tables import create_df


@pytest.mark.parametrize("data", ["odd_dir", "larger_dir", "empty_dir"])
def test_approx_similar_names_has_high_recall_and_no_false_positives(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    entso, gppd = (
        {
            name: {name[n : n + 3] for n in range(len(name) - 2)}
            for name in map(clean, Expected(data_dir).names(registry))
        }
        for registry in ("entso", "gppd")
    )
    similarities = (
        (a, b, len(x & y) / len(x | y))
        for a, x in entso.items()
        for b, y in gppd.items()
        if x & y
    )
    expected = {pair for pair in similarities if pair[2] >= 0.6}

    actual = collect_rows(estimates.approx_similar_names(spark, data_dir))
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected)
    assert {pair for pair in expected if pair[0] == pair[1]} <= set(actual) <= expected


def test_large_trigram_search_does_not_materialize_band_keys(spark, configure, written):
    """The synthetic names have a common suffix, so many pairs below the threshold share an LSH band."""
    configure(BROADCAST_BYTES, -1)
    rng = random.Random(9)
    left = [
        f"{''.join(rng.choices(ascii_lowercase, k=12))} power station"
        for _ in range(200)
    ]
    right = [*left[:50], *left[:5], *(name[1:] for name in left[50:])]
    trigrams = {
        name: {name[n : n + 3] for n in range(len(name) - 2)} for name in left + right
    }
    similarities = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a in left
        for b in right
    )
    actual = find_trigram_pairs(
        *(create_df(spark, "name string", zip(names)) for names in (left, right)),
        "name",
    )
    assert_rows_equal(actual, [pair for pair in similarities if pair[2] >= 0.6])
    assert max(count for _, count in written) <= len(right)


@pytest.mark.parametrize("data", ["odd_dir", "larger_dir", "empty_dir"])
def test_approx_registry_overlap_is_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    actual = collect_rows(estimates.approx_registry_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == [
        ("entso", "gppd"),
        ("entso", "platts"),
        ("gppd", "platts"),
    ]
    expected = Expected(data_dir)
    for left, right, *sizes, intersection_size in actual:
        a, b = (
            set(map(clean, expected.names(registry))) - {""}
            for registry in (left, right)
        )
        assert sizes == pytest.approx([len(a), len(b), len(a | b)], rel=0.05, abs=2)
        assert intersection_size == pytest.approx(
            len(a & b), abs=max(2, 0.05 * len(a | b))
        )


def test_sampled_match_rates_approximate_exact_rates(spark, larger_dir):
    sampled_rates, exact_rates = (
        sorted(collect_rows(estimates.estimate_match_rate(spark, larger_dir, size)))
        for size in (1400, 10**6)
    )
    for estimate, exact in zip(sampled_rates, exact_rates, strict=True):
        assert estimate == (
            *exact[:2],
            pytest.approx(exact[2], abs=0.03),
            pytest.approx(exact[3], abs=0.02),
        )


@pytest.mark.parametrize("data", ["odd_dir", "larger_dir"])
def test_audit_sample_is_stratified_unbiased_and_deterministic(
    request, spark, configure, data
):
    data_dir = request.getfixturevalue(data)
    links = {
        row[0]: (row[4], row[2])
        for row in collect_rows(run_sql(audits_sql.LINK_PROVENANCE, data_dir))
    }
    strata = defaultdict(list)
    for unit in Expected(data_dir).units:
        strata[unit["country"], links[unit["id"]][0]].append(unit["id"])

    sample = collect_rows(audits.sample_links_for_review(spark, data_dir))
    assert len({row[0] for row in sample}) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        stratum: min(10, len(units)) for stratum, units in strata.items()
    }
    relative_positions = []
    for unit, country, method, plant, weight in sample:
        units = strata[country, method]
        assert (method, plant, weight) == (
            *links[unit],
            len(units) / min(10, len(units)),
        )
        relative_positions.append((units.index(unit) + 0.5) / len(units))
    assert 0.4 < mean(relative_positions) < 0.6

    configure("spark.sql.shuffle.partitions", 3)
    assert_rows_equal(audits.sample_links_for_review(spark, data_dir), sample)
