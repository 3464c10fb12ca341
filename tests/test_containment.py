"""Tests that the containment search matches a brute-force comparison under every execution strategy."""

import random
from string import ascii_lowercase

import pytest

from crossweave import MatchRule, containment_join, contains_either, match_pairs
from crossweave.operators import grams, joins
from crossweave.operators.containment import containments
from crossweave.settings import BROADCAST_BYTES
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.odd_tables import NAMES, create_df


def random_texts(seed, count):
    rng = random.Random(seed)
    source_text = "abAab\\.żŻ\n𝔸 " * 2 + "abcdefghijklmnopqrstuvwxyz"
    substrings = (
        source_text[start : start + rng.randint(1, 24)]
        for start in rng.choices(range(len(source_text)), k=count)
    )
    return [
        "".join(rng.choice("_%") if rng.random() < 0.08 else char for char in substring)
        for substring in substrings
    ]


def test_contains_either(spark):
    cases = [
        ("Nordhafen", "Kraftwerk NORDHAFEN", True, True),
        ("Żarnówek", "ŻARNÓWEK", False, True),
        ("TEC_DOLNA", "tec dolna", True, False),
        ("a%z", "A\n..Z", True, False),
        ("a\\b", "xa\\by", True, True),
        ("a\\_", "a\\b", True, False),
        ("a.c", "abc", False, False),
        ("_", "𝔸", True, False),
        ("Romania (RO)", "Oman", True, True),
        ("", "anything", False, False),
        (None, "%", False, False),
    ]
    pairs_df = create_df(spark, "a string, b string", [case[:2] for case in cases])
    predicates = [
        contains_either("a", "b"),
        contains_either("a", "b", wildcards=False, case="unicode"),
    ]
    assert_rows_equal(pairs_df.select("a", "b", *predicates), cases)


def test_pairs_match_brute_force(spark, way):
    def generate_rows(seed):
        rng = random.Random(seed)
        names = NAMES + random_texts(seed, 150)
        countries = ["RO", "Romania", "o%a", "DE", None]
        kinds = [1, 2, None]
        return [
            (n, name, rng.choice(countries), rng.choice(kinds))
            for n, name in enumerate(names)
        ]

    def is_match(a, b):
        return (
            a[3]
            and a[3] == b[3]
            and brute_force.overlaps(a[1], b[1])
            and brute_force.overlaps(a[2], b[2])
        )

    ddl = "n int, `full name` string, land string, kind int"
    left, right = generate_rows(1), generate_rows(2)
    rule = MatchRule(overlap=["full name", "land"], equal=["kind"])
    result_df = match_pairs(
        create_df(spark, ddl, left), create_df(spark, ddl, right), rule
    )
    expected = [(*a, *b) for a in left for b in right if is_match(a, b)]
    assert len(expected) > 200
    assert_rows_equal(result_df, expected)


def test_containments_returns_matches_in_both_directions(spark, way):
    left, right = ({*random_texts(seed, 120)} for seed in (3, 4))
    result_df = containments(
        *(create_df(spark, "text string", zip(side)) for side in (left, right)),
        MatchRule(["text"]),
    )
    expected = [(a, b, True) for a in left for b in right if brute_force.contains(b, a)]
    expected += [
        (a, b, False) for a in left for b in right if brute_force.contains(a, b)
    ]
    assert_rows_equal(result_df, expected)


def test_pattern_with_many_wildcards_matches_at_end_of_long_text(spark, way):
    text = "ab " * 7000 + "Tarn"
    patterns = ["tarn", "a%" * 30 + "tarn", "ab a%" * 30 + "x"]
    result_df = match_pairs(
        *(create_df(spark, "text string", zip(side)) for side in (patterns, [text])),
        MatchRule(["text"]),
    )
    assert_rows_equal(result_df.select("text"), zip(patterns[:2]))


def test_join_keeps_all_hot_key_pairs_and_unmatched_left_rows(spark):
    left_df = spark.range(900).selectExpr(
        "id", "IF(id < 600, 'Pool', concat('<', id, '>')) AS name"
    )
    right_df = spark.range(2100).selectExpr(
        "id", "IF(id < 700, 'ROOFTOP POOL', NULL) AS name"
    )
    joined_df = containment_join(left_df, right_df, MatchRule(["name"]))
    assert_rows_equal(
        joined_df.selectExpr("count(*)", "count(DISTINCT id, other_id)"),
        [(600 * 700 + 300, 600 * 700)],
    )


def test_match_rule_requires_overlap_column():
    with pytest.raises(ValueError, match="overlap"):
        MatchRule(overlap=[], equal=["fuel"])


def test_equality_keys_allow_integer_widening_but_reject_incompatible_types(spark):
    int_df, bigint_df, string_df = (
        spark.sql(f"SELECT 'Tarn' AS name, {code} AS code")
        for code in ("7", "7L", "'7'")
    )
    rule = MatchRule(overlap=["name"], equal=["code"])
    assert match_pairs(int_df, bigint_df, rule).count() == 1
    with pytest.raises(TypeError, match="same types"):
        match_pairs(int_df, string_df, rule)


def test_partial_matches_of_short_names_are_not_materialized(spark, configure, written):
    """All names are synthetic."""
    configure(BROADCAST_BYTES, -1)
    rng = random.Random(6)
    short_names = [
        "".join(rng.choices(ascii_lowercase, k=rng.choice([5, 7, 9])))
        for _ in range(300)
    ]
    long_names = [f"{name[:-1]} {name[1:]}" for name in short_names] + [
        f"upper {name}" for name in short_names[:10]
    ]
    result_df = match_pairs(
        *(
            create_df(spark, "name string", zip(side))
            for side in (short_names, long_names)
        ),
        MatchRule(["name"]),
    )
    assert_rows_equal(
        result_df, [(a, b) for a in short_names for b in long_names if a in b]
    )
    assert sum(count for columns, count in written if "_start" in columns) < 300 / 4


def test_frequent_substrings_are_matched_without_materializing_candidates(
    spark, configure, monkeypatch, written
):
    """All names are synthetic."""
    configure(BROADCAST_BYTES, 2000)
    monkeypatch.setattr(grams, "UNCOUNTED_ROWS", 0)
    monkeypatch.setattr(joins, "SIEVE_KEYS", 200)
    rng = random.Random(7)
    left, right = (
        [f"ma{''.join(rng.choices(ascii_lowercase, k=9))}" for _ in range(300)]
        for _ in range(2)
    )
    left += ["a", "ma", "m_", "%", *(name[1:] for name in right[:10])]
    result_df = match_pairs(
        *(create_df(spark, "name string", zip(side)) for side in (left, right)),
        MatchRule(["name"]),
    )
    assert_rows_equal(
        result_df, [(a, b) for a in left for b in right if a.strip("_%") in b]
    )
    assert sum(count for columns, count in written if "_start" in columns) < 300 / 4
