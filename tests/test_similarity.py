"""Tests that the similarity join finds every matching pair for any cutoff and name length."""

import random
from functools import partial
from itertools import product
from string import ascii_lowercase

import pytest

from crossweave import similar_pairs, top_matches
from crossweave.operators import best_pairs, similarity
from crossweave.operators.best_pairs import find_spanning_pairs, find_latest_pairs
from crossweave.operators.candidates import fetch_pairs
from crossweave.operators.similarity import NameIndex
from crossweave.scratch import measure, run_concurrently
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows
from tests.odd_tables import NAMES, create_df, generate_name_variants


def assert_finds_all_pairs(spark, left, right, *cutoffs):
    def run_join(cutoff):
        input_dfs = (
            create_df(spark, "name string", zip(set(side))) for side in (left, right)
        )
        return similar_pairs(*input_dfs, "name", cutoff).toArrow()

    scored_pairs = [
        (a, b, brute_force.score(a, b)) for a in set(left) for b in set(right)
    ]
    for cutoff, actual in zip(
        cutoffs,
        run_concurrently(spark, *(partial(run_join, cutoff) for cutoff in cutoffs)),
    ):
        assert actual.num_rows
        assert_rows_equal(actual, [pair for pair in scored_pairs if pair[2] >= cutoff])


def names(seed):
    return (
        NAMES
        + generate_name_variants(seed, 110)
        + generate_name_variants(seed, 40, words=11)
        + generate_name_variants(seed, 25, words=30)
    )


@pytest.mark.parametrize(
    "cutoffs", [(100, 96, 95, 91, 88), (86, 75, 58, 20)], ids=["high", "low"]
)
def test_non_default_cutoffs(spark, cutoffs):
    assert_finds_all_pairs(spark, names(1), names(2), *cutoffs)


def test_default_cutoff(spark, way):
    assert_finds_all_pairs(spark, names(1), names(2), 90)


def test_long_name_matches_as_approximate_substring(spark):
    long_name = "".join(f"w{number * 31 % 97}" for number in range(80))
    variants = [
        f"{long_name[:90]}#{long_name[91:]}{'z' * 150}",
        f"{'z' * 150}{long_name[:-1]}",
    ]
    assert [brute_force.score(long_name, variant) for variant in variants] == [90, 90]
    assert_finds_all_pairs(spark, [long_name, *variants], [long_name, *variants], 90)


def test_top_matches_counts_rows_and_breaks_ties_by_position(spark):
    rows = [
        ("t", pos, name)
        for pos, name in enumerate(
            ["Tarn Power", "TARN", "Tarn 2", "TARN", "Other", None]
        )
    ]
    targets_df = create_df(spark, "registry string, pos long, name string", rows)
    matches_df = top_matches(
        create_df(spark, "name string", [["Tarn"]]), targets_df, "name", limit=3
    )
    assert_rows_equal(
        matches_df.select("match_rank", "target_pos", "score"),
        [(1, 1, 100), (2, 3, 100), (3, 0, 90)],
    )


def test_top_matches_prunes_most_pairs_for_serial_numbered_names(spark, scored):
    scored_counts = []
    for count in (250, 1000):
        serial_names = [
            f"Rooftop Solar Installation {number:04}" for number in range(count)
        ]
        rows = [("many", pos, name) for pos, name in enumerate(serial_names[::-1])]
        rows += [("few", 1, serial_names[7]), ("few", 2, "TARN")]
        queries = ["Tarn", "Rooftop Solar Installation 77777", *serial_names]
        targets_df = create_df(spark, "registry string, pos long, name string", rows)
        matches = collect_rows(
            top_matches(
                create_df(spark, "name string", zip(queries)), targets_df, "name"
            )
        )
        for name, registry in product(queries[:15], ("many", "few")):
            ranked = sorted(
                (-brute_force.score(name, row[2]), *row[1:])
                for row in rows
                if row[0] == registry
            )
            ranked = [
                (pos, target, -neg_score)
                for neg_score, pos, target in ranked[:5]
                if neg_score <= -90
            ]
            expected = sorted((*row, rank) for rank, row in enumerate(ranked, 1))
            assert (
                sorted(row[2:] for row in matches if row[:2] == (name, registry))
                == expected
            )
        scored_counts.append(sum(scored) - sum(scored_counts))
    assert scored_counts[1] < 8 * scored_counts[0] and scored_counts[1] < 0.1 * 1000**2


def test_target_index_is_reused_across_bands(spark, way, monkeypatch):
    """Sparse serial numbers, long prefixes and reordered words force names through all bands in one or both registries."""
    rng = random.Random(7)
    indexed_sides = []
    original_signatures = NameIndex._signatures
    prefixes = [
        "Solar Park",
        "Rooftop Solar Installation",
        "Rooftop Solar Installation of the Lower Tarn Valley Farmers",
    ]

    def generate_serial_names(count):
        return [
            f"{prefix} {rng.randrange(1000 * 100**i)}"
            for i, prefix in enumerate(prefixes)
            for _ in range(count)
        ]

    def spy_signatures(index, *args):
        indexed_sides.append(index._side)
        return original_signatures(index, *args)

    queries = list({*generate_serial_names(15), *prefixes, "Tarn"})
    rows = [("many", pos, name) for pos, name in enumerate(generate_serial_names(400))]
    rows += [
        ("few", pos, " ".join(name.split()[::-1]))
        for pos, name in enumerate([*queries[:20], "Park Solar"])
    ]
    monkeypatch.setattr(NameIndex, "_signatures", spy_signatures)
    targets_df = create_df(spark, "registry string, pos long, name string", rows)
    expected = []
    for name, registry in product(queries, ("many", "few")):
        ranked = sorted(
            (-brute_force.score_above_cutoff(name, row[2]), *row[1:])
            for row in rows
            if row[0] == registry
        )[:5]
        expected += [
            (name, registry, *row, -neg_score, rank)
            for rank, (neg_score, *row) in enumerate(ranked, 1)
            if neg_score
        ]
    assert_rows_equal(
        top_matches(create_df(spark, "name string", zip(queries)), targets_df, "name"),
        expected,
    )
    assert indexed_sides.count("right") == 1 and indexed_sides.count("left") >= 4


def test_find_latest_pairs_avoids_scoring_earlier_matches(spark, scored, monkeypatch):
    monkeypatch.setattr(best_pairs, "FIRST_TRIES", 3)
    entries = [f"Rooftop Solar Installation {number:04}" for number in range(300)]
    # These are all candidates for "Tarn Valley Mill", but only the first reaches the cutoff.
    entries += [
        "Tarn Valley Mills",
        "Llim Yellav Nrat",
        "Lilm Yellav Nart",
        "Llim Yavell Rant",
        "Illm Levaly Tran",
    ]
    queries = [*entries[:300:3], "Tarn Valley Mill", "Brenna"]
    index = NameIndex(
        create_df(spark, "pos long, name string", enumerate(entries)), "name", "right"
    )
    actual_df = find_latest_pairs(
        create_df(spark, "name string", zip(queries)), index, "pos"
    ).select("name", "other_pos")
    last_match_pos = {
        name: pos
        for name in queries
        for pos, entry in enumerate(entries)
        if brute_force.score_above_cutoff(name, entry)
    }
    assert_rows_equal(actual_df, last_match_pos.items())
    assert sum(scored) < 0.1 * 100 * 300 and len(scored) > 1


def test_serial_numbered_names_are_connected_without_scoring_all_pairs(spark, scored):
    prefixes = ("Rooftop Solar Installation", "Municipal Biogas Generator")
    serial_names = [
        f"{prefix} {number:04}" for prefix in prefixes for number in range(300)
    ]
    names_df = create_df(
        spark,
        "node long, name string",
        enumerate([*serial_names, "Rooftop Solar", "Tarn", "TARN", "Brenna"]),
    )
    components = brute_force.connected_components(
        range(604), collect_rows(find_spanning_pairs(names_df, names_df, "name"))
    )
    expected = [{*range(300), 600}, range(300, 600), {601, 602}, {603}]
    assert set(map(frozenset, components.values())) == set(map(frozenset, expected))
    assert sum(scored) < 0.2 * 2 * 300**2


def test_long_names_with_few_shared_ngrams_are_not_scored(spark, scored):
    rng = random.Random(4)
    notes = [
        " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(200))
        for _ in range(30)
    ]
    variant = "".join(char for i, char in enumerate(notes[0]) if i % 7 != 3)
    input_dfs = (
        create_df(spark, "name string", zip(side))
        for side in ([variant, *notes[15:]], notes[:15])
    )
    actual_df = similar_pairs(*input_dfs, "name")
    assert_rows_equal(
        actual_df, [(variant, notes[0], brute_force.score(variant, notes[0]))]
    )
    assert sum(scored) < 5


def test_candidate_count_scales_linearly_for_long_notes(spark, monkeypatch):
    """All notes share a prefix and a vocabulary. Each has exactly one true match."""
    rng, candidate_counts = random.Random(8), []
    vocabulary = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9))) for _ in range(5000)
    ]

    def spy_fetch_pairs(*args):
        candidate_counts.append((pairs := measure(fetch_pairs(*args))).count)
        return pairs.rows

    monkeypatch.setattr(similarity, "fetch_pairs", spy_fetch_pairs)
    for count in (100, 400):
        notes = [
            " ".join(["See the note:", *rng.choices(vocabulary, k=rng.randint(30, 60))])
            for _ in range(count)
        ]
        variants = [
            "".join(char for i, char in enumerate(note) if i % 7) for note in notes[::2]
        ]
        variants += [" ".join(note.split()[::-1])[1:] for note in notes[1::2]]
        actual_df = similar_pairs(
            *(create_df(spark, "name string", zip(side)) for side in (notes, variants)),
            "name",
        )
        assert_rows_equal(
            actual_df,
            [
                (a, b, brute_force.score(a, b))
                for a, b in zip(notes[::2] + notes[1::2], variants)
            ],
        )
    assert (
        candidate_counts[1] < 5 * candidate_counts[0] and candidate_counts[1] < 2 * 400
    )


def test_rejects_out_of_range_cutoff(spark):
    df = create_df(spark, "name string", [])
    with pytest.raises(ValueError, match="cutoff"):
        similar_pairs(df, df, "name", cutoff=0)
