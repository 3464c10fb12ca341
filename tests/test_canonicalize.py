"""Tests for canonicalizing target names to the anchor registry's spelling."""

import logging
import math
import random
from collections import Counter
from string import ascii_lowercase

import pytest
from pyspark import AccumulatorParam, TaskContext

from crossweave import Registry, canonicalize
from crossweave.functions import crowd_search
from crossweave.functions.name_score import name_score
from crossweave.operators import crowds, replays
from crossweave.settings import TASK_ROWS
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.odd_tables import create_df, generate_name_variants


def run_canonicalize(spark, anchor_names, targets, mode, **options):
    def create_registry(registry_name, names):
        return Registry(
            registry_name,
            create_df(spark, "pos long, name string", enumerate(names)),
            "pos",
        )

    registries = [
        create_registry(f"target{index}", names) for index, names in enumerate(targets)
    ]
    return [
        target.rows
        for target in canonicalize(
            create_registry("anchor", anchor_names), registries, "name", mode, **options
        )
    ]


def assert_equals_brute_force(spark, anchor_names, targets, mode, limit):
    all_names = {*anchor_names, *(name for names in targets for name in names)}
    similarity_scores = {
        a: {
            b: score
            for b in all_names
            if (score := brute_force.score_above_cutoff(a, b))
        }
        for a in anchor_names
    }
    for names, result_df in zip(
        targets, run_canonicalize(spark, anchor_names, targets, mode, limit=limit)
    ):
        assert_rows_equal(
            result_df,
            enumerate(
                brute_force.canonical_names(
                    anchor_names, names, similarity_scores, mode == "sequential", limit
                )
            ),
        )


@pytest.mark.parametrize(
    ("mode", "quay"), [("snapshot", "Aldmoor"), ("sequential", "Aldmoor West")]
)
def test_known_cases(spark, mode, quay):
    anchor_names = ["Aldmoor", "Aldmoor West", "Brenna", "Brenna II", "Tarn", None]
    target_names = ["Aldmoor Quay", "BRENNA", *["TARN"] * 5, "Tarn Power", None]
    chained_df, duplicates_df = run_canonicalize(
        spark, anchor_names, [target_names, ["TARN"] * 6], mode
    )
    assert_rows_equal(
        chained_df, enumerate([quay, "Brenna II", *["Tarn"] * 5, "Tarn Power", None])
    )
    assert_rows_equal(duplicates_df, enumerate(["Tarn"] * 6))


@pytest.mark.parametrize("mode", ["snapshot", "sequential"])
def test_overlapping_name_variants_match_brute_force(spark, mode):
    assert_equals_brute_force(
        spark,
        generate_name_variants(1, 80),
        [generate_name_variants(2, 150), generate_name_variants(3, 40)],
        mode,
        limit=2,
    )


def test_component_over_task_row_limit_is_replayed_in_waves(spark, configure):
    places = [
        "Aldmoor",
        "Brenna",
        "Corvath",
        "Dunmere",
        "Elswick",
        "Farrow",
        "Galtrea",
        "Hollin",
        "Ixworth",
    ]
    anchor_names = [
        "Aldmoor Power",
        "Brenna",
        "Power",
        "Brenna Power",
        "Corvath Power",
        "Tarn",
        "Power",
        "Hollin Power",
    ]
    target_names = [
        *(f"{place} POWER" for place in places),
        *(f"Power {place} 2" for place in places),
        "TARN",
        "power",
    ]
    configure(TASK_ROWS, 20)
    assert_equals_brute_force(
        spark, anchor_names, [target_names, target_names[::-1]], "sequential", limit=3
    )


@pytest.fixture
def waves(caplog):
    """Return a callable that lists the width, start, group count and maximum load of each replayed wave."""
    caplog.set_level(logging.DEBUG, "crossweave.operators.waves")
    return lambda: [
        record.args
        for record in caplog.records
        if record.name == "crossweave.operators.waves"
    ]


def test_generic_name_does_not_merge_its_matches_into_one_component(
    spark, configure, waves
):
    """Earlier anchor entries rename the generic name's top candidates, so it falls back to lower-ranked ones."""
    rng = random.Random(6)
    places = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(420)]
    anchor_names = [
        *places[:10],
        "Power Station",
        *(f"{place} Power Station" for place in places[380:]),
        "Power Station",
    ]
    configure(TASK_ROWS, 400)
    assert_equals_brute_force(
        spark,
        anchor_names,
        [[f"{place} POWER STATION" for place in places]],
        "sequential",
        limit=2,
    )
    assert waves() and all(
        width == len(anchor_names) and max_load <= 400
        for width, _, _, max_load in waves()
    )


def make_numbered_names(numbers, prefix="Rooftop Solar Installation"):
    return [f"{prefix} {number:04}" for number in numbers]


def test_on_demand_cluster_scoring_matches_brute_force(spark, monkeypatch):
    """Cover small clusters of varied names that also match unclustered names and other clusters."""
    monkeypatch.setattr(crowds, "CROWD", 3)
    monkeypatch.setattr(crowds, "SPOTTING", 1)
    rng = random.Random(3)

    def generate_names(seed, count):
        prefixes = [
            "Rooftop Solar Installation",
            "Rooftop Solar Installations",
            "Solar Rooftop",
            "WT",
            "",
        ]
        numbered_names = [
            f"{rng.choice(prefixes)} {rng.randrange(10 ** rng.randint(1, 4))}"
            for _ in range(count)
        ]
        return rng.sample(
            [*numbered_names, *prefixes[:-1], *generate_name_variants(seed, count)],
            2 * count,
        )

    assert_equals_brute_force(
        spark,
        generate_names(1, 80),
        [generate_names(2, 120), generate_names(3, 5)],
        "sequential",
        limit=3,
    )


def test_scored_pair_count_is_subquadratic_for_numbered_names(
    spark, scored, monkeypatch
):
    """One target has a row per anchor entry; the other has a single row that each entry renames in turn."""
    score_calls = spark.sparkContext.accumulator(0)
    pair_counts = []

    def name_score_spy(a, b):
        score_calls.add(1)
        return name_score(a, b)

    monkeypatch.setattr(crowd_search, "name_score", name_score_spy)
    for count in (250, 1000, 4000):
        anchor_names, target_names = (
            make_numbered_names(random.Random(seed).sample(range(count), count))
            for seed in (1, 2)
        )
        targets = [target_names, ["Rooftop Solar Installation"]]
        if count == 250:
            assert_equals_brute_force(
                spark, anchor_names, targets, "sequential", limit=5
            )
        else:
            run_canonicalize(spark, anchor_names, targets, "sequential")
        pair_counts.append(sum(scored) + score_calls.value - sum(pair_counts))
    assert (
        0 < pair_counts[2] < 8 * pair_counts[1] < 64 * pair_counts[0]
        and pair_counts[2] < 0.01 * 4000**2
    )


def test_numbered_names_spelled_differently_per_registry_form_one_cluster(
    spark, scored
):
    prefixes = [
        "Rooftop Solar Installation",
        "Rooftop Solar Installations",
        "Rooftop Solar Instalation",
    ]
    rng = random.Random(7)
    anchor_names, *targets = (
        make_numbered_names(
            rng.sample(range(300), 300), prefix.replace("Solar", "Photovoltaic")
        )
        for prefix in prefixes
    )
    assert_equals_brute_force(spark, anchor_names, targets, "sequential", limit=2)
    assert sum(scored) < len(anchor_names)


def test_cluster_index_returns_all_candidates_meeting_cutoff_in_order_after_updates():
    rng = random.Random(8)
    prefixes = ["rooftop solar", "solar rooftop", "rooftop solar park", "wt"]
    names_by_id = dict(
        enumerate(
            sorted({f"{rng.choice(prefixes)} {rng.randrange(400)}" for _ in range(200)})
        )
    )
    index = crowd_search.NameClusterIndex(names_by_id)
    first_rows = {}
    for position in rng.sample(range(1000), 1000):
        name_id, query_id = rng.sample(sorted(names_by_id), 2)
        first_rows[name_id] = rng.choice([[], [position]])
        index.update(name_id, first_rows[name_id])
        if position % 20 == 0:
            candidates = list(index.prospects(query_id, 90))
            assert candidates == sorted(
                set(candidates), key=lambda candidate: (-candidate[0], candidate[1])
            )
            assert all(first_rows[name_id] == [row] for _, row, name_id in candidates)
            upper_bounds = {name_id: bound for bound, _, name_id in candidates}
            assert all(
                index.score(query_id, name_id) <= upper_bounds.get(name_id, 89)
                for name_id, rows in first_rows.items()
                if rows
            )


def make_names_with_random_word(
    rng, count, template="Rooftop Photovoltaic Installation {}"
):
    return [
        template.format("".join(rng.choices(ascii_lowercase, k=rng.randint(4, 7))))
        for _ in range(count)
    ]


def test_names_differing_by_one_word_are_scored_on_demand(spark, scored):
    rng = random.Random(9)
    anchor_names = make_names_with_random_word(rng, 120)
    target_names = make_names_with_random_word(rng, 300)
    assert_equals_brute_force(
        spark, anchor_names, [target_names, anchor_names[:2]], "sequential", limit=3
    )
    assert sum(scored) < len(anchor_names)


@pytest.mark.parametrize(
    "stems",
    [["solar park {}"], ["{} mill", "mill {} mill", "łęg {} 7"], ["tarn"], ["{}", ""]],
)
def test_cluster_scores_never_exceed_upper_bounds(stems):
    rng = random.Random(10)
    names_by_id = dict(
        enumerate(
            name
            for template in stems
            for name in make_names_with_random_word(rng, 20, template)
        )
    )
    index = crowd_search.NameClusterIndex(names_by_id)
    assert not list(index.prospects(0, 1))
    for name_id in names_by_id:
        index.update(name_id, [name_id])
    for query_id, query_name in names_by_id.items():
        upper_bounds = {
            name_id: bound for bound, _, name_id in index.prospects(query_id, 1)
        }
        for name_id, candidate_name in names_by_id.items():
            assert name_score(query_name, candidate_name) <= upper_bounds.get(
                name_id, 0
            )


def test_serial_numbers_with_same_digits_share_one_bound_computation(monkeypatch):
    index = crowd_search.NameClusterIndex(
        dict(enumerate(make_numbered_names(range(10_000), "solar park")))
    )
    batch_sizes = []
    for name_id in range(10_000):
        index.update(name_id, [name_id])
    original_bounds = index._bounds
    monkeypatch.setattr(
        index,
        "_bounds",
        lambda query, char_counts: batch_sizes.append(char_counts.shape[1])
        or original_bounds(query, char_counts),
    )
    assert next(index.prospects(4321, 90)) == (100, 1234, 1234) and batch_sizes == [
        math.comb(13, 4)
    ]


@pytest.fixture
def tasks(spark, monkeypatch):
    """Return an accumulator that records the stage ID and partition ID of every replay task."""

    class SetAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return set()

        def addInPlace(self, acc, other):
            return acc | other

    task_ids = spark.sparkContext.accumulator(set(), SetAccumulatorParam())
    original_replay = replays.replay

    def replay_spy(*args):
        task_ids.add({(TaskContext.get().stageId(), TaskContext.get().partitionId())})
        return original_replay(*args)

    monkeypatch.setattr(replays, "replay", replay_spy)
    return task_ids


def test_chain_component_is_distributed_across_tasks_in_each_wave(
    spark, configure, waves, tasks
):
    """The names form one long chain in which each is similar only to its neighbours."""
    rng = random.Random(4)
    letters = "".join(rng.choices(ascii_lowercase, k=420))
    names = [letters[start : start + 20] for start in range(400)]
    configure(TASK_ROWS, 500)
    assert_equals_brute_force(
        spark,
        rng.choices(names, k=500),
        [rng.sample(names, 400)],
        "sequential",
        limit=2,
    )
    assert len(waves()) > 1 and all(
        n_groups > 1 and max_load <= 500 for _, _, n_groups, max_load in waves()
    )
    assert min(Counter(stage_id for stage_id, _ in tasks.value).values()) > 1


def test_cluster_over_task_row_limit_fetches_top_scores_per_wave(
    spark, configure, waves, scored
):
    rng = random.Random(5)
    target_names = make_numbered_names(rng.sample(range(10_000), 1500))
    anchor_names = make_numbered_names(rng.sample(range(10_000), 60))
    # These anchor entries exhaust each other's top candidates.
    anchor_names += make_numbered_names(range(20)) * 6
    configure(TASK_ROWS, 1500)
    assert_equals_brute_force(
        spark, anchor_names, [target_names, target_names[:3]], "sequential", limit=2
    )
    assert (
        sum(scored) < 0.25 * 80 * 1500
        and max(n_groups for _, _, n_groups, _ in waves()) > 1
    )


def test_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="mode"):
        run_canonicalize(spark, [], [[]], "eager")
