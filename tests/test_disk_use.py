"""Jobs on tables too large to broadcast shuffle and materialize only the rows they need. All names are synthetic."""

import random
from string import ascii_lowercase
from types import SimpleNamespace

import pytest

from crossweave import scratch, similar_pairs
from crossweave.functions import parcels
from crossweave.operators import candidates, grams
from crossweave.operators.candidates import fetch_pairs
from crossweave.operators.containment import MatchRule, match_pairs
from crossweave.operators.joins import apply_in_cells
from crossweave.operators.similarity import NameIndex
from crossweave.plans import audits, learned, sites
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.odd_tables import create_df, write_tables

NAMES = [
    "".join(random.Random(seed).choices(ascii_lowercase, k=12)) for seed in range(400)
]


@pytest.fixture(autouse=True)
def too_large_to_broadcast(configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(grams, "UNCOUNTED_ROWS", 0)


@pytest.fixture
def shuffled(spark, request):
    """Yield a function that returns the shuffle write record count of each stage this test has run so far."""
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", request.node.nodeid)

    def get_shuffle_counts():
        context._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = context.statusTracker()
        store = context._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.nodeid))
        stages = {
            stage
            for job in jobs
            for stage in job.stageIds
            if tracker.getStageInfo(stage)
        }
        return [store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages]

    yield get_shuffle_counts
    context.setLocalProperty("spark.jobGroup.id", None)


def materialize_name_dfs(spark, *name_lists):
    return [
        scratch.materialize(create_df(spark, "name string", zip(names)))
        for names in name_lists
    ]


def write_registries(data_dir, *unit_names, plant_names=NAMES):
    """Write entso units and gppd plants with the given names and one country and fuel, and return the directory."""
    entso = [
        {
            "pos": pos,
            "entso_unit_id": f"E{pos}",
            "plant_name": name,
            "country": "Oman",
            "unit_fuel": "Gas",
        }
        for pos, name in enumerate(unit_names)
    ]
    shared = {"country_long": "Oman", "plant_primary_fuel": "Gas"}
    gppd = [
        {"pos": pos, "gppd_plant_id": f"G{pos}", "plant_name": name, **shared}
        for pos, name in enumerate(plant_names)
    ]
    return write_tables(data_dir, entso=entso, gppd=gppd)


def whole(row_counts):
    """Count the full-table shuffles or writes: those with at least 90% as many rows as `NAMES`."""
    return sum(count >= 0.9 * len(NAMES) for count in row_counts)


def test_edit_distance_search_shuffles_names_in_packed_batches(spark, shuffled):
    left = [name + other for name, other in zip(NAMES, NAMES[1:])]
    right = [name[:6] + name[7:] for name in left]
    expected = [
        (a, b, brute_force.score_above_cutoff(a, b)) for a, b in zip(left, right)
    ]
    left_index, right_index = map(
        NameIndex,
        materialize_name_dfs(spark, left, right),
        ["name"] * 2,
        ["left", "right"],
    )
    index_shuffle_count = sum(shuffled())
    assert left_index._few_edits_from(right_index).distinct().count() == len(left)
    assert sum(shuffled()) - index_shuffle_count <= 4 * len(left)
    assert_rows_equal(left_index.pairs(right_index), expected)


@pytest.mark.parametrize("gathered", [1, parcels.GATHERED_BYTES])
def test_packed_batches_preserve_all_values(spark, monkeypatch, gathered):
    monkeypatch.setattr(parcels, "GATHERED_BYTES", gathered)
    schema = "id long, text string, _key int, blank string"
    rows = [
        (2**63 - 1, "", -(2**31), ""),
        (-(2**63), "żółw\0🐢", 7, ""),
        (0, "x" * 70_000, 7, ""),
        (-1, " ", 0, ""),
    ]
    input_df = create_df(spark, schema, rows)
    result_df = apply_in_cells(
        input_df,
        input_df,
        "id",
        8,
        lambda batches: batches,
        f"{schema}, is_left boolean",
    )
    assert_rows_equal(
        result_df, [(*row, is_left) for row in rows for is_left in (True, False)]
    )


def test_substring_index_materializes_rows_once(spark, written):
    name_dfs = materialize_name_dfs(spark, [NAMES[0][:9], f"{NAMES[1]} two"], NAMES)
    written.clear()
    assert_rows_equal(
        match_pairs(*name_dfs, MatchRule(["name"])),
        [(NAMES[0][:9], NAMES[0]), (f"{NAMES[1]} two", NAMES[1])],
    )
    assert whole(count for _, count in written) == 1


def test_fetch_pairs_fetches_only_candidate_rows(spark, shuffled):
    left, right = (
        scratch.measure(create_df(spark, "_row long, name string", enumerate(names)))
        for names in ("ab", NAMES)
    )
    pairs = fetch_pairs(
        create_df(spark, "a long, b long", [(0, 7), (1, 7), (1, 9), (1, 9)]),
        left,
        right,
    )
    assert_rows_equal(
        pairs.select("name", "other_name"),
        [("a", NAMES[7]), ("b", NAMES[7]), ("b", NAMES[9])],
    )
    assert whole(shuffled()) == 0


@pytest.mark.parametrize(
    ("bytes_per_core", "shuffles"), [(1, 0), (candidates.BYTES_PER_CORE, 1)]
)
def test_names_from_large_files_are_indexed_without_repartitioning(
    spark, tmp_path, monkeypatch, shuffled, bytes_per_core, shuffles
):
    monkeypatch.setattr(candidates, "BYTES_PER_CORE", bytes_per_core)
    monkeypatch.setattr(grams, "UNCOUNTED_ROWS", len(NAMES))
    plants = spark.read.parquet(
        f"{write_registries(tmp_path / 'odd + 100% ż')}/gppd.parquet"
    ).select("plant_name")
    assert_rows_equal(NameIndex(plants, "plant_name", "right").rows, [*zip(NAMES)])
    assert whole(shuffled()) == shuffles


def test_names_contained_in_much_longer_notes_are_pruned_early(spark, monkeypatch):
    """Every note contains every name, but is too long to get a high similarity score against it."""
    names = NAMES[:20]
    candidate_counts = []
    fill_missing = grams.fill_missing
    notes = [" ".join([*names, suffix]) for suffix in NAMES[20:40]]

    def spy_fill_missing(df, *args):
        candidate_counts.append(df.count())
        return fill_missing(df, *args)

    monkeypatch.setattr(grams, "fill_missing", spy_fill_missing)
    left = [*names, notes[0][-40:]]
    expected = [
        (a, b, score)
        for a in left
        for b in notes
        if (score := brute_force.score_above_cutoff(a, b))
    ]
    assert_rows_equal(
        similar_pairs(*materialize_name_dfs(spark, left, notes), "name"), expected
    )
    assert expected and max(candidate_counts) <= 2 * len(notes)


def test_only_records_in_unanchored_clusters_are_joined(spark, shuffled):
    """Each cluster has two nodes. Nodes 1 and 3 belong to no core, but node 3 has a trusted key."""
    nodes = spark.range(len(NAMES)).toDF("node")
    records = nodes.selectExpr("node", "node NOT IN (1, 3) AS in_core")
    clusters = nodes.selectExpr("node", "node DIV 2 AS cluster", "2 AS cluster_size")
    result_df = sites._filter_to_unanchored_clusters(
        records, create_df(spark, "node long, other_node long", [(3, 2)]), clusters
    )
    assert_rows_equal(
        result_df.selectExpr("node", "cluster", "is_loose IS TRUE"),
        [(0, 0, False), (1, 0, True)],
    )
    assert whole(shuffled()) == 0


def test_capacities_are_compared_only_for_plants_with_similar_names(spark, monkeypatch):
    plant_counts = []
    nearby_values = learned.nearby_values

    def spy_nearby_values(units, plants, *args):
        plant_counts.append(plants.count())
        return nearby_values(units, plants, *args)

    monkeypatch.setattr(learned, "nearby_values", spy_nearby_values)
    schema = "pos long, record_id string, name string, country string, fuel string, capacity double"
    rows = [
        (pos, f"R{pos}", name, "Oman", "Gas", 5.0) for pos, name in enumerate(NAMES)
    ]
    matcher = SimpleNamespace(with_core=lambda df: df.withColumn("core", df["name"]))
    pairs = learned._generate_candidates(
        matcher, create_df(spark, schema, rows[:2]), create_df(spark, schema, rows), 90
    )
    assert_rows_equal(
        pairs.select("name", "other_record_id"), [(NAMES[0], "R0"), (NAMES[1], "R1")]
    )
    assert plant_counts[0] < 10


def test_unmatched_units_does_not_materialize_unused_columns(spark, tmp_path, written):
    unmatched_df = audits.unmatched_units(
        spark, write_registries(tmp_path, NAMES[0])
    ).select("entso_unit_id", "registry", "reason")
    assert_rows_equal(unmatched_df, [("E0", "platts", "unknown_country")])
    assert not any("unit_name" in columns for columns, _ in written)
