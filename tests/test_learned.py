"""Tests for the model-based jobs and cluster splitting, evaluated on held-out labels."""

import random
from collections import defaultdict
from statistics import mean

import pytest

from crossweave.operators import vocabulary
from crossweave.operators.matcher import Matcher
from crossweave.plans import learned, sites
from tests.brute_force import Expected, first_rows
from tests.compare import assert_rows_equal, collect_rows
from tests.odd_tables import create_df, write_tables

RECORD = {"country": "United Kingdom (GB)", "fuel": "Gas", "capacity": 102.0}


def load_labelled_pairs(data_dir):
    return [
        pair
        for pair in Expected(data_dir).table("review_pairs")
        if pair["is_match"] is not None
    ]


def held_out(data_dir):
    return [pair for pair in load_labelled_pairs(data_dir) if pair["pair_id"] % 5 == 0]


def precision_and_recall(pairs, is_linked):
    labelled_ids = [
        (pair["entso_unit_id"], pair["gppd_plant_id"], pair["is_match"])
        for pair in pairs
    ]
    predictions = [
        (is_linked(unit, plant), label)
        for unit, plant, label in labelled_ids
        if unit and plant
    ]
    return mean(label for linked, label in predictions if linked), mean(
        linked for linked, label in predictions if label
    )


@pytest.mark.parametrize(("size", "least_area"), [("sf0.01", 0.87), ("sf0.1", 0.93)])
def test_classifier_meets_auc_and_accuracy_thresholds_on_held_out_pairs(
    spark, data_root, size, least_area
):
    scored = {
        row[0]: row[2:]
        for row in collect_rows(
            learned.learn_pair_classifier(spark, str(data_root / size))
        )
    }
    predictions = [
        (pair["is_match"], *scored[pair["pair_id"]])
        for pair in held_out(data_root / size)
    ]
    positives, negatives = (
        [prob for label, prob, _ in predictions if label == target_label]
        for target_label in (True, False)
    )
    assert (
        sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
        / len(positives)
        / len(negatives)
        >= least_area
    )
    assert mean(label == predicted for label, _, predicted in predictions) >= 0.86


def test_scores_are_unaffected_by_held_out_labels_row_order_and_model_reload(
    spark, odd_dir, tmp_path, monkeypatch
):
    model_path = str(tmp_path / "model")
    scored = collect_rows(learned.learn_pair_classifier(spark, odd_dir, model_path))
    assert all(
        is_held_out == (pair_id % 5 == 0) and 0 < prob < 1
        for pair_id, is_held_out, prob, _ in scored
    )

    pairs = Expected(odd_dir).table("review_pairs")
    flipped = [
        {**pair, "is_match": not pair["is_match"]} if pair["pair_id"] % 5 == 0 else pair
        for pair in pairs
    ]
    retrained = learned.learn_pair_classifier(
        spark, write_tables(tmp_path / "a", review_pairs=flipped)
    )
    assert sorted(collect_rows(retrained)) == sorted(scored)
    unlabelled_dir = write_tables(
        tmp_path / "b", review_pairs=[{**pair, "is_match": None} for pair in pairs]
    )
    assert_rows_equal(
        learned.score_with_saved_model(spark, unlabelled_dir, model_path), scored
    )
    with monkeypatch.context() as patch:
        patch.setattr(vocabulary, "INLINE_WORDS", 0)
        assert_rows_equal(
            learned.score_with_saved_model(spark, unlabelled_dir, model_path), scored
        )

    unlabelled_ids = {pair["pair_id"] for pair in pairs if pair["is_match"] is None}
    most_uncertain = sorted(
        (abs(prob - 0.5), pair_id, prob)
        for pair_id, _, prob, _ in scored
        if pair_id in unlabelled_ids
    )
    review_queue = [
        (rank, pair_id, prob)
        for rank, (_, pair_id, prob) in enumerate(most_uncertain[:20], 1)
    ]
    assert_rows_equal(
        learned.choose_pairs_to_review(spark, odd_dir, length=20), review_queue
    )


def test_match_probability_is_one_half_without_training_labels(spark, tmp_path):
    pairs = [{"pair_id": 1}, {"pair_id": 5, "entso_name": "Tarn", "is_match": False}]
    data_dir = write_tables(tmp_path, review_pairs=pairs)
    assert_rows_equal(
        learned.learn_pair_classifier(spark, data_dir),
        [(1, False, 0.5, True), (5, True, 0.5, True)],
    )
    assert_rows_equal(learned.link_with_learned_model(spark, data_dir), [])


@pytest.mark.parametrize(
    ("size", "least"), [("sf0.01", (0.85, 0.55)), ("sf0.1", (0.92, 0.7))]
)
def test_learned_links_agree_with_held_out_labels(spark, data_root, size, least):
    links = {
        row[:2]
        for row in collect_rows(
            learned.link_with_learned_model(spark, str(data_root / size))
        )
    }
    precision, recall = precision_and_recall(
        held_out(data_root / size), lambda *pair: pair in links
    )
    assert precision >= least[0] and recall >= least[1]


def make_training_pairs(count):
    """Yield synthetic training pairs. Two thirds are matches, with a full or abbreviated name and similar capacities."""
    rng, sides = random.Random(7), ("entso", "gppd")
    for index in range(count):
        name = "".join(
            rng.choice("bcdfgklmnprstvz") + rng.choice("aeiou") for _ in range(6)
        )
        pair = {
            f"{side}_{field}": value
            for side in sides
            for field, value in RECORD.items()
        }
        pair |= {"pair_id": 5 * index + 1, "is_match": index % 3 > 0, "gppd_name": name}
        pair |= {
            "entso_name": name[::2] if index % 3 == 1 else name,
            "gppd_capacity": 150.0 if index % 3 else 60.0,
        }
        yield pair if index % 6 else pair | {"gppd_country": "France"}


def test_vocabulary_includes_all_frequent_words(spark):
    rows = [
        (f"word{n // 4} partner{n}", None, None, None) * 2 + (n % 2 == 0,)
        for n in range(4 * 700)
    ]
    pairs = [(*first[:4], *second[4:]) for first, second in zip(rows[::2], rows[1::2])]
    columns = ["name string", "country string", "fuel string", "capacity double"]
    pair_columns = [*columns, *(f"other_{column}" for column in columns)]
    matcher = Matcher.train(
        create_df(spark, f"{', '.join(pair_columns)}, is_match boolean", pairs)
    )
    assert_rows_equal(
        matcher.vocabulary.rows.select("word"), [[f"word{n}"] for n in range(700)]
    )


def test_countries_are_compared_by_full_name_and_code(spark, tmp_path):
    pairs = list(make_training_pairs(120))
    countries = [
        "United Kingdom",
        "GB",
        "United States of America",
        "United Arab Emirates",
        "France",
        "US",
    ]
    pairs += [
        pairs[2] | {"pair_id": 5 * n, "gppd_country": country}
        for n, country in enumerate(countries)
    ]
    scored = learned.learn_pair_classifier(
        spark, write_tables(tmp_path, review_pairs=pairs)
    )
    name_score, code_score, *mismatch_scores = (
        row[2] for row in sorted(collect_rows(scored.where("held_out")))
    )
    assert (
        name_score == code_score > mismatch_scores[0] and len(set(mismatch_scores)) == 1
    )


def test_abbreviated_name_links_to_candidate_with_closest_capacity_ratio(
    spark, tmp_path
):
    unit = {
        "pos": 1,
        "entso_unit_id": "E",
        "plant_name": "BRNMRT",
        "country": RECORD["country"],
        "unit_fuel": "Gas",
    }
    plant = {
        "plant_name": "Baronamerita",
        "country_long": RECORD["country"],
        "plant_primary_fuel": "Gas",
    }
    capacities = enumerate([60.0, 150.0])
    plants = [
        {**plant, "pos": n, "gppd_plant_id": f"G{n}", "plant_capacity": capacity}
        for n, capacity in capacities
    ]
    data_dir = write_tables(
        tmp_path,
        review_pairs=make_training_pairs(120),
        entso=[unit | {"plant_capacity": 102.0}],
        gppd=plants,
    )
    assert_rows_equal(
        learned.link_with_learned_model(spark, data_dir).drop("match_probability"),
        [("E", "G1")],
    )


def test_lower_candidate_cutoff_links_heavily_misspelled_name(spark, tmp_path):
    def add_typos(name):
        return f"{name[:3]}x{name[4:7]}x{name[8:]}"

    pairs = [
        pair | {"entso_name": add_typos(pair["gppd_name"])}
        for pair in make_training_pairs(120)
    ]
    unit = {
        "pos": 1,
        "entso_unit_id": "E",
        "plant_name": add_typos("Baronamerita"),
        "plant_capacity": 102.0,
    }
    plant = {
        "pos": 1,
        "gppd_plant_id": "G",
        "plant_name": "Baronamerita",
        "plant_capacity": 150.0,
    }
    unit |= {"country": RECORD["country"], "unit_fuel": "Gas"}
    plant |= {"country_long": RECORD["country"], "plant_primary_fuel": "Gas"}
    data_dir = write_tables(tmp_path, review_pairs=pairs, entso=[unit], gppd=[plant])
    for cutoff, expected_id in ((90, None), (80, "G")):
        links = learned.link_with_learned_model(
            spark, data_dir, candidate_cutoff=cutoff
        )
        assert_rows_equal(links.drop("match_probability"), [("E", expected_id)])


def test_learned_links_cover_every_unit_once(spark, odd_dir):
    expected = Expected(odd_dir)
    links = learned.link_with_learned_model(spark, odd_dir)
    assert_rows_equal(
        links.select("entso_unit_id"), [[unit["id"]] for unit in expected.units]
    )
    plant_ids = {row["id"] for row in expected.rows["gppd"]}
    for _, plant_id, prob in collect_rows(links):
        assert (
            prob is None
            if plant_id is None
            else plant_id in plant_ids and 0.5 <= prob <= 1
        )


@pytest.fixture(scope="module")
def split(spark, odd_dir):
    return sites.split_overmerged_clusters(spark, odd_dir).toArrow()


def test_consolidate_plants_aggregates_records_by_site(
    spark, odd_dir, empty_dir, split
):
    site_by_record = {
        (row["registry"], row["pos"]): (row["site_registry"], row["site_pos"])
        for row in split.to_pylist()
    }
    rows_by_site, expected = defaultdict(list), []
    for registry, rows in sorted(Expected(odd_dir).rows.items()):
        for row in rows:
            rows_by_site[site_by_record[registry, row["pos"]]].append(row)

    def get_non_null_values(rows, column):
        return [row[column] for row in rows if row.get(column) is not None]

    for site, rows in rows_by_site.items():
        entso, gppd, platts = (
            [row for row in rows if row["registry"] == name]
            for name in ("entso", "gppd", "platts")
        )
        unit_capacities = get_non_null_values(
            first_rows(row for row in platts if row["id"]), "unit_capacity"
        )
        column_values = [get_non_null_values(platts, "platts_plant_id")]
        column_values += [
            get_non_null_values(rows, name)
            for name in ("plant_name", "country", "unit_fuel")
        ]
        column_values.append(
            get_non_null_values(rows, "plant_capacity")
            + ([sum(unit_capacities)] if unit_capacities else [])
        )
        ids = (sorted(set(get_non_null_values(side, "id"))) for side in (entso, gppd))
        expected.append(
            (
                *site,
                len(rows),
                *ids,
                *(next(iter(values), None) for values in column_values),
            )
        )
    assert_rows_equal(sites.consolidate_plants(spark, odd_dir), expected)
    assert_rows_equal(sites.consolidate_plants(spark, empty_dir), [])


def test_sites_subdivide_clusters_with_at_most_one_platts_plant_each(odd_dir, split):
    expected = Expected(odd_dir)
    clusters = split.select(
        ["registry", "pos", "cluster_registry", "cluster_pos", "cluster_size"]
    )
    assert_rows_equal(clusters, expected.plant_clusters())

    plant_ids = {
        ("platts", row["pos"]): row["platts_plant_id"]
        for row in expected.rows["platts"]
    }
    rows_by_site = defaultdict(list)
    for row in split.to_pylist():
        rows_by_site[row["site_registry"], row["site_pos"]].append(row)
    site_plants = [
        {plant_ids.get((row["registry"], row["pos"])) for row in rows} - {None}
        for rows in rows_by_site.values()
    ]
    assert max(map(len, site_plants)) == 1 and sum(map(len, site_plants)) == len(
        set(plant_ids.values()) - {None}
    )
    for site, rows in rows_by_site.items():
        assert site == min((row["registry"], row["pos"]) for row in rows)
        assert len({(row["cluster_registry"], row["cluster_pos"]) for row in rows}) == 1
        assert {row["site_size"] for row in rows} == {len(rows)}


def test_cluster_splitting_improves_precision_and_preserves_recall(spark, larger_dir):
    site_rows = sites.split_overmerged_clusters(spark, larger_dir).toArrow().to_pylist()
    row_by_position = {(row["registry"], row["pos"]): row for row in site_rows}
    registries = Expected(larger_dir).rows
    first_row_by_id = {
        row["id"]: row_by_position[name, row["pos"]]
        for name in ("entso", "gppd")
        for row in registries[name][::-1]
    }

    def evaluate_grouping(level):
        group_by_id = {
            record_id: (row[f"{level}_registry"], row[f"{level}_pos"])
            for record_id, row in first_row_by_id.items()
        }
        return precision_and_recall(
            load_labelled_pairs(larger_dir),
            lambda unit, plant: group_by_id.get(unit, unit) == group_by_id.get(plant),
        )

    (precision, recall), (cluster_precision, cluster_recall) = evaluate_grouping(
        "site"
    ), evaluate_grouping("cluster")
    assert precision >= max(0.9, cluster_precision + 0.1)
    # Each site is a subset of a cluster, so cluster recall is an upper bound on site recall.
    assert recall >= 0.95 * cluster_recall
