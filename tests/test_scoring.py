"""Tests for the name similarity score and its underlying kernels."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crossweave import score_pairs
from crossweave.functions.alignment import compute_lcs_ratios
from crossweave.functions.crowd_search import NameClusterIndex
from crossweave.functions.name_score import name_score
from crossweave.functions.signatures import (
    UNBOUNDED_EDIT_DISTANCE,
    MAX_EDITS,
    min_uncovered_length,
    signatures,
    edit_tolerance,
)
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.odd_tables import NAMES, create_df, generate_name_variants

texts = st.text("abcł 𝔸", max_size=30) | st.text("abc", min_size=75, max_size=110)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def test_known_scores(spark):
    cases = [
        ("Nordhafen", "NORDHAFEN", 100),
        ("Żarnówek", "ŻARNÓWEK", 100),
        ("Żarnówek", "Zarnowek", 80),
        ("Nordhafen", "Nordhafn", 94),
        ("Nordhafen", "Nordhaven", 89),
        ("Monte Chiaro", "Chiaro Monte", 95),
        ("RIOSECO 4", "Rioseco", 95),
        ("Brenna", "Brenna II", 90),
        ("Nordhafen", "Kraftwerk Nordhafen", 90),
        ("Alto Sur", "Central del Valle Alto", 86),
        ("Ox", "Oxbow Valley Power Station", 60),
        ("---", "---", 0),
        (None, "Tarn", 0),
    ]
    assert_rows_equal(
        score_pairs(create_df(spark, "a string, b string", cases), "a", "b"), cases
    )


def test_scores_match_brute_force(spark):
    names = NAMES + generate_name_variants(seed=1, count=50)
    pairs = [(a, b) for a in names for b in names]
    scored_df = score_pairs(create_df(spark, "a string, b string", pairs), "a", "b")
    assert_rows_equal(scored_df, [(a, b, brute_force.score(a, b)) for a, b in pairs])


def test_name_score_matches_brute_force_and_respects_upper_bound():
    names = [
        *filter(None, NAMES),
        *generate_name_variants(seed=1, count=70),
        *generate_name_variants(seed=2, count=15, words=11),
    ]
    index = NameClusterIndex(dict(enumerate(map(brute_force.clean, names))))
    for name_id in range(len(names)):
        index.update(name_id, [name_id])
    for name_id, a in enumerate(names):
        candidates = list(index.prospects(name_id, cutoff=1))
        assert candidates == sorted(
            candidates, key=lambda candidate: (-candidate[0], candidate[1])
        )
        upper_bounds = {candidate_id: bound for bound, _, candidate_id in candidates}
        for other_id, b in enumerate(names):
            assert (
                name_score(*map(brute_force.clean, (a, b)))
                == brute_force.score(a, b)
                <= upper_bounds.get(other_id, 0)
            )


@deterministic_settings
@given(texts, texts)
def test_brute_force_lcs_length_matches_dynamic_programming(a, b):
    row = [0] * (len(b) + 1)
    for char_a in a:
        prev_row = list(row)
        for j, char_b in enumerate(b):
            row[j + 1] = (
                prev_row[j] + 1 if char_a == char_b else max(row[j], prev_row[j + 1])
            )
    assert brute_force.lcs_length(a, b) == row[-1]


@deterministic_settings
@given(st.lists(st.tuples(texts, texts, st.booleans()), min_size=1, max_size=12))
def test_batched_ratios_match_scalar_ratios(pairs):
    left, right, windowed = zip(*pairs)
    actual = compute_lcs_ratios(
        np.array(left, object), np.array(right, object), np.array(windowed)
    )
    expected = [
        brute_force.window_ratio(a, b) if is_windowed else brute_force.ratio(a, b)
        for a, b, is_windowed in pairs
    ]
    assert actual.tolist() == expected


@settings(deterministic_settings, max_examples=300)
@given(st.text("abcdeiknorstż 1", min_size=1, max_size=70), st.randoms(), st.booleans())
def test_strings_within_edit_tolerance_share_a_signature(text, rng, any_order):
    a, b = (
        "".join(char for char in text if rng.random() < 0.93) or text for _ in range(2)
    )
    ratio = max(1, brute_force.ratio(a, b))
    edits = len(a) + len(b) - 2 * brute_force.lcs_length(a, b)
    if edit_tolerance(ratio) * (len(a) + len(b)) // 200 > MAX_EDITS:
        assert min(len(a), len(b)) >= min_uncovered_length(ratio)
    elif ratio > 1:
        forms = [a, b[::-1] if any_order else b]
        row = {
            "row_id": 0,
            "block": 7,
            "tolerance": edit_tolerance(ratio),
            "any_order": any_order,
        }
        row |= {
            "part": 0,
            "reach": rng.choice([edits, edits + 1, UNBOUNDED_EDIT_DISTANCE]),
        }
        batch = pa.RecordBatch.from_pylist(
            [{**row, "form": form, "length": len(form)} for form in forms]
        )
        left, right = pa.Table.from_batches(signatures([batch])).to_pylist()
        assert set(left["keys"]) & set(right["keys"])
        assert ((left["tally"] ^ right["tally"]) % 2**64).bit_count() <= edits
