import random
from functools import cache
from itertools import combinations

from crossweave.llm import jaccard_join, jobs
from crossweave.llm.jaccard_join import (
    Shingling,
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_pairs,
)
from crossweave.llm.jobs_sql import NEAR_DUPLICATE_GROUPS
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    components,
    create_documents_df,
    replace_random_words,
    lowercase_words,
    min_id,
    random_text,
)


@cache
def shingles(text, width=5):
    tokens = lowercase_words(text)
    return (
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        }
        if tokens
        else set()
    )


def meets_jaccard_threshold(a, b, width=5, percent=75):
    a, b = shingles(a, width), shingles(b, width)
    return (overlap := len(a & b)) > 0 and 100 * overlap >= percent * (
        len(a) + len(b) - overlap
    )


def expected_duplicate_groups(rows, **shingle_options):
    groups = components(
        range(len(rows)),
        lambda a, b: meets_jaccard_threshold(rows[a][1], rows[b][1], **shingle_options),
    )
    for (doc_id, text), group in zip(rows, groups.values()):
        yield doc_id, len(shingles(text, shingle_options.get("width", 5))), min_id(
            rows[n][0] for n in group
        ), len(group)


@cache
def corpus():
    rng = random.Random(6)
    base_text, passage, long_text = (
        random_text(rng, count) for count in (120, 60, 50_000)
    )
    chain_words = random_text(rng, 200).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c",
        "A  b\nc",
        "a b c d",
        long_text,
        replace_random_words(rng, long_text, 900),
    ]
    texts += [base_text] * 30
    texts += [replace_random_words(rng, base_text, 1 + n % 6) for n in range(120)]
    texts += [f"{random_text(rng, 1 + n)} {passage}" for n in range(30)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 8)]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, base_text),
        (None, "alone and without an id"),
        (5, texts[5]),
        (5, passage),
    ]


def test_groups_match_brute_force(spark, layout, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FRAGMENT_BYTES", 100_000)
    result_df = near_duplicate_groups(create_documents_df(spark, corpus()))
    assert_rows_equal(result_df.drop("text"), expected_duplicate_groups(corpus()))


def test_groups_are_exact_when_all_shingles_are_frequent(spark):
    rng = random.Random(7)
    rows = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(1, 14)))) for n in range(300)
    ]
    result_df = near_duplicate_groups(
        create_documents_df(spark, rows), Shingling(words=2, percent=60, fragments=3)
    )
    assert_rows_equal(
        result_df.drop("text"), expected_duplicate_groups(rows, width=2, percent=60)
    )


def test_pairs_match_brute_force_over_distinct_texts(spark):
    id_by_text = {
        text: min_id(doc_id for doc_id, other_text in corpus() if other_text == text)
        for _, text in corpus()
    }
    expected = [
        (
            *sorted((id_by_text[a], id_by_text[b])),
            overlap := len(shingles(a) & shingles(b)),
            overlap / len(shingles(a) | shingles(b)),
        )
        for a, b in combinations(id_by_text, 2)
        if meets_jaccard_threshold(a, b)
    ]
    assert_rows_equal(
        near_duplicate_pairs(create_documents_df(spark, corpus())), expected
    )


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (1, "a B"),
        (1, "c"),
        (None, "d"),
        (None, "d"),
        (3, ""),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "lower(text)"
    )
    assert_rows_equal(
        deduplicated_df, [(1, "a b"), (1, "c"), (None, "d"), (3, ""), (4, None)]
    )


def test_job_matches_reference_sql(spark, larger_dir):
    assert_matches_sql(
        jobs.group_near_duplicates(spark, larger_dir), NEAR_DUPLICATE_GROUPS, larger_dir
    )
