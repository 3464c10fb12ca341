import random
from collections import Counter, defaultdict
from functools import cache
from string import ascii_letters

from crossweave.llm import LineMatching, deduplicate_lines, jobs, line_dedup
from crossweave.operators.joins import spread_join
from tests.brute_force import connected_components
from tests.compare import assert_rows_equal
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    components,
    create_documents_df,
    replace_random_words,
    random_text,
    table,
    words,
)


@cache
def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def jaccard_similarity(a, b):
    return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))


def by_all_pairs(lines):
    return components(lines, lambda a, b: jaccard_similarity(a, b) >= 0.8)


def by_shared_shingles(lines):
    """Find the same components as `by_all_pairs` faster, by prefix filtering: a match lacks at most 20% of a line's shingles."""
    inverted_index = defaultdict(list)
    for line in lines:
        for shingle in shingles(line):
            inverted_index[shingle].append(line)
    prefix_postings = {
        line: sorted(map(inverted_index.get, shingles(line)), key=len)[
            : len(shingles(line)) // 5 + 1
        ]
        for line in lines
    }
    edges = (
        (a, b)
        for a in lines
        for b in set().union(*prefix_postings[a])
        if a != b and jaccard_similarity(a, b) >= 0.8
    )
    return {
        line: group[0] for line, group in connected_components(lines, edges).items()
    }


def deduplicated(rows, group_lines=by_all_pairs):
    lines = {
        line for _, text in rows for line in (text or "").split("\n") if words(line)
    }
    groups, seen = group_lines(lines), set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        kept_lines, removed_indices = [], []
        for index, line in enumerate((text or "").split("\n")):
            (
                removed_indices.append(index)
                if words(line) and groups[line] in seen
                else kept_lines.append(line)
            )
            seen.add(groups.get(line))
        yield doc_id, text and "\n".join(kept_lines), removed_indices


def test_keeps_one_line_per_component(spark, layout):
    """Single-row LSH bands put nearly all related lines in one bucket, where most matches do not involve the pivot."""
    rng = random.Random(4)
    base_line = random_text(rng, 40)
    chain = [random_text(rng, 30)]
    while len(chain) < 12:
        chain.append(replace_random_words(rng, chain[-1], 1))
    lines = [
        *chain,
        *(replace_random_words(rng, base_line, 1 + n % 5) for n in range(150)),
        *(random_text(rng, 9) for _ in range(40)),
    ]
    lines += ["Hi", "Hi", "Ho", "", "", " ", "żółć 😀 " * 9, "żółć 😀 " * 30] + [
        "A very common line."
    ] * 90
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)),
    ]
    rows = [*enumerate(texts), (None, "A very common line.\nOnly here.")]
    result_df = deduplicate_lines(
        create_documents_df(spark, rows), LineMatching(bands=12, rows=1)
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "removed_lines"), deduplicated(rows)
    )


def test_default_bands_find_pairs_near_threshold_without_false_positives(spark):
    rng = random.Random(5)
    originals = [random_text(rng, rng.randint(12, 45)) for _ in range(1500)] + [
        random_text(rng, 40_000)
    ]
    variants = [
        replace_random_words(rng, line, rng.randint(1, 2)) for line in originals
    ]
    result_df = deduplicate_lines(
        create_documents_df(spark, enumerate(map("\n".join, zip(originals, variants))))
    )
    actual_ids = {
        row.doc_id
        for row in result_df.where("n_removed > 0").select("doc_id").collect()
    }
    expected_ids = {
        n
        for n, pair in enumerate(zip(originals, variants))
        if jaccard_similarity(*pair) >= 0.8
    }
    assert (
        actual_ids <= expected_ids
        and len(actual_ids) >= 0.99 * len(expected_ids) > 500
        and 1500 in actual_ids
    )


def test_recall_at_threshold_is_at_least_90_percent_for_each_line_length(spark):
    rng = random.Random(6)
    sizes = [size for size in (5, 10, 15, 20, 25, 50) for _ in range(1500)]
    lines = ["".join(rng.choices(ascii_letters, k=size + 7)) for size in sizes]
    texts = (f"{line}\n{line[: -(size // 5)]}" for line, size in zip(lines, sizes))
    result_df = deduplicate_lines(create_documents_df(spark, enumerate(texts)))
    matches_by_size = Counter(
        sizes[row.doc_id]
        for row in result_df.where("n_removed > 0").select("doc_id").collect()
    )
    assert min(matches_by_size[size] for size in set(sizes)) >= 0.9 * 1500


def make_templated_notice(rng, id_length):
    """Return a boilerplate notice ending in a random ID of the given length."""
    notice = (
        "This message was sent automatically, please do not reply. Ticket reference: "
    )
    return notice + "".join(rng.choices(ascii_letters, k=id_length))


def test_candidate_pairs_grow_subquadratically_for_templated_lines(spark, monkeypatch):
    rng, pair_counts = random.Random(7), []

    def spread_join_spy(*args, **kwargs):
        pair_counts.append((pairs_df := spread_join(*args, **kwargs)).count())
        return pairs_df

    monkeypatch.setattr(line_dedup, "spread_join", spread_join_spy)
    for count in (1000, 4000):
        lines = [make_templated_notice(rng, 16) for _ in range(count)]
        lines += [line[:-1] for line in lines[: count // 10]]
        duplicates_df = deduplicate_lines(
            create_documents_df(spark, enumerate(lines))
        ).where("n_removed > 0")
        assert_rows_equal(duplicates_df.select("doc_id"), zip(range(count, len(lines))))
    assert pair_counts[1] < 8 * pair_counts[0] and pair_counts[1] < 10 * 4000


def test_splitting_oversized_bucket_preserves_all_matches(spark, layout):
    """IDs with shared prefixes produce pairs of varying lengths on both sides of the threshold."""
    rng = random.Random(8)
    prefixes = [make_templated_notice(rng, 24) for _ in range(150)]
    suffixes = ("".join(rng.choices("xy", k=rng.randint(6, 12))) for _ in range(600))
    rows = list(
        enumerate(
            prefix[: rng.randint(84, 100)] + suffix
            for prefix, suffix in zip(prefixes * 4, suffixes)
        )
    )
    result_df = deduplicate_lines(
        create_documents_df(spark, rows), LineMatching(bands=12, rows=1)
    )
    assert_rows_equal(
        result_df.select("doc_id", "text", "removed_lines"), deduplicated(rows)
    )


def test_job_has_high_recall_and_no_false_positives(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in table(data_dir, "documents")]
    expected = {
        (doc_id, line)
        for doc_id, _, removed in deduplicated(rows, by_shared_shingles)
        for line in removed
    }
    actual = {
        (row.doc_id, line)
        for row in jobs.remove_repeated_lines(spark, data_dir).collect()
        for line in row[-1]
    }
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 100


def test_identical_rows_are_one_document_but_rows_sharing_only_an_id_are_distinct(
    spark,
):
    rows = [(1, "same\nsame"), (1, "same\nsame"), (2, "twin\nleft"), (2, "twin\nright")]
    texts = [
        row.text
        for row in deduplicate_lines(create_documents_df(spark, rows)).collect()
    ]
    assert sorted(texts) in (
        ["left", "same", "same", "twin\nright"],
        ["right", "same", "same", "twin\nleft"],
    )


def test_computes_signatures_for_single_partition_input_without_shuffle(spark):
    docs_df = spark.range(3, numPartitions=1).selectExpr(
        "id AS doc_id", "'A line and a tail: ' || id AS text"
    )
    assert_rows_equal(
        deduplicate_lines(docs_df).select("doc_id", "n_removed"),
        [(0, 0), (1, 1), (2, 1)],
    )
