import math
import random
import re
import string
import zlib

import pytest

from crossweave.llm import Lexicon, LexiconLearning, jobs, learn_lexicon, score_toxicity
from crossweave.llm.kernels.lexicon import normalize_text
from tests.compare import assert_rows_equal
from tests.llm.plain import EDGE_CASE_TEXTS, create_documents_df, random_text, table

# The insults in this module and their obfuscated variants are synthetic test data.
LEXICON = Lexicon(
    {"idiot": 5.0, "trash": 3.0, "stupid*": 2.0, "shut up": 1.0},
    ["trash can", "take out the trash"],
)


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT!!",
        "1d10t",
        "іdіоt",
        "ＩＤＩＯＴ",
        "íd​iöt",
        "id!ot",
        "(idiot$$$)",
        "455 idiot 7",
    ],
)
def test_normalizes_obfuscated_terms(text):
    assert normalize_text(text) == " idiot "


def test_scores_account_for_weights_length_and_exceptions(spark):
    expected_weights = {
        "you 1d10t, you tr@$h": 8,
        "an idiotic trashy antistupid remark": 0,
        "Stupidly, stupid. Shut\n up": 5,
        "take out the trash, in the Trash-Can": 0,
        "trash trash can idiot idiot": 13,
        "filler " * 100_000 + "idiot": 5,
    }
    rows = score_toxicity(
        create_documents_df(spark, enumerate([*expected_weights, *EDGE_CASE_TEXTS])),
        LEXICON,
    ).collect()
    assert len(rows) == len(expected_weights) + len(EDGE_CASE_TEXTS)
    for row in rows:
        length_norm = math.sqrt(
            (len(normalize_text(row.text or "").split()) + 50) / 100
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(4 - expected_weights.get(row.text, 0) / length_norm))
        )
    assert (rows[4].n_matches, rows[4].matched_terms) == (3, ["trash", "idiot"])


def brute_force_toxicity_score(text, lexicon):
    """Return the score, match count and matched terms by checking every lexicon entry at every offset."""
    normalized = normalize_text(text or "")

    def find_spans(entry):
        pattern = (
            normalize_text(entry).rstrip()
            if entry.endswith("*")
            else normalize_text(entry)
        )
        matches = (
            re.finditer(f"(?={re.escape(pattern)})", normalized)
            if pattern in normalized
            else ()
        )
        return [(match.start(), match.start() + len(pattern)) for match in matches]

    exception_spans = [
        span for phrase in lexicon.exceptions for span in find_spans(phrase)
    ]
    term_matches = (
        (start, term, end)
        for term in lexicon.weights
        for start, end in find_spans(term)
    )
    terms = [
        term
        for start, term, end in sorted(term_matches)
        if not any(a <= start and end <= b for a, b in exception_spans)
    ]
    logit = lexicon.bias + sum(map(lexicon.weights.get, terms)) / math.sqrt(
        (len(normalized.split()) + 50) / 100
    )
    return 1 / (1 + math.exp(-logit)), len(terms), list(dict.fromkeys(terms))


@pytest.mark.parametrize("shard_bytes", [1 << 20, 60])
def test_sharded_and_unsharded_scoring_match_brute_force(spark, shard_bytes):
    rng = random.Random(4)
    vocabulary = (
        "take out the trash can tr4sh idiot stupidity stupid shut up and".split()
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "take out the trash",
        *(" ".join(rng.choices(vocabulary, k=n % 40)) for n in range(400)),
    ]
    rows = [*enumerate(texts), (None, "idiot"), (None, "idiot")]
    scored_df = score_toxicity(
        create_documents_df(spark, rows), LEXICON, shard_bytes=shard_bytes
    )
    assert_rows_equal(
        scored_df,
        [(*row, *brute_force_toxicity_score(row[1], LEXICON)) for row in rows],
    )


def test_collect_rejects_lexicon_over_max_bytes(spark):
    with pytest.raises(ValueError, match="more than 60"):
        LEXICON.stored(spark).collect(max_bytes=60)


def test_learns_terms_stems_and_exceptions(spark):
    rng = random.Random(13)

    def pad_with_random_text(phrase):
        return f"{random_text(rng, 20)} {phrase} {random_text(rng, 20)}"

    rows = [(pad_with_random_text("rat"), 1) for _ in range(40)] + [
        (pad_with_random_text("dunce" + random_text(rng, 1)), 1) for _ in range(40)
    ]
    rows += [(pad_with_random_text("lab rat"), 0) for _ in range(15)] + [
        (pad_with_random_text(""), 0) for _ in range(500)
    ]
    rows += [(None, 0), ("rat", None)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert "lab rat" in lexicon.collect().exceptions
    test_df = create_documents_df(
        spark,
        enumerate(map(pad_with_random_text, ["R4T", "dunceling", "lab rat", "ratio"])),
    )
    assert [row.score >= 0.5 for row in score_toxicity(test_df, lexicon).collect()] == [
        True,
        True,
        False,
        False,
    ]


def random_words(count):
    """Generate `count` synthetic words of nine random letters each."""
    rng = random.Random(5)
    return ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(count)]


def fit_lexicon(spark, rows, **settings):
    """Learn a lexicon from `rows` plus 2,000 non-toxic texts."""
    non_toxic_rows = [(f"you {word[::-1]}", 0) for word in random_words(2000)]
    labelled_df = spark.createDataFrame(rows + non_toxic_rows, "text string, toxic int")
    return learn_lexicon(labelled_df, LexiconLearning(**settings)).collect()


def test_duplicates_of_long_toxic_document_count_once(spark):
    words = random_words(1520)
    rows = [(f"you rat {word}", 1) for word in words[:20]]
    long_toxic_row = (" ".join(["rat", *words[20:]]), 1)
    lexicon = fit_lexicon(spark, rows + [long_toxic_row] * 300)
    assert set(lexicon.weights) == {"rat"}
    assert lexicon == fit_lexicon(spark, [*rows, long_toxic_row])


def test_retains_toxic_term_among_many_more_frequent_terms(spark):
    words = random_words(1520)
    rows = [(" ".join([word, *words[20:]]), 1) for word in words[:20]] + [
        (f"you rat {word}", 1) for word in words[:10]
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(["you rat", "you"])),
        fit_lexicon(spark, rows),
    )
    assert [row.score >= 0.5 for row in scored_df.collect()] == [True, False]


def test_large_exception_list_is_not_truncated(spark):
    words = random_words(4200)
    rows = [
        (" ".join(f"{word} rat" for word in words) + suffix, 0)
        for suffix in (" a", " b", " c")
    ]
    lexicon = fit_lexicon(spark, rows + [(f"{word} you rat", 1) for word in words[:20]])
    assert {f"{word} rat" for word in words} <= set(lexicon.exceptions)


def test_sharding_does_not_change_learned_lexicon(spark, way):
    words = random_words(20)
    insults = ["rat", "dunce", "blockhead", "toad"]
    rows = [(f"{word} you {insult}", 1) for insult in insults for word in words] * 2
    rows += [
        (f"{word} {phrase}", 0)
        for phrase in ("lab rat", "dunce cap", "rat toad")
        for word in words[:4]
    ]
    unsharded, sharded = (
        fit_lexicon(spark, rows, max_fit_rows=1500, **overrides)
        for overrides in ({}, {"shard_bytes": 1500})
    )
    assert sharded.weights == pytest.approx(
        unsharded.weights
    ) and sharded.bias == pytest.approx(unsharded.bias)
    assert sharded.exceptions == unsharded.exceptions and {
        "lab rat",
        "dunce cap",
        "rat toad",
    } <= set(unsharded.exceptions)


def test_blockwise_fit_approximates_full_fit_scores(spark):
    words = random_words(90)
    insults = ["rat", "oaf", "pig", "rat oaf", "cur", "hag"]
    rows = [
        (f"you {insults[n % 6]} {word}", int(n % 7 > 0)) for n, word in enumerate(words)
    ]
    full_fit, blockwise_fit = (
        fit_lexicon(spark, rows, **overrides)
        for overrides in ({}, {"block_matches": 60})
    )
    expected = [
        brute_force_toxicity_score(text, full_fit)[0] for text in [*insults, "you"]
    ]
    assert [
        brute_force_toxicity_score(text, blockwise_fit)[0] for text in [*insults, "you"]
    ] == pytest.approx(expected, abs=0.02)


@pytest.mark.parametrize("rows", [[], [("a", 0)] * 5, [("a", 1)] * 5])
def test_empty_or_single_class_input_yields_empty_lexicon(spark, rows):
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert not lexicon.collect().weights
    assert (
        score_toxicity(create_documents_df(spark, [(1, "a")]), lexicon).first().score
        >= 0.5
    ) == (("a", 1) in rows)


def test_job_has_high_precision_and_recall_on_held_out_labels(
    spark, data_root, monkeypatch
):
    data_dir = str(data_root / "sf0.1")
    learned_lexicons = []
    monkeypatch.setattr(
        jobs,
        "learn_lexicon",
        lambda labelled_df: learned_lexicons.append(learn_lexicon(labelled_df))
        or learned_lexicons[0],
    )
    rows = {
        row.doc_id: row for row in jobs.flag_toxic_documents(spark, data_dir).collect()
    }
    lexicon = learned_lexicons[0].collect()
    for row in table(data_dir, "documents"):
        assert rows[row["doc_id"]].score == pytest.approx(
            brute_force_toxicity_score(row["text"], lexicon)[0]
        )
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    labelled = (
        (row["toxic"], rows[row["doc_id"]]) for row in table(data_dir, "labels")
    )
    outcomes = [(toxic, row.predicted) for toxic, row in labelled if row.held_out]
    true_positives = outcomes.count((1, 1))
    assert (
        true_positives / (true_positives + outcomes.count((1, 0))) >= 0.9
        and true_positives / (true_positives + outcomes.count((0, 1))) >= 0.9
    )
