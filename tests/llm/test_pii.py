"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from crossweave.llm import (
    Gazetteer,
    find_personal_data,
    jobs,
    redact_personal_data,
    standard_detectors,
    train_span_classifiers,
)
from crossweave.llm.weak_labels import (
    estimate_reliabilities,
    fit_classifier,
    compute_posteriors,
)
from tests.compare import assert_rows_equal
from tests.llm.plain import EDGE_CASE_TEXTS, create_documents_df, random_text, table


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


UNAMBIGUOUS_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
PII_EXAMPLES = [
    ("Please write to {} today", "email", "jo.doe [at] gmail [dot] com"),
    ("a login from {} failed", "ip", "2001:db8:85a3::8a2e:370:7334"),
    ("my Amex card {} expired", "card", "3782 822463 10005"),
    ("you can call me on {} now", "phone", "(202) 555-0143"),
    ("pay to IBAN {} soon", "iban", "DE89 3704 0044 0532 0130 00"),
    ("the SSN is {} here", "ssn", "219-09-9999"),
    ('set token = "{}" there', "secret", "0123456789abcdef0123456789abcdef01234567"),
    ("was born on {} there", "birth_date", "14.03.1987"),
    ("who lives at {} now", "address", "12 Alder Grove Road"),
    ("and then {} said so", "name", "Anna Fischer"),
    ("we asked Dr. {} about it", "name", "Quillfeather"),
]
NON_PII_EXAMPLES = [
    "see ISBN 978-3-16-148410-0 there",
    "since commit 0123456789abcdef0123456789abcdef01234567 it works",
    "was published 14.03.1987 there",
    "under the General Public License today",
    "at Thomas Hospital now",
    "the order 1234567890123456 shipped",
    "it cost 12 500 000 EUR then",
    "read my-first-post-of-2019-part-2 again",
    "the build 300.1.2.3 is out",
]


def certain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in UNAMBIGUOUS_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans(spark, texts, classifiers):
    rows = (
        find_personal_data(create_documents_df(spark, enumerate(texts)), classifiers)
        .select("doc_id", "spans")
        .collect()
    )
    return [row.spans for row in sorted(rows)]


@pytest.fixture(scope="module")
def untrained(spark):
    return train_span_classifiers(create_documents_df(spark, []))


def test_unambiguous_spans_match_reference_rules_on_fuzzed_text(spark, untrained):
    rng = random.Random(1)
    fragments = [
        *"0129 .-@+()a_😀é\n",
        "4111 1111 1111 1111",
        "a@b.c",
        "1.2.3.4",
        "+49 30 123456",
        "256",
        "0007",
        ".com",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=n % 60)) for n in range(3000)),
    ]
    actual = [
        [span[:3] for span in spans if span.certain]
        for spans in detect_spans(spark, texts, untrained)
    ]
    assert actual == [*map(certain_spans, texts)] and sum(map(len, actual)) > 3000


def test_long_and_repetitive_texts_are_scanned_without_truncation(spark, untrained):
    prefixes = [unit * 300_000 for unit in ("7", "1 ", "a", "a.", "Ab ", "+1")] + [
        "x@" + "a-" * 300_000
    ]
    listing = "é a@b.org 17, " * 20_000
    *trailing_spans, listing_spans = detect_spans(
        spark, [*(f"{prefix}; a@b.org" for prefix in prefixes), listing], untrained
    )
    assert [[span[:3] for span in spans] for spans in trailing_spans] == [
        [("email", len(prefix) + 2, len(prefix) + 9)] for prefix in prefixes
    ]
    assert [span[:3] for span in listing_spans] == certain_spans(listing)


def test_classifier_detects_pii_and_rejects_hard_negatives(spark):
    rng = random.Random(2)
    sentences = [
        *(template.format(value) for template, _, value in PII_EXAMPLES),
        *NON_PII_EXAMPLES,
    ]
    corpus = [
        f"{random_text(rng, 9)} {sentence} {random_text(rng, 9)}"
        for sentence in sentences
        for _ in range(30)
    ]
    classifiers = train_span_classifiers(create_documents_df(spark, enumerate(corpus)))
    eval_texts = [f"😀 {random_text(rng, 5)} {sentence}." for sentence in sentences]
    detections = zip(eval_texts, detect_spans(spark, eval_texts, classifiers))
    expected = [[(kind, value)] for _, kind, value in PII_EXAMPLES] + [[]] * len(
        NON_PII_EXAMPLES
    )
    assert [
        [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in detections
    ] == expected


def test_labeling_function_contradicted_by_others_is_downweighted(spark):
    name_detectors = standard_detectors(Gazetteer(given_names=("Victoria",)))[-1:]
    corpus = ["at Victoria Station now"] * 200 + [
        "we met Dr. Ottilie Fischer, said one"
    ] * 100
    baseline, trained = (
        train_span_classifiers(
            create_documents_df(spark, enumerate(texts)), name_detectors
        )
        for texts in ([], corpus)
    )
    reliabilities = trained[0].reliabilities
    assert (
        reliabilities["gazetteer:given name"]
        < 0.6
        < 0.9
        < reliabilities["context:title"]
    )
    non_pii_df = create_documents_df(spark, [(1, "we bake Victoria Sponge")])
    baseline_df, trained_df = (
        find_personal_data(non_pii_df, classifiers, threshold=0)
        for classifiers in (baseline, trained)
    )
    assert trained_df.first().spans[0].score < baseline_df.first().spans[0].score - 0.1


def test_label_model_recovers_reliabilities_and_outperforms_majority_vote():
    rng = np.random.default_rng(3)
    true_reliabilities = np.array([0.95, 0.9, 0.65, 0.6, 0.6])
    labels = rng.choice([-1, 1], 50_000, p=[0.6, 0.4])[:, None]
    votes = np.where(rng.random((50_000, 5)) < true_reliabilities, labels, -labels) * (
        rng.random((50_000, 5)) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    reliabilities, prevalence = estimate_reliabilities(patterns, counts)
    assert reliabilities == pytest.approx(
        true_reliabilities, abs=0.02
    ) and prevalence == pytest.approx(0.4, abs=0.02)
    bias, *weights = fit_classifier(
        patterns, compute_posteriors(patterns, reliabilities, prevalence), counts
    )
    model_accuracy, majority_accuracy = (
        np.mean((scores > 0) == (labels[:, 0] > 0))
        for scores in (bias + votes @ weights, votes.sum(1))
    )
    assert model_accuracy > majority_accuracy + 0.05


def test_detection_is_row_wise_without_python_udfs_or_shuffle(spark, untrained):
    docs_df = create_documents_df(
        spark, [(None, "a@b.org"), (1, "a@b.org"), (1, "a@b.org"), (2, None)]
    )
    result_df = find_personal_data(
        docs_df.selectExpr("*", "'old' AS spans", "'mine' AS found", "0 AS value"),
        untrained,
    )
    assert [(row.found, len(row.spans)) for row in result_df.collect()] == [
        ("mine", 1)
    ] * 3 + [("mine", 0)]
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert not find_personal_data(docs_df.limit(0), untrained).collect()


def redact_spans(text, spans):
    parts, cursor = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], -span[2], span[0])
    ):
        parts += [text[cursor:start], f"<{kind.upper()}>"] if start >= cursor else []
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else text


def test_redaction_merges_overlapping_spans_and_preserves_remaining_text(spark):
    rng, rows = random.Random(4), [(text, [], "mine") for text in EDGE_CASE_TEXTS]
    for _ in range(400):
        spans = [
            (rng.choice(["ip", "card"]), *sorted(rng.sample(range(21), 2)))
            for _ in range(4)
        ]
        rows.append(
            (
                "".join(rng.choices("a é😀\n\ufeff", k=20)),
                spans[: rng.randint(1, 4)],
                "mine",
            )
        )
    rows += [
        rows[-1],
        (
            "é a@b.org 17, " * 20_000,
            [("email", 14 * n + 2, 14 * n + 9) for n in range(20_000)],
            None,
        ),
    ]
    schema = "body string, spans array<struct<kind: string, start: bigint, end: bigint>>, ends string"
    redacted_df = redact_personal_data(
        spark.createDataFrame(rows, schema), "body"
    ).drop("spans")
    assert_rows_equal(
        redacted_df,
        [(redact_spans(text, spans), passthrough) for text, spans, passthrough in rows],
    )


def test_detected_spans_are_redacted_without_python_udfs_or_shuffle(spark, untrained):
    docs_df = create_documents_df(
        spark,
        [
            (1, "😀 write to jo@example.org or call +49 30 123456."),
            (2, None),
            (None, ""),
        ],
    )
    redacted_df = redact_personal_data(find_personal_data(docs_df, untrained)).drop(
        "spans"
    )
    assert_rows_equal(
        redacted_df,
        [(1, "😀 write to <EMAIL> or call <PHONE>."), (2, None), (None, "")],
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        redacted_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert not redact_personal_data(
        find_personal_data(docs_df.limit(0), untrained)
    ).collect()


def test_job_reports_unambiguous_spans_and_secrets_with_few_extra_detections(
    spark, larger_dir
):
    texts = {row["doc_id"]: row["text"] for row in table(larger_dir, "documents")}
    rows = jobs.locate_personal_data(spark, larger_dir).collect()
    extra_kinds = []
    assert len(rows) == len(texts)
    for row in rows:
        spans = certain_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in UNAMBIGUOUS_PII_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        extra_kinds += [
            span.split(":")[0]
            for span in row.spans.split(",")
            if span and span not in serialized_spans
        ]
    num_secrets = sum(
        len(re.findall(r'(?i)token = "\w{40}"', text or "")) for text in texts.values()
    )
    assert (
        extra_kinds.count("secret") == num_secrets > 0
        and len(extra_kinds) - num_secrets <= len(texts) // 200
    )
