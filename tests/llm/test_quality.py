import random
import re
from collections import Counter

from crossweave.llm import QualityRules, clean_documents, jobs, quality
from tests.compare import assert_rows_equal
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    table,
    words,
)

RULES = ("navigation", "boilerplate", "punctuation")
METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def figures(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def find_failed_line_rule(line):
    """Return the first rule that a line fails under the default thresholds, or None."""
    tokens, lowercased = words(line), line.lower()
    if not tokens:
        return None
    n_separators = sum(
        token in quality.MENU_SEPARATORS for token in line.split(" ")[1:]
    )
    if lowercased.strip() in quality.MENU_ENTRIES or n_separators >= max(
        2, 0.2 * len(tokens)
    ):
        return "navigation"
    char_counts = (
        map(len, re.findall(quality.URL_PATTERN, line)),
        map(str.isdigit, line),
        map(str.isupper, line),
    )
    exceeds_char_ratio = len(line) >= 20 and max(map(sum, char_counts)) > 0.6 * len(
        line
    )
    matches_heuristic = (
        exceeds_char_ratio
        or re.search(quality.COPYRIGHT_PATTERN, line)
        or re.search(quality.TIMESTAMP_LINE_PATTERN, line)
    )
    if len(tokens) <= 30 and (
        matches_heuristic
        or any(phrase in lowercased for phrase in quality.BOILERPLATE_PHRASES)
    ):
        return "boilerplate"
    ends_sentence = [
        token.rstrip(quality.CLOSING_PUNCTUATION).endswith(tuple(quality.SENTENCE_ENDS))
        for token in tokens
    ]
    is_noisy = len(re.findall("[#*$%&|<>]|[!?]{2,}", line)) > 0.3 * len(tokens)
    return (
        "punctuation"
        if is_noisy
        or not (ends_sentence[-1] or len(tokens) >= 10 and any(ends_sentence))
        else None
    )


def expected_quality_result(doc_id, text):
    line_results = [
        (find_failed_line_rule(line), len(line))
        for line in (text or "").split("\n")
        if words(line)
    ]
    removed_ratio = sum(
        length for failed_rule, length in line_results if failed_rule
    ) / max(sum(length for _, length in line_results), 1)
    failure_counts = Counter(failed_rule for failed_rule, _ in line_results)
    return (
        doc_id,
        *(failure_counts[rule] for rule in RULES),
        not figures(doc_id, text)[-1] and removed_ratio <= 0.4,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        random_text(rng, 60_000) + " x" * 40_000,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "| ", "😀\t"], [9, 5, 2, 1, 1], k=n))
        for n in range(0, 300, 5)
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    assert_rows_equal(
        clean_documents(create_documents_df(spark, rows)).select(*METRIC_COLUMNS),
        [figures(*row) for row in rows],
    )


def test_removes_failing_lines_and_rejects_documents_over_max_loss(spark):
    rng = random.Random(3)
    valid_lines = [
        random_text(rng, 40) + ".",
        "",
        f'He said "{random_text(rng, 20)}!"',
        f"Cut short. {random_text(rng, 12)}",
        "Ja。",
    ]
    # These menus, banners and advertisements are synthetic test data.
    invalid_lines_by_rule = {
        "navigation": ["Home | News | Shop.", "  Skip to content "],
        "boilerplate": ["All Rights Reserved.", "We use cookies to help you."],
        "punctuation": ["a heading", "BUY!! NOW!! CHEAP!!", "so### very$$$ odd***."],
    }
    invalid_lines = [line for lines in invalid_lines_by_rule.values() for line in lines]
    rows = [
        (1, "\n".join([*invalid_lines[:3], *valid_lines, *invalid_lines[3:]])),
        (2, "\n".join([random_text(rng, 20) + ".", *invalid_lines])),
    ]
    cleaned, rejected = (
        clean_documents(create_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert cleaned.text == "\n".join(valid_lines) and cleaned.kept
    assert all(
        cleaned[f"n_{rule}_lines"] == len(lines)
        for rule, lines in invalid_lines_by_rule.items()
    )
    assert not rejected.base_failed and not rejected.kept
    assert rejected.lost_share == sum(map(len, invalid_lines)) / len(
        rows[1][1].replace("\n", "")
    )
    lenient_rules = QualityRules(
        menu_entries=(), boilerplate_phrases=("it's (not) here\\",), max_loss=1
    )
    lenient_results = clean_documents(
        create_documents_df(spark, rows), lenient_rules
    ).collect()
    assert all(row.kept and not row.n_boilerplate_lines for row in lenient_results)


def test_removes_multilingual_footers(spark):
    # These footers are synthetic test data.
    phrase_footers = [
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ]
    heuristic_footers = [
        "© Beispiel Verlag.",
        "Copyright 2019 Esimerkki Oy.",
        "Dernière mise à jour : 14/03/2021, 10:15.",
    ]
    heuristic_footers += [
        "Más en https://www.example.org/es/noticias/archivo.",
        "Tel. 0123 4567890, 0123 4567891.",
    ]
    heuristic_footers += ["WSZELKIE PRAWA ZASTRZEŻONE."]
    prose_lines = [
        "Am 14.03.2021 regnete es.",
        "La NASA y la ESA lo confirman.",
        "Das Copyright gilt seit 1710.",
    ]
    docs_df = create_documents_df(
        spark, [(1, "\n".join([*phrase_footers, *prose_lines, *heuristic_footers]))]
    )
    assert clean_documents(docs_df).first().text.split("\n") == prose_lines
    assert clean_documents(
        docs_df, QualityRules(boilerplate_phrases=())
    ).first().n_boilerplate_lines == len(heuristic_footers)


def test_job_keeps_high_quality_and_rejects_low_quality_documents(spark, larger_dir):
    result_df = jobs.evaluate_quality(spark, larger_dir)
    expected = [
        figures(row["doc_id"], row["text"]) for row in table(larger_dir, "documents")
    ]
    assert_rows_equal(result_df.select(*METRIC_COLUMNS), expected)
    expected = [
        expected_quality_result(row["doc_id"], row["text"])
        for row in table(larger_dir, "documents")
    ]
    assert_rows_equal(
        result_df.select("doc_id", *(f"n_{rule}_lines" for rule in RULES), "kept"),
        expected,
    )
    results_by_id = {row.doc_id: row for row in result_df.collect()}
    labelled = [
        (row["quality"], results_by_id[row["doc_id"]])
        for row in table(larger_dir, "labels")
    ]
    high_quality_kept = [
        row.kept
        for is_high_quality, row in labelled
        if is_high_quality and not row.base_failed
    ]
    low_quality_kept = [
        row.kept for is_high_quality, row in labelled if not is_high_quality
    ]
    assert (
        sum(high_quality_kept) / len(high_quality_kept) > 0.98
        and sum(low_quality_kept) / len(low_quality_kept) < 0.25
    )
    assert not any(row.kept and row.base_failed for row in results_by_id.values())
