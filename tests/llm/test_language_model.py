import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from crossweave.llm import Training, jobs, score_documents, train_language_model
from crossweave.llm.kernels.gru import (
    END_TOKEN_ID,
    compute_gradients,
    init_weights,
    compute_log_likelihoods,
)
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lowercase_words,
    random_text,
    table,
)

SMALL_TRAINING_CONFIG = Training(
    hidden=12,
    classes=3,
    spelling_classes=2,
    class_size=4,
    shard_tokens=50_000,
    cached_words=20,
)


def random_weights():
    rng = np.random.default_rng(14)
    weights = init_weights(np.ones(9), class_size=3, hidden=4, seed=0)
    return {name: rng.normal(0, 0.5, values.shape) for name, values in weights.items()}


def reference_forward_pass(weights, tokens):
    """Return the log-likelihood of `tokens` using the standard GRU equations and the full distribution at each step."""
    state = np.zeros(weights["embedding"].shape[1])
    prev_token = END_TOKEN_ID
    log_likelihood = 0.0
    for token in tokens:
        input_proj = (
            weights["embedding"][prev_token] @ weights["input"]
            + weights["gate_bias"][:, 0]
        )
        hidden_proj = state @ weights["recurrent"]
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_scores = np.exp(weights["class"] @ state + weights["class_bias"][:, 0])
        word_scores = np.exp(weights["word"] @ state + weights["word_bias"][..., 0])
        token_scores = (
            class_scores[:, None] * word_scores / word_scores.sum(axis=1, keepdims=True)
        ).ravel()
        log_likelihood = log_likelihood + math.log(
            token_scores[token] / token_scores.sum()
        )
        prev_token = token
    return log_likelihood


def tokenize(text):
    return [*lowercase_words(text), ""]


def expected_unigram_stats(text, counts):
    tokens = tokenize(text)
    smoothed_total = counts.total() + len(counts) + 1
    base_score = sum(
        math.log10((counts[token] + 1) / smoothed_total) for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(base_score),
    )


@pytest.mark.parametrize("window", [1, 7, 1000])
def test_hidden_state_carries_across_scoring_windows(window):
    rng, weights = random.Random(15), random_weights()
    sequences = [
        [*rng.choices(range(1, 7), k=length), END_TOKEN_ID]
        for length in (5, 0, 60, 5, 17)
    ]
    actual = compute_log_likelihoods(
        weights, np.concatenate(sequences), np.cumsum([0, *map(len, sequences)]), window
    )
    assert actual == pytest.approx(
        [reference_forward_pass(weights, tokens) for tokens in sequences]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(16)
    weights = random_weights()
    tokens = rng.integers(0, 7, (9, 3))
    state = rng.normal(0, 0.5, (3, 4))
    _, gradients, _ = compute_gradients(weights, tokens[:-1], tokens[1:], state)
    for name, values in weights.items():
        delta = 1e-6 * rng.normal(size=values.shape)
        perturbed_weights = (
            weights | {name: values + sign * delta} for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            compute_gradients(perturbed, tokens[:-1], tokens[1:], state)[0]
            for perturbed in perturbed_weights
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-5
        ), name


def test_model_learns_word_order_and_matches_reference_scores(spark, layout):
    rng = random.Random(17)
    phrase = "one two three four five six"
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{' '.join([phrase] * rng.randint(5, 15))} {random_text(rng, 1)}"
            for _ in range(2500)
        ),
    ]
    model = train_language_model(
        create_documents_df(spark, enumerate(train_texts)).coalesce(2),
        SMALL_TRAINING_CONFIG,
    )
    eval_texts = [
        phrase,
        "six two one five three four",
        *EDGE_CASE_TEXTS,
        train_texts[-1],
        train_texts[-1],
        f"{random_text(rng, 3000)} ONE",
    ]
    rows = (
        score_documents(create_documents_df(spark, enumerate(eval_texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        rows[0].base_score == pytest.approx(rows[1].base_score)
        and rows[0].score > rows[1].score + 5
    )

    counts = Counter(token for text in train_texts for token in tokenize(text))
    ranks = {
        word: rank for rank, word in enumerate(model.frequent_words.to_pylist()[:12])
    }
    vocabulary = list(
        {*counts, *(token for text in eval_texts for token in tokenize(text))}
    )
    token_ids = dict(zip(vocabulary, model.classes.tokens(pa.array(vocabulary))))
    assert all(
        token_id == ranks[word] if word in ranks else 12 <= token_id < 20
        for word, token_id in token_ids.items()
    )
    smoothed_totals = Counter(range(12, 20))
    for word, count in counts.items():
        smoothed_totals[token_ids[word]] += count + 1
    for row, text in zip(rows, eval_texts, strict=True):
        gru_score = reference_forward_pass(
            model.weights, [token_ids[token] for token in tokenize(text)]
        ) / math.log(10)
        emission_score = sum(
            math.log10((counts[token] + 1) / smoothed_totals[token_ids[token]])
            for token in tokenize(text)
        )
        assert row[1:] == (
            *expected_unigram_stats(text, counts),
            pytest.approx(gru_score + emission_score, rel=1e-4),
        )


def test_model_generalizes_to_out_of_vocabulary_words(spark):
    """Every word is unique, but the suffixes alternate predictably."""
    rng = random.Random(19)

    def make_text(suffixes):
        return " ".join(f"{rng.getrandbits(60):x}{suffix}" for suffix in suffixes)

    train_df = create_documents_df(
        spark, ((n, make_text(["ing", "ed"] * 20)) for n in range(1000))
    )
    model = train_language_model(
        train_df, replace(SMALL_TRAINING_CONFIG, spelling_classes=16)
    )
    eval_df = create_documents_df(
        spark,
        enumerate(
            [make_text(["ing", "ed"] * 20), make_text(["ing"] * 20 + ["ed"] * 20)]
        ),
    )
    alternating, grouped = score_documents(eval_df, model).orderBy("doc_id").collect()
    assert (
        alternating.base_score == grouped.base_score
        and alternating.score > grouped.score + 20
    )


def test_training_is_independent_of_partitioning(spark):
    rng = random.Random(20)
    docs_df = create_documents_df(
        spark,
        (
            (n, random_text(rng, 20) if n % 3 else "a much copied text")
            for n in range(600)
        ),
    )
    partitioned_dfs = (
        docs_df.coalesce(1),
        docs_df.repartition(4, "text"),
        docs_df.repartition(211),
    )
    baseline, *others = (
        train_language_model(
            df, replace(SMALL_TRAINING_CONFIG, shard_tokens=350)
        ).weights
        for df in partitioned_dfs
    )
    assert all(
        np.array_equal(baseline[name], weights[name])
        for weights in others
        for name in baseline
    )


def test_model_trained_on_empty_corpus_treats_all_words_as_unknown(spark):
    model = train_language_model(create_documents_df(spark, []), SMALL_TRAINING_CONFIG)
    row = score_documents(create_documents_df(spark, [(None, "a b")]), model).first()
    assert row[:4] == (None, 3, 0, 0.0) and math.isfinite(row.score)


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, larger_dir):
    texts = {row["doc_id"]: row["text"] for row in table(larger_dir, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if doc_id not in held_out_ids
        for token in tokenize(text)
    )
    rows = jobs.score_fluency(spark, larger_dir).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert {row.train_tokens for row in rows} == {counts.total()}
    assert all(
        (row.n_tokens, row.n_known, row.base_score)
        == expected_unigram_stats(texts[row.doc_id], counts)
        for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.05 * sum(
        row.n_tokens for row in held_out_rows
    )
