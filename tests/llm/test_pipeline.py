import random
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from crossweave.scratch import materialize
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    random_text,
    words,
)
from tests.llm.test_packing import encode_text, sequence_sizes

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write 40 clean documents, one for each of the first three stages to drop, and edge cases; return the directory."""
    rng = random.Random(18)
    clean_texts = [
        "\n".join(random_text(rng, 40) + "." for _ in range(4)) for _ in range(40)
    ]
    single_line_copy = clean_texts[2].replace("\n", " ")
    texts = [
        *clean_texts,
        "BUY!! " + "!! ".join(words(random_text(rng, 50))),
        replace_random_words(rng, clean_texts[1], 1),
        single_line_copy,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (n, text, "en", ["a", "a", "b", None][n % 4]) for n, text in enumerate(texts)
    ]
    rows += [rows[3], (None, f"Home | News | Shop\n{random_text(rng, 60)}.", None, "b")]
    extra_columns = dict.fromkeys(["kept", "size", "original", "length"], lit("mine"))
    extra_columns["n_chars"] = length("text").cast("long")
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).withColumns(extra_columns).coalesce(
        2
    ).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_stages_produce_expected_rows_and_preserve_schema(spark, folder):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, cleaned, line_deduped, doc_deduped, mixed, chunks = (
        df.collect() for df in stage_dfs
    )

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert count_ids(cleaned) == Counter([*range(40), 3, 41, 42, None])
    assert count_ids(cleaned) - count_ids(line_deduped) == Counter([41]) and count_ids(
        line_deduped
    ) - count_ids(doc_deduped) == Counter([3, 42])
    assert {row.text for row in doc_deduped if row.doc_id is not None} <= {
        row.text for row in raw
    }
    assert all(row.n_chars == len(row.text) and "|" not in row.text for row in mixed)
    assert all(row.kept == row.length == "mine" for row in mixed)
    sampled_words = Counter()
    total_words = sum(len(words(row.text)) for row in doc_deduped)
    for row in mixed:
        sampled_words[row.source] += len(words(row.text))
    assert all(
        abs(sampled_words[source] - total_words * weight / 6) <= 32
        for source, weight in (("a", 1), ("b", 2), (None, 3))
    )
    total_tokens = sum(len(encode_text(row.text)) for row in mixed)
    assert (
        sum(sequence_sizes(chunks))
        == sum(sequence_sizes(corpus_pipeline.run(spark, folder).collect()))
        == total_tokens
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_long_text_and_empty_input(spark, folder, stage):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    long_text = random_text(random.Random(21), 100_000) + "."
    long_doc_df = spark.createDataFrame([(1000, long_text, "en", "b")], SCHEMA)
    rows = run_stage(
        spark,
        materialize(docs_df.unionByName(long_doc_df, allowMissingColumns=True)),
        folder,
    ).collect()
    long_doc_rows = [row for row in rows if row.doc_id == 1000]
    assert (
        0 < len(long_doc_rows) < len(rows)
        and not run_stage(spark, docs_df.limit(0), folder).collect()
    )
    if stage == "packing":
        assert sum(row.length for row in long_doc_rows) == len(encode_text(long_text))
    else:
        assert all(
            row.text in long_text if stage == "mix_sources" else row.text == long_text
            for row in long_doc_rows
        )


def test_drops_documents_left_with_too_little_text_after_line_deduplication(spark):
    rng = random.Random(22)
    shared_line = random_text(rng, 60)
    footer = random_text(rng, 5)
    texts = [
        f"{shared_line}\n{footer}",
        f"{shared_line}\n{random_text(rng, 30)}",
        f"{random_text(rng, 18)}\n{footer}",
    ]
    texts += [f"{random_text(rng, 30)}\n{footer}", random_text(rng, 3)]
    result_df = corpus_pipeline.drop_repeated_lines(
        spark, create_documents_df(spark, enumerate(texts)), ""
    )
    assert sorted(
        (row.doc_id, len(words(row.text))) for row in result_df.collect()
    ) == [(0, 65), (3, 30), (4, 3)]
