"""Test that every operator handles empty input and input columns that conflict with its own column names."""

import pytest
from pyspark.sql.functions import lit

from crossweave import llm

CONFLICTING_COLUMN_NAMES = """original words lines line kept SCORE n_words node root digest digest2 bucket size slice draw start
    length target found removed vector serial path turns component_id _key aside_text a.b""".split()


def scored(docs):
    model = llm.train_language_model(
        docs, llm.Training(hidden=4, classes=2, spelling_classes=1, class_size=2)
    )
    return llm.score_documents(docs, model, keep=docs.columns)


def mixed(docs):
    return llm.mix_sources(
        docs,
        docs.selectExpr("source", "1 AS weight"),
        llm.MixPlan(block_tokens=1),
        size="turn",
    )


COLUMN_PRESERVING_TRANSFORMS = {
    "quality": llm.clean_documents,
    "lines": llm.deduplicate_lines,
    "jaccard": llm.near_duplicate_groups,
    "embeddings": lambda docs: llm.deduplicate_embeddings(docs, vec_id="doc_id"),
    "toxicity": lambda docs: llm.score_toxicity(docs, llm.Lexicon({"a": 1})),
    "language": scored,
    "mixing": mixed,
    "personal data": lambda docs: llm.find_personal_data(
        docs, llm.train_span_classifiers(docs)
    ),
    "whitening": lambda docs: llm.whiten_embeddings(docs).rows,
}
RESHAPING_TRANSFORMS = {
    "packing": llm.pack_documents,
    "chat": llm.format_conversations,
    "pairs": llm.near_duplicate_pairs,
    "repair": llm.repair_conversations,
}


@pytest.fixture
def docs(spark):
    df = spark.range(1, 3, numPartitions=1).selectExpr(
        "id AS doc_id",
        "IF(id = 1, 'a b.', 'A b.') AS text",
        "string(id) AS source",
        "array(float(id)) AS embedding",
        "id AS conv_id",
        "1 AS turn",
        "'user' AS role",
        "map('k', id) AS extras",
    )
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.mark.parametrize("name", COLUMN_PRESERVING_TRANSFORMS)
def test_preserves_conflicting_columns_unless_overwritten_by_output(docs, name):
    result_df = COLUMN_PRESERVING_TRANSFORMS[name](docs)
    columns = [column.lower() for column in result_df.columns]
    assert len(set(columns)) == len(columns) and columns[: len(docs.columns)] == [
        column.lower() for column in docs.columns
    ]
    assert [
        (row.original, row.node, row["a.b"], row.extras)
        for row in result_df.orderBy("doc_id").collect()
    ] == [("mine", "mine", "mine", {"k": doc_id}) for doc_id in (1, 2)]


@pytest.mark.parametrize("name", RESHAPING_TRANSFORMS)
def test_ignores_extra_columns(docs, name):
    assert RESHAPING_TRANSFORMS[name](docs).collect()


@pytest.mark.parametrize("name", COLUMN_PRESERVING_TRANSFORMS | RESHAPING_TRANSFORMS)
def test_empty_input_returns_empty_output(docs, name):
    assert not (COLUMN_PRESERVING_TRANSFORMS | RESHAPING_TRANSFORMS)[name](
        docs.where("doc_id < 0")
    ).collect()


@pytest.mark.parametrize("count", [0, 2])
def test_archives_handle_empty_input_and_conflicting_columns(
    spark, docs, tmp_path, count
):
    llm.write_archives(
        docs.limit(count),
        str(tmp_path / "out"),
        page_id="doc_id",
        url="a.b",
        html="text",
    )
    assert (
        llm.resolve_revisits(llm.read_archives(spark, str(tmp_path / "out"))).count()
        == count
    )
