"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All but the last
preserve the input schema and pass extra columns through unchanged, regardless of their names.
Every stage handles texts of any length without truncation, preserves null ids, and returns no rows for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crossweave.llm import (
    clean_documents,
    deduplicate_lines,
    drop_near_duplicates,
    mix_sources,
    pack_documents,
)
from crossweave.llm.columns import (
    with_columns_evaluated_once,
    restore_columns,
    stash_columns,
    word_count_sql,
)
from crossweave.llm.corpus import read_corpus
from crossweave.llm.jobs import build_cyclic_weights, with_checksums
from crossweave.llm.mixing import word_span_sql
from crossweave.llm.quality import QualityRules
from crossweave.scratch import materialize_scoped, release

# A document that loses more than this fraction of its characters to line deduplication is a near duplicate.
MAX_REPEATED_SHARE = 0.5


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules, with failing lines removed.

    Null and empty texts are dropped. Rows are evaluated independently, so duplicate rows are all kept or all dropped.
    """
    return _project_to_doc_schema(docs, clean_documents(_texts(docs)).where("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping the occurrence with the lowest id and line number.

    A document is dropped if this removes over half of its characters or takes it below the quality rules' minimum
    word count. Unchanged documents are always kept, even if null or empty. Duplicate rows count as one document.
    """
    deduped_df = deduplicate_lines(
        _texts(docs).selectExpr("*", "length(text) AS full_length")
    )
    length_check_sql = f"length(text) >= {1 - MAX_REPEATED_SHARE}D * full_length"
    keep_sql = f"n_removed = 0 OR {length_check_sql} AND {word_count_sql('text')} >= {QualityRules.min_words}"
    return _project_to_doc_schema(
        docs, with_columns_evaluated_once(deduped_df, stays=keep_sql).where("stays")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single row of the document with the lowest id in each group of near duplicates.

    Null texts and texts without words belong to no group and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the source weights, truncating at a word boundary where a quota ends mid-document.

    Null texts and texts without words contribute nothing and are dropped. A null source is treated as its own
    source, duplicate rows count as separate documents, and ties are broken by a seeded hash.
    """
    sized_df = stash_columns(docs, text="text", source="source").selectExpr(
        "*", f"{word_count_sql('text')} AS size"
    )
    spans_df = mix_sources(sized_df, build_cyclic_weights(docs)).where("length > 0")
    return _project_to_doc_schema(
        docs,
        spans_df,
        f"IF(length = size, text, {word_span_sql('text', 'start', 'length')})",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including duplicates, and return their chunks with token ids and sequence positions.

    A null or empty text yields only the end token. Ties are broken by a hash of id and text; other columns are ignored.
    """
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", keep_one_per_group),
    ("mix_sources", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_df = (
            materialize_scoped(spark, partial(stage, spark, docs, sf_dir)).rows,
            docs,
        )
        release(previous_df)
    return docs


def _texts(docs: DataFrame) -> DataFrame:
    """Select the id and text, stashing the original columns so that operator output cannot overwrite them."""
    return stash_columns(docs, doc_id="doc_id", text="text")


def _project_to_doc_schema(
    docs: DataFrame, result_df: DataFrame, text_sql: str = "text"
) -> DataFrame:
    """Project `result_df` to the schema of `docs`, using `text_sql` as `text` and its length as `n_chars`."""
    length_exprs = {
        name: f"CAST(length({text_sql}) AS {dtype})"
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return restore_columns(result_df, {"text": text_sql, **length_exprs})
