"""Jobs that apply the corpus operators to the tables in a data directory and return auditable results."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, get, lit, posexplode

from crossweave.llm.chat import format_conversations, read_conversations
from crossweave.llm.columns import with_columns_evaluated_once, word_count_sql
from crossweave.llm.conversation_repair import repair_conversations, summarize_repairs
from crossweave.llm.corpus import read_corpus
from crossweave.llm.embedding_dedup import deduplicate_embeddings
from crossweave.llm.jaccard_join import near_duplicate_groups
from crossweave.llm.kernels.turn_edits import METRIC_COLUMNS
from crossweave.llm.language_model import score_documents, train_language_model
from crossweave.llm.line_dedup import deduplicate_lines
from crossweave.llm.mixing import mix_sources
from crossweave.llm.packing import pack_documents
from crossweave.llm.pii import find_personal_data, train_span_classifiers
from crossweave.llm.quality import clean_documents
from crossweave.llm.toxicity import learn_lexicon, score_toxicity
from crossweave.llm.warc import read_archives, resolve_revisits, write_archives
from crossweave.llm.whitening import Whitening, whiten_embeddings
from crossweave.operators.joins import broadcast_if_small, lookup_join
from crossweave.scratch import materialize, measure, scratch_path


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write `pages` to deduplicated WARC files, then read back the record metadata for each page."""
    path = output or scratch_path(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), path)
    records = resolve_revisits(read_archives(spark, path, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, and report the removed lines per document."""
    deduplicated = deduplicate_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "text", "n_lines", "n_removed", "removed_lines"
    )


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the corpus and its unigram baseline."""
    docs = read_corpus(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", _is_held_out_sql(7, 2)
    )
    model = train_language_model(docs.where("NOT held_out"))
    return score_documents(docs, model, keep=("doc_id", "held_out")).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix weighted by `build_cyclic_weights`."""
    docs = read_corpus(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.selectExpr("doc_id", "source", f"{word_count_sql('text')} AS size")
    )
    return (
        mix_sources(doc_sizes, build_cyclic_weights(doc_sizes))
        .groupBy("source", "place", "doc_id", "size", "source_size", "target")
        .agg(F.sum("length").alias("taken"), F.min("shard").alias("first_shard"))
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_shard"
        )
    )


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to sources in code point order, with nulls last."""
    weight_sql = (
        "(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight"
    )
    return docs.select("source").distinct().selectExpr("source", weight_sql)


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filters after line-level cleaning."""
    return clean_documents(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def flag_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from 4/5 of `labels`.

    A document with conflicting labels is treated as toxic.
    """
    docs = read_corpus(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", _is_held_out_sql(5, 0)
    )
    labels = read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic", _is_held_out_sql(5, 0)
    )
    train_labels = measure(
        labels.where("NOT held_out")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    lexicon = learn_lexicon(docs.join(broadcast_if_small(train_labels), "doc_id"))
    scored = score_toxicity(docs, lexicon)
    return scored.selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted", "n_matches"
    )


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token id checksum."""
    return with_checksums(
        pack_documents(read_corpus(spark, data_dir, "documents"))
    ).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed piece's token ids so that readers can verify them."""
    placement_columns = ("doc_tokens", "sequence_id", "offset")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        *placement_columns,
        "ids",
    )


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format conversations as prefix trees, then return digests of the turns and loss text read back from them."""
    transcript_sql = r"concat_ws('', transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')))"
    return read_conversations(format_conversations(turns)).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({transcript_sql}, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, group and `kept` flag at a cosine similarity threshold of 0.9."""
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return deduplicate_embeddings(vectors).drop("embedding")


def locate_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of those marked `certain`."""

    def format_spans_sql(spans_column: str) -> str:
        return f"concat_ws(',', transform({spans_column}, span -> concat_ws(':', span.kind, span.start, span.end)))"

    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    annotated = with_columns_evaluated_once(
        find_personal_data(docs, train_span_classifiers(docs)),
        base="filter(spans, span -> span.certain)",
    )
    kinds = ("email", "ip", "card", "phone")
    count_exprs = (
        f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in kinds
    )
    digest_expr = f"sha2({format_spans_sql('base')}, 256) AS base_sha256"
    return annotated.selectExpr(
        "doc_id", *count_exprs, digest_expr, f"{format_spans_sql('spans')} AS spans"
    )


def audit_whitening(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Return one row per valid embedding and leading component, with diagnostics for validating the fit."""
    fit = whiten_embeddings(
        vectors.select("vec_id", "embedding"), Whitening(components)
    )
    variance_ratios = lit(fit.explained.tolist()).cast("array<double>")
    return fit.rows.select(
        "vec_id", "deviation", posexplode("whitened").alias("axis", "whitened")
    ).select(
        "vec_id",
        (col("axis") + 1).alias("component"),
        lit(fit.moments.weight).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(variance_ratios, "axis").alias("explained"),
        lit(fit.identity_error).alias("identity_error"),
    )


def audit_repairs(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the faults, minimum-cost edits and digest for each `conv_id` in `expected`.

    Conversations with no turns are reported as needing no repair.
    """
    defaults = {
        **dict.fromkeys(METRIC_COLUMNS, 0),
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    repairs = summarize_repairs(repair_conversations(turns))
    return lookup_join(
        expected.select("conv_id").distinct(), repairs, ["conv_id"]
    ).fillna(defaults)


def _is_held_out_sql(num_folds: int, fold: int) -> str:
    """Build the `held_out` expression, which assigns folds by a checksum of `doc_id`. Null ids are never held out."""
    return f"crc32(binary(string(doc_id))) % {num_folds} <=> {fold} AS held_out"
