"""Toxicity scoring with a weighted lexicon, matched with Aho-Corasick after normalizing obfuscated spellings.

A lexicon can be written by hand or learned from labeled data. Terms and exception phrases are selected from counts
over all labeled documents, and weights are fitted by a regression whose feature matrix stays distributed. Scoring is a
single scan with no shuffle. A lexicon too large to broadcast is matched one shard at a time, with the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from functools import partial, reduce
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, monotonically_increasing_id

from crossweave.functions.sql import column_list_sql, quoted
from crossweave.llm.columns import (
    digest_sql,
    sanitize_text_sql,
    restore_columns,
    stash_columns,
    word_count_sql,
)
from crossweave.llm.kernels.lexicon import (
    count_contexts,
    count_terms,
    fold_texts,
    locate_entries,
    match_texts,
)
from crossweave.llm.kernels.term_weights import fit_bias, fit_block
from crossweave.operators.joins import broadcast_if_small, lookup_join
from crossweave.scratch import (
    MaterializedTable,
    materialize_scoped,
    materialize,
    measure,
    release,
)

# Approximate size limit for the entries of one automaton, measured as table bytes.
SHARD_BYTES = 8 << 20
# A multi-block fit has converged once every document's log odds change by less than this in a sweep.
CONVERGENCE_TOLERANCE = 0.01

_ENTRY_BYTES = 31
_TERM_COUNTS_SCHEMA = "term string, toxic long, clean long"
_MATCH_SUMMARY_SCHEMA = (
    "n_words long, weight double, n_matches long, terms array<string>"
)
_OCCURRENCES_SCHEMA = (
    "array<struct<term: string, weight: double, start: bigint, end: bigint>>"
)
_LABELED_TEXT_KEY = ["digest", "digest2", "label"]


@dataclass(frozen=True, kw_only=True)
class ScoreCalibration:
    """Parameters that convert a text's total match weight into a score.

    The score is sigmoid(`bias` + total weight / ((words + `length_prior`) / 100) ** `length_power`).
    A power of 1 normalizes the weight to a rate per 100 words. The default is halfway between that and a raw
    count, so that an abusive passage is not diluted in a long text.
    """

    bias: float = -4.0
    length_prior: int = 50
    length_power: float = 0.5

    def length_sql(self, n_words: str) -> str:
        return f"pow(greatest({n_words} + {self.length_prior}, 1) / 100, {self.length_power}D)"

    def _scale(self) -> dict[str, float]:
        return {
            field.name: getattr(self, field.name) for field in fields(ScoreCalibration)
        }


@dataclass(frozen=True)
class Lexicon(ScoreCalibration):
    """An in-memory lexicon of `weights` for words, phrases and stems such as `insult*`.

    Matches that fall inside one of the `exceptions` phrases are ignored.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()

    @property
    def bytes(self) -> float:
        return sum(
            len(entry.encode()) + _ENTRY_BYTES
            for entry in (*self.weights, *self.exceptions)
        )

    def stored(self, spark: SparkSession) -> LexiconTable:
        entries = [
            *((term, float(weight)) for term, weight in self.weights.items()),
            *zip_longest(self.exceptions, ()),
        ]
        return LexiconTable(
            measure(spark.createDataFrame(entries, "term string, weight double")),
            **self._scale(),
        )


@dataclass(frozen=True)
class LexiconTable(ScoreCalibration):
    """A lexicon of any size, materialized as `entries` of `term` and `weight`. A null weight marks an exception."""

    entries: MaterializedTable

    @property
    def bytes(self) -> float:
        return self.entries.bytes

    def collect(self, max_bytes: int = SHARD_BYTES) -> Lexicon:
        """Collect the lexicon to the driver. Raises `ValueError` if it is larger than `max_bytes`."""
        if self.bytes > max_bytes:
            raise ValueError(
                f"The lexicon takes up {self.bytes:.0f} bytes, more than {max_bytes}."
            )
        return Lexicon(*_collect_lexicon(self.entries.rows), **self._scale())


@dataclass(frozen=True)
class LexiconLearning:
    """Configuration for learning a lexicon from labeled documents.

    A term must occur in at least `min_docs` toxic documents and be at least `min_lift` times as frequent there as
    in clean ones. An exception must occur in at least `min_docs` clean documents and be no more frequent in toxic
    ones. All qualifying entries are used, and are matched in shards of about `shard_bytes`, one scan per shard.

    Weights are fitted on a hash-based sample of at most `max_fit_rows` documents, with a `sparsity` penalty that
    drops redundant terms. Each task fits a block of terms with about `block_matches` matches. With multiple
    blocks, the fit needs several sweeps to converge and runs at most `max_sweeps`.
    """

    min_docs: int = 3
    min_lift: float = 6.0
    shard_bytes: int = SHARD_BYTES
    max_fit_rows: int = 50_000
    sparsity: float = 0.1
    block_matches: int = 2_000_000
    max_sweeps: int = 40


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon | LexiconTable,
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return every row of `docs` with a toxicity `score` from 0 to 1, `n_matches` and `matched_terms`.

    Texts are never truncated. Null or empty text has no matches, so its score depends only on the bias.
    Overlapping terms all count, and terms with the same start offset are listed in lexicographic order. Rows are
    scored independently from their text alone, regardless of ids or duplicates. Empty input returns no
    rows. Input columns that share a name with an output column are overwritten.
    """
    spark = docs.sparkSession
    df = stash_columns(docs, text=text)
    sanitized_text = expr(sanitize_text_sql("text"))
    if lexicon.bytes <= shard_bytes:
        local_lexicon = (
            lexicon if isinstance(lexicon, Lexicon) else lexicon.collect(shard_bytes)
        )
        broadcast_entries = spark.sparkContext.broadcast(
            (dict(local_lexicon.weights), list(local_lexicon.exceptions))
        )
        matches_df = df.withColumn(
            "found",
            _make_search_udf(match_texts, broadcast_entries, _MATCH_SUMMARY_SCHEMA)(
                sanitized_text
            ),
        ).select("*", "found.*")
    else:
        lexicon_table = (
            lexicon.stored(spark) if isinstance(lexicon, Lexicon) else lexicon
        )
        normalized_columns = {
            "text": arrow_udf(fold_texts, "string")(sanitized_text),
            "serial": monotonically_increasing_id(),
        }
        matches_df = _match_sharded_lexicon(
            materialize(df.withColumns(normalized_columns)),
            lexicon_table.entries,
            shard_bytes,
        )
    score_sql = (
        f"1 / (1 + exp(-({lexicon.bias}D + weight / {lexicon.length_sql('n_words')})))"
    )
    return restore_columns(
        matches_df,
        {"score": score_sql, "n_matches": "n_matches", "matched_terms": "terms"},
    )


def learn_lexicon(
    labeled_df: DataFrame,
    config: LexiconLearning = LexiconLearning(),
    text: str = "text",
    label: str = "toxic",
) -> LexiconTable:
    """Learn a lexicon that separates toxic rows (`label` is 1) from clean rows (`label` is 0).

    Unlabeled rows are dropped, and null text is treated as empty. Rows are deduplicated by normalized text
    and label, so copies of one document do not make its ordinary words look toxic.
    If either class is missing, the lexicon is empty and scores every text at the smoothed toxic base rate.
    """
    df = labeled_df.selectExpr(
        f"{sanitize_text_sql(quoted(text))} AS text",
        f"boolean({quoted(label)}) AS label",
    )
    bias = None

    def learn_entries() -> DataFrame:
        nonlocal bias
        texts_df, n_texts, n_toxic = _deduplicate_texts(df.where("label IS NOT NULL"))
        candidates = _select_candidate_entries(
            texts_df.select("text", "label"),
            (n_texts - n_toxic) / max(n_toxic, 1),
            config,
        )
        hashed_df = texts_df.selectExpr(
            "*", f"pmod(digest, {1 << 40}) / {1 << 40} AS draw"
        )
        sample = measure(
            hashed_df.where(f"draw * {n_texts} < {2 * config.max_fit_rows}")
            .selectExpr(
                "draw",
                *_LABELED_TEXT_KEY,
                "serial",
                f"{ScoreCalibration().length_sql(word_count_sql('text'))} AS length",
            )
            .orderBy("draw", *_LABELED_TEXT_KEY)
            .limit(config.max_fit_rows)
            .selectExpr(
                "serial",
                "label",
                "length",
                f"row_number() OVER (ORDER BY draw, {column_list_sql(_LABELED_TEXT_KEY)}) - 1 AS row",
            )
        )
        hits_df = _find_term_hits(
            texts_df.join(broadcast_if_small(sample), "serial", "semi"),
            candidates,
            config.shard_bytes,
        )
        weighted_terms, bias = _fit_term_weights(
            hits_df.join(broadcast_if_small(sample), "serial"), sample.rows, config
        )

        # Drop exceptions that contain no weighted term, since they have no match to suppress.
        exceptions_df = candidates.rows.where("weight IS NULL").selectExpr(
            "term AS serial", "' ' || term || ' ' AS text"
        )
        required_exceptions_df = (
            _find_term_hits(exceptions_df, weighted_terms, config.shard_bytes)
            .selectExpr("serial", "double(NULL)")
            .distinct()
        )
        return weighted_terms.rows.union(required_exceptions_df)

    entries = materialize_scoped(labeled_df.sparkSession, learn_entries)
    return LexiconTable(entries, bias=bias)


def _deduplicate_texts(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Deduplicate by normalized text and label, and return the rows, their count and the toxic count.

    Rows are grouped by digest rather than by the full text.
    """
    normalized_df = df.withColumn("text", arrow_udf(fold_texts, "string")("text"))
    hashed_texts = measure(
        normalized_df.selectExpr(
            "*", *digest_sql("text"), "monotonically_increasing_id() AS serial"
        ),
        toxic="count_if(label)",
    )
    duplicates = measure(
        hashed_texts.rows.groupBy(*_LABELED_TEXT_KEY)
        .agg(F.min("serial").alias("first_serial"), expr("count(*) - 1 AS spare"))
        .where("spare > 0"),
        surplus="coalesce(sum(spare), 0)",
        toxic="coalesce(sum(spare * int(label)), 0)",
    )
    deduplicated_df = lookup_join(
        hashed_texts.rows, broadcast_if_small(duplicates), _LABELED_TEXT_KEY
    ).where("serial = coalesce(first_serial, serial)")
    n_toxic = hashed_texts.figures["toxic"] - duplicates.figures["toxic"]
    return (
        deduplicated_df.select("serial", "text", *_LABELED_TEXT_KEY),
        hashed_texts.count - duplicates.figures["surplus"],
        n_toxic,
    )


def _select_candidate_entries(
    texts_df: DataFrame, clean_to_toxic_ratio: float, config: LexiconLearning
) -> MaterializedTable:
    """Return the terms (weight 1) and exceptions (null weight) that meet the frequency and lift thresholds."""

    def count_and_filter(
        count_fn: Callable, condition: str, weight_sql: str
    ) -> DataFrame:
        totals_df = (
            texts_df.mapInArrow(count_fn, _TERM_COUNTS_SCHEMA)
            .groupBy("term")
            .agg(F.sum("toxic"), F.sum("clean"))
        )
        return (
            totals_df.toDF("term", "toxic", "clean")
            .where(condition)
            .selectExpr("term", f"double({weight_sql}) AS weight")
        )

    lift = f"toxic / (clean + 0.5) * {clean_to_toxic_ratio}D"
    terms = measure(
        count_and_filter(
            count_terms,
            f"toxic >= {config.min_docs} AND {lift} >= {config.min_lift}",
            "1",
        )
    )
    exception_condition = f"clean >= {config.min_docs} AND {lift} <= 1"
    exception_dfs = (
        materialize(
            count_and_filter(
                partial(count_contexts, terms=list(weights)),
                exception_condition,
                "NULL",
            )
        )
        for weights, _ in _iter_lexicon_shards(terms, config.shard_bytes)
    )
    return measure(reduce(DataFrame.union, exception_dfs).distinct().union(terms.rows))


def _fit_term_weights(
    hits_df: DataFrame, sample_df: DataFrame, config: LexiconLearning
) -> tuple[MaterializedTable, float]:
    """Fit the regression and return the terms with a positive weight, along with the bias.

    Only one or two numbers per sampled row are collected to the driver.
    """
    labels = np.array(
        [row.label for row in sorted(sample_df.select("row", "label").collect())], float
    )
    matches_agg = expr(
        "sort_array(collect_list(struct(row, count / length AS value))) AS matches"
    )
    columns = ["term", "0D AS weight", "matches.row AS rows", "matches.value AS values"]
    features = measure(
        hits_df.groupBy("term").agg(matches_agg).selectExpr(*columns),
        matches="coalesce(sum(size(rows)), 0)",
    )
    terms_df = features.rows
    n_blocks = math.ceil(features.figures["matches"] / config.block_matches)
    logits = np.full(len(labels), bias := fit_bias(labels, np.zeros(len(labels))))
    for _ in range(config.max_sweeps if n_blocks > 1 else n_blocks):
        fit = partial(
            fit_block,
            labels=labels,
            logits=logits,
            n_blocks=n_blocks,
            sparsity=config.sparsity,
        )
        blocks_df = terms_df.withColumn(
            "block", expr(f"pmod(xxhash64(term), {n_blocks})")
        ).repartition(n_blocks, "block")
        updated_df = blocks_df.groupBy("block").applyInArrow(
            lambda block, *, fit=fit: fit(block), blocks_df.schema
        )
        terms_df, previous_terms_df = materialize(updated_df.drop("block")), terms_df
        release(previous_terms_df)
        active_features_df = terms_df.where("weight > 0").selectExpr(
            "weight", "inline(arrays_zip(rows, values))"
        )
        row_margins = (
            active_features_df.groupBy("rows")
            .agg(expr("sum(weight * values) AS margin"))
            .toArrow()
        )
        margins = np.bincount(
            row_margins["rows"].to_numpy(),
            row_margins["margin"].to_numpy(),
            len(labels),
        )
        logits, previous_logits = margins + (bias := fit_bias(labels, margins)), logits
        if np.abs(logits - previous_logits).max() < CONVERGENCE_TOLERANCE:
            break
    return measure(terms_df.where("weight > 0").select("term", "weight")), bias


def _match_sharded_lexicon(
    texts_df: DataFrame, entries: MaterializedTable, shard_bytes: int
) -> DataFrame:
    """Add match summaries to the normalized `texts_df`, equivalent to running one automaton over all `entries`."""
    totals_df = (
        _find_term_hits(texts_df, entries, shard_bytes)
        .groupBy("serial")
        .agg(
            expr("sum(weight * count) AS weight"),
            expr("sum(count) AS n_matches"),
            expr("sort_array(collect_list(struct(first, term))).term AS matched"),
        )
    )
    matches_df = texts_df.join(totals_df, "serial", "left").fillna(
        0, ["weight", "n_matches"]
    )
    return matches_df.selectExpr(
        "*",
        f"{word_count_sql('text')} AS n_words",
        "coalesce(matched, array()) AS terms",
    )


def _find_term_hits(
    texts_df: DataFrame, entries: MaterializedTable, shard_bytes: int
) -> DataFrame:
    """Return the `weight`, match `count` and `first` offset of each `term` in each normalized text, keyed by `serial`.

    A term and the exception that covers it may be in different shards, so exceptions are applied after the union.
    """

    def find_occurrences(shard: tuple) -> DataFrame:
        broadcast_shard = texts_df.sparkSession.sparkContext.broadcast(shard)
        matches_df = texts_df.select(
            "serial",
            _make_search_udf(locate_entries, broadcast_shard, _OCCURRENCES_SCHEMA)(
                "text"
            ).alias("found"),
        )
        occurrences_df = materialize(matches_df.selectExpr("serial", "inline(found)"))
        broadcast_shard.destroy()
        return occurrences_df

    max_exception_end = "max(IF(term IS NULL, end, 0)) OVER (PARTITION BY serial ORDER BY start RANGE UNBOUNDED PRECEDING)"
    return (
        reduce(
            DataFrame.union,
            map(find_occurrences, _iter_lexicon_shards(entries, shard_bytes)),
        )
        .selectExpr("*", f"{max_exception_end} AS excused_to")
        .where("end > excused_to")
        .groupBy("serial", "term", "weight")
        .agg(expr("count(*) AS count"), expr("min(start) AS first"))
    )


def _iter_lexicon_shards(
    entries: MaterializedTable, shard_bytes: int
) -> Iterator[tuple[dict[str, float], list[str]]]:
    n_shards = max(1, math.ceil(entries.bytes / shard_bytes))
    return (
        _collect_lexicon(
            entries.rows.where(f"pmod(xxhash64(term), {n_shards}) = {shard}")
        )
        for shard in range(n_shards)
    )


def _collect_lexicon(entries_df: DataFrame) -> tuple[dict[str, float], list[str]]:
    """Collect the term weights and exceptions to the driver. The caller must ensure `entries_df` is small."""
    rows = sorted(entries_df.collect(), key=lambda row: row.term)
    weights = {term: weight for term, weight in rows if weight is not None}
    return weights, [term for term, weight in rows if weight is None]


def _make_search_udf(
    kernel: Callable, broadcast_entries: Broadcast, return_type: str
) -> Callable[[Column | str], Column]:
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return kernel(batches, *broadcast_entries.value)

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF a second time inside a filter.
    return arrow_udf(search, return_type).asNondeterministic()
