"""Score documents with a gated recurrent (GRU) language model trained on the corpus itself.

Every training document contributes to the word counts and is used for one pass of truncated backpropagation.
Documents are hash-partitioned into fixed-size shards. Each round trains one model replica per shard and averages
the replicas (McMahan et al., "Communication-efficient learning of deep networks from decentralized data", 2017).
The first round has one shard, and each later round has twice as many as all previous rounds combined. A larger
corpus therefore gets more rounds rather than longer ones, regardless of partitioning or core count.

Every word maps to a class and a token: frequent words by rank, all others by spelling. Words that share a token
split its probability in proportion to their add-one smoothed counts, and its unseen words share one pseudocount.
Probabilities therefore sum to one over a vocabulary of any size, which remains a distributed table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, spark_partition_id
from pyspark.sql.types import StructType

from crossweave.functions.sql import quoted
from crossweave.llm.columns import (
    stashed_columns_sql,
    sanitize_text_sql,
    restore_columns,
    row_hash_sql,
    stash_columns,
)
from crossweave.llm.kernels.batches import lengths_to_offsets
from crossweave.llm.kernels.gru import END_TOKEN_ID, Weights, init_weights
from crossweave.llm.kernels.word_streams import (
    END_WORD,
    UPDATE_SCHEMA,
    WEIGHT_UNIT,
    WordClasses,
    add_updates,
    count_words,
    score_texts,
    train_replicas,
)
from crossweave.operators.joins import lookup_join
from crossweave.scratch import materialize, measure, release
from crossweave.settings import shuffle_tasks

# Maximum number of shards per training task, and of upstream tasks per aggregation task.
FAN_IN = 16
_SCORE_SUMS_SCHEMA = "n_tokens long, n_known long, network double, log_mass double, other_words array<string>"


@dataclass(frozen=True)
class Training:
    """Hyperparameters for a GRU with `hidden` units, `classes` for frequent words and `spelling_classes` for the rest.

    Each class has `class_size` tokens. Backpropagation is truncated to `window` tokens, and replicas are averaged
    after about `shard_tokens` tokens each. Counts for the `cached_words` most frequent words are broadcast; the
    rest are looked up by a join, which gives the same result.
    """

    hidden: int = 24
    classes: int = 32
    spelling_classes: int = 32
    class_size: int = 64
    window: int = 16
    rate: float = 0.02
    shard_tokens: int = 1 << 20
    cached_words: int = 1 << 18
    seed: int = 0

    def __post_init__(self):
        sizes = (
            self.hidden,
            self.classes,
            self.spelling_classes,
            self.class_size,
            self.window,
            self.shard_tokens,
        )
        if (
            min(*sizes, self.rate) <= 0
            or self.classes + self.spelling_classes >= 1 << 16
        ):
            raise ValueError(
                f"Sizes must be positive, with fewer than 65,536 classes: {self}"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the materialized `vocabulary`, its most frequent words and the network weights.

    `tokens` is the corpus token count and `distinct` is the vocabulary size. `token_masses` holds the total
    smoothed count of the words mapped to each token id.
    """

    vocabulary: DataFrame
    tokens: int
    distinct: int
    frequent_words: pa.Array
    frequent_counts: np.ndarray
    classes: WordClasses
    token_masses: np.ndarray
    weights: Weights


def train_language_model(
    docs: DataFrame, training: Training = Training(), text: str = "text"
) -> LanguageModel:
    """Train a model on every row of `docs`. Each text is tokenized into ASCII-lowercased words plus an end token.

    Null texts are treated as empty, texts are never truncated, and duplicate rows are all counted. Frequency ties
    are broken lexicographically. Empty input gives an empty vocabulary. The result is independent of row order and
    partitioning. Shards are assigned by hashing all columns, so an id column spreads duplicate texts across shards.
    """
    stashed_df = stash_columns(docs, text=text)
    texts_df = stashed_df.selectExpr(
        f"{sanitize_text_sql('text')} AS text",
        f"{row_hash_sql(stashed_df, training.seed)} AS draw",
    )
    partial_counts_df = texts_df.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    vocabulary = measure(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
        tokens="coalesce(sum(count), 0)",
        ends=f"coalesce(sum(IF(word = '{END_WORD}', count, 0)), 0)",
    )
    n_ranked = training.classes * training.class_size
    frequent = _get_most_frequent_words(
        vocabulary.rows.where(f"word != '{END_WORD}'"),
        max(training.cached_words, n_ranked),
    )
    words = pa.concat_arrays(
        [pa.array([END_WORD]), frequent["word"].combine_chunks().cast(pa.string())]
    )
    counts = np.append(vocabulary.figures["ends"], frequent["count"].to_numpy())
    n_tokens = vocabulary.figures["tokens"]

    ranked_words = words.take(np.arange(min(n_ranked, len(words))))
    classes = WordClasses(
        ranked_words, training.classes, training.spelling_classes, training.class_size
    )
    masses = _compute_token_masses(vocabulary.rows, classes)
    n_shards = math.ceil(n_tokens / training.shard_tokens)
    weights = init_weights(masses, training.class_size, training.hidden, training.seed)
    if n_shards:
        sharded_df = texts_df.selectExpr("*", f"int(pmod(draw, {n_shards})) AS shard")
        weights = _train_model(sharded_df, n_shards, weights, classes, training)
    return LanguageModel(
        vocabulary.rows,
        n_tokens,
        vocabulary.count,
        words,
        counts,
        classes,
        masses,
        weights,
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Return the `keep` columns of each row with a `score`: the log10 probability of its full text under the model.

    Also adds `n_tokens`, `n_known` (tokens seen in training) and `base_score` (the log10 probability from
    add-one smoothed counts alone). The hidden state is carried across the full text, regardless of length.
    A null text is treated as empty and counts as one token. Rows are scored independently, including duplicate
    ids and rows, and empty input gives empty output. Result columns overwrite `keep` columns of the same name.
    """
    # Library types go in the task closure: executors without the library cannot unpickle them from a broadcast.
    model_data = (
        model.weights,
        model.token_masses,
        model.frequent_words,
        model.frequent_counts,
    )
    classes = model.classes
    broadcast = docs.sparkSession.sparkContext.broadcast(model_data)
    keep_sql = ", ".join(
        stashed_columns_sql(stash_columns(docs.select(*map(quoted, keep))))
    )
    texts_df = stash_columns(docs, text=text).selectExpr(
        f"struct({keep_sql}) AS kept", f"{sanitize_text_sql('text')} AS text"
    )
    schema = StructType(
        [texts_df.schema["kept"], *StructType.fromDDL(_SCORE_SUMS_SCHEMA)]
    )
    sums_df = texts_df.mapInArrow(
        lambda batches: score_texts(batches, classes, *broadcast.value), schema
    )
    sums_df = materialize(
        sums_df.selectExpr(
            "kept.*", "* EXCEPT (kept)", "monotonically_increasing_id() AS serial"
        )
    )
    broadcast.destroy()
    # Sum the logarithms in fixed point so the total is order-independent.
    fixed_point_sum_sql = f"sum(bigint(rint(log10(count + 1) * {1 << 32}))) / {1 << 32}"
    rare_word_sums_df = (
        lookup_join(
            sums_df.selectExpr("serial", "explode(other_words) AS word"),
            model.vocabulary,
            ["word"],
            "inner",
        )
        .groupBy("serial")
        .agg(
            expr("count(*) AS other_known"),
            expr(f"{fixed_point_sum_sql} AS other_mass"),
        )
    )
    return restore_columns(
        sums_df.join(rare_word_sums_df, "serial", "left").fillna(
            0, ["other_known", "other_mass"]
        ),
        {
            "n_tokens": "n_tokens",
            "n_known": "n_known + other_known",
            "base_score": f"log_mass + other_mass - n_tokens * {math.log10(model.tokens + model.distinct + 1)}D",
            "score": "network + log_mass + other_mass",
        },
    )


def _get_most_frequent_words(vocabulary_df: DataFrame, limit: int) -> pa.Table:
    """Return the top `limit` words by count. A histogram prunes most other words to keep the final sort small."""
    binned_df = vocabulary_df.withColumn("level", expr("floor(8 * log2(count))"))
    min_level, running_total = 0, 0
    for min_level, n_words in sorted(
        binned_df.groupBy("level").count().collect(), reverse=True
    ):
        if (running_total := running_total + n_words) >= limit:
            break
    return (
        binned_df.where(f"level >= {min_level}")
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _compute_token_masses(vocabulary_df: DataFrame, classes: WordClasses) -> np.ndarray:
    token_col = arrow_udf(lambda words: pa.array(classes.tokens(words)), "int")(
        "word"
    ).alias("token")
    totals = (
        vocabulary_df.groupBy(token_col).agg(expr("sum(count + 1) AS mass")).toArrow()
    )
    masses = np.bincount(
        totals["token"].to_numpy(), totals["mass"].to_numpy(), classes.n_tokens
    ).astype(np.float64)
    masses[classes.by_rank * classes.class_size :] += 1
    masses[END_TOKEN_ID] = max(masses[END_TOKEN_ID], 1)
    return masses


def _train_model(
    texts_df: DataFrame,
    n_shards: int,
    weights: Weights,
    classes: WordClasses,
    training: Training,
) -> Weights:
    """Run all rounds and return the final weights. Earlier rounds read a materialized copy of their third of the texts."""
    if n_earlier_shards := (n_shards + 1) // 3:
        earlier_df = materialize(texts_df.where(f"shard < {n_earlier_shards}"))
        weights = _train_model(earlier_df, n_earlier_shards, weights, classes, training)
        release(earlier_df)
    return _train_averaging_round(
        texts_df.where(f"shard >= {n_earlier_shards}"),
        n_shards - n_earlier_shards,
        weights,
        classes,
        training,
    )


def _train_averaging_round(
    texts_df: DataFrame,
    n_shards: int,
    weights: Weights,
    classes: WordClasses,
    training: Training,
) -> Weights:
    """Train one replica on each of `n_shards` consecutive shards and average their weights using tree aggregation."""
    broadcast = texts_df.sparkSession.sparkContext.broadcast(
        (weights, training.window, training.rate)
    )
    n_tasks = min(
        n_shards,
        max(4 * shuffle_tasks(texts_df.sparkSession), math.ceil(n_shards / FAN_IN)),
    )
    partitioned_df = texts_df.repartitionById(
        n_tasks, col("shard") % n_tasks
    ).sortWithinPartitions("shard", "draw", "text")
    sums_df = partitioned_df.drop("draw").mapInArrow(
        lambda batches: train_replicas(batches, classes, *broadcast.value),
        UPDATE_SCHEMA,
    )
    while n_tasks > FAN_IN:
        n_tasks = math.ceil(n_tasks / FAN_IN)
        grouped_df = sums_df.withColumn(
            "group", spark_partition_id() % n_tasks
        ).repartitionById(n_tasks, "group")
        sums_df = grouped_df.mapInArrow(add_updates, UPDATE_SCHEMA)
    total = next(add_updates(sums_df.toArrow().to_batches()), None)
    broadcast.destroy()
    if total is None:
        return weights
    quantized_sum = np.frombuffer(total["weights"][0].as_py(), np.int64)
    mean = (quantized_sum * (WEIGHT_UNIT / total["copies"][0].as_py())).astype(
        np.float32
    )
    parts = np.split(
        mean, lengths_to_offsets([values.size for values in weights.values()])[1:-1]
    )
    return {
        name: part.reshape(values.shape)
        for (name, values), part in zip(weights.items(), parts)
    }
