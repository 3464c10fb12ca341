"""Executor-side kernels for the language model: word counting, training and scoring."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crossweave.functions.workers import register_pickle_by_value
from crossweave.llm.kernels.batches import (
    to_list_array,
    rebatch_by_bytes,
    from_binary_array,
    lengths_to_offsets,
    run_offsets,
    split_words,
)
from crossweave.llm.kernels.gru import (
    END_TOKEN_ID,
    Weights,
    compute_log_likelihoods,
    train,
)

register_pickle_by_value(__name__)

# Words are never empty, so the empty string is a safe sentinel for the end token.
END_WORD = ""
# Weights are summed in fixed point, as integer multiples of this unit, so the total is order-independent.
WEIGHT_UNIT = 2.0**-24
UPDATE_SCHEMA = "copies long, weights binary"
# Number of prefix and suffix bytes hashed to pick a word's token.
AFFIX_BYTES = 2


@dataclass(frozen=True)
class WordClasses:
    """Maps any word, seen or unseen, to a token id without a lookup table that grows with the vocabulary.

    The `commonest` words fill the first `by_rank` classes, one word per token. For any other word, a suffix hash
    selects one of `by_spelling` additional classes and a prefix hash selects the token within it. This lets the
    network model the language, inflection and punctuation of rare words too.
    """

    commonest: pa.Array
    by_rank: int
    by_spelling: int
    class_size: int

    @property
    def n_tokens(self) -> int:
        return (self.by_rank + self.by_spelling) * self.class_size

    def tokens(self, words: pa.Array) -> np.ndarray:
        word_bytes, offsets = from_binary_array(words, np.uint8)
        word_bytes, starts, ends = (
            np.append(word_bytes, np.uint8(0)),
            offsets[:-1],
            offsets[1:] - 1,
        )
        suffix_hash = _hash_columns(
            word_bytes[np.maximum(ends - i, starts)] for i in range(AFFIX_BYTES)
        )
        prefix_hash = _hash_columns(
            word_bytes[np.minimum(starts + i, ends)] for i in range(AFFIX_BYTES)
        )
        hashed_ids = (
            self.by_rank + suffix_hash % self.by_spelling
        ) * self.class_size + prefix_hash % self.class_size
        ranks = _places(words, self.commonest)
        return np.where(ranks < 0, hashed_ids, ranks).astype(np.int32)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial `(word, count)` aggregates for each batch of texts, including the end token."""
    for batch in rebatch_by_bytes(batches, 16 << 20):
        words, codes, _ = split_words(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(
            {"word": words, "count": np.bincount(codes, minlength=len(words))}
        )
        yield pa.record_batch({"word": [END_WORD], "count": [batch.num_rows]})


def train_replicas(
    batches: Iterator[pa.RecordBatch],
    classes: WordClasses,
    weights: Weights,
    window: int,
    learning_rate: float,
):
    """Train one replica of `weights` per shard and sum the replicas. The partition must be sorted by `shard`."""

    def tokenize(texts: pa.Array) -> np.ndarray:
        words, codes, row_indices = split_words(pc.ascii_lower(texts))
        return _append_end_tokens(
            classes.tokens(words)[codes], row_indices, len(texts)
        )[0]

    def train_shard(shard: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        replica = {name: values.copy() for name, values in weights.items()}
        train(
            replica,
            (tokenize(batch["text"]) for batch in rebatch_by_bytes(shard)),
            window,
            learning_rate,
        )
        quantized = np.rint(
            np.concatenate([values.ravel() for values in replica.values()])
            / WEIGHT_UNIT
        )
        return pa.record_batch(
            {"copies": [1], "weights": [quantized.astype(np.int64).tobytes()]}
        )

    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch["shard"].to_numpy()))
    )
    return add_updates(
        train_shard(shard)
        for _, shard in groupby(chunks, lambda chunk: chunk["shard"][0].as_py())
    )


def add_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the replica counts and weights from any number of `train_replicas` results."""
    n_replicas, total = 0, 0
    for batch in batches:
        n_replicas += pc.sum(batch["copies"], min_count=0).as_py()
        total = sum(
            (np.frombuffer(blob.as_buffer(), np.int64) for blob in batch["weights"]),
            total,
        )
    if n_replicas:
        yield pa.record_batch({"copies": [n_replicas], "weights": [total.tobytes()]})


def score_texts(
    batches: Iterator[pa.RecordBatch],
    classes: WordClasses,
    weights: Weights,
    token_masses: np.ndarray,
    frequent_words: pa.Array,
    frequent_counts: np.ndarray,
):
    """Compute partial scores for each text, along with the `other_words` whose counts must be looked up by a join.

    `log_mass` sums log10(count + 1) over the words in `frequent_words`. `network` sums log10(probability / mass)
    over all tokens.
    """
    log_masses = np.append(np.log10(frequent_counts + 1.0), 0)
    log_token_masses = np.log10(np.maximum(token_masses, 1))
    for batch in rebatch_by_bytes(batches):
        distinct_words, codes, row_indices = split_words(pc.ascii_lower(batch["text"]))
        ranks = _places(distinct_words, frequent_words)[codes]
        n_rows = batch.num_rows
        tokens, offsets = _append_end_tokens(
            classes.tokens(distinct_words)[codes], row_indices, n_rows
        )
        n_other = np.bincount(row_indices[ranks < 0], minlength=n_rows)
        log_likelihoods = compute_log_likelihoods(weights, tokens, offsets) / np.log(10)
        yield pa.record_batch(
            {
                "kept": batch["kept"],
                "n_tokens": np.diff(offsets),
                "n_known": np.diff(offsets)
                - n_other
                - (frequent_counts[END_TOKEN_ID] == 0),
                "network": log_likelihoods
                - np.add.reduceat(log_token_masses[tokens], offsets[:-1]),
                "log_mass": np.bincount(row_indices, log_masses[ranks], n_rows)
                + log_masses[END_TOKEN_ID],
                "other_words": to_list_array(
                    distinct_words.take(codes[ranks < 0]), lengths_to_offsets(n_other)
                ),
            }
        )


def _places(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or -1 if it is missing."""
    return pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()


def _hash_columns(columns: Iterator[np.ndarray]) -> np.ndarray:
    hashes = np.uint64(0)
    for column in columns:
        hashes = (hashes + column) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(32)).astype(np.int64)


def _append_end_tokens(
    tokens: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append the end token to each text, and return the flattened tokens and the offsets of the texts."""
    terminated = np.full(len(tokens) + n_rows, END_TOKEN_ID, np.int32)
    terminated[np.arange(len(tokens)) + row_indices] = tokens
    return terminated, lengths_to_offsets(
        np.bincount(row_indices, minlength=n_rows) + 1
    )
