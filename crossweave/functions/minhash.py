"""MinHash LSH band keys over trigrams (Broder, "On the resemblance and containment of documents", 1997)."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType

from crossweave.functions.signatures import (
    HASH_MULTIPLIER,
    iter_equi_join_indices,
    mix_hash64,
)
from crossweave.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Texts with 60% trigram Jaccard similarity collide in at least one band 99.4% of the time; at 20% the rate is 2%.
NUM_BANDS = 64
HASHES_PER_BAND = 5
# Size of each text's trigram bitmap, in 64-bit words.
SKETCH_WORDS = 2

BAND_PAIR_SCHEMA = "left_text string, right_text string"


@arrow_udf(ArrayType(LongType()))
def band_keys(texts: pa.Array) -> pa.Array:
    """Return `NUM_BANDS` keys per text. Texts must have at least three characters; equal texts get equal keys."""
    trigrams, offsets = _hash_trigrams(texts)
    keys = np.empty((len(texts), NUM_BANDS), np.uint64)
    seeds = mix_hash64(
        mix_hash64(np.arange(1, NUM_BANDS * HASHES_PER_BAND + 1))
    ).reshape(NUM_BANDS, HASHES_PER_BAND)
    for band, band_seeds in enumerate(seeds):
        min_hashes = np.minimum.reduceat(
            (trigrams ^ band_seeds[:, None]) * HASH_MULTIPLIER, offsets, axis=1
        )
        keys[:, band] = mix_hash64(min_hashes).sum(axis=0)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1, dtype=np.int32) * NUM_BANDS,
        keys.view(np.int64).ravel(),
    )


def make_band_pair_generator(threshold: float) -> Callable:
    """Build a function that maps a group of `text`, `_key` and `is_left` rows to `BAND_PAIR_SCHEMA` candidate pairs.

    Candidates are unequal texts that share a band key and could reach `threshold`. Pruning by sketch is safe because
    the Hamming distance between two sketches is at most the number of trigrams found in only one of the texts.
    """
    max_diff_ratio = (1 - threshold) / (1 + threshold) + 1e-9 if threshold > 0 else 1

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        keys = table["_key"].to_numpy()
        is_left = table["is_left"].to_numpy()
        left = table.filter(
            is_left & pc.is_in(table["_key"], pa.array(keys[~is_left])).to_numpy()
        )
        right = table.filter(
            ~is_left & pc.is_in(table["_key"], left["_key"]).to_numpy()
        )
        if not len(left):
            return
        left_texts = left["text"].combine_chunks()
        right_texts = right["text"].combine_chunks()
        (left_bits, left_sizes), (right_bits, right_sizes) = _build_trigram_sketches(
            left_texts
        ), _build_trigram_sketches(right_texts)
        for i, j in iter_equi_join_indices(
            left["_key"].to_numpy(), right["_key"].to_numpy()
        ):
            is_candidate = np.bitwise_count(left_bits[i] ^ right_bits[j]).sum(
                axis=1
            ) <= max_diff_ratio * (left_sizes[i] + right_sizes[j])
            pairs = pa.record_batch(
                {
                    "left_text": left_texts.take(i[is_candidate]),
                    "right_text": right_texts.take(j[is_candidate]),
                }
            )
            yield pairs.filter(pc.not_equal(*pairs.columns))

    return generate_pairs


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram hashes of all texts as one flat array, and each text's start offset in it."""
    lengths = pc.utf8_length(texts).to_numpy()
    ends = lengths.cumsum()
    joined = "".join(texts.to_numpy(zero_copy_only=False))
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    packed = (
        codes << np.uint64(42)
        | np.roll(codes, -1) << np.uint64(21)
        | np.roll(codes, -2)
    )
    trigrams = mix_hash64(
        mix_hash64(np.delete(packed, np.concatenate([ends - 2, ends - 1])))
    )
    return trigrams, ends - lengths - 2 * np.arange(len(texts))


def _build_trigram_sketches(
    texts: pa.Array, batch_size: int = 10_000
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's trigram bitmap and its trigram count, including duplicates."""
    sketches = np.empty((len(texts), SKETCH_WORDS), np.uint64)
    for start in range(0, len(texts), batch_size):
        trigrams, offsets = _hash_trigrams(texts.slice(start, batch_size))
        bits = np.uint64(1) << (trigrams & np.uint64(63))
        word_indices = (trigrams >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
        for word in range(SKETCH_WORDS):
            sketches[start : start + batch_size, word] = np.bitwise_or.reduceat(
                bits * (word_indices == word), offsets
            )
    return sketches, pc.utf8_length(texts).to_numpy() - 2
