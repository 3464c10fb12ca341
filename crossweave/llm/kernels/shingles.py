"""Word shingle counting, partitioned into hash ranges (fragments), in three stages separated by shuffles.

Each batch of texts sends each fragment a count request for its distinct shingles in that range. The
fragment aggregates the requests and responds with the shingles that occur in multiple texts. The
batch then sorts each text's shared shingles. This pre-aggregation means a shingle costs its fragment
one entry per batch, however many texts contain it.

All three stages exchange rows of `MESSAGE_SCHEMA`. In a request or response, `tags` holds one value for
each of the `hashes`: the row index if only one text in the batch contains it, otherwise the negated
number of such texts. Each batch also sends itself a metadata message, identified by non-null `digests`,
with the row indices behind the negative tags.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crossweave.functions.workers import register_pickle_by_value
from crossweave.llm.kernels.batches import (
    to_binary_array,
    to_list_array,
    rebatch_by_bytes,
    from_binary_array,
    lengths_to_offsets,
    run_offsets,
    spans,
    split_words,
)

register_pickle_by_value(__name__)

MESSAGE_SCHEMA = "fragment long, batch long, hashes binary, tags binary, counts binary, digests binary"
SHINGLE_SETS_SCHEMA = """digest long, digest2 long, n_shingles long, n_shared long, prefix array<long>,
    segments array<array<long>>"""
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_postings(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of each text's distinct shingles, sorted by hash."""
    words, word_ids, row_indices = split_words(pc.ascii_lower(texts))
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)
    )
    n_words = np.bincount(row_indices, minlength=len(texts))
    # Zero-pad each text so that one shorter than a shingle still gets a single window covering the whole text.
    padded = np.zeros(len(word_ids) + shingle_size * len(texts), np.uint64)
    text_starts = lengths_to_offsets(n_words + shingle_size)[:-1]
    padded[spans(text_starts, n_words)] = word_hashes[word_ids]
    window_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        window_hashes += padded[offset : offset + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
    n_windows = np.where(n_words, np.maximum(n_words - shingle_size + 1, 1), 0)
    hashes = window_hashes[spans(text_starts, n_windows)]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    doc_indices = np.repeat(np.arange(len(texts), dtype=np.int32), n_windows)[order]
    distinct_indices = run_offsets(hashes, doc_indices)[:-1]
    return hashes[distinct_indices], doc_indices[distinct_indices]


def emit_count_requests(
    batches: Iterator[pa.RecordBatch], shingle_size: int, n_fragments: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-fragment count requests and a metadata message for each batch of `(digest, digest2, text)`."""
    for batch in rebatch_by_bytes(batches):
        hashes, doc_indices = shingle_postings(batch["text"], shingle_size)
        digests = np.stack([batch["digest"].to_numpy(), batch["digest2"].to_numpy()])
        batch_id = xxhash.xxh3_64_intdigest(digests.tobytes()) >> 1
        hash_offsets = run_offsets(hashes)
        doc_counts = np.diff(hash_offsets)
        distinct_hashes = hashes[hash_offsets[:-1]]
        tags = np.where(
            doc_counts == 1, doc_indices[hash_offsets[:-1]], -doc_counts
        ).astype(np.int32)
        fragment_ids = _assign_fragments(distinct_hashes, n_fragments)
        offsets = run_offsets(fragment_ids)
        yield _build_messages(
            fragment_ids[offsets[:-1]],
            batch_id,
            hashes=to_binary_array(distinct_hashes, offsets),
            tags=to_binary_array(tags, offsets),
        )

        is_shared = np.repeat(doc_counts > 1, doc_counts)
        metadata = {
            "hashes": hashes[is_shared],
            "tags": doc_indices[is_shared],
            "digests": digests,
        }
        metadata["counts"] = np.bincount(doc_indices, minlength=batch.num_rows)
        yield _build_messages(
            np.array([batch_id % n_fragments]),
            batch_id,
            **{k: pa.array([v.tobytes()]) for k, v in metadata.items()}
        )


def answer(messages: pa.Table) -> pa.Table:
    """Respond to one fragment's requests with their shared shingles and document frequencies (`counts`).

    Metadata messages pass through unchanged.
    """
    metadata, requests = _split_metadata_messages(messages)
    hashes, offsets = from_binary_array(requests["hashes"].combine_chunks(), np.uint64)
    tags, _ = from_binary_array(requests["tags"].combine_chunks(), np.int32)
    order = np.argsort(hashes)
    hash_offsets = run_offsets(hashes[order])
    totals = np.diff(lengths_to_offsets(np.maximum(-tags[order], 1))[hash_offsets])
    counts = np.empty(len(hashes), np.float32)
    counts[order] = np.repeat(totals.astype(np.float32), np.diff(hash_offsets))
    is_shared = counts > 1
    response_offsets = lengths_to_offsets(is_shared)[offsets]
    columns = {"hashes": hashes, "tags": tags, "counts": counts}
    binary_columns = {
        name: to_binary_array(values[is_shared], response_offsets)
        for name, values in columns.items()
    }
    responses = _build_messages(
        requests["fragment"].to_numpy(), requests["batch"].to_numpy(), **binary_columns
    )
    responses = pa.table(responses.filter(pa.array(np.diff(response_offsets) > 0)))
    return pa.concat_tables([responses, metadata.cast(responses.schema)])


def build_ordered_shingle_sets(
    messages: pa.Table, threshold_percent: int, n_segments: int
) -> pa.Table:
    """Return one row per text in a batch, with its total and shared shingle counts.

    A text with enough shared shingles to reach the threshold also gets those shingles, split by hash range
    into `segments`, and a `prefix` for prefix filtering: its rarest shared shingles in order of frequency,
    at least one of which must occur in any linked text.
    """
    metadata, responses = _split_metadata_messages(messages)

    def decode_column(table: pa.Table, column: str, dtype) -> np.ndarray:
        return from_binary_array(table[column].combine_chunks(), dtype)[0]

    responses = responses.sort_by("fragment")
    hashes = decode_column(responses, "hashes", np.uint64)
    tags = decode_column(responses, "tags", np.int32)
    hash_indices = np.concatenate(
        [
            np.flatnonzero(tags >= 0),
            np.searchsorted(hashes, decode_column(metadata, "hashes", np.uint64)),
        ]
    )
    doc_indices = np.concatenate(
        [tags[tags >= 0], decode_column(metadata, "tags", np.int32)]
    )
    n_shingles = decode_column(metadata, "counts", np.int64)
    n_shared = np.bincount(doc_indices, minlength=len(n_shingles))
    n_prefix = np.where(
        n_shingles > 0,
        np.maximum(n_shared + 1 + (-threshold_percent * n_shingles) // 100, 0),
        0,
    )

    is_candidate = n_prefix[doc_indices] > 0
    doc_indices = doc_indices[is_candidate]
    hash_indices = hash_indices[is_candidate]
    hashes = hashes[hash_indices]
    counts = decode_column(responses, "counts", np.float32)[hash_indices]
    rarest_first = hashes[np.lexsort((hashes, counts, doc_indices))]
    prefixes = rarest_first[
        spans(lengths_to_offsets(n_shared * (n_prefix > 0))[:-1], n_prefix)
    ]
    segment_offsets = lengths_to_offsets(n_segments * (n_prefix > 0))
    segment_ids = segment_offsets[doc_indices] + _assign_fragments(hashes, n_segments)
    segments = to_list_array(
        hashes[np.argsort(segment_ids)].view(np.int64),
        lengths_to_offsets(np.bincount(segment_ids, minlength=segment_offsets[-1])),
    )
    digest, digest2 = decode_column(metadata, "digests", np.int64).reshape(2, -1)
    return pa.table(
        {
            "digest": digest,
            "digest2": digest2,
            "n_shingles": n_shingles,
            "n_shared": n_shared,
            "prefix": to_list_array(
                prefixes.view(np.int64), lengths_to_offsets(n_prefix)
            ),
            "segments": to_list_array(segments, segment_offsets),
        }
    )


def _assign_fragments(hashes: np.ndarray, n_fragments: int) -> np.ndarray:
    return (
        ((hashes >> np.uint64(32)) * np.uint64(n_fragments)) >> np.uint64(32)
    ).astype(np.int64)


def _build_messages(
    fragment: np.ndarray, batch, **binary_columns: pa.Array
) -> pa.RecordBatch:
    null_columns = dict.fromkeys(
        ("hashes", "tags", "counts", "digests"), pa.nulls(len(fragment), pa.binary())
    )
    return pa.record_batch(
        {
            "fragment": fragment,
            "batch": np.full(len(fragment), batch, np.int64),
            **null_columns,
            **binary_columns,
        }
    )


def _split_metadata_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_metadata = pc.is_valid(messages["digests"])
    return messages.filter(is_metadata), messages.filter(pc.invert(is_metadata))
