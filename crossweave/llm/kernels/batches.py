"""Array helpers for processing bounded-size Arrow batches inside Spark tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crossweave.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 8 << 20


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `limit` bytes of `text`, which must be non-null. Rows are never split."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        row_ends = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 16, dtype=np.int64
        )
        first_row, consumed_bytes = 0, 0
        while first_row < len(row_ends):
            last_row = min(
                int(np.searchsorted(row_ends, consumed_bytes + limit - buffered_bytes)),
                len(row_ends) - 1,
            )
            buffered.append(batch[first_row : last_row + 1])
            buffered_bytes += row_ends[last_row] - consumed_bytes
            first_row = last_row + 1
            consumed_bytes = row_ends[last_row]
            if buffered_bytes >= limit:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split `texts` on ASCII whitespace and return the vocabulary, plus each token's vocabulary index and row index."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(word_lists.flatten())
    codes = encoded.indices.to_numpy()
    row_indices = pc.list_parent_indices(word_lists).to_numpy().astype(np.int32)
    empty_code = pc.index(encoded.dictionary, "").as_py()
    if empty_code < 0:
        return encoded.dictionary, codes, row_indices
    codes, row_indices = codes[codes != empty_code], row_indices[codes != empty_code]
    return (
        encoded.dictionary.filter(pc.not_equal(encoded.dictionary, "")),
        codes - (codes > empty_code),
        row_indices,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal `keys`, followed by the end offset of the last run."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each run of numbers as a binary value, which Spark transfers much faster than an array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary_array(blobs: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode non-null binary or string values into a flat `dtype` array and the offsets of each value within it."""
    if not len(blobs):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    blobs = blobs.cast(pa.binary())
    _, byte_offsets, data = blobs.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(blobs) + 1, 4 * blobs.offset
    ).astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
