"""Packs many small rows into one compressed value, for shuffles dominated by per-row overhead."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crossweave.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate number of bytes a task buffers before packing the rows.
GATHERED_BYTES = 24 << 20
PACKED_BATCH_SCHEMA = "_cell long, n_rows long, size long, content binary"


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows of non-null integers, booleans and strings into compressed batches, each for a single `_cell`.

    Each packed batch is sorted by `_key`, so that column compresses to almost nothing.
    """
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= GATHERED_BYTES:
            yield _pack_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield _pack_batches(buffered)


def with_unpacked_rows(func: Callable, schema: pa.Schema) -> Callable:
    """Wrap the grouped function `func` to accept packed batches. `schema` is the row schema without `_cell`."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            _unpack_batch(packed, schema)
            for batch in batches
            for packed in batch.to_pylist()
        )

    return wrapper


def _pack_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    table = table.take(
        np.lexsort((table["_key"].to_numpy(), table["_cell"].to_numpy()))
    )
    cells, starts, counts = np.unique(
        table["_cell"].to_numpy(), return_index=True, return_counts=True
    )
    numeric_arrays, string_buffers = [], []
    for column in (
        column.combine_chunks() for column in table.drop_columns("_cell").columns
    ):
        is_string = pa.types.is_string(column.type) or pa.types.is_large_string(
            column.type
        )
        numeric_arrays.append(
            (pc.binary_length(column) if is_string else column).to_numpy(
                zero_copy_only=False
            )
        )
        if is_string:
            string_buffers.append(
                (
                    memoryview(column.buffers()[2]),
                    np.append(0, numeric_arrays[-1].cumsum()),
                )
            )
    codec, sizes, payloads = pa.Codec("zstd"), [], []
    for start, end in zip(starts, starts + counts):
        # Split integers into byte planes: the high bytes rarely vary, so they compress well.
        planes = [
            values[start:end].astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
            for values in numeric_arrays
        ]
        parts = [
            *planes,
            *(data[offsets[start] : offsets[end]] for data, offsets in string_buffers),
        ]
        sizes.append(sum(map(len, parts)))
        payloads.append(b"".join(codec.compress(part, asbytes=True) for part in parts))
    return pa.record_batch(
        [cells.astype(np.int64), counts, sizes, payloads],
        ["_cell", "n_rows", "size", "content"],
    )


def _unpack_batch(packed: dict, schema: pa.Schema) -> pa.RecordBatch:
    payload = pa.decompress(packed["content"], packed["size"], "zstd")
    num_rows = packed["n_rows"]
    cursor, columns = 8 * num_rows * len(schema), []
    for field, planes in zip(
        schema, np.frombuffer(payload, np.uint8, cursor).reshape(-1, 8, num_rows)
    ):
        values = planes.T.ravel().view("<i8")
        if pa.types.is_string(field.type):
            offsets = np.append(0, values.cumsum())
            columns.append(
                pa.LargeStringArray.from_buffers(
                    num_rows, pa.py_buffer(offsets), payload[cursor:]
                )
            )
            cursor += int(offsets[-1])
        else:
            columns.append(pa.array(values))
    return pa.record_batch(
        [column.cast(dtype) for column, dtype in zip(columns, schema.types)],
        schema=schema,
    )
