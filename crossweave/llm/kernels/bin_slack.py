"""Bin packing of document pieces into context windows by minimum bin slack (Fleszar and Hindi, 2002)."""

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from crossweave.functions.workers import register_pickle_by_value
from crossweave.llm.kernels.batches import (
    to_binary_array,
    rebatch_by_bytes,
    lengths_to_offsets,
)
from crossweave.llm.kernels.tokens import TextEncoder

register_pickle_by_value(__name__)

WINDOWS_PER_BATCH = 1024


class Piece(NamedTuple):
    doc_id: object
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], max_sum: int
) -> dict[int, int]:
    """Return how many of each `(length, count)` entry to take to maximize the total without exceeding `max_sum`.

    Uses bitset dynamic programming, where bit s is set if the sum s is reachable. The bitset is saved before
    each length is added, and backtracking through these snapshots recovers the counts, preferring earlier lengths.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    history = []
    for length, count in length_counts:
        history.append((length, reachable))
        for _ in range(min(count, max_sum // length)):
            reachable |= (reachable << length) & mask
        if reachable >> max_sum:
            break
    total = reachable.bit_length() - 1
    selected_counts = {}
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected_counts[length] = selected_counts.get(length, 0) + 1
            total -= length
    return selected_counts


class PiecePool:
    """Buffer of pieces shorter than a window, indexed by length."""

    def __init__(self, capacity: int, max_slack: int):
        self._capacity = capacity
        self._max_slack = max_slack
        self._pieces: dict[int, list[Piece]] = {}
        self._lengths: list[int] = []
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        if len(piece.ids) not in self._pieces:
            insort(self._lengths, len(piece.ids))
        self._pieces.setdefault(len(piece.ids), []).append(piece)
        self.tokens += len(piece.ids)

    def next_window(self) -> list[Piece]:
        """Remove and return the longest piece and the pieces that best fill the rest of its window.

        If the remaining slack exceeds `max_slack`, split one more piece and fill the gap with its head.
        """
        window = [self._take(self._lengths[-1])]
        slack = self._capacity - len(window[0].ids)
        candidate_lengths = (
            self._lengths[index]
            for index in reversed(range(bisect_right(self._lengths, slack)))
        )
        for length, count in solve_subset_sum(
            ((n, len(self._pieces[n])) for n in candidate_lengths), slack
        ).items():
            window += [self._take(length) for _ in range(count)]
            slack -= length * count
        if slack > self._max_slack and self._lengths:
            head, tail = self._take(self._lengths[-1]).cut(slack)
            window.append(head)
            self.add(tail)
        return window

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del (
                self._pieces[length],
                self._lengths[bisect_right(self._lengths, length) - 1],
            )
        self.tokens -= length
        return piece


def pack_partition(
    batches: Iterator[pa.RecordBatch],
    tokenizer_definition: str,
    id_type: pa.DataType,
    eos_id: int,
    **limits: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize and pack one partition of `(doc_id, text)` rows. Each partition uses a disjoint range of sequence ids."""
    sequence_id = TaskContext.get().partitionId() << 33
    buffered = []
    for window in _pack_windows(
        _tokenize_documents(batches, tokenizer_definition, eos_id), **limits
    ):
        buffered.append(window)
        if len(buffered) == WINDOWS_PER_BATCH:
            yield _to_record_batch(buffered, sequence_id, id_type)
            sequence_id = sequence_id + len(buffered)
            buffered = []
    if buffered:
        yield _to_record_batch(buffered, sequence_id, id_type)


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], tokenizer_definition: str, eos_id: int
) -> Iterator[Piece]:
    encoder = None
    for batch in rebatch_by_bytes(batches):
        encoder = encoder or TextEncoder(tokenizer_definition)
        token_ids, offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], eos_id)
        doc_offsets = (offsets + np.arange(len(offsets))).tolist()
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), doc_offsets, doc_offsets[1:]
        ):
            yield Piece(doc_id, end - start, 0, token_ids[start:end])


def _pack_windows(
    documents: Iterator[Piece], capacity: int, max_slack: int, pool_windows: int
) -> Iterator[list[Piece]]:
    pool = PiecePool(capacity, max_slack)
    for remainder in documents:
        while len(remainder.ids) >= capacity:
            full_piece, remainder = remainder.cut(capacity)
            yield [full_piece]
        if len(remainder.ids):
            # Copy the slice so that a pooled piece does not keep its entire batch in memory.
            pool.add(remainder._replace(ids=remainder.ids.copy()))
        if pool.tokens >= pool_windows * capacity:
            while pool.tokens >= capacity:
                yield pool.next_window()
    while pool.tokens:
        yield pool.next_window()


def _to_record_batch(
    windows: list[list[Piece]], first_sequence_id: int, id_type: pa.DataType
) -> pa.RecordBatch:
    doc_ids, doc_tokens, starts, token_ids = zip(
        *(piece for window in windows for piece in window)
    )
    piece_counts = np.array([*map(len, windows)])
    offsets = lengths_to_offsets(np.array([*map(len, token_ids)]))
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, id_type),
            "start": np.array(starts, np.int64),
            "length": np.diff(offsets),
            "ids": to_binary_array(
                np.concatenate(token_ids).astype("<u4", copy=False), offsets
            ),
            "doc_tokens": np.array(doc_tokens, np.int64),
            "sequence_id": first_sequence_id
            + np.repeat(np.arange(len(windows)), piece_counts),
            "offset": offsets[:-1]
            - np.repeat(offsets[lengths_to_offsets(piece_counts)[:-1]], piece_counts),
        }
    )
