"""Search a cluster of similar names for an entry's best matches, pruning candidates by score upper bounds."""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from heapq import merge

import numpy as np

from crossweave.functions.name_score import WINDOW_WEIGHT, WORD_WEIGHT, name_score
from crossweave.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Row indices in the profile table, which has one column per profile. Residual character counts start at `_COUNTS`.
_PROFILE, _SHAPE, _COUNTS = range(3)
_ALPHABET_SIZE = 128


class NameClusterIndex:
    """Index of a cluster's normalized `spellings` that tracks which names are active (have rows) in one target.

    The characters that two names share give an upper bound on their score. Candidates are yielded in order of
    that bound, so a search can stop as soon as the next one cannot displace any of its current results.

    Names with the same characters in any order share a profile, whose bound is computed once. For example, the
    100,000 five-digit serial numbers have 2,002 profiles. When names differ by a word, nearly every name has its
    own profile, but only a few residual characters: those beyond the ones common to the whole cluster. A search
    reads only the counts for its entry's residual characters.
    """

    def __init__(self, spellings: dict[int, str]):
        self._spellings = spellings
        encoded = (
            np.frombuffer(text.encode("utf-32-le"), np.int32) % _ALPHABET_SIZE
            for text in spellings.values()
        )
        counts = np.array(
            [
                np.bincount(codes, minlength=_ALPHABET_SIZE).astype(np.int32)
                for codes in encoded
            ]
        )
        min_counts = counts.min(axis=0)
        self._common_to_all = int(min_counts.sum())
        residual_counts = (counts - min_counts)[:, counts.max(axis=0) > min_counts]
        lengths = [
            (len(text), len(" ".join(set(text.split())))) for text in spellings.values()
        ]
        self._shapes, shape_ids = np.unique(lengths, axis=0, return_inverse=True)
        profiles, profile_ids = np.unique(
            np.column_stack([shape_ids, residual_counts]), axis=0, return_inverse=True
        )
        self._profiles = dict(zip(spellings, profile_ids.ravel().tolist()))
        self._table = np.ascontiguousarray(
            np.column_stack([np.arange(len(profiles)), profiles]).T, np.int32
        )
        # Active profiles occupy the leading columns, and each profile's names are sorted by their first row.
        self._columns = list(range(len(profiles)))
        self._holding = 0
        self._holders = [[] for _ in profiles]
        self._first_rows = {}

    def score(self, entry: int, name: int) -> int:
        return name_score(self._spellings[entry], self._spellings[name])

    def update(self, name: int, positions: Sequence[int]) -> None:
        """Update the index with the sorted positions of the rows that currently have `name`."""
        active_names = self._holders[self._profiles[name]]
        column = self._columns[self._profiles[name]]
        if name in self._first_rows:
            del active_names[
                bisect_left(active_names, (self._first_rows.pop(name), name))
            ]
        if positions:
            self._first_rows[name] = positions[0]
            insort(active_names, (positions[0], name))
        if (was_active := column < self._holding) != bool(active_names):
            self._swap(column, self._holding - was_active)
            self._holding += -1 if was_active else 1

    def prospects(self, entry: int, cutoff: int) -> Iterator[tuple[int, int, int]]:
        """Yield `(upper bound, first row, name id)` for each active name that could reach `cutoff`.

        Results are ordered by bound descending, then by first row ascending.
        """
        active_profiles = self._table[:, : self._holding]
        bounds = self._bounds(
            self._table[:, self._columns[self._profiles[entry]]], active_profiles
        )
        while (bound := int(bounds.max(initial=0))) >= cutoff:
            tied = np.flatnonzero(bounds == bound)
            bounds[tied] = 0
            for first_row, name in merge(
                *(
                    self._holders[profile]
                    for profile in active_profiles[_PROFILE, tied].tolist()
                )
            ):
                yield bound, first_row, name

    def _bounds(self, entry: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return each candidate's score upper bound, computed once per distinct shape and shared character count."""
        residual_rows = _COUNTS + np.flatnonzero(entry[_COUNTS:])
        overlaps = np.minimum(
            candidates[residual_rows], entry[residual_rows, None]
        ).sum(axis=0, dtype=np.int32)
        keys = overlaps.astype(np.int64) * len(self._shapes) + candidates[_SHAPE]
        distinct_keys = np.flatnonzero(np.bincount(keys))
        key_overlaps, shape_ids = np.divmod(distinct_keys, len(self._shapes))
        common_chars = self._common_to_all + key_overlaps
        bounds = np.zeros(distinct_keys.max(initial=0) + 1, np.uint8)
        bounds[distinct_keys] = _score_upper_bounds(
            common_chars, self._shapes[entry[_SHAPE]], self._shapes[shape_ids]
        )
        return bounds[keys]

    def _swap(self, i: int, j: int) -> None:
        self._table[:, [i, j]] = self._table[:, [j, i]]
        for column in (i, j):
            self._columns[self._table[_PROFILE, column]] = column


def _score_upper_bounds(
    common_chars: np.ndarray, shape: np.ndarray, other_shapes: np.ndarray
) -> np.ndarray:
    """Bound the scores of names that share `common_chars` characters. A shape is (name length, word set length)."""

    def max_ratio(total_lengths: np.ndarray) -> np.ndarray:
        return np.minimum(
            np.rint(200 * common_chars / np.maximum(total_lengths, 1)), 100
        )

    (min_len, min_word_set_len), max_len = np.minimum(
        shape, other_shapes
    ).T, np.maximum(shape[0], other_shapes[:, 0])
    word_bound = WORD_WEIGHT * max_ratio(common_chars + min_word_set_len)
    window_bound = WINDOW_WEIGHT * np.maximum(
        max_ratio(common_chars + min_len), WORD_WEIGHT
    )
    return np.maximum(
        max_ratio(min_len + max_len),
        np.rint(np.where(2 * max_len >= 3 * min_len, window_bound, word_bound) / 100),
    )
