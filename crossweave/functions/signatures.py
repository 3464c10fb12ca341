"""Signature join keys that two near-identical strings are guaranteed to share.

Partition the alphabet into `d + t` classes. Each insertion or deletion affects one class, so two
strings at most `d` such edits apart are identical on some `t` classes. A string's keys are the
hashes of its projections onto every combination of `t` classes. This is the partition-and-enumerate
idea of Arasu et al., "Efficient exact set-similarity joins" (2006), applied to the alphabet: every
key depends on the whole name, so a common term such as "power station" cannot form a key by itself.

A string has dozens of keys, so the keys are not shuffled. Strings that share a key are also identical on
that key's first class, which is one of only `d + 1`. The hash of that class is the shuffle key, or route:
a string is shuffled once per route, and the receiving task computes the keys for that route.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crossweave.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Above this edit distance, the classes contain too few letters to distinguish strings.
MAX_EDITS = 13
# The `reach` (maximum edit distance) of a search that is limited only by its score cutoff.
UNBOUNDED_EDIT_DISTANCE = 1 << 30
# Classes per key, by edit distance. More classes give more selective keys, but also more keys.
CLASSES_PER_KEY = {0: 1, 1: 4, 2: 4, 3: 3, 4: 3, 5: 3}
# Roughly in descending order of frequency in place names. The order only balances the classes.
LETTERS_BY_FREQUENCY = "aeirnols tdumckvpghbywfzjxq"
ALPHABET_SIZE = 64
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The low bits of a route encode the type of its keys: the `any_order` flag, the edit bound and the first class.
ROUTE_TYPE_SHAPE = (2, 16, 16)
ROUTE_TYPE_MASK = 2 * 16 * 16 - 1
# Number of pairs with matching keys that a task materializes at a time.
PAIR_BATCH_SIZE = 1 << 17

SIGNATURE_SCHEMA = (
    "row_id long, reach int, tolerance int, length int, tally long, keys array<long>"
)
ROUTE_SCHEMA = "row_id long, part long, reach int, form string, routes array<int>"
CANDIDATE_PAIR_SCHEMA = "left_row long, right_row long, left_form string, right_form string, any_order boolean"


def edit_tolerance(ratio: int) -> int:
    """Return the tolerance: strings with at least `ratio` are within `tolerance * summed lengths // 200` edits."""
    return 201 - 2 * ratio


def min_uncovered_length(ratio: int) -> int:
    """Return the minimum length of both strings in a pair that has this ratio but may share no key."""
    return (MAX_EDITS + 1) * (2 * ratio - 1) // (2 * edit_tolerance(ratio))


def min_covered_ratio_sql(reach: str, length: str) -> str:
    """Return SQL for the lowest ratio at which all matches of a string of this `length` are within `reach` edits."""
    return f"int((202 - (200L * ({reach} + 1) - 1) DIV (2L * {length} + {reach} + 1)) DIV 2)"


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map rows with `block`, `form`, `any_order` and the leading columns of `SIGNATURE_SCHEMA` to that schema.

    Two strings within the tolerance share a key if they have the same `reach` and it covers their edit distance.
    With `any_order`, the keys ignore character order. The Hamming distance between two `tally` bitmaps is a
    lower bound on the edit distance, which filters out most false positives in the join.
    """
    for batch in batches:
        texts = _EncodedTexts(batch["form"])
        blocks = batch["block"].to_numpy().view(np.uint64)
        key_groups = []
        for any_order, edits, row_indices in _group_by_edit_bound(batch):
            masks = np.hstack(
                [
                    _key_symbol_masks(edits, first_class)
                    for first_class in range(edits + 1)
                ]
            )
            seeds = mix_hash64(
                (np.arange(masks.shape[1]) * (MAX_EDITS + 1) + edits) * 2 + any_order
            )
            key_groups.append(
                (
                    row_indices,
                    texts.hashes(row_indices, blocks[row_indices], masks, any_order)
                    ^ seeds,
                )
            )
        result = batch.select(["row_id", "reach", "tolerance", "length"])
        result = result.append_column("tally", pa.array(texts.tally().view(np.int64)))
        yield result.append_column(
            "keys", _build_list_array(len(batch), key_groups, np.int64)
        )


def routes(
    batches: Iterator[pa.RecordBatch], also: Sequence[int] = ()
) -> Iterator[pa.RecordBatch]:
    """Map `signatures` input rows to `ROUTE_SCHEMA`, with routes for each row's `reach` and every reach in `also`."""
    for batch in batches:
        texts = _EncodedTexts(batch["form"])
        blocks = batch["block"].to_numpy().view(np.uint64)
        route_groups = []
        for any_order, edits, row_indices in _group_by_edit_bound(batch, also):
            first_classes = np.arange(edits + 1)
            hashes = texts.hashes(
                row_indices,
                blocks[row_indices],
                _symbol_classes(edits)[:, None] == first_classes,
                any_order,
            )
            route_types = np.ravel_multi_index(
                (any_order, edits, first_classes), ROUTE_TYPE_SHAPE
            )
            route_groups.append(
                (row_indices, hashes.view(np.int64) & ~ROUTE_TYPE_MASK | route_types)
            )
        result = batch.select(["row_id", "part", "reach", "form"])
        yield result.append_column(
            "routes", _build_list_array(len(batch), route_groups, np.int32)
        )


def count_signature_keys(length: int, tolerance: int) -> int:
    """Return the number of keys for a string of this length at this tolerance."""
    return sum(
        comb(edits + CLASSES_PER_KEY.get(edits, 2), edits)
        for edits in _edit_bounds(length, tolerance)
    )


def max_signature_keys(reach: int) -> int:
    """Return the maximum number of keys for a string of any length, up to edit distance `reach`."""
    return sum(
        comb(edits + CLASSES_PER_KEY.get(edits, 2), edits)
        for edits in range(min(reach, MAX_EDITS) + 1)
    )


def make_candidate_pair_generator(tolerances: Sequence[int]) -> Callable:
    """Return a function that maps a group of rows to the pairs that share a key, as `CANDIDATE_PAIR_SCHEMA`.

    Input rows have `row_id`, `form` and a route in `_key`. Rows with `is_left` set also have `reach`.
    `tolerances` holds the tolerance for order-sensitive matching, then the one for order-insensitive matching.
    """

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        route_types = table["_key"].to_numpy() & ROUTE_TYPE_MASK
        is_left = table["is_left"].to_numpy()
        for route_type in np.intersect1d(route_types[is_left], route_types[~is_left]):
            any_order, edits, first_class = map(
                int, np.unravel_index(route_type, ROUTE_TYPE_SHAPE)
            )
            sides = (
                table.filter((route_types == route_type) & side).to_batches()[0]
                for side in (is_left, ~is_left)
            )
            yield from _generate_route_pairs(
                *sides, tolerances[any_order], any_order, edits, first_class
            )

    return generate_pairs


def _generate_route_pairs(
    left: pa.RecordBatch,
    right: pa.RecordBatch,
    tolerance: int,
    any_order: int,
    edits: int,
    first_class: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs for one route type. A pair is emitted only for its first shared key and its own edit bound."""
    *earlier_masks, masks = (
        _key_symbol_masks(edits, start) for start in range(first_class + 1)
    )
    left_texts = _EncodedTexts(left["form"])
    right_texts = _EncodedTexts(right["form"])
    left_keys, right_keys = (
        texts.hashes(
            np.arange(len(side)), mix_hash64(side["_key"].to_numpy()), masks, any_order
        )
        for texts, side in ((left_texts, left), (right_texts, right))
    )
    left_bitmaps = left_texts.tally()
    right_bitmaps = right_texts.tally()
    reaches = left["reach"].to_numpy()
    for key_idx in range(masks.shape[1]):
        for left_idx, right_idx in iter_equi_join_indices(
            left_keys[:, key_idx], right_keys[:, key_idx]
        ):
            passes_filter = (
                np.bitwise_count(left_bitmaps[left_idx] ^ right_bitmaps[right_idx])
                <= edits
            )
            left_idx, right_idx = left_idx[passes_filter], right_idx[passes_filter]
            bound = np.minimum(
                tolerance
                * (left_texts.lengths[left_idx] + right_texts.lengths[right_idx])
                // 200,
                reaches[left_idx],
            )
            should_emit = (bound == edits) & (
                abs(left_texts.lengths[left_idx] - right_texts.lengths[right_idx])
                <= edits
            )
            should_emit &= (
                left_keys[left_idx, :key_idx] != right_keys[right_idx, :key_idx]
            ).all(axis=1)
            left_idx, right_idx = left_idx[should_emit], right_idx[should_emit]
            if earlier_masks and len(left_idx):
                hash_args = (
                    np.zeros(len(left_idx), np.uint64),
                    np.hstack(earlier_masks),
                    any_order,
                )
                is_new = (
                    left_texts.hashes(left_idx, *hash_args)
                    != right_texts.hashes(right_idx, *hash_args)
                ).all(axis=1)
                left_idx, right_idx = left_idx[is_new], right_idx[is_new]
            if len(left_idx):
                columns = [
                    side[name].take(idx)
                    for name in ("row_id", "form")
                    for side, idx in ((left, left_idx), (right, right_idx))
                ]
                names = [field.split()[0] for field in CANDIDATE_PAIR_SCHEMA.split(",")]
                yield pa.record_batch(
                    [*columns, np.full(len(left_idx), bool(any_order))], names
                )


def iter_equi_join_indices(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs of equal values in two arrays, in batches of about `PAIR_BATCH_SIZE`."""
    left_order = left.argsort()
    right_order = right.argsort()
    left_sorted = left[left_order]
    right_sorted = right[right_order]
    starts = right_sorted.searchsorted(left_sorted)
    counts = right_sorted.searchsorted(left_sorted, "right") - starts
    matched = np.flatnonzero(counts)
    split_points = (
        np.flatnonzero(np.diff(counts[matched].cumsum() // PAIR_BATCH_SIZE)) + 1
    )
    for chunk in np.split(matched, split_points) if len(matched) else ():
        sizes = counts[chunk]
        right_positions = np.arange(sizes.sum()) + (
            starts[chunk] - sizes.cumsum() + sizes
        ).repeat(sizes)
        yield left_order[chunk].repeat(sizes), right_order[right_positions]


class _EncodedTexts:
    """Strings stored as one contiguous array of code points."""

    def __init__(self, texts: pa.Array):
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._starts = self.lengths.cumsum() - self.lengths
        joined = "".join(texts.to_numpy(zero_copy_only=False))
        self._codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self._symbols = _symbols(self._codes)

    def hashes(
        self,
        row_indices: np.ndarray,
        seeds: np.ndarray,
        masks: np.ndarray,
        any_order: int,
    ) -> np.ndarray:
        """For each given row and each column of `masks`, hash the characters whose symbols that mask selects."""
        longest_first = np.argsort(-self.lengths[row_indices], kind="stable")
        starts = self._starts[row_indices[longest_first]]
        lengths = self.lengths[row_indices[longest_first]]
        hashes = seeds[longest_first, None].repeat(masks.shape[1], axis=1)
        weights = masks.astype(np.uint64)
        factors = np.where(masks, HASH_MULTIPLIER, np.uint64(1))
        for position, count in enumerate(
            (-lengths).searchsorted(-np.arange(lengths[0]))
        ):
            idx = starts[:count] + position
            if not any_order:
                hashes[:count] *= factors.take(self._symbols[idx], axis=0)
            hashes[:count] += (
                weights.take(self._symbols[idx], axis=0)
                * mix_hash64(mix_hash64(self._codes[idx]))[:, None]
            )
        hashes[longest_first] = mix_hash64(hashes)
        return hashes

    def tally(self) -> np.ndarray:
        """Return bitmaps of 32 letter counts in two-bit Gray code, so adding or removing a letter flips one bit."""
        buckets = self._symbols % 32 + 32 * np.arange(len(self.lengths)).repeat(
            self.lengths
        )
        counts = (
            np.bincount(buckets, minlength=32 * len(self.lengths)).astype(np.uint8) & 3
        )
        codes = (counts ^ counts >> 1).reshape(-1, 4)
        return (
            codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
        ).view(np.uint64)


def _group_by_edit_bound(
    batch: pa.RecordBatch, also: Sequence[int] = ()
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each combination of `any_order` and edit bound, with the indices of the rows that need keys for it."""
    group_columns = ["length", "tolerance", "reach", "any_order"]
    groups = {}
    for (length, tolerance, reach, any_order), row_indices in (
        batch.select(group_columns).to_pandas().groupby(group_columns).indices.items()
    ):
        for edits in _edit_bounds(int(length), int(tolerance), (int(reach), *also)):
            groups.setdefault((int(any_order), edits), []).append(row_indices)
    return ((*group_key, np.concatenate(parts)) for group_key, parts in groups.items())


def _build_list_array(
    num_rows: int, groups: Sequence[tuple[np.ndarray, np.ndarray]], dtype: type
) -> pa.ListArray:
    """Build a list array of length `num_rows` from pairs of row indices and a matrix of values for those rows."""
    parent_indices = np.concatenate(
        [
            np.empty(0, np.int64),
            *(rows.repeat(values.shape[1]) for rows, values in groups),
        ]
    )
    flat_values = np.concatenate(
        [np.empty(0, dtype), *(values.astype(dtype).ravel() for _, values in groups)]
    )
    offsets = np.append(
        0, np.bincount(parent_indices, minlength=num_rows).cumsum()
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, flat_values[parent_indices.argsort(kind="stable")]
    )


def _edit_bounds(
    length: int, tolerance: int, reaches: Sequence[int] = (UNBOUNDED_EDIT_DISTANCE,)
) -> set[int]:
    """Return the possible edit bounds across all lengths of the other string and all `reaches`."""
    return {
        edits
        for reach in reaches
        for other_length in range(max(1, length - MAX_EDITS), length + MAX_EDITS + 1)
        if abs(other_length - length)
        <= (edits := min(tolerance * (length + other_length) // 200, reach))
        <= MAX_EDITS
    }


def _symbol_classes(edits: int) -> np.ndarray:
    """Return the class of each symbol for this edit bound."""
    num_classes = edits + CLASSES_PER_KEY.get(edits, 2)
    cycle_position = np.arange(ALPHABET_SIZE) % (2 * num_classes)
    return np.minimum(cycle_position, 2 * num_classes - 1 - cycle_position)


def _key_symbol_masks(edits: int, first_class: int) -> np.ndarray:
    """Return a boolean mask of the symbols included in each key that starts with `first_class`."""
    classes = _symbol_classes(edits)
    num_classes = int(classes.max()) + 1
    subsets = combinations(range(first_class + 1, num_classes), num_classes - edits - 1)
    return (1 << classes[:, None]) & np.array(
        [sum(1 << class_id for class_id in (first_class, *rest)) for rest in subsets]
    ) != 0


def _symbols(codes: np.ndarray) -> np.ndarray:
    table = len(LETTERS_BY_FREQUENCY) + np.arange(256) % (
        ALPHABET_SIZE - len(LETTERS_BY_FREQUENCY)
    )
    table[[*map(ord, LETTERS_BY_FREQUENCY)]] = np.arange(len(LETTERS_BY_FREQUENCY))
    return table.astype(np.uint8)[np.where(codes < 128, codes, 128 + codes % 128)]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a cheap bijective hash to 64-bit integers."""
    mixed = values.astype(np.uint64) * HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))
