"""Vectorized longest common subsequence (LCS) ratios, the only part of scoring with no Spark built-in."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

from crossweave.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Minimum length at which full-string comparisons use the bit-parallel algorithm (64 characters at a time).
BIT_VECTOR_LENGTH = 80
# Approximate maximum number of characters per side in one batch.
BATCH_CHARACTERS = 1 << 21


def compute_lcs_ratios(
    first: np.ndarray, second: np.ndarray, windowed: np.ndarray
) -> np.ndarray:
    """Return `200 * LCS length / sum of lengths` for each pair, rounded half to even.

    A `windowed` pair gets the best ratio between its shorter text (the first on ties) and any
    equal-length window of the other, including windows truncated at its end. Empty texts score 0.
    """
    lengths = np.array([[*map(len, first)], [*map(len, second)]], dtype=np.int64)
    swap = lengths[1] < lengths[0]
    shorter = np.where(swap, second, first)
    longer = np.where(swap, first, second)
    m, n = np.sort(lengths, axis=0)

    result = np.zeros(len(first))
    non_empty = np.flatnonzero(m > 0)
    group_keys = [
        (~windowed & (m >= BIT_VECTOR_LENGTH))[non_empty],
        _length_bucket(m[non_empty]),
        _length_bucket(n[non_empty]),
    ]
    for (use_bit_parallel, *_), group in pd.Series(non_empty).groupby(group_keys):
        batch_size = max(1, BATCH_CHARACTERS // n[group].max())
        for batch in np.split(
            group.to_numpy(), range(batch_size, len(group), batch_size)
        ):
            if use_bit_parallel:
                result[batch] = (
                    200
                    * _bit_parallel_lcs_lengths(shorter[batch], longer[batch])
                    / (m[batch] + n[batch])
                )
                continue
            origins = _comb_seaweeds(shorter[batch], longer[batch])
            full_ratios = 200 * (origins < 0).sum(axis=0) / (m[batch] + n[batch])
            result[batch] = np.where(
                windowed[batch],
                _best_window_ratios(origins, m[batch], n[batch]),
                full_ratios,
            )
    return np.rint(result).astype(np.int32)


def _length_bucket(lengths: np.ndarray) -> np.ndarray:
    return np.ceil(2 * np.log2(np.maximum(lengths, 8)))


def _to_code_point_matrix(texts: np.ndarray) -> np.ndarray:
    """Return a zero-padded matrix of code points with one column per text."""
    return np.ascontiguousarray(
        texts.astype(str).view(np.int32).reshape(len(texts), -1).T
    )


def _comb_seaweeds(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Run seaweed combing (Tiskin, "Semi-local string comparison", 2008), one antidiagonal at a time.

    Strands enter the alignment grid from the left and the top, turn at matches, and cross each
    other at most once. Returns, for each position in the longer text, the start position of the
    strand that ends there. Negative values denote the left edge.
    """
    rows = _to_code_point_matrix(shorter)[::-1]
    columns = _to_code_point_matrix(longer)
    rows = np.where(rows == 0, -1, rows)
    height, width = len(rows), len(columns)
    strands = np.repeat(
        np.arange(-height, width, dtype=np.int32)[:, None], len(shorter), axis=1
    )
    horizontal = strands[:height]
    vertical = strands[height:]
    for diagonal in range(height + width - 1):
        col_slice = slice(max(0, diagonal - height + 1), min(width, diagonal + 1))
        row_slice = slice(
            col_slice.start + height - 1 - diagonal,
            col_slice.stop + height - 1 - diagonal,
        )
        delta = vertical[col_slice] - horizontal[row_slice]
        delta *= (rows[row_slice] == columns[col_slice]) | (delta < 0)
        horizontal[row_slice] += delta
        vertical[col_slice] -= delta
    return vertical


def _best_window_ratios(
    origins: np.ndarray, m: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Return the best window ratio for each pair.

    A position adds one to the LCS length of each window that covers it and starts after its strand's origin.
    """
    width, num_pairs = origins.shape
    position = np.arange(width)[:, None]
    first_window = np.maximum(np.maximum(origins, position - m) + 1, 0)
    start_counts = np.bincount(
        (first_window * num_pairs + np.arange(num_pairs)).ravel(),
        minlength=(width + 1) * num_pairs,
    )
    lcs_lengths = (
        start_counts.reshape(width + 1, num_pairs)[:width].cumsum(axis=0) - position
    )
    return (200 * lcs_lengths / (m + np.clip(n - position, 0, m))).max(axis=0)


def _bit_parallel_lcs_lengths(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Compute LCS lengths with bit vectors (Hyyrö, "Bit-parallel LCS-length computation revisited", 2004).

    Each machine word of the longer text lags one character behind the previous word, whose carry it needs.
    This lets a single step advance all words of all pairs.
    """
    rows = _to_code_point_matrix(shorter)
    columns = _to_code_point_matrix(longer)
    pair_offsets = np.arange(len(shorter)) << 21
    positions = np.arange(len(columns), dtype=np.uint64)[:, None]
    char_keys, char_indices = np.unique(columns + pair_offsets, return_inverse=True)
    num_words = -(-len(columns) // 64)
    missing_index = len(char_keys)
    masks = np.zeros((missing_index + 1, num_words), np.uint64)
    bits = (columns > 0).astype(np.uint64) << positions % 64
    np.bitwise_or.at(
        masks, (char_indices.reshape(columns.shape), positions // 64), bits
    )
    mask_indices = np.searchsorted(char_keys, rows + pair_offsets)
    mask_indices[np.append(char_keys, -1)[mask_indices] != rows + pair_offsets] = (
        missing_index
    )
    mask_indices = np.pad(
        mask_indices,
        ((num_words - 1, num_words - 1), (0, 0)),
        constant_values=missing_index,
    )

    carry = np.zeros((num_words, len(shorter)), np.uint64)
    word_indices = np.arange(num_words)[:, None]
    unmatched = ~carry
    for step in range(len(rows) + num_words - 1):
        matches = masks[mask_indices[step : step + num_words][::-1], word_indices]
        partial_sum = unmatched + (unmatched & matches)
        total = partial_sum + carry
        carry[1:] = ((partial_sum < unmatched) | (total < partial_sum))[:-1]
        unmatched = total | unmatched & ~matches
    return np.bitwise_count(~unmatched).sum(axis=0, dtype=np.int64)


def _ratio_batch(first: pd.Series, second: pd.Series, windowed: pd.Series) -> pd.Series:
    return pd.Series(
        compute_lcs_ratios(
            first.to_numpy(object), second.to_numpy(object), windowed.to_numpy(bool)
        )
    )


# Marked nondeterministic only to stop the optimizer from evaluating the UDF a second time inside a filter.
text_ratio = pandas_udf(_ratio_batch, IntegerType()).asNondeterministic()
