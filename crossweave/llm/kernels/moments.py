"""Weighted sums, scatter matrices and projections of the vectors in one partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from crossweave.functions.workers import register_pickle_by_value
from crossweave.llm.kernels.batches import to_list_array

register_pickle_by_value(__name__)


def weighted_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's `total` of `weight * vector` per dimension (`cell`). Integers are summed exactly."""
    for batch in batches:
        vectors = _to_matrix(batch)
        weights = batch["weight"].to_numpy()
        if vectors.dtype == np.float64:
            totals = pa.array(weights @ vectors)
        else:
            fits_int64 = (
                np.abs(vectors, dtype=np.float64).max() * weights.sum() < 2.0**62
            )
            totals = pa.array(
                (
                    weights @ (vectors if fits_int64 else vectors.astype(object))
                ).tolist(),
                pa.decimal128(38),
            )
        yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})


def centred_products(
    batches: Iterator[pa.RecordBatch], sums: list, weight: int
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of the partition's weighted scatter matrix, as a `total` per flat index (`cell`)."""
    scatter = None
    for batch in batches:
        centered = _center_vectors(_to_matrix(batch), sums, weight)
        batch_scatter = centered.T @ (centered * batch["weight"].to_numpy()[:, None])
        scatter = batch_scatter if scatter is None else scatter + batch_scatter
    if scatter is not None:
        flat_indices = np.ravel_multi_index(
            np.triu_indices(len(scatter)), scatter.shape
        )
        yield pa.record_batch(
            {"cell": flat_indices, "total": scatter.ravel()[flat_indices]}
        )


def project_batches(
    batches: Iterator[pa.RecordBatch], sums: list, weight: int, matrix: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Center each `vector`, project it with `matrix`, and append the original vector's squared `deviation`."""
    for batch in batches:
        vectors = _to_matrix(batch)
        centered = _center_vectors(vectors, sums, weight)
        projected = to_list_array(
            (centered @ matrix).ravel(), np.arange(len(vectors) + 1) * matrix.shape[1]
        )
        projected_batch = batch.drop_columns(["vector"]).append_column(
            "vector", projected
        )
        yield projected_batch.append_column(
            "deviation", _squared_deviations(vectors, centered, sums, weight)
        )


def project_lists(
    vectors: pa.Array, sums: list, weight: int, matrix: np.ndarray
) -> pa.Array:
    """Center `vectors` and project them with `matrix`, preserving nulls."""
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    if not is_valid.any():
        return pa.nulls(len(vectors), pa.list_(pa.float64()))
    projected = (
        _center_vectors(
            _to_matrix(pa.record_batch({"vector": vectors.drop_null()})), sums, weight
        )
        @ matrix
    )
    offsets = np.append(0, is_valid.cumsum() * matrix.shape[1]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, projected.ravel(), mask=pa.array(~is_valid)
    )


def _squared_deviations(
    vectors: np.ndarray, centered: np.ndarray, sums: list, weight: int
) -> pa.Array:
    """Return the squared norm of `weight * vector - sums`. Integer results are exact, or null on int64 overflow."""
    approximate = np.square(centered * weight).sum(axis=1)
    if vectors.dtype == np.float64:
        return pa.array(approximate)
    # Unsigned arithmetic wraps modulo 2**64, so intermediate overflow is harmless if the true result fits.
    scaled = vectors.view(np.uint64) * np.uint64(weight) - np.array(
        [total % 2**64 for total in sums], np.uint64
    )
    exact = (scaled * scaled).sum(axis=1).view(np.int64)
    return pa.array(exact, mask=(approximate > 1.5 * 2.0**63) | (exact < 0))


def _center_vectors(vectors: np.ndarray, sums: list, weight: int) -> np.ndarray:
    if vectors.dtype == np.float64:
        return vectors - np.divide(sums, weight)
    # Subtract the integer part of the mean first to avoid losing precision to a large common offset.
    quotient, remainder = np.array(
        [divmod(total, weight) for total in sums], np.float64
    ).T
    return (vectors - quotient) - remainder / weight


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch["vector"].flatten().to_numpy()
    return values.astype(
        np.int64 if values.dtype.kind == "i" else np.float64, copy=False
    ).reshape(batch.num_rows, -1)
