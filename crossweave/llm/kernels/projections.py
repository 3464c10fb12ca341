"""Random-hyperplane LSH sort keys, and sorted-neighbourhood comparison of vectors within one or two blocks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crossweave.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

KEY_BITS = 63
# Number of host rows compared against their windows in one matrix multiplication.
HOST_BATCH_SIZE = 128


def sort_keys(
    batches: Iterator[pa.RecordBatch], passes: range, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield an LSH key per vector and pass, packing the signs of the hyperplane projections into one integer."""
    bit_values = 1 << np.arange(KEY_BITS, dtype=np.int64)
    for batch in batches:
        for rows, unit_vectors in _group_by_dimension(batch):
            n_rows, dimension = unit_vectors.shape
            for pass_index in passes:
                constant_columns = {
                    "pass": np.full(n_rows, pass_index, np.int32),
                    "dimension": np.full(n_rows, dimension, np.int32),
                }
                keys = (
                    _project_onto_hyperplanes(unit_vectors, pass_index, seed) > 0
                ) @ bit_values
                yield pa.record_batch(
                    {
                        "node": rows["node"],
                        "digest": rows["digest"],
                        **constant_columns,
                        "key": keys,
                    }
                )


def compute_miss_probabilities(
    vectors: pa.Array, depths: pa.Array, passes: range, seed: int, threshold: float
) -> pa.Array:
    """Return, for each vector, the probability that a neighbour at the cosine `threshold` is missed in all `passes`.

    `depths` gives the number of leading hash bits that must match in each pass. The closer a vector is to a
    hyperplane, the likelier a neighbour is on the other side: a bit matches with probability equal to the
    normal CDF of the scaled distance.
    """
    miss_probs = np.ones(len(vectors))
    for rows, unit_vectors in _group_by_dimension(
        pa.record_batch(
            {"vector": vectors, "depths": depths, "at": range(len(miss_probs))}
        )
    ):
        for pass_index, depth in zip(
            passes, rows["depths"].flatten().to_numpy().reshape(len(unit_vectors), -1).T
        ):
            distances = (
                np.abs(_project_onto_hyperplanes(unit_vectors, pass_index, seed))[
                    :, ::-1
                ]
                * threshold
                / np.sqrt(1 - threshold**2)
            )
            match_probs = 0.5 + 0.5 * np.tanh(
                0.7979 * distances * (1 + 0.0447 * distances * distances)
            )
            miss_probs[rows["at"].to_numpy()] *= 1 - match_probs.prod(
                axis=1, where=np.arange(KEY_BITS) < depth[:, None]
            )
    return pa.array(miss_probs)


def find_cell_links(cell: pa.Table, threshold: float) -> pa.Table:
    """Return each linked `node` in a cell, with its count of `neighbours` and its connected component's `root`.

    A cell is either one block, or the host rows of one block paired with the guest rows of a later one. `ranks`
    and `reaches` hold one entry per pass so far, ending with the current pass. Two rows are a candidate pair in a
    pass if neither's rank exceeds the other's reach. They are linked if their cosine similarity is at least
    `threshold`, but only in the first pass that pairs them, so counts can be summed across cells.
    """
    results = [np.empty((3, 0), np.int64)]
    for rows, unit_vectors in _group_by_dimension(
        cell.sort_by("rank").combine_chunks().to_batches()[0]
    ):
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        n_rows = rows.num_rows
        neighbour_counts = np.zeros(n_rows, np.int64)
        roots = np.arange(n_rows)
        for src, dst in _iter_new_links(rows, unit_vectors, threshold):
            neighbour_counts += (
                np.bincount(src, copies[dst], n_rows)
                + np.bincount(dst, copies[src], n_rows)
            ).astype(np.int64)
            roots = _union_components(roots, src, dst)
        results.append(
            np.stack([nodes, neighbour_counts, nodes[roots]])[:, neighbour_counts > 0]
        )
    return pa.table(dict(zip(("node", "neighbours", "root"), np.hstack(results))))


def _iter_new_links(
    rows: pa.RecordBatch, unit_vectors: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (src, dst) row indices of links first found in this pass, `HOST_BATCH_SIZE` host rows at a time."""
    ranks, reaches = (
        np.ascontiguousarray(
            rows[name].flatten().to_numpy().reshape(rows.num_rows, -1).T
        )
        for name in ("ranks", "reaches")
    )
    n_hosts = rows["is_host"].true_count
    first_guest = rows["is_guest"].false_count
    window_ends = np.searchsorted(ranks[-1], reaches[-1], side="right")
    for start in range(0, n_hosts, HOST_BATCH_SIZE):
        stop = min(start + HOST_BATCH_SIZE, n_hosts)
        window_start = max(start, first_guest)
        src, dst = np.nonzero(
            unit_vectors[start:stop]
            @ unit_vectors[window_start : window_ends[stop - 1]].T
            >= threshold
        )
        src, dst = src + start, dst + window_start
        is_new = (src < dst) & (dst < window_ends[src])
        for rank, reach in zip(ranks[:-1], reaches[:-1]):
            if not is_new.any():
                break
            src, dst = src[is_new], dst[is_new]
            is_new = (rank[dst] > reach[src]) | (rank[src] > reach[dst])
        if is_new.any():
            yield src[is_new], dst[is_new]


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union the components linked by `src` and `dst`, and return the lowest row index in each row's component."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _project_onto_hyperplanes(
    unit_vectors: np.ndarray, pass_index: int, seed: int
) -> np.ndarray:
    """Return signed projections for one pass's hyperplanes. The last hyperplane gives the key's leading bit."""
    return unit_vectors @ np.random.default_rng([seed, pass_index]).standard_normal(
        (unit_vectors.shape[1], KEY_BITS)
    )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by vector dimension, and yield each group with its L2-normalized float64 vectors."""
    dimensions = pc.list_value_length(batch["vector"])
    for dimension in pc.unique(dimensions):
        rows = batch.filter(pc.equal(dimensions, dimension))
        vectors = (
            rows["vector"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(rows.num_rows, -1)
        )
        # Rescale first so that squaring very large or very small components cannot overflow or underflow the norm.
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
