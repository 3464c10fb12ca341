"""Connected components over integer node ids, computed locally on each partition of a graph's edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from crossweave.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def stars(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Map each `node` of the edges `(a, b)` to its `centre`, the lowest node id in its connected component.

    Edges are processed in chunks of about `limit`, so a node gets one centre for each chunk it appears in.
    """
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        num_edges += batch.num_rows
        if num_edges >= limit:
            yield _star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _star_edges(np.hstack(buffer))


def _star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "centre": nodes[parent]})
