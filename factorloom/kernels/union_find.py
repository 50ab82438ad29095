"""Partition-local union-find that contracts edges to reduce the number of passes over the full graph."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node ``0 .. n_nodes - 1``."""
    parent = np.arange(n_nodes)
    while (unmerged := parent[src] != parent[dst]).any():
        roots = parent[src[unmerged]], parent[dst[unmerged]]
        src, dst = np.minimum(*roots), np.maximum(*roots)
        np.minimum.at(parent, dst, src)
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def contract_edges(
    batches: Iterable[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``(node, parent)`` edges with edges to the smallest known node in each component.

    Connectivity is preserved. To bound memory, the buffer is flushed once it exceeds ``max_edges`` edges.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > max_edges:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pa.concat_arrays(edges.columns).unique().sort()
    parent = find_component_roots(
        len(nodes),
        *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns),
    )
    leaves = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(leaves), "parent": nodes.take(parent[leaves])}
    )
