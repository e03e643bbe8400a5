"""Task-local graph operations on bounded blocks of edges. ``graphs`` distributes them and merges the results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def local_roots(
    batches: Iterable[pa.RecordBatch], block_edges: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield (node, root) pairs, where nodes that are connected within one block of edges share a root.

    Any additional edge columns are summed by source node within each block.
    """
    block, edge_count = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, block_edges):
            block.append(batch.slice(offset, block_edges))
            edge_count += block[-1].num_rows
            if edge_count >= block_edges:
                yield _find_roots(pa.Table.from_batches(block), seed)
                block, edge_count = [], 0
    if block:
        yield _find_roots(pa.Table.from_batches(block), seed)


def _find_roots(edges: pa.Table, seed: int) -> pa.RecordBatch:
    endpoints = (
        pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    # Random node ids keep the number of union-find hooking passes logarithmic.
    node_ids = np.random.default_rng(seed).permutation(len(endpoints.dictionary))
    src, dst = node_ids[endpoints.indices.to_numpy()].reshape(2, -1)
    root = union_roots(np.arange(len(node_ids)), src, dst)
    stars = {
        "node": endpoints.dictionary,
        "root": endpoints.dictionary.take(np.argsort(node_ids)[root[node_ids]]),
    }
    for name in edges.drop_columns(["src", "dst"]).column_names:
        totals = np.zeros(len(node_ids), np.int64)
        np.add.at(totals, src, edges[name].to_numpy())
        stars[name] = totals[node_ids]
    return pa.record_batch(stars)


def union_roots(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the trees in ``root`` along the edges and return each node's root. May modify ``root`` in place."""
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root
