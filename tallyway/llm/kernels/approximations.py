"""Build and search a single page of a vector-approximation file (VA-file)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyway.llm.kernels import arrays

_BOUNDS_PER_BATCH = 1 << 21


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as zero-padded matrix rows, truncated to ``width``, beyond which the other operand is zero."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), max(sizes.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def build_page(table: pa.Table, cell_bits: int) -> pa.Table:
    """Pack vectors into a single row that stores both their quantised cells and their exact values.

    Each dimension is split into roughly equal-frequency cells, stored with their minimum and maximum values.
    """
    vectors = _to_matrix(table["vector"])
    cell_count = 1 << cell_bits
    cells = np.zeros(vectors.shape, np.uint8)
    lows, highs = np.zeros((2, vectors.shape[1], cell_count))
    for dimension, values in enumerate(np.ascontiguousarray(vectors.T)):
        sorted_values = np.sort(values)
        boundaries = sorted_values[np.arange(cell_count) * len(values) // cell_count]
        cells[:, dimension] = np.searchsorted(boundaries, values, "right") - 1
        lows[dimension] = boundaries
        highs[dimension] = sorted_values[
            np.append(np.searchsorted(sorted_values, boundaries[1:]), len(values)) - 1
        ]
    min_dtype = np.min_scalar_type(-np.abs(vectors).max() - 1)
    return pa.table(
        {
            "page": table["page"][:1],
            "ids": [table["id"].to_numpy()],
            "marks": [np.stack((lows, highs)).tobytes()],
            "cells": [cells.tobytes()],
            "exact": [vectors.astype(min_dtype).tobytes()],
        }
    )


class Page:
    """A page deserialised from the output of ``build_page``."""

    def __init__(self, row: pa.Table) -> None:
        self.ids = row["ids"][0].values.to_numpy()
        cells = np.frombuffer(row["cells"][0].as_buffer(), np.uint8).reshape(
            len(self.ids), -1
        )
        self.width = cells.shape[1]
        exact_buffer = row["exact"][0].as_buffer()
        self.exact = np.frombuffer(
            exact_buffer, f"<i{len(exact_buffer) // cells.size}"
        ).reshape(cells.shape)
        lows, highs = np.frombuffer(row["marks"][0].as_buffer()).reshape(
            2, self.width, -1
        )
        # Pad the radii by more than the worst-case accumulated rounding error in the bounds.
        tolerance = (
            np.maximum(np.abs(lows), np.abs(highs)) * (self.width + 4) * 2.0**-51
        )
        self.centres = ((lows + highs) / 2)[np.arange(self.width), cells]
        self.radii = ((highs - lows) / 2 + tolerance)[np.arange(self.width), cells]

    def bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield lower and upper bounds on every vector's score, computed from its cells."""
        for batch_slice in arrays.bounded_slices(
            np.full(len(queries), len(self.ids)), _BOUNDS_PER_BATCH
        ):
            batch = queries[batch_slice].astype(np.float64)
            midpoints = batch @ self.centres.T
            margins = np.abs(batch) @ self.radii.T
            yield from zip(midpoints - margins, midpoints + margins)

    def best(
        self, query: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` ids and scores, and the number of exact vectors read to confirm them.

        Candidates are read in descending order of score upper bound, i.e. ascending distance lower bound.
        """
        threshold = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
        candidates = np.flatnonzero((upper >= threshold) & (upper > -np.inf))
        candidates = candidates[np.argsort(-upper[candidates])]
        ids = self.ids[:0]
        scores = np.zeros(0, np.int64)
        n_read = 0
        while n_read < len(candidates) and (
            len(ids) < k or upper[candidates[n_read]] >= scores[-1]
        ):
            batch = candidates[n_read : n_read + max(k, n_read)]
            ids = np.append(ids, self.ids[batch])
            scores = np.append(scores, self.exact[batch] @ query)
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            n_read = n_read + len(batch)
        return ids, scores, n_read


def search_page(page_row: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` matches in one page, excluding vectors with the same id as the query."""
    results = []
    if len(page_row) and len(queries):
        page = Page(page_row)
        vectors = _to_matrix(queries["vector"], page.width)
        for query_id, query, (lower, upper) in zip(
            queries["id"].to_numpy(), vectors, page.bounds(vectors)
        ):
            self_matches = np.flatnonzero(page.ids == query_id)
            lower[self_matches] = upper[self_matches] = -np.inf
            results.append(page.best(query, lower, upper, k))
    query_indices = np.repeat(
        np.arange(len(results)), [len(ids) for ids, *_ in results]
    )
    ids, scores = (
        np.concatenate([np.zeros(0, np.int64), *(result[i] for result in results)])
        for i in (0, 1)
    )
    query_rows = queries.select(["number", "id"]).take(query_indices)
    return pa.table(
        {
            "number": query_rows["number"],
            "query_id": query_rows["id"],
            "id": ids,
            "score": scores,
        }
    )
