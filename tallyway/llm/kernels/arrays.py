"""Helpers for working with arrays and splitting a task's input into chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_TEXTS = 1 << 10
SPACE = 0x20
# Fibonacci hashing constant: 2^64 divided by the golden ratio, an odd number with well-distributed multiples.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def bounded_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized item gets its own slice."""
    prefix_sums = np.concatenate(([0], np.cumsum(weights, dtype=np.int64)))
    start = 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def chunk_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Chunk whole texts in order, up to ``CHUNK_TEXTS`` and ``CHUNK_BYTES``. An oversized text gets its own chunk."""
    weights = np.maximum(pc.binary_length(texts).to_numpy(), CHUNK_BYTES // CHUNK_TEXTS)
    return (
        texts[chunk_slice].to_pylist()
        for chunk_slice in bounded_slices(weights, CHUNK_BYTES)
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in the same batch."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch]).combine_chunks()
        last_group_start = run_starts(table[key].to_numpy())[-1]
        pending = table[last_group_start:].to_batches()
        if last_group_start:
            yield table[:last_group_start]
    if pending:
        yield pa.Table.from_batches(pending)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count into one array."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the eight-byte window at each offset of ``data`` as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def to_list_array(
    parent_indices: np.ndarray, values: pa.Array, list_count: int
) -> pa.ListArray:
    """Group values into one list per parent index. The values must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(list_count + 1)).astype(np.int32),
        values,
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class Words(NamedTuple):
    """Tokenised texts packed into one buffer, ``line``, with a single space on either side of each word.

    Word ``i`` lies between ``spaces[i]`` and ``spaces[i + 1]``. Text ``t`` contains the words from ``first[t]``
    up to, but excluding, ``first[t + 1]``.
    """

    line: bytes
    spaces: np.ndarray
    first: np.ndarray


def split_words(texts: list[bytes], separators: bytes) -> Words:
    """Lowercase ASCII letters and split on ``separators``, which must include the space character."""
    translation = bytes(
        SPACE if byte in separators else byte for byte in range(256)
    ).lower()
    data = np.frombuffer(b" ".join([b"", *texts, b""]).translate(translation), np.uint8)
    in_word = data != SPACE
    word_starts = np.flatnonzero(in_word[1:] > in_word[:-1])
    first_word_indices = np.searchsorted(
        word_starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    line = data[in_word | np.concatenate(([True], in_word[:-1]))]
    return Words(line.tobytes(), np.flatnonzero(line == SPACE), first_word_indices)
