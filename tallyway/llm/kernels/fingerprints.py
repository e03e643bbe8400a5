"""Compute SimHash fingerprints and compare candidates that share a bucket key."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from tallyway.llm.kernels import arrays
from tallyway.operators.graph_blocks import union_roots

WHITESPACE = b" \t\n\v\f\r"
SEED = 42

_SHINGLES_PER_BATCH = 1 << 18
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def simhash(texts: list[bytes], shingle_words: int) -> pa.Array:
    """Return each text's 64-bit SimHash. A bit is set if it is set in more than half of the shingle hashes."""
    data, spaces, word_offsets = arrays.split_words(texts, WHITESPACE)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_words = arrays.concat_ranges(word_offsets[:-1], shingle_counts)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    bit_counts = np.zeros((len(texts), 8, 8))
    for offset in range(0, len(first_words), _SHINGLES_PER_BATCH):
        first_word = first_words[offset : offset + _SHINGLES_PER_BATCH]
        text_idx = text_indices[offset : offset + _SHINGLES_PER_BATCH]
        starts, ends = (
            spaces[first_word] + 1,
            spaces[np.minimum(first_word + shingle_words, word_offsets[text_idx + 1])],
        )
        hashes = [
            xxh64_intdigest(data[start:end], SEED)
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        bin_offsets = text_idx * 256
        for byte_idx, values in enumerate(
            np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
        ):
            bit_counts[:, byte_idx] += (
                np.bincount(bin_offsets + values, minlength=256 * len(texts)).reshape(
                    -1, 256
                )
                @ _BYTE_TO_BITS
            )
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def spanning_links(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Link fingerprints that share a ``key`` and differ in at most ``max_distance`` bits.

    Batches must be sorted by key. Matches are merged incrementally with union-find, so the output preserves
    connectivity with at most one edge (``src``, ``dst``) per fingerprint.
    """
    for batch in arrays.rebatch_by_key(batches, "key"):
        keys = batch["key"].to_numpy()
        sizes = np.diff(arrays.run_starts(keys), append=len(keys))
        fingerprints = batch["fingerprint"].to_numpy()[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        remaining_in_bucket = np.repeat(sizes - 1, sizes) - arrays.concat_ranges(
            0, sizes
        )
        distinct, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(distinct))
        indices = np.arange(len(fingerprints))
        bits = fingerprints.view(np.uint64)
        for step in count(1):
            indices = indices[remaining_in_bucket[indices] >= step]
            if not len(indices):
                break
            matches = indices[
                np.bitwise_count(bits[indices] ^ bits[indices + step]) <= max_distance
            ]
            roots = union_roots(roots, nodes[matches], nodes[matches + step])
        has_parent = roots != np.arange(len(roots))
        if has_parent.any():
            yield pa.record_batch(
                {"src": distinct[roots[has_parent]], "dst": distinct[has_parent]}
            )
