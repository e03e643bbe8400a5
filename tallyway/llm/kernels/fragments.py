"""Split texts into overlapping fragments so that identical byte windows fall in fragments with the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-size substrings, which depends only on the
window's content. Adjacent windows usually share an anchor, and a fragment is the text spanned by such a run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from tallyway.llm.kernels import arrays

_SECTION_BYTES = 1 << 15


def _select_anchors(data: bytes, length: int, choices: int) -> np.ndarray:
    """Return the anchor of every ``length``-byte window: the minimum hash of its ``choices`` substrings."""
    substring_size = length - choices + 1
    hashed_bytes = min(substring_size, 8)
    hashes = arrays.sliding_uint64(data)[: len(data) - hashed_bytes + 1] << 8 * (
        8 - hashed_bytes
    )
    hashes = (hashes ^ hashes >> 32) * arrays.HASH_MULTIPLIER
    while hashed_bytes < substring_size:
        step = min(hashed_bytes, substring_size - hashed_bytes)
        left = hashes[:-step]
        hashes = ((left ^ left >> 29) + hashes[step:]) * arrays.HASH_MULTIPLIER
        hashed_bytes += step
    num_compared = 1
    while num_compared < choices:
        step = min(num_compared, choices - num_compared)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_compared += step
    return hashes.view(np.int64)


def cut(texts: list[bytes], length: int, choices: int) -> pa.ListArray:
    """Split each text into fragments with a ``start``, ``size``, ``anchor`` and 128-bit content ``digest``.

    Every ``length``-byte window belongs to exactly one fragment, which holds at most ``choices`` windows.
    A fragment can hold duplicate windows only if it is ``periodic``, meaning that the bytes shared by all
    its windows recur within it.
    """
    data = b"".join(texts)
    offsets = arrays.sizes_to_offsets([len(text) for text in texts])
    run_starts, anchors = [offsets[:0]], [offsets[:0]]
    for section_start in range(0, len(data) - length + 1, _SECTION_BYTES):
        section_anchors = _select_anchors(
            data[section_start : section_start + _SECTION_BYTES + length - 1],
            length,
            choices,
        )
        text_starts = (
            offsets[
                (offsets >= section_start)
                & (offsets < section_start + len(section_anchors))
            ]
            - section_start
        )
        boundaries = np.union1d(arrays.run_starts(section_anchors), text_starts)
        run_starts.append(boundaries + section_start)
        anchors.append(section_anchors[boundaries])
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    text_indices = np.searchsorted(offsets, run_starts, "right") - 1
    run_ends = np.minimum(
        np.append(run_starts, len(data))[1:], offsets[text_indices + 1] - length + 1
    )

    # Periodic text can keep the same anchor indefinitely, so split long runs further.
    fragment_counts = -(-np.maximum(run_ends - run_starts, 0) // choices)
    starts = (
        np.repeat(run_starts, fragment_counts)
        + arrays.concat_ranges(0, fragment_counts) * choices
    )
    ends = (
        np.minimum(starts + choices, np.repeat(run_ends, fragment_counts)) + length - 1
    )
    text_indices = np.repeat(text_indices, fragment_counts)
    spans = list(zip(starts.tolist(), ends.tolist()))
    digests = [xxh3_128_digest(data[start:end]) for start, end in spans]
    periodic = [
        data[end - length : start + length] in data[end - length + 1 : end]
        for start, end in spans
    ]
    fragments = arrays.to_struct_array(
        start=starts - offsets[text_indices],
        size=ends - starts,
        anchor=np.repeat(anchors, fragment_counts),
        digest=pa.array(digests, pa.binary()),
        periodic=pa.array(periodic, pa.bool_()),
    )
    return arrays.to_list_array(text_indices, fragments, len(texts))
