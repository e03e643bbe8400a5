"""Find repeated substrings in a block of fragments using a suffix array and the Burrows-Wheeler transform.

The longest common prefix (LCP) array is computed in order of increasing length, by breadth-first backward
extension of suffix intervals (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search stops at the minimum
repeat length: adjacent suffixes that are still unresolved share at least that many bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyway.llm.kernels import arrays

# Two ranks and a position are packed into one sort key, which limits a block to 2^21 symbols.
_POSITION_BITS = 21
MAX_SYMBOLS = (1 << _POSITION_BITS) - 1
_BLOCK_SYMBOLS = 1 << 18


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Suffixes with a unique rank are skipped in later rounds."""
    size = len(symbols)
    bits = (int(symbols.max()) + 1).bit_length()
    if size > MAX_SYMBOLS:
        raise ValueError(f"a block holds at most {MAX_SYMBOLS} symbols")
    prefix_length = 2 * _POSITION_BITS // bits
    padded = np.append(symbols + 1, np.zeros(prefix_length, symbols.dtype))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits
        keys |= padded[offset : offset + size]
    rows = positions = np.arange(size)
    suffixes = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    while len(rows):
        sorted_keys = np.sort(keys << _POSITION_BITS | positions)
        positions = sorted_keys & MAX_SYMBOLS
        keys = sorted_keys >> _POSITION_BITS
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        ranks = np.maximum.accumulate(rows * is_boundary[:-1]) + 1
        suffixes[rows], rank[positions] = positions, ranks
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, positions = rows[tied], positions[tied]
        keys = ranks[tied] << _POSITION_BITS | rank.take(
            positions + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffixes


class BurrowsWheelerTransform:
    """The symbol preceding each sorted suffix, as a wavelet matrix. Symbol 0 terminates a fragment and never matches.

    The levels partition by the least significant bit first, so the last level leaves the rows stably sorted by
    symbol. A row's final position is therefore the row of the suffix that is one symbol longer (the LF mapping).
    """

    def __init__(self, bwt: np.ndarray) -> None:
        self.counts = np.bincount(bwt)
        self.run_of = np.cumsum(np.diff(bwt, prepend=bwt[0]) != 0, dtype=np.int32)
        self.longer = np.empty(len(bwt), np.int32)
        self.longer[np.argsort(bwt, kind="stable")] = np.arange(
            len(bwt), dtype=np.int32
        )
        self.levels = []
        for bit in range((len(self.counts) - 1).bit_length()):
            ones = bwt & 1 << bit > 0
            ones_before = np.zeros(len(ones) + 1, np.int32)
            np.cumsum(ones, dtype=np.int32, out=ones_before[1:])
            self.levels.append(ones_before)
            bwt = np.concatenate((bwt.compress(~ones), bwt.compress(ones)))

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix intervals of all one-symbol backward extensions of the given intervals."""
        is_uniform = self.run_of.take(starts) == self.run_of.take(ends - 1)
        uniform = np.flatnonzero(is_uniform)
        mixed = np.flatnonzero(~is_uniform)
        mapped_starts = self.longer.take(starts[uniform])
        sizes = (ends - starts)[uniform]
        starts, ends = starts[mixed], ends[mixed]
        for ones_before in self.levels if len(mixed) else ():
            zero_count = len(self.longer) - ones_before[-1]
            start_ranks = ones_before.take(starts)
            end_ranks = ones_before.take(ends)
            starts = np.concatenate((starts - start_ranks, zero_count + start_ranks))
            ends = np.concatenate((ends - end_ranks, zero_count + end_ranks))
            non_empty = np.flatnonzero(starts < ends)
            starts, ends = starts[non_empty], ends[non_empty]
        starts = np.concatenate((starts, mapped_starts))
        ends = np.concatenate((ends, mapped_starts + sizes))
        in_fragment = ends > self.counts[0]
        return starts[in_fragment], ends[in_fragment]

    def common_prefixes(self, limit: int) -> np.ndarray:
        """Return the LCP array capped at ``limit``, with one entry per row boundary, including both ends."""
        boundaries = np.union1d(
            np.arange(self.counts[0]), np.cumsum(self.counts)
        ).astype(np.int32)
        lcp = np.full(len(self.longer) + 1, limit, np.min_scalar_type(limit))
        lcp[boundaries] = 0
        starts, ends = boundaries[:-1], boundaries[1:]
        for length in range(1, limit):
            if not len(starts):
                break
            starts, ends = self.extend(starts, ends)
            unresolved = np.flatnonzero(lcp.take(ends) == limit)
            starts = starts[unresolved]
            ends = ends[unresolved]
            lcp[ends] = length
        return lcp


def _find_block_repeats(block: pa.Table, length: int) -> pa.Table:
    fragments = block["bytes"].to_pylist()
    sizes = np.array([len(fragment) + 1 for fragment in fragments])
    offsets = arrays.sizes_to_offsets(sizes)
    data = np.frombuffer(b" ".join([*fragments, b""]), np.uint8)
    symbols = np.cumsum(np.bincount(data) > 0, dtype=np.uint16).take(data)
    symbols[offsets[1:] - 1] = 0
    suffixes = suffix_array(symbols)
    shares_prefix = (
        BurrowsWheelerTransform(symbols[suffixes - 1]).common_prefixes(length) == length
    )
    is_repeat = np.zeros(len(symbols), bool)
    is_repeat[suffixes[shares_prefix[:-1] | shares_prefix[1:]]] = True
    # A deduplicated fragment with multiple copies matches itself, so all of its windows are repeats.
    is_repeat[
        arrays.concat_ranges(
            offsets[:-1], (sizes - length) * (block["copies"].to_numpy() > 1)
        )
    ] = True
    starts, ends = np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    fragment_ids = np.searchsorted(offsets, starts, "right") - 1
    first = (starts - offsets[fragment_ids]).astype(np.int32)
    last = (ends - 1 - offsets[fragment_ids]).astype(np.int32)
    return pa.table(
        {
            "digest": block["digest"].take(fragment_ids),
            "start": first,
            "end": last + length,
        }
    )


def find_repeats(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the fragment spans covered by repeated ``length``-byte substrings. Batches must be sorted by anchor."""
    for table in arrays.rebatch_by_key(batches, "anchor"):
        offsets = arrays.run_starts(table["anchor"].to_numpy())
        group_sizes = np.add.reduceat(
            pc.binary_length(table["bytes"]).to_numpy() + 1, offsets
        )
        offsets = np.append(offsets, len(table))
        for groups in arrays.bounded_slices(group_sizes, _BLOCK_SYMBOLS):
            yield from _find_block_repeats(
                table[offsets[groups.start] : offsets[groups.stop]], length
            ).to_batches()
