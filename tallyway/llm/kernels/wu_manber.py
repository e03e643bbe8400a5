"""Wu-Manber multi-pattern search for word windows from benchmark items.

Texts and windows are normalized to words delimited by single spaces, so a byte match is a whole-word match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyway.llm.kernels import arrays

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LANE_BYTES = 512
_PAIRS_PER_BATCH = 1 << 20
# Lower bounds of the pattern length classes. The shortest pattern caps every shift, so each class has its own tables.
_LENGTH_CLASSES = (0, 8, 16, 32)


def _block_hash(data_u64: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash the block of ``size`` bytes (at most 16) at each start offset."""
    value = (
        data_u64[starts] << 8 * (8 - size)
        if size <= 8
        else data_u64[starts] * arrays.HASH_MULTIPLIER + data_u64[starts + size - 8]
    )
    return (value ^ value >> 32) * arrays.HASH_MULTIPLIER


class _SearchTables:
    """Shift table and suffix buckets for a set of patterns, built from their last ``span`` bytes."""

    def __init__(
        self,
        data_u64: np.ndarray,
        patterns: np.ndarray,
        ends: np.ndarray,
        min_length: int,
    ) -> None:
        self.span = min(min_length, 255)
        self.block = min(16, self.span // 2 + 1)
        max_shift = self.span - self.block + 1
        slot_bits = max(
            20, min(len(data_u64), len(patterns) * max_shift).bit_length() + 1
        )
        self.unused_bits = 64 - slot_bits
        self.shifts = np.full(1 << slot_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(data_u64, ends - shift)] = shift
        keys = self._bucket_keys(data_u64, ends)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.patterns = patterns[order]

    def _slots(self, data_u64: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            _block_hash(data_u64, ends - self.block, self.block) >> self.unused_bits
        ).view(np.int64)

    def _bucket_keys(self, data_u64: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Combine the suffix and prefix block hashes. The prefix reduces collisions on common suffixes."""
        suffix, prefix = (
            _block_hash(data_u64, ends - offset, self.block) >> 32
            for offset in (self.block, self.span)
        )
        return suffix << 32 | prefix

    def stops(self, data_u64: np.ndarray) -> np.ndarray:
        """Return the offsets where a pattern may end. The scan is vectorized across fixed-size lanes of the text."""
        ends = np.arange(self.span, len(data_u64) + 1, _LANE_BYTES)
        limits = np.minimum(ends + _LANE_BYTES, len(data_u64) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self.shifts[self._slots(data_u64, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            active = ends < limits
            ends, limits = ends[active], limits[active]
        return np.concatenate(candidate_ends)

    def candidates(
        self, data_u64: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each candidate end offset with every pattern in its bucket, yielding batches of bounded size."""
        ends = self.stops(data_u64)
        keys = self._bucket_keys(data_u64, ends)
        bucket_starts = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        for batch in arrays.bounded_slices(sizes, _PAIRS_PER_BATCH):
            yield np.repeat(ends[batch], sizes[batch]), self.patterns[
                arrays.concat_ranges(bucket_starts[batch], sizes[batch])
            ]


def _substrings_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Compare pairs of substrings eight bytes at a time. A negative left start offset never matches."""
    equal = left_starts >= 0
    pending, offset = np.flatnonzero(equal), 0
    while len(pending):
        remaining = sizes[pending] - offset
        difference = (
            left[left_starts[pending] + offset] ^ right[right_starts[pending] + offset]
        )
        equal[pending] = (
            difference << (8 * np.maximum(8 - remaining, 0)).astype(np.uint64) == 0
        )
        pending = pending[equal[pending] & (remaining > 8)]
        offset = offset + 8
    return equal


class WindowSearch:
    """Search index over the distinct word windows of benchmark items."""

    def __init__(
        self, item_ids: list[str | None], texts: list[bytes], window_words: int
    ) -> None:
        self.line, spaces, word_offsets = arrays.split_words(texts, SEPARATORS)
        words_per_item = np.diff(word_offsets)
        window_counts = np.maximum(
            words_per_item - window_words + 1, words_per_item > 0
        )
        first_words = arrays.concat_ranges(word_offsets[:-1], window_counts)
        words_per_window = np.repeat(
            np.minimum(words_per_item, window_words), window_counts
        )
        starts = spaces[first_words]
        ends = spaces[first_words + words_per_window] + 1
        windows = pa.array(
            (self.line[start:end] for start, end in zip(starts, ends)),
            pa.large_binary(),
            size=len(starts),
        )
        window_patterns = (
            windows.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        distinct = np.unique(window_patterns, return_index=True)[1]
        self.starts = starts[distinct]
        self.sizes = (ends - starts)[distinct]
        self.words = words_per_window[distinct]

        self.names = sorted({item_id for item_id in item_ids if item_id is not None})
        index_by_id = {item_id: i for i, item_id in enumerate(self.names)}
        window_items = np.repeat(
            np.array([index_by_id.get(item_id, -1) for item_id in item_ids], np.int64),
            window_counts,
        )
        self.pattern_items = np.unique(
            (window_patterns << 32 | window_items)[window_items >= 0]
        )

        data_u64 = arrays.sliding_uint64(self.line)
        length_classes = np.digitize(self.sizes, _LENGTH_CLASSES)
        pattern_groups = (
            np.flatnonzero(length_classes == length_class)
            for length_class in np.unique(length_classes)
        )
        self.tables = [
            _SearchTables(
                data_u64, group, ends[distinct[group]], int(self.sizes[group].min())
            )
            for group in pattern_groups
        ]

    def _occurrences(self, data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        text_u64 = arrays.sliding_uint64(data)
        patterns_u64 = arrays.sliding_uint64(self.line)
        for tables in self.tables:
            for ends, patterns in tables.candidates(text_u64):
                starts = ends - self.sizes[patterns]
                is_match = _substrings_equal(
                    text_u64,
                    starts,
                    patterns_u64,
                    self.starts[patterns],
                    self.sizes[patterns],
                )
                yield starts[is_match], patterns[is_match]

    def _items(self, text_indices: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        """Map (text, pattern) pairs to (text, item) pairs, each packed into one integer."""
        text_indices, patterns = np.divmod(
            np.unique(text_indices << 32 | patterns), 1 << 32
        )
        starts, ends = np.searchsorted(
            self.pattern_items, [patterns << 32, patterns + 1 << 32]
        )
        items = (
            self.pattern_items[arrays.concat_ranges(starts, ends - starts)] & 0xFFFFFFFF
        )
        return np.repeat(text_indices, ends - starts) << 32 | items

    def scan(self, texts: list[bytes]) -> pa.StructArray:
        """Return each text's word count, the word spans covered by matching windows, and the matched item ids."""
        data, spaces, word_offsets = arrays.split_words(texts, SEPARATORS)
        # Pad each text with one unused position so that spans cannot merge across texts.
        padded_offsets = word_offsets + np.arange(len(word_offsets))
        coverage_deltas = np.zeros(padded_offsets[-1], np.int32)
        text_items = [np.zeros(0, np.int64)]
        for starts, patterns in self._occurrences(data):
            first_words = np.searchsorted(spaces, starts)
            text_indices = np.searchsorted(word_offsets, first_words, "right") - 1
            in_bounds = (
                first_words + self.words[patterns] <= word_offsets[text_indices + 1]
            )
            first_words = first_words[in_bounds]
            text_indices = text_indices[in_bounds]
            patterns = patterns[in_bounds]
            np.add.at(coverage_deltas, first_words + text_indices, 1)
            np.add.at(
                coverage_deltas, first_words + text_indices + self.words[patterns], -1
            )
            text_items.append(self._items(text_indices, patterns))
        span_starts, span_ends = (
            np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
            .reshape(-1, 2)
            .T
        )
        span_text_indices = np.searchsorted(padded_offsets, span_starts, "right") - 1
        spans = arrays.to_struct_array(
            start=span_starts - padded_offsets[span_text_indices],
            end=span_ends - padded_offsets[span_text_indices],
        )
        item_text_indices, items = np.divmod(
            np.unique(np.concatenate(text_items)), 1 << 32
        )
        item_ids = pa.array([self.names[item] for item in items], pa.string())
        return arrays.to_struct_array(
            n_words=np.diff(word_offsets),
            hit_spans=arrays.to_list_array(span_text_indices, spans, len(texts)),
            item_ids=arrays.to_list_array(item_text_indices, item_ids, len(texts)),
        )
