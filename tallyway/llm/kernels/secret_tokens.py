"""Tokenization and feature extraction for the CRF secret tagger, plus the regex patterns it supplements."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyway.llm.kernels import arrays, chain

# Maps each secret kind to its regex and the minimum length of its last capture group.
PATTERNS = {
    "assign": (
        rb"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (rb"(AKIA[A-Z0-9]+)", 18),
    "hex": (rb"([0-9a-f]{16,})", 16),
}
TAGGED = "tagged"
KINDS = (*PATTERNS, TAGGED)

_MIN_TAGGED_LENGTH = 8
_SLOT_BITS = 16
# Sentinel tokens use a byte that never occurs in UTF-8 and stop features from crossing text boundaries.
_SENTINEL_BYTE = 0xFF
_SENTINEL = b" \xff \xff \xff "

_HEX_LOWER, _LOWER, _HEX_UPPER, _UPPER, _DIGIT, _WIDE, _MARK = (
    1 << bit for bit in range(7)
)
_CLASS_PATTERNS = (
    rb"[a-f]",
    rb"[g-z]",
    rb"[A-F]",
    rb"[G-Z]",
    rb"[0-9]",
    rb"[\x80-\xff]",
    rb"[!-~]",
)
_CLASSES = bytes(
    next(
        (
            1 << bit
            for bit, pattern in enumerate(_CLASS_PATTERNS)
            if re.match(pattern, bytes([byte]))
        ),
        0,
    )
    for byte in range(256)
)
_CASES = _CLASSES.translate(
    bytes.maketrans(bytes([_HEX_LOWER, _HEX_UPPER]), bytes([_LOWER, _UPPER]))
)
_RUNS = _CASES.translate(
    bytes.maketrans(bytes([_UPPER, _DIGIT]), bytes([_LOWER, _LOWER]))
)
_LENGTH_BUCKETS = np.digitize(np.arange(64), (2, 4, 8, 12, 16, 24, 36))
_SWITCH_BUCKETS = np.digitize(np.arange(64), (1, 2, 3, 5, 8, 12, 20))


class TokenizedTexts(NamedTuple):
    """Tokens of concatenated texts, with token byte offsets and the start offset of each text."""

    tokens: chain.TokenSequences
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def tokenize_texts(texts: list[bytes]) -> TokenizedTexts:
    """Split texts into ASCII alphanumeric runs, non-ASCII runs and single punctuation marks, and extract features."""
    data = _SENTINEL.join([b"", *texts, b""])
    text_starts = arrays.sizes_to_offsets(
        [len(text) + len(_SENTINEL) for text in texts]
    ) + len(_SENTINEL)
    classes, cases, runs = (
        np.frombuffer(data.translate(table), np.uint8)
        for table in (_CLASSES, _CASES, _RUNS)
    )
    is_boundary = (runs[1:] != runs[:-1]) | (runs[1:] == _MARK)
    starts = np.flatnonzero(is_boundary & (runs[1:] > 0)) + 1
    ends = np.flatnonzero(is_boundary & (runs[:-1] > 0)) + 1
    sizes = ends - starts
    class_mask = np.bitwise_or.reduceat(classes, starts)
    switch_positions = np.flatnonzero((cases[1:] != cases[:-1]) > is_boundary)
    switch_counts = np.bincount(
        np.searchsorted(ends, switch_positions), minlength=len(starts)
    )
    shape = _token_shape(class_mask, sizes, switch_counts)

    # A field is a whitespace-delimited run of tokens, such as a key containing dashes.
    follows_space = starts != np.roll(ends, 1)
    field_starts = np.flatnonzero(follows_space)
    field_indices = np.cumsum(follows_space) - 1
    field_stats = (
        np.bitwise_or.reduceat(class_mask, field_starts),
        np.add.reduceat(sizes, field_starts),
        np.add.reduceat(switch_counts, field_starts),
    )

    prefix = arrays.sliding_uint64(data.lower())[starts] << (
        64 - 8 * np.minimum(sizes, 8)
    ).view(np.uint64)
    prefix_hash = (
        (prefix ^ prefix >> 32) * arrays.HASH_MULTIPLIER >> 65 - _SLOT_BITS
    ).view(np.int64)
    token_feature = prefix_hash << 1 | follows_space
    is_word = class_mask != _MARK
    word_hashes = prefix_hash[is_word]
    words_before = np.cumsum(is_word) - is_word
    tokens_per_text = np.diff(np.searchsorted(starts, text_starts[1:]), prepend=0)

    features = [
        shape << 1 | follows_space,
        np.roll(shape, 1) << 1 | follows_space,
        np.roll(shape << 1 | follows_space, -1),
        _token_shape(*field_stats)[field_indices],
        token_feature,
        np.roll(prefix_hash, 1) << 1 | follows_space,
        np.roll(token_feature, -1),
        *(word_hashes[words_before - lag] for lag in (1, 2, 3)),
        np.repeat([_file_type_flags(text) for text in texts], tokens_per_text) << 7
        | class_mask,
        shape & 63,
        class_mask.astype(np.int64),
    ]
    slots = [feature + (i << _SLOT_BITS) for i, feature in enumerate(features)]
    return TokenizedTexts(
        chain.TokenSequences(
            slots, np.frombuffer(data, np.uint8)[starts] == _SENTINEL_BYTE
        ),
        starts,
        ends,
        text_starts,
    )


def _token_shape(
    class_mask: np.ndarray, sizes: np.ndarray, switch_counts: np.ndarray
) -> np.ndarray:
    """Bit-pack the character classes, bucketed length and bucketed count of lower/upper/digit transitions."""
    length_bucket = _LENGTH_BUCKETS.take(sizes, mode="clip")
    switch_bucket = _SWITCH_BUCKETS.take(switch_counts, mode="clip")
    return class_mask.astype(np.int64) << 6 | length_bucket << 3 | switch_bucket


def _file_type_flags(text: bytes) -> int:
    """Return three bit flags for whether the file looks like config, code or data, and markup."""
    marker_groups = ((b"=", b":"), (b"{", b";"), (b"<",))
    return sum(
        (100 * sum(map(text.count, markers)) > len(text)) << bit
        for bit, markers in enumerate(marker_groups)
    )


def fit_tagger(
    texts: list[bytes], spans: Sequence[Sequence[tuple[int, int]]]
) -> chain.LinearChainCRF:
    """Train a CRF tagger on texts labeled with byte spans."""
    tokens, starts, ends, text_starts = tokenize_texts(texts)
    tags = np.zeros(len(starts), np.int8)
    for offset, text_spans in zip(text_starts, spans):
        for start, end in text_spans:
            start_token = np.searchsorted(ends, offset + start, "right")
            end_token = np.searchsorted(starts, offset + end)
            tags[start_token:end_token] = chain.INSIDE
            tags[start_token : min(start_token + 1, end_token)] = chain.BEGIN
    return chain.fit(tokens, tags, len(tokens.features) << _SLOT_BITS)


def scan(texts: list[bytes], tagger: chain.LinearChainCRF) -> pa.Array:
    """Return each text's regex matches and any tagged spans they do not fully cover, sorted by start and kind."""
    tokens, starts, ends, text_starts = tokenize_texts(texts)
    detections = [[] for _ in texts]
    regex_mask = np.zeros(text_starts[-1], bool)
    text_array = pa.array(texts, pa.large_binary())
    for kind, (pattern, min_length) in PATTERNS.items():
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(text_array, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[text_idx]):
                if len(match[1]) >= min_length:
                    detections[text_idx].append(
                        (match.start(), KINDS.index(kind), match.end())
                    )
                    regex_mask[
                        text_starts[text_idx]
                        + match.start() : text_starts[text_idx]
                        + match.end()
                    ] = True

    tags = tagger.decode(tagger.scores(tokens))
    secret_indices = np.flatnonzero(tags)
    is_span_start = (tags[secret_indices] == chain.BEGIN) | (
        tags[secret_indices - 1] == chain.OUTSIDE
    )
    span_starts = starts[secret_indices[is_span_start]]
    span_ends = ends[secret_indices[tags[secret_indices + 1] != chain.INSIDE]]
    for text_idx, start, end in zip(
        np.searchsorted(text_starts, span_starts, "right") - 1, span_starts, span_ends
    ):
        if end - start >= _MIN_TAGGED_LENGTH and not regex_mask[start:end].all():
            detections[text_idx].append(
                (
                    start - text_starts[text_idx],
                    KINDS.index(TAGGED),
                    end - text_starts[text_idx],
                )
            )
    spans = [
        byte_spans and _to_code_point_spans(text, sorted(byte_spans))
        for text, byte_spans in zip(texts, detections)
    ]
    return pa.array(
        spans,
        pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        ),
    )


def _to_code_point_spans(
    text: bytes, spans: list[tuple[int, int, int]]
) -> list[tuple[str, int, int]]:
    byte_offsets = sorted(
        {0, *(offset for start, _, end in spans for offset in (start, end))}
    )
    char_counts = (
        len(text[start:end].decode(errors="replace"))
        for start, end in pairwise(byte_offsets)
    )
    byte_to_char = dict(zip(byte_offsets, accumulate(char_counts, initial=0)))
    return [
        (KINDS[kind], byte_to_char[start], byte_to_char[end])
        for start, kind, end in spans
    ]
