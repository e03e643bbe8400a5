"""Tests for exact substring deduplication against a brute-force reference."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise, takewhile
from random import Random

import numpy as np
import pytest

from tallyway.llm.kernels import burrows_wheeler, fragments
from tallyway.llm.queries import repeated_passages
from tallyway.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_conflicting_columns,
    random_text,
    sample_rows,
    with_conflicting_columns,
    write_documents,
)
from tests.support import sort_rows, collect_sorted_rows


def brute_force_substring_dedup(rows, length):
    """Yield each document's ID, byte count, number of removed spans and retained bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[offset : offset + length]
        for text in texts
        for offset in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if counts[text[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), sum(
            is_duplicate for is_duplicate, _ in groupby(duplicate_mask)
        ), retained_bytes


@pytest.mark.parametrize("seed", range(40))
def test_interval_expansion_computes_lcp_array_capped_at_limit(seed):
    rng = Random(seed)
    alphabet_size = rng.choice([1, 2, 5, 256])
    limit = rng.choice([1, 2, 7, 300])
    word = [rng.randint(1, alphabet_size) for _ in range(40)]
    symbols = [
        symbol
        for _ in range(6)
        for symbol in (*word[rng.randrange(20) : rng.randrange(15, 41)], 0)
    ]
    suffixes = burrows_wheeler.suffix_array(np.array(symbols, np.uint16))
    assert list(suffixes) == sorted(
        range(len(symbols)), key=lambda offset: symbols[offset:]
    )
    lcp_lengths = [
        len(
            list(
                takewhile(
                    lambda pair: pair[0] == pair[1] != 0, zip(symbols[a:], symbols[b:])
                )
            )
        )
        for a, b in pairwise(suffixes)
    ]
    transform = burrows_wheeler.BurrowsWheelerTransform(
        np.array(symbols, np.uint16)[suffixes - 1]
    )
    assert list(transform.common_prefixes(limit)) == [
        0,
        *(min(length, limit) for length in lcp_lengths),
        0,
    ]


@pytest.mark.parametrize(("length", "choices"), [(1, 1), (9, 7), (30, 1), (30, 5)])
def test_each_substring_is_in_one_fragment_and_duplicates_share_an_anchor(
    length, choices
):
    rng = Random(length)
    texts = [
        b"",
        b"a" * 200,
        b"ab" * 3,
        *(bytes(rng.choices(b"ab", [9, 1], k=size)) for size in (70_000, 30, 29)),
    ]
    anchor_by_substring = {}
    for text, text_fragments in zip(
        texts, fragments.cut(texts, length, choices).to_pylist()
    ):
        starts = [
            (fragment["start"] + offset, fragment["anchor"])
            for fragment in text_fragments
            for offset in range(fragment["size"] - length + 1)
        ]
        assert [start for start, _ in starts] == list(range(len(text) - length + 1))
        assert all(fragment["size"] < length + choices for fragment in text_fragments)
        assert all(
            anchor_by_substring.setdefault(text[start : start + length], anchor)
            == anchor
            for start, anchor in starts
        )


def test_report_matches_brute_force_on_sample_and_edge_cases(
    spark, data_root, tmp_path
):
    rng = Random(0)
    passage = random_text(rng, 200, "abcdefg")
    cross_document_text = random_text(rng, 100, "hijklmn")[:300]
    synthetic_texts = [
        *(f"{marker}{passage[:200]}{marker}" for marker in "12"),
        *(f"{marker}{passage[300:499]}{marker}" for marker in "34"),
        f"é{passage[550:760]}é",
        f"ĩ{passage[550:760]}è",
        *(cross_document_text[:150], cross_document_text[150:], cross_document_text),
        *("x" * 200, "y" * 201),
        random_text(rng, 20_000) + "abc" * 400_000,
    ]
    duplicate_row = (-9, random_text(rng, 80))
    rows = [
        *sample_rows(data_root, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *enumerate(synthetic_texts, 1_000),
        duplicate_row,
        duplicate_row,
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            span_count,
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, span_count, retained_bytes in brute_force_substring_dedup(
            rows, 200
        )
    ]
    assert collect_sorted_rows(
        repeated_passages(spark, write_documents(tmp_path, rows))
    ) == sort_rows(expected)


def test_dedup_matches_brute_force_with_skewed_anchors(spark):
    rng = Random(1)
    shared_text = random_text(rng, 20)
    synthetic_texts = [
        f"{random_text(rng, 12, 'ab')}{shared_text[: rng.randint(20, 60)]}{random_text(rng, 12, 'ab')}"
        for _ in range(150)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(synthetic_texts), (0, synthetic_texts[0])]
    documents_df = with_conflicting_columns(
        make_documents(spark, rows), "kept", "removed_spans", "bytes", "start"
    )
    result_df = remove_repeats(documents_df, min_bytes=32, anchor_bytes=200)
    actual_df = result_df.selectExpr("doc_id", "size(removed_spans)", "kept")
    assert collect_sorted_rows(actual_df) == sort_rows(
        (doc_id, span_count, retained_bytes)
        for doc_id, _, span_count, retained_bytes in brute_force_substring_dedup(
            rows, 32
        )
    )
    assert preserves_conflicting_columns(result_df)


def test_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).count() == 0
