"""Tests for benchmark decontamination, using a brute-force word n-gram lookup as the reference."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from tallyway.llm.decontamination import find_contamination
from tallyway.llm.kernels import arrays, wu_manber
from tallyway.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_conflicting_columns,
    random_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted_rows

ITEM_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(texts, items, ngram_size=13):
    """Yield the word count, matched word indices and matched benchmark item IDs for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, ngram_index))
    for words in map(words_of, texts):
        hit_indices, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_indices.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(words), sorted(hit_indices), sorted(
            str(matched_id) for matched_id in matched_ids - {None}
        )


def expand_spans(spans):
    return [index for span in spans for index in range(span["start"], span["end"])]


@pytest.mark.parametrize("seed", range(30))
def test_window_search_matches_brute_force(seed):
    rng = Random(seed)
    vocabulary = ["a", "B", "ab", "é", "x" * 20, "y" * 300, "7", "-", "\n", "\x00"]

    def generate_text(max_words):
        return " ".join(rng.choices(vocabulary, k=rng.randint(0, max_words)))

    ngram_size = rng.choice([1, 2, 4, 13])
    items = [
        (rng.choice([None, "1", "2", "10"]), generate_text(20))
        for _ in range(rng.randint(0, 8))
    ]
    texts = (
        [generate_text(200) for _ in range(6)]
        + [f"{generate_text(5)},{item}.{generate_text(5)}" for _, item in items]
        + [""]
    )
    search = wu_manber.WindowSearch(
        [item_id for item_id, _ in items],
        [item.encode() for _, item in items],
        ngram_size,
    )
    actual = search.scan([text.encode() for text in texts]).to_pylist()
    assert [
        (row["n_words"], expand_spans(row["hit_spans"]), row["item_ids"])
        for row in actual
    ] == list(brute_force_contamination(texts, items, ngram_size))


def test_search_skips_most_positions():
    rng = Random(0)
    (tables,) = wu_manber.WindowSearch(
        ["1"], [random_text(rng, 500).encode()], 13
    ).tables
    byte_windows = arrays.sliding_uint64(random_text(rng, 5_000).lower().encode())
    assert np.mean(tables.shifts) > 20
    assert len(tables.stops(byte_windows)) < len(byte_windows) / 1_000


@pytest.mark.parametrize(
    "shard_bytes", [10_000, 150], ids=["one shard", "several shards"]
)
def test_handles_edge_case_rows_and_conflicting_columns(spark, shard_bytes):
    rng = Random(1)
    first = random_text(rng, 30)
    second = random_text(rng, 30)
    items = [
        (1, first),
        (1, first),
        (10, second),
        (2, "ONE id"),
        (None, "no id"),
        (3, None),
        (4, "?"),
        (5, first[20:]),
    ]
    fragment_rows = [(1, first[:40]), (2, first[40:75])]
    rows = [
        *EDGE_CASE_ROWS,
        *fragment_rows,
        (3, f"{first} {second}"),
        (4, f"{random_text(rng, 300_000)} {second.upper()}"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "n_hit", "contaminated", "item_ids"
    )
    result = find_contamination(
        docs, create_df(spark, ITEM_SCHEMA, items), shard_bytes=shard_bytes
    )
    expected = [
        (
            doc_id,
            num_words,
            len(hits),
            item_ids,
            bool(hits) and 20 * len(hits) >= num_words,
        )
        for (doc_id, _), (num_words, hits, item_ids) in zip(
            rows, brute_force_contamination([text for _, text in rows], items)
        )
    ]
    assert collect_sorted_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    ) == sort_rows(expected)
    assert preserves_conflicting_columns(result)


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs = make_documents(spark, [(1, "hit" + " x" * 19), (2, "hit" + " x" * 20)])
    result = find_contamination(docs, create_df(spark, ITEM_SCHEMA, [(1, "Hit!")]))
    assert collect_sorted_rows(result.select("doc_id", "contaminated")) == [
        (1, True),
        (2, False),
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), create_df(spark, ITEM_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
    result = find_contamination(
        make_documents(spark, [(1, "a b")]), create_df(spark, ITEM_SCHEMA, [])
    )
    assert collect_sorted_rows(result.select("n_words", "n_hit", "contaminated")) == [
        (2, 0, False)
    ]


def test_report_matches_brute_force_on_sample_without_shuffle(spark, data_root):
    rows = sample_rows(data_root, "documents", "doc_id", "text", size="sf0.01")
    items = sample_rows(data_root, "benchmark", "item_id", "text", size="sf0.01")
    expected = [
        (
            doc_id,
            n,
            len(hits),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(hits) and 20 * len(hits) >= n,
        )
        for (doc_id, _), (n, hits, ids) in zip(
            rows, brute_force_contamination([text for _, text in rows], items)
        )
    ]
    report = benchmark_contamination(spark, str(data_root / "sf0.01"))
    assert collect_sorted_rows(report) == sort_rows(expected)
    assert any(row[-1] for row in expected)
    assert "Exchange" not in get_physical_plan(report)
