"""Tests for SimHash near-duplicate grouping, using brute-force pairwise comparison as the reference."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyway.llm import golay
from tallyway.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tallyway.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_conflicting_columns,
    random_text,
    sample_rows,
    with_conflicting_columns,
    write_documents,
)
from tests.support import create_df, sort_rows, collect_sorted_rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return sum(
        1 << 63 - position
        for position, bits in enumerate(zip(*hash_bits))
        if 2 * bits.count("1") > len(bits)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components.update(
                dict.fromkeys(
                    components[left] | components[right],
                    components[left] | components[right],
                )
            )
    return components


def find_pairs_within_hamming_distance(values, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(set(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_within_hamming_distance_three_share_a_key(spark):
    rng = Random(0)
    error_masks = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    pairs = create_df(
        spark,
        "a bigint, error bigint",
        [
            (to_signed_int64(rng.getrandbits(64)), to_signed_int64(mask))
            for mask in error_masks
        ],
    )
    keys = (
        pairs.repartition(4)
        .select(*map(golay.fuzzy_keys, [F.col("a"), F.expr("a ^ error")]))
        .toDF("a", "b")
    )
    all_overlap, mean_key_count = keys.agg(
        F.bool_and(F.arrays_overlap("a", "b")), F.avg(F.size("a"))
    ).first()
    assert all_overlap
    assert mean_key_count < 55


@pytest.mark.parametrize(("distance", "block"), [(3, 4_096), (3, 16), (1, 4_096)])
def test_dense_cluster_yields_exact_components_with_few_edges(spark, distance, block):
    rng = Random(1)
    centre = rng.getrandbits(64)
    cluster = {centre ^ rng.getrandbits(bits) for bits in [11] * 500 + [20] * 200}
    values = [
        to_signed_int64(value)
        for value in cluster | {rng.getrandbits(64) for _ in range(50)}
    ]
    edges = collect_sorted_rows(
        link_fingerprints(
            create_df(spark, "fingerprint bigint", zip(values)), distance, block
        )
    )
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_hamming_distance(values, distance)
    )
    assert len(edges) < 4 * len(values)


def test_report_matches_brute_force_on_sample_and_edge_cases(
    spark, data_root, tmp_path
):
    long_text = random_text(Random(2), 270_000)
    overlapping_texts = [
        long_text[start : start + 4_000] for start in range(0, 900, 15)
    ]
    rows = [
        *sample_rows(data_root, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *enumerate([long_text, *overlapping_texts], 500),
    ]
    fingerprints = [fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints)
    )
    docs_with_ids = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                (
                    other_id
                    for other_id, other_value in docs_with_ids
                    if other_value in components[value]
                ),
                default=None,
            ),
        )
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert any(len(members) > 1 for members in components.values())
    assert collect_sorted_rows(
        near_duplicate_groups(spark, write_documents(tmp_path, rows))
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(Random(3), 3_000)
    rows = [
        *EDGE_CASE_ROWS,
        (None, text),
        (9, text),
        (8, f"{text} more"),
        (8, f"{text} more"),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows), "fingerprint", "least")
    )
    assert collect_sorted_rows(deduplicated.select("doc_id")) == [
        (None,),
        (-7,),
        (-7,),
        (-6,),
        (-5,),
        (-4,),
        (-3,),
        (8,),
    ]
    assert preserves_conflicting_columns(deduplicated)


def test_handles_empty_table_and_rejects_unsupported_distance(spark):
    assert (
        group_near_duplicates(
            with_conflicting_columns(make_documents(spark, []), "fingerprint")
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="distances"):
        link_fingerprints(spark.range(1).toDF("fingerprint"), 4)
