"""Tests for top-k vector search against a brute-force reference."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pyarrow as pa

from tallyway.llm.kernels import approximations
from tallyway.llm.queries import nearest_embeddings
from tallyway.llm.vector_search import build_index, search
from tests.llm.corpus import sample_rows, with_conflicting_columns, write_table
from tests.support import create_df, sort_rows, collect_sorted_rows

VECTOR_SCHEMA = "id bigint, vector array<bigint>"


def brute_force_knn(queries, vectors, k):
    neighbors = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in vectors
            if id_ != query_id
        )
        neighbors += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(scored[:k], start=1)
        ]
    return sort_rows(neighbors)


def test_report_matches_brute_force_on_sample_and_edge_cases(
    spark, data_root, tmp_path
):
    valid_rows = [
        *sample_rows(data_root, "embeddings", "vec_id", "embedding"),
        (-100, [0.5, -0.001]),
        (1_000, []),
    ]
    invalid_rows = [
        (1_100, None),
        (1_200, [1.0, None]),
        (1_300, [math.nan]),
        (1_400, [-math.inf]),
        (None, [9.0] * 64),
    ]
    ids, embeddings = zip(*valid_rows, *invalid_rows, (1_500, [1e30]), (1_600, [1e8]))
    embedding_array = pa.array(embeddings, pa.list_(pa.float32()))
    data_dir = write_table(
        tmp_path, "embeddings", vec_id=list(ids), embedding=embedding_array
    )
    vectors = [
        (id_, [math.floor(1024 * x) for x in np.float32(vector).tolist()])
        for id_, vector in valid_rows
    ]
    queries = [row for row in vectors if row[0] % 100 == 0]
    assert collect_sorted_rows(nearest_embeddings(spark, data_dir)) == brute_force_knn(
        queries, vectors, 10
    )


def test_multi_page_search_handles_skew_ties_and_large_scores(spark):
    rng = Random(0)
    vectors = [
        (id_, [2, 2, 2] if id_ % 3 == 0 else [rng.randint(-2, 2) for _ in range(3)])
        for id_ in range(300)
    ]
    vectors += [
        vectors[3],
        (7, [3, 3]),
        *((400 + i, [2_000_000_000, i, -1]) for i in range(12)),
    ]
    queries = [*vectors[:25], vectors[0], *vectors[-3:]]
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, vectors), "number", "block", "page", "score"
    )
    index = build_index(vectors_df, cell_bits=1, page_components=200)
    assert index.page_count > 3
    assert collect_sorted_rows(
        search(index, create_df(spark, VECTOR_SCHEMA, queries), 7, block_components=40)
    ) == brute_force_knn(queries, vectors, 7)


def test_score_bounds_prune_most_exact_vector_reads():
    vectors = np.random.default_rng(0).normal(0, 128, (5_000, 64)).astype(np.int64)
    table = pa.table(
        {
            "page": np.zeros(5_000, np.int32),
            "id": np.arange(5_000),
            "vector": list(vectors),
        }
    )
    page = approximations.Page(approximations.build_page(table, cell_bits=6))
    for query, (lower_bounds, upper_bounds) in zip(
        vectors[:5], page.bounds(vectors[:5])
    ):
        assert (
            (lower_bounds <= vectors @ query) & (vectors @ query <= upper_bounds)
        ).all()
        _, scores, read_count = page.best(query, lower_bounds, upper_bounds, 10)
        assert list(scores) == sorted(vectors @ query, reverse=True)[:10]
        assert read_count <= 250


def test_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = create_df(spark, VECTOR_SCHEMA, [(1, [1]), (2, [-3])])
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    index = build_index(vectors_df)
    assert collect_sorted_rows(search(index, vectors_df)) == [
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    ]
    assert (
        search(index, empty_df).count()
        == search(build_index(empty_df), vectors_df).count()
        == 0
    )
