"""Tests for Hilbert curve sharding."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import pairwise
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tallyway.llm.queries import document_shards
from tallyway.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    sample_rows,
    with_conflicting_columns,
    write_documents,
)
from tests.support import sort_rows, get_physical_plan


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (4, 3), (6, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    coordinates = [
        F.shiftright("id", axis * bits) % (1 << bits) for axis in range(dimensions)
    ]
    points = sorted(
        spark.range(1 << dimensions * bits)
        .select(hilbert_index(coordinates, bits), *coordinates)
        .collect()
    )
    assert [row[0] for row in points] == list(range(len(points)))
    assert all(
        sum(abs(a - b) for a, b in zip(previous[1:], current[1:])) == 1
        for previous, current in pairwise(points)
    )


def assert_valid_slots(rows):
    """Assert that each shard's slots are contiguous from zero and (shard, slot) order follows the Hilbert index."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert indices == sorted(indices)


def test_shard_byte_sizes_are_balanced_despite_skew(spark, data_root, tmp_path):
    short_rows = [
        row
        for row in sample_rows(data_root, "documents", "doc_id", "text", size="sf0.01")
        if len(row[1]) < 2_000
    ]
    rows = [*short_rows, *EDGE_CASE_ROWS, *[(7, "é" * 500)] * 400]
    result_df = document_shards(spark, write_documents(tmp_path, rows))
    result_rows = result_df.collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert sort_rows(row[:3] for row in result_rows) == sort_rows(
        (id_, len(text) + 16, crc32(text)) for id_, text in texts
    )
    shard_sizes = Counter()
    for row in result_rows:
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(40))
    assert all(
        abs(size - shard_sizes.total() / 40) <= max(row.size for row in result_rows)
        for size in shard_sizes.values()
    )
    assert_valid_slots(result_rows)
    assert not re.search("Python|Arrow|SinglePartition", get_physical_plan(result_df))


def test_files_can_be_pruned_by_either_dimension(spark, tmp_path):
    grid_df = spark.range(4_099).selectExpr(
        "id AS doc_id", "id % 64 AS x", "format_string('site%02d', id div 64) AS y"
    )
    sharded_df = assign_shards(
        with_conflicting_columns(grid_df, "shard", "slot"),
        ["x", "y"],
        16,
        bits=5,
        run_rows=100,
    )
    result_rows = sharded_df.collect()
    assert set(Counter(row.shard for row in result_rows).values()) == {256, 257}
    assert_valid_slots(result_rows)
    assert preserves_conflicting_columns(sharded_df)
    file_stats = write_shards(
        sharded_df, ["x", "y"], str(tmp_path / "shards")
    ).collect()
    assert sum(file.rows for file in file_stats) == 4_099
    assert (
        sum(file.rows for file in file_stats if file.min_x <= 9 <= file.max_x) < 1_500
    )
    assert (
        sum(file.rows for file in file_stats if file.min_y <= "site41" <= file.max_y)
        < 1_500
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "x" * 3_000_000), (2, None)]],
    ids=["empty", "fewer rows than shards"],
)
def test_empty_and_small_inputs(spark, tmp_path, rows):
    result_rows = document_shards(spark, write_documents(tmp_path, rows)).collect()
    assert len(result_rows) == len(rows)
    assert all(0 <= row.shard < 40 for row in result_rows)
    assert_valid_slots(result_rows)
