"""Test keyed tables and the microblog feed. Stored state must not depend on how changes are batched."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

import pyarrow.parquet as pq
import pytest

from tallyway.operators.joins import lookup_join
from tallyway.operators.merging import split_into_batches
from tallyway.plans.feed import follows
from tallyway.plans.feed import jobs as feed_jobs
from tallyway.plans.feed import sql as feed_sql
from tallyway.plans.keyed import cells
from tallyway.plans.keyed import jobs as keyed_jobs
from tallyway.plans.keyed import queries as keyed_queries
from tallyway.plans.keyed import sql as keyed_sql
from tallyway.sources.tables import read_table
from tests.support import (
    assert_same_table,
    create_df,
    collect_sorted_rows,
    run_sql,
    get_shuffle_keys,
)


def make_out_of_order_batches_with_replay(log_df, column):
    earlier_df, later_df = split_into_batches(log_df, column, 2)
    return [later_df, earlier_df, later_df]


def test_delete_version_exposes_previous_version(spark):
    ops = [
        "delete_version",
        "put",
        "put",
        "delete_version",
        "put",
        "put",
        "delete_version",
    ]
    calls_df = create_df(
        spark,
        "cell_calls",
        [(n, op, "r", "f", "q", n, f"v{n}") for n, op in enumerate(ops)],
    )
    assert collect_sorted_rows(
        cells.apply_calls(calls_df).select("version_no", "cell_value")
    ) == [(1, "v4"), (2, "v1")]


def test_adjacent_key_ranges_have_no_overlaps_or_gaps(spark, odd):
    puts_df = cells.filter_puts(read_table(spark, str(odd), "cell_calls"))
    lower_rows = collect_sorted_rows(cells.get_current_cells(puts_df, stop="dev_"))
    upper_rows = collect_sorted_rows(cells.get_current_cells(puts_df, start="dev_"))
    assert (
        lower_rows
        and upper_rows
        and lower_rows + upper_rows
        == collect_sorted_rows(cells.get_current_cells(puts_df))
    )


@pytest.mark.parametrize(
    ("rewrites", "shuffles"), [(3, 1), (3_000, 2)], ids=["ordinary", "busy"]
)
def test_only_hot_versions_are_shuffled_twice(spark, rewrites, shuffles):
    log = [(9, "overwritten")] * rewrites + [
        (9, None),
        (7, "b"),
        (7, "a"),
        (5, "too old"),
        (None, "timeless"),
    ]
    calls_df = create_df(
        spark,
        "cell_calls",
        [(n, "put", "r", "f", "q", *write) for n, write in enumerate(log)] * 2,
    )
    latest_df = cells.get_latest_versions(cells.filter_puts(calls_df), 2)
    assert collect_sorted_rows(latest_df.select("version_no", "ts", "cell_value")) == [
        (1, 9, None),
        (2, 7, "a"),
    ]
    assert len(get_shuffle_keys(latest_df)) == shuffles


def test_lookup_replicates_only_hot_row_keys(spark, monkeypatch):
    join_input_counts = []

    def lookup_join_spy(cells_df, requests_df, on):
        join_input_counts.extend(
            dict(collect_sorted_rows(df.groupBy("row_key").count()))
            for df in (cells_df, requests_df)
        )
        return lookup_join(cells_df, requests_df, on)

    monkeypatch.setattr(cells, "lookup_join", lookup_join_spy)
    versions = [
        ("quiet" if n < 3 else "busy", "f", f"q{n}", 0, "v", 1) for n in range(3_003)
    ]
    schema = "row_key string, col_family string, qualifier string, ts bigint, cell_value string, version_no int"
    gets_df = create_df(
        spark,
        "cell_calls",
        [{"call_id": 1, "row_key": "quiet"}, {"call_id": 2, "row_key": "busy"}],
    )
    assert (
        cells.lookup_cells(create_df(spark, schema, versions), gets_df).count() == 3_003
    )
    assert join_input_counts == [{"quiet": 3, "busy": 12_000}, {"quiet": 1, "busy": 16}]


def test_lookup_handles_edge_cases_for_hot_and_regular_row_keys(spark, tmp_path):
    cell_keys = list(product(["quiet", "busy"], ["f", "", None], ["q", "", None]))
    log = [
        ("put", *cell_key, ts // 2, f"v{ts}" if ts % 3 else None)
        for cell_key in cell_keys
        for ts in range(14)
    ]
    log += [("put", "busy", "wide", f"q{n}", 0, "v") for n in range(3_000)]
    log += [
        ("get", *cell_key, 0, None)
        for cell_key in [*cell_keys, ("quiet", "none", None), ("absent", None, None)]
    ]
    calls_df = create_df(
        spark, "cell_calls", [(n, *call) for n, call in enumerate(log)] * 2
    )
    pq.write_table(calls_df.toArrow(), tmp_path / "cell_calls.parquet")
    expected = run_sql(tmp_path, keyed_sql.CELL_VERSION_LOOKUP)
    assert_same_table(keyed_queries.cell_version_lookup(spark, str(tmp_path)), expected)


def test_lookup_matches_null_row_keys(spark):
    calls_df = create_df(
        spark,
        "cell_calls",
        [(1, "put", None, "f", "q", None, "v"), (2, "get", None, None, "q", 0, None)],
    )
    versions_df = cells.get_latest_versions(cells.filter_puts(calls_df), 5)
    gets_df = calls_df.filter("op = 'get'")
    assert collect_sorted_rows(cells.lookup_cells(versions_df, gets_df)) == [
        (2, None, "f", "q", None, "v", 1)
    ]
    assert cells.lookup_cells(versions_df.limit(0), gets_df.limit(0)).isEmpty()


def test_version_merge_is_order_independent_and_uses_stored_max_versions(
    spark, odd, warehouse
):
    keyed_jobs.VersionedTable(warehouse, "cells", max_versions=2)
    table = keyed_jobs.VersionedTable(warehouse, "cells", max_versions=9)
    for batch_df in make_out_of_order_batches_with_replay(
        read_table(spark, str(odd), "cell_calls"), "call_id"
    ):
        table.merge(batch_df)
    assert_same_table(table.read(), run_sql(odd, keyed_sql.CELL_VERSION_MERGE))


def test_bulk_load_preserves_unrelated_keys(warehouse, tmp_path):
    (tmp_path / "first").write_text("1\tapple\n2\tplum\n")
    (tmp_path / "second").write_text("2\tfig\nshort\n2\tpear\n")
    for filename in ("first", "second", "second"):
        table = keyed_jobs.bulk_load(
            warehouse, str(tmp_path / filename), "fruit", qualifiers=["name"]
        )
    assert collect_sorted_rows(table.read()) == [
        ("1", "info", "name", "apple"),
        ("2", "info", "name", "pear"),
    ]


def test_feed_tables_handle_out_of_order_batches(spark, odd, warehouse):
    for batch_df in make_out_of_order_batches_with_replay(
        read_table(spark, str(odd), "feed_actions"), "ts"
    ):
        feed_jobs.apply_actions(warehouse, batch_df)
    assert_same_table(
        feed_jobs.read_inbox(warehouse), run_sql(odd, feed_sql.FEED_INBOX)
    )
    relations_df = feed_jobs.relation_table(warehouse).read()
    content_df = feed_jobs.content_table(warehouse).read()
    assert_same_table(
        follows.to_bidirectional_relations(relations_df),
        run_sql(odd, feed_sql.FOLLOW_RELATIONS),
    )
    bodies_sql = "SELECT actor || '_' || ts, last(body ORDER BY action_id) FROM feed_actions WHERE verb = 'post' GROUP BY 1"
    assert collect_sorted_rows(
        content_df.select("post_key", "body")
    ) == collect_sorted_rows(run_sql(odd, bodies_sql))


def test_unfollow_removes_author_from_inbox_without_deleting_posts(spark, warehouse):
    def apply_and_read_inbox(*actions):
        rows = [
            (ts, ts, verb, actor, followee, None)
            for ts, verb, actor, followee in actions
        ]
        feed_jobs.apply_actions(warehouse, create_df(spark, "feed_actions", rows))
        return [
            key
            for (key,) in collect_sorted_rows(
                feed_jobs.read_inbox(warehouse).select("post_key")
            )
        ]

    posts = [(ts, "post", author, None) for ts, author in enumerate("aaab")]
    assert apply_and_read_inbox(
        *posts, (4, "follow", "r", "a"), (5, "follow", "r", "b")
    ) == ["a_1", "a_2", "b_3"]
    assert apply_and_read_inbox((6, "unfollow", "r", "a")) == ["b_3"]
    assert feed_jobs.content_table(warehouse).read().count() == 4


@pytest.mark.parametrize("hub_paths", [0, 25])
def test_suggestions_are_exact_without_enumerating_hub_paths(
    spark, data_root, hub_paths
):
    data_dir = data_root / "sf0.01"
    follows_df = follows.current_follows(
        read_table(spark, str(data_dir), "feed_actions")
    )
    assert_same_table(
        follows.suggest_follows(follows_df, hub_paths=hub_paths),
        run_sql(data_dir, feed_sql.FOLLOW_SUGGESTIONS),
    )


def test_suggestions_scale_to_a_hub_with_a_billion_paths(spark):
    followers_df = spark.range(100_000, 140_000).selectExpr(
        "string(id) AS follower", "'hub' AS followee"
    )
    suggestions_df = follows.suggest_follows(
        followers_df.union(followers_df.select("followee", "follower")), count=2
    )
    expected = [("100000", 39_999), ("100001", 39_999), ("100002", 2)]
    assert collect_sorted_rows(suggestions_df.groupBy("candidate").count()) == expected


def test_suggestions_handle_any_number_of_hubs(spark):
    ring_df = spark.range(1_001).selectExpr(
        "string(id) AS follower", "string((id + 1) % 1001) AS followee"
    )
    expected = sorted(
        (str(user), str((user + 2) % 1_001), 1, 1) for user in range(1_001)
    )
    assert (
        collect_sorted_rows(follows.suggest_follows(ring_df, hub_paths=0)) == expected
    )


def test_out_of_order_deletes_apply_to_stored_versions_and_survive_compaction(
    spark, odd, warehouse
):
    table = keyed_jobs.SyncedTable(warehouse, "cells")
    table.log = replace(table.log, fan_in=2)
    first_df, second_df, third_df = read_table(
        spark, str(odd), "cell_calls"
    ).randomSplit([1.0, 1.0, 1.0], seed=0)
    for batch_df in (first_df, second_df, third_df, first_df):
        table.merge(batch_df)
    assert len(table.log.table.partitions()) == 3
    assert_same_table(table.read(), run_sql(odd, keyed_sql.CELL_DELETES_APPLY))


def test_small_batch_does_not_rewrite_existing_files(spark, odd, warehouse):
    feed_jobs.apply_actions(warehouse, read_table(spark, str(odd), "feed_actions"))
    logs = [feed_jobs.relation_table(warehouse), feed_jobs.inbox_table(warehouse)]
    original_files = [set(log.table.read().inputFiles()) for log in logs]
    feed_jobs.apply_actions(
        warehouse,
        create_df(spark, "feed_actions", [(-1, 5, "follow", "new", "other", None)]),
    )
    for log, files in zip(logs, original_files):
        assert files and files < set(log.table.read().inputFiles())
        assert log.changes(first=1).count() == 1
