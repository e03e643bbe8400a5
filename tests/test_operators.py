"""Test the generic operators against brute-force Python implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tallyway.operators import graphs, merging, ranking, summaries
from tallyway.operators.sequences import SLICE_ROWS_SETTING, Sequences
from tallyway.session import overridden
from tests.support import create_df, sort_rows, collect_sorted_rows

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def ordered_values(spark):
    """Return a DataFrame with a hot key, a hot null key and infrequent keys, plus its values as ordered lists per key."""
    rng = Random(0)
    keys = [
        rng.choice(["hot"] * 6 + [None, None, f"k{time % 7}"]) for time in range(80)
    ]
    rows = [
        (key, time, rng.choice([None, -3, 1, time])) for time, key in enumerate(keys)
    ]
    by_key = defaultdict(list)
    for key, time, value in rows:
        by_key[key].append((time, value))
    rng.shuffle(rows)
    return create_df(spark, "key string, time int, value bigint", rows), by_key


def test_sequences_compute_lags_across_slices(either_plan, ordered_values):
    df, by_key = ordered_values
    expected = [
        (
            key,
            time,
            value,
            [items[i - lag][1] if lag <= i else None for lag in range(6)],
        )
        for key, items in by_key.items()
        for i, (time, value) in enumerate(items)
    ]
    assert collect_sorted_rows(
        Sequences.of(df, ["key"], ["time"]).with_trail("trail", "value", 6).rows()
    ) == sort_rows(expected)


def test_sequences_support_reordering(either_plan, ordered_values):
    df, by_key = ordered_values
    expected = []
    for key, items in by_key.items():
        by_value = sort_rows((value, time) for time, value in items)
        expected += [
            (key, *item, by_value[i - 1][1] if i else None)
            for i, item in enumerate(by_value)
        ]
    reordered = Sequences.of(df, ["key"], ["time"]).reorder(["value", "time"])
    assert collect_sorted_rows(
        reordered.with_previous(before="time").rows()
    ) == sort_rows(expected)


def test_sequences_compute_running_aggregates_across_slices(
    either_plan, ordered_values
):
    df, by_key = ordered_values
    expected = []
    for key, items in by_key.items():
        for time, value in items:
            window_values = [
                other_value
                for other_time, other_value in items
                if other_time >= time and other_value is not None
            ]
            expected.append(
                (
                    key,
                    time,
                    value,
                    *(
                        (sum(window_values), min(window_values), max(window_values))
                        if window_values
                        else [None] * 3
                    ),
                )
            )
    descending = Sequences.of(df, ["key"], [F.desc("time")])
    result = (
        descending.with_running_sum("s", "value")
        .with_running_min("lo", "value")
        .with_running_max("hi", "value")
    )
    assert collect_sorted_rows(result.rows()) == sort_rows(expected)


def test_sequences_concatenate_across_slices(either_plan, ordered_values):
    df, by_key = ordered_values
    expected = [
        (key, "-".join(str(time) for time, _ in items), len(items))
        for key, items in by_key.items()
    ]
    sequences = Sequences.of(df, ["key"], ["time"])
    concatenated_df = sequences.concatenate(
        "all", F.expr("string(time)"), "-", {"n": (F.sum, F.lit(1))}
    )
    assert collect_sorted_rows(concatenated_df) == sort_rows(expected)


def test_only_hot_keys_are_sliced_and_slices_are_bounded(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id div 10) AS key", "0 AS time", "id"
    )
    with overridden(spark, {SLICE_ROWS_SETTING: "1000"}):
        sliced_df = Sequences.of(df, ["key"], ["time", "id"]).sliced
    slice_sizes = sliced_df.groupBy("key", "_slice").count().collect()
    assert {row.key for row in slice_sizes} == {-1}
    assert max(row["count"] for row in slice_sizes) <= 1000


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = Random(1).sample(range(1000), 300)
    with overridden(spark, NO_PARTITION_COALESCING):
        numbered_df = ranking.number_rows(
            create_df(spark, "x int", zip(values)), [F.desc("x")], "n"
        )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert [(row.n, row.x) for row in numbered_df.collect()] == list(
        enumerate(sorted(values, reverse=True), start=1)
    )


def test_sample_per_group_is_exact_uniform_and_independent_of_partitioning(spark):
    items_df = spark.range(6000).selectExpr("id div 10 AS hour", "id % 10 AS car")
    quotas_df = spark.range(600).selectExpr("id AS hour", "3 AS quota")
    samples = collect_sorted_rows(
        ranking.sample_per_group(items_df, quotas_df, ["hour"], "car", seed=5).select(
            "hour", "draw_no", "car"
        )
    )
    assert [row[:2] for row in samples] == [
        (hour, draw_no) for hour in range(600) for draw_no in (1, 2, 3)
    ]
    assert all(
        abs(count - 180) < 45 for count in Counter(car for *_, car in samples).values()
    )
    resampled_df = ranking.sample_per_group(
        items_df.repartition(3), quotas_df, ["hour"], "car", seed=5
    )
    assert collect_sorted_rows(resampled_df.select("hour", "draw_no", "car")) == samples


def test_lower_medians(spark):
    groups = {
        "odd": [3, 1, 2],
        "even": [4, 1, 3, 2],
        "repeats": [5, 5, 1, 9, 9, 9],
        "one": [7],
    }
    df = create_df(
        spark,
        "g string, v int",
        [(name, value) for name, values in groups.items() for value in values],
    )
    expected = [
        (name, len(values), median_low(values)) for name, values in groups.items()
    ]
    assert collect_sorted_rows(
        ranking.lower_medians(df, ["g"], "v", "median", "size")
    ) == sort_rows(expected)


def test_upsert_updates_only_supplied_rows_and_columns(spark):
    target_df = create_df(
        spark,
        "k string, a int, b int, created int",
        [("x", 1, 2, 0), (None, 3, 4, 0), ("y", 5, 6, 0)],
    )
    updates_df = create_df(
        spark,
        "k string, a int, created int",
        [("x", None, 9), (None, 7, 9), ("z", 8, 9)],
    )
    expected = [(None, 7, 4, 0), ("x", None, 2, 0), ("y", 5, 6, 0), ("z", 8, None, 9)]
    assert (
        collect_sorted_rows(
            merging.upsert(target_df, updates_df, ["k"], keep=["created"])
        )
        == expected
    )


def test_batches_cover_every_row_once_in_ascending_order(spark):
    ids = [-(2**63), -1, 0, 0, 5, 2**63 - 1]
    batches = merging.split_into_batches(
        create_df(spark, "id bigint", zip(ids)), "id", 3
    )
    assert [
        row[0] for batch_df in batches for row in collect_sorted_rows(batch_df)
    ] == ids


def test_merge_histograms_handles_keys_without_counts(spark):
    df = create_df(
        spark,
        "g int, h string",
        [(1, "b=2|a"), (1, "a=10|a1=1"), (1, "b"), (2, ""), (2, None)],
    )
    assert collect_sorted_rows(summaries.merge_histograms(df, ["g"], "h")) == [
        (1, 3, "a=11|a1=1|b=3"),
        (2, 2, ""),
    ]


def test_connected_components_of_long_chain_hub_and_small_subgraphs(spark):
    rng = Random(3)
    chain = [f"c{n}" for n in rng.sample(range(400), 400)]
    hub = ["hub", *(f"leaf{n}" for n in range(200))]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, "hub") for leaf in hub[1:]),
        ("", "x"),
        ("x", ""),
        ("self", "self"),
    ]
    with overridden(spark, NO_PARTITION_COALESCING):
        assignments = collect_sorted_rows(
            graphs.connected_components(
                create_df(spark, "src string, dst string", edges), block_edges=20
            )
        )
    components = defaultdict(list)
    for node, component in assignments:
        components[component].append(node)
    assert sorted(components.values()) == sorted(
        [sorted(chain), sorted(hub), ["", "x"], ["self"]]
    )


def test_shortest_paths_match_bellman_ford(spark):
    rng = Random(4)
    edges = [
        (str(rng.randrange(25)), str(rng.randrange(30)), rng.randrange(4))
        for _ in range(80)
    ]
    distances = {"0": (0, 0)}
    for src, dst, cost in edges * 30:
        if src in distances:
            candidate = (distances[src][0] + cost, distances[src][1] + 1)
            distances[dst] = min(distances.get(dst, candidate), candidate)
    paths_df = graphs.shortest_paths(
        create_df(spark, "src string, dst string, cost int", edges), "0"
    )
    assert len(distances) > 15
    assert collect_sorted_rows(paths_df) == sorted(
        (node, *cost_and_hops) for node, cost_and_hops in distances.items()
    )


@pytest.mark.parametrize("iterations", [1, 7])
def test_page_rank_matches_power_iteration(spark, iterations):
    edges = [
        ("a", "b"),
        ("a", "c"),
        ("b", "c"),
        ("c", "a"),
        ("c", "sink"),
        ("source", "a"),
    ]
    nodes = sorted({node for edge in edges for node in edge})
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        base_score = (0.15 + 0.85 * scores["sink"]) / len(nodes)
        scores = {
            node: base_score
            + 0.85
            * sum(scores[src] / out_degree[src] for src, dst in edges if dst == node)
            for node in nodes
        }
    ranks_df = graphs.page_rank(
        create_df(spark, "src string, dst string", edges), iterations
    )
    assert dict(ranks_df.select("node", "score").collect()) == pytest.approx(
        scores, rel=1e-12
    )


def test_dense_graph_contracts_to_one_row_per_node_and_block(spark):
    clique_df = spark.range(90_000, numPartitions=3).selectExpr(
        "id % 300 AS src", "id div 300 AS dst", "id % 300 AS toll"
    )
    stars_df = graphs.contract_to_stars(clique_df)
    assert stars_df.count() == 3 * 300
    assert collect_sorted_rows(stars_df.groupBy("node").sum("toll")) == [
        (node, 300 * node) for node in range(300)
    ]
    assert [
        size
        for _, size in collect_sorted_rows(
            graphs.merge_stars(stars_df).groupBy("component").count()
        )
    ] == [300]
