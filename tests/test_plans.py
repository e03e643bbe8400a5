"""Test physical plan properties that matter at scale but are not visible in query results."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tallyway.operators.joins import BROADCAST_ROWS, broadcast_if_small, lookup_join
from tallyway.plans.files.lines import province_top_ads
from tallyway.queries import all_queries
from tallyway.session import overridden
from tallyway.sources.tables import read_table
from tests.support import get_physical_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(spark, odd):
    def explain(query_name):
        with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            return get_physical_plan(all_queries()[query_name](spark, str(odd)))

    return explain


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("top_monitors", "GreaterThanOrEqual(pass_date"),
        ("cars_in_both_areas", "In(area_id"),
        ("traffic_volume_forecast", "LessThan(action_time,2024-01-15)"),
        ("key_range_scan", "LessThan(row_key,dev|)"),
        ("active_users_by_period", "EqualTo(en,e_pv)"),
        ("database_range_read", "*LessThanOrEqual(ip_start"),
    ],
)
def test_predicates_are_pushed_down(plan, name, pushed):
    assert re.search(rf"PushedFilters: \[.*{re.escape(pushed)}", plan(name))


def test_scans_prune_unused_columns(plan):
    assert "ReadSchema: struct<pass_date:string,monitor_id:string>" in plan(
        "top_monitors"
    )


@pytest.mark.parametrize(
    "name", ["fastest_passages", "home_timeline", "cell_version_lookup"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))


def test_ad_ranking_applies_window_group_limit_before_shuffle(spark, odd):
    clicks_df = read_table(spark, str(odd), "text_lines")
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(province_top_ads(clicks_df))
    )


def test_route_tasks_share_one_shuffle_of_the_passages(plan):
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(car#\d+, \d+\)", plan("route_conversion")
            )
        )
        == 1
    )
    assert not re.search(
        r"Exchange hashpartitioning\(car#\d+, task_id", plan("route_conversion")
    )


@pytest.mark.parametrize("name", ["listed_car_passages", "normalize_passages"])
def test_enrichment_and_filtering_do_not_shuffle(plan, name):
    assert not re.search(r"\bExchange ", plan(name))


@pytest.mark.parametrize(
    "name",
    ["route_conversion", "camera_outages", "post_fanout", "traffic_volume_forecast"],
)
def test_plans_avoid_nested_loop_joins_single_partitions_and_python_udfs(
    spark, plan, name
):
    with overridden(spark, NO_BROADCAST):
        assert not re.search("NestedLoop|Cartesian|SinglePartition|Python", plan(name))


def test_skew_join_applies_between_aggregations_on_the_join_key(spark):
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    facts_df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "id"
    )
    with overridden(spark, NO_BROADCAST | skew_conf):
        joined_df = (
            lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .max("id", "count")
        )
        joined_df.collect()
        assert "skew=true" in get_physical_plan(joined_df)


def test_broadcast_if_small_respects_row_threshold(spark):
    with overridden(spark, NO_BROADCAST):
        lookup_dfs = [
            broadcast_if_small(spark.range(5), max_rows)
            for max_rows in (BROADCAST_ROWS, BROADCAST_ROWS + 1)
        ]
        plans = [
            get_physical_plan(spark.range(9).join(lookup_df, "id"))
            for lookup_df in lookup_dfs
        ]
    assert ["Broadcast" in plan_text for plan_text in plans] == [True, False]
