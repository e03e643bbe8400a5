"""Traffic within and between areas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.functions.text import full_match
from tallyway.functions.times import seconds_to_date, seconds_to_hour_of_day
from tallyway.operators.ranking import top_per_group
from tallyway.operators.summaries import packed_histogram
from tallyway.plans.traffic.passages import (
    sequence_by_car,
    filter_known_areas,
    filter_valid_times,
    filter_readable_plates,
)

# Maps each flow level to the car count that a road must exceed.
FLOW_LEVEL_THRESHOLDS = {"A LEVEL": 170, "B LEVEL": 160, "C LEVEL": 150}
LOWEST_FLOW_LEVEL = "D LEVEL"


def flow_level(
    count_col: str, thresholds: Mapping[str, int] = FLOW_LEVEL_THRESHOLDS
) -> Column:
    """Return the first flow level whose threshold the count exceeds, defaulting to the lowest level."""
    cases = [
        F.when(F.col(count_col) > threshold, level)
        for level, threshold in thresholds.items()
    ]
    return F.coalesce(*cases, F.lit(LOWEST_FLOW_LEVEL))


def area_road_flow(
    passages: DataFrame, areas: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count cars per area name and road, with a packed histogram of passages per monitor.

    Unknown areas are dropped, and areas with the same name are aggregated together.
    """
    road_keys = [*by, "area_name", "road_id"]
    return (
        passages.join(areas, "area_id")
        .groupBy(*road_keys, "monitor_id")
        .agg(F.count("car").alias("cars"), F.count("*").alias("passages"))
        .groupBy(*road_keys)
        .agg(
            F.sum("cars").alias("car_count"),
            packed_histogram("monitor_id", "passages").alias("monitor_infos"),
        )
    )


def area_top_roads(
    passages: DataFrame, areas: DataFrame, count: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """Return each area's top ``count`` roads by car count, with their flow level."""
    order = [F.desc("car_count"), F.asc_nulls_last("road_id")]
    top_roads = top_per_group(
        area_road_flow(passages, areas, by), [*by, "area_name"], order, count
    )
    return top_roads.drop("rank_no").withColumn("flow_level", flow_level("car_count"))


def cars_in_all_areas(
    passages: DataFrame, area_ids: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the cars seen in all of ``area_ids``, using one aggregation instead of a chain of intersections."""
    visited_all = F.least(
        F.lit(True), *(F.bool_or(F.col("area_id") == area_id) for area_id in area_ids)
    )
    return (
        passages.filter(F.col("area_id").isin(*area_ids) & F.col("car").isNotNull())
        .groupBy(*by, "car")
        .agg(visited_all.alias("visited_all"))
        .filter("visited_all")
        .drop("visited_all")
    )


def daily_monitor_histograms(passages: DataFrame) -> DataFrame:
    """Build a packed histogram of passages per monitor for each area and day, skipping IDs that cannot be packed."""
    return (
        passages.filter(
            F.col("area_id").isNotNull() & full_match("monitor_id", "[^=|]+")
        )
        .groupBy("area_id", "pass_date", "monitor_id")
        .count()
        .groupBy("area_id", "pass_date")
        .agg(packed_histogram("monitor_id", "count").alias("monitor_infos"))
    )


def estimate_area_overlap(
    passages: DataFrame, areas: DataFrame, lg_nom_entries: int = 14
) -> DataFrame:
    """Estimate the daily number of distinct cars in the union and intersection of each pair of areas.

    Builds one theta sketch per area and day, then self-joins the sketches rather than individual cars. The
    default sketch size has a standard error of 0.8% of the union.
    """
    sketches = (
        filter_valid_times(
            filter_known_areas(passages.filter("car IS NOT NULL"), areas)
        )
        .groupBy(seconds_to_date("seconds").alias("stat_day"), "area_id")
        .agg(F.theta_sketch_agg(F.xxhash64("car"), lg_nom_entries).alias("cars"))
    )
    pairs = sketches.toDF("stat_day", "area_a", "a").join(
        sketches.toDF("stat_day", "area_b", "b"), "stat_day"
    )
    return pairs.filter("area_a < area_b").select(
        "stat_day",
        "area_a",
        "area_b",
        F.theta_sketch_estimate(F.theta_union("a", "b", lg_nom_entries)).alias(
            "cars_either"
        ),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("cars_both"),
    )


def sessionize_trips(
    passages: DataFrame, areas: DataFrame, gap_seconds: int = 1_800
) -> DataFrame:
    """Split each car's passages into trips at gaps longer than ``gap_seconds``. Zero-duration trips are dropped."""
    trip_start = F.expr(f"if(seconds - previous <= {gap_seconds}, NULL, seconds)")
    sessionized = (
        sequence_by_car(
            filter_known_areas(filter_readable_plates(passages), areas), ["area_id"]
        )
        .with_previous(previous="seconds")
        .with_running_max("start_seconds", trip_start)
        .rows()
    )
    waypoint = F.struct("seconds", "passage_id", "area_id")
    return (
        sessionized.groupBy("car", "start_seconds")
        .agg(F.min(waypoint).alias("first"), F.max(waypoint).alias("last"))
        .selectExpr(
            "car",
            "start_seconds",
            "last.seconds - start_seconds AS duration",
            "first.area_id AS origin_area",
            "last.area_id AS destination_area",
        )
        .filter("duration > 0")
    )


def trip_matrix(
    passages: DataFrame, areas: DataFrame, gap_seconds: int = 1_800
) -> DataFrame:
    """Aggregate trip count, distinct cars and total duration by departure hour, origin and destination."""
    return (
        sessionize_trips(passages, areas, gap_seconds)
        .groupBy(
            seconds_to_hour_of_day("start_seconds").alias("start_hour"),
            "origin_area",
            "destination_area",
        )
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("car").alias("cars"),
            F.sum("duration").alias("total_seconds"),
        )
    )
