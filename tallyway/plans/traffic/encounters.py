"""Detection of co-occurring cars and of cloned plates, which are seen in two areas at nearly the same time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.times import HOUR_SECONDS, floor_div, periods_within
from tallyway.operators.joins import broadcast_if_small
from tallyway.operators.sequences import split_hot_keys
from tallyway.operators.summaries import checkpoint_and_count
from tallyway.plans.traffic.passages import (
    SLOT_SECONDS,
    filter_cars,
    filter_known_areas,
    filter_valid_times,
    filter_readable_plates,
)


def companion_cars(
    passages: DataFrame, cars: DataFrame, min_slots: int = 2, by: Sequence[str] = ()
) -> DataFrame:
    """For each plate in ``cars``, find the other cars that share at least ``min_slots`` five-minute monitor slots.

    Only the target cars' slots are joined, so the cost scales with ``cars`` rather than quadratically with slot size.
    """

    def assign_slots(df: DataFrame) -> DataFrame:
        slot = floor_div("seconds", SLOT_SECONDS).alias("slot")
        return filter_valid_times(filter_readable_plates(df)).select(
            *by, "monitor_id", slot, "car"
        )

    keys = [*by, "monitor_id", "slot"]
    targets = broadcast_if_small(
        *checkpoint_and_count(assign_slots(filter_cars(passages, cars, by)).distinct())
    )
    others = (
        assign_slots(passages)
        .join(targets, keys, "left_semi")
        .distinct()
        .withColumnRenamed("car", "companion")
    )
    return (
        others.join(targets, keys)
        .filter("car != companion")
        .groupBy(*by, "car", "companion")
        .agg(F.count("*").alias("shared_slots"))
        .filter(F.col("shared_slots") >= min_slots)
    )


def _find_close_sightings(reports: DataFrame, within_seconds: int) -> DataFrame:
    """Deduplicate sightings per car and hour, dropping those with no other report within ``within_seconds``."""
    window = Window.partitionBy("car", "hour").orderBy("seconds", "area_id")
    return (
        reports.select(
            "*",
            F.lag("seconds").over(window).alias("before"),
            F.lag("area_id").over(window).alias("area_before"),
            F.lead("seconds").over(window).alias("after"),
        )
        .filter("NOT (seconds <=> before AND area_id <=> area_before)")
        .filter(
            f"seconds - before <= {within_seconds} OR after - seconds <= {within_seconds}"
        )
        .select(reports.columns)
    )


def cloned_plates(
    passages: DataFrame, areas: DataFrame, within_seconds: int = 10
) -> DataFrame:
    """Find plates with pairs of sightings in different areas at most ``within_seconds`` apart.

    Pairs are counted without a self-join: for each sighting, count the car's sightings within the time range and
    subtract those in the same area. Windows are partitioned by car and hour, with an overlap at the boundaries,
    so a hot plate is distributed across tasks.

    Deduplication reuses the window shuffle. Hot plates are also deduplicated beforehand, since a burst of
    duplicate reports could skew a single hour's partition.
    """
    readable = filter_readable_plates(passages)
    sightings = filter_valid_times(filter_known_areas(readable, areas)).select(
        "car", "area_id", "seconds"
    )
    regular, hot = split_hot_keys(sightings, ["car"], sized_by=readable)
    reports = regular if hot is None else regular.union(hot.distinct())

    def count_in_range(*extra_keys: str) -> Column:
        window = Window.partitionBy("car", "hour", *extra_keys).orderBy("seconds")
        return F.count("*").over(window.rangeBetween(-within_seconds, within_seconds))

    return (
        reports.withColumn(
            "hour", periods_within("seconds", within_seconds, HOUR_SECONDS)
        )
        .transform(_find_close_sightings, within_seconds)
        .withColumn("partners", count_in_range() - count_in_range("area_id"))
        .filter(
            (F.col("partners") > 0)
            & (F.col("hour") == floor_div("seconds", HOUR_SECONDS))
        )
        .groupBy("car")
        .agg(
            F.expr("sum(partners) div 2 AS conflicts"),
            F.timestamp_seconds(F.min("seconds")).alias("first_time"),
            F.timestamp_seconds(F.max("seconds")).alias("last_time"),
        )
    )
