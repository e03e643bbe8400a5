"""Vehicle tracks: the monitors each car passed, and the cars seen at each monitor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.functions.text import concat_sorted
from tallyway.functions.times import floor_to, format_seconds, parse_seconds
from tallyway.operators.ranking import top_per_group
from tallyway.operators.sequences import Sequences
from tallyway.plans.traffic.passages import (
    SLOT_SECONDS,
    sequence_by_car,
    filter_valid_times,
)

_SLOT_PATTERN = "yyyy-MM-dd HH:mm"


def car_tracks(passages: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each car's monitors as a time-ordered, comma-separated string, with its last passage's ``pass_date``.

    A track is a single value, and Spark limits a value to 2 GB. Use ``track_segments`` if a plate can have
    hundreds of millions of passages.
    """
    aggs = {
        "last": (F.max, F.struct("seconds", "passage_id", "pass_date")),
        "passage_count": (F.sum, F.lit(1)),
    }
    ordered = sequence_by_car(
        passages.filter("monitor_id IS NOT NULL"),
        ["monitor_id", "pass_date"],
        group_cols,
    )
    return ordered.concatenate("track", "monitor_id", ",", aggs).select(
        *group_cols, "car", "last.pass_date", "track", "passage_count"
    )


def track_segments(passages: DataFrame, segment_size: int = 1_000) -> DataFrame:
    """Split tracks into bounded segments numbered from 1, so no Spark task or value holds an entire long track."""
    numbered = sequence_by_car(
        passages.filter("monitor_id IS NOT NULL"), ["monitor_id"]
    ).with_running_sum("place", F.lit(1))
    segment = F.expr(f"(place - 1) div {segment_size} + 1 AS segment_no")
    track = concat_sorted("monitor_id", ",", by="place")
    return (
        numbered.rows()
        .groupBy("car", segment)
        .agg(track.alias("track"), F.count("*").alias("passage_count"))
    )


def monitor_cohort(
    passages: DataFrame, monitor_id: str, size: int = 20, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``size`` distinct plates, in ascending order, seen at the monitor with a valid timestamp."""
    at_monitor = passages.filter(
        (F.col("monitor_id") == monitor_id) & F.col("car").isNotNull()
    )
    return top_per_group(
        filter_valid_times(at_monitor).select(*group_cols, "car").distinct(),
        group_cols,
        ["car"],
        size,
    ).drop("rank_no")


def timed_tracks(passages: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Format each car's track as a human-readable string with one ``<monitor> at <time>-->`` entry per passage."""
    ordered = sequence_by_car(
        passages.filter("monitor_id IS NOT NULL"),
        ["monitor_id", "action_time"],
        group_cols,
    )
    return ordered.concatenate(
        "track", F.expr("monitor_id || ' at ' || action_time || '-->'"), ""
    )


def slot_roster(passages: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """List the passages for each monitor and time slot as ``car=time`` entries in time order."""
    valid_passages = passages.filter("car IS NOT NULL AND monitor_id IS NOT NULL")
    rosters = Sequences.of(
        filter_valid_times(valid_passages).select(
            "monitor_id",
            floor_to("seconds", slot_seconds).alias("slot"),
            "action_time",
            "car",
        ),
        ["monitor_id", "slot"],
        ["action_time", "car"],
        sized_by=valid_passages.withColumn(
            "slot", floor_to(parse_seconds("action_time"), slot_seconds)
        ),
    ).concatenate("cars", F.expr("car || '=' || action_time"), "|")
    bounds = [
        format_seconds(F.col("slot") + offset, _SLOT_PATTERN)
        for offset in (0, slot_seconds)
    ]
    return rosters.select(
        "monitor_id", F.concat_ws("~", *bounds).alias("range_time"), "cars"
    )
