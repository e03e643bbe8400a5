"""How busy the monitors are, and whether their cameras work."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.text import concat_sorted
from tallyway.functions.times import seconds_to_date
from tallyway.plans.traffic.passages import parse_speed, filter_valid_times
from tallyway.plans.traffic.speeds import band_counts
from tallyway.sources.storage import checkpointed

CAMERA_KEY = ["monitor_id", "camera_id"]


def registered_cameras(cameras: DataFrame) -> DataFrame:
    """The distinct, complete (monitor, camera) pairs of the registry."""
    return cameras.select(CAMERA_KEY).dropna().distinct()


def monitor_activity(passages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each monitor's passages: all (``car_count``), those with a speed (``measured``) and those in each band.

    The counts add up, so one fine-grained scan can feed several reports. Counts that go unused cost nothing.
    """
    return (
        passages.filter("monitor_id IS NOT NULL")
        .withColumn("speed", parse_speed())
        .groupBy(*by, "monitor_id")
        .agg(
            F.count("*").alias("car_count"),
            F.count("speed").alias("measured"),
            *band_counts(),
        )
    )


def monitor_summary(passages: DataFrame) -> DataFrame:
    """Each monitor's reporting cameras and its number of passages (``car_count``)."""
    per_camera = passages.filter("monitor_id IS NOT NULL").groupBy(CAMERA_KEY).count()
    return per_camera.groupBy("monitor_id").agg(
        concat_sorted("camera_id", ",").alias("camera_ids"),
        F.count("camera_id").alias("camera_count"),
        F.sum("count").alias("car_count"),
    )


def monitor_health(
    passages: DataFrame, registered: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """For each registered monitor, which of its cameras reported a passage and which did not.

    Cameras are compared as sets, so a stranger that reports never hides a registered one that is silent.
    """
    seen = passages.select(*by, *CAMERA_KEY).distinct().withColumn("seen", F.lit(True))
    silent = F.col("seen").isNull()
    return (
        registered.join(seen, [*by, *CAMERA_KEY], "left")
        .groupBy(*by, "monitor_id")
        .agg(
            F.count("seen").alias("normal_cameras"),
            F.count_if(silent).alias("abnormal_cameras"),
            concat_sorted(F.when(silent, F.col("camera_id")), ",").alias("missing_ids"),
        )
        .withColumn("is_normal", F.col("abnormal_cameras") == 0)
    )


def monitor_state(health: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Totals of ``monitor_health``, with the silent cameras listed as ``monitor:camera,camera~...``."""
    fault = F.expr("if(is_normal, NULL, monitor_id || ':' || missing_ids)")
    return health.groupBy(*by).agg(
        F.expr("count_if(is_normal) AS normal_monitors"),
        F.expr("coalesce(sum(normal_cameras), 0) AS normal_cameras"),
        F.expr("count_if(NOT is_normal) AS abnormal_monitors"),
        F.expr("coalesce(sum(abnormal_cameras), 0) AS abnormal_cameras"),
        concat_sorted(fault, "~", by="monitor_id").alias("abnormal_infos"),
    )


def top_monitors(
    activity: DataFrame, cameras: DataFrame, count: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """The ``count`` registered monitors with the most passages in ``monitor_activity``.

    ``count`` may be one of the ``by`` columns. Only registered monitors are ranked, which bounds the window.
    """
    ranking = Window.partitionBy(*by).orderBy(F.desc("car_count"), "monitor_id")
    return (
        activity.groupBy(*by, "monitor_id")
        .agg(F.sum("car_count").alias("car_count"))
        .join(cameras, "monitor_id", "left_semi")
        .select(
            *by,
            "monitor_id",
            "car_count",
            F.row_number().over(ranking).alias("rank_no"),
        )
        .filter(F.col("rank_no") <= count)
    )


def camera_outages(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """The maximal runs of days on which a registered camera was silent, within the days the data spans.

    An outage is the gap before a reporting day, so no camera-by-day calendar is ever built. The day after
    the period counts as a reporting day for every camera, which closes the last gap.
    """
    reports = checkpointed(
        filter_valid_times(passages)
        .select(*CAMERA_KEY, seconds_to_date("seconds").alias("day"))
        .distinct()
    )
    first_day, last_day = (
        F.lit(day).cast("date")
        for day in reports.agg(F.min("day"), F.max("day")).first()
    )
    registered = registered_cameras(cameras)
    previous_report = F.lag("day").over(Window.partitionBy(CAMERA_KEY).orderBy("day"))
    return (
        reports.join(registered, CAMERA_KEY, "left_semi")
        .unionByName(registered.withColumn("day", last_day + 1))
        .withColumns(
            {
                "first_day": F.coalesce(previous_report + 1, first_day),
                "last_day": F.col("day") - 1,
            }
        )
        .selectExpr(
            *CAMERA_KEY,
            "first_day",
            "last_day",
            "datediff(day, first_day) AS silent_days",
        )
        .filter("silent_days > 0")
    )
