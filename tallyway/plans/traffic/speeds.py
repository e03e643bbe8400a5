"""Speed bands, speeding rankings and speed distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.times import floor_div
from tallyway.operators.joins import lookup_join
from tallyway.operators.projection import with_computed
from tallyway.operators.ranking import exact_percentiles, number_rows, top_per_group
from tallyway.plans.traffic.passages import (
    SLOT_SECONDS,
    parse_speed,
    filter_valid_times,
)

# Speed bands in km/h, slowest first. Negative speeds match no band.
SPEED_BANDS = {
    "low": "speed >= 0 AND speed < 60",
    "normal": "speed >= 60 AND speed < 90",
    "medium": "speed >= 90 AND speed < 120",
    "high": "speed >= 120",
}


def band_counts() -> list[Column]:
    """Build a ``<band>_count`` aggregate expression for each band over a numeric ``speed`` column."""
    return [
        F.expr(f"count_if({condition}) AS {band}_count")
        for band, condition in SPEED_BANDS.items()
    ]


def _speeding_sort_order() -> list[Column | str]:
    return [*(F.desc(f"{band}_count") for band in reversed(SPEED_BANDS)), "monitor_id"]


def _band_totals(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return activity.groupBy(*by, "monitor_id").agg(
        *(F.expr(f"sum({band}_count) AS {band}_count") for band in SPEED_BANDS)
    )


def speed_band_ranking(activity: DataFrame) -> DataFrame:
    """Rank the monitors in ``monitor_activity`` by speed band count: high first, then medium and so on."""
    ranked = number_rows(_band_totals(activity), _speeding_sort_order(), "rank_no")
    return ranked.withColumn("rank_no", F.col("rank_no").cast("int"))


def top_speed_monitors(
    activity: DataFrame, count: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``count`` monitors in ``monitor_activity`` by speeding, excluding those with no speed readings."""
    band_totals = _band_totals(activity.filter("measured > 0"), by)
    return top_per_group(band_totals, by, _speeding_sort_order(), count, "monitor_rank")


def fastest_passages(
    passages: DataFrame, monitors: DataFrame, count: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` fastest passages at each of ``monitors``, with ``speed_rank`` and a numeric speed."""
    keys = [*by, "monitor_id"]
    candidates = with_computed(
        passages.join(monitors, keys), "speed", parse_speed()
    ).filter("speed IS NOT NULL")
    return top_per_group(
        candidates, keys, [F.desc("speed"), "passage_id"], count, "speed_rank"
    )


def speed_percentiles(passages: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each monitor's median, 85th and 99th percentile speed using a mergeable sketch of bounded size."""
    percentiles = F.percentile_approx("speed", [0.5, 0.85, 0.99], round(1 / rank_error))
    return (
        passages.filter("monitor_id IS NOT NULL")
        .withColumn("speed", parse_speed(signed=False))
        .groupBy("monitor_id")
        .agg(F.count("speed").alias("n"), percentiles.alias("p"))
        .filter("n > 0")
        .selectExpr("monitor_id", "n", "p[0] AS p50", "p[1] AS p85", "p[2] AS p99")
    )


def congestion_episodes(
    passages: DataFrame, threshold_percent: int = 70, min_passages: int = 3
) -> DataFrame:
    """Find runs of five-minute slots where a monitor's mean speed is below ``threshold_percent`` of its free-flow speed.

    The free-flow speed (``free_speed``) is the monitor's exact 85th percentile. Window functions run only on
    histograms and slot aggregates, never on raw passages.
    """
    valid_passages = filter_valid_times(passages.filter("monitor_id IS NOT NULL"))
    speed_readings = with_computed(
        valid_passages, "speed", parse_speed(signed=False)
    ).filter("speed IS NOT NULL")
    free_flow_speeds = exact_percentiles(
        speed_readings, ["monitor_id"], "speed", 85, "free_speed", "measured"
    )
    slot_totals = speed_readings.groupBy(
        "monitor_id", floor_div("seconds", SLOT_SECONDS).alias("slot")
    ).agg(F.count("*").alias("n"), F.sum("speed").alias("total"))
    return (
        lookup_join(
            slot_totals.filter(F.col("n") >= min_passages),
            free_flow_speeds,
            ["monitor_id"],
        )
        .filter(f"100 * total < {threshold_percent} * n * free_speed")
        .withColumn(
            "run",
            F.col("slot")
            - F.row_number().over(Window.partitionBy("monitor_id").orderBy("slot")),
        )
        .groupBy("monitor_id", "run")
        .agg(
            F.timestamp_seconds(F.min("slot") * SLOT_SECONDS).alias("start_time"),
            F.timestamp_seconds((F.max("slot") + 1) * SLOT_SECONDS).alias("end_time"),
            F.max("free_speed").alias("free_speed"),
            F.sum("n").alias("passage_count"),
            (F.sum("total") / F.sum("n")).alias("avg_speed"),
        )
        .drop("run")
    )
