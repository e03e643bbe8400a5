"""Models trained on passages: hourly volume forecasting and speed profile clustering."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.times import HOUR_SECONDS, epoch_day, floor_div
from tallyway.plans.traffic.passages import (
    parse_speed,
    filter_valid_times,
    filter_readable_plates,
)
from tallyway.plans.traffic.speeds import SPEED_BANDS, band_counts
from tallyway.sources.storage import checkpointed

# Forecast factors as (grouping columns, smoothing prior). The prior is the number of passages at which a factor
# is shrunk halfway toward 1.
_FORECAST_FACTORS = (
    (("weekday",), 1.0),
    (("hour_of_day",), 1.0),
    (("area_id", "hour_of_day"), 500.0),
)
_PROFILES_PER_PARTITION = 200_000


def forecast_volume(
    passages: DataFrame,
    areas: DataFrame,
    first_day: date,
    training_days: int,
    forecast_days: int,
) -> DataFrame:
    """Forecast each area's passages per hour for the days after the training period.

    The forecast multiplies the area's hourly mean by seasonal factors for weekday, hour of day and the area's
    deviation from the overall hourly pattern. Each factor is a smoothed ratio of observed to expected passages,
    so fitting needs only aggregations, and low-traffic areas shrink toward the network-wide pattern.
    """
    first_hour = 24 * epoch_day(first_day)
    forecast_hour = first_hour + 24 * training_days
    last_hour = forecast_hour + 24 * forecast_days - 1
    end_day = first_day + timedelta(days=training_days + forecast_days)
    in_range = passages.filter(
        f"action_time >= '{first_day}' AND action_time < '{end_day}'"
    )
    counts = (
        filter_valid_times(in_range)
        .groupBy("area_id", floor_div("seconds", HOUR_SECONDS).alias("hour"))
        .count()
    )
    hourly = (
        areas.selectExpr(
            "area_id", f"explode(sequence({first_hour}L, {last_hour}L)) AS hour"
        )
        .join(counts, ["area_id", "hour"], "left")
        .selectExpr(
            "area_id",
            "hour",
            "hour % 24 AS hour_of_day",
            "hour div 24 % 7 AS weekday",
            "coalesce(count, 0) AS actual",
        )
    )
    observed, expected = (
        F.expr(f"if(hour < {forecast_hour}, {name}, NULL)")
        for name in ("actual", "predicted")
    )
    hourly = hourly.withColumn(
        "predicted", F.avg(observed).over(Window.partitionBy("area_id"))
    )
    for group_cols, prior in _FORECAST_FACTORS:
        window = Window.partitionBy(*group_cols)
        factor = (F.sum(observed).over(window) + prior) / (
            F.sum(expected).over(window) + prior
        )
        hourly = hourly.withColumn(
            "predicted", F.col("predicted") * F.coalesce(factor, F.lit(1.0))
        )
    return hourly.filter(F.col("hour") >= forecast_hour).selectExpr(
        "area_id",
        f"timestamp_seconds(hour * {HOUR_SECONDS}) AS hour_start",
        "actual",
        "predicted",
    )


def build_speed_profiles(passages: DataFrame, min_passages: int = 10) -> DataFrame:
    """Compute each car's share of passages per speed band, for cars with at least ``min_passages`` speed readings."""
    speeds = filter_readable_plates(passages).withColumn(
        "speed", parse_speed(signed=False)
    )
    return (
        speeds.groupBy("car")
        .agg(F.count("speed").alias("measured"), *band_counts())
        .filter(F.col("measured") >= min_passages)
        .selectExpr(
            "car", *(f"{band}_count / measured AS {band}_share" for band in SPEED_BANDS)
        )
    )


def cluster_speed_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster the output of ``build_speed_profiles`` with k-means and add ``cluster_no``.

    Identical profiles are collapsed into one weighted training point. The points are hash-partitioned and sorted
    so that random initialization does not depend on the input partitioning.
    """
    features = [f"{band}_share" for band in SPEED_BANDS]
    profiles = checkpointed(profiles)
    points = profiles.groupBy(features).count()
    point_count = points.count()
    if point_count < 2:
        return profiles.withColumn("cluster_no", F.lit(0))
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    training = points.repartition(
        point_count // _PROFILES_PER_PARTITION + 1, *features
    ).sortWithinPartitions(features)
    # Random initialization on distinct points always gives k centroids. The default mode may find fewer, which fails.
    k_means = KMeans(
        k=min(num_clusters, point_count),
        initMode="random",
        seed=seed,
        weightCol="count",
        tol=0.002,
    )
    model = k_means.fit(assembler.transform(training)).setPredictionCol("cluster_no")
    return model.transform(assembler.transform(profiles)).drop("features")
