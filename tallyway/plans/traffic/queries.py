"""Traffic queries over a directory of Parquet tables. Queries that write tables use a temporary warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.operators.summaries import merge_averages, merge_histograms
from tallyway.plans.traffic import (
    areas,
    encounters,
    models,
    monitors,
    routes,
    sampling,
    speeds,
    tasks,
    tracks,
)
from tallyway.plans.traffic.convoys import ConvoySearch
from tallyway.plans.traffic.passages import FIELDS, filter_area, normalize
from tallyway.plans.traffic.reports import (
    CarSample,
    CompanionReports,
    MonitorFlowReports,
    TrafficInputs,
)
from tallyway.sources.jdbc import Database
from tallyway.sources.tables import read_table, read_tables
from tallyway.sources.warehouse import Warehouse


def task_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each task's JSON parameters into typed columns."""
    return tasks.task_parameters(read_table(spark, data_dir, "tasks"))


def normalize_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed passages with zero-padded ids and register them as the temp view ``typed_passages``."""
    normalize(read_table(spark, data_dir, "passages")).createOrReplaceTempView(
        "typed_passages"
    )
    return spark.table("typed_passages")


def top_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest registered monitors in each task's date range."""
    return MonitorFlowReports(TrafficInputs.read(spark, data_dir)).top_monitors()


def top_monitor_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all passages at each task's busiest monitors."""
    return MonitorFlowReports(TrafficInputs.read(spark, data_dir)).top_monitor_details()


def top_speed_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five monitors by speeding in each task's date range, with their speed band counts."""
    return MonitorFlowReports(TrafficInputs.read(spark, data_dir)).top_speed_monitors()


def fastest_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest passages at each of the top five monitors by speeding."""
    return MonitorFlowReports(TrafficInputs.read(spark, data_dir)).fastest_passages()


def area_passages(spark: SparkSession, data_dir: str, area_id: str = "01") -> DataFrame:
    """Return the given area's passages in each ``monitor_flow`` task's date range."""
    task_passages = MonitorFlowReports(TrafficInputs.read(spark, data_dir)).passages
    return filter_area(task_passages, area_id).select("task_id", "passage_id", *FIELDS)


def cars_in_both_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cars seen in both area 01 and area 02 during each task's date range."""
    return MonitorFlowReports(TrafficInputs.read(spark, data_dir)).cars_in_both_areas()


def monitor_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's cohort of twenty cars that passed monitor 0001."""
    return MonitorFlowReports(TrafficInputs.read(spark, data_dir)).cohort()


def cohort_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamped tracks of twenty cars that passed monitor 0001, for each task."""
    return MonitorFlowReports(TrafficInputs.read(spark, data_dir)).cohort_tracks()


def area_road_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic volume per area and road, broken down by monitor."""
    return areas.area_road_flow(*read_tables(spark, data_dir, "passages", "areas"))


def route_conversion(
    spark: SparkSession, data_dir: str, task_id: int | None = None
) -> DataFrame:
    """Compute the conversion funnel along the given task's route, or every task's route by default."""
    tasks_df, passages = read_tables(spark, data_dir, "tasks", "passages")
    return routes.route_conversion(
        passages, tasks.get_runnable_tasks(tasks_df, "route", task_id)
    )


def hourly_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cars per hour, which form the sampling population."""
    return sampling.hourly_cars(read_table(spark, data_dir, "passages"))


def sample_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly quotas for each sampling task, including hours with a quota of zero."""
    tasks_df, passages = read_tables(spark, data_dir, "tasks", "passages")
    extract_tasks = tasks.get_runnable_tasks(tasks_df, "extract")
    population = sampling.hourly_cars_by_task(
        extract_tasks.within_dates(passages),
        extract_tasks.calendar(passages, "extract_num"),
    )
    return sampling.sample_quotas(
        population, F.col("extract_num"), ["task_id", "extract_num"]
    ).drop("extract_num")


def sampled_car_details(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return all passages in the task's date range for the cars sampled by ``random_car_extract``."""
    return CarSample(TrafficInputs.read(spark, data_dir), seed=seed).details()


def listed_car_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all passages of the cars listed in each task."""
    return CompanionReports(TrafficInputs.read(spark, data_dir)).passages()


def companion_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cars that repeatedly pass the same monitors at the same time as a listed car."""
    return CompanionReports(TrafficInputs.read(spark, data_dir)).companions()


def monitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passage count and reporting cameras for each monitor."""
    return monitors.monitor_summary(read_table(spark, data_dir, "passages"))


def monitor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return camera health for each registered monitor, listing the cameras that never reported."""
    passages, cameras = read_tables(spark, data_dir, "passages", "cameras")
    return monitors.monitor_health(passages, monitors.registered_cameras(cameras))


def camera_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which a registered camera reported no passages."""
    return monitors.camera_outages(*read_tables(spark, data_dir, "passages", "cameras"))


def speed_band_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monitor's passages in four speed bands and rank the monitors by speeding."""
    return speeds.speed_band_ranking(
        monitors.monitor_activity(read_table(spark, data_dir, "passages"))
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 85th and 99th percentile speed for each monitor."""
    return speeds.speed_percentiles(read_table(spark, data_dir, "passages"))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when traffic at each monitor was well below that monitor's free-flow speed."""
    return speeds.congestion_episodes(read_table(spark, data_dir, "passages"))


def car_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's track: the monitors it passed, in time order."""
    return tracks.car_tracks(read_table(spark, data_dir, "passages"))


def car_track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each car's track into segments of 1,000 passages, for tracks too long to fit in a single value."""
    return tracks.track_segments(read_table(spark, data_dir, "passages"))


def slot_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cars that passed each monitor in each five-minute slot."""
    return tracks.slot_roster(read_table(spark, data_dir, "passages"))


def area_histogram_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge serialized daily histograms into one monitor histogram per area."""
    daily_histograms = areas.daily_monitor_histograms(
        read_table(spark, data_dir, "passages")
    )
    return merge_histograms(daily_histograms, ["area_id"], "monitor_infos")


def approx_area_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day and pair of areas, estimate the number of cars seen in either area and in both."""
    return areas.estimate_area_overlap(
        *read_tables(spark, data_dir, "passages", "areas")
    )


def area_trip_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by departure hour, origin area and destination area."""
    return areas.trip_matrix(*read_tables(spark, data_dir, "passages", "areas"))


def monitor_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-step conversion rate and travel time for each pair of monitors."""
    return routes.monitor_transitions(read_table(spark, data_dir, "passages"))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent routes of any length."""
    return routes.frequent_routes(read_table(spark, data_dir, "passages"))


def quickest_routes(
    spark: SparkSession, data_dir: str, origin: str = "0001"
) -> DataFrame:
    """Find the quickest route from ``origin`` to every reachable monitor, using travel times observed in tracks."""
    return routes.quickest_routes(
        routes.infer_road_links(read_table(spark, data_dir, "passages")), origin
    )


def cloned_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates seen in two different areas at almost the same time."""
    return encounters.cloned_plates(*read_tables(spark, data_dir, "passages", "areas"))


def convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all cars for groups that travel together."""
    return ConvoySearch().groups(read_table(spark, data_dir, "passages"))


def traffic_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    training_days: int = 11,
) -> DataFrame:
    """Return forecast and actual hourly passage counts per area for the three days after the training period."""
    passages, known_areas = read_tables(spark, data_dir, "passages", "areas")
    return models.forecast_volume(
        passages, known_areas, first_day, training_days, forecast_days=3
    )


def driver_speed_clusters(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Cluster cars into four driving styles by their speed band distribution."""
    return models.cluster_speed_profiles(
        models.build_speed_profiles(read_table(spark, data_dir, "passages")), seed=seed
    )
