"""Reports for each task type, as DataFrames with a ``task_id`` column.

Each report class takes an optional task id. Without one, it processes all tasks of its type in shared scans.
A task that is unknown or is missing a parameter produces no rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.operators.joins import broadcast_if_small
from tallyway.plans.traffic import areas, encounters, monitors, sampling, speeds, tracks
from tallyway.plans.traffic.passages import FIELDS, filter_cars
from tallyway.plans.traffic.tasks import join_tasks, get_runnable_tasks
from tallyway.session import run_concurrently
from tallyway.sources.jdbc import Database
from tallyway.sources.storage import checkpointed, staged
from tallyway.sources.tables import read_tables
from tallyway.sources.warehouse import Warehouse

_TASK_KEY = ["task_id"]
_DETAIL_COLUMNS = [
    "task_id",
    "passage_id",
    "pass_date",
    "monitor_id",
    "camera_id",
    "car",
    "action_time",
    "speed",
    "road_id",
]


@dataclass(frozen=True)
class TrafficInputs:
    """Input tables for the traffic jobs, read from files, the catalog or a database."""

    tasks: DataFrame
    passages: DataFrame
    cameras: DataFrame
    areas: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> TrafficInputs:
        """Read each input from the Parquet table of the same name in ``data_dir``."""
        return cls(
            *read_tables(spark, data_dir, "tasks", "passages", "cameras", "areas")
        )

    def with_database(self, database: Database) -> TrafficInputs:
        """Return a copy with tasks and areas from the database tables ``task`` and ``area_info``, each read once."""
        spark = self.passages.sparkSession
        tasks, known_areas = (
            staged(database.read(spark, name)) for name in ("task", "area_info")
        )
        return replace(self, tasks=tasks, areas=known_areas)

    def with_loaded_files(self, warehouse: Warehouse) -> TrafficInputs:
        """Return a copy with the passages and cameras written by ``load_traffic_files``.

        The files have no ``passage_id``, so a hash of each row's file name and row index is used to break ties.
        """
        passage_id_expr = (
            "xxhash64(_metadata.file_name, _metadata.row_index) AS passage_id"
        )
        passages = warehouse.read("monitor_flow_action").selectExpr(
            passage_id_expr, *FIELDS
        )
        return replace(
            self, passages=passages, cameras=warehouse.read("monitor_camera_info")
        )


class MonitorFlowReports:
    """Reports for ``monitor_flow`` tasks.

    Each task ranks the top ``num_speed_monitors`` monitors by speeding and tracks ``cohort_size`` cars that passed
    ``cohort_monitor``.
    """

    def __init__(
        self,
        inputs: TrafficInputs,
        task_id: int | None = None,
        num_speed_monitors: int = 5,
        cohort_monitor: str = "0001",
        cohort_size: int = 20,
    ) -> None:
        self.inputs = inputs
        self.speed_monitors = num_speed_monitors
        self.cohort_monitor = cohort_monitor
        self.cohort_size = cohort_size
        self.tasks = get_runnable_tasks(inputs.tasks, "monitor_flow", task_id)
        self.calendar = self.tasks.calendar(inputs.passages, "top_num")
        self.passages = self.tasks.within_dates(inputs.passages).join(
            self.calendar, "pass_date"
        )
        self.cameras_seen = self.details = self.passages

    @cached_property
    def activity(self) -> DataFrame:
        """The ``monitor_activity`` counts for each task."""
        return monitors.monitor_activity(self.passages, [*_TASK_KEY, "top_num"])

    @cached_property
    def _busiest(self) -> DataFrame:
        top_monitors = monitors.top_monitors(
            self.activity,
            self.inputs.cameras,
            F.col("top_num"),
            [*_TASK_KEY, "top_num"],
        )
        return top_monitors.drop("top_num")

    @cached_property
    def _speeding(self) -> DataFrame:
        return speeds.top_speed_monitors(self.activity, self.speed_monitors, _TASK_KEY)

    @cached_property
    def _cohort(self) -> DataFrame:
        return tracks.monitor_cohort(
            self.passages, self.cohort_monitor, self.cohort_size, _TASK_KEY
        )

    def share_scans(self) -> None:
        """Eagerly materialize the intermediate results that several reports share.

        One per-camera aggregation feeds the health totals and both rankings. One more scan stages the passages
        of the ranked monitors and of the cohort for the three passage-level reports. Each passage is staged
        once, regardless of how many tasks use it.
        """
        camera_activity = monitors.monitor_activity(
            self.passages, [*_TASK_KEY, "top_num", "camera_id"]
        )
        self.activity = self.cameras_seen = checkpointed(camera_activity)
        checkpoint_jobs = (
            partial(checkpointed, df)
            for df in (self._busiest, self._speeding, self._cohort)
        )
        self._busiest, self._speeding, self._cohort = run_concurrently(
            self.passages.sparkSession, *checkpoint_jobs
        )
        monitor_ids = self._busiest.select("monitor_id").union(
            self._speeding.select("monitor_id")
        )
        monitor_ids = broadcast_if_small(
            monitor_ids,
            self.tasks.sizes["top_num"] + self.speed_monitors * len(self.tasks),
        )
        cohort_cars = broadcast_if_small(
            self._cohort.select("car"), self.cohort_size * len(self.tasks)
        )
        detail_filter = F.col("monitor_id").isin(monitor_ids) | F.col("car").isin(
            cohort_cars
        )
        staged_passages = staged(
            self.tasks.within_dates(self.inputs.passages)
            .filter(detail_filter)
            .select(_DETAIL_COLUMNS[1:])
        )
        self.details = staged_passages.join(self.calendar, "pass_date")

    def state(self) -> DataFrame:
        """Return one row of camera health totals per task, even if it has no passages or the registry is empty."""
        task_ids = self.tasks.rows.select(_TASK_KEY)
        # Each task reports on every registered camera, so the cross join produces only pairs the result needs.
        registry = monitors.registered_cameras(self.inputs.cameras)
        task_cameras = registry.crossJoin(broadcast_if_small(task_ids, len(self.tasks)))
        totals = monitors.monitor_state(
            monitors.monitor_health(self.cameras_seen, task_cameras, _TASK_KEY),
            _TASK_KEY,
        )
        return task_ids.join(totals, _TASK_KEY, "left").fillna(0).fillna("")

    def top_monitors(self) -> DataFrame:
        """Return the ``top_num`` busiest registered monitors for each task."""
        return self._busiest

    def top_monitor_details(self) -> DataFrame:
        """Return all passages at the ``top_monitors``."""
        top_monitors = broadcast_if_small(self._busiest, self.tasks.sizes["top_num"])
        return self.details.join(
            top_monitors, [*_TASK_KEY, "monitor_id"], "left_semi"
        ).select(_DETAIL_COLUMNS)

    def top_speed_monitors(self) -> DataFrame:
        """Return the monitors with the most speeding."""
        return self._speeding

    def fastest_passages(self, count: int = 10) -> DataFrame:
        """Return the ``count`` fastest passages at each of the ``top_speed_monitors``."""
        top_speed_monitors = broadcast_if_small(
            self._speeding, self.speed_monitors * len(self.tasks)
        )
        fastest = speeds.fastest_passages(
            self.details, top_speed_monitors, count, _TASK_KEY
        )
        return fastest.select(
            *_DETAIL_COLUMNS[:2], "monitor_rank", "speed_rank", *_DETAIL_COLUMNS[2:]
        )

    def cars_in_both_areas(
        self, first_area_id: str = "01", second_area_id: str = "02"
    ) -> DataFrame:
        """Return the cars seen in both areas."""
        return areas.cars_in_all_areas(
            self.passages, [first_area_id, second_area_id], _TASK_KEY
        )

    def cohort(self) -> DataFrame:
        """Return up to ``cohort_size`` cars per task that passed ``cohort_monitor``."""
        return self._cohort

    def cohort_tracks(self) -> DataFrame:
        """Return the timestamped tracks of the ``cohort`` across all monitors."""
        cohort = broadcast_if_small(self._cohort, self.cohort_size * len(self.tasks))
        passages = self.details.select(
            *_TASK_KEY, "passage_id", "car", "monitor_id", "action_time"
        )
        return tracks.timed_tracks(
            checkpointed(filter_cars(passages, cohort, _TASK_KEY)), _TASK_KEY
        )


class CarSample:
    """A seeded sample of cars for the ``extract`` tasks, with the sampled cars' passages."""

    def __init__(
        self, inputs: TrafficInputs, task_id: int | None = None, seed: int = 0
    ) -> None:
        self.tasks = get_runnable_tasks(inputs.tasks, "extract", task_id)
        passages_in_range = self.tasks.within_dates(inputs.passages)
        calendar = self.tasks.calendar(inputs.passages, "extract_num")
        by = [*_TASK_KEY, "extract_num"]
        sample = sampling.sample_cars(
            sampling.hourly_cars_by_task(passages_in_range, calendar),
            F.col("extract_num"),
            seed,
            by,
        )
        self.draws = checkpointed(sample.drop("extract_num"))
        sampled_cars = broadcast_if_small(self.draws, self.tasks.sizes["extract_num"])
        self.passages = filter_cars(
            passages_in_range.join(calendar, "pass_date"), sampled_cars, _TASK_KEY
        )

    def details(self) -> DataFrame:
        """Return the sampled cars' passages over the full date range, each once per task."""
        return self.passages.select(_DETAIL_COLUMNS)


class CompanionReports:
    """Reports for ``companion`` tasks, each of which specifies a list of cars."""

    def __init__(self, inputs: TrafficInputs, task_id: int | None = None) -> None:
        self.tasks = get_runnable_tasks(inputs.tasks, "companion", task_id)
        self.in_range = join_tasks(inputs.passages, self.tasks)
        listed_cars = self.tasks.rows.selectExpr("task_id", "explode(cars) AS car")
        self.cars = broadcast_if_small(listed_cars, self.tasks.sizes["cars"])

    def passages(self) -> DataFrame:
        """Return the passages of the listed cars."""
        return filter_cars(self.in_range, self.cars, _TASK_KEY).select(
            "task_id", "passage_id", *FIELDS
        )

    def companions(self, min_slots: int = 2) -> DataFrame:
        """Return the cars that co-occur with a listed car in at least ``min_slots`` slots."""
        return encounters.companion_cars(self.in_range, self.cars, min_slots, _TASK_KEY)
