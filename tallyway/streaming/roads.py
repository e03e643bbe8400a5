"""Streaming road traffic jobs. Each record value holds the tab-separated fields of one passage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.functions.times import floor_div, floor_to
from tallyway.operators.joins import lookup_join
from tallyway.operators.merging import latest_per_key
from tallyway.operators.sequences import Sequences
from tallyway.plans.traffic.passages import FIELDS, parse_speed
from tallyway.sources.changelog import ChangeLog
from tallyway.sources.storage import checkpointed
from tallyway.sources.warehouse import Warehouse
from tallyway.streaming.base import StreamJob


def _extract_field(name: str) -> Column:
    return F.get(F.split("record_value", "\t"), FIELDS.index(name))


class MonitorSpeed(StreamJob):
    """Compute passage count and average speed per monitor over a sliding arrival-time window.

    With the defaults, Spark's sliding window would duplicate each record 60 times before aggregating. Instead, each
    batch is pre-aggregated into slide-sized panes that are exploded into windows on read. No streaming state is kept.
    """

    schema = "pane bigint, monitor_id string, car_count bigint, speed_sum bigint"

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        window_seconds: int = 300,
        slide_seconds: int = 5,
    ) -> None:
        if window_seconds % slide_seconds:
            raise ValueError("the window must be a whole number of slides")
        super().__init__(warehouse, name)
        self.window_seconds = window_seconds
        self.slide_seconds = slide_seconds

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            floor_to(F.unix_seconds("arrived_at"), self.slide_seconds).alias("pane"),
            _extract_field("monitor_id").alias("monitor_id"),
            F.lit(1).alias("car_count"),
            parse_speed(_extract_field("speed")).alias("speed_sum"),
        )

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return self.fold(batch.filter("monitor_id != '' AND speed_sum IS NOT NULL"))

    def fold(self, log: DataFrame) -> DataFrame:
        panes = log.groupBy("pane", "monitor_id")
        return panes.agg(
            F.sum("car_count").alias("car_count"), F.sum("speed_sum").alias("speed_sum")
        )

    def result(self) -> DataFrame:
        window = self.window_seconds
        slide = self.slide_seconds
        window_starts = F.expr(
            f"explode(sequence(pane - {window - slide}, pane, {slide}))"
        )
        return self.fold(
            self.log.changes().withColumn("pane", window_starts)
        ).selectExpr(
            "timestamp_seconds(pane) AS window_start",
            f"timestamp_seconds(pane + {window}) AS window_end",
            "monitor_id",
            "car_count",
            "speed_sum div car_count AS avg_speed",
        )


class Watchlist(StreamJob):
    """Emit an alert for each passage of a car that is on the watchlist at check time.

    The stream contains both topics. Records in ``list_topic`` are keyed by license plate, with the reason as the
    value or a null tombstone to remove the plate. A passage is checked at the end of its ``check_seconds`` interval
    and is re-evaluated if a watchlist update from before that time arrives late.
    """

    schema = (
        "partition_no bigint, record_offset bigint, arrived_at timestamp, car string, reason string, "
        "record_value string"
    )
    caches_batch = True

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        road_topic: str = "road",
        list_topic: str = "watchlist",
        check_seconds: int = 5,
    ) -> None:
        super().__init__(warehouse, name)
        self.road_topic = road_topic
        self.list_topic = list_topic
        self.check_seconds = check_seconds
        schema = self.schema.replace("reason string", "check_no bigint")
        self.passages, self.edits = (
            ChangeLog.open(warehouse, f"{name}_{suffix}", schema, lambda df: df)
            for suffix in ("passages", "edits")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_passage = F.col("topic") == self.road_topic
        return stream.filter(
            F.col("topic").isin(self.road_topic, self.list_topic)
        ).select(
            *("partition_no", "record_offset", "arrived_at", "record_value"),
            F.when(is_passage, _extract_field("car"))
            .otherwise(F.col("record_key"))
            .alias("car"),
            floor_div(F.unix_seconds("arrived_at"), self.check_seconds).alias(
                "check_no"
            ),
            is_passage.alias("is_passage"),
        )

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        valid_records = batch.filter("car IS NOT NULL")
        passages, edits = (
            valid_records.filter(cond).drop("is_passage")
            for cond in ("is_passage", "NOT is_passage")
        )
        self.passages.write(passages, batch_id)
        self.edits.write(edits, batch_id)
        pending_passages = passages.unionByName(
            self._overtaken(edits, batch_id), allowMissingColumns=True
        )
        edit_expr = "struct(arrived_at, partition_no, record_offset, record_value AS reason) AS edit"
        edit_history = self.edits.changes().selectExpr("car", "check_no", edit_expr)
        candidate_passages = lookup_join(
            pending_passages,
            edit_history.select("car").distinct(),
            ["car"],
            "left_semi",
        )
        matching_edits = lookup_join(
            edit_history,
            pending_passages.select("car").distinct(),
            ["car"],
            "left_semi",
        )
        timeline = checkpointed(
            candidate_passages.unionByName(matching_edits, allowMissingColumns=True)
        )
        return (
            Sequences.of(
                timeline.withColumn("is_passage", F.isnull("edit")),
                ["car"],
                ["check_no", "is_passage"],
            )
            .with_running_max("last_edit", "edit")
            .rows()
            .filter(
                "is_passage AND (last_edit.reason IS NOT NULL OR batches IS NOT NULL)"
            )
            .select(
                "partition_no",
                "record_offset",
                "arrived_at",
                "car",
                "last_edit.reason",
                "record_value",
            )
        )

    def _overtaken(self, edits: DataFrame, batch_id: int) -> DataFrame:
        """Return passages from earlier batches whose check time follows a late-arriving edit to their plate."""
        min_check_no = F.lit(edits.agg(F.min("check_no")).first()[0])
        recent_passages = self.passages.changes(last=batch_id - 1).filter(
            F.col("check_no") >= min_check_no
        )
        earliest_edits = edits.groupBy("car").agg(F.min("check_no").alias("edited"))
        return (
            lookup_join(recent_passages, earliest_edits, ["car"])
            .filter("check_no >= edited")
            .drop("edited")
        )

    def fold(self, log: DataFrame) -> DataFrame:
        return latest_per_key(log, ["partition_no", "record_offset"], ["batches"])

    def result(self) -> DataFrame:
        return super().result().filter("reason IS NOT NULL")
