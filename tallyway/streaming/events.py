"""Streaming clickstream metrics. Input streams use the event table's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.times import HOUR_MS, floor_div, floor_to
from tallyway.operators.joins import lookup_join
from tallyway.operators.sequences import Sequences
from tallyway.plans.clickstream.events import (
    CHARGE_REQUEST,
    CHARGE_SUCCESS,
    PAGE_VIEW,
    SESSION_GAP_MS,
    filter_by_event_type,
)
from tallyway.plans.clickstream.rollups import with_platform_rollup
from tallyway.sources.changelog import ChangeLog
from tallyway.sources.warehouse import Warehouse
from tallyway.streaming.base import StreamJob


def _time_range_predicate(
    batch: DataFrame, margin_ms: int, start_col: str, end_col: str
) -> str:
    """Build a predicate for log rows within ``margin_ms`` of the batch's time range, enabling Parquet data skipping."""
    min_ms, max_ms = batch.agg(F.min("s_time"), F.max("s_time")).first()
    return (
        "false"
        if min_ms is None
        else f"{end_col} >= {min_ms - margin_ms} AND {start_col} <= {max_ms + margin_ms}"
    )


class HourlyActivity(StreamJob):
    """Compute page views and exact distinct visitor counts per hour and platform.

    Each hour's deduplicated visitors are stored in a separate table. A batch reads only the affected
    hours and logs the increments to their counts.
    """

    schema = "hour_ms bigint, platform string, pv bigint, active_users bigint"
    caches_batch = True

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        super().__init__(warehouse, name)
        schema = "hour_ms bigint, platform string, u_ud string"
        self.visitors = ChangeLog.open(
            warehouse, f"{name}_visitors", schema, lambda df: df
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        views = filter_by_event_type(stream, PAGE_VIEW).withColumn(
            "hour_ms", floor_to("s_time", HOUR_MS)
        )
        return with_platform_rollup(views).select(
            "hour_ms", "platform", "u_ud", "s_time"
        )

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        history = self.visitors.changes(last=batch_id - 1).filter(
            _time_range_predicate(batch, HOUR_MS, "hour_ms", "hour_ms")
        )
        existing_visitors = history.join(
            batch.select("hour_ms").distinct(), "hour_ms", "left_semi"
        )
        batch_visitors = batch.filter("u_ud IS NOT NULL").drop("s_time").distinct()
        self.visitors.write(
            batch_visitors.join(existing_visitors, batch_visitors.columns, "left_anti"),
            batch_id,
        )
        views = batch.selectExpr(
            "hour_ms", "platform", "1L AS pv", "0L AS active_users"
        )
        return self.fold(
            views.union(
                self.visitors.changes(batch_id).selectExpr(
                    "hour_ms", "platform", "0L", "1L"
                )
            )
        )

    def fold(self, log: DataFrame) -> DataFrame:
        return log.groupBy("hour_ms", "platform").agg(
            *(F.sum(name).alias(name) for name in ("pv", "active_users"))
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .selectExpr("timestamp_millis(hour_ms) AS hour_start", "* EXCEPT (hour_ms)")
        )


class VisitorSessions(StreamJob):
    """Sessionize each visitor's events, starting a new session after more than ``gap_ms`` of inactivity.

    Unlike with a watermarked session window, a late event can extend a session or merge two regardless of
    their age. The log records new sessions with ``weight`` 1 and retracts the ones they replace with -1.
    """

    schema = "u_ud string, start_ms bigint, end_ms bigint, event_count bigint, page_views bigint, weight bigint"
    caches_batch = True

    def __init__(
        self, warehouse: Warehouse, name: str, gap_ms: int = SESSION_GAP_MS
    ) -> None:
        super().__init__(warehouse, name)
        self.gap_ms = gap_ms

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("u_ud IS NOT NULL").select("u_ud", "s_time", "en")

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        # Events in a gap-sized bucket share a session, so pre-aggregate before the window to limit skew from crawlers.
        partial_sessions = batch.groupBy(
            "u_ud", floor_div("s_time", self.gap_ms).alias("slot")
        ).agg(
            F.min("s_time").alias("start_ms"),
            F.max("s_time").alias("end_ms"),
            F.count("*").alias("event_count"),
            F.expr(f"count_if(en = '{PAGE_VIEW}') AS page_views"),
        )
        history = self.log.changes(last=batch_id - 1).filter(
            _time_range_predicate(batch, self.gap_ms, "start_ms", "end_ms")
        )
        existing_sessions = self.fold(
            history.join(batch.select("u_ud").distinct(), "u_ud", "left_semi")
        )
        visitor_window = Window.partitionBy("u_ud").orderBy(
            "start_ms", "end_ms", "weight"
        )
        idle_ms = F.col("start_ms") - F.max("end_ms").over(
            visitor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        retraction = (
            "if(weight > 0, array(start_ms, end_ms, event_count, page_views, -1), NULL)"
        )
        merged = (
            "array(min(start_ms), max(end_ms), sum(event_count), sum(page_views), 1)"
        )
        return (
            partial_sessions.unionByName(existing_sessions, allowMissingColumns=True)
            .withColumn("opens", idle_ms > self.gap_ms)
            .withColumn("session", F.count_if("opens").over(visitor_window))
            .groupBy("u_ud", "session")
            .agg(
                F.expr(
                    f"if(any(weight IS NULL), array_append(collect_list({retraction}), {merged}), NULL) AS entries"
                )
            )
            .selectExpr("u_ud", "explode(entries) AS entry")
            .selectExpr(
                "u_ud",
                *(
                    f"entry[{i}] AS {name}"
                    for i, name in enumerate(existing_sessions.columns[1:])
                ),
            )
        )

    def fold(self, log: DataFrame) -> DataFrame:
        sessions = log.groupBy(
            "u_ud", "start_ms", "end_ms", "event_count", "page_views"
        )
        return sessions.agg(F.sum("weight").alias("weight")).filter("weight != 0")

    def result(self) -> DataFrame:
        return super().result().drop("weight")


class OrderPayments(StreamJob):
    """Match each charge request to the next payment for the same order within the time limit, if any.

    Either event may arrive first, with any delay. Requests and payments are unioned into one timeline per order,
    where each request looks up the next payment. This avoids a many-to-many self-join for orders with many of both.
    """

    schema = (
        "row_key string, oid string, s_time bigint, is_payment boolean, paid_ms bigint"
    )
    caches_batch = True

    def __init__(
        self, warehouse: Warehouse, name: str, within_ms: int = HOUR_MS
    ) -> None:
        super().__init__(warehouse, name)
        self.within_ms = within_ms

    def prepare(self, stream: DataFrame) -> DataFrame:
        orders = filter_by_event_type(stream, CHARGE_REQUEST, CHARGE_SUCCESS).filter(
            "oid IS NOT NULL"
        )
        return orders.selectExpr(
            "row_key", "oid", "s_time", f"en = '{CHARGE_SUCCESS}' AS is_payment"
        )

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        history = self.log.changes(last=batch_id - 1).filter(
            _time_range_predicate(batch, self.within_ms, "s_time", "s_time")
        )
        existing_events = self.fold(
            lookup_join(history, batch.select("oid").distinct(), ["oid"], "left_semi")
        )
        timeline = batch.withColumn("is_new", F.lit(True)).unionByName(
            existing_events, allowMissingColumns=True
        )
        descending_order = [F.desc("s_time"), F.desc("is_payment")]
        return (
            Sequences.of(
                timeline,
                ["oid"],
                descending_order,
                sized_by=batch.select("oid").union(history.select("oid")),
            )
            .with_running_min("next_ms", F.expr("if(is_payment, s_time, NULL)"))
            .rows()
            .selectExpr(
                "*",
                f"if(NOT is_payment AND next_ms - s_time <= {self.within_ms}, next_ms, NULL) AS answer",
            )
            .filter(
                "is_new OR answer IS NOT NULL AND (paid_ms IS NULL OR answer < paid_ms)"
            )
            .selectExpr("row_key", "oid", "s_time", "is_payment", "answer AS paid_ms")
        )

    def fold(self, log: DataFrame) -> DataFrame:
        return log.groupBy("row_key", "oid", "s_time", "is_payment").agg(
            F.min("paid_ms").alias("paid_ms")
        )

    def result(self) -> DataFrame:
        requests = super().result().filter("NOT is_payment")
        return requests.selectExpr(
            "row_key", "oid", "s_time AS requested_ms", "paid_ms"
        )
