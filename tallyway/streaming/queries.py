"""Streaming queries over a folder of Parquet tables.

Each query replays archived rows through a streaming job, stopping and restarting it halfway, and returns the
job's stored result once all input has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.plans.traffic.passages import FIELDS
from tallyway.sources.tables import read_table
from tallyway.sources.warehouse import Warehouse
from tallyway.streaming import topics
from tallyway.streaming.base import StreamJob
from tallyway.streaming.counts import RunningWordCount, WindowedSum, WindowedWordCount
from tallyway.streaming.events import HourlyActivity, OrderPayments, VisitorSessions
from tallyway.streaming.roads import MonitorSpeed, Watchlist
from tallyway.streaming.sources import replay


def _read_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records").filter(F.col("topic") == name)


def _replay_records(
    records: DataFrame, job: StreamJob | topics.TopicArchive
) -> DataFrame:
    replay(records, job.start, F.unix_micros("arrived_at"))
    return job.result()


def _replay_events(
    spark: SparkSession, data_dir: str, job: StreamJob, *columns: str
) -> DataFrame:
    replay(
        read_table(spark, data_dir, "eventlog").select("s_time", "en", *columns),
        job.start,
        "s_time",
    )
    return job.result()


def stream_monitor_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passage count and average speed per monitor over a five-minute window sliding every five seconds."""
    return _replay_records(
        _read_topic(spark, data_dir, "road"),
        MonitorSpeed(Warehouse.scratch(spark), "monitor_speed"),
    )


def stream_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each passage of a watchlisted car, applying watchlist updates as they arrive."""
    records = read_table(spark, data_dir, "topic_records").filter(
        "topic IN ('road', 'watchlist')"
    )
    return _replay_records(records, Watchlist(Warehouse.scratch(spark), "alerts"))


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in three-second tumbling windows."""
    job = WindowedWordCount(Warehouse.scratch(spark), "word_counts", length="3 seconds")
    return _replay_records(_read_topic(spark, data_dir, "words"), job)


def stream_sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words over a six-second window sliding every three seconds."""
    job = WindowedWordCount(
        Warehouse.scratch(spark), "word_counts", length="6 seconds", slide="3 seconds"
    )
    return _replay_records(_read_topic(spark, data_dir, "words"), job)


def stream_running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word since the start of the stream."""
    return _replay_records(
        _read_topic(spark, data_dir, "words"),
        RunningWordCount(Warehouse.scratch(spark), "word_totals"),
    )


def stream_batch_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum numbers in five-second tumbling windows."""
    return _replay_records(
        _read_topic(spark, data_dir, "numbers"),
        WindowedSum(Warehouse.scratch(spark), "sums"),
    )


def stream_resumable_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest records from all topics into a table exactly once across a restart."""
    job = topics.TopicArchive(Warehouse.scratch(spark), "records")
    return _replay_records(read_table(spark, data_dir, "topic_records"), job)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute hourly page views and active visitors per platform from the event stream."""
    return _replay_events(
        spark,
        data_dir,
        HourlyActivity(Warehouse.scratch(spark), "hourly_activity"),
        "pl",
        "u_ud",
    )


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream per visitor with a six-minute inactivity timeout."""
    return _replay_events(
        spark, data_dir, VisitorSessions(Warehouse.scratch(spark), "sessions"), "u_ud"
    )


def stream_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each charge request to the payment that follows within an hour, if any."""
    return _replay_events(
        spark,
        data_dir,
        OrderPayments(Warehouse.scratch(spark), "payments"),
        "row_key",
        "oid",
    )


def consume_from_offsets(
    spark: SparkSession, data_dir: str, group: str = "archive", topic: str = "road"
) -> DataFrame:
    """Return a consumer group's unread records, persisting them before its offsets are committed."""
    warehouse = Warehouse.scratch(spark)
    offsets = topics.offset_table(warehouse)
    topics.import_commits(offsets, _read_topic(spark, data_dir, "offsets"))

    def write_records(records: DataFrame) -> None:
        columns = [
            "partition_no",
            "record_offset",
            "record_key",
            "record_value",
            "start_offset",
            "next_offset",
        ]
        warehouse.publish("delivered", records.select(columns))

    topics.consume(
        read_table(spark, data_dir, "topic_records"),
        offsets,
        group,
        topic,
        write_records,
    )
    return warehouse.read("delivered")


def publish_records(
    spark: SparkSession, data_dir: str, topic: str = "road_out"
) -> DataFrame:
    """Publish every passage, keyed by car, to a topic with three partitions and return the published records."""
    warehouse = Warehouse.scratch(spark)
    passages = read_table(spark, data_dir, "passages")
    messages = topics.to_messages(
        passages, "passage_id", FIELDS, partitions=3, key="car"
    )
    topics.send_to_table(messages, warehouse, topic)
    return (
        topics.topic_table(warehouse, topic)
        .read()
        .withColumnRenamed("source_id", "passage_id")
    )
