"""Tests for streaming jobs (out-of-order data, restarts, replayed batches) and batch access to topics."""

from __future__ import annotations

import os
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyway.plans.traffic.passages import FIELDS
from tallyway.session import overridden
from tallyway.sources.tables import read_table
from tallyway.streaming import queries, sources, sql, topics
from tallyway.streaming.counts import RunningWordCount, WindowedSum, WindowedWordCount
from tallyway.streaming.events import HourlyActivity, OrderPayments, VisitorSessions
from tallyway.streaming.roads import MonitorSpeed, Watchlist
from tests.support import (
    assert_same_table,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)


def create_records_df(spark, *rows, topic="t", partition=0):
    """Create topic records from (seconds after noon, key, value) tuples. The seconds also serve as the offset."""
    records = [
        (topic, partition, offset, key, value, NOON + timedelta(seconds=offset))
        for offset, key, value in rows
    ]
    return create_df(spark, "topic_records", records)


def write_and_process_rows(spark, job, input_dir, df):
    """Append rows to the input directory, then run the job until all available input is processed."""
    df.write.mode("append").parquet(str(input_dir))
    job.start(
        sources.parquet_stream(spark, str(input_dir), df.schema), availableNow=True
    ).awaitTermination()


def inject_failure_after_write(job, failing_batch):
    """Make the job fail once between writing a batch and committing it, so that Spark replays the batch."""
    write_batch = job.write_batch

    def write_then_fail_once(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        if batch_id == failing_batch:
            job.write_batch = write_batch
            raise InterruptedError

    job.write_batch = write_then_fail_once


@pytest.mark.parametrize(
    ("job_class", "topic", "statement"),
    [
        (MonitorSpeed, "road", sql.STREAM_MONITOR_SPEED),
        (Watchlist, "road watchlist", sql.STREAM_WATCHLIST),
        (WindowedWordCount, "words", sql.STREAM_WORD_COUNT),
        (RunningWordCount, "words", sql.STREAM_RUNNING_WORD_COUNT),
        (WindowedSum, "numbers", sql.STREAM_BATCH_SUM),
        (HourlyActivity, None, sql.STREAM_HOURLY_ACTIVITY),
        (VisitorSessions, None, sql.STREAM_VISITOR_SESSIONS),
        (OrderPayments, None, sql.STREAM_ORDER_PAYMENTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_matches_sql_after_late_data_crash_and_compaction(
    spark, odd, warehouse, tmp_path, job_class, topic, statement
):
    if topic:
        source_df = read_table(spark, str(odd), "topic_records").filter(
            F.col("topic").isin(topic.split())
        )
    else:
        source_df = read_table(spark, str(odd), "eventlog")
    first_df, second_df, third_df = source_df.randomSplit([1.0, 1.0, 1.0], seed=0)
    job = job_class(warehouse, "result")
    job.fan_in = 2
    inject_failure_after_write(job, failing_batch=2)
    write_and_process_rows(spark, job, tmp_path, first_df)
    write_and_process_rows(spark, job, tmp_path, second_df)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        write_and_process_rows(spark, job, tmp_path, third_df)
    write_and_process_rows(spark, job, tmp_path, source_df.limit(0))
    assert_same_table(job.result(), run_sql(odd, statement))


def test_tiered_log_compaction_preserves_retractions(spark, warehouse):
    job = VisitorSessions(warehouse, "sessions")
    job.fan_in = 2
    for batch_id in range(7):
        event_df = create_df(
            spark, "eventlog", [{"u_ud": "v", "s_time": batch_id, "en": "e_l"}]
        )
        job.write_batch(job.prepare(event_df), batch_id)
    assert [
        tuple(map(int, name.split("-"))) for name in job.log.table.partitions()
    ] == [(0, 3), (4, 5), (6, 6)]
    assert collect_sorted_rows(job.result()) == [("v", 0, 6, 7, 0)]


def test_running_job_applies_watchlist_updates_made_before_check_time(
    spark, warehouse, tmp_path
):
    job = Watchlist(warehouse, "alerts")
    query = job.start(sources.open_records(spark, str(tmp_path)))

    def ingest_and_get_alerts(topic, *rows):
        create_records_df(spark, *rows, topic=topic).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path))
        # The first call can return early if a trigger listed the directory just before the files were written.
        query.processAllAvailable()
        query.processAllAvailable()
        return collect_sorted_rows(
            job.result().select("record_offset", "car", "reason")
        )

    try:
        ingest_and_get_alerts("watchlist", (0, "B", "fines"), (1, "C", "fines"))
        road_records = [
            (offset, None, f"d\tm\tc\t{car}") for offset, car in enumerate("ABC")
        ]
        assert ingest_and_get_alerts("road", *road_records) == [
            (1, "B", "fines"),
            (2, "C", "fines"),
        ]
        updates_near_check = [(3, "A", "stolen"), (4, "B", None), (5, "C", None)]
        assert ingest_and_get_alerts("watchlist", *updates_near_check) == [
            (0, "A", "stolen"),
            (2, "C", "fines"),
        ]
    finally:
        query.stop()


@pytest.mark.parametrize("job_class", [WindowedWordCount, WindowedSum, HourlyActivity])
def test_windowed_jobs_are_stateless(spark, odd, warehouse, tmp_path, job_class):
    source_df = read_table(
        spark, str(odd), "eventlog" if job_class is HourlyActivity else "topic_records"
    )
    source_df.write.mode("append").parquet(str(tmp_path))
    stream_df = sources.parquet_stream(spark, str(tmp_path), source_df.schema)
    query = job_class(warehouse, "result").start(stream_df, availableNow=True)
    query.awaitTermination()
    assert query.lastProgress.numInputRows and not query.lastProgress.stateOperators


def test_detects_lost_checkpoint_before_corrupting_log(spark, warehouse):
    job = RunningWordCount(warehouse, "totals")
    totals_df = create_df(spark, job.schema, [("a", 1)])
    job.write_batch(totals_df, 1)
    with pytest.raises(RuntimeError, match="ahead of its checkpoint"):
        job.write_batch(totals_df, 0)


def test_text_source_uses_file_modification_time_as_arrival_time(
    spark, warehouse, tmp_path
):
    (tmp_path / "lines.txt").write_text("a b\na\n")
    os.utime(tmp_path / "lines.txt", (NOON.timestamp(),) * 2)
    job = WindowedWordCount(warehouse, "counts")
    job.start(
        sources.open_records(spark, f"text:{tmp_path}"), availableNow=True
    ).awaitTermination()
    naive_noon = NOON.replace(tzinfo=None)
    assert collect_sorted_rows(job.result().drop("window_end")) == [
        (naive_noon, "a", 2),
        (naive_noon, "b", 1),
    ]


def test_converts_kafka_rows_to_topic_records(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    converted_df = sources.from_kafka(
        create_df(spark, schema, [(None, "甲".encode(), "t", 0, 0, NOON)])
    )
    assert_same_table(converted_df, create_records_df(spark, (0, None, "甲")).toArrow())


def test_archive_restart_without_new_input_adds_no_rows(spark, warehouse, tmp_path):
    archive = topics.TopicArchive(warehouse, "records")
    write_and_process_rows(
        spark, archive, tmp_path, create_records_df(spark, (0, None, ""), (1, None, ""))
    )
    archive.start(
        sources.open_records(spark, str(tmp_path)), availableNow=True
    ).awaitTermination()
    assert archive.result().count() == 2


def test_commits_offsets_only_after_delivery_and_only_for_consumer_group(
    spark, warehouse
):
    offsets = topics.offset_table(warehouse)
    initial_offsets = [("g", "t", 0, 3), ("g", "t", 1, 99), ("other", "t", 0, 1)]
    offsets.append(create_df(spark, offsets.read().schema.toDDL(), initial_offsets))
    topic_df = create_records_df(
        spark, *((offset, None, None) for offset in (0, 3, 7))
    ).union(create_records_df(spark, (5, None, None), partition=1))
    delivered = []

    def fail_delivery(batch_df):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        topics.consume(topic_df, offsets, "g", "t", fail_delivery)
    assert collect_sorted_rows(offsets.read()) == initial_offsets
    for _ in range(2):
        topics.consume(
            topic_df,
            offsets,
            "g",
            "t",
            lambda batch_df: delivered.append(
                collect_sorted_rows(batch_df.select("record_offset"))
            ),
        )
    assert delivered == [[(3,), (7,)], []]
    assert collect_sorted_rows(offsets.read()) == [
        ("g", "t", 0, 8),
        *initial_offsets[1:],
    ]


def test_committed_offset_filter_is_pushed_down_to_scan(spark, odd, warehouse):
    offsets = topics.offset_table(warehouse)
    offsets.append(
        create_df(spark, offsets.read().schema.toDDL(), [("g", "road", 0, 17)])
    )
    unconsumed_df = topics.skip_consumed(
        read_table(spark, str(odd), "topic_records"), offsets, "g", "road"
    )
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "GreaterThanOrEqual(record_offset,17)" in get_physical_plan(
            unconsumed_df
        )


def test_published_passages_round_trip_with_contiguous_offsets(spark, odd):
    records = queries.publish_records(spark, str(odd)).orderBy("passage_id").collect()
    passages = read_table(spark, str(odd), "passages").orderBy("passage_id").collect()
    assert [(r.passage_id, r.topic, r.record_key, r.record_value) for r in records] == [
        (p.passage_id, "road_out", p.car, "\t".join(p[name] or "" for name in FIELDS))
        for p in passages
    ]
    for partition in range(3):
        offsets = [r.record_offset for r in records if r.partition_no == partition]
        assert offsets and sorted(offsets) == list(range(len(offsets)))
    key_partition_pairs = {
        (r.record_key, r.partition_no) for r in records if r.record_key is not None
    }
    assert len(key_partition_pairs) == len(dict(key_partition_pairs))


def test_explicit_partition_offsets_continue_across_sends(spark, warehouse):
    messages_df = topics.to_messages(
        spark.range(3), "id", ["id"], partitions=2, partition=1
    )
    assert [topics.send_to_table(messages_df, warehouse, "t") for _ in range(2)] == [
        {1: 3},
        {1: 3},
    ]
    stored_df = (
        topics.topic_table(warehouse, "t")
        .read()
        .select("record_offset", "record_key", "record_value")
    )
    assert collect_sorted_rows(stored_df) == [
        (offset, None, str(offset % 3)) for offset in range(6)
    ]
    with pytest.raises(ValueError, match="partition 2"):
        topics.to_messages(spark.range(3), "id", ["id"], partitions=2, partition=2)
