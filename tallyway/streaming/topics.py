"""Archive, consume and publish records of partitioned topics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyway.functions.text import parse_number
from tallyway.operators.joins import broadcast_if_small
from tallyway.operators.merging import latest_per_key
from tallyway.operators.summaries import checkpoint_and_count, run_with_metrics
from tallyway.sources.storage import checkpointed, make_folder
from tallyway.sources.tables import SCHEMAS
from tallyway.sources.textfiles import join_fields
from tallyway.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

_OFFSET_KEY = ["group_id", "topic", "partition_no"]
_MAX_PUSHDOWN_OFFSETS = 256
# Offset commit record keys have the form group:topic:partition.
_COMMIT_KEY_PATTERN = r"\A(.*):([^:]*):(0|-?[1-9][0-9]*)\z"


class TopicArchive:
    """Writes records to a Parquet table exactly once: the file sink commits a batch's files only on completion."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.spark = warehouse.spark
        self.folder = f"{warehouse.location}/{name}"
        self.checkpoint = f"{warehouse.location}/_checkpoints/{name}"
        make_folder(self.spark, self.folder)

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""
        writer = stream.writeStream.format("parquet")
        return (writer.trigger(**trigger) if trigger else writer).start(
            self.folder, checkpointLocation=self.checkpoint
        )

    def result(self) -> DataFrame:
        """Return the records archived so far."""
        return self.spark.read.schema(SCHEMAS["topic_records"]).parquet(self.folder)


def offset_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the next offset to read for each consumer group and topic partition."""
    return warehouse.table(
        "consumer_offsets",
        "group_id string, topic string, partition_no bigint, next_offset bigint",
    )


def import_commits(offsets: Table, commits: DataFrame) -> None:
    """Upsert the latest valid commit for each group and topic partition, even if it rewinds the offset."""
    order_cols = ["arrived_at", "partition_no", "record_offset"]
    next_offset = parse_number("record_value", "[0-9]{1,18}", "bigint")
    parsed = commits.select("record_key", *order_cols, next_offset.alias("next_offset"))
    latest = latest_per_key(parsed.dropna(), ["record_key"], order_cols)
    group, topic, partition = (
        F.regexp_extract("record_key", _COMMIT_KEY_PATTERN, index)
        for index in (1, 2, 3)
    )
    updates = latest.select(
        group, topic, partition.try_cast("bigint"), "next_offset"
    ).toDF(*_OFFSET_KEY, "next_offset")
    offsets.upsert(updates.filter("partition_no IS NOT NULL"), _OFFSET_KEY)


def skip_consumed(
    records: DataFrame, offsets: Table, group_id: str, topic: str
) -> DataFrame:
    """Filter a topic's records by the group's highest committed offsets, using predicate pushdown.

    This is only an optimization: partitions beyond the ``_MAX_PUSHDOWN_OFFSETS`` limit keep their consumed records.
    """
    group_offsets = offsets.read().filter(
        (F.col("group_id") == group_id) & (F.col("topic") == topic)
    )
    top_offsets = group_offsets.orderBy(F.desc("next_offset")).take(
        _MAX_PUSHDOWN_OFFSETS
    )
    predicates = (
        f"(partition_no != {row.partition_no} OR record_offset >= {row.next_offset})"
        for row in top_offsets
    )
    return records.filter(F.col("topic") == topic).filter(
        " AND ".join(predicates) or "true"
    )


def consume(
    records: DataFrame,
    offsets: Table,
    group_id: str,
    topic: str,
    process_batch: Callable[[DataFrame], None],
) -> None:
    """Pass a group's unread records from a topic to ``process_batch``, then commit the new offsets.

    Each record includes its partition's ``start_offset`` and ``next_offset``. This range is fixed before processing,
    so records that arrive later are left for the next run. If processing fails, the next run redelivers the records.
    """
    records = skip_consumed(records, offsets, group_id, topic)
    end_offsets = records.groupBy(
        F.lit(group_id).alias("group_id"), "topic", "partition_no"
    ).agg(F.expr("max(record_offset) + 1 AS next_offset"))
    start_offsets = offsets.read().withColumnRenamed("next_offset", "start_offset")
    offset_ranges = (
        end_offsets.join(start_offsets, _OFFSET_KEY, "left")
        .fillna({"start_offset": 0})
        .filter("start_offset < next_offset")
    )
    offset_ranges, metrics = run_with_metrics(
        offset_ranges, checkpointed, partitions="count(*)"
    )
    in_range = "record_offset >= start_offset AND record_offset < next_offset"
    process_batch(
        records.join(
            broadcast_if_small(offset_ranges, metrics["partitions"]), _OFFSET_KEY[1:]
        )
        .filter(in_range)
        .drop("group_id")
    )
    offsets.upsert(offset_ranges.drop("start_offset"), _OFFSET_KEY)


def to_messages(
    df: DataFrame,
    source_id_col: str,
    fields: Sequence[str],
    partitions: int,
    key: str | None = None,
    partition: int | None = None,
) -> DataFrame:
    """Serialize rows as tab-separated messages and assign each to a topic partition.

    ``source_id_col`` names a unique integer column. Messages are hash-partitioned by key, and those without a key
    are distributed evenly. If ``partition`` is set, all messages go to that partition.
    """
    if partition is not None and not 0 <= partition < partitions:
        raise ValueError(
            f"partition {partition} is not one of the topic's {partitions}"
        )
    record_key = (F.col(key) if key else F.lit(None)).cast("string")
    hash_partition = F.pmod(
        F.when(record_key.isNull(), F.xxhash64(source_id_col)).otherwise(
            F.xxhash64(record_key)
        ),
        partitions,
    )
    return df.select(
        F.col(source_id_col).alias("source_id"),
        (hash_partition if partition is None else F.lit(partition))
        .cast("bigint")
        .alias("partition_no"),
        record_key.alias("record_key"),
        join_fields(fields).alias("record_value"),
    )


def send_to_kafka(
    messages: DataFrame, bootstrap_servers: str, topic: str, partitions: int
) -> dict[int, int]:
    """Write ``to_messages`` output to Kafka and return the count per partition. Requires Spark's Kafka connector."""

    def write_messages(df: DataFrame) -> None:
        kafka_df = df.selectExpr(
            "record_key AS key",
            "record_value AS value",
            "int(partition_no) AS partition",
        )
        kafka_df.write.format("kafka").option(
            "kafka.bootstrap.servers", bootstrap_servers
        ).option("topic", topic).save()

    _, counts = run_with_metrics(
        messages,
        write_messages,
        **{str(n): f"count_if(partition_no = {n})" for n in range(partitions)},
    )
    return {int(partition_no): count for partition_no, count in counts.items()}


def topic_table(warehouse: Warehouse, topic: str) -> Table:
    """Return a table that emulates a broker topic. Each row also acknowledges delivery of its ``source_id``."""
    schema = (
        "source_id bigint, topic string, partition_no bigint, record_offset bigint, record_key string, "
        "record_value string"
    )
    return warehouse.table(f"topic_{topic}", schema)


def send_to_table(
    messages: DataFrame, warehouse: Warehouse, topic: str
) -> dict[int, int]:
    """Append ``to_messages`` output to a ``topic_table`` and return the count per partition.

    New offsets are contiguous with existing ones. To avoid shuffling messages, each task numbers its own in
    ``source_id`` order, then shifts them by the count that preceding tasks write to the same topic partition.
    """
    table = topic_table(warehouse, topic)
    segment_keys = ["partition_no", "split"]
    sorted_messages = messages.sortWithinPartitions("partition_no", "source_id")
    indexed = checkpointed(
        sorted_messages.selectExpr(
            "*", "spark_partition_id() split", "monotonically_increasing_id() place"
        )
    )
    end_offsets = (
        table.read()
        .groupBy("partition_no")
        .agg(F.expr("max(record_offset) + 1 AS stored"))
    )
    preceding_count = F.sum("sent").over(
        Window.partitionBy("partition_no").orderBy("split")
    ) - F.col("sent")
    segments, segment_count = checkpoint_and_count(
        indexed.groupBy(segment_keys)
        .agg(F.count("*").alias("sent"), F.min("place").alias("first"))
        .join(end_offsets, "partition_no", "left")
        .select(
            *segment_keys,
            "sent",
            (preceding_count + F.expr("coalesce(stored, 0) - first")).alias("shift"),
        )
    )
    with_shifts = indexed.join(
        broadcast_if_small(segments, segment_count), segment_keys
    ).withColumn("topic", F.lit(topic))
    table.append(
        with_shifts.selectExpr(
            *messages.columns, "topic", "place + shift AS record_offset"
        )
    )
    counts = dict(sorted(segments.groupBy("partition_no").sum("sent").collect()))
    log.info("sent to %s: %s", topic, counts)
    return counts
