"""Streaming sources. Records from every source are normalized to the ``topic_records`` schema."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyway.operators.merging import split_into_batches
from tallyway.sources.storage import temporary_folder
from tallyway.sources.tables import SCHEMAS

# Maximum micro-batch size when processing a backlog of files.
MAX_BYTES_PER_BATCH = 64 << 30


def parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .parquet(folder)
    )


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``topic_records`` schema."""
    return messages.selectExpr(
        "topic",
        "bigint(partition) AS partition_no",
        "offset AS record_offset",
        "string(key) AS record_key",
        "string(value) AS record_value",
        "timestamp AS arrived_at",
    )


def from_lines(lines: DataFrame, topic: str) -> DataFrame:
    """Convert lines (``value``) and their arrival ``timestamp`` to records with a null key, partition and offset."""
    return lines.withColumn("topic", F.lit(topic)).selectExpr(
        "topic",
        "bigint(NULL) AS partition_no",
        "bigint(NULL) AS record_offset",
        "string(NULL) AS record_key",
        "value AS record_value",
        "timestamp AS arrived_at",
    )


def open_records(
    spark: SparkSession, source: str, *topics: str, **options: str
) -> DataFrame:
    """Read the given topics as a stream, or all topics if none are given. ``source`` is one of:

    * ``kafka://host:port,host:port``: Kafka, configured with ``options``; requires Spark's Kafka package
    * ``socket://host:port``: lines from a TCP connection, which cannot be replayed after a restart
    * ``text:<folder>``: lines from text files, using the file modification time as the arrival time
    * any other path: a folder of Parquet files containing records
    """
    line_topic = topics[0] if topics else "lines"
    if source.startswith("kafka://"):
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "[^_].*"}
        )
        defaults = {
            "kafka.bootstrap.servers": source.removeprefix("kafka://"),
            "startingOffsets": "earliest",
        }
        return from_kafka(
            spark.readStream.load(format="kafka", **(defaults | subscription | options))
        )
    if source.startswith("socket://"):
        address = urlsplit(source)
        lines = spark.readStream.load(
            format="socket",
            host=address.hostname,
            port=address.port,
            includeTimestamp=True,
        )
        return from_lines(lines, line_topic)
    if source.startswith("text:"):
        lines = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).text(
            source.removeprefix("text:")
        )
        return from_lines(
            lines.selectExpr("value", "_metadata.file_modification_time AS timestamp"),
            line_topic,
        )
    records = parquet_stream(spark, source, SCHEMAS["topic_records"])
    return records.filter(F.col("topic").isin(*topics)) if topics else records


def replay(
    archive: DataFrame,
    start_query: Callable[..., StreamingQuery],
    time_col: Column | str,
    num_batches: int = 2,
) -> None:
    """Replay archived rows through a streaming job in batches, in ascending order of the integer ``time_col``.

    ``start_query`` takes a stream and trigger options. The job stops after each batch and restarts from
    its checkpoint for the next, like a scheduled incremental run.
    """
    spark = archive.sparkSession
    with temporary_folder(spark, "landing") as landing_dir:
        for batch in split_into_batches(archive, time_col, num_batches):
            batch.write.mode("append").parquet(landing_dir)
            start_query(
                parquet_stream(spark, landing_dir, archive.schema), availableNow=True
            ).awaitTermination()
