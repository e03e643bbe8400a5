"""Helpers for building and configuring a Spark session and running concurrent actions on it."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from string import ascii_lowercase
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The settings below affect only performance and housekeeping, not query results.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Start with many shuffle partitions and let AQE coalesce them. Use RocksDB because streams that accept arbitrarily
# late data keep too much state for the JVM heap.
CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# In local mode, even a few megabytes are worth parallelizing across cores, and file renames are atomic.
LOCAL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# Per-task size limits for ``small_tasks``, and the Spark settings that control them.
_ROWS_PER_PARTITION = 250_000
_PARTITION_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_TASK_BYTES = 16 << 20
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def build_session(
    app_name: str = "tallyway",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session running locally on ``local_cores`` if given, otherwise on the master set by ``spark-submit``.

    ``settings`` and any cluster or command-line configuration take precedence over the library defaults.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (
        builder.master(f"local[{local_cores}]") if local_cores else builder
    ).getOrCreate()
    mode_defaults = CLUSTER_DEFAULTS
    if is_single_process(spark):
        mode_defaults = LOCAL_DEFAULTS | {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    for name, value in (DEFAULTS | mode_defaults).items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def small_tasks(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily scale the partition count with ``row_count`` and limit partition size to keep tasks small.

    Spark sizes tasks by compressed bytes, but narrow rows need many times that space in a sort or hash table. Unlike
    a fixed ``repartition``, this still lets AQE coalesce small partitions and split skewed ones. Settings that
    already produce smaller tasks are preserved.
    """
    min_partitions = -(-row_count // _ROWS_PER_PARTITION)
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    counts = {
        name: max(min_partitions, int(spark.conf.get(name, default_partitions)))
        for name in _PARTITION_COUNT_SETTINGS
    }
    sizes = {
        name: min(_TASK_BYTES, _parse_byte_size(spark.conf.get(name, str(_TASK_BYTES))))
        for name in _TASK_SIZE_SETTINGS
    }
    with overridden(
        spark, {name: str(value) for name, value in (counts | sizes).items()}
    ):
        yield


def _parse_byte_size(size: str) -> int:
    """Parse a size setting such as ``512``, ``8m`` or ``64MB`` into bytes."""
    size = size.strip().lower()
    number = size.rstrip(ascii_lowercase)
    return int(number) * 1024 ** "bkmgtp".index(size.removeprefix(number)[:1] or "b")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets one action's final tasks overlap with the start of the next. All actions finish before the first
    exception is re-raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
