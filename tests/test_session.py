"""Test context managers that temporarily override the Spark session configuration."""

from __future__ import annotations

import pytest

from tallyway.session import overridden, small_tasks

INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.mark.parametrize(
    ("count", "size", "expected"),
    [
        ("2", "1GB", (40, 16 << 20)),
        ("8000", "8m", (8000, 8 << 20)),
        ("40", "512", (40, 512)),
    ],
)
def test_small_tasks_never_increases_partition_size_and_restores_conf(
    spark, count, size, expected
):
    with overridden(
        spark, {INITIAL_PARTITION_NUM_KEY: count, ADVISORY_PARTITION_SIZE_KEY: size}
    ):
        original_conf = spark.conf.getAll
        with small_tasks(spark, 10_000_000):
            assert (
                int(spark.conf.get(INITIAL_PARTITION_NUM_KEY)),
                int(spark.conf.get(ADVISORY_PARTITION_SIZE_KEY)),
            ) == expected
        assert spark.conf.getAll == original_conf
