"""Ranking, row numbering and exact sampling without sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyway.operators.joins import lookup_join
from tallyway.operators.projection import constant_array
from tallyway.sources.storage import checkpointed

_BUCKET_BITS = 8


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str = "rank_no",
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark pushes a constant limit on a row number down to each input partition, so each task emits at most
    ``count`` rows per group. This applies up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    With ``keep_ties``, a dense rank is used: all rows that tie in ``order`` share a rank and count as one.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    rank_expr = F.dense_rank() if keep_ties else F.row_number()
    return df.withColumn(rank_col, rank_expr.over(window)).filter(
        F.col(rank_col) <= count
    )


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Return the rows globally sorted, with consecutive row numbers starting at 1.

    Rows are numbered within each sorted partition, then offset by the row count of the preceding partitions.
    Only one count per partition is collected to the driver.
    """
    partitioned = checkpointed(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_part").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_number = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_number - first_row_id
        next_number += row_count
    offset = F.get(constant_array(offsets, "bigint"), "_part")
    return partitioned.withColumn(name, F.col("_place") + offset).drop(
        "_part", "_place"
    )


def running_totals(
    df: DataFrame, order: Sequence[str], sum_cols: Mapping[str, str]
) -> tuple[DataFrame, dict[str, int]]:
    """Add running sums that exclude the current row. ``sum_cols`` maps output names to integer input columns.

    Also returns the grand totals. Sums are computed within each range partition, then offset by the totals of
    the preceding partitions, so only one row per partition is collected to the driver.
    """
    partitioned = checkpointed(
        df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    )
    sums = partitioned.groupBy("_part").agg(
        *(F.sum(value_col).alias(name) for name, value_col in sum_cols.items())
    )
    stats = {row["_part"]: row for row in sums.collect()}
    preceding_rows = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    columns, totals = {}, {}
    for name, value_col in sum_cols.items():
        subtotals = (
            (stats[part][name] or 0) if part in stats else 0
            for part in range(max(stats, default=0) + 1)
        )
        *offsets, totals[name] = accumulate(subtotals, initial=0)
        local_sum = F.coalesce(F.sum(value_col).over(preceding_rows), F.lit(0))
        columns[name] = F.get(constant_array(offsets, "bigint"), "_part") + local_sum
    return partitioned.withColumns(columns).drop("_part"), totals


def sample_per_group(
    df: DataFrame,
    quotas: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    seed: int,
    name: str = "draw_no",
) -> DataFrame:
    """Uniformly sample exactly ``quota`` of each group's distinct items and number them from 1.

    ``quotas`` has the group columns and ``quota``; its other columns are passed through. The items with the
    smallest seeded hashes are selected, so the sample does not depend on partitioning or retries. Each group is
    bucketed by the top bits of the hash. Bucket counts identify the buckets that contain selected items, and
    only those are sorted, each independently.
    """
    hashed = df.withColumn(
        "_ticket", F.xxhash64(F.lit(seed), *group_cols, item_col)
    ).withColumn("_lot", F.shiftright("_ticket", 64 - _BUCKET_BITS))
    bucket_key = [*group_cols, "_lot"]
    offset = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_lot")
    ) - F.col("count")
    buckets = (
        hashed.groupBy(*bucket_key)
        .count()
        .select(*bucket_key, offset.alias("_earlier"))
    )
    selected_buckets = buckets.join(quotas, list(group_cols)).filter("_earlier < quota")
    rank = F.col("_earlier") + F.row_number().over(
        Window.partitionBy(*bucket_key).orderBy("_ticket", item_col)
    )
    return (
        lookup_join(hashed, selected_buckets, bucket_key)
        .withColumn(name, rank)
        .filter(F.col(name) <= F.col("quota"))
        .drop("_ticket", "_lot", "_earlier")
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percent: int,
    name: str,
    size_col: str,
) -> DataFrame:
    """Return each group's row count n as ``size_col`` and its value at rank ceil(n * percent / 100) as ``name``.

    Aggregates to a histogram first, so the window processes each distinct value of a group only once.
    """
    w = Window.partitionBy(*group_cols)
    return (
        df.groupBy(*group_cols, value_col)
        .count()
        .withColumns(
            {
                "_reached": F.sum("count").over(w.orderBy(value_col)),
                size_col: F.sum("count").over(w),
            }
        )
        .filter(
            f"100 * _reached >= {percent} * {size_col} AND 100 * (_reached - count) < {percent} * {size_col}"
        )
        .select(*group_cols, size_col, F.col(value_col).alias(name))
    )


def lower_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, name: str, size_col: str
) -> DataFrame:
    """Return each group's row count as ``size_col`` and its exact lower median as ``name``."""
    return exact_percentiles(df, group_cols, value_col, 50, name, size_col)
