"""Summaries that can be stored and merged later: packed histograms, averages and row counters."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyway.functions.text import concat_sorted
from tallyway.sources.storage import checkpointed

T = TypeVar("T")


def packed_histogram(key: str, count: str) -> Column:
    """Aggregate one row per key into a string such as ``0001=20|0002=30``. Null keys are skipped."""
    return concat_sorted(F.concat(key, F.lit("="), count), "|", by=key)


def merge_histograms(
    rows: DataFrame, group_cols: Sequence[str], histogram_col: str
) -> DataFrame:
    """Sum each group's packed histograms. A key without a count defaults to 1, so raw keys can be merged too.

    Returns the group columns, ``histogram_count`` (the number of merged rows) and the merged ``histogram_col``.
    """
    entries = rows.select(
        *group_cols,
        F.posexplode_outer(F.split(histogram_col, r"\|")).alias("_place", "_entry"),
    )
    parts = F.split("_entry", "=", 2)
    weight = F.when(F.size(parts) == 1, 1).otherwise(F.get(parts, 1).try_cast("bigint"))
    return (
        entries.groupBy(*group_cols, F.nullif(parts[0], F.lit("")).alias("_key"))
        .agg(
            F.sum(weight).alias("_count"),
            F.expr("count_if(coalesce(_place, 0) = 0) AS _opened"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("_opened").alias("histogram_count"),
            packed_histogram("_key", "_count").alias(histogram_col),
        )
    )


def average_states(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute partial aggregates for a mean: ``<value_col>_count`` and ``<value_col>_sum`` of non-null values.

    ``row_count`` also includes rows with a null value.
    """
    return rows.groupBy(*group_cols).agg(
        F.count(value_col).alias(f"{value_col}_count"),
        F.coalesce(F.sum(value_col), F.lit(0)).alias(f"{value_col}_sum"),
        F.count("*").alias("row_count"),
    )


def merge_averages(
    states: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Roll up the output of ``average_states`` and add ``avg_<value_col>``, which is null if there are no values."""
    count_col = f"{value_col}_count"
    sum_col = f"{value_col}_sum"
    merged = states.groupBy(*group_cols).agg(
        F.sum(count_col).alias(count_col), F.sum(sum_col).alias(sum_col)
    )
    return merged.withColumn(f"avg_{value_col}", F.try_divide(sum_col, count_col))


def run_with_metrics(
    rows: DataFrame, action: Callable[[DataFrame], T], **metrics: str
) -> tuple[T, dict[str, Any]]:
    """Run ``action`` on the rows and compute SQL aggregate ``metrics`` in the same pass. Returns both.

    The action must not shuffle the rows: Spark discards the observed metrics of a stage that turns out empty.
    """
    observation = Observation()
    result = action(
        rows.observe(
            observation,
            *(F.expr(f"{expr} AS `{name}`") for name, expr in metrics.items()),
        )
    )
    return result, observation.get


def checkpoint_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Checkpoint the rows and count those matching a SQL condition, without running a second job."""
    checkpointed_df, metrics = run_with_metrics(
        rows, checkpointed, count=f"count_if({condition})"
    )
    return checkpointed_df, metrics["count"]
