"""Operators for merging batches of changes into existing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.functions.text import as_column


def upsert(
    target: DataFrame, updates: DataFrame, key: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Merge ``updates`` into ``target``, inserting new keys and updating existing ones.

    On a match, only columns present in ``updates`` are overwritten, except for those in ``keep``, which are
    insert-only. Columns missing from an inserted row are null. Keys must be unique on each side, and key
    matching is null-safe.
    """
    update_cols = set(updates.columns) - set(keep)
    combined = target.selectExpr("*", "0 AS _age").unionByName(
        updates.selectExpr("*", "1 AS _age"), allowMissingColumns=True
    )
    agg_exprs = [
        F.expr(
            f"{'max_by' if name in update_cols else 'min_by'}(`{name}`, _age) AS `{name}`"
        )
        for name in combined.columns
        if name not in key
    ]
    return combined.groupBy(*key).agg(*agg_exprs).drop("_age")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in key and name not in order]
    latest = df.groupBy(*key).agg(F.max(F.struct(*order, *value_cols)).alias("_latest"))
    return latest.select(
        *(name if name in key else f"_latest.{name}" for name in df.columns)
    )


def split_into_batches(
    df: DataFrame, column: Column | str, count: int
) -> list[DataFrame]:
    """Split a log into ``count`` batches covering equal-width, ascending ranges of a non-null integer column."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return [df] * count
    width = (max_value - min_value) // count + 1
    starts = [min_value + index * width for index in range(count)]
    return [
        df.filter(as_column(column).between(start, min(start + width - 1, max_value)))
        for start in starts
    ]
