"""Joins from a large, possibly skewed table to a smaller one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow table if its row count upper bound is small enough; otherwise let Spark pick the strategy."""
    return F.broadcast(df) if max_rows <= BROADCAST_ROWS else df


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a lookup table so that adaptive execution can split hot keys. The join is null-safe.

    Spark splits a skewed partition only if both join inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A table that was just aggregated by the join key silently
    violates the first condition, and a downstream aggregate violates the second. Wrapping the join key in a
    struct satisfies both. A lookup table that turns out to be small is still broadcast.
    """
    join_key = ", ".join(on)
    keyed_lookup = lookup.selectExpr(
        f"struct({join_key}) AS _key", f"* EXCEPT ({join_key})"
    )
    return facts.join(keyed_lookup, F.expr(f"struct({join_key}) = _key"), how).drop(
        "_key"
    )
