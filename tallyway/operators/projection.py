"""Projection helpers that offer more control than ``withColumn``."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimizer inlines a column's expression into every filter and join that references it. Wrapping it in a
    generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def constant_array(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal that is sent to Spark in one call, whereas ``lit`` makes one call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
