"""Transformations for DataFrames with a ``line`` text column. Malformed lines are skipped without raising errors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.functions.packed import get_packed_value, replace_packed_value
from tallyway.functions.text import parse_number, split_fields, split_words
from tallyway.operators.projection import with_computed
from tallyway.operators.ranking import top_per_group

# Each of these prefixes gets its own output partition. All other phone numbers share a default partition.
PHONE_PREFIXES = ("136", "137", "138", "139")


def with_fields(lines: DataFrame, separator: str, least: int) -> DataFrame:
    """Split each line into a ``fields`` array column and drop lines with fewer than ``least`` fields."""
    return with_computed(lines, "fields", split_fields("line", separator)).filter(
        F.size("fields") >= least
    )


def count_words(lines: DataFrame) -> DataFrame:
    """Return each distinct ``word`` and its occurrence count ``n``."""
    return (
        lines.select(F.explode(split_words("line")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )


def is_complete_request(min_fields: int = 12) -> Column:
    """Check whether a web server log line has enough space-separated fields to be a complete request."""
    return F.size(split_fields("line", " ")) >= min_fields


def phone_totals(lines: DataFrame) -> DataFrame:
    """Sum uploaded, downloaded and total bytes per phone number.

    The phone number is the second field. Optional fields follow it, so the byte counts are indexed from the end.
    """

    def parse_byte_count(index: int) -> Column:
        return parse_number(
            F.try_element_at("fields", F.lit(index)), "-?[0-9]{1,12}", "bigint"
        )

    return (
        with_fields(lines, "\t", least=5)
        .select(
            F.get("fields", 1).alias("phone"),
            parse_byte_count(-3).alias("up"),
            parse_byte_count(-2).alias("down"),
        )
        .filter("phone != '' AND up IS NOT NULL AND down IS NOT NULL")
        .groupBy("phone")
        .agg(F.sum("up").alias("up_bytes"), F.sum("down").alias("down_bytes"))
        .selectExpr("*", "up_bytes + down_bytes AS total_bytes")
    )


def prefix_bucket(column: str, prefixes: Sequence[str]) -> Column:
    """Return the index of the first prefix matching ``column``, or ``len(prefixes)`` if none match."""
    match_exprs = [
        F.when(F.col(column).startswith(prefix), index)
        for index, prefix in enumerate(prefixes)
    ]
    return F.coalesce(*match_exprs, F.lit(len(prefixes)))


def province_top_ads(lines: DataFrame, count: int = 3) -> DataFrame:
    """Return each province's ``count`` most clicked ads. Input fields are time, province, city, user and ad."""
    clicks = with_fields(lines, " ", least=5).selectExpr(
        "get(fields, 1) AS province", "get(fields, 4) AS ad"
    )
    counts = clicks.groupBy("province", "ad").agg(F.count("*").alias("click_count"))
    return top_per_group(counts, ["province"], [F.desc("click_count"), "ad"], count)


def unpack_records(
    lines: DataFrame, columns: Mapping[str, str], updates: Mapping[str, str]
) -> DataFrame:
    """Extract ``columns`` (name to packed key) and replace ``line`` with ``repacked``, which has ``updates`` applied."""
    repacked = F.col("line")
    for key, value in updates.items():
        repacked = replace_packed_value(repacked, key, value)
    values = {name: get_packed_value("line", key) for name, key in columns.items()}
    return lines.withColumns(values | {"repacked": repacked}).drop("line")
