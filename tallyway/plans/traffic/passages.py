"""Parsing, normalization and filtering of raw passages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.functions.text import full_match, parse_number
from tallyway.functions.times import parse_date, parse_seconds
from tallyway.operators.projection import with_computed
from tallyway.operators.sequences import Sequences

# The string fields of a passage, in the order they appear in files and topic records.
FIELDS = (
    "pass_date",
    "monitor_id",
    "camera_id",
    "car",
    "action_time",
    "speed",
    "road_id",
    "area_id",
)
# Sentinel value that a camera reports for an unreadable plate.
UNREADABLE_PLATE = "无牌"
# The zero-padded width of each id column.
ID_WIDTHS = {"monitor_id": 4, "camera_id": 5, "area_id": 2}
SLOT_SECONDS = 300


def parse_speed(column: Column | str = "speed", signed: bool = True) -> Column:
    """Parse a speed of up to nine digits as an integer, returning null if it is malformed."""
    return parse_number(column, "-?[0-9]{1,9}" if signed else "[0-9]{1,9}", "int")


def normalize(passages: DataFrame) -> DataFrame:
    """Parse the date, time and speed, setting malformed values to null, and zero-pad short numeric ids."""
    padded_ids = {
        name: F.when(
            full_match(name, f"[0-9]{{1,{width - 1}}}"), F.lpad(name, width, "0")
        ).otherwise(F.col(name))
        for name, width in ID_WIDTHS.items()
    }
    typed_columns = {
        "pass_date": parse_date("pass_date"),
        "action_time": F.timestamp_seconds(parse_seconds("action_time")),
        "speed": parse_speed(),
    }
    return passages.withColumns(padded_ids | typed_columns)


def filter_dates(passages: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Keep passages whose ``pass_date`` is between two ``yyyy-MM-dd`` dates, inclusive."""
    return passages.filter(F.col("pass_date").between(start_date, end_date))


def filter_area(passages: DataFrame, area_id: str) -> DataFrame:
    """Keep passages in the given area."""
    return passages.filter(F.col("area_id") == area_id)


def filter_cars(
    passages: DataFrame, cars: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Keep passages whose plate is in ``cars``. Duplicates in ``cars`` do not duplicate passages."""
    return passages.join(cars, [*by, "car"], "left_semi")


def filter_known_areas(passages: DataFrame, areas: DataFrame) -> DataFrame:
    """Keep passages whose area is in ``areas``."""
    return passages.join(areas, "area_id", "left_semi")


def filter_readable_plates(passages: DataFrame) -> DataFrame:
    """Drop passages with a null or unreadable plate."""
    return passages.filter(F.col("car") != UNREADABLE_PLATE)


def filter_valid_times(passages: DataFrame) -> DataFrame:
    """Keep passages with a valid ``action_time`` and add it as epoch ``seconds``."""
    return with_computed(passages, "seconds", parse_seconds("action_time")).filter(
        "seconds IS NOT NULL"
    )


def sequence_by_car(
    passages: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> Sequences:
    """Order each car's passages with valid times by ``seconds``, keeping ``columns``. ``passage_id`` breaks ties."""
    car_passages = passages.filter("car IS NOT NULL")
    valid_passages = filter_valid_times(car_passages).select(
        *by, "car", "seconds", "passage_id", *columns
    )
    return Sequences.of(
        valid_passages, [*by, "car"], ["seconds", "passage_id"], sized_by=car_passages
    )
