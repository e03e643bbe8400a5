"""Date and time helpers. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyway.functions.text import as_column, full_match

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
HOUR_MS = 1_000 * HOUR_SECONDS
DAY_MS = 1_000 * DAY_SECONDS

# Calendar grains from coarsest to finest. "season" means quarter.
GRAINS = ("year", "season", "month", "week", "day")

# These patterns only validate the format. The subsequent cast rejects out-of-range dates and times.
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def epoch_day(day: date) -> int:
    """Convert a Python date to the number of days since 1970-01-01."""
    return (day - date(1970, 1, 1)).days


def parse_date(text: Column | str) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` string to a date, returning null if it is invalid."""
    text = as_column(text)
    return F.when(full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_seconds(text: Column | str) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` string to epoch seconds, returning null if it is invalid."""
    text = as_column(text)
    return F.when(
        full_match(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
        F.unix_timestamp(text.try_cast("timestamp_ntz")),
    )


def floor_to(number: Column | str, step: int) -> Column:
    """Round ``number`` down to the nearest multiple of ``step``."""
    number = as_column(number)
    return number - F.pmod(number, step)


def floor_div(number: Column | str, divisor: int) -> Column:
    """Divide and round toward negative infinity, using only integer arithmetic."""
    return F.call_function("div", floor_to(number, divisor), F.lit(divisor))


def periods_within(time_col: str, tolerance: int, length: int) -> Column:
    """Explode an integer timestamp into the indices of all ``length``-sized buckets within ``tolerance`` of it."""
    return F.explode(
        F.sequence(
            floor_div(F.col(time_col) - tolerance, length),
            floor_div(F.col(time_col) + tolerance, length),
        )
    )


def millis_to_date(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a date."""
    return F.date_from_unix_date(floor_div(millis, DAY_MS).cast("int"))


def seconds_to_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a date."""
    return F.date_from_unix_date(floor_div(seconds, DAY_SECONDS).cast("int"))


def seconds_to_hour_of_day(seconds: Column | str) -> Column:
    """Extract the hour of the day (0-23) from epoch seconds."""
    return F.pmod(floor_div(seconds, HOUR_SECONDS), 24).cast("int")


def format_seconds(seconds: Column | str, pattern: str) -> Column:
    """Format epoch seconds using a Spark datetime pattern."""
    return F.date_format(
        F.timestamp_add("SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")),
        pattern,
    )


def period_start(day: Column | str, grain: str) -> Column:
    """Truncate ``day`` to the start of its year, season (quarter), month, week or day. Weeks start on Sunday."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    if grain == "day":
        return as_column(day)
    if grain == "week":
        return F.date_sub(day, F.dayofweek(day) - 1)
    return F.trunc(day, "quarter" if grain == "season" else grain)


def week_number(day: Column | str) -> Column:
    """Return the week of the year, capped at 53. Weeks start on Sunday, and week 1 contains January 1."""
    days_since_first_sunday = F.dayofyear(day) + F.dayofweek(F.trunc(day, "year")) - 2
    return F.least(floor_div(days_since_first_sunday, 7) + 1, F.lit(53)).cast("int")
