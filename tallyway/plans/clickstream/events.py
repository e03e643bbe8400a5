"""Event type constants, date ranges and filters for the event table."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.functions.times import DAY_MS, millis_to_date, epoch_day

# The event types that the tracker sends in ``en``.
LAUNCH = "e_l"
PAGE_VIEW = "e_pv"
CHARGE_REQUEST = "e_crt"
CHARGE_SUCCESS = "e_cs"
REFUND = "e_cr"
CUSTOM = "e_e"
EVENT_TYPES = (LAUNCH, PAGE_VIEW, CHARGE_REQUEST, CHARGE_SUCCESS, REFUND, CUSTOM)

# Inactivity timeout after which the tracker starts a new session.
SESSION_GAP_MS = 360_000


def parse_day(text: str) -> date:
    """Parse a ``yyyy-MM-dd`` date, rejecting other formats so that a typo does not select the wrong day."""
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        raise ValueError(f"a day must be written yyyy-MM-dd, not {text!r}")
    return date.fromisoformat(text)


def start_millis(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return epoch_day(day) * DAY_MS


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of UTC days from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the last day {self.last} is before the first day {self.first}"
            )

    @classmethod
    def of(cls, first: str | None = None, last: str | None = None) -> DayRange:
        """Parse a single day or a range of days. Defaults to yesterday (UTC), the day a nightly run processes."""
        start = (
            datetime.now(UTC).date() - timedelta(days=1)
            if first is None
            else parse_day(first)
        )
        return cls(start, start if last is None else parse_day(last))

    def __iter__(self) -> Iterator[date]:
        return (
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        )


ALL_DAYS = DayRange(date.min, date.max)


def filter_by_day_range(events: DataFrame, days: DayRange) -> DataFrame:
    """Filter events to a date range, with partition pruning if the table is partitioned by ``event_day``."""
    if days == ALL_DAYS:
        return events
    if "event_day" in events.columns:
        return events.filter(F.col("event_day").between(days.first, days.last))
    return events.filter(
        F.col("s_time").between(
            start_millis(days.first), start_millis(days.last) + DAY_MS - 1
        )
    )


def filter_by_days(events: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter events to the given days, which need not be consecutive."""
    return filter_by_day_range(events, DayRange(min(days), max(days))).filter(
        millis_to_date("s_time").isin(*days)
    )


def filter_by_event_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Filter events to the given event types."""
    return events.filter(F.col("en").isin(*event_types))


def with_stat_day(events: DataFrame) -> DataFrame:
    """Add ``stat_day``, the event's UTC reporting date."""
    return events.withColumn("stat_day", millis_to_date("s_time"))
