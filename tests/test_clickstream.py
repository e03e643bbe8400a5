"""Tests for log ingestion and star schema maintenance. All log lines are synthetic."""

from __future__ import annotations

import zlib
from datetime import UTC, date, datetime, timedelta

import pytest

from tallyway.plans.clickstream import dimensions, queries
from tallyway.plans.clickstream.events import (
    DayRange,
    filter_by_day_range,
    start_millis,
)
from tests.support import create_df, collect_sorted_rows

FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))


def line(day, query, ip="10.0.0.1"):
    return f"{ip}^A{start_millis(day) // 1000}.125^Ahost^A/b.gif?{query}"


def events(spark, *rows):
    """Create an event log DataFrame. Rows default to page views by visitor ``v`` on the first day."""
    defaults = {"en": "e_pv", "u_ud": "v", "pl": "web", "s_time": start_millis(FIRST)}
    return create_df(
        spark,
        "eventlog",
        [defaults | {"row_key": str(i)} | row for i, row in enumerate(rows)],
    )


@pytest.fixture
def write_log(tmp_path):
    def write(day, *lines):
        (tmp_path / str(day)).mkdir()
        (tmp_path / str(day) / "access.log").write_text("\n".join(lines))

    return write


def test_day_range_defaults_to_yesterday_and_rejects_invalid_input():
    assert list(DayRange.of()) == [datetime.now(UTC).date() - timedelta(days=1)]
    assert list(DayRange.of("2024-01-01", "2024-01-03")) == [FIRST, SECOND, THIRD]
    for invalid_args in [("20240101",), ("2024-02-30",), ("2024-01-02", "2024-01-01")]:
        with pytest.raises(ValueError):
            DayRange.of(*invalid_args)


def test_day_filter_is_start_inclusive_and_end_exclusive(spark):
    timestamps = [
        start_millis(FIRST) - 1,
        start_millis(FIRST),
        start_millis(SECOND) - 1,
        start_millis(SECOND),
    ]
    filtered_df = filter_by_day_range(
        events(spark, *({"s_time": ts} for ts in timestamps)), DayRange(FIRST, FIRST)
    )
    assert collect_sorted_rows(filtered_df.select("s_time")) == list(
        zip(timestamps[1:3])
    )


def test_resolve_ids_preserves_surrogate_keys_and_is_idempotent(spark, warehouse):
    dimension_table = dimensions.PLATFORMS.table(warehouse)
    dimension_table.append(
        create_df(spark, "platform_id bigint, platform string", [(2, "web")])
    )
    facts_df = create_df(spark, "platform string", zip(["web", "app", "app"]))
    first_run, second_run = (
        collect_sorted_rows(
            dimensions.resolve_ids(warehouse, facts_df, [dimensions.PLATFORMS])
        )
        for _ in range(2)
    )
    assert first_run == second_run and first_run[2] == ("web", 2)
    assert (
        collect_sorted_rows(dimension_table.read().select("platform", "platform_id"))
        == first_run[1:]
    )


def test_add_members_rejects_surrogate_key_collisions(spark, warehouse):
    schema = "platform_id bigint, platform string"
    dimensions.PLATFORMS.add_members(warehouse, create_df(spark, schema, [(1, "web")]))
    for conflicting_rows in ([(1, "app")], [(3, "app"), (3, "tv")]):
        with pytest.raises(Exception, match="two members"):
            dimensions.PLATFORMS.add_members(
                warehouse, create_df(spark, schema, conflicting_rows)
            )
