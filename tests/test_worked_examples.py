"""Small test cases with hand-computed expected results. All data is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tallyway.functions.times import DAY_MS
from tallyway.plans.clickstream import behaviour, journeys, kpis
from tallyway.plans.feed import follows, posts
from tallyway.plans.keyed import cells
from tallyway.plans.traffic import areas, encounters, monitors, speeds, tracks
from tests.support import create_df, collect_sorted_rows
from tests.test_traffic import passages

FIRST, SECOND = date(1970, 1, 1), date(1970, 1, 2)
OVERALL_FILTER = "platform = 'all' AND browser = ''"


def events(spark, columns, *rows):
    """Create an event log DataFrame. The given columns override the default: a page view by visitor ``v`` at time 0."""
    defaults = {"en": "e_pv", "u_ud": "v", "pl": "web", "s_time": 0}
    records = [
        defaults | {"row_key": str(index)} | dict(zip(columns.split(), row))
        for index, row in enumerate(rows)
    ]
    return create_df(spark, "eventlog", records)


def test_active_members_require_member_id_and_platform(spark):
    events_df = events(
        spark,
        "u_ud u_mid pl",
        ["a", "m", "web"],
        ["b", "m", "web"],
        ["c", "n", None],
        ["d", None, "web"],
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            kpis.user_counts(events_df, "active_members").filter(OVERALL_FILTER)
        )
    ] == [1]


def test_session_spanning_midnight_counts_in_each_day_and_hour(spark):
    events_df = events(
        spark,
        "u_sd s_time",
        ["s", DAY_MS - 2_900],
        ["s", DAY_MS - 1],
        ["s", DAY_MS + 5_000],
    )
    daily_df = (
        kpis.session_stats(events_df)
        .filter(OVERALL_FILTER)
        .select("stat_day", "sessions", "sessions_length")
    )
    assert collect_sorted_rows(daily_df) == [(FIRST, 1, 2), (SECOND, 1, 0)]
    hourly_df = (
        kpis.hourly_stats(events_df)
        .filter("platform = 'all'")
        .select("stat_day", "kpi", "hour_00", "hour_23")
    )
    assert [row[2:] for row in collect_sorted_rows(hourly_df)] == [
        (0, 1),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 0),
        (0, 0),
    ]


def test_bounce_is_single_view_across_locations_and_source_is_first_referrer(spark):
    rows = [
        ["s", "x", "HTTP://A.example:80/"],
        ["s", "y", "http://b.example"],
        ["t", "x", "no address"],
    ]
    events_df = events(spark, "u_sd city p_ref", *rows)
    cities_df = kpis.location_stats(events_df).filter(
        "platform = 'all' AND city != 'all'"
    )
    assert [row[4:] for row in collect_sorted_rows(cities_df)] == [
        ("x", 1, 2, 1),
        ("y", 1, 1, 0),
    ]
    sources_df = kpis.inbound_stats(events_df).filter("platform = 'all'")
    assert [row[2:] for row in collect_sorted_rows(sources_df)] == [
        ("a.example", 1, 1, 0),
        ("direct", 1, 1, 1),
    ]


def test_order_revenue_uses_first_request_amount_and_deduplicates_events(spark):
    rows = [
        ["e_crt", "a", "1.005"],
        ["e_crt", "a", "9"],
        ["e_crt", "b", "x"],
        *[["e_cs", "a"]] * 2,
        ["e_cr", "c"],
    ]
    (row,) = collect_sorted_rows(
        behaviour.order_revenue(events(spark, "en oid cua", *rows))
    )
    assert row == (
        FIRST,
        "unknown",
        "unknown",
        2,
        Decimal("1.01"),
        1,
        Decimal("1.01"),
        0,
        0,
    )


def test_custom_events_are_aggregated_overall_and_per_attribute(spark):
    rows = [
        ["e_e", "cart", "add", "10", [{"k": "size", "v": "L"}] * 2],
        ["e_e", "cart", "add", "soon", None],
    ]
    stats_df = behaviour.custom_event_stats(events(spark, "en ca ac du kv", *rows))
    assert [row[2:] for row in collect_sorted_rows(stats_df)] == [
        ("all", "all", 2, 1, 10.0),
        ("size", "L", 1, 1, 10.0),
    ]


def test_attributes_revenue_to_touchpoints_in_seven_day_lookback(spark):
    order_time = 7 * DAY_MS + 1
    views = [
        ["e_pv", ts, f"http://{host}"]
        for ts, host in ((0, "old"), (1, "a"), (5, "b"), (order_time, "b"))
    ]
    events_df = events(
        spark,
        "en s_time p_ref oid cua",
        *views,
        ["e_crt", order_time, None, "o", "9"],
        ["e_cs", 0, None, "o"],
    )
    assert [
        row[2:] for row in collect_sorted_rows(journeys.revenue_attribution(events_df))
    ] == [("a", 9, 0, 3.0), ("b", 0, 9, 6.0)]


def test_last_time_slot_of_day_ends_on_next_day(spark):
    passages_df = passages(
        spark, [{"monitor_id": "m", "car": car, "at": 86_100} for car in "BA"]
    )
    assert collect_sorted_rows(tracks.slot_roster(passages_df)) == [
        (
            "m",
            "2024-01-01 23:55~2024-01-02 00:00",
            "A=2024-01-01 23:55:00|B=2024-01-01 23:55:00",
        )
    ]


def test_plate_conflict_and_trip_gap_thresholds_are_inclusive(spark):
    areas_df = create_df(spark, "areas", [("1", "north"), ("2", "south")])
    detections = [(0, "1"), (0, "1"), (10, "2"), (21, "1"), (1_821, "2"), (3_622, "1")]
    passages_df = passages(
        spark, [{"at": ts, "area_id": area} for ts, area in detections]
    )
    midnight = datetime(2024, 1, 1)
    assert collect_sorted_rows(encounters.cloned_plates(passages_df, areas_df)) == [
        ("A", 1, midnight, midnight.replace(second=10))
    ]
    assert collect_sorted_rows(areas.trip_matrix(passages_df, areas_df)) == [
        (0, "1", "2", 1, 1, 1_821)
    ]


def test_camera_outages_include_leading_and_trailing_gaps(spark):
    active_days = [("b", 0), ("a", 1), ("b", 3)]
    passages_df = passages(
        spark,
        [
            {"monitor_id": "m", "camera_id": camera, "at": 86_400 * day}
            for camera, day in active_days
        ],
    )
    outages = collect_sorted_rows(
        monitors.camera_outages(
            passages_df, create_df(spark, "cameras", [("m", "a"), ("m", "c")])
        )
    )
    intervals = [
        (camera, start.day, end.day, days) for _, camera, start, end, days in outages
    ]
    assert intervals == [("a", 1, 1, 1), ("a", 3, 4, 2), ("c", 1, 4, 4)]


def test_congestion_requires_speed_strictly_below_seventy_percent_of_baseline(spark):
    slot_speeds = enumerate([100, 69, 60, 70, 100])
    rows = [
        {"monitor_id": "m", "at": 300 * slot, "speed": str(speed)}
        for slot, speed in slot_speeds
        for _ in range(3)
    ]
    (episode,) = collect_sorted_rows(speeds.congestion_episodes(passages(spark, rows)))
    assert episode == (
        "m",
        datetime(2024, 1, 1, 0, 5),
        datetime(2024, 1, 1, 0, 15),
        100,
        6,
        64.5,
    )


def test_deliveries_use_followers_at_post_time_and_timelines_use_current_followers(
    spark,
):
    steps = [
        "post a",
        "follow r a",
        "follow r a",
        "follow s a",
        "post a",
        "unfollow s a",
        "post a",
    ]
    rows = [
        (ts, ts, *[*step.split(), None][:3], f"body {ts}")
        for ts, step in enumerate(steps)
    ]
    actions_df = create_df(spark, "feed_actions", rows)
    assert [
        row[2:] for row in collect_sorted_rows(posts.count_post_deliveries(actions_df))
    ] == [("a_0", 0), ("a_4", 2), ("a_6", 1)]
    posts_df = posts.post_actions(actions_df)
    timeline_df = posts.home_timeline(
        posts.build_inbox(follows.current_follows(actions_df), posts_df), posts_df
    )
    assert collect_sorted_rows(timeline_df) == [
        ("r", 1, "a", 6, "a_6", "body 6"),
        ("r", 2, "a", 4, "a_4", "body 4"),
    ]


def test_get_returns_latest_write_per_version_within_scope(spark):
    writes = [
        (1, "put", "r", "f", "q", 7, "a"),
        (2, "put", "r", "f", "q", 7, None),
        (3, "put", "r", "g", "q", 1, "x"),
    ]
    calls_df = create_df(
        spark, "cell_calls", [*writes, (4, "get", "r", "f", None, 0, None)]
    )
    result_df = cells.lookup_cells(
        cells.get_latest_versions(cells.filter_puts(calls_df), 5),
        calls_df.filter("op = 'get'"),
    )
    assert collect_sorted_rows(result_df) == [(4, "r", "f", "q", 7, None, 1)]
