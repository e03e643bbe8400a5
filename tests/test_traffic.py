"""Tests for traffic analyses against hand-computed results, and for the data the traffic jobs persist."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import permutations
from random import Random

import pyarrow.parquet as pq
import pytest

from tallyway.operators import summaries
from tallyway.operators.sequences import SLICE_ROWS_SETTING
from tallyway.plans.traffic import (
    areas,
    convoys,
    encounters,
    monitors,
    queries,
    routes,
    sampling,
    speeds,
    sql,
)
from tallyway.plans.traffic.convoys import ConvoySearch
from tallyway.plans.traffic.reports import MonitorFlowReports, TrafficInputs
from tallyway.plans.traffic.tasks import join_tasks, get_runnable_tasks, task_parameters
from tallyway.session import overridden
from tallyway.sources.storage import checkpointed
from tests.support import (
    assert_same_table,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    get_shuffle_keys,
)

DAY = "2024-01-01"


def passages(spark, rows):
    """Create a passages DataFrame for ``DAY``. ``at`` is seconds since midnight and defaults to the row index."""
    records = []
    for index, row in enumerate(rows):
        action_time = datetime.fromisoformat(DAY) + timedelta(
            seconds=row.get("at", index)
        )
        records.append(
            {
                "passage_id": index,
                "pass_date": DAY,
                "action_time": str(action_time),
                "car": "A",
            }
            | row
        )
    return create_df(spark, "passages", records)


@pytest.mark.parametrize(
    ("track", "route", "expected"),
    [
        ("121312", "12", [(3, None), (2, Decimal("0.67"))]),
        ("111", "11", [(3, None), (2, Decimal("0.67"))]),
        (
            "12" * 29 + "13" * 171,
            "129",
            [(200, None), (29, Decimal("0.15")), (0, None)],
        ),
    ],
    ids=["two of three", "overlapping", "exactly half goes up"],
)
def test_route_conversion(spark, track, route, expected):
    passages_df = passages(spark, [{"monitor_id": monitor} for monitor in track])
    task_param = json.dumps(
        {"startDate": [DAY], "endDate": [DAY], "roadFlow": [",".join(route)]}
    )
    requests_df = create_df(
        spark, "tasks", [{"task_id": 1, "task_type": "route", "task_param": task_param}]
    )
    result_df = routes.route_conversion(
        passages_df, get_runnable_tasks(requests_df, "route")
    )
    assert [row[3:] for row in collect_sorted_rows(result_df)] == expected


def test_route_tasks_with_same_date_range_share_tracks(spark):
    next_day = "2024-01-02"
    task_specs = [(DAY, "1,2"), (DAY, "2,1"), (next_day, "1,2"), (DAY, "1,2")]
    task_params = [
        json.dumps({"startDate": [DAY], "endDate": [end], "roadFlow": [route]})
        for end, route in task_specs
    ]
    requests_df = create_df(
        spark, "task_id bigint, task_param string", enumerate(task_params)
    )
    tasks = get_runnable_tasks(
        requests_df.selectExpr("*", "'route' AS task_type"), "route"
    )
    passages_df = passages(
        spark,
        [
            {"monitor_id": "1"},
            {"monitor_id": "3", "pass_date": next_day},
            {"monitor_id": "2"},
        ],
    )
    assert collect_sorted_rows(tasks.periods().calendar(passages_df)) == [
        (DAY, 0),
        (DAY, 2),
        (next_day, 2),
    ]
    assert [
        row[3]
        for row in collect_sorted_rows(routes.route_conversion(passages_df, tasks))
    ] == [1, 1, 1, 0, 1, 0, 1, 1]


def test_task_parameters_parses_unusual_json_and_returns_null_for_malformed_json(spark):
    valid = '{"topNum": ["1"]}'
    unusual = [
        '{"topNum": ["7"], "topNum": ["1"]}',
        '{"x": 1, "x": {}, "cars": 5, "topNum": ["1", 2]}',
        f" {valid}\n",
    ]
    malformed = [
        valid[:-1],
        valid + "}",
        valid + "x",
        f"{valid},{valid}",
        f"[{valid}]",
        '{"topNum": ["1"], "cars": [x]}',
    ]
    malformed += [
        valid + "]}",
        valid + '],"x":[1',
        f'{valid}],"given":[{{}},{valid}',
        '{"topNum":["1"],"x":NaN}',
    ]
    requests_df = create_df(
        spark, "task_id bigint, task_param string", enumerate(unusual + malformed)
    )
    assert [row[3] for row in collect_sorted_rows(task_parameters(requests_df))] == [
        1
    ] * len(unusual) + [None] * len(malformed)


def test_speed_band_boundaries(spark):
    boundary_speeds = (-1, 0, 59, 60, 89, 90, 119, 120, "x")
    passages_df = passages(
        spark, [{"monitor_id": "m", "speed": str(speed)} for speed in boundary_speeds]
    )
    assert collect_sorted_rows(
        speeds.speed_band_ranking(monitors.monitor_activity(passages_df))
    ) == [("m", 2, 2, 2, 1, 1)]


def test_flow_level_boundaries(spark):
    counts_df = create_df(spark, "n int", zip([150, 151, 160, 161, 170, 171]))
    assert (
        "".join(
            level[0]
            for _, level in collect_sorted_rows(
                counts_df.select("n", areas.flow_level("n"))
            )
        )
        == "DCCBBA"
    )


def test_unregistered_camera_does_not_mask_inactive_camera(spark):
    active_cameras = {"fine": "ab", "half": "a", "swapped": "ac", "silent": ""}
    registry_df = create_df(
        spark,
        "cameras",
        [(monitor, camera) for monitor in active_cameras for camera in "aab"],
    )
    passages_df = passages(
        spark,
        [
            {"monitor_id": m, "camera_id": c}
            for m, cameras in active_cameras.items()
            for c in cameras
        ],
    )
    health_df = monitors.monitor_health(
        passages_df, monitors.registered_cameras(registry_df)
    )
    assert collect_sorted_rows(monitors.monitor_state(health_df)) == [
        (1, 4, 3, 4, "half:b~silent:a,b~swapped:b")
    ]


def test_sample_quota_remainders_are_not_redistributed(spark):
    passages_df = passages(
        spark, [{"car": str(car), "at": 0 if car < 30 else 3600} for car in range(40)]
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            sampling.sample_quotas(sampling.hourly_cars(passages_df), 10)
        )
    ] == [7, 2]


@pytest.mark.parametrize("crowd", [0, 7, 1000])
def test_convoys_match_brute_force_for_any_congestion_threshold(spark, crowd):
    rng = Random(0)
    journeys = [
        [100 * stop + rng.randrange(2 + 6 * stop) for stop in range(6)]
        for _ in range(30)
    ]
    journeys += [journeys[0][:num_stops] for num_stops in (3, 3, 4, 6, 6)] + [
        [5000, 5100, 5200, 5300]
    ] * 9
    times_by_car = {f"c{index:02}": journey for index, journey in enumerate(journeys)}
    adjacency = defaultdict(set)
    for car, other_car in permutations(times_by_car, 2):
        within_tolerance = [
            abs(a - b) <= 5 for a, b in zip(times_by_car[car], times_by_car[other_car])
        ]
        if sum(map(all, zip(within_tolerance, within_tolerance[1:]))) >= 3:
            adjacency[car].add(other_car)
    expected = []
    for car in adjacency:
        component = {car}
        for _ in times_by_car:
            component = component.union(*(adjacency[member] for member in component))
        expected.append((car, min(component), len(component), len(adjacency[car])))
    rows = [
        {"car": car, "monitor_id": str(stop), "at": ts}
        for car in times_by_car
        for stop, ts in enumerate(times_by_car[car])
    ]
    assert (
        collect_sorted_rows(ConvoySearch(crowd=crowd).groups(passages(spark, rows)))
        == expected
    )


def test_thirty_thousand_plates_with_identical_tracks_form_one_convoy(spark):
    passages_df = spark.range(150_000).selectExpr(
        "id AS passage_id",
        "string(id div 5) AS car",
        "string(id % 5) AS monitor_id",
        f"'{DAY} 10:0' || id % 5 || ':00' AS action_time",
    )
    assert collect_sorted_rows(
        ConvoySearch().groups(passages_df).drop("car").distinct()
    ) == [("0", 30_000, 29_999)]


def test_convoy_search_bounds_partition_size_with_few_shuffle_partitions(
    spark, monkeypatch
):
    checkpointed_dfs = []

    def checkpoint_and_capture(df):
        checkpointed_dfs.append(checkpointed(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(convoys, "checkpointed", checkpoint_and_capture)
    paired_passages_df = spark.range(520_000).selectExpr(
        "id AS passage_id",
        "string(id div 50) AS car",
        "string(id div 100 + id % 50) AS monitor_id",
        f"'{DAY} 10:' || (10 + id % 50) || ':00' AS action_time",
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}):
        groups_df = ConvoySearch().groups(paired_passages_df)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert collect_sorted_rows(
        groups_df.groupBy("group_size", "linked_cars").count()
    ) == [(2, 1, 10_400)]
    partition_size_dfs = [
        df.selectExpr("spark_partition_id() AS part").groupBy("part").count()
        for df in checkpointed_dfs
    ]
    assert (
        max(
            row_count
            for sizes_df in partition_size_dfs
            for _, row_count in collect_sorted_rows(sizes_df)
        )
        <= 250_000
    )


def test_deduplicates_legs_within_same_second(spark, either_plan):
    stops = [*zip("121212", [0] * 6), *zip("1212", [60, 120, 180, 240])]
    legs_df = ConvoySearch()._legs(
        passages(spark, [{"monitor_id": monitor, "at": ts} for monitor, ts in stops])
    )
    actual = collect_sorted_rows(
        legs_df.selectExpr("road.from_monitor", "departed % 86400", "arrived % 86400")
    )
    assert actual == [
        ("1", 0, 0),
        ("1", 60, 120),
        ("1", 180, 240),
        ("2", 0, 0),
        ("2", 0, 60),
        ("2", 120, 180),
    ]


def test_reports_with_shared_scans_do_not_rescan_passages(spark, odd):
    reports = MonitorFlowReports(TrafficInputs.read(spark, str(odd)))
    reports.share_scans()
    for name in (
        "top_monitors",
        "top_monitor_details",
        "fastest_passages",
        "cohort_tracks",
    ):
        report_df = getattr(reports, name)()
        assert not any(
            "passages.parquet" in path for path in report_df.inputFiles()
        ), name
        assert_same_table(report_df, run_sql(odd, getattr(sql, name.upper())))


def test_join_tasks_handles_many_tasks_and_drops_unmatched_ones(spark):
    date_expr = "string(date_add(DATE '2024-01-01', int(id)))"
    param_expr = f"to_json(map('startDate', array({date_expr}), 'endDate', array({date_expr}))) AS task_param"
    tasks = get_runnable_tasks(
        spark.range(10_001).selectExpr(
            "id task_id", "'area_roads' task_type", param_expr
        ),
        "area_roads",
    )
    passages_df = passages(
        spark, [{}, {"pass_date": "2051-05-19"}, {"pass_date": "2024-01-01x"}]
    ).coalesce(1)
    joined_df = join_tasks(passages_df, tasks).select("task_id", "passage_id")
    assert collect_sorted_rows(joined_df) == [(0, 0), (10_000, 1)]
    assert "Generate" not in get_physical_plan(joined_df)
    assert [task_id for page in tasks.id_pages() for task_id in page] == list(
        range(10_001)
    )


def test_runnable_tasks_snapshot_is_unaffected_by_source_overwrite(spark, tmp_path):
    path = str(tmp_path / "tasks")
    task_param = json.dumps({"startDate": [DAY], "endDate": [DAY]})
    request_df = create_df(
        spark,
        "task_id bigint, task_type string, task_param string",
        [(7, "area_roads", task_param)],
    )
    request_df.write.parquet(path)
    tasks = get_runnable_tasks(spark.read.parquet(path), "area_roads")
    request_df.limit(0).write.mode("overwrite").parquet(path)
    assert list(tasks.id_pages()) == [[7]]


def test_date_filter_excludes_months_between_task_ranges(spark):
    days = ["2023-01-01", "2023-06-01", DAY]
    task_params = [
        json.dumps({"startDate": [day], "endDate": [day]}) for day in days[::2]
    ]
    requests_df = create_df(
        spark, "task_id bigint, task_param string", enumerate(task_params)
    )
    tasks = get_runnable_tasks(
        requests_df.selectExpr("*", "'area_roads' AS task_type"), "area_roads"
    )
    filtered_df = tasks.within_dates(
        passages(spark, [{"pass_date": day} for day in days])
    )
    assert collect_sorted_rows(filtered_df.select("pass_date")) == list(zip(days[::2]))


def test_frequent_routes_have_no_length_limit(spark):
    route = "abcdefghijklmno"
    rows = [
        {"car": car, "monitor_id": monitor}
        for car in "AB"
        for monitor in route
        for _ in range(2)
    ]
    expected = [
        (",".join(route[start:end]), end - start, 2, 2)
        for start in range(15)
        for end in range(start + 2, 16)
    ]
    assert (
        collect_sorted_rows(routes.frequent_routes(passages(spark, rows))) == expected
    )


def test_frequent_routes_shuffle_only_tracks_and_counts(spark, monkeypatch):
    shuffle_keys = []

    def record_shuffles_and_checkpoint(df):
        shuffle_keys.extend(get_shuffle_keys(df))
        return checkpointed(df)

    for module in (routes, summaries):
        monkeypatch.setattr(module, "checkpointed", record_shuffles_and_checkpoint)
    rows = [
        {"car": car, "monitor_id": monitor} for car in "AB" for monitor in "abcdefgh"
    ]
    routes.frequent_routes(passages(spark, rows))
    assert shuffle_keys == ["car", "backwards, stops"] * 2


def test_frequent_routes_count_distinct_trips_and_cars(spark, either_plan, tmp_path):
    # Use synthetic IDs that are empty or share a prefix to expose ambiguous route encodings.
    loop_monitors = ["1", "1!", "", "10"]
    rng = Random(3)
    rows = []
    for car in ["A", "B", "", None, "无牌"]:
        for trip in range(3):
            for step in range(rng.randint(1, 20)):
                monitor = (
                    loop_monitors[step % 4]
                    if rng.random() < 0.85
                    else rng.choice([*loop_monitors, None, "1,1"])
                )
                rows.append(
                    {"car": car, "monitor_id": monitor, "at": 2_000 * trip + step // 2}
                )
    passages_df = passages(spark, [*rows, {"monitor_id": "1", "action_time": None}])
    passages_df = passages_df.union(passages_df.filter("passage_id % 7 = 0"))
    pq.write_table(passages_df.toArrow(), tmp_path / "passages.parquet")
    expected = run_sql(tmp_path, sql.FREQUENT_ROUTES)
    assert max(expected["stops"].to_pylist()) > 6
    assert_same_table(routes.frequent_routes(passages_df), expected)


@pytest.mark.parametrize(
    "rows", [[], [{"monitor_id": "a"}, {"monitor_id": None}]], ids=["empty", "one stop"]
)
def test_frequent_routes_require_at_least_two_stops(spark, rows):
    assert routes.frequent_routes(passages(spark, rows)).isEmpty()


def test_cloned_plates_adds_extra_shuffle_only_for_skewed_plates(spark):
    areas_df = create_df(spark, "areas", [("1", "north")])
    passages_df = passages(spark, [{"at": 0, "area_id": "1"}] * 20)
    assert get_shuffle_keys(encounters.cloned_plates(passages_df, areas_df)) == [
        "car",
        "car, hour",
    ]
    with overridden(spark, {SLICE_ROWS_SETTING: "10"}):
        assert get_shuffle_keys(encounters.cloned_plates(passages_df, areas_df)) == [
            "car",
            "car, hour",
            "car, area_id, seconds",
        ]


def test_cloned_plates_ignores_duplicate_and_incomplete_passages(spark, either_plan):
    areas_df = create_df(
        spark,
        "areas",
        [("1", "north"), ("2", "south"), ("2", "south"), (None, "nowhere")],
    )
    cross_hour_conflicts = [
        (3_595, "1"),
        (3_595, "2"),
        (3_595, "1"),
        (3_600, "1"),
        (3_605, "2"),
        (3_605, "2"),
    ]
    non_conflicts = [
        (0, "1"),
        (0, "1"),
        (1, None),
        (2, "9"),
        (3_616, "1"),
        (9_000, "2"),
    ]
    rows = [
        {"car": car, "at": ts, "area_id": area}
        for ts, area in cross_hour_conflicts + non_conflicts
        for car in ("A", None)
    ]
    passages_df = passages(spark, [*rows, {"area_id": "2", "action_time": None}])
    expected = [
        ("A", 4, datetime(2024, 1, 1, 0, 59, 55), datetime(2024, 1, 1, 1, 0, 5))
    ]
    assert (
        collect_sorted_rows(encounters.cloned_plates(passages_df, areas_df)) == expected
    )
    assert encounters.cloned_plates(passages(spark, []), areas_df).isEmpty()
