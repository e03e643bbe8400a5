"""Route analysis: monitor transitions, conversion funnels, frequent routes and shortest paths."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.operators.graphs import shortest_paths
from tallyway.operators.joins import broadcast_if_small
from tallyway.operators.ranking import lower_medians
from tallyway.operators.sequences import Sequences
from tallyway.operators.summaries import checkpoint_and_count
from tallyway.plans.traffic.passages import (
    sequence_by_car,
    filter_valid_times,
    filter_readable_plates,
)
from tallyway.plans.traffic.tasks import Tasks
from tallyway.session import run_concurrently, small_tasks
from tallyway.sources.storage import checkpointed

_STOPS_PER_PASS = 6


def _sequence_newest_first(passages: DataFrame, *columns: str) -> Sequences:
    """Order each car's passages newest first, so that a lag over the sequence acts as a lead in time."""
    non_null_passages = passages.filter("car IS NOT NULL AND monitor_id IS NOT NULL")
    valid_passages = filter_valid_times(non_null_passages).select(
        "car", "seconds", "passage_id", "monitor_id", *columns
    )
    return Sequences.of(
        valid_passages,
        ["car"],
        [F.desc("seconds"), F.desc("passage_id")],
        sized_by=non_null_passages,
    )


def moves(passages: DataFrame) -> DataFrame:
    """Pair each passage of a readable plate with the car's next one. ``to_monitor`` is null at the end of a track."""
    with_next = _sequence_newest_first(filter_readable_plates(passages)).with_previous(
        to_monitor="monitor_id", arrived="seconds"
    )
    return with_next.rows().selectExpr(
        "car",
        "monitor_id AS from_monitor",
        "to_monitor",
        "seconds AS departed",
        "arrived",
        "arrived - seconds AS duration",
    )


def route_conversion(passages: DataFrame, tasks: Tasks) -> DataFrame:
    """Compute a conversion funnel by counting how often each prefix of each task's route occurs in car tracks.

    Matches must be contiguous and may overlap. ``rate`` is the ratio of a step's occurrences to the previous
    step's; it is null for the first step and for steps with no occurrences.

    Tasks with the same date range share one set of tracks, and a route joins only to passages at its first monitor.
    """
    routes = tasks.rows.select("task_id", "road_flow")
    max_route_length = max(tasks.sizes["longest_route"], 1)
    period_expr = "min(task_id) OVER (PARTITION BY start_date, end_date) AS period"
    route_starts = tasks.rows.selectExpr(
        "task_id", "road_flow", period_expr, "road_flow[0] AS monitor_id"
    )
    calendar, tracks = run_concurrently(
        passages.sparkSession,
        partial(tasks.periods().calendar, passages),
        partial(_sequence_newest_first, tasks.within_dates(passages), "pass_date"),
    )
    with_lookahead = (
        tracks.subdivide(
            lambda df: df.join(calendar.toDF("pass_date", "period"), "pass_date"),
            ["period"],
        )
        .with_trail("ahead", "monitor_id", max_route_length)
        .rows()
    )
    matches_expr = "transform(road_flow, (monitor, i) -> monitor <=> ahead[i])"
    match_counts = (
        with_lookahead.join(
            broadcast_if_small(route_starts, len(tasks) * max_route_length),
            ["period", "monitor_id"],
        )
        .groupBy(
            "task_id",
            F.expr(
                f"int(array_position(array_append({matches_expr}, false), false) - 1) AS step"
            ),
        )
        .count()
    )
    step_window = Window.partitionBy("task_id").orderBy("step")
    occurrences = F.sum("count").over(
        step_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    percent_expr = "(200 * occurrences + before) div (2 * before)"
    return (
        routes.selectExpr("*", "explode(sequence(1, size(road_flow))) AS step")
        .join(match_counts, ["task_id", "step"], "left")
        .withColumn("occurrences", F.coalesce(occurrences, F.lit(0)))
        .withColumn("before", F.lag("occurrences").over(step_window))
        .selectExpr(
            "task_id",
            "step",
            "array_join(slice(road_flow, 1, step), ',') AS route_prefix",
            "occurrences",
            f"CAST(if(occurrences > 0, ({percent_expr}) * 0.01, NULL) AS DECIMAL(3, 2)) AS rate",
        )
    )


def monitor_transitions(passages: DataFrame) -> DataFrame:
    """Return each monitor pair's transition count, share of the source monitor's passages and median travel time."""
    pair_stats = lower_medians(
        moves(passages),
        ["from_monitor", "to_monitor"],
        "duration",
        "median_seconds",
        "moves",
    )
    rate = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_monitor"))
    transitions = pair_stats.select(
        "from_monitor", "to_monitor", "moves", rate.alias("rate"), "median_seconds"
    )
    return transitions.filter("to_monitor IS NOT NULL")


def _build_initial_trails(passages: DataFrame, gap_seconds: int) -> Sequences:
    """Sessionize each car's stops into trips and add ``trail``: the trip's recent monitors, newest first (``c,b,a,``)."""
    valid_passages = filter_readable_plates(passages).filter(
        ~F.col("monitor_id").contains(",")
    )
    is_trip_start = F.expr(f"coalesce(seconds - before > {gap_seconds}, true)")
    trail = F.expr(
        "array_join(filter(recent, stop -> stop.trip = trip).monitor_id, ',') || ','"
    )
    return (
        sequence_by_car(valid_passages, ["monitor_id"])
        .with_previous(before="seconds", came_from="monitor_id")
        .transform(
            lambda df: df.withColumn("opens", is_trip_start).filter(
                "opens OR monitor_id != came_from"
            )
        )
        .with_running_sum("trip", F.expr("int(opens)"))
        .with_running_sum("place", F.lit(1))
        .with_trail("recent", F.struct("trip", "monitor_id"), _STOPS_PER_PASS)
        .transform(lambda df: df.withColumn("trail", trail))
    )


def _extend_trails(route_ends: DataFrame) -> Sequences:
    """Extend equal-length trails that match frequent routes by up to ``_STOPS_PER_PASS`` earlier stops.

    Every subroute of a frequent route is frequent (the Apriori property), so the stops just before a longer
    route's end are also in ``route_ends``. Each of their trails contributes one earlier monitor.
    """
    oldest_stop = F.struct("place", F.substring_index("trail", ",", -2).alias("oldest"))
    extension = F.expr(
        "array_join(filter(recent, (stop, back) -> back > 0 AND stop.place = place - back).oldest, '')"
    )
    return (
        Sequences.of(route_ends, ["car"], ["place"])
        .with_trail("recent", oldest_stop, _STOPS_PER_PASS + 1)
        .transform(lambda df: df.withColumn("trail", F.concat("trail", extension)))
    )


def _mark_duplicate_routes(stops: Sequences, lengths: range) -> DataFrame:
    """Add each trail's ``length`` and mark up to which of ``lengths`` its routes are duplicates, per trip and per car.

    Sorting by trail makes a route's occurrences adjacent, so all but the first share that prefix with the previous row.
    """
    when_clauses = (
        f"WHEN NOT startswith(other, substring_index(trail, ',', {n}) || ',') THEN {n - 1}"
        for n in lengths
    )
    prefix_length_expr = f"CASE WHEN other IS NULL THEN 0 {' '.join(when_clauses)} ELSE {lengths[-1]} END"
    return (
        stops.reorder(["trip", "trail", "place"])
        .with_previous(other="trail", other_trip="trip")
        .transform(
            lambda df: df.withColumn(
                "trip_repeats",
                F.expr(f"if(other_trip = trip, {prefix_length_expr}, 0)"),
            )
        )
        .reorder(["trail", "place"], keep=["trip", "trip_repeats"])
        .with_previous(other="trail")
        .rows()
        .selectExpr(
            "* EXCEPT (other)",
            f"{prefix_length_expr} AS car_repeats",
            "len(trail) - len(replace(trail, ',')) AS length",
        )
    )


def _count_routes(marked_trails: DataFrame, min_length: int) -> DataFrame:
    """Count distinct trips and cars per route of at least ``min_length`` stops, from ``_mark_duplicate_routes`` output."""
    return (
        marked_trails.filter(f"length >= {min_length}")
        .selectExpr("*", f"explode(sequence({min_length}, length)) AS stops")
        .selectExpr("*", "substring_index(trail, ',', stops) AS backwards")
        .groupBy("backwards", "stops")
        .agg(
            F.expr("count_if(stops > trip_repeats) AS trips"),
            F.expr("count_if(stops > car_repeats) AS cars"),
        )
    )


def frequent_routes(
    passages: DataFrame, gap_seconds: int = 1_800, support_denominator: int = 1_000
) -> DataFrame:
    """Find routes of any length that occur in at least two trips and at least ``1 / support_denominator`` of all trips.

    A gap longer than ``gap_seconds`` starts a new trip, and consecutive passages at one monitor count as one stop.
    Each iteration extends only the occurrences of frequent routes, adding a few earlier stops. Duplicates are
    marked while each car's stops are co-located, so distinct trips and cars become plain counts that are partially
    aggregated before the shuffle.
    """
    with small_tasks(passages.sparkSession, passages.count()):
        results, lengths = [], range(2, _STOPS_PER_PASS + 1)
        stops = _mark_duplicate_routes(
            _build_initial_trails(passages, gap_seconds), lengths
        )
        candidates, trip_count = checkpoint_and_count(stops, "length = 1")
        while True:
            route_counts, max_length = (
                _count_routes(candidates, lengths[0]),
                lengths[-1],
            )
            frequent = route_counts.filter(
                f"trips >= 2 AND trips * {support_denominator} >= {trip_count}"
            )
            frequent, extendable_count = checkpoint_and_count(
                frequent, f"stops = {max_length}"
            )
            results.append(frequent)
            if not extendable_count:
                route_expr = "array_join(reverse(split(backwards, ',')), ',') AS route"
                return reduce(DataFrame.union, results).selectExpr(
                    route_expr, "stops", "trips", "cars"
                )
            extendable = frequent.filter(f"stops = {max_length}").selectExpr(
                "backwards || ',' AS trail"
            )
            full_trails = candidates.filter(f"length = {max_length}").select(
                "car", "trip", "place", "trail"
            )
            route_ends = checkpointed(
                full_trails.join(
                    broadcast_if_small(extendable, extendable_count),
                    "trail",
                    "left_semi",
                )
            )
            lengths = range(max_length + 1, max_length + _STOPS_PER_PASS + 1)
            candidates = checkpointed(
                _mark_duplicate_routes(_extend_trails(route_ends), lengths)
            )


def infer_road_links(
    passages: DataFrame, max_travel_seconds: int = 1_800, min_percent: int = 1
) -> DataFrame:
    """Infer the road network from car tracks, with the median travel time of each link.

    Transitions longer than ``max_travel_seconds`` are treated as stopovers and excluded. Links with less than
    ``min_percent`` of a monitor's outgoing transitions are dropped as noise from missed detections and cloned plates.
    """
    valid_moves = moves(passages).filter(
        f"from_monitor != to_monitor AND duration BETWEEN 1 AND {max_travel_seconds}"
    )
    links = lower_medians(
        valid_moves,
        ["from_monitor", "to_monitor"],
        "duration",
        "median_seconds",
        "moves",
    )
    return (
        links.withColumn(
            "leaving", F.sum("moves").over(Window.partitionBy("from_monitor"))
        )
        .filter(f"100 * moves >= {min_percent} * leaving")
        .drop("leaving")
    )


def quickest_routes(links: DataFrame, origin: str) -> DataFrame:
    """Compute the shortest travel time from ``origin`` to every reachable monitor in the ``infer_road_links`` graph."""
    edges = links.selectExpr(
        "from_monitor AS src", "to_monitor AS dst", "median_seconds AS cost"
    )
    return shortest_paths(edges, origin).selectExpr(
        "node AS monitor_id", "cost AS total_seconds", "hops"
    )
