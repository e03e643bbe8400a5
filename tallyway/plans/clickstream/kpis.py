"""Daily KPIs. Each function aggregates events into metrics by dimension; ``star`` stores the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.times import HOUR_MS, floor_div
from tallyway.functions.web import url_host
from tallyway.operators.joins import lookup_join
from tallyway.plans.clickstream.dimensions import with_periods
from tallyway.plans.clickstream.events import (
    LAUNCH,
    PAGE_VIEW,
    filter_by_event_type,
    with_stat_day,
)
from tallyway.plans.clickstream.rollups import (
    distinct_count_expr,
    aggregate_daily_activity,
    roll_up,
    total_seconds_expr,
    with_browser_rollup,
    with_location_rollup,
    with_platform_rollup,
)

BY_PLATFORM = ["stat_day", "platform"]
BY_BROWSER = [*BY_PLATFORM, "browser", "browser_v"]
HOUR_COLUMNS = [f"hour_{hour:02d}" for hour in range(24)]

# Maps each user metric to its event filter and the ID column to count.
USER_COUNT_METRICS = {
    "new_install_users": (f"en = '{LAUNCH}'", "u_ud"),
    "active_users": (f"en = '{PAGE_VIEW}'", "u_ud"),
    "active_members": (f"en = '{PAGE_VIEW}' AND pl IS NOT NULL", "u_mid"),
}

_DEVICE_COLUMNS = ["pl", "browser", "browser_v"]


def _metric_id_exprs(*metrics: str) -> dict[str, str]:
    return {
        metric: "if({}, {}, NULL)".format(*USER_COUNT_METRICS[metric])
        for metric in metrics
    }


def user_counts(events: DataFrame, *metrics: str, by_browser: bool = True) -> DataFrame:
    """Compute the selected ``USER_COUNT_METRICS`` in one pass, omitting groups where all of them are zero."""
    qualifying_events = events.filter(
        " OR ".join(
            "{} AND {} IS NOT NULL".format(*USER_COUNT_METRICS[metric])
            for metric in metrics
        )
    )
    activity = with_platform_rollup(
        aggregate_daily_activity(
            qualifying_events,
            _DEVICE_COLUMNS if by_browser else ["pl"],
            _metric_id_exprs(*metrics),
        )
    )
    agg_exprs = {metric: distinct_count_expr(metric) for metric in metrics}
    return (
        roll_up(with_browser_rollup(activity), BY_BROWSER, **agg_exprs)
        if by_browser
        else roll_up(activity, BY_PLATFORM, **agg_exprs)
    )


def new_members(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Count members on their first-seen date in the registry, under each platform and browser they used that day."""
    activity = aggregate_daily_activity(
        events.filter("u_mid IS NOT NULL"), _DEVICE_COLUMNS, {"member": "u_mid"}
    )
    first_day_activity = activity.join(
        registry, F.expr("id = member_id AND stat_day <= created"), "left_semi"
    )
    return roll_up(
        with_browser_rollup(with_platform_rollup(first_day_activity)),
        BY_BROWSER,
        new_members=distinct_count_expr("member"),
    )


def active_by_period(events: DataFrame) -> DataFrame:
    """Count active visitors and members per platform at every calendar grain. ``calendar`` is the period start date."""
    id_exprs = _metric_id_exprs("active_users", "active_members")
    activity = with_periods(
        with_platform_rollup(
            aggregate_daily_activity(
                filter_by_event_type(events, PAGE_VIEW), ["pl"], id_exprs, spread_by=()
            )
        )
    )
    return roll_up(
        activity,
        ["grain", "calendar", "platform"],
        **{metric: distinct_count_expr(metric) for metric in id_exprs},
    )


def session_stats(events: DataFrame) -> DataFrame:
    """Compute session counts and total duration in seconds. A session spanning midnight counts on both days."""
    activity = with_browser_rollup(
        with_platform_rollup(
            aggregate_daily_activity(
                events.filter("u_sd IS NOT NULL"), _DEVICE_COLUMNS, {"session": "u_sd"}
            )
        )
    )
    return roll_up(
        activity,
        BY_BROWSER,
        sessions=distinct_count_expr("session"),
        sessions_length=total_seconds_expr("session"),
    )


def page_views(events: DataFrame) -> DataFrame:
    """Count page views per browser. The counts are additive, so rollup levels are applied after aggregation."""
    counts = (
        with_stat_day(filter_by_event_type(events, PAGE_VIEW))
        .groupBy("stat_day", *_DEVICE_COLUMNS)
        .count()
    )
    return (
        with_browser_rollup(with_platform_rollup(counts), overall=False)
        .groupBy(BY_BROWSER)
        .agg(F.sum("count").alias("pv"))
    )


def hourly_stats(events: DataFrame) -> DataFrame:
    """Compute active visitors, sessions and session duration, pivoted to one row per ``kpi`` with a column per hour."""
    agg_exprs = {
        "hourly_active_user": distinct_count_expr("active_users"),
        "hourly_sessions": distinct_count_expr("session"),
        "hourly_sessions_length": total_seconds_expr("session"),
    }
    events_with_hour = events.withColumn(
        "hour", F.pmod(floor_div("s_time", HOUR_MS), 24)
    )
    activity = with_platform_rollup(
        aggregate_daily_activity(
            events_with_hour,
            ["pl", "hour"],
            _metric_id_exprs("active_users") | {"session": "u_sd"},
        )
    )
    return (
        roll_up(activity, [*BY_PLATFORM, "hour"], **agg_exprs)
        .unpivot([*BY_PLATFORM, "hour"], list(agg_exprs), "kpi", "value")
        .groupBy(*BY_PLATFORM, "kpi")
        .agg(
            *(
                F.expr(f"max(if(hour = {hour}, value, 0)) AS {name}")
                for hour, name in enumerate(HOUR_COLUMNS)
            )
        )
    )


def location_stats(events: DataFrame) -> DataFrame:
    """Count visitors, sessions and bounces (sessions with one page view that day) per country, province and city."""
    location_columns = ["country", "province", "city"]
    activity = aggregate_daily_activity(
        filter_by_event_type(events, PAGE_VIEW),
        ["pl", *location_columns],
        {"visitor": "u_ud", "session": "u_sd"},
    )
    activity = activity.withColumn(
        "views", F.sum("events").over(Window.partitionBy("id", "kind", "stat_day"))
    )
    return roll_up(
        with_location_rollup(with_platform_rollup(activity)),
        [*BY_PLATFORM, *location_columns],
        per_id=["views"],
        active_users=distinct_count_expr("visitor"),
        sessions=distinct_count_expr("session"),
        bounce_sessions="count(if(kind = 'session' AND views = 1, id, NULL))",
    )


def inbound_stats(events: DataFrame) -> DataFrame:
    """Count visitors, sessions and bounces by the referrer host of each session's first page view that day."""
    session_keys = ["stat_day", "u_sd"]
    views = with_stat_day(
        filter_by_event_type(events, PAGE_VIEW).filter("u_sd IS NOT NULL")
    )
    sessions = (
        views.groupBy(session_keys)
        .agg(
            F.expr("min_by(p_ref, struct(s_time, row_key)) AS referrer"),
            F.expr("count(*) = 1 AS bounced"),
        )
        .select(
            *session_keys,
            "bounced",
            F.coalesce(url_host("referrer"), F.lit("direct")).alias("source_host"),
        )
    )
    visits = views.groupBy(*session_keys, "pl", "u_ud").agg(
        F.min("s_time").alias("s_time")
    )
    id_exprs = {
        "active_users": "u_ud",
        "sessions": "u_sd",
        "bounce_sessions": "if(bounced, u_sd, NULL)",
    }
    visits_with_source = lookup_join(visits, sessions, session_keys)
    activity = with_platform_rollup(
        aggregate_daily_activity(
            visits_with_source,
            ["pl", "source_host"],
            id_exprs,
            spread_by=["stat_day", "source_host"],
        )
    )
    return roll_up(
        activity,
        [*BY_PLATFORM, "source_host"],
        **{metric: distinct_count_expr(metric) for metric in id_exprs},
    )
