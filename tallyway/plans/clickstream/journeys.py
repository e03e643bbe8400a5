"""User journey analytics: page statistics, the purchase funnel and revenue attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyway.functions.times import DAY_MS, millis_to_date, floor_div
from tallyway.functions.web import url_host
from tallyway.operators.joins import lookup_join
from tallyway.operators.sequences import Sequences
from tallyway.plans.clickstream.behaviour import build_orders
from tallyway.plans.clickstream.events import (
    CHARGE_REQUEST,
    CHARGE_SUCCESS,
    LAUNCH,
    PAGE_VIEW,
    filter_by_event_type,
    with_stat_day,
)
from tallyway.sources.storage import checkpointed


def page_stats(events: DataFrame) -> DataFrame:
    """Compute views, visitors, entrances, exits, bounces and average dwell time per page and day."""
    page_keys = ["stat_day", "p_url"]
    views = with_stat_day(
        filter_by_event_type(events, PAGE_VIEW).filter("p_url IS NOT NULL")
    )
    views = views.select(*page_keys, "u_ud", "u_sd", "s_time", "row_key")
    session_views = views.filter("u_sd IS NOT NULL")
    views_desc = Sequences.of(
        session_views, ["u_sd"], [F.desc("s_time"), F.desc("row_key")]
    )
    page_totals = (
        views_desc.with_previous(left_at="s_time")
        .rows()
        .unionByName(views.filter("u_sd IS NULL"), allowMissingColumns=True)
        .groupBy(page_keys)
        .agg(
            F.count("*").alias("pv"),
            F.count_distinct("u_ud").alias("visitors"),
            F.expr("count(u_sd) - count(left_at) AS exits"),
            F.expr("avg(left_at - s_time) AS avg_dwell_ms"),
        )
    )
    landing_totals = (
        session_views.groupBy("u_sd")
        .agg(
            F.min(F.struct("s_time", "row_key", *page_keys)).alias("first"),
            F.count("*").alias("views"),
        )
        .groupBy("first.stat_day", "first.p_url")
        .agg(F.count("*").alias("entrances"), F.expr("count_if(views = 1) AS bounces"))
    )
    joined = page_totals.join(landing_totals, page_keys, "left").fillna(
        0, ["entrances", "bounces"]
    )
    return joined.select(
        *page_keys, "pv", "visitors", "entrances", "exits", "bounces", "avg_dwell_ms"
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Compute the launch, page view, order and payment funnel, with cohorts by first-launch day and platform.

    Uses only each visitor's earliest view after launch and latest charge requests, avoiding a pairwise event join.
    """
    visitor_events = events.filter("u_ud IS NOT NULL")
    first_launches = (
        filter_by_event_type(visitor_events, LAUNCH)
        .groupBy("u_ud")
        .agg(F.min(F.struct("s_time", "row_key", "pl")).alias("launch"))
    )
    payments = (
        filter_by_event_type(events, CHARGE_SUCCESS)
        .groupBy("oid")
        .agg(F.max("s_time").alias("paid"))
    )
    latest_requests = (
        lookup_join(
            filter_by_event_type(visitor_events, CHARGE_REQUEST).filter(
                "oid IS NOT NULL"
            ),
            payments,
            ["oid"],
            "left",
        )
        .groupBy("u_ud")
        .agg(
            F.max("s_time").alias("ordered"),
            F.expr("max(if(paid >= s_time, s_time, NULL)) AS bought"),
        )
    )
    visitors = (
        lookup_join(
            filter_by_event_type(visitor_events, LAUNCH, PAGE_VIEW),
            first_launches,
            ["u_ud"],
        )
        .groupBy("u_ud", "launch")
        .agg(
            F.expr(
                f"min(if(en = '{PAGE_VIEW}' AND s_time >= launch.s_time, s_time, NULL)) AS viewed"
            )
        )
        .join(latest_requests, "u_ud", "left")
    )
    steps_expr = "array(count(*), count(viewed), count_if(ordered >= viewed), count_if(bought >= viewed)) AS steps"
    cohort_keys = (
        millis_to_date("launch.s_time").alias("cohort_day"),
        F.expr("coalesce(launch.pl, 'unknown') AS platform"),
    )
    step_counts = (
        visitors.groupBy(*cohort_keys)
        .agg(F.expr(steps_expr))
        .selectExpr("*", "posexplode(steps) AS (before, visitors)")
    )
    rate_expr = "try_divide(visitors, get(steps, before - 1)) AS rate"
    return step_counts.selectExpr(
        "cohort_day", "platform", "before + 1 AS step", "visitors", rate_expr
    )


def revenue_attribution(events: DataFrame, window_ms: int = 7 * DAY_MS) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution of paid orders per day, currency and referral source.

    A touch is a page view referred by another host within the order's lookback window. Orders with no touches
    are attributed to ``direct``.
    """
    paid_orders = build_orders(events).filter("paid")
    currency_expr = "coalesce(request.cut, 'unknown') AS currency"
    paid_orders = checkpointed(
        paid_orders.selectExpr(
            "oid", "stat_day", currency_expr, "amount", "request.u_ud", "request.s_time"
        )
    )
    order_window = Window.partitionBy("oid")
    attribution_exprs = {
        "first_amount": F.when(
            F.col("first").eqNullSafe(F.min("first").over(order_window)),
            F.col("amount"),
        ),
        "last_amount": F.when(
            F.col("last").eqNullSafe(F.max("last").over(order_window)), F.col("amount")
        ),
        "shared_amount": F.expr("double(amount) * touches")
        / F.sum("touches").over(order_window),
    }
    sum_exprs = (
        f"CAST(coalesce(sum({name}), 0) AS DECIMAL(18, 2)) AS {name}"
        for name in ("first_amount", "last_amount")
    )
    return (
        paid_orders.join(
            _aggregate_touches_by_source(events, paid_orders, window_ms), "oid", "left"
        )
        .fillna({"source_host": "direct", "touches": 1})
        .withColumns(attribution_exprs)
        .groupBy("stat_day", "currency", "source_host")
        .agg(*map(F.expr, sum_exprs), F.sum("shared_amount").alias("shared_amount"))
    )


def _aggregate_touches_by_source(
    events: DataFrame, paid_orders: DataFrame, window_ms: int
) -> DataFrame:
    """Return the number of ``touches`` and the ``first`` and ``last`` touch for each order and source.

    Avoids a range join between orders and touches by keeping a running touch count per buyer and source. The
    count is read at both bounds of the lookback window, only for sources active around the time of the order.
    """
    partition_keys = ["u_ud", "source_host"]
    source_host = url_host("p_ref")
    referred_views = filter_by_event_type(events, PAGE_VIEW).filter(
        (source_host != "direct") & ~source_host.eqNullSafe(url_host("p_url"))
    )
    touches = referred_views.select(
        "u_ud",
        source_host.alias("source_host"),
        "s_time",
        "row_key",
        F.lit(0).alias("side"),
    )
    touches = checkpointed(touches.join(paid_orders, "u_ud", "left_semi"))
    time_bucket = floor_div("s_time", window_ms)
    active_buckets = touches.select(
        *partition_keys, time_bucket.alias("period")
    ).distinct()
    candidates = paid_orders.withColumn(
        "period", F.explode(F.array(time_bucket - 1, time_bucket))
    ).join(active_buckets, ["u_ud", "period"])
    bounds_expr = f"stack(2, s_time - {window_ms}, -1, s_time, 1) AS (s_time, side)"
    window_bounds = (
        candidates.select(*partition_keys, "oid", "s_time")
        .distinct()
        .selectExpr(*partition_keys, "oid", bounds_expr)
    )
    running_counts = checkpointed(
        Sequences.of(
            touches.unionByName(window_bounds, allowMissingColumns=True),
            partition_keys,
            ["s_time", "side", "row_key"],
        )
        .with_running_sum("seen", F.expr("int(side = 0)"))
        .rows()
    )
    grouped_bounds = running_counts.filter("side != 0").groupBy(*partition_keys, "oid")
    touch_ranges = grouped_bounds.agg(
        F.expr("min(seen) + 1 AS first_no"), F.expr("max(seen) AS last_no")
    )
    for bound in ("first", "last"):
        numbered_touches = running_counts.filter("side = 0").selectExpr(
            *partition_keys, f"seen AS {bound}_no", f"(s_time, row_key) AS {bound}"
        )
        touch_ranges = touch_ranges.join(
            numbered_touches, [*partition_keys, f"{bound}_no"]
        )
    touch_counts = touch_ranges.selectExpr(
        "oid", "source_host", "first", "last", "last_no - first_no + 1 AS touches"
    )
    return touch_counts.filter("touches > 0")
