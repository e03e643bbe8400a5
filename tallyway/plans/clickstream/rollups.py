"""Exact distinct counts at rollup levels such as ``all`` platforms or ``all`` versions of a browser.

Distinct counts are not additive, so every level is computed from the events in two steps.
``aggregate_daily_activity`` reduces the events to one row per ID at the finest grain and repartitions by ID.
Its map-side partial aggregation handles skew from crawlers. The rows are then exploded into rollup levels
within each partition, so ``roll_up`` shuffles only the partial counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.plans.clickstream.events import with_stat_day

PLATFORM = "coalesce(pl, 'unknown')"
BROWSER = "coalesce(browser, 'unknown')"
BROWSER_VERSION = "if(browser IS NULL, 'unknown', coalesce(browser_v, 'unknown'))"


def _explode_rollup_levels(
    df: DataFrame, columns: Sequence[str], levels: Sequence[Sequence[str]]
) -> DataFrame:
    """Explode each row into one row per level, deduplicating equal levels (e.g. when a value is itself ``all``)."""
    levels_sql = ", ".join(f"array({', '.join(level)})" for level in levels)
    exploded = df.selectExpr(
        "*", f"explode(array_distinct(array({levels_sql}))) AS _labels"
    )
    return exploded.withColumns(
        {name: F.expr(f"_labels[{i}]") for i, name in enumerate(columns)}
    ).drop("_labels")


def with_platform_rollup(df: DataFrame) -> DataFrame:
    """Explode each row into its ``platform`` levels: ``all`` and its own ``pl`` value."""
    return df.selectExpr(
        "*", f"explode(array_distinct(array('all', {PLATFORM}))) AS platform"
    )


def with_browser_rollup(df: DataFrame, overall: bool = True) -> DataFrame:
    """Explode each row into browser version, all-versions and optional overall (two empty strings) levels."""
    levels = [
        (BROWSER, BROWSER_VERSION),
        (BROWSER, "'all'"),
        *([("''", "''")] if overall else []),
    ]
    return _explode_rollup_levels(df, ["browser", "browser_v"], levels)


def with_location_rollup(df: DataFrame) -> DataFrame:
    """Explode each row into city, province and country levels."""
    columns = ["country", "province", "city"]
    location_exprs = [f"coalesce({name}, 'unknown')" for name in columns]
    return _explode_rollup_levels(
        df,
        columns,
        [location_exprs[:depth] + ["'all'"] * (3 - depth) for depth in (1, 2, 3)],
    )


def aggregate_daily_activity(
    events: DataFrame,
    columns: Sequence[str],
    id_exprs: Mapping[str, str],
    spread_by: Sequence[str] = ("stat_day",),
) -> DataFrame:
    """Compute ``events``, ``first_ms`` and ``last_ms`` per ``stat_day``, ``columns``, ``kind`` and ``id``.

    ``id_exprs`` maps each kind, such as visitor or session, to the SQL expression for its ID. Rows with a null ID
    are kept so that their groups are reported with a count of 0. ``spread_by`` lists additional repartition keys.
    They must not be rolled up, because they can split the rows of one ID across tasks.
    """
    stack_args = ", ".join(f"'{kind}', {id_expr}" for kind, id_expr in id_exprs.items())
    return (
        with_stat_day(events)
        .selectExpr(
            "stat_day",
            *columns,
            "s_time",
            f"stack({len(id_exprs)}, {stack_args}) AS (kind, id)",
        )
        .groupBy("stat_day", *columns, "kind", "id")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("min(s_time) AS first_ms"),
            F.expr("max(s_time) AS last_ms"),
        )
        .repartition("id", *spread_by)
    )


def distinct_count_expr(kind: str) -> str:
    """Return a ``roll_up`` expression that counts the distinct IDs of the given kind."""
    return f"count(if(kind = '{kind}', id, NULL))"


def total_seconds_expr(kind: str) -> str:
    """Return a ``roll_up`` expression that sums the time between each ID's first and last event, in whole seconds."""
    return f"sum(if(kind = '{kind}' AND id IS NOT NULL, span_ms, 0)) div 1000"


def roll_up(
    activity: DataFrame,
    group_keys: Sequence[str],
    per_id: Sequence[str] = (),
    **agg_exprs: str,
) -> DataFrame:
    """Reduce exploded daily activity to one row per group and ID, then evaluate ``agg_exprs`` for each group.

    ``per_id`` lists additional columns that the expressions read. They must be constant for an ID within a group.
    """
    return (
        activity.groupBy(*group_keys, *per_id, "kind", "id")
        .agg(F.expr("max(last_ms) - min(first_ms) AS span_ms"))
        .groupBy(*group_keys)
        .agg(*(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in agg_exprs.items()))
    )
