"""Stratified random sampling of cars, proportional to hourly traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyway.operators.ranking import sample_per_group
from tallyway.plans.traffic.passages import filter_valid_times
from tallyway.sources.storage import checkpointed

_DATE_HOUR = "left(action_time, 10) || '_' || substr(action_time, 12, 2) AS date_hour"


def hourly_cars(passages: DataFrame) -> DataFrame:
    """Return the distinct cars per ``date_hour`` (``yyyy-MM-dd_HH``), derived from ``action_time``."""
    return (
        filter_valid_times(passages.filter("car IS NOT NULL"))
        .selectExpr(_DATE_HOUR, "car")
        .distinct()
    )


def hourly_cars_by_task(passages: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return ``hourly_cars`` for each task in ``calendar``. Passages are parsed and shuffled once, before the join."""
    grouped = filter_valid_times(passages.filter("car IS NOT NULL")).groupBy(
        F.expr(_DATE_HOUR), "car"
    )
    with_pass_dates = grouped.agg(
        F.explode(F.collect_set("pass_date")).alias("pass_date")
    )
    return with_pass_dates.join(calendar, "pass_date").drop("pass_date").distinct()


def sample_quotas(
    population: DataFrame, sample_size: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Allocate the sample equally across days, then within each day in proportion to hourly car counts.

    Quotas are rounded down and remainders are not redistributed, so the total may be less than
    ``sample_size``, which may be one of the ``by`` columns.
    """
    day_count = F.size(F.collect_set("sample_day").over(Window.partitionBy(*by)))
    daily_total = F.sum("hour_cars").over(Window.partitionBy(*by, "sample_day"))
    allocation = F.floor(
        F.col("hour_cars")
        / daily_total
        * F.call_function("div", F.lit(sample_size), day_count)
    )
    return (
        population.groupBy(*by, "date_hour")
        .count()
        .selectExpr(
            *by,
            "date_hour",
            "date(left(date_hour, 10)) AS sample_day",
            "count AS hour_cars",
        )
        .withColumn("quota", F.least("hour_cars", allocation))
    )


def sample_cars(
    population: DataFrame, sample_size: int | Column, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sample each hour's quota from ``hourly_cars`` without replacement. Deterministic for a given seed."""
    population = checkpointed(population)
    sample = sample_per_group(
        population,
        sample_quotas(population, sample_size, by),
        [*by, "date_hour"],
        "car",
        seed,
    )
    return sample.selectExpr(
        *by,
        "date_hour",
        "int(draw_no) AS draw_no",
        "sample_day",
        "hour_cars",
        "quota",
        "car",
    )
