"""Star schema dimensions and their surrogate keys.

Existing members keep their ids, regardless of how those were generated. A new member's id is a hash of its
natural key, which needs no counter or global sort and is deterministic across task retries. Rare hash
collisions are detected on insert.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.functions.times import GRAINS, period_start, week_number
from tallyway.operators.summaries import run_with_metrics
from tallyway.plans.clickstream.events import with_stat_day
from tallyway.plans.clickstream.rollups import BROWSER, BROWSER_VERSION, PLATFORM
from tallyway.session import run_concurrently
from tallyway.sources.storage import checkpointed
from tallyway.sources.warehouse import Table, Warehouse


def with_calendar_numbers(periods: DataFrame) -> DataFrame:
    """Add the date parts of each period's start date (``calendar``). Parts finer than its ``grain`` are 0."""
    extractors = (F.year, F.quarter, F.month, week_number, F.dayofmonth)
    depth = F.array_position(F.lit(list(GRAINS)), F.col("grain"))
    return periods.withColumns(
        {
            f"{GRAINS[i]}_no": F.when(depth > i, func("calendar")).otherwise(0)
            for i, func in enumerate(extractors)
        }
    )


def with_periods(df: DataFrame) -> DataFrame:
    """Explode each row by ``grain``, adding the start date (``calendar``) of the period containing ``stat_day``."""
    periods = (
        F.struct(F.lit(grain), period_start("stat_day", grain).alias("start"))
        for grain in GRAINS
    )
    return df.select("*", F.inline(F.array(*periods)).alias("grain", "calendar"))


def calendar_periods(events: DataFrame) -> DataFrame:
    """Return the years, quarters, months, weeks and days that have events, with their date parts."""
    days = with_stat_day(events).select("stat_day").distinct()
    return with_calendar_numbers(with_periods(days).drop("stat_day").distinct())


def _describe_days(days: DataFrame) -> DataFrame:
    periods = days.selectExpr("*", "'day' AS grain", "stat_day AS calendar")
    return with_calendar_numbers(periods).drop("grain", "calendar")


@dataclass(frozen=True)
class Dimension:
    """A dimension whose natural ``key`` columns have the same names in the dimension and in the facts."""

    name: str
    key: tuple[str, ...]
    schema: str
    describe: Callable[[DataFrame], DataFrame] | None = None

    @property
    def id_column(self) -> str:
        """The name of the surrogate key column in both the dimension and fact tables."""
        return f"{self.name}_id"

    @property
    def new_id(self) -> str:
        """The SQL expression that generates a positive surrogate key for a new member."""
        return f"(xxhash64({', '.join(self.key)}) & {2**63 - 1}) | 1"

    def table(self, warehouse: Warehouse) -> Table:
        """Return the dimension table."""
        return warehouse.table(
            f"dimension_{self.name}", f"{self.id_column} bigint, {self.schema}"
        )

    def add_members(self, warehouse: Warehouse, members: DataFrame) -> None:
        """Deduplicate and insert new members, which must already have ids. Fails on an id collision."""
        table = self.table(warehouse)
        member = f"struct({', '.join(self.key)}) AS member"
        candidates = members.selectExpr(self.id_column, member).union(
            table.read().selectExpr(self.id_column, "NULL")
        )
        collision_error = f"raise_error('two members of dimension_{self.name} have the id ' || {self.id_column})"
        unique_member = f"if(count(member) = count(*) AND min(member) = max(member), min(member), {collision_error})"
        new_members = (
            candidates.groupBy(self.id_column)
            .agg(F.expr(f"if(count(member) > 0, {unique_member}, NULL) AS member"))
            .filter("member IS NOT NULL")
            .select(self.id_column, "member.*")
        )
        table.append(self.describe(new_members) if self.describe else new_members)


DATES = Dimension(
    "date",
    ("stat_day",),
    f"stat_day date, {', '.join(f'{grain}_no int' for grain in GRAINS)}",
    _describe_days,
)
PLATFORMS = Dimension("platform", ("platform",), "platform string")
BROWSERS = Dimension(
    "browser", ("browser", "browser_v"), "browser string, browser_v string"
)
KPIS = Dimension("kpi", ("kpi",), "kpi string")
LOCATIONS = Dimension(
    "location",
    ("country", "province", "city"),
    "country string, province string, city string",
)
SOURCES = Dimension("inbound", ("source_host",), "source_host string")


def with_member_labels(events: DataFrame) -> DataFrame:
    """Add the natural keys of the date, platform and browser dimensions to each event."""
    key_exprs = {"platform": PLATFORM, "browser": BROWSER, "browser_v": BROWSER_VERSION}
    return with_stat_day(events).withColumns(
        {name: F.expr(expr) for name, expr in key_exprs.items()}
    )


def resolve_ids(
    warehouse: Warehouse, facts: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Add each dimension's surrogate key to the facts and insert new members. Natural keys must be non-null.

    The facts are computed only once. Dimensions without new members are not written to.
    """
    for dimension in dimensions:
        existing = (
            dimension.table(warehouse)
            .read()
            .select(*dimension.key, dimension.id_column)
        )
        facts = facts.join(existing, list(dimension.key), "left").selectExpr(
            f"* EXCEPT ({dimension.id_column})",
            f"{dimension.id_column} IS NULL AS _new_{dimension.name}",
            f"coalesce({dimension.id_column}, {dimension.new_id}) AS {dimension.id_column}",
        )
    flags = {dimension.name: f"_new_{dimension.name}" for dimension in dimensions}
    facts, counts = run_with_metrics(
        facts,
        checkpointed,
        **{name: f"count_if({flag})" for name, flag in flags.items()},
    )
    changed = [dimension for dimension in dimensions if counts[dimension.name]]
    run_concurrently(
        warehouse.spark,
        *(
            partial(d.add_members, warehouse, facts.filter(flags[d.name]))
            for d in changed
        ),
    )
    return facts.drop(*flags.values())
