"""Task requests for the traffic jobs: parameter parsing and date range filtering."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.functions.text import sql_literal
from tallyway.operators.joins import broadcast_if_small
from tallyway.operators.projection import with_computed
from tallyway.operators.summaries import checkpoint_and_count
from tallyway.sources.storage import checkpointed

# Parameter name -> (key in the task's JSON object, data type).
PARAMETERS = {
    "start_date": ("startDate", "string"),
    "end_date": ("endDate", "string"),
    "top_num": ("topNum", "int"),
    "extract_num": ("extractNum", "int"),
    "road_flow": ("roadFlow", "array<string>"),
    "cars": ("cars", "array<string>"),
}
# Parameters each task type requires in addition to its start and end dates.
REQUIRED_PARAMETERS = {
    "monitor_flow": ("top_num",),
    "area_roads": (),
    "route": ("road_flow",),
    "extract": ("extract_num",),
    "companion": ("cars",),
}

_MAX_DATE_RANGES = 64
_RANGE_BOUNDS = (("min", "start"), ("max", "end"))
_IDS_PER_PAGE = 1_000
# Task statistics that bound the size of derived data: name -> (aggregate function, SQL expression).
_MEASURES = {
    "tasks": (sum, "1"),
    "top_num": (sum, "top_num"),
    "extract_num": (sum, "extract_num"),
    "cars": (sum, "array_size(cars)"),
    "longest_route": (max, "array_size(road_flow)"),
}

# SQL templates that parse a parameter string into each data type.
_PARSE_EXPRS = {
    "string": "nullif({0}, '')",
    "int": r"if({0} RLIKE r'\A[0-9]{{1,9}}\z', int({0}), NULL)",
    "array<string>": "split(nullif({0}, ''), ',')",
}


def task_parameters(tasks: DataFrame) -> DataFrame:
    """Parse each task's JSON object of string arrays into typed columns, with null for missing parameters.

    Only the first element of each array is used, and only if it is a string. Duplicate keys use the last value.
    """
    fields_ddl = ", ".join(f"{key}: variant" for key, _ in PARAMETERS.values())
    # The JSON parser ignores trailing content. To reject it, parse the payload between two sentinels that contain
    # the payload's own hash, which the payload cannot forge.
    sentinel = """'{"seal": "' || sha2(task_param, 256) || '"}'"""
    document = F.from_json(
        F.expr(
            f"""'{{"given": [' || {sentinel} || ',' || task_param || ',' || {sentinel} || ']}}'"""
        ),
        f"given array<struct<{fields_ddl}, seal: variant>>, broken string",
        {
            "columnNameOfCorruptRecord": "broken",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    sentinels_match = " AND ".join(
        f"string(get(document.given, {i}).seal) = sha2(task_param, 256)" for i in (0, 2)
    )
    is_valid = (
        f"document.broken IS NULL AND size(document.given) = 3 AND {sentinels_match}"
    )
    parsed = with_computed(tasks, "document", document).selectExpr(
        "task_id", f"if({is_valid}, document.given[1], NULL) AS given"
    )
    item_exprs = (
        f"try_variant_get(given.{key}, '$[0]') AS {name}"
        for name, (key, _) in PARAMETERS.items()
    )
    str_exprs = (
        f"if(schema_of_variant({name}) = 'STRING', string({name}), NULL) AS {name}"
        for name in PARAMETERS
    )
    cast_exprs = (
        f"{_PARSE_EXPRS[data_type].format(name)} AS {name}"
        for name, (_, data_type) in PARAMETERS.items()
    )
    return (
        parsed.selectExpr("task_id", *item_exprs)
        .selectExpr("task_id", *str_exprs)
        .selectExpr("task_id", *cast_exprs)
    )


@dataclass(frozen=True)
class Tasks:
    """A set of tasks, with ``rows`` parsed by ``task_parameters``. Date bounds are inclusive and compared as strings.

    ``spans`` is a short list of date ranges covering all tasks, and ``sizes`` holds aggregate task statistics.
    """

    rows: DataFrame
    spans: Sequence[tuple[str, str]]
    sizes: Mapping[str, int]

    def __len__(self) -> int:
        return self.sizes["tasks"]

    def id_pages(self) -> Iterator[list[int]]:
        """Yield task IDs in ascending order, in pages of bounded size."""
        remaining = self.rows.select("task_id")
        for _ in range(0, len(self), _IDS_PER_PAGE):
            ids = [
                row.task_id for row in remaining.orderBy("task_id").take(_IDS_PER_PAGE)
            ]
            yield ids
            remaining = self.rows.select("task_id").filter(F.col("task_id") > ids[-1])

    def periods(self) -> Tasks:
        """Deduplicate tasks by date range, keeping the lowest ID, so work that depends only on dates runs once."""
        return replace(
            self,
            rows=self.rows.groupBy("start_date", "end_date").agg(
                F.min("task_id").alias("task_id")
            ),
        )

    def within_dates(self, passages: DataFrame) -> DataFrame:
        """Filter passages to ``spans`` with a predicate that prunes the scan."""
        predicates = (
            f"pass_date BETWEEN {sql_literal(start)} AND {sql_literal(end)}"
            for start, end in self.spans
        )
        return passages.filter(" OR ".join(predicates) or "false")

    def calendar(self, passages: DataFrame, *param_cols: str) -> DataFrame:
        """Map each ``pass_date`` to the ``task_id`` and ``param_cols`` of every task whose date range contains it.

        A date within a range starts with the common prefix of its bounds, so that prefix serves as an equi-join key.
        """
        dates = self.within_dates(passages).select("pass_date").distinct()
        prefixes = "explode(array_distinct(transform(sequence(0, 10), n -> left(pass_date, n)))) AS stem"
        prefix_len = "array_max(filter(sequence(0, 10), n -> left(start_date, n) = left(end_date, n)))"
        ranges = broadcast_if_small(
            self.rows.selectExpr("*", f"left(start_date, {prefix_len}) AS stem"),
            len(self),
        )
        matched = (
            dates.selectExpr("*", prefixes)
            .join(ranges, "stem")
            .filter("pass_date BETWEEN start_date AND end_date")
        )
        return broadcast_if_small(
            *checkpoint_and_count(matched.select("pass_date", "task_id", *param_cols))
        )


def get_runnable_tasks(
    tasks: DataFrame, task_type: str, task_id: int | None = None
) -> Tasks:
    """Return the tasks of ``task_type`` that have all required parameters, optionally filtered to ``task_id``.

    Tasks are parsed once, so every report in a run sees the same snapshot. They are also aggregated by start
    month to produce date ranges for scan pruning.
    """
    selected = tasks.filter(F.col("task_type") == task_type)
    if task_id is not None:
        selected = selected.filter(F.col("task_id") == task_id)
    required_cols = ["start_date", "end_date", *REQUIRED_PARAMETERS[task_type]]
    runnable = checkpointed(task_parameters(selected)).dropna(subset=required_cols)
    bound_exprs = [
        f"{agg}(if(start_date <= end_date, {bound}_date, NULL)) AS {bound}"
        for agg, bound in _RANGE_BOUNDS
    ]
    measure_exprs = [
        f"coalesce({agg.__name__}({expr}), 0) AS {name}"
        for name, (agg, expr) in _MEASURES.items()
    ]
    by_month = runnable.groupBy(
        F.expr(f"pmod(hash(left(start_date, 7)), {_MAX_DATE_RANGES})")
    )
    groups = by_month.agg(*map(F.expr, bound_exprs + measure_exprs)).collect()
    sizes = {
        name: agg([0, *(group[name] for group in groups)])
        for name, (agg, _) in _MEASURES.items()
    }
    return Tasks(
        runnable,
        sorted((group.start, group.end) for group in groups if group.start),
        sizes,
    )


def join_tasks(passages: DataFrame, tasks: Tasks, *param_cols: str) -> DataFrame:
    """Join each passage to every task whose date range contains it. Non-matching tasks add no per-passage cost."""
    return tasks.within_dates(passages).join(
        tasks.calendar(passages, *param_cols), "pass_date"
    )
