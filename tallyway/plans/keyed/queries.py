"""Keyed-table queries over a folder of Parquet tables. Queries that persist tables use a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.operators.merging import split_into_batches
from tallyway.plans.keyed import cells, jobs
from tallyway.sources.tables import read_table
from tallyway.sources.warehouse import Warehouse

# The (family, qualifier) pairs that the row export pivots into columns.
EXPORTED_CELLS = (
    ("info", "name"),
    ("info", "color"),
    ("info", "note"),
    ("stat", "visits"),
    ("stat", "score"),
)


def cell_version_merge(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Merge the logged writes in batches into a table that retains two versions per cell."""
    table = jobs.VersionedTable(Warehouse.scratch(spark), "cells", max_versions=2)
    for calls in split_into_batches(
        read_table(spark, data_dir, "cell_calls"), "call_id", batches
    ):
        table.merge(calls)
    return table.read()


def keyed_table_sync(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge the logged writes and deletes in batches and return each cell's latest remaining version."""
    table = jobs.SyncedTable(Warehouse.scratch(spark), "cells")
    for calls in split_into_batches(
        read_table(spark, data_dir, "cell_calls"), "call_id", batches
    ):
        table.merge(calls)
    agg_exprs = (
        "max(ts) AS ts",
        "max_by(cell_value, ts) AS cell_value",
        "count(*) AS version_count",
    )
    return table.read().groupBy(cells.CELL).agg(*map(F.expr, agg_exprs))


def cell_deletes_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all logged writes and deletes, then store and return the remaining versions."""
    live_versions = cells.apply_calls(read_table(spark, data_dir, "cell_calls"))
    return Warehouse.scratch(spark).publish("cells", live_versions).read()


def cell_version_lookup(
    spark: SparkSession, data_dir: str, versions: int = 5
) -> DataFrame:
    """Return the latest versions of the cells that match each logged row, family or column lookup."""
    calls = read_table(spark, data_dir, "cell_calls")
    table = cells.get_latest_versions(cells.filter_puts(calls), versions)
    return cells.lookup_cells(table, calls.filter("op = 'get'"), sized_by=calls)


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's current values, pivoted to one row per row key."""
    current_cells = cells.get_current_cells(
        cells.filter_puts(read_table(spark, data_dir, "cell_calls"))
    )
    return cells.cells_to_rows(current_cells, EXPORTED_CELLS)


def key_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "dev_",
    stop: str | None = "dev|",
) -> DataFrame:
    """Return the current cells in a half-open range of row keys."""
    return cells.get_current_cells(
        cells.filter_puts(read_table(spark, data_dir, "cell_calls")), start, stop
    )
