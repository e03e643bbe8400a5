"""Persisted keyed tables and the jobs that load them. A warehouse serves as their namespace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.merging import latest_per_key
from tallyway.plans.files.lines import with_fields
from tallyway.plans.keyed import cells
from tallyway.sources.changelog import ChangeLog
from tallyway.sources.tables import SCHEMAS
from tallyway.sources.textfiles import read_ordered_lines
from tallyway.sources.warehouse import Warehouse

_CELL_SCHEMA = "row_key string, col_family string, qualifier string"
_MAX_VERSIONS_PROPERTY = "max_versions"


def bulk_load(
    warehouse: Warehouse,
    input_folder: str,
    table_name: str,
    family: str = "info",
    qualifiers: Sequence[str] = ("name", "color"),
) -> ChangeLog:
    """Upsert tab-separated lines of a row key and ``qualifiers`` into a table of current cells.

    Lines with too few fields or an empty key are skipped. For duplicate keys, the last line is kept.
    """
    lines = with_fields(
        read_ordered_lines(warehouse.spark, input_folder),
        "\t",
        least=len(qualifiers) + 1,
    )
    columns = (
        F.get("fields", index).alias(name)
        for index, name in enumerate(["row_key", *qualifiers])
    )
    records = lines.select("position", *columns)
    latest = latest_per_key(records.filter("row_key != ''"), ["row_key"], ["position"])
    schema = f"{_CELL_SCHEMA}, cell_value string"
    target = ChangeLog.open(
        warehouse,
        table_name,
        schema,
        lambda df: latest_per_key(df, cells.CELL, ["batches"]),
    )
    target.append(cells.rows_to_cells(latest, "row_key", family, qualifiers))
    return target


class VersionedTable:
    """A table that retains each cell's latest versions. Batches may arrive out of order or more than once.

    ``max_versions`` is stored as a table property. The argument is ignored if the table already exists.
    """

    def __init__(self, warehouse: Warehouse, name: str, max_versions: int) -> None:
        schema = f"{_CELL_SCHEMA}, ts bigint, cell_value string, call_id bigint"
        properties = {_MAX_VERSIONS_PROPERTY: str(max_versions)}
        self.log = ChangeLog.open(
            warehouse,
            name,
            schema,
            lambda df: self._newest(df).drop("version_no"),
            properties,
        )
        self.max_versions = int(self.log.table.properties()[_MAX_VERSIONS_PROPERTY])

    def merge(self, calls: DataFrame) -> None:
        """Append the puts in a batch of calls to the change log."""
        self.log.append(cells.filter_puts(calls))

    def read(self) -> DataFrame:
        """Return the retained versions, with ``version_no`` 1 for each cell's latest."""
        return self._newest(self.log.changes()).select(*cells.VERSION, "version_no")

    def _newest(self, puts: DataFrame) -> DataFrame:
        return cells.get_latest_versions(puts.drop("batches"), self.max_versions)


class SyncedTable:
    """A table that retains all versions and supports deletes. Calls are applied in timestamp order across batches."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.log = ChangeLog.open(
            warehouse, name, SCHEMAS["cell_calls"], cells.effective_calls
        )

    def merge(self, calls: DataFrame) -> None:
        """Append the puts and deletes in a batch of calls to the change log. Merging is idempotent."""
        self.log.append(
            calls.filter(F.col("op").isin("put", "delete_version", *cells.WIPES))
        )

    def read(self) -> DataFrame:
        """Return the versions that remain after deletes, with ``version_no`` 1 for each cell's latest."""
        return cells.apply_calls(self.log.changes())
