"""Parquet tables in the Spark catalog with safe overwrite and merge operations.

Parquet has no ``MERGE``, and overwriting in place loses rows if the job fails midway. New data is therefore
always written to a new folder before the table or partition location is switched with ``ALTER TABLE``.
A failed run leaves every partition with either its old or its new rows, concurrent readers are unaffected, and
nothing is deleted: ``Table.superseded_folders`` lists the folders eligible for cleanup. Each table
supports one writer at a time.
"""

from __future__ import annotations

import atexit
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyway.functions.text import sql_literal
from tallyway.operators.merging import upsert
from tallyway.operators.summaries import run_with_metrics
from tallyway.sources.storage import (
    checkpointed,
    make_folder,
    create_scratch_folder,
    list_subfolders,
)


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} is not a valid database or table name")
    return f"`{name}`"


class Warehouse:
    """A catalog database, created if it does not exist."""

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        location_clause = f" LOCATION {sql_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}{location_clause}"
        )
        self.spark = spark
        self.database = database
        self.location = spark.catalog.getDatabase(database).locationUri

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary database whose files are deleted when the application exits."""
        database = f"scratch_{uuid.uuid4().hex}"

        def drop_database() -> None:
            if session := SparkSession.getActiveSession():
                session.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")

        warehouse = cls(spark, database, create_scratch_folder(spark, "warehouse"))
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(drop_database)
        return warehouse

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in this database."""
        return self.spark.catalog.tableExists(self._qualified(name))

    def table(
        self,
        name: str,
        schema: str,
        partition: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> Table:
        """Open a table, creating it if it does not exist. The ``partition`` column must not contain nulls."""
        table = Table(
            self.spark, self._qualified(name), f"{self.location}/{name}", partition
        )
        if not self.has_table(name):
            folder = table.new_folder()
            make_folder(self.spark, folder)
            clauses = [f"LOCATION {sql_literal(folder)}"]
            if partition:
                clauses.append(f"PARTITIONED BY ({partition})")
            if properties:
                pairs = (
                    f"{sql_literal(key)} = {sql_literal(value)}"
                    for key, value in properties.items()
                )
                clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table.name} ({schema}) USING parquet {' '.join(clauses)}"
            )
        return table

    def existing_table(self, name: str) -> Table:
        """Open an existing table using the schema and partitioning recorded in the catalog."""
        columns = self.spark.catalog.listColumns(self._qualified(name))
        partition = next(
            (column.name for column in columns if column.isPartition), None
        )
        return Table(
            self.spark, self._qualified(name), f"{self.location}/{name}", partition
        )

    def publish(self, name: str, rows: DataFrame) -> Table:
        """Create or overwrite an unpartitioned table with ``rows``."""
        table = self.table(name, rows.schema.toNullable().toDDL())
        table.replace(rows)
        return table

    def read(self, name: str) -> DataFrame:
        """Read the current rows of an existing table."""
        return _refresh_and_read(self.spark, self._qualified(name))

    def drop_table(self, name: str) -> None:
        """Drop a table from the catalog without deleting its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")

    def _qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"


@dataclass(frozen=True)
class Table:
    """A catalog table with at most one partition column. Use ``Warehouse.table`` to get an instance."""

    spark: SparkSession
    name: str
    root: str
    partition: str | None

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partitions."""
        df = _refresh_and_read(self.spark, self.name)
        if partitions is None:
            return df
        values = ", ".join(sql_literal(str(value)) for value in partitions)
        return df.filter(f"{self.partition} IN ({values})" if values else "false")

    def properties(self) -> dict[str, str]:
        """Return the table properties."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def set_property(self, name: str, value: str) -> None:
        """Set a table property."""
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ({sql_literal(name)} = {sql_literal(value)})"
        )

    def partitions(self) -> list[str]:
        """Return the partition values registered in the catalog, as strings."""
        return [
            _parse_partition_value(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def new_folder(self) -> str:
        """Return a unique path for the next version of the table's data."""
        return f"{self.root}/{uuid.uuid4().hex}"

    def append(self, rows: DataFrame) -> None:
        """Append rows without checking them against existing data."""
        self._conform(rows).write.insertInto(self.name)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        if self.partition:
            self.replace_partitions(rows, self.partitions())
            return
        folder = self.new_folder()
        self._conform(rows).write.parquet(folder)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {sql_literal(folder)}")

    def replace_partitions(self, rows: DataFrame, partitions: Iterable[object]) -> None:
        """Overwrite the given ``partitions`` with ``rows``, which may also add new partitions."""
        folder = self.new_folder()
        self._conform(rows).write.partitionBy(self.partition).parquet(folder)
        written = {
            _parse_partition_value(name): sql_literal(f"{folder}/{name}")
            for name in list_subfolders(self.spark, folder)
        }
        existing = set(self.partitions())
        targets = set(map(str, partitions))
        if unexpected := sorted((existing - targets) & written.keys()):
            raise ValueError(
                f"the rows would displace the partitions {unexpected} of {self.name}"
            )
        add_clauses = [
            f"{self._spec(value)} LOCATION {path}"
            for value, path in written.items()
            if value not in existing
        ]
        if add_clauses:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(add_clauses)}")
        for value in existing & written.keys():
            self.spark.sql(
                f"ALTER TABLE {self.name} {self._spec(value)} SET LOCATION {written[value]}"
            )
        self.drop_partitions((existing & targets) - written.keys())

    def drop_partitions(self, values: Iterable[object]) -> None:
        """Drop partitions from the catalog without deleting their files."""
        specs = ", ".join(map(self._spec, values))
        if specs:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        touched: Iterable[object] | None = None,
    ) -> None:
        """Write ``merge_fn(existing rows, updates)``, reading and rewriting only the affected partitions.

        ``touched`` must include the partition of every update. If it is omitted, the updates are checkpointed
        and the partition values are collected from them.
        """
        if not self.partition:
            self.replace(merge_fn(self.read(), updates))
            return
        if touched is None and self.partitions():
            updates, metrics = run_with_metrics(
                updates, checkpointed, values=f"collect_set(string({self.partition}))"
            )
            touched = metrics["values"]
        partition_values = [str(value) for value in touched or ()]
        self.replace_partitions(
            merge_fn(self.read(partition_values), updates), partition_values
        )

    def upsert(
        self, updates: DataFrame, key: Sequence[str], keep: Sequence[str] = ()
    ) -> None:
        """Insert rows with new keys. For existing keys, update only the supplied columns that are not in ``keep``."""
        self.merge(
            updates, lambda existing, incoming: upsert(existing, incoming, key, keep)
        )

    def superseded_folders(self) -> list[str]:
        """List the folders under the table's root that the catalog no longer references."""
        if self.partition:
            active_locations = {
                self._location(self._spec(value)) for value in self.partitions()
            }
        else:
            active_locations = {self._location()}
        folders = [
            f"{self.root}/{name}" for name in list_subfolders(self.spark, self.root)
        ]
        if self.partition:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in list_subfolders(self.spark, folder)
            ]
        return [folder for folder in folders if folder not in active_locations]

    def _location(self, spec: str = "") -> str:
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name} {spec}"
        ).collect()
        return next(row.data_type for row in details if row.col_name == "Location")

    def _spec(self, value: object) -> str:
        return f"PARTITION ({self.partition} = {sql_literal(str(value))})"

    def _conform(self, rows: DataFrame) -> DataFrame:
        schema = self.spark.table(self.name).schema
        if set(rows.columns) != set(schema.names):
            raise ValueError(
                f"{self.name} has the columns {schema.names}, but the rows have {rows.columns}"
            )
        return rows.to(schema)


def _refresh_and_read(spark: SparkSession, table_name: str) -> DataFrame:
    """Refresh and read a table. The session caches its location, which another application may have changed."""
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def _parse_partition_value(folder_name: str) -> str:
    return unquote(folder_name.partition("=")[2])
