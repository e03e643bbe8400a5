"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.session import is_single_process

# Session setting: the JDBC URL of a database that every executor can reach.
URL_SETTING = "spark.tallyway.jdbcUrl"
_EMBEDDED_URL = "jdbc:derby:memory:tallyway;create=true"
_ROWS_PER_INSERT = 5_000


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as ``user`` and ``password``.

    ``prefix`` is prepended to every table name. ``upsert`` and ``replace_rows`` use standard SQL with
    double-quoted column names.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    prefix: str = ""

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database configured for the session. Local sessions fall back to an embedded database."""
        url = spark.conf.get(URL_SETTING, None)
        if not url and not is_single_process(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that every executor can reach"
            )
        return cls(url or _EMBEDDED_URL)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Return the session's database with a unique table prefix, giving an empty namespace."""
        return replace(cls.of_session(spark), prefix=f"s{uuid.uuid4().hex[:12]}_")

    def append(
        self, df: DataFrame, table: str, key_cols: Sequence[str] = (), writers: int = 8
    ) -> None:
        """Append rows using at most ``writers`` connections. New tables use comparable types for ``key_cols``."""
        writer = df.write.options(numPartitions=writers, batchsize=_ROWS_PER_INSERT)
        if key_types := [
            f"{name} VARCHAR(1000)"
            for name, dtype in df.dtypes
            if name in key_cols and dtype == "string"
        ]:
            writer = writer.option("createTableColumnTypes", ", ".join(key_types))
        writer.jdbc(
            self.url,
            self.prefix + table,
            mode="append",
            properties=dict(self.properties),
        )

    def upsert(
        self,
        df: DataFrame,
        table: str,
        key_cols: Sequence[str],
        keep: Sequence[str] = (),
    ) -> None:
        """Insert rows with new keys and update existing rows with non-null values, except for columns in ``keep``.

        Rows are loaded into a staging table in parallel, then applied atomically with a single ``MERGE``.
        """
        update_cols = [name for name in df.columns if name not in (*key_cols, *keep)]
        set_clause = ", ".join(
            f'"{name}" = COALESCE(s."{name}", t."{name}")' for name in update_cols
        )
        with self._loaded(df, table, key_cols) as source:
            self._execute(
                df.sparkSession,
                f"MERGE INTO {self.prefix}{table} t USING {source} s ON {_build_join_condition(key_cols, 't')} "
                f"WHEN MATCHED THEN UPDATE SET {set_clause} "
                f"WHEN NOT MATCHED THEN INSERT ({_format_column_list(df.columns)}) VALUES ({_format_column_list(df.columns, 's.')})",
            )

    def replace_rows(
        self, df: DataFrame, table: str, key_cols: Sequence[str] = ()
    ) -> None:
        """Delete rows matching a non-null key in ``df``, or all rows if ``key_cols`` is empty, then insert ``df``.

        This is idempotent, so a retry recovers from a failure between the delete and the insert.
        """
        target = self.prefix + table
        columns = _format_column_list(df.columns)
        with self._loaded(df, table, key_cols) as source:
            where_clause = (
                f" WHERE EXISTS (SELECT 1 FROM {source} s WHERE {_build_join_condition(key_cols, target)})"
                if key_cols
                else ""
            )
            self._execute(df.sparkSession, f"DELETE FROM {target}{where_clause}")
            self._execute(
                df.sparkSession,
                f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {source}",
            )

    @contextmanager
    def _loaded(
        self, df: DataFrame, table: str, key_cols: Sequence[str]
    ) -> Iterator[str]:
        """Create the target table if needed and load ``df`` into a staging table that is dropped on exit."""
        self.append(df.limit(0), table, key_cols)
        staging_table = f"load_{uuid.uuid4().hex}"
        self.append(df.limit(0), staging_table, key_cols)
        try:
            self.append(df, staging_table)
            yield self.prefix + staging_table
        finally:
            self._execute(df.sparkSession, f"DROP TABLE {self.prefix}{staging_table}")

    def _execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a statement via ``sessionInitStatement`` on a dummy read, since Spark has no direct API for it."""
        reader = spark.read.option("sessionInitStatement", statement)
        reader.jdbc(
            self.url, "(VALUES (1)) AS one (n)", properties=dict(self.properties)
        ).collect()

    def read(
        self,
        spark: SparkSession,
        table: str,
        key_col: str | None = None,
        lower: int | None = None,
        upper: int | None = None,
        readers: int = 1,
    ) -> DataFrame:
        """Read the rows whose integer ``key_col`` is between ``lower`` and ``upper``, inclusive.

        An omitted bound leaves that side unbounded. The key range is split evenly across ``readers`` partitions.
        """
        table = self.prefix + table
        properties = dict(self.properties)
        df = spark.read.jdbc(self.url, table, properties=properties)
        if key_col is None:
            if lower is not None or upper is not None or readers > 1:
                raise ValueError("bounds and parallel readers need a key column")
            return df
        if readers > 1:
            min_key, max_key = _resolve_key_bounds(df, key_col, lower, upper)
            if min_key is not None and max_key is not None and min_key < max_key:
                df = spark.read.jdbc(
                    self.url,
                    table,
                    key_col,
                    min_key,
                    max_key,
                    readers,
                    properties=properties,
                )
        # Spark's JDBC bounds only set the partition stride. These pushed-down filters are what restrict the rows.
        if lower is not None:
            df = df.filter(F.col(key_col) >= lower)
        if upper is not None:
            df = df.filter(F.col(key_col) <= upper)
        return df


def _format_column_list(columns: Sequence[str], qualifier: str = "") -> str:
    return ", ".join(f'{qualifier}"{name}"' for name in columns)


def _build_join_condition(key_cols: Sequence[str], target: str) -> str:
    return " AND ".join(f'{target}."{name}" = s."{name}"' for name in key_cols)


def _resolve_key_bounds(
    df: DataFrame, key_col: str, lower: int | None, upper: int | None
) -> tuple[int | None, int | None]:
    """Return the bounds, defaulting missing ones to the table's minimum and maximum key."""
    if lower is not None and upper is not None:
        return lower, upper
    min_key, max_key = df.agg(F.min(key_col), F.max(key_col)).first()
    return min_key if lower is None else lower, max_key if upper is None else upper
