"""Write, delete and read operations on versioned cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.joins import lookup_join
from tallyway.operators.merging import latest_per_key
from tallyway.operators.ranking import top_per_group
from tallyway.operators.sequences import Sequences, hot_key_filter

CELL = ["row_key", "col_family", "qualifier"]
VERSION = [*CELL, "ts", "cell_value"]

# Tombstone operations, which delete everything within a scope, mapped to that scope's key columns.
WIPES = {"delete_row": CELL[:1], "delete_family": CELL[:2], "delete_column": CELL}

_LOOKUP_SALTS = 16
# Approximate number of writes and gets at which a row key is too hot to compare every get with every version.
_BUSY_ROW_CALLS = 1_000
# Approximate number of writes at which a version is too hot to process in a single task.
_BUSY_VERSION_WRITES = 1_000


def rows_to_cells(
    rows: DataFrame, key: str, family: str, qualifiers: Sequence[str]
) -> DataFrame:
    """Unpivot the ``qualifiers`` columns into cells of one column family."""
    cells = rows.unpivot(key, list(qualifiers), "qualifier", "cell_value")
    return cells.select(
        F.col(key).alias("row_key"),
        F.lit(family).alias("col_family"),
        "qualifier",
        "cell_value",
    )


def filter_puts(calls: DataFrame) -> DataFrame:
    """Return the puts in a call log that specify both a column family and a qualifier."""
    return calls.filter(
        "op = 'put' AND col_family IS NOT NULL AND qualifier IS NOT NULL"
    ).drop("op")


def versions(writes: DataFrame) -> DataFrame:
    """Deduplicate writes by cell and ``ts``, keeping the last one received (highest ``call_id``)."""
    return latest_per_key(writes, [*CELL, "ts"], ["call_id"])


def get_latest_versions(writes: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` versions of each cell, with ``version_no`` 1 for the latest.

    Writes are ranked first so that deduplication reuses the same shuffle. Ranking keeps all writes to the same
    version, so a small Spark job detects hot versions, which are deduplicated beforehand.
    """
    is_hot = hot_key_filter(writes, [*CELL, "ts"], _BUSY_VERSION_WRITES)
    if is_hot is not None:
        writes = writes.filter(~is_hot).union(versions(writes.filter(is_hot)))
    return versions(
        top_per_group(writes, CELL, [F.desc("ts")], count, "version_no", keep_ties=True)
    )


def get_current_cells(
    writes: DataFrame, start: str | None = None, stop: str | None = None
) -> DataFrame:
    """Return each cell's latest version for row keys in [``start``, ``stop``). Bounds are pushed down to the scan."""
    if start is not None:
        writes = writes.filter(F.col("row_key") >= start)
    if stop is not None:
        writes = writes.filter(F.col("row_key") < stop)
    return latest_per_key(writes, CELL, ["ts", "call_id"]).select(VERSION)


def cells_to_rows(cells: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Pivot ``get_current_cells`` output into rows, with a ``<family>_<qualifier>`` column per pair in ``columns``."""
    values = [
        F.max(
            F.when(
                (F.col("col_family") == family) & (F.col("qualifier") == qualifier),
                F.col("cell_value"),
            )
        ).alias(f"{family}_{qualifier}")
        for family, qualifier in columns
    ]
    return cells.groupBy("row_key").agg(
        *values, F.count("*").alias("cell_count"), F.max("ts").alias("last_ts")
    )


def lookup_cells(
    table: DataFrame, gets: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Return the versions in ``table`` that match each get. A null family or qualifier in a get is a wildcard.

    Regular rows are joined to gets on row key and filtered afterwards, so each version is shuffled once.
    For hot row keys, each version is replicated under all four family/qualifier wildcard combinations, so the
    join produces only true matches. Their wildcard-qualifier gets are salted, because a frequently read wide
    row has a large join fan-out, and Spark's skew handling only considers input size.

    Hot key detection runs a small Spark job. Pass ``sized_by`` to run it on a cheaper table, such as the call log.
    """
    calls = (
        table.select("row_key").union(gets.select("row_key"))
        if sized_by is None
        else sized_by
    )
    hot_filter = hot_key_filter(calls, ["row_key"], _BUSY_ROW_CALLS)
    is_hot = F.lit(False) if hot_filter is None else hot_filter
    salt_expr = f"if(_busy, int(pmod(xxhash64(qualifier), {_LOOKUP_SALTS})), 0)"
    salted_versions = (
        table.select(*VERSION, "version_no", is_hot.alias("_busy"))
        .selectExpr(
            "*", "explode(if(_busy, array(NULL, col_family), array(NULL))) AS _family"
        )
        .selectExpr(
            "*", "explode(if(_busy, array(NULL, qualifier), array(NULL))) AS _qualifier"
        )
        .selectExpr(
            "* EXCEPT (_busy)", f"if(_qualifier IS NULL, {salt_expr}, 0) AS _salt"
        )
    )
    salted_gets = (
        gets.select("call_id", *CELL)
        .distinct()
        .withColumn("_busy", is_hot)
        .selectExpr(
            "call_id",
            "row_key",
            "col_family AS wanted_family",
            "qualifier AS wanted_qualifier",
            "if(_busy, col_family, NULL) AS _family",
            "if(_busy, qualifier, NULL) AS _qualifier",
            f"explode(sequence(0, if(_busy AND qualifier IS NULL, {_LOOKUP_SALTS - 1}, 0))) AS _salt",
        )
    )
    return (
        lookup_join(
            salted_versions, salted_gets, ["row_key", "_family", "_qualifier", "_salt"]
        )
        .filter("wanted_family IS NULL OR wanted_family = col_family")
        .filter("wanted_qualifier IS NULL OR wanted_qualifier = qualifier")
        .select("call_id", *VERSION, "version_no")
    )


def _changes_after_tombstones(calls: DataFrame) -> DataFrame:
    """Return the puts and version deletes that follow their cell's latest row, family and column tombstones."""
    live = calls.filter(
        "op IN ('put', 'delete_version') AND col_family IS NOT NULL AND qualifier IS NOT NULL"
    )
    for op, scope in WIPES.items():
        deletes = (
            calls.filter(F.col("op") == op)
            .groupBy(scope)
            .agg(F.max(F.struct("ts", "call_id")).alias("wiped"))
        )
        live = (
            lookup_join(live, deletes, scope, "left")
            .filter("wiped IS NULL OR (ts, call_id) > wiped")
            .drop("wiped")
        )
    return live


def effective_calls(calls: DataFrame) -> DataFrame:
    """Compact a call log to the latest tombstones and subsequent changes. Safe even if other calls arrive late."""
    tombstones = latest_per_key(
        calls.filter(F.col("op").isin(*WIPES)), ["op", *CELL], ["ts", "call_id"]
    )
    return latest_per_key(
        _changes_after_tombstones(calls), ["call_id"], ["ts"]
    ).unionByName(tombstones)


def apply_calls(calls: DataFrame) -> DataFrame:
    """Return the versions that remain after applying all puts and deletes in order of ``ts``, then ``call_id``.

    Calls are not replayed individually. The latest row, family or column tombstone discards a cell's earlier
    calls. After that, the cell behaves as a stack: puts push and version deletes pop. In a running sum from
    newest to oldest (+1 per put, -1 per delete), a put is retained if and only if it raises the sum to a new
    maximum, which becomes its ``version_no``.
    """
    # Ignore duplicate calls and puts that are overwritten by the very next call.
    step_expr = (
        "CASE WHEN next.call_id = call_id THEN 0 WHEN op != 'put' THEN -1 "
        "WHEN next.op = 'put' AND next.ts = ts THEN 0 ELSE 1 END"
    )
    return (
        Sequences.of(
            _changes_after_tombstones(calls),
            CELL,
            [F.desc("ts"), F.desc("call_id")],
            sized_by=calls,
        )
        .with_previous(next=F.struct("call_id", "op", "ts"))
        .transform(
            lambda df: df.withColumn("step", F.expr(step_expr)).filter("step != 0")
        )
        .with_running_sum("height", "step")
        .with_running_max("peak", F.expr("height - step"))
        .rows()
        .filter("height > peak")
        .selectExpr(*VERSION, "int(height) AS version_no")
    )
