"""Shard rows along a Hilbert curve over several metadata columns, using SQL expressions.

The curve clusters rows with similar values in every column. Each shard therefore covers a narrow range of each
column, so a reader that filters on any of them can skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyway.llm.frames import unused_column_name, text_or_empty
from tallyway.llm.spans import bind
from tallyway.operators.projection import constant_array
from tallyway.operators.ranking import running_totals
from tallyway.session import run_concurrently

MAX_DIMENSIONS = 6
RUN_ROWS = 250_000

_MAX_RUNS = 1 << 17
_ROW_OVERHEAD_BYTES = 16


def stored_size(text: Column | str) -> Column:
    """Return a document's storage size: its UTF-8 byte length plus 16 bytes of row overhead."""
    return F.octet_length(text_or_empty(text)).cast("bigint") + _ROW_OVERHEAD_BYTES


@cache
def _hilbert_state_table(dimensions: int) -> list[int]:
    """Build the Hilbert curve's state transition table, indexed by ``orientation * num_corners + corner``.

    Each value is ``next_orientation * num_corners + rank``, where ``rank`` is the corner's position in traversal
    order. An orientation encodes the corner where the curve enters a cube and the axis along which it leaves that
    corner (Hamilton, 2006).
    """
    num_corners = 1 << dimensions

    def to_rotated_gray(rank: int, axis: int) -> int:
        gray = (rank ^ rank >> 1) << axis + 1
        return (gray | gray >> dimensions) % num_corners

    transitions = [0] * (num_corners * dimensions * num_corners)
    for orientation in range(num_corners * dimensions):
        entry, axis = divmod(orientation, dimensions)
        for rank in range(num_corners):
            even_rank = max(rank - 1, 0) & ~1
            axis_offset = (
                (even_rank + 1 ^ even_rank + 2).bit_length() - 1 if rank else 0
            )
            next_orientation = (
                entry ^ to_rotated_gray(even_rank, axis)
            ) * dimensions + (axis + axis_offset + 1) % dimensions
            transitions[
                orientation * num_corners + (entry ^ to_rotated_gray(rank, axis))
            ] = (next_orientation * num_corners + rank)
    return transitions


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates are ``bits``-bit integers."""
    if not (
        1 <= len(coordinates) <= MAX_DIMENSIONS and 1 <= bits * len(coordinates) <= 63
    ):
        raise ValueError(
            f"a curve has 1 to {MAX_DIMENSIONS} dimensions and 1 to 63 bits in all"
        )
    num_corners = 1 << len(coordinates)
    transitions = constant_array(_hilbert_state_table(len(coordinates)), "int")

    def encode_point(point: Column) -> Column:
        def encode_level(state: Column, level: Column) -> Column:
            corner = sum(
                F.bit_get(point[axis], level).cast("int") * (1 << axis)
                for axis in range(len(coordinates))
            )
            step = F.get(
                transitions, state["step"] - state["step"] % num_corners + corner
            )
            return F.struct(
                step.alias("step"),
                (state["index"] * num_corners + step % num_corners).alias("index"),
            )

        initial_state = F.struct(
            F.lit(0).alias("step"), F.lit(0).cast("bigint").alias("index")
        )
        return F.aggregate(
            F.sequence(F.lit(bits - 1), F.lit(0)), initial_state, encode_level
        )["index"]

    return bind(F.array(*coordinates), encode_point)


class _Ranges(NamedTuple):
    """Non-empty value ranges, each with its lower bound, range id and count of preceding rows."""

    firsts: Column
    numbers: list[int]
    rows_before: list[int]

    def place_of(self, value: Column) -> Column:
        """Return the list index of the range containing ``value``, using binary search."""

        def binary_search(target: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return F.when(
                    F.get(self.firsts, index + step) <= target, index + step
                ).otherwise(index)

            step_sizes = [
                1 << power for power in reversed(range(len(self.numbers).bit_length()))
            ]
            return F.aggregate(constant_array(step_sizes, "int"), F.lit(0), advance)

        return bind(value, binary_search)


def _equal_weight_ranges(
    rows: DataFrame, value: Column, weight: Column, count: int
) -> _Ranges:
    """Split a struct column's sorted values into ``count`` ranges of roughly equal weight, without sampling.

    Each value is assigned to the range containing the midpoint of its weight. One row per range is collected.
    """
    weighted = rows.select(value.alias("value"), weight.alias("weight"))
    histogram = weighted.groupBy("value").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("rows")
    )
    cumulative, totals = running_totals(
        histogram, ["value"], {"weight_before": "weight", "rows_before": "rows"}
    )
    doubled_midpoint = "cast(2 * weight_before + weight AS decimal(20, 0))"
    range_id = F.expr(
        f"({doubled_midpoint} * {count}) div {max(2 * totals['weight_before'], 1)} AS number"
    )
    range_rows = sorted(
        cumulative.groupBy(range_id)
        .agg(F.to_json(F.min("value")), F.min("rows_before"))
        .collect()
    )
    lower_bounds = F.from_json(
        F.lit(f"[{','.join(row[1] for row in range_rows)}]"),
        ArrayType(weighted.schema["value"].dataType),
    )
    return _Ranges(
        lower_bounds, [row[0] for row in range_rows], [row[2] for row in range_rows]
    )


def _quantised(rows: DataFrame, dimension: str, bits: int) -> Column:
    value = F.struct(F.col(dimension).alias("value"))
    bins = _equal_weight_ranges(rows, value, F.lit(1), 1 << bits)
    return F.get(constant_array(bins.numbers, "int"), bins.place_of(value))


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    size: Column | None = None,
    tie_breakers: Sequence[str] = ("doc_id",),
    bits: int = 8,
    run_rows: int = RUN_ROWS,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard``, and ``slot``, the gapless zero-based row number within the shard.

    Each dimension is quantised into ``2 ** bits`` equal-frequency bins, nulls first. Shards are contiguous
    ranges of the curve. Each shard's total ``size`` differs from the mean by at most the size of the largest row;
    without ``size``, row counts differ by at most one. A size that is null or below 1 counts as 1.

    Rows within a grid cell are ordered by hashes of ``tie_breakers``, so a skewed cell can be split across shards.
    Rows that also tie on those columns are treated as one large row; add a row number to separate them.

    Boundaries are computed on a narrow projection. Full rows are shuffled once, in sorted runs of about ``run_rows``.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    quantise_jobs = [
        partial(_quantised, rows, dimension, bits) for dimension in dimensions
    ]
    row_count, *coordinates = run_concurrently(
        rows.sparkSession, rows.count, *quantise_jobs
    )
    tie_hashes = (
        F.xxhash64(name).alias(f"tie_{i}") for i, name in enumerate(tie_breakers)
    )
    sort_key = F.struct(
        hilbert_index(coordinates, bits).alias("curve_index"), *tie_hashes
    )
    runs_per_shard = min(row_count // run_rows, _MAX_RUNS) // num_shards + 1
    weight = F.lit(1) if size is None else F.greatest(size.cast("bigint"), F.lit(1))
    runs = _equal_weight_ranges(rows, sort_key, weight, num_shards * runs_per_shard)

    shard_by_run = [run_id // runs_per_shard for run_id in runs.numbers]
    shard_starts = dict(reversed(list(zip(shard_by_run, runs.rows_before))))
    run_offsets = [
        run_start - shard_starts[shard]
        for shard, run_start in zip(shard_by_run, runs.rows_before)
    ]
    sort_col = unused_column_name(rows, "position")
    run_col = unused_column_name(rows, "run")
    index_in_run = (
        F.row_number().over(Window.partitionBy(run_col).orderBy(sort_col)) - 1
    )
    output_columns = {
        "curve_index": F.col(sort_col)["curve_index"],
        "shard": F.get(constant_array(shard_by_run, "int"), run_col),
        "slot": F.get(constant_array(run_offsets, "bigint"), run_col) + index_in_run,
    }
    with_runs = rows.withColumn(sort_col, sort_key).withColumn(
        run_col, runs.place_of(F.col(sort_col))
    )
    return with_runs.withColumns(output_columns).drop(sort_col, run_col)


def write_shards(sharded: DataFrame, dimensions: Sequence[str], path: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard and sorted by slot.

    Returns a manifest for file pruning: each ``file``, its ``shard``, its row count (``rows``), and the
    ``min_`` and ``max_`` of every dimension.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return written.groupBy(F.col("_metadata.file_path").alias("file"), "shard").agg(
        F.count("*").alias("rows"), *bounds
    )
