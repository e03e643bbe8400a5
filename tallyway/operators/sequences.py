"""Skew-tolerant window functions over each key's ordered rows.

A standard window sends all rows of a key to one task. That is the cheapest plan for regular keys, so they
still use it. Rows of hot keys are sorted across the cluster and split into slices of bounded size. Each slice
is processed independently, and state that crosses a slice boundary (a last row, a subtotal) goes through a
second, small window. Which keys are classified as hot affects only the plan, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyway.functions.text import as_column
from tallyway.operators.joins import lookup_join
from tallyway.sources.storage import checkpointed

# Session config: keys with about this many rows or more are split into slices of this size.
SLICE_ROWS_SETTING = "spark.tallyway.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_SLICE = 100
_SLICE_COLUMN = "_slice"

Aggregate = Callable[[Column | str], Column]
Totals = Mapping[str, tuple[Aggregate, Column]]


def hot_key_filter(df: DataFrame, key: Sequence[str], threshold: int) -> Column | None:
    """Return a predicate matching keys with about ``threshold`` rows or more, or None if there are none.

    Row counts are estimated from a small sample of the key columns. Only the 10,000 most frequent keys are
    included, since no other key can account for more than 0.01% of the rows.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    fraction = min(1.0, _SAMPLES_PER_SLICE / threshold)
    key_counts = (
        df.selectExpr(f"{key_hash} AS fingerprint")
        .sample(fraction, seed=0)
        .groupBy("fingerprint")
        .count()
    )
    hot_keys = (
        key_counts.filter(f"count >= {threshold * fraction}")
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return (
        F.expr(
            f"{key_hash} IN ({', '.join(f'{row.fingerprint}L' for row in hot_keys)})"
        )
        if hot_keys
        else None
    )


def split_hot_keys(
    df: DataFrame, key: Sequence[str], sized_by: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of regular keys and the rows of keys that exceed the slice size (None if there are none)."""
    is_hot = hot_key_filter(
        df if sized_by is None else sized_by, key, get_slice_rows(df)
    )
    return (df, None) if is_hot is None else (df.filter(~is_hot), df.filter(is_hot))


def get_slice_rows(df: DataFrame) -> int:
    """Return the session's slice size in rows, which is also the hot key threshold."""
    return int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _assign_slices(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    # Checkpoint to keep slice boundaries stable; they would otherwise change whenever the sort is recomputed.
    return checkpointed(
        df.repartitionByRange(*key, *order)
        .sortWithinPartitions(*key, *order)
        .withColumn(
            _SLICE_COLUMN,
            F.expr(f"monotonically_increasing_id() div {get_slice_rows(df)}"),
        )
    )


@dataclass(frozen=True)
class Sequences:
    """The rows of a table, ordered within each key. Create an instance with ``Sequences.of``.

    Operations can be chained, and regular keys are shuffled only once for the whole chain.
    """

    key: Sequence[str]
    order: Sequence[Column | str]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[Column | str],
        sized_by: DataFrame | None = None,
    ) -> Sequences:
        """Detect hot keys and split them into slices. This triggers a small Spark job.

        ``sized_by`` is a cheaper DataFrame to sample for hot keys, such as ``df`` before parsing or joining.
        Rows of a key that tie in ``order`` must be interchangeable.
        """
        regular_df, hot_df = split_hot_keys(df, key, sized_by)
        if hot_df is None:
            return cls.unsliced(regular_df, key, order)
        return cls(key, order, regular_df, _assign_slices(hot_df, key, order))

    @classmethod
    def unsliced(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
    ) -> Sequences:
        """Create sequences from a DataFrame known to have no hot keys. Does not trigger a job."""
        return cls(key, order, df, None)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added by previous operations."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(_SLICE_COLUMN))
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Sequences:
        """Filter rows or add columns between window operations. ``func`` must preserve the existing columns."""
        return replace(
            self,
            whole=func(self.whole),
            sliced=None if self.sliced is None else func(self.sliced),
        )

    def subdivide(
        self, func: Callable[[DataFrame], DataFrame], subkey: Sequence[str]
    ) -> Sequences:
        """Split each sequence by the ``subkey`` columns added by ``func``, which may replicate rows.

        ``func`` runs after the shuffle, so a row that belongs to several subsequences is shuffled only once.
        """
        partitioned = replace(
            self, key=[*self.key, *subkey], whole=self.whole.repartition(*self.key)
        )
        return partitioned.transform(func)

    def reorder(self, order: Sequence[str], keep: Sequence[str] = ()) -> Sequences:
        """Change the sort order within each key, selecting only the key, ``order`` and ``keep`` columns.

        Regular keys are sorted within their partitions, without a shuffle. Hot keys are sliced again.
        """
        columns = [*self.key, *order, *keep]
        sliced = (
            None
            if self.sliced is None
            else _assign_slices(self.sliced.select(columns), self.key, order)
        )
        return replace(
            self, order=order, whole=self.whole.select(columns), sliced=sliced
        )

    def with_previous(self, **values: Column | str) -> Sequences:
        """Add lag columns with values from the key's previous row, or null for its first row."""
        return self._look_back(
            1,
            lambda window: {
                name: F.lag(value).over(window) for name, value in values.items()
            },
        )

    def with_trail(self, name: str, value: Column | str, length: int) -> Sequences:
        """Add an array of the last ``length`` values, from the current row backwards, padded with nulls."""
        return self._look_back(
            length - 1,
            lambda window: {
                name: F.array(
                    value, *(F.lag(value, i).over(window) for i in range(1, length))
                )
            },
        )

    def with_running_sum(self, name: str, value: Column | str) -> Sequences:
        """Add the running sum of ``value`` per key, including the current row."""
        return self._accumulate(
            name, value, F.sum, lambda acc, x: F.coalesce(acc + x, acc, x)
        )

    def with_running_max(self, name: str, value: Column | str) -> Sequences:
        """Add the running maximum of ``value`` per key, including the current row."""
        return self._accumulate(name, value, F.max, F.greatest)

    def with_running_min(self, name: str, value: Column | str) -> Sequences:
        """Add the running minimum of ``value`` per key, including the current row."""
        return self._accumulate(name, value, F.min, F.least)

    def fold(
        self,
        name: str,
        item: Column | str,
        combine: Callable[[str], Column],
        totals: Totals | None = None,
    ) -> DataFrame:
        """Return one row per key by collecting its items in ascending order and reducing them with ``combine``.

        ``combine`` takes the array column's name and must be associative: a hot key is reduced per slice and the
        partial results are then merged, so no task collects all its rows. ``totals`` maps additional output
        columns to (``F.sum``, ``F.min`` or ``F.max``, value) pairs.
        """
        totals = totals or {}

        def reduce(
            df: DataFrame,
            key: Sequence[str],
            entry: Column,
            values: Sequence[Column | str],
        ) -> DataFrame:
            items = F.sort_array(F.collect_list(entry))["_item"].alias(name)
            agg_exprs = [
                agg_func(value).alias(alias)
                for (alias, (agg_func, _)), value in zip(totals.items(), values)
            ]
            # Repartition first, since a map-side collect_list would not reduce the shuffle size.
            return (
                df.repartition(*key)
                .groupBy(*key)
                .agg(items, *agg_exprs)
                .withColumn(name, combine(name))
            )

        entry = F.struct(*self.order, as_column(item).alias("_item"))
        inputs = [value for _, value in totals.values()]
        folded = reduce(self.whole, self.key, entry, inputs)
        if self.sliced is None:
            return folded
        partials = reduce(self.sliced, [*self.key, _SLICE_COLUMN], entry, inputs)
        return folded.unionByName(
            reduce(
                partials,
                self.key,
                F.struct(_SLICE_COLUMN, F.col(name).alias("_item")),
                list(totals),
            )
        )

    def concatenate(
        self,
        name: str,
        item: Column | str,
        separator: str,
        totals: Totals | None = None,
    ) -> DataFrame:
        """Concatenate each key's non-null strings in order, using ``fold``."""
        return self.fold(
            name, item, lambda items: F.array_join(items, separator), totals
        )

    def _window(self, *subkey: str) -> WindowSpec:
        return Window.partitionBy(*self.key, *subkey).orderBy(*self.order)

    def _look_back(
        self, max_lag: int, build_cols: Callable[[WindowSpec], dict[str, Column]]
    ) -> Sequences:
        """Add columns that depend on at most ``max_lag`` preceding rows."""
        whole = self.whole.withColumns(build_cols(self._window()))
        if self.sliced is None:
            return replace(self, whole=whole)
        in_slice = self._window(_SLICE_COLUMN)
        numbered = self.sliced.withColumns(
            {
                "_place": F.row_number().over(in_slice),
                "_closes": F.lead(_SLICE_COLUMN, max_lag).over(in_slice).isNull(),
            }
        )
        is_head = F.col("_place") <= max_lag
        interior = numbered.withColumns(build_cols(in_slice)).filter(~is_head)
        across_slices = Window.partitionBy(*self.key).orderBy(_SLICE_COLUMN, "_place")
        boundary = (
            numbered.filter(is_head | F.col("_closes"))
            .withColumns(build_cols(across_slices))
            .filter(is_head)
        )
        return replace(
            self,
            whole=whole,
            sliced=interior.unionByName(boundary).drop("_place", "_closes"),
        )

    def _accumulate(
        self,
        name: str,
        value: Column | str,
        agg_func: Aggregate,
        combine: Callable[[Column, Column], Column],
    ) -> Sequences:
        """Add a running aggregate, computed per slice and combined with the aggregate of the preceding slices."""

        def with_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
            return window.rowsBetween(Window.unboundedPreceding, frame_end)

        whole = self.whole.withColumn(
            name, agg_func(value).over(with_frame(self._window(), 0))
        )
        if self.sliced is None:
            return replace(self, whole=whole)
        slice_key = [*self.key, _SLICE_COLUMN]
        preceding_slices = with_frame(
            Window.partitionBy(*self.key).orderBy(_SLICE_COLUMN), -1
        )
        prefix_totals = (
            self.sliced.groupBy(*slice_key)
            .agg(agg_func(value).alias("_total"))
            .select(
                *slice_key, agg_func("_total").over(preceding_slices).alias("_carried")
            )
        )
        running = combine(
            F.col("_carried"),
            agg_func(value).over(with_frame(self._window(_SLICE_COLUMN), 0)),
        )
        sliced = (
            lookup_join(self.sliced, prefix_totals, slice_key)
            .withColumn(name, running)
            .drop("_carried")
        )
        return replace(self, whole=whole, sliced=sliced)
