"""Merge-on-read tables that store each batch as a set of changes.

Write cost scales with the size of the changes rather than the table, and existing files stay in place. Each batch is
one partition, whose ``batches`` value is the batch range it covers. Every ``fan_in`` partitions at the same level
are compacted into one, which atomically supersedes them. As a result, both the partition count and write
amplification grow only logarithmically.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.operators.joins import lookup_join
from tallyway.sources.warehouse import Table, Warehouse

Fold = Callable[[DataFrame], DataFrame]


class _BatchRange(NamedTuple):
    """An inclusive range of batch IDs. Its string form sorts in batch order."""

    first: int
    last: int

    def __str__(self) -> str:
        return f"{self.first:012}-{self.last:012}"

    def covers(self, other: _BatchRange) -> bool:
        return self.first <= other.first and other.last <= self.last


@dataclass(frozen=True)
class ChangeLog:
    """A changelog table. ``fold`` merges consecutive changes into the smallest equivalent set of rows."""

    table: Table
    fold: Fold
    fan_in: int = 8

    @classmethod
    def open(
        cls,
        warehouse: Warehouse,
        name: str,
        schema: str,
        fold: Fold,
        properties: Mapping[str, str] | None = None,
    ) -> ChangeLog:
        """Open a changelog, creating an empty one if it does not exist."""
        return cls(
            warehouse.table(name, f"{schema}, batches string", "batches", properties),
            fold,
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the merged rows. If ``keys`` is given, filter to matching rows before merging."""
        changes = self.changes()
        selected = (
            changes
            if keys is None
            else lookup_join(changes, keys, keys.columns, "left_semi")
        )
        return self.fold(selected).drop("batches")

    def changes(self, first: int = 0, last: int = sys.maxsize) -> DataFrame:
        """Return the stored rows for a range of batches, including the ``batches`` column."""
        ranges = list(filter(_BatchRange(first, last).covers, self._spans()))
        return self.table.read(
            candidate
            for candidate in ranges
            if sum(other.covers(candidate) for other in ranges) == 1
        )

    def next_batch(self) -> int:
        """Return the ID following the last stored batch, or 0 if there is none."""
        return max((batch_range.last + 1 for batch_range in self._spans()), default=0)

    def append(self, df: DataFrame) -> None:
        """Write the changes as a new batch."""
        self.write(df, self.next_batch())

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the next batch or overwrite the latest one. ``df`` may be derived from this changelog."""
        num_batches = 1
        while batch_id and batch_id % (num_batches * self.fan_in) == 0:
            num_batches *= self.fan_in
        self._store(df, _BatchRange(batch_id, batch_id))
        if num_batches > 1:
            compaction_range = _BatchRange(batch_id - num_batches, batch_id - 1)
            self._store(self.fold(self.changes(*compaction_range)), compaction_range)

    def _spans(self) -> list[_BatchRange]:
        return [
            _BatchRange(*map(int, name.split("-"))) for name in self.table.partitions()
        ]

    def _store(self, df: DataFrame, batch_range: _BatchRange) -> None:
        self.table.replace_partitions(
            df.withColumn("batches", F.lit(str(batch_range))),
            filter(batch_range.covers, self._spans()),
        )
