"""Base class for streaming jobs, with idempotent batch writes and a checkpoint stored alongside the output table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import replace
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyway.sources.changelog import ChangeLog
from tallyway.sources.warehouse import Warehouse


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in a warehouse under its ``name``.

    Each micro-batch's changes are written to a ``ChangeLog``, where a retried batch overwrites its own partition.
    Late records are resolved against the log, so none are dropped and they require no streaming state.
    """

    schema: ClassVar[str]
    fan_in = 32
    # Enable if ``changes`` reads its batch more than once, to avoid fetching it from the source again.
    caches_batch = False

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.checkpoint = f"{warehouse.location}/_checkpoints/{name}"
        self.log = ChangeLog.open(warehouse, name, self.schema, self.fold)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations run in update mode and emit only updated rows."""

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the change log rows for a micro-batch produced by ``prepare``."""
        return self.fold(batch)

    @abstractmethod
    def fold(self, log: DataFrame) -> DataFrame:
        """Compact a range of the change log into the smallest equivalent set of rows."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the change log. Spark retries the same batch after a failure."""
        if self.log.next_batch() > batch_id + 1:
            raise RuntimeError(
                f"{self.log.table.name} is ahead of its checkpoint {self.checkpoint}"
            )
        try:
            changes = self.changes(
                batch.persist() if self.caches_batch else batch, batch_id
            )
            replace(self.log, fan_in=self.fan_in).write(changes, batch_id)
        finally:
            batch.unpersist()

    def result(self) -> DataFrame:
        """Return the current result. It can be read while the stream runs, including from another application."""
        return self.log.read()

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the job or resume it from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=self.checkpoint
        )
