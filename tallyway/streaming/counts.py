"""Word counts and sums over streams of records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.functions.text import parse_number, split_words
from tallyway.operators.merging import latest_per_key
from tallyway.sources.warehouse import Warehouse
from tallyway.streaming.base import StreamJob

_WINDOW_COLUMNS = ["window_start", "window_end"]
_WINDOW_BOUNDS = ["window.start AS window_start", "window.end AS window_end"]


def _words(records: DataFrame) -> DataFrame:
    return records.select(
        "arrived_at", F.explode(split_words("record_value")).alias("word")
    )


class RunningWordCount(StreamJob):
    """Count each word since the start of the stream. Keys never expire, so state grows with the vocabulary."""

    schema = "word string, n bigint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _words(stream).groupBy("word").agg(F.count("*").alias("n"))

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return batch

    def fold(self, log: DataFrame) -> DataFrame:
        return latest_per_key(log, ["word"], ["batches"])


class WindowedWordCount(StreamJob):
    """Count words per arrival-time window: tumbling by default, or sliding if ``slide`` is less than ``length``.

    Counts are additive, so each batch logs its partial counts and no streaming state is needed.
    """

    schema = "window_start timestamp, window_end timestamp, word string, n bigint"

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        length: str = "3 seconds",
        slide: str | None = None,
    ) -> None:
        super().__init__(warehouse, name)
        self.window = F.window("arrived_at", length, slide or length)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            _words(stream)
            .select(self.window, "word")
            .selectExpr(*_WINDOW_BOUNDS, "word", "1L AS n")
        )

    def fold(self, log: DataFrame) -> DataFrame:
        return log.groupBy(*_WINDOW_COLUMNS, "word").agg(F.sum("n").alias("n"))


class WindowedSum(StreamJob):
    """Count and sum integers per arrival-time window without streaming state. Other records are skipped."""

    schema = "window_start timestamp, window_end timestamp, record_count bigint, total bigint"

    def __init__(
        self, warehouse: Warehouse, name: str, length: str = "5 seconds"
    ) -> None:
        super().__init__(warehouse, name)
        self.window = F.window("arrived_at", length)

    def prepare(self, stream: DataFrame) -> DataFrame:
        numbers = stream.select(
            self.window,
            parse_number("record_value", "-?[0-9]{1,12}", "bigint").alias("total"),
        )
        return numbers.filter("total IS NOT NULL").selectExpr(
            *_WINDOW_BOUNDS, "1L AS record_count", "total"
        )

    def fold(self, log: DataFrame) -> DataFrame:
        return log.groupBy(_WINDOW_COLUMNS).agg(
            F.sum("record_count").alias("record_count"), F.sum("total").alias("total")
        )
