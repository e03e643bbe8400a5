"""Helpers for adding columns to DataFrames with arbitrary schemas and running kernels on executors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyway.llm.kernels.arrays import chunk_texts
from tallyway.operators.projection import with_computed

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def content_hash(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash."""
    return F.unhex(F.substring(F.sha2(text_or_empty(text), 256), 1, 32))


def unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as top-level columns."""
    struct_col = unused_column_name(df, "result")
    return _flatten_struct(with_computed(df, struct_col, struct_expr), struct_col)


def join_lookup(df: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` on its ``key`` column and add its other columns. Unmatched rows get nulls.

    The join is structured so that adaptive query execution can split skewed keys.
    """
    left_key, right_key, payload_col = (
        unused_column_name(df, prefix) for prefix in ("wanted", "offered", "found")
    )
    value_cols = [name for name in lookup_df.columns if name != "key"]
    right_df = lookup_df.select(
        F.struct("key").alias(right_key), F.struct(*value_cols).alias(payload_col)
    )
    left_df = df.withColumn(left_key, F.struct(join_key.alias("key")))
    return _flatten_struct(
        left_df.join(right_df, F.col(left_key) == F.col(right_key), "left").drop(
            left_key, right_key
        ),
        payload_col,
    )


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Keep the first row per key. Rows are pruned map-side, so no task receives all the rows of a hot key."""
    rank_col = unused_column_name(df, "place")
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    )
    return ranked_df.where(F.col(rank_col) == 1).drop(rank_col)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless the session sets a size, because each batch is copied off-heap."""
    spark.conf.set(_BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, "2m"))


def scan_texts(
    text: Column, kernel: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply ``kernel`` to the UTF-8 bytes of whole, non-null texts, in chunks of about 1 MB."""
    use_small_batches(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def scan(texts: pa.Array) -> pa.Array:
        results = [kernel(chunk).cast(arrow_type) for chunk in chunk_texts(texts)]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return scan(text.cast("binary"))


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def bounded_sample(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by lowest hash, so the result is independent of partitioning."""
    row_hash = F.pmod(F.xxhash64(F.lit(seed), *df.columns), 1 << 62)
    fraction = min(1.0, 2 * (max_rows + 10) / max(df.count(), 1))
    return (
        df.where(row_hash <= int(fraction * (1 << 62)))
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )
