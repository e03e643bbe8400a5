"""Detect benchmark contamination in documents using Wu-Manber multi-pattern search.

The search tables are broadcast, so the corpus is scanned without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.llm.frames import (
    content_hash,
    scan_texts,
    broadcast_object,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
    join_lookup,
)
from tallyway.llm.kernels.wu_manber import WindowSearch
from tallyway.llm.spans import SPANS_SCHEMA, total_span_length, merge_spans
from tallyway.operators.ranking import running_totals
from tallyway.sources.storage import staged

SHARD_BYTES = 8 << 20

_HITS_SCHEMA = (
    f"struct<n_words: bigint, hit_spans: {SPANS_SCHEMA}, item_ids: array<string>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    max_words_per_hit: int = 20,
    shard_bytes: int = SHARD_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Search every document for word windows (n-grams) from the ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. The added columns are:

    - ``n_words``, the word count, and ``n_hit``, the number of words covered by a matching window;
    - ``hit_spans``, the spans of matched words, as word offsets;
    - ``item_ids``, the distinct ids of the matched items, as sorted strings;
    - ``contaminated``, true if the fraction of matched words is at least ``1 / max_words_per_hit``.

    Documents without words are clean, and items without words have no windows. Items that share an id count
    once. Items with a null id still match but are omitted from ``item_ids``.

    Each shard's search tables are built from at most ``shard_bytes`` of items, plus one item. Every additional
    shard requires another scan of the documents, and its sparse hits are joined back.
    """
    first_shard, *other_shards = _shard_benchmark(benchmark, shard_bytes)
    result_df = with_struct_fields(
        documents, _search_shard(text_col, first_shard, window_words)
    )
    if other_shards:
        result_df = _merge_hits(
            result_df,
            text_col,
            [
                _sparse_hits(documents, text_col, shard, window_words)
                for shard in other_shards
            ],
        )
    n_hit = F.col("n_hit")
    return result_df.withColumn(
        "n_hit", total_span_length(F.col("hit_spans"))
    ).withColumn(
        "contaminated", (n_hit > 0) & (n_hit * max_words_per_hit >= F.col("n_words"))
    )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    items = benchmark.filter("text != ''").selectExpr(
        "string(item_id) AS item_id",
        "binary(text) AS text",
        "octet_length(concat_ws(' ', item_id, text)) AS size",
    )
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= shard_bytes:
        return [items]
    with_offsets = staged(
        running_totals(items, ["text", "item_id"], {"before": "size"})[0]
    )
    return [
        with_offsets.filter(f"before div {shard_bytes} = {shard}")
        for shard in range((total_bytes - 1) // shard_bytes + 1)
    ]


def _search_shard(text_col: str, shard: DataFrame, window_words: int) -> Column:
    items = shard.select("item_id", "text").collect()
    matcher = WindowSearch(
        [item.item_id for item in items],
        [bytes(item.text) for item in items],
        window_words,
    )
    broadcast_matcher = broadcast_object(shard.sparkSession, matcher)
    return scan_texts(
        text_or_empty(text_col),
        lambda texts: broadcast_matcher.value.scan(texts),
        _HITS_SCHEMA,
    )


def _sparse_hits(
    documents: DataFrame, text_col: str, shard: DataFrame, window_words: int
) -> DataFrame:
    hits = with_struct_fields(
        documents.select(text_col), _search_shard(text_col, shard, window_words)
    ).filter(F.size("hit_spans") > 0)
    return staged(
        hits.select(content_hash(text_col).alias("key"), "hit_spans", "item_ids")
    )


def _merge_hits(df: DataFrame, text_col: str, shard_hits: list[DataFrame]) -> DataFrame:
    extra_hits_col = unused_column_name(df, "further")
    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
    )
    hits_by_hash = (
        reduce(DataFrame.union, shard_hits)
        .groupBy("key")
        .agg(F.struct(*agg_exprs).alias(extra_hits_col))
    )

    def union_hits(name: str) -> Column:
        return F.sort_array(
            F.array_union(name, F.coalesce(F.col(extra_hits_col)[name], F.array()))
        )

    joined_df = join_lookup(df, content_hash(text_col), hits_by_hash)
    return joined_df.withColumns(
        {
            "hit_spans": merge_spans(union_hits("hit_spans")),
            "item_ids": union_hits("item_ids"),
        }
    ).drop(extra_hits_col)
