"""Exact substring deduplication: use suffix arrays to remove every passage that occurs more than once in a corpus.

The suffix array of a large corpus does not fit on one machine, and arbitrary partitioning would miss repeats
across partitions. Suffixes are therefore partitioned by content:

1. Split texts into fragments so that identical substrings fall in fragments with the same anchor.
2. Drop fragments whose anchor occurs only once, since they cannot contain a repeat.
3. Deduplicate the remaining fragments and fetch each once, with its occurrence count.
4. Partition by anchor, then build the Burrows-Wheeler transform of the fragments and expand its intervals.
5. If an anchor is too frequent for one task, split its fragments again using longer anchors.
"""

from __future__ import annotations

from functools import partial
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.llm.frames import (
    content_hash,
    deduplicate_by_key,
    scan_texts,
    text_or_empty,
    join_lookup,
)
from tallyway.llm.kernels import burrows_wheeler, fragments
from tallyway.llm.spans import between, bind, merge_spans, span
from tallyway.sources.storage import staged, workspace

ANCHOR_BYTES = burrows_wheeler.MAX_SYMBOLS

_FRAGMENTS_SCHEMA = "array<struct<start: int, size: int, anchor: bigint, digest: binary, periodic: boolean>>"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    anchor_bytes: int = ANCHOR_BYTES,
    text: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs at another position in the corpus.

    Adds ``removed_spans``, the maximal removed byte ranges of the UTF-8 text, and ``kept``, the remaining bytes.
    All occurrences are removed, including the first and any that overlap within a text; matches never cross
    documents. Duplicate rows count as repeats. Nothing is removed from text that is null or shorter than
    ``min_bytes``. ``kept`` is binary because a span boundary can fall inside a multi-byte character.

    Each task holds at most ``anchor_bytes`` of fragment data per anchor.
    """
    if not 0 < 2 * min_bytes <= anchor_bytes <= ANCHOR_BYTES:
        raise ValueError(
            f"anchor_bytes must lie between twice a positive min_bytes and {ANCHOR_BYTES}"
        )
    text_bytes = text_or_empty(text).cast("binary")
    texts = documents.filter(F.octet_length(text) >= min_bytes).select(
        content_hash(text).alias("key"),
        text_bytes.alias("bytes"),
        F.lit(1).alias("copies"),
    )
    with workspace(documents.sparkSession, "repeats") as staging_dir:
        repeats = _find_repeated_spans(
            texts, min_bytes, min_bytes - min_bytes // 4, anchor_bytes, staging_dir
        )
        merged_spans = merge_spans(
            F.sort_array(F.collect_set(span(F.col("start"), F.col("end"))))
        )
        spans_by_text = staged(
            repeats.groupBy("key").agg(merged_spans.alias("removed_spans"))
        )
    spans = F.coalesce("removed_spans", F.array())
    remaining_bytes = F.array_join(
        between(text_bytes, spans).cast("array<string>"), ""
    ).cast("binary")
    return join_lookup(documents, content_hash(text), spans_by_text).withColumns(
        {"removed_spans": spans, "kept": remaining_bytes}
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, choices: int, anchor_bytes: int, staging_dir: str
) -> DataFrame:
    """Return (``key``, ``start``, ``end``) rows covering the repeats in ``texts`` (``key``, ``bytes``, ``copies``)."""
    candidates = _fragments_with_shared_anchors(texts, length, choices, staging_dir)
    distinct_fragments = staged(
        _fetch_distinct_fragments(candidates, texts), staging_dir
    )
    anchor_sizes = distinct_fragments.groupBy("anchor").agg(
        F.sum(F.col("size") + 1).alias("size")
    )
    hot_anchors = staged(
        anchor_sizes.filter(F.col("size") > anchor_bytes).select("anchor"), staging_dir
    )
    if choices == 1 or hot_anchors.isEmpty():
        repeats = _expand_intervals(distinct_fragments, length)
    else:
        hot_fragments = distinct_fragments.join(
            hot_anchors, "anchor", "left_semi"
        ).selectExpr("digest AS key", "bytes", "copies")
        hot_repeats = _find_repeated_spans(
            hot_fragments,
            length,
            isqrt(choices) if choices > 16 else 1,
            anchor_bytes,
            staging_dir,
        )
        repeats = _expand_intervals(
            distinct_fragments.join(hot_anchors, "anchor", "left_anti"), length
        ).union(hot_repeats)
    fragment_spans = staged(
        repeats.toDF("digest", "inner_start", "inner_end"), staging_dir
    )
    occurrences = candidates.join(fragment_spans, "digest")
    return occurrences.selectExpr(
        "key", "start + inner_start AS start", "start + inner_end AS end"
    )


def _fragments_with_shared_anchors(
    texts: DataFrame, length: int, choices: int, staging_dir: str
) -> DataFrame:
    fragment_array = scan_texts(
        F.col("bytes"),
        partial(fragments.cut, length=length, choices=choices),
        _FRAGMENTS_SCHEMA,
    )
    with workspace(texts.sparkSession, "fragments") as temp_dir:
        # Use inline_outer so the optimizer does not infer a non-empty filter, which would split every text twice.
        all_fragments = staged(
            texts.select("key", "copies", F.inline_outer(fragment_array)).filter(
                "anchor IS NOT NULL"
            ),
            temp_dir,
        )
        anchor_counts = all_fragments.groupBy("anchor").agg(
            F.expr("sum(copies + int(periodic)) AS uses")
        )
        shared_anchors = staged(
            anchor_counts.filter("uses > 1").select("anchor"), temp_dir
        )
        return staged(
            all_fragments.drop("periodic").join(shared_anchors, "anchor", "left_semi"),
            staging_dir,
        )


def _fetch_distinct_fragments(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate fragments, summing their ``copies`` and fetching their ``bytes`` from one source text each."""
    distinct_fragments = candidates.groupBy("anchor", "digest", "size").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("source")
    )
    fragments_by_source = distinct_fragments.groupBy("source.key").agg(
        F.collect_list(
            F.struct("source.start", "size", "anchor", "digest", "copies")
        ).alias("wanted")
    )

    def extract_bytes(data: Column) -> Column:
        return F.transform(
            F.sort_array("wanted"),
            lambda frag: frag.withField(
                "bytes", F.substring(data, frag["start"] + 1, frag["size"])
            ),
        )

    sources = deduplicate_by_key(texts.select("key", "bytes"), "key", F.length("bytes"))
    return (
        sources.join(fragments_by_source, "key")
        .select(F.inline(bind(F.col("bytes"), extract_bytes)))
        .drop("start")
    )


def _expand_intervals(distinct_fragments: DataFrame, length: int) -> DataFrame:
    by_anchor = (
        distinct_fragments.drop("size")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    find_repeats = partial(burrows_wheeler.find_repeats, length=length)
    return by_anchor.mapInArrow(find_repeats, "digest binary, start int, end int")
