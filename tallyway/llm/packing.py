"""Pack tokenised documents into fixed-length sequences.

Only the length histogram is collected to the driver. The packing patterns planned from it are joined back to the
pieces on their rank within each length. ``pack_documents`` runs all steps; to avoid shuffling the token ids,
project to smaller columns between ``split_into_pieces`` and ``place_pieces``.
"""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyway.llm.frames import scan_texts, broadcast_object, text_or_empty
from tallyway.llm.kernels.encoding import ID_BYTES, Encoder
from tallyway.llm.pack_plans import PackingPlan, make_plan
from tallyway.operators.joins import broadcast_if_small, lookup_join
from tallyway.operators.projection import constant_array
from tallyway.sources.storage import staged

PIECES_PER_BUCKET = 20_000

_MIN_BUCKETS = 4_096


def tokenize(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each row once into a staged table of ``doc_id``, a unique ``row_no``, ``doc_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers and ends with ``end_id``; null or empty text yields
    only ``end_id``. The tokenizer's JSON file is read on the driver and broadcast to the executors.
    """
    encoder = broadcast_object(
        documents.sparkSession,
        Encoder(Path(tokenizer_file).read_text(encoding="utf-8"), end_id),
    )
    ids = scan_texts(
        text_or_empty(text), lambda texts: encoder.value.encode(texts), "binary"
    )
    encoded = documents.select(F.col(key).alias("doc_id"), ids.alias("ids"))
    return staged(
        encoded.selectExpr(
            "*",
            "monotonically_increasing_id() AS row_no",
            f"length(ids) div {ID_BYTES} AS doc_tokens",
        )
    )


def plan_packing(
    tokens: DataFrame, sequence_tokens: int = 2_048, max_padding: float = 0.02
) -> PackingPlan:
    """Build a packing plan from the ``doc_tokens`` of all rows.

    Documents are split only where they exceed the sequence length, unless padding would then exceed ``max_padding``.
    """
    by_tail = tokens.groupBy(F.expr(f"int(doc_tokens % {sequence_tokens}) AS tail"))
    counts = by_tail.agg(
        F.count("*").alias("n"),
        F.expr(f"sum(doc_tokens div {sequence_tokens}) AS whole"),
    ).collect()
    tail_counts = {row.tail: row.n for row in counts}
    return make_plan(
        sum(row.whole for row in counts), tail_counts, sequence_tokens, max_padding
    )


def split_into_pieces(tokens: DataFrame, plan: PackingPlan) -> DataFrame:
    """Return one row per piece, with its ``start`` in the document, its ``length`` and its slice of ``ids``."""
    capacity = plan.sequence_tokens
    tails = [
        [{"back": sum(tail[i:]), "length": length} for i, length in enumerate(tail)]
        for tail in plan.tails
    ]

    def make_piece(start: Column, length: Column) -> Column:
        return F.struct(
            start.cast("bigint").alias("start"), length.cast("bigint").alias("length")
        )

    full_lengths = F.array_repeat(
        F.lit(capacity), F.expr(f"int(doc_tokens div {capacity})")
    )
    tail_length = F.expr(f"int(doc_tokens % {capacity})")
    tail_splits = F.get(
        constant_array(tails, "array<struct<back: int, length: int>>"), tail_length
    )
    pieces = F.concat(
        F.transform(full_lengths, lambda length, i: make_piece(i * length, length)),
        F.transform(
            tail_splits,
            lambda split: make_piece(
                F.col("doc_tokens") - split["back"], split["length"]
            ),
        ),
    )
    piece_ids = F.expr(
        f"substring(ids, int(start * {ID_BYTES} + 1), int(length * {ID_BYTES}))"
    )
    return tokens.select("*", F.inline(pieces)).withColumn("ids", piece_ids)


def bucket_counts_by_length(
    plan: PackingPlan, lot_pieces: int = PIECES_PER_BUCKET
) -> list[int]:
    """Return the number of hash buckets for each piece length.

    Bucket size is capped at roughly ``lot_pieces`` and at a small fraction of all pieces, which keeps tasks
    balanced regardless of corpus size.
    """
    counts = plan.histogram
    bucket_size = min(lot_pieces, counts.total() // _MIN_BUCKETS + 1)
    return [
        counts[length] // bucket_size + 1 for length in range(plan.sequence_tokens + 1)
    ]


def place_pieces(
    pieces: DataFrame, plan: PackingPlan, lot_pieces: int = PIECES_PER_BUCKET
) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and its ``offset`` in that sequence, filled from 0 without gaps.

    Pieces of each length are ranked within hash buckets (see ``bucket_counts_by_length``) to avoid skew from the
    many full-length pieces. The hash also randomises document order, independently of the input partitioning.
    """
    piece_counts = plan.histogram
    placement_counts = Counter(placement.length for placement in plan.placements)
    lengths = range(plan.sequence_tokens + 1)
    bucket_counts = bucket_counts_by_length(plan, lot_pieces)
    # Bin ranks into strides for the range join; each stride overlaps two placements on average.
    strides = [
        piece_counts[length] // max(placement_counts[length], 1) + 1
        for length in lengths
    ]

    def lookup_by_length(values: list[int]) -> Column:
        return F.get(constant_array(values, "bigint"), F.col("length").cast("int"))

    piece_hash = F.xxhash64(
        "doc_id",
        "start",
        "doc_tokens",
        F.when(F.col("doc_id").isNull(), F.col("row_no")),
    )
    bucketed = pieces.withColumn("ticket", piece_hash).withColumn(
        "lot", F.pmod("ticket", lookup_by_length(bucket_counts))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lot")
        .count()
        .select("length", "lot", rank_offset.alias("earlier"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lot").orderBy("ticket", "row_no")
    )
    ranked = (
        lookup_join(
            bucketed,
            broadcast_if_small(bucket_offsets, sum(bucket_counts)),
            ["length", "lot"],
        )
        .withColumn("rank", F.col("earlier") + rank_in_bucket - 1)
        .withColumn(
            "stride", F.call_function("div", F.col("rank"), lookup_by_length(strides))
        )
    )

    placement_rows = [
        (stride, *p)
        for p in plan.placements
        for stride in range(
            p.first_rank // strides[p.length],
            (p.first_rank + p.packs - 1) // strides[p.length] + 1,
        )
    ]
    column_names = (
        "stride",
        "length",
        "first_rank",
        "packs",
        "first_sequence",
        "offset",
    )
    exploded = pieces.sparkSession.range(1, numPartitions=1).select(
        F.explode(constant_array(placement_rows, "array<bigint>"))
    )
    placements = exploded.select(
        *(F.col("col")[i].alias(name) for i, name in enumerate(column_names))
    )
    return (
        ranked.join(
            broadcast_if_small(placements, len(placement_rows)), ["length", "stride"]
        )
        .filter("rank >= first_rank AND rank < first_rank + packs")
        .select(
            *pieces.columns,
            F.expr("first_sequence + rank - first_rank AS sequence_id"),
            "offset",
        )
        .drop("row_no")
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_tokens: int = 2_048,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenise and pack documents (``doc_id``, ``text``), returning the placed pieces with their ``ids``.

    Every token belongs to exactly one piece. Rows with a null or duplicate id are packed as separate
    documents. All other input columns are dropped.
    """
    tokens = tokenize(documents, tokenizer_file, end_id)
    plan = plan_packing(tokens, sequence_tokens, max_padding)
    return place_pieces(split_into_pieces(tokens, plan), plan)


def assemble_sequences(
    placed: DataFrame, sequence_tokens: int = 2_048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    concatenated_ids = F.array_join(F.col("pieces.ids").cast("array<string>"), "").cast(
        "binary"
    )
    padded_ids = F.rpad(
        concatenated_ids,
        sequence_tokens * ID_BYTES,
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    sequences = placed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        F.expr("pieces.doc_id AS doc_ids"),
        F.expr("pieces.length AS lengths"),
    )
