"""Report queries that apply each operator to a full table, representing large values by their digests.

Every query takes a SparkSession and a directory of Parquet tables.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.llm import (
    languages,
    packing,
    personal_data,
    secret_scan,
    sharding,
    vector_search,
)
from tallyway.llm.candidates import KINDS, VALIDATED_KINDS
from tallyway.llm.decontamination import find_contamination
from tallyway.llm.frames import text_or_empty
from tallyway.llm.near_duplicates import group_near_duplicates
from tallyway.llm.repeats import remove_repeats
from tallyway.llm.spans import total_span_length, format_spans
from tallyway.operators.projection import constant_array
from tallyway.sources.storage import staged

END_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer used for packing. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def _span_summary_columns(spans: Column, fixed_kinds: Sequence[str]) -> list[Column]:
    """Build columns for the span count of each fixed kind, a digest of those spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    counts = [
        F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in fixed_kinds
    ]
    return [
        *counts,
        F.sha2(format_spans(filter_by_kind(*fixed_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which items match."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans detected in each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tagger = secret_scan.fit_secret_tagger(
        secret_scan.generate_secret_examples(documents)
    )
    detections = secret_scan.find_secrets(documents, tagger)
    return detections.select(
        "doc_id", *_span_summary_columns(F.col("secrets"), secret_scan.PATTERN_KINDS)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes the 20% ``held_out`` fold and documents with a null id."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", fold == 0
    )
    profiles = languages.fit_language_profiles(documents.filter("NOT held_out"))
    return languages.identify_languages(documents, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by fixed-point inner product, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        F.expr("vec_id AS id"),
        vector_search.to_fixed_point("embedding", 1024).alias("vector"),
    )
    neighbours = vector_search.search(
        vector_search.build_index(vectors), vectors.filter("id % 100 = 0"), k=10
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all duplicate substrings of at least 200 bytes."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("bigint").alias("n_bytes"),
        total_span_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data spans detected in each document, grouped by kind."""
    documents = read_corpus_table(spark, data_dir, "documents")
    redactor = personal_data.fit_redactor(
        spark, personal_data.generate_personal_data_examples(documents)
    )
    by_kind = F.transform(
        constant_array(KINDS, "string"),
        lambda kind: F.filter("personal_spans", lambda span: span["kind"] == kind),
    )
    detections = personal_data.find_personal_data(documents, redactor).select(
        "doc_id", F.flatten(by_kind).alias("by_kind")
    )
    return detections.select(
        "doc_id", *_span_summary_columns(F.col("by_kind"), VALIDATED_KINDS)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, clustered by language, source and size."""
    metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        sharding.stored_size("text").alias("size"),
        F.crc32(text_or_empty("text")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    sharded = sharding.assign_shards(
        staged(metadata),
        ["lang", "source", "size"],
        40,
        F.col("size"),
        ["text_crc32", "doc_id", "row_no"],
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and report the placement of each piece."""
    tokens = packing.tokenize(
        read_corpus_table(spark, data_dir, "documents"), word_tokenizer_file(), END_ID
    )
    plan = packing.plan_packing(tokens)
    pieces = packing.split_into_pieces(tokens, plan).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    placed = packing.place_pieces(pieces, plan)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
