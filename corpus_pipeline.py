"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory of Parquet tables. All stages
except the last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.llm import languages, personal_data
from tallyway.llm.decontamination import find_contamination
from tallyway.llm.near_duplicates import drop_near_duplicates
from tallyway.llm.packing import pack_documents
from tallyway.llm.queries import END_ID, read_corpus_table, word_tokenizer_file
from tallyway.sources.storage import staged

# Text below this score has almost no overlap with any known language, e.g. because it uses another script.
MIN_LANGUAGE_SCORE = 0.1


def _apply_to_text(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform to ``text``, nesting the input in a ``row`` struct to avoid column name collisions."""
    return transform(docs.select("text", F.struct("*").alias("row"))).select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labeled in ``lang``."""
    profiles = languages.fit_language_profiles(docs)
    is_known = (F.col("lang_pred") != languages.UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _apply_to_text(
        docs, lambda df: languages.identify_languages(df, profiles).filter(is_known)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near-duplicates, keeping the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Documents with no words are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_to_text(
        docs, lambda df: find_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Documents without PII are unchanged."""
    redactor = personal_data.fit_redactor(
        spark, personal_data.generate_personal_data_examples(docs)
    )

    def redact(df: DataFrame) -> DataFrame:
        spans = F.col("personal_spans")
        annotated_df = personal_data.find_personal_data(df, redactor)
        updated_row = F.col("row").withField("text", F.col("text"))
        if "n_chars" in docs.columns:
            updated_row = updated_row.withField(
                "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
            )
        redacted_df = annotated_df.withColumn(
            "text", personal_data.redact_spans(F.col("text"), spans)
        )
        return redacted_df.withColumn(
            "row", F.when(F.size(spans) > 0, updated_row).otherwise(F.col("row"))
        )

    return _apply_to_text(docs, redact)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk with its token ids and position."""
    packed_df = pack_documents(docs, word_tokenizer_file(), END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
