"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks a language's most frequent n-grams. Each document is assigned the language whose profile has
the smallest out-of-place distance to the document's n-gram ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.llm.frames import (
    scan_texts,
    broadcast_object,
    text_or_empty,
    use_small_batches,
    with_struct_fields,
)
from tallyway.llm.kernels import ngrams
from tallyway.operators.ranking import top_per_group

UNDETERMINED = ngrams.UNDETERMINED
PROFILE_NGRAMS = 1_000
# Number of possible three-letter language codes. A column with higher cardinality is not a language column.
MAX_LANGUAGES = 26**3


def fit_language_profiles(
    labeled_df: DataFrame,
    profile_grams: int = PROFILE_NGRAMS,
    text_col: str = "text",
    label_col: str = "lang",
) -> DataFrame:
    """Return the most frequent n-grams per ``lang`` over its full texts, as ``gram``, ``count`` and 1-based ``rank``.

    Ties are broken by the n-gram string. Rows with a null label or no letters are ignored, and duplicate rows
    are counted each time. Counts are pre-aggregated per task, so a dominant language does not inflate the shuffle.
    """
    use_small_batches(labeled_df.sparkSession)
    texts_df = labeled_df.select(
        F.col(label_col).cast("string").alias("lang"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    partial_counts_df = texts_df.filter("lang IS NOT NULL").mapInArrow(
        ngrams.count_by_language, "lang string, gram string, count long"
    )
    counts_df = partial_counts_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    return top_per_group(
        counts_df, ["lang"], [F.desc("count"), "gram"], profile_grams, "rank"
    )


def identify_languages(
    documents_df: DataFrame,
    profiles_df: DataFrame,
    document_grams: int = 400,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, the nearest language from ``fit_language_profiles``, and its ``score`` from 0 to 1.

    Each of a document's top ``document_grams`` n-grams is penalized by the difference between its document and
    profile ranks, or by the maximum penalty if it is missing from the profile. A score of 1 means no penalty
    and 0 means no shared n-grams. Ties are broken by language name. Texts that are null or have no letters get
    ``und`` with score 0, as do all texts if there are no profiles.
    """
    ranked_ngrams = F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    ngrams_by_language = dict(
        profiles_df.groupBy("lang")
        .agg(ranked_ngrams)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(ngrams_by_language) > MAX_LANGUAGES:
        raise ValueError(
            f"the profiles have over {MAX_LANGUAGES} labels, which cannot all be languages"
        )
    max_penalty = max(
        [PROFILE_NGRAMS, document_grams, *map(len, ngrams_by_language.values())]
    )
    model = broadcast_object(
        documents_df.sparkSession,
        ngrams.LanguageProfiles(ngrams_by_language, max_penalty),
    )
    prediction = scan_texts(
        text_or_empty(text_col),
        lambda texts: model.value.classify(texts, document_grams),
        "struct<lang_pred: string, score: double>",
    )
    return with_struct_fields(documents_df, prediction)
