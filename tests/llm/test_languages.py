"""Tests for language identification, using brute-force n-gram counts and held-out documents."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import pytest

from tallyway.llm.languages import (
    PROFILE_NGRAMS,
    identify_languages,
    fit_language_profiles,
)
from tallyway.llm.queries import language_predictions
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_conflicting_columns,
    random_text,
    sample_rows,
    with_conflicting_columns,
    write_documents,
    write_table,
)
from tests.support import create_df, sort_rows, collect_sorted_rows

LABELLED_TEXT_SCHEMA = "lang string, text string"


def count_ngrams(text):
    normalized = "".join(
        char if unicodedata.category(char)[0] in "LM" else " "
        for char in (text or "").lower()
    )
    padded = [f" {word} " for word in normalized.split()]
    ngrams = (
        word[i : i + size]
        for word in padded
        for size in (1, 2, 3)
        for i in range(len(word) - size + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def rank_ngrams(counts, top_k):
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:top_k]
        )
    }


def brute_force_language(text, profiles):
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0
    doc_ranks = rank_ngrams(count_ngrams(text), 400)
    distance, language = min(
        (
            sum(
                abs(profile[ngram] - rank) if ngram in profile else PROFILE_NGRAMS
                for ngram, rank in doc_ranks.items()
            ),
            language,
        )
        for language, profile in profiles.items()
    )
    return language, 1 - distance / (len(doc_ranks) * PROFILE_NGRAMS)


def test_profiles_and_distances_match_brute_force_on_edge_cases(spark):
    rng = Random(0)
    cjk_chars = "".join(map(chr, range(0x4E00, 0x5800)))
    alphabets = {"aa": "abcdeÉ", "bb": "cdefghij-", "zh": cjk_chars}
    labelled = [
        (language, random_text(rng, 300, alphabet))
        for language, alphabet in alphabets.items()
        for _ in range(3)
    ]
    labelled += [("twin", text) for language, text in labelled if language == "aa"]
    labelled += [(None, "qqq"), ("mute", None), ("mute", "123"), labelled[4]]
    counts = defaultdict(Counter)
    for language, text in labelled:
        counts[language].update(count_ngrams(text))
    expected = {
        language: rank_ngrams(ngram_counts, PROFILE_NGRAMS)
        for language, ngram_counts in counts.items()
        if language and ngram_counts
    }
    profiles = fit_language_profiles(create_df(spark, LABELLED_TEXT_SCHEMA, labelled))
    assert collect_sorted_rows(profiles) == sorted(
        (language, ngram, counts[language][ngram], rank + 1)
        for language, profile in expected.items()
        for ngram, rank in profile.items()
    )

    texts = [
        random_text(rng, num_words, alphabet)
        for alphabet in alphabets.values()
        for num_words in (1, 50)
    ]
    mixed_language_text = (
        random_text(rng, 1_000, alphabets["aa"])
        + " "
        + random_text(rng, 1_000, alphabets["bb"]) * 250
    )
    rows = [*EDGE_CASE_ROWS, *enumerate([*texts, mixed_language_text, "жук", "́"])]
    result = identify_languages(
        with_conflicting_columns(make_documents(spark, rows), "score", "lang_pred"),
        profiles,
    )
    actual = collect_sorted_rows(result.select("doc_id", "text", "lang_pred", "score"))
    assert actual == sort_rows(
        (*row, *brute_force_language(row[1], expected)) for row in rows
    )
    assert {"aa", "bb", "zh", "und"} == {row[2] for row in actual}
    assert preserves_conflicting_columns(result)


def test_held_out_accuracy(spark, data_root):
    true_labels = dict(
        sample_rows(data_root, "documents", "doc_id", "lang", size="sf0.01")
    )
    predictions = language_predictions(spark, str(data_root / "sf0.01")).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in predictions
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [
        "leak" if crc32(str(doc_id).encode()) % 5 == 0 else "seen"
        for doc_id in range(40)
    ]
    data_dir = write_table(
        tmp_path, "documents", doc_id=list(range(40)), text=labels, lang=labels
    )
    assert "leak" in labels
    assert {
        row.lang_pred for row in language_predictions(spark, data_dir).collect()
    } == {"seen"}


def test_empty_tables(spark, tmp_path):
    assert language_predictions(spark, write_documents(tmp_path, [])).count() == 0
    (row,) = identify_languages(
        make_documents(spark, [(1, "word")]),
        fit_language_profiles(create_df(spark, LABELLED_TEXT_SCHEMA, [])),
    ).collect()
    assert (row.lang_pred, row.score) == ("und", pytest.approx(0))
