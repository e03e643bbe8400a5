"""Tests for PII detection and redaction. All addresses, numbers and cards are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyway.llm import boosting
from tallyway.llm.personal_data import (
    find_personal_data,
    fit_redactor,
    generate_personal_data_examples,
    redact_spans,
)
from tallyway.llm.queries import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    preserves_conflicting_columns,
    sample_rows,
    with_conflicting_columns,
    write_documents,
)
from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted_rows


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    weighted_digits = [
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        16 <= len(weighted_digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def examples(spark, data_root):
    return generate_personal_data_examples(
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")), 3_800
    )


@pytest.fixture(scope="module")
def redactor(spark, examples):
    return fit_redactor(spark, examples[:3_000])


def test_report_includes_all_validated_matches_and_ignores_plain_prose(
    spark, data_root, tmp_path
):
    rng = Random(0)
    tokens = [
        *"1.-+@ (_é😀\n",
        "25",
        "0000000000007",
        "256",
        "a@b.c",
        "1.2.3.4",
        "+49 30 1234",
        "4111111111111111",
    ]
    fuzz_texts = ["".join(rng.choices(tokens, k=25)) for _ in range(400)]
    sample = sample_rows(data_root, "documents", "doc_id", "text", size="sf0.01")
    rows = [*sample, *EDGE_CASE_ROWS, *enumerate(fuzz_texts, start=10_000)]
    result_df = personal_data_spans(spark, write_documents(tmp_path, rows))
    report = collect_sorted_rows(result_df)
    expected = []
    for doc_id, text in rows:
        spans = brute_force_pii_spans(text)
        counts = [sum(span.startswith(kind) for span in spans) for kind in PII_RULES]
        expected.append(
            (doc_id, *counts, sha256(",".join(spans).encode()).hexdigest(), spans)
        )
    actual = [
        (
            *row[:6],
            [span for span in row[6].split(",") if span.split(":")[0] in PII_RULES],
        )
        for row in report
    ]
    assert sort_rows(actual) == sort_rows(expected)
    prose_doc_ids = {doc_id for doc_id, text in sample if not extract_digits(text)}
    assert not [row for row in report if row[0] in prose_doc_ids and row[6]]
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))


def test_held_out_precision_and_recall(spark, examples, redactor):
    held_out = examples[3_000:]
    result_rows = find_personal_data(
        make_documents(spark, enumerate(example.text for example in held_out)), redactor
    ).collect()
    predicted_spans = {
        (row.doc_id, span.start, span.end): span.kind
        for row in result_rows
        for span in row.personal_spans
    }
    true_spans = {
        (doc_id, *span)
        for doc_id, example in enumerate(held_out)
        for span in example.spans
    }
    model_spans = {
        span for span, kind in predicted_spans.items() if kind not in PII_RULES
    }
    assert len(model_spans & true_spans) / len(model_spans) > 0.93
    assert len(predicted_spans.keys() & true_spans) / len(true_spans) > 0.93


def test_redaction_handles_edge_cases_and_long_inputs(spark, redactor):
    cases = {
        "😀 to a@b.example﻿, or 10.0.0.1@b.example": "😀 to [EMAIL]﻿, or [EMAIL]",
        "call 555-010-7788 about it": "call [NUMBER] about it",
        "invoice no. 555-010-7788 is paid": "invoice no. 555-010-7788 is paid",
        "born on 1980-02-11, published on 1999-03-12": "born on [BIRTHDATE], published on 1999-03-12",
        "7" * 200_000 + " @ " + "a" * 1_000_000 + " x@y" + ".z" * 50_000: None,
        "é a@b.c " * 20_000: "é [EMAIL] " * 20_000,
    }
    documents_df = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, *enumerate(cases)]),
        "personal_spans",
        "x",
    )
    result_df = find_personal_data(documents_df, redactor)
    redacted_by_text = dict(
        result_df.select(
            "text", redact_spans(F.col("text"), F.col("personal_spans"))
        ).collect()
    )
    assert all(redacted_by_text[text] == text for _, text in EDGE_CASE_ROWS)
    for text, expected in cases.items():
        assert (
            redacted_by_text[text] == expected
            if expected
            else redacted_by_text[text].endswith("aaa [EMAIL]")
        )
    assert preserves_conflicting_columns(result_df)


def test_forest_sql_probabilities_match_local_predictions(spark):
    features = np.random.default_rng(0).integers(0, 6, (900, 4))
    labels = (features[:, 0] > 1) & ((features[:, 1] > 2) | (features[:, 2] == 3))
    forest = boosting.calibrate_forest(
        boosting.fit_forest(features[:500], labels[:500]),
        features[500:700],
        labels[500:700],
    )
    features_df = create_df(spark, "x array<array<int>>", [(features[700:].tolist(),)])
    assert features_df.select(forest.probabilities(F.col("x"))).first()[
        0
    ] == pytest.approx(forest.predict(features[700:]))
    assert ((forest.predict(features[700:]) > 0.5) == labels[700:]).all()


def test_calibration_and_threshold_selection_use_held_out_data():
    overconfident_forest = boosting.Forest([boosting.Split(0, 0, -6.0, 6.0)])
    features = np.array([[0], [1]] * 500)
    labels = np.array([False, True] * 400 + [True, False] * 100)
    assert boosting.calibrate_forest(overconfident_forest, features, labels).predict(
        features[:2]
    ) == pytest.approx([0.2, 0.8], abs=0.01)
    probabilities = np.array([0.4, 0.6, 0.7, 0.8, 0.9])
    true_labels = np.array([True, False, False, True, True])
    assert [
        boosting.select_threshold(probabilities, true_labels, precision)
        for precision in (0.5, 0.6, 1)
    ] == [0.5, 0.6, 0.7]


def test_empty_input_and_empty_training_set(spark):
    untrained_redactor = fit_redactor(spark, [])
    assert (
        find_personal_data(make_documents(spark, []), untrained_redactor).count() == 0
    )
    (row,) = find_personal_data(
        make_documents(spark, [(1, "call 555-010-7788 or a@b.example")]),
        untrained_redactor,
    ).collect()
    assert [span.kind for span in row.personal_spans] == ["email"]
