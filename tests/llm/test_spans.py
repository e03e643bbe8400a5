"""Tests for text extraction by code point spans against Python slicing. All texts are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from tallyway.llm.spans import SPANS_SCHEMA, text_between, text_within
from tests.support import create_df


def test_extraction_matches_python_slicing_for_small_and_large_span_counts(spark):
    rng = Random(0)
    rows = []
    for span_count in (0, 1, 16, 17, 20_000):
        text = "".join(rng.choices("a é字😀\x00\ufeff\ufffe", k=10 * span_count))
        boundaries = sorted(rng.choices(range(len(text) + 1), k=2 * span_count))
        rows.append((text, list(zip(boundaries[::2], boundaries[1::2]))))
    input_cols = F.col("text"), F.col("spans")
    df = create_df(spark, f"text string, spans {SPANS_SCHEMA}", rows)
    result_rows = df.select(
        *input_cols, text_within(*input_cols), text_between(*input_cols)
    ).collect()
    assert len(result_rows) == len(rows)
    for text, spans, inside, outside in result_rows:
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        assert inside == [text[start:end] for start, end in spans]
        assert outside == [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
