"""Detect and redact personal data (PII), using boosted trees to classify candidate spans from permissive patterns.

Candidate generation, scoring, selection and redaction are SQL expressions over per-row arrays: a single pass in
the JVM with no shuffle. Only the small labelled training sample is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from random import Random
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.llm import boosting
from tallyway.llm.candidates import (
    KINDS,
    VALIDATED_KINDS,
    features,
    is_valid,
    find_candidates,
)
from tallyway.llm.examples import (
    Example,
    ExampleSpec,
    fill_placeholders,
    generate_synthetic_examples,
)
from tallyway.llm.frames import text_or_empty
from tallyway.llm.spans import bind, running_max_ends, merge_spans, text_between
from tallyway.operators.projection import constant_array, with_computed


class Redactor(NamedTuple):
    """A calibrated tree ensemble and the per-kind probability thresholds above which a span is personal data."""

    forest: boosting.Forest
    thresholds: Mapping[str, float]


def _random_card_number(random: Random) -> str:
    """Generate a random card number of 13 to 15 digits, ending in a valid Luhn check digit."""
    payload = fill_placeholders("3{digit 11-13}", random)
    checksum = sum(
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(reversed(payload))
    )
    return f"{payload}{-checksum % 10}"


# Format templates for personal data and hard negatives. All values are randomly generated.
_CARD_FORMATS = (
    *(separator.join(["{digit 4}"] * 4) for separator in ("", " ", "-")),
    _random_card_number,
)
_PHONE_FORMATS = (
    "({digit 3}) {digit 3}-{digit 4}",
    "{digit 3}-{digit 3}-{digit 4}",
    "{digit 3}.{digit 3}.{digit 4}",
)
_IDENTITY_FORMATS = ("{digit 3}-{digit 2}-{digit 4}",)
_UNAMBIGUOUS_FORMATS = (
    "{lower 3-8} [at] {lower 4-8} [dot] com",
    "{lower 3-8}(at){lower 4-8}.org",
    "{lower 3-8} at {lower 4-8} dot net",
    "DE{digit 20}",
    "GB{digit 2} {upper 4} {digit 4} {digit 4} {digit 4} {digit 2}",
    "2001:db8:{hex 4}:{hex 1-4}:{hex 4}:{hex 4}:{hex 3}:{hex 4}",
    "2001:db8::{hex 4}:{hex 2-4}",
)
_BARE_NUMBER_FORMATS = (
    "{digit 9-11}",
    "0{digit 2-3} {digit 3-4} {digit 4}",
    "0{digit 1} {digit 2} {digit 2} {digit 2} {digit 2}",
)
_DATE_FORMATS = (
    "19{digit 2}-0{digit 1}-1{digit 1}",
    "1{digit 1}/0{digit 1}/19{digit 2}",
    "2{digit 1}.0{digit 1}.20{digit 2}",
)
_QUANTITY_FORMATS = (
    "{digit 7-12}",
    "{digit 1-3}.{digit 6-9}",
    "{digit 1-3} {digit 3} {digit 3}",
    "19{digit 2}-20{digit 2}",
    "1{digit 1}:3{digit 1}:0{digit 1}:{digit 2}",
    "{digit 1-2}.{digit 1}.{digit 4-5}.{digit 3-4}",
    "{digit 1-2} {digit 1-2} {digit 1-2} {digit 1-2} {digit 1-2} {digit 2}",
    "978-{digit 1}-{digit 3}-{digit 5}-{digit 1}",
    "+{digit 1-3}.{digit 1-2}",
    "{upper 2}{digit 2}{CODE 11-14}",
)
_NEUTRAL_CONTEXTS = ("@@", "@@", "@@", "@@,", "@@.", '"@@"')
_BUSINESS_CONTEXTS = (
    "order @@",
    "invoice no. @@",
    "tracking number: @@",
    "serial @@",
    "ISBN @@",
    "build @@",
    "ref @@",
)
_EMBEDDED_CONTEXTS = (
    "{hex 3-9}f@@c{hex 3-9}",
    "{lower 2-5}_@@",
    "id{upper 2}@@",
    "$@@",
    "@@ bytes",
    "@@ km",
)
EXAMPLE_SPECS = (
    ExampleSpec(
        _CARD_FORMATS,
        (*_NEUTRAL_CONTEXTS, "card number @@", "Visa: @@", "paid with credit card @@"),
        wanted=True,
        weight=3,
    ),
    ExampleSpec(
        _PHONE_FORMATS + _IDENTITY_FORMATS, _NEUTRAL_CONTEXTS, wanted=True, weight=2
    ),
    ExampleSpec(
        _PHONE_FORMATS + _BARE_NUMBER_FORMATS,
        ("call @@", "phone: @@", "Tel. @@", "my mobile is @@"),
        wanted=True,
        weight=2,
    ),
    ExampleSpec(
        _IDENTITY_FORMATS + _BARE_NUMBER_FORMATS[:1],
        ("SSN @@", "passport number @@", "social security no. @@"),
        wanted=True,
    ),
    ExampleSpec(
        _UNAMBIGUOUS_FORMATS,
        (*_NEUTRAL_CONTEXTS, "contact @@", "account @@"),
        wanted=True,
        weight=3,
    ),
    ExampleSpec(
        _DATE_FORMATS, ("born on @@", "date of birth: @@", "DOB @@"), wanted=True
    ),
    ExampleSpec(
        _DATE_FORMATS, (*_NEUTRAL_CONTEXTS, "published on @@"), wanted=False, weight=2
    ),
    ExampleSpec(
        _CARD_FORMATS + _PHONE_FORMATS + _IDENTITY_FORMATS + _BARE_NUMBER_FORMATS,
        _BUSINESS_CONTEXTS + _EMBEDDED_CONTEXTS,
        wanted=False,
        weight=4,
    ),
    ExampleSpec(
        _QUANTITY_FORMATS,
        _NEUTRAL_CONTEXTS + _BUSINESS_CONTEXTS + _EMBEDDED_CONTEXTS,
        wanted=False,
        weight=5,
    ),
)


def generate_personal_data_examples(
    documents: DataFrame, count: int = 3_000, text: str = "text"
) -> list[Example]:
    """Generate ``count`` short corpus excerpts injected with synthetic personal data and hard negatives."""
    return generate_synthetic_examples(documents, EXAMPLE_SPECS, count, text)


def fit_redactor(
    spark: SparkSession, examples: Sequence[Example], precision: float = 0.95
) -> Redactor:
    """Fit trees on two thirds of the examples; calibrate them and tune thresholds for ``precision`` on the rest.

    A candidate is positive if it exactly matches a labelled span. With no examples, only validated spans are selected.
    """
    rows = [{"number": i, **example._asdict()} for i, example in enumerate(examples)]
    labelled = spark.range(1, numPartitions=1).select(
        F.inline(
            constant_array(
                rows, "struct<number: int, text: string, spans: array<array<int>>>"
            )
        )
    )
    candidate = F.col("one")
    candidate_rows = (
        labelled.select(
            "number", "spans", F.explode(find_candidates(F.col("text"))).alias("one")
        )
        .filter(~is_valid(candidate))
        .select(
            "number",
            "one.kind",
            F.array_contains("spans", F.array("one.start", "one.end")),
            features(candidate),
        )
        .collect()
    )
    if not candidate_rows:
        return Redactor(boosting.Forest([0.0]), dict.fromkeys(KINDS, 1.0))
    example_ids, kind_ids, labels, feature_matrix = map(np.array, zip(*candidate_rows))
    held_out = example_ids % 3 == 0
    forest = boosting.fit_forest(feature_matrix[~held_out], labels[~held_out])
    forest = boosting.calibrate_forest(
        forest, feature_matrix[held_out], labels[held_out]
    )
    thresholds = {}
    for kind_id, kind in enumerate(KINDS):
        mask = held_out & (kind_ids == kind_id)
        thresholds[kind] = boosting.select_threshold(
            forest.predict(feature_matrix[mask]), labels[mask], precision
        )
    return Redactor(forest, thresholds)


def find_personal_data(
    documents: DataFrame, redactor: Redactor, text: str = "text"
) -> DataFrame:
    """Add ``personal_spans``: structs of ``start`` and ``end`` in code points, ``kind`` and ``probability``.

    Spans of the ``VALIDATED_KINDS`` pass strict format validation. They are always kept, with probability 1, and
    those of different kinds may overlap. Any other span is kept if its probability exceeds the threshold for its
    kind and no other selected span contains it. Spans are sorted by start, then by descending length. Null or
    empty text yields an empty array, and each row's result depends only on its own text.
    """
    thresholds = constant_array([redactor.thresholds[kind] for kind in KINDS], "double")

    def to_sort_entry(span: Column, probability: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("back"),
            span["kind"].alias("kind"),
            probability.alias("p"),
        )

    def score_and_filter(unvalidated: Column) -> Column:
        scored = F.zip_with(
            unvalidated,
            redactor.forest.probabilities(F.transform(unvalidated, features)),
            to_sort_entry,
        )
        return F.filter(
            scored, lambda entry: entry["p"] > F.get(thresholds, entry["kind"])
        )

    def select_spans(candidates: Column) -> Column:
        validated = F.transform(
            F.filter(candidates, is_valid), lambda span: to_sort_entry(span, F.lit(1.0))
        )
        unvalidated = F.filter(
            candidates, lambda span: span["kind"] >= len(VALIDATED_KINDS)
        )
        return F.transform(
            F.sort_array(F.concat(validated, bind(unvalidated, score_and_filter))),
            _to_span_struct,
        )

    def drop_nested_spans(spans: Column, ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span["kind"].isin(*VALIDATED_KINDS)
            | (i == 0)
            | (span["end"] > F.get(ends, i - 1)),
        )

    selected = bind(find_candidates(text_or_empty(text)), select_spans)
    personal_spans = bind(
        selected,
        lambda spans: bind(
            running_max_ends(spans), lambda ends: drop_nested_spans(spans, ends)
        ),
    )
    return with_computed(documents, "personal_spans", personal_spans)


def _to_span_struct(entry: Column) -> Column:
    kind = F.get(constant_array(KINDS, "string"), entry["kind"])
    return F.struct(
        entry["start"].alias("start"),
        (-entry["back"]).alias("end"),
        kind.alias("kind"),
        entry["p"].alias("probability"),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each merged span with a placeholder for its first kind, such as ``[EMAIL]``. Null text stays null."""

    def replace_spans(merged: Column) -> Column:
        segments = text_between(text, merged)
        tags = F.transform(
            merged, lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        )
        return F.array_join(
            F.zip_with(
                segments, tags, lambda segment, tag: F.concat_ws("", segment, tag)
            ),
            "",
        )

    return F.when(F.size(spans) > 0, bind(merge_spans(spans), replace_spans)).otherwise(
        text
    )
