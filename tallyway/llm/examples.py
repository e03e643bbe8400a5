"""Training examples for the span classifiers, sampled from a labelled table or synthesised from the corpus.

Corpora rarely have labels for secrets or PII. Injecting random values and harmless look-alikes (hard negatives)
into corpus excerpts gives exact labels and exposes the model to the corpus's ordinary text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Sequence
from itertools import cycle, islice
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.llm.frames import bounded_sample, text_or_empty

_ALPHABETS = {
    "digit": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "CODE": string.ascii_uppercase + string.digits,
    "code": string.ascii_lowercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "urlsafe": string.ascii_letters + string.digits + "-_",
}
_EXCERPT_CHARS = 90
# Generic sentences, so the model sees ordinary text even when the corpus is tiny or from another domain.
_PLAIN_PROSE = (
    "The committee met again on Tuesday, and (as expected) it didn't agree on anything.",
    "Please read the well-known guide first; it explains why the old method was replaced.",
    "Chapter 3: Results\nWe tested 120 samples in 2019 and found no difference between them.",
    "for item in items:\n    total += item.price * count  # sum of all rows",
    "Der Zug fährt um 8 Uhr ab. ¿Dónde está la estación? 今天天气很好，我们去公园。",
)


class Example(NamedTuple):
    """A text and its labelled (start, end) spans, in code points."""

    text: str
    spans: Sequence[tuple[int, int]]


class ExampleSpec(NamedTuple):
    """Templates for synthetic values (``shapes``) and their context (``phrases``), where ``@@`` marks the value.

    In both, ``{hex 8}`` expands to eight random characters of that alphabet and ``{digit 2-4}`` to between two
    and four. A shape may also be a callable that takes the random generator. ``wanted`` is false for hard negatives.
    """

    shapes: Sequence[str | Callable[[Random], str]]
    phrases: Sequence[str]
    wanted: bool
    weight: int = 1


def fill_placeholders(template: str, rng: Random) -> str:
    """Replace the placeholders in a template with random characters."""

    def fill(match: re.Match) -> str:
        size = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=size))

    return re.sub(r"\{(\w+) (\d+)(?:-(\d+))?\}", fill, template)


def generate_synthetic_examples(
    documents: DataFrame,
    specs: Sequence[ExampleSpec],
    count: int,
    text_col: str = "text",
) -> list[Example]:
    """Generate ``count`` examples by injecting synthetic values into short excerpts of up to ``count`` documents.

    Words containing digits are removed from the excerpts because they are unlabelled and may be sensitive.
    """
    text = text_or_empty(text_col)
    start = (
        F.pmod(
            F.xxhash64(text), F.greatest(F.length(text) - _EXCERPT_CHARS, F.lit(1))
        ).cast("int")
        + 1
    )
    sample = bounded_sample(
        documents.select(F.substring(text, start, _EXCERPT_CHARS).alias("excerpt")),
        count,
    )
    excerpts = [re.sub(r"\S*[0-9]\S* ?", "", row.excerpt) for row in sample.collect()]
    backgrounds = [*excerpts, *_PLAIN_PROSE * (len(excerpts) // 50 + 1)]
    rng = Random(0)
    rng.shuffle(backgrounds)
    examples = []
    for background in islice(cycle(backgrounds), count):
        (spec,) = rng.choices(specs, [spec.weight for spec in specs])
        template = rng.choice(spec.shapes)
        value = (
            template(rng) if callable(template) else fill_placeholders(template, rng)
        )
        prefix, suffix = fill_placeholders(rng.choice(spec.phrases), rng).split("@@", 1)
        words = background.split(" ")
        insert_at = rng.randint(0, len(words))
        before = rng.choice("  \n").join([" ".join(words[:insert_at]), prefix]).lstrip()
        after = rng.choice("  \n").join([suffix, " ".join(words[insert_at:])]).rstrip()
        spans = [(len(before), len(before) + len(value))] if spec.wanted else []
        examples.append(Example(before + value + after, spans))
    return examples


def sample_labelled_examples(labelled_df: DataFrame, count: int) -> list[Example]:
    """Sample up to ``count`` examples from a table of short ``text`` values and ``spans`` (``start``, ``end``)."""
    rows = bounded_sample(labelled_df.select("text", "spans"), count).collect()
    return [
        Example(
            row.text or "", [(span["start"], span["end"]) for span in row.spans or ()]
        )
        for row in rows
    ]
