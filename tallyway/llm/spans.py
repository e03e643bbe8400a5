"""Column expressions for arrays of spans: structs with a zero-based ``start`` and an exclusive ``end``.

All expressions run in subquadratic time in both the text length and the number of spans.
"""

from __future__ import annotations

import operator
from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyway.operators.projection import constant_array

SPANS_SCHEMA = "array<struct<start: int, end: int>>"

_CODE_POINT_BYTES = 4
# Up to this many spans, scanning to each start offset is cheaper than encoding the text as UTF-32.
_SPAN_COUNT_THRESHOLD = 16


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def span(start: Column, end: Column) -> Column:
    """Build a span struct from ``start`` and ``end``."""
    return F.struct(start.alias("start"), end.alias("end"))


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan in a logarithmic number of passes over the array."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda total, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), total)
            ).otherwise(total),
        )

    strides = constant_array([1 << power for power in range(31)], "int")
    return bind(
        values,
        lambda arr: F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(arr)), arr, scan_step
        ),
    )


def running_max_ends(spans: Column) -> Column:
    """Return the running maximum of ``end``, up to and including each span."""
    return prefix_scan(spans["end"], F.greatest)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, which must be sorted by start. Other fields come from each group's first."""

    def merge(arr: Column, max_ends: Column) -> Column:
        start_markers = F.transform(
            arr,
            lambda s, i: F.when((i == 0) | (s["start"] > F.get(max_ends, i - 1)), i),
        )

        def merge_groups(group_starts: Column) -> Column:
            def merge_group(first_index: Column, group_index: Column) -> Column:
                last_index = (
                    F.coalesce(F.get(group_starts, group_index + 1), F.size(arr)) - 1
                )
                return F.get(arr, first_index).withField(
                    "end", F.get(max_ends, last_index)
                )

            return F.transform(group_starts, merge_group)

        return bind(F.array_compact(start_markers), merge_groups)

    return bind(
        spans,
        lambda arr: bind(running_max_ends(arr), lambda max_ends: merge(arr, max_ends)),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, s: acc + s["end"] - s["start"]
    )


def between(data: Column, spans: Column, unit_bytes: int = 1) -> Column:
    """Return the n + 1 slices of a binary value before, between and after n sorted, disjoint spans."""

    def extract_gaps(source: Column, arr: Column) -> Column:
        def extract_gap(i: Column) -> Column:
            start = F.coalesce(F.get(arr, i - 1)["end"] * unit_bytes, F.lit(0))
            end = F.coalesce(F.get(arr, i)["start"] * unit_bytes, F.length(source))
            return F.substring(source, start + 1, end - start)

        return F.transform(F.sequence(F.lit(0), F.size(arr)), extract_gap)

    return bind(data, lambda source: bind(spans, lambda arr: extract_gaps(source, arr)))


def _encode_utf32(text: Column) -> Column:
    """Encode text as UTF-32, whose fixed four bytes per code point allow constant-time indexing."""
    return F.encode(F.make_valid_utf8(text), "UTF-32")


def _decode_utf32(piece: Column) -> Column:
    """Decode a UTF-32 slice. A byte order mark is prepended because the decoder strips a leading one."""
    return F.decode(F.concat(F.lit(BOM_UTF32_BE), piece), "UTF-32")


def text_between(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after sorted, disjoint spans, with offsets in code points."""
    return F.transform(
        between(_encode_utf32(text), spans, _CODE_POINT_BYTES), _decode_utf32
    )


def text_within(text: Column, spans: Column) -> Column:
    """Return the substring covered by each span, with offsets in code points."""

    def extract_slices(data: Column, unit: int) -> Column:
        def extract_slice(source: Column, s: Column) -> Column:
            return F.substring(
                source, s["start"] * unit + 1, (s["end"] - s["start"]) * unit
            )

        return bind(
            data, lambda source: F.transform(spans, lambda s: extract_slice(source, s))
        )

    decoded_slices = F.transform(
        extract_slices(_encode_utf32(text), _CODE_POINT_BYTES), _decode_utf32
    )
    return F.when(F.size(spans) > _SPAN_COUNT_THRESHOLD, decoded_slices).otherwise(
        extract_slices(text, 1)
    )


def format_spans(spans: Column) -> Column:
    """Format spans that have a ``kind`` field as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )
