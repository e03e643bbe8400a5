"""SQL expressions that find candidate PII spans and extract their format and context features.

The patterns use possessive quantifiers and only match from the start of a character run. This does not affect
the results, but keeps matching linear in time and avoids stack overflows on arbitrarily long runs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyway.llm.spans import bind, prefix_scan


class CandidatePattern(NamedTuple):
    """A regex and the name of the prefilter flag (``clue``) that must be true for a text to be searched."""

    pattern: str
    clue: str


_OBFUSCATED_AT = r"(?: ?[\[(]at[\])] ?| at )"
_OBFUSCATED_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_VALIDATED_PATTERNS = {
    "email": CandidatePattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "at",
    ),
    "ip": CandidatePattern(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", "digit"),
    "card": CandidatePattern(r"[0-9](?:[ -]?[0-9])++", "digit"),
    "phone": CandidatePattern(r"\+[0-9][ ().0-9-]+[0-9]", "digit"),
}
_LOOSE_PATTERNS = {
    "account": CandidatePattern(r"[0-9](?:[ -]?[0-9]){12,}+", "digit"),
    "identity": CandidatePattern(
        r"[0-9](?<![0-9]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9])", "digit"
    ),
    "birthdate": CandidatePattern(
        r"[0-9](?<![0-9]{2})[0-9]{0,3}+([./-])[0-9]{1,2}+\1[0-9]{2,4}+(?![0-9])",
        "digit",
    ),
    "number": CandidatePattern(
        r"(?:\([0-9]{2,4}\)|[0-9])(?:[ ./-]?[0-9]){6,}+", "digit"
    ),
    "iban": CandidatePattern(
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){3,7}+(?: [0-9]{1,3})?)",
        "digit",
    ),
    "host": CandidatePattern(
        r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){3,7}+", "colon"
    ),
    "mailbox": CandidatePattern(
        rf"(?<![\w.+-])[\w.+-]++{_OBFUSCATED_AT}[\w-]++(?:(?:{_OBFUSCATED_DOT}|\.)[A-Za-z]{{2,}}+)++",
        "spelled",
    ),
}
VALIDATED_KINDS = tuple(_VALIDATED_PATTERNS)
KINDS = (*_VALIDATED_PATTERNS, *_LOOSE_PATTERNS)

_CONTEXT_CHARS = 28
_FORMAT_PATTERNS = (r"^\(", r"^0", "-", r"\.", " ", "/", "[A-Za-z]", r"[\[(]at| dot ")
# Left context: phone, card, ID, birth date and business keywords; an adjacent word character or symbol.
_LEFT_CONTEXT_PATTERNS = (
    r"\b(?:call|phone|tel|mobile|cell|fax|contact)\b",
    r"\b(?:card|visa|mastercard|amex|credit|debit|account|iban)\b",
    r"\b(?:ssn|passport|security|licen[cs]e|taxpayer)\b",
    r"\b(?:born|birth|birthday|dob)\b",
    r"\b(?:order|invoice|tracking|serial|isbn|build|ref|version|sku|ticket)\b",
    r"\w\z",
    r"[$€£#=/+.-]\z",
)
# Right context: an adjacent word character or a unit.
_RIGHT_CONTEXT_PATTERNS = (r"\A\w", r"\A ?(?:bytes|[kmg]b|km|kg|ms|usd|eur)\b")


def find_candidates(text: Column) -> Column:
    """Return the leftmost matches of each candidate pattern. Matches from different patterns may overlap.

    Each match is a struct of ``kind`` (an index into ``KINDS``), ``start`` and ``end`` offsets, the matched
    ``value``, and the ``before`` and ``after`` context.
    """

    def match_all_patterns(bound_text: Column, flags: Column) -> Column:
        def match_pattern(kind_index: int, spec: CandidatePattern) -> Column:
            values = F.when(
                flags[spec.clue],
                F.regexp_extract_all(bound_text, F.lit(spec.pattern), 0),
            )
            gaps = F.split(bound_text, spec.pattern).alias("gaps")
            kind = F.lit(kind_index).alias("kind")
            return bind(
                values,
                lambda matches: F.when(
                    F.size(matches) > 0, F.struct(kind, matches.alias("values"), gaps)
                ),
            )

        results = (
            match_pattern(kind_index, spec)
            for kind_index, spec in enumerate(
                (_VALIDATED_PATTERNS | _LOOSE_PATTERNS).values()
            )
        )
        return F.flatten(
            F.transform(F.array_compact(F.array(*results)), _locate_matches)
        )

    return bind(
        text,
        lambda bound_text: bind(
            _prefilter_flags(bound_text),
            lambda flags: match_all_patterns(bound_text, flags),
        ),
    )


def _prefilter_flags(text: Column) -> Column:
    return F.struct(
        text.contains("@").alias("at"),
        text.contains(":").alias("colon"),
        text.rlike("[0-9]").alias("digit"),
        (text.contains(" dot ") | text.contains("[at]") | text.contains("(at)")).alias(
            "spelled"
        ),
    )


def _locate_matches(search: Column) -> Column:
    """Compute match offsets from the cumulative lengths of matches and gaps, which together cover the text."""
    values, gaps = search["values"], search["gaps"]

    def build_candidate(end: Column, i: Column) -> Column:
        value = F.get(values, i)
        return F.struct(
            search["kind"].alias("kind"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
            F.lower(F.substring(F.get(gaps, i), -_CONTEXT_CHARS, _CONTEXT_CHARS)).alias(
                "before"
            ),
            F.lower(F.substring(F.get(gaps, i + 1), 1, _CONTEXT_CHARS)).alias("after"),
        )

    segment_lengths = F.transform(
        values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
    )
    return F.transform(prefix_scan(segment_lengths), build_candidate)


def _extract_digits(candidate: Column) -> Column:
    return F.regexp_replace(candidate["value"], "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    weighted_digits = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, i: (F.ascii(digit) - 48) * (i % 2 + 1),
    )
    return (
        F.aggregate(
            weighted_digits, F.lit(0), lambda acc, x: acc + x - (x > 9).cast("int") * 9
        )
        % 10
        == 0
    )


def is_valid(candidate: Column) -> Column:
    """Check whether a candidate is one of ``VALIDATED_KINDS`` and passes that kind's validation rule."""
    digits = _extract_digits(candidate)
    octets = F.split(candidate["value"], r"\.")
    checks = {
        "email": F.lit(True),
        "ip": F.forall(
            octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
        ),
        "card": F.length(digits).between(16, 19) & _passes_luhn(digits),
        "phone": F.length(digits).between(8, 15),
    }
    valid = F.lit(False)
    for kind, check in checks.items():
        valid = valid | (candidate["kind"] == KINDS.index(kind)) & check
    return valid


def features(candidate: Column) -> Column:
    """Encode a candidate's format and context as a feature array of integers from 0 to 63."""
    value = candidate["value"]
    digits = _extract_digits(candidate)
    counts = (
        F.length(value),
        F.length(digits),
        F.regexp_count(value, F.lit("[0-9]++")),
        F.length(F.regexp_extract(value, "[0-9]++", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]++", 0)),
    )
    flags = (
        _passes_luhn(digits),
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS),
        *(candidate["before"].rlike(pattern) for pattern in _LEFT_CONTEXT_PATTERNS),
        *(candidate["after"].rlike(pattern) for pattern in _RIGHT_CONTEXT_PATTERNS),
    )
    capped_counts = (F.least(count, F.lit(63)) for count in counts)
    return F.concat(
        F.array(candidate["kind"], *capped_counts), F.array(*flags).cast("array<int>")
    )
