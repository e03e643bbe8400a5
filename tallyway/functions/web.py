"""Helpers for parsing IPv4 addresses, query strings and referrers."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyway.functions.text import full_match, null_if_empty, sql_literal

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_OCTET_SHIFTS = (24, 16, 8, 0)
_NON_BLANK_PATTERN = r"[^\x00-\x20]"
_INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"


def ip_to_long(ip: Column | str) -> Column:
    """Convert a dotted-decimal IPv4 address to its 32-bit value, returning null if it is invalid."""
    octets = F.split(ip, r"\.")
    ip_long = sum(
        F.get(octets, i).try_cast("bigint") * (1 << shift)
        for i, shift in enumerate(_OCTET_SHIFTS)
    )
    return F.when(
        full_match(ip, rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"), ip_long
    )


def long_to_ip(ip_long: Column | str) -> Column:
    """Convert a 32-bit IPv4 address to dotted-decimal notation."""
    return F.concat_ws(
        ".", *(F.shiftright(ip_long, shift).bitwiseAND(255) for shift in _OCTET_SHIFTS)
    )


def parse_query_parameters(
    query_col: str, names: Sequence[str] | None = None
) -> Column:
    """Parse a query string column into a map of names to URL-decoded values, optionally limited to ``names``.

    Names are not decoded. A parameter is skipped if it has no ``=``, a blank name, a blank value or an invalid
    ``%`` escape. The remaining parameters are deduplicated by name, keeping the last occurrence.

    This is the hot path of log ingestion, so each expensive step is guarded by a cheap check for the common case.
    """
    raw_params = f"split({query_col}, '&')"
    if names is not None:
        name_filter = " OR ".join(
            f"startswith(piece, {sql_literal(name + '=')})" for name in names
        )
        raw_params = f"filter({raw_params}, piece -> {name_filter})"
    decoded_value = (
        "CASE WHEN NOT contains(get(parts, 1), '%') THEN replace(parts[1], '+', ' ') "
        f"WHEN get(parts, 1) NOT RLIKE '{_INVALID_ESCAPE_PATTERN}' THEN try_url_decode(parts[1]) END"
    )
    split_params = f"transform({raw_params}, piece -> split(piece, '=', 2))"
    pairs = f"transform({split_params}, parts -> named_struct('name', parts[0], 'value', {decoded_value}))"
    valid_pairs = f"filter({pairs}, pair -> {_has_text('pair.name')} AND {_has_text('pair.value')})"
    deduplicated_pairs = (
        "if(size(array_distinct(pairs.name)) = size(pairs), pairs, "
        "filter(pairs, (pair, i) -> array_position(reverse(pairs.name), pair.name) = size(pairs) - i))"
    )
    # Use a single-element array to bind the valid pairs to a lambda variable, so they are decoded only once.
    return F.expr(
        f"map_from_entries(transform(array({valid_pairs}), pairs -> {deduplicated_pairs})[0])"
    )


def _has_text(value: str) -> str:
    return f"({value} >= '!' OR {value} RLIKE r'{_NON_BLANK_PATTERN}')"


def url_host(url: Column | str) -> Column:
    """Extract the host from an HTTP(S) URL and lowercase its ASCII letters. Return null for any other input."""
    host = F.regexp_extract(url, r"\A(?i:https?)://([^/:?#]*)", 1)
    return null_if_empty(
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    )
