"""Helpers for packed records: ``key=value`` entries delimited by ``|``.

An entry is valid if it has exactly one ``=`` and a non-empty key and value. Malformed entries are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyway.functions.text import null_if_empty

_VALUE_PATTERN = r"[^|=]+(?![^|])"


def _entry_prefix_pattern(key: str) -> str:
    return rf"(?<![^|]){re.escape(key)}="


def get_packed_value(record: Column | str, key: str) -> Column:
    """Return the value of the first valid entry for ``key``, or null if there is none."""
    return null_if_empty(
        F.regexp_extract(record, f"{_entry_prefix_pattern(key)}({_VALUE_PATTERN})", 1)
    )


def replace_packed_value(record: Column | str, key: str, value: str) -> Column:
    """Return the record with the first valid entry for ``key`` set to ``value``. Missing keys are not added."""
    replacement = "${head}" + re.sub(r"[\\$]", r"\\\g<0>", value)
    return F.regexp_replace(
        record,
        rf"(?s)\A(?<head>.*?{_entry_prefix_pattern(key)}){_VALUE_PATTERN}",
        replacement,
    )
