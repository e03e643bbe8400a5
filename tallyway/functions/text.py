"""String splitting, trimming and strict number parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII control characters 0x00-0x1F and the space (0x20).
SPACE_AND_CONTROL_CHARS = "".join(map(chr, range(0x21)))


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Avoids ``$``, which would accept a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to a number if it fully matches ``pattern``, else return null. Stricter than a plain cast."""
    text = as_column(text)
    return F.when(full_match(text, pattern), text.try_cast(data_type))


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing spaces and control characters."""
    text = as_column(text)
    # Trimming scans the entire string, so check the first and last bytes to skip it where possible.
    needs_trim = (text < "!") | (F.substring(text.cast("binary"), -1, 1) < b"!")
    return F.when(needs_trim, F.btrim(text, F.lit(SPACE_AND_CONTROL_CHARS))).otherwise(
        text
    )


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def split_fields(line: Column | str, separator: str) -> Column:
    """Split on a single-character separator, dropping trailing empty fields but keeping all others."""
    line = as_column(line)
    trimmed = F.when(
        line.endswith(separator), F.rtrim(line, F.lit(separator))
    ).otherwise(line)
    return F.split(trimmed, re.escape(separator))


def split_words(line: Column | str) -> Column:
    """Split on single spaces. An empty line yields one empty word; a line of only spaces yields null."""
    line = as_column(line)
    return F.when((line == "") | (F.rtrim(line) != ""), split_fields(line, " "))


def concat_sorted(
    item: Column | str, separator: str, by: Column | str | None = None
) -> Column:
    """Aggregate a group's non-null items into a delimited string, ordered by ``by`` if given, else by value.

    Each group is collected in memory, so pre-aggregate to one row per item. Use
    ``Sequences.concatenate`` for groups that grow with event volume.
    """
    item = as_column(item)
    if by is None:
        return F.array_join(F.sort_array(F.collect_list(item)), separator)
    entries = F.collect_list(F.when(item.isNotNull(), F.struct(by, item.alias("item"))))
    return F.array_join(F.sort_array(entries)["item"], separator)


def sql_literal(text: str | None) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    if text is None:
        return "CAST(NULL AS STRING)"
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
