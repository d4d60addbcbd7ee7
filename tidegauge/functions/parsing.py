"""Strict string parsing and TSV field escaping.

Spark's casts tolerate padding, signs, decimals and partial dates. These parsers accept a single
format and return null for anything else.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The TSV null marker, and escape sequences for the field and line delimiters.
NULL_FIELD = r"\N"
BACKSLASH = "\\"
LAYOUT_ESCAPES = {"\t": r"\t", "\n": r"\n"}

# The calendar has no year 0, although Spark would accept one.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _parse(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_integer(
    text: Column, data_type: str = "bigint", *, signed: bool = True
) -> Column:
    """Parse ASCII digits that fit ``data_type``, allowing a leading minus if ``signed``."""
    return _parse(text, "-?[0-9]+" if signed else "[0-9]+", data_type)


def parse_date(text: Column) -> Column:
    """Parse a valid date in ``YYYY-MM-DD`` format."""
    return _parse(text, _DATE_PATTERN, "date")


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in ``YYYY-MM-DD HH:MM:SS`` format."""
    return _parse(text, _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}", "timestamp_ntz")


def escape_field(text: Column, escapes: Mapping[str, str] = LAYOUT_ESCAPES) -> Column:
    """Escape a string as a TSV field, encoding null as ``NULL_FIELD``."""
    text = F.replace(text, F.lit(BACKSLASH), F.lit(BACKSLASH * 2))
    for character, escape_sequence in escapes.items():
        text = F.replace(text, F.lit(character), F.lit(escape_sequence))
    return F.coalesce(text, F.lit(NULL_FIELD))


def unescape_field(
    field: Column, escapes: Mapping[str, str] = LAYOUT_ESCAPES
) -> Column:
    """Decode a field encoded by ``escape_field``. Unknown escape sequences are preserved."""

    def decode(part: Column) -> Column:
        for character, escape_sequence in escapes.items():
            part = F.replace(part, F.lit(escape_sequence), F.lit(character))
        return part

    # Split on escaped backslashes first so the second backslash cannot start an escape sequence.
    decoded = F.array_join(F.transform(F.split(field, r"\\\\"), decode), BACKSLASH)
    return F.when(~field.contains(BACKSLASH), field).when(field != NULL_FIELD, decoded)
