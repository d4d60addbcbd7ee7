"""Column expressions for text and arrays. All run in the JVM, in roughly linear time per row."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return ``text_or_empty`` as UTF-8. ``bytes.split`` yields its ``WORD_PATTERN`` matches."""
    return text_or_empty().cast("binary").alias("text")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches(text: Column, pattern: str) -> Column:
    """Extract all leftmost, non-overlapping matches of a Java regular expression."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column, zero: float = 0) -> Column:
    """Sum an array, using the type of ``zero`` for the result."""
    return F.aggregate(numbers, F.lit(zero), lambda acc, x: acc + x)


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return an array's prefix sums, or its scan under another ``combine`` with identity zero.

    The stride doubles on each pass, because appending to an array element by element is quadratic.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(levels, values, scan_step)

    return let(numbers, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return matches as structs of ``value``, ``start`` and exclusive ``end``, in code points."""

    def build_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(gaps, values, lambda gap, x: F.length(gap) + F.length(x))
        )
        return F.zip_with(
            values,
            ends,
            lambda x, end: F.struct(
                x.alias("value"), (end - F.length(x)).alias("start"), end.alias("end")
            ),
        )

    return let(
        matches(text, pattern),
        lambda values: F.when(F.size(values) > 0, build_spans(values)).otherwise(
            F.array()
        ),
    )
