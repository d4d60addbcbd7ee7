"""Ratios, rounding, conditional sums and quantiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.functions.quoting import quoted


def safe_divide(
    numerator: Column | str, denominator: Column | str, decimals: int | None = None
) -> Column:
    """Divide, returning null for a zero denominator. Round the result if ``decimals`` is given."""
    quotient = F.try_divide(numerator, denominator)
    return quotient if decimals is None else round_half_even(quotient, decimals)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round as NumPy does: scale the double, round half to even, then scale back.

    Spark's ``round`` and ``bround`` use the number's decimal representation instead. They return
    0.58 for 23/40, where analysts' notebooks show 0.57.
    """
    scale = 10**decimals
    return F.rint(value * scale) / scale


def finite_or_null(column: str) -> Column:
    """Replace infinite and NaN values with null."""
    return F.expr(
        f"CASE WHEN abs({quoted(column)}) < double('inf') THEN {quoted(column)} END"
    )


def relative_drop(value: Column | str, previous: Column | str) -> Column:
    """Return the fractional decrease from ``previous``. An increase gives a negative result."""
    return 1 - safe_divide(value, previous)


def count_if(condition: str, alias: str) -> Column:
    """Count the rows matching a SQL condition and name the result ``alias``."""
    return F.expr(f"count_if({condition}) AS {alias}")


def sum_if(condition: str, column: str, alias: str | None = None) -> Column:
    """Sum a column over the rows matching a SQL condition, returning 0 if none match.

    The result keeps the column's name unless ``alias`` is given.
    """
    return F.expr(
        f"coalesce(sum(if({condition}, {column}, NULL)), 0) AS {alias or column}"
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def sorted_quantile(column: str, probability: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array, or null if it contains nulls."""
    values = quoted(column)
    position = f"(array_size({values}) - 1) * {probability}D"
    lower, upper = (
        f"get({values}, int({round_fn}({position})))" for round_fn in ("floor", "ceil")
    )
    quantile = f"{lower} + ({upper} - {lower}) * ({position} % 1)"
    # Nulls sort first, so only the first element needs checking.
    return F.expr(f"CASE WHEN get({values}, 0) IS NOT NULL THEN {quantile} END")
