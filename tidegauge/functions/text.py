"""Template rendering and number formatting for human-readable output."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "n/a"


def render_template(template: str, fields: Mapping[str, Column]) -> Column:
    """Fill the ``{name}`` placeholders of a template. Nulls are rendered as ``n/a``."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is None:
            continue
        if name not in fields:
            raise ValueError(
                f"unknown placeholder {{{name}}}; choose from {sorted(fields)}"
            )
        parts.append(F.coalesce(fields[name].cast("string"), F.lit(MISSING)))
    return F.concat(*parts)


def format_two_decimals(value: Column) -> Column:
    """Format with two decimals. Preserve nulls, which ``format_string`` would render as ``nu``."""
    return F.when(value.isNotNull(), F.format_string("%.2f", value.cast("double")))


def format_one_or_two_decimals(value: Column) -> Column:
    """Format with one decimal, or two if the second is nonzero."""
    return F.regexp_replace(format_two_decimals(value), "0$", "")


def format_percentage(fraction: Column) -> Column:
    """Format a fraction as a percentage with two decimals."""
    return F.concat(format_two_decimals(fraction * 100), F.lit("%"))
