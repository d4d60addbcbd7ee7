"""Generator expressions that explode one row into several.

Unlike ``unpivot`` and grouping sets, a generator preserves its input's partitioning, so a
downstream aggregation or window needs no extra shuffle. Unlike a union, it scans its input once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegauge.functions.quoting import quote_string, quoted

RowSpec = Mapping[str, str]


def fan_out(row_specs: Sequence[RowSpec]) -> Column:
    """Generate one row per mapping of column names to SQL expressions.

    All mappings must define the same columns.
    """
    field_lists = (
        ", ".join(f"{spec[name]} AS {quoted(name)}" for name in row_specs[0])
        for spec in row_specs
    )
    structs = ", ".join(f"struct({fields})" for fields in field_lists)
    return F.expr(f"inline(array({structs}))")


def unpivot_values(exprs: Mapping[str, str], label_col: str = "metric") -> Column:
    """Generate one ``(label_col, value)`` row per named SQL expression."""
    return fan_out(
        [{label_col: quote_string(name), "value": expr} for name, expr in exprs.items()]
    )


def segments(dimensions: Sequence[str]) -> list[RowSpec]:
    """Build ``fan_out`` specs of each column's name (``dimension``) and string value (``segment``)."""
    return [
        {"dimension": quote_string(dim), "segment": f"string({quoted(dim)})"}
        for dim in dimensions
    ]
