"""Predefined queries over a directory of Parquet tables.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that run a write job point it
at a new scratch directory and return the output read back from there.

Where a plan can be expressed in SQL, a reference query in the DuckDB dialect is defined next to it
as a constant. The library never runs that query: it specifies the expected result, and the tests
compare the plan's output against it.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans by name: this package's public functions that take ``(spark, data_dir)``."""
    plans = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and [*inspect.signature(function).parameters][:2] == [
                "spark",
                "data_dir",
            ]:
                plans[name] = function
    return plans
