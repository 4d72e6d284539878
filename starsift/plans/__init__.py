"""Named queries over a directory of Parquet tables.

Every public function in this package's modules takes a SparkSession and the data directory, and
returns a DataFrame. ``sources.tables`` lists the tables. A query that writes files uses a new
directory under ``spark.checkpoint.dir``; call the underlying job to choose the output location.

Queries that can be expressed in plain SQL have a DuckDB equivalent in ``sql/<name>.sql``.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
        if not module_info.ispkg and not module_info.name.startswith("_")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
