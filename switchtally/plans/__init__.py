"""Built-in queries, each a function of ``(spark, data_dir)``.

Analytical queries accept an extracts directory or a warehouse location. Queries that run a
warehouse job accept extracts, build a temporary warehouse under ``spark.checkpoint.dir``, and
return the results read back from it.

Each ``<NAME>_SQL`` constant is the DuckDB reference implementation of the matching query. Spark
never runs it; the tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_MODULES = "layers upkeep intake customers usage capacity health security audits models".split()


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries, keyed by name, for use by the CLI."""
    return {
        name: function
        for module in (import_module(f"{__name__}.{name}") for name in _MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
