"""Predefined queries that run the library against a directory of input tables.

Every query takes ``(spark, folder)`` and returns a DataFrame. Queries that write use a new store
under ``spark.checkpoint.dir`` and never modify the input directory. Where the result can be
expressed in SQL, the query is followed by a constant ending in ``_SQL``. This reference SQL runs
on DuckDB with the tables registered as views, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.queries import (
    audits,
    documents,
    estimates,
    exports,
    monitoring,
    netting,
    registry,
    streams,
    upkeep,
)

QUERY_MODULES = (
    netting,
    registry,
    upkeep,
    exports,
    documents,
    audits,
    monitoring,
    estimates,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
