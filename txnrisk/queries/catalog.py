"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txnrisk.queries import (
    evaluation,
    feature_analysis,
    ingestion,
    kpis,
    layers,
    merges,
    models,
    preparation,
    profiling,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

# Listed in pipeline order.
_QUERY_MODULES = (
    ingestion,
    profiling,
    layers,
    kpis,
    merges,
    preparation,
    feature_analysis,
    models,
    evaluation,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, data_dir)`` functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
