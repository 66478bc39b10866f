"""Registry of predefined queries, each taking a session and a directory of Parquet tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart.analytics import queries as analytics
from salesmart.comparison import queries as comparison
from salesmart.generation import queries as generation
from salesmart.learning import queries as learning
from salesmart.loading import queries as loading
from salesmart.maintenance import queries as maintenance
from salesmart.plans import queries as plans
from salesmart.quality import queries as quality
from salesmart.sources import queries as sources

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    generation,
    sources,
    loading,
    quality,
    plans,
    comparison,
    maintenance,
    analytics,
    learning,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
