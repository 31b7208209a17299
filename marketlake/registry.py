"""Registry of the predefined queries from all packages."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics import queries as analytics
from marketlake.models import queries as models
from marketlake.operators import queries as operators
from marketlake.plans import queries as plans
from marketlake.quality import queries as quality
from marketlake.streaming import queries as streaming


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` modules, keyed by name.

    Each takes a SparkSession and a data directory.
    """
    return {
        name: function
        for module in (operators, plans, quality, analytics, models, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
