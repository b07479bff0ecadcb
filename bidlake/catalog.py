"""Registry of built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bidlake.analytics import queries as analytics
from bidlake.models import queries as models
from bidlake.operators import queries as operators
from bidlake.plans import queries as plans
from bidlake.quality import queries as quality
from bidlake.sources import queries as sources
from bidlake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (sources, operators, plans, quality, analytics, models, streaming)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
