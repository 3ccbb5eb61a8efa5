"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfscope.queries import (
    analytics,
    catalog,
    cleaning,
    extraction,
    imputation,
    ingestion,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries by name, ordered by pipeline stage."""
    return {
        name: function
        for module in (
            extraction,
            catalog,
            ingestion,
            cleaning,
            imputation,
            warehouse,
            analytics,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
