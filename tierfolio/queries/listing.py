"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierfolio.queries import (
    checks,
    curation,
    forecasting,
    ingestion,
    portfolios,
    screening,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name in pipeline order."""
    return {
        name: query
        for module in (
            ingestion,
            curation,
            screening,
            forecasting,
            portfolios,
            checks,
            streams,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and inspect.getmodule(query) is module
        and name[0] != "_"
    }
