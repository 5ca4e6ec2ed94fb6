"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spotbook.plans import (
    bookkeeping,
    feeds,
    history,
    ingest,
    market,
    models,
    positions,
    rates,
    risk,
    streams,
    valuation,
)

QUERY_MODULES = (
    feeds,
    ingest,
    rates,
    market,
    positions,
    bookkeeping,
    valuation,
    history,
    risk,
    models,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
