"""Discovery of named queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quoteloom.plans import (
    charts,
    estimates,
    jobs,
    market,
    prices,
    quality,
    streams,
    summaries,
    topics,
    trades,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    jobs,
    topics,
    prices,
    trades,
    summaries,
    charts,
    market,
    quality,
    streams,
    estimates,
)


def get_named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
