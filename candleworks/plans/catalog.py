"""Look up the built-in queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from candleworks.plans import (
    analysis,
    candles,
    control,
    ingest,
    learning,
    live,
    logs,
    market,
    topics,
)

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    ingest,
    topics,
    control,
    candles,
    analysis,
    market,
    live,
    logs,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if its result is model-based, approximate or free-form."""
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )
