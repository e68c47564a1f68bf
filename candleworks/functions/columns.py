"""Small helpers for building column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    create_map,
    explode,
    get,
    lit,
    transform,
    try_element_at,
)


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if it is referenced repeatedly."""
    return get(transform(array(value), func), 0)


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and prevent predicate pushdown from recomputing it.

    Catalyst pushes filters below a projection by inlining its expressions, which would recompute the
    column for every predicate. It does not do so for the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))
