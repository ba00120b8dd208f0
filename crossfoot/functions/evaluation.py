"""Helpers that prevent Catalyst from inlining an expensive expression at every reference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, explode


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters reference ``value`` as a column instead of inlining it."""
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return aggregate(array(), value, lambda acc, _: acc, body)
