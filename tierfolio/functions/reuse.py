"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a generator expression to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression, which multiplies
    the cost of parsing or a time zone lookup. Filters on a generator's output are not pushed down.
    """
    return explode(array(value))
