"""Helpers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` to block predicate pushdown without changing its value.

    Select the result as a separate column so downstream filters do not re-evaluate it. Spark
    pushes a filter below a projection by inlining the projected expression, but does not push
    one through a generator, so the value is exploded from a single-element array.
    """
    return F.explode(F.array(expr))
