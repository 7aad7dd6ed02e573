"""Helpers to avoid repeated evaluation of expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so it is evaluated once per row, for use with ``withColumn``.

    Catalyst pushes a filter below a projection by inlining the projected expression, which repeats
    expensive parsing. Using a generator blocks predicate pushdown on its output column.
    """
    return F.explode(F.array(expr))
