"""Expressions that influence the query optimizer without changing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(value: Column) -> Column:
    """Prevent an expensive expression from being re-evaluated in downstream filters.

    Spark inlines a plain projection into every filter that references it, but not a generator.
    """
    return F.explode_outer(F.array(value))
