"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate `expr` once per row, regardless of how it is used downstream.

    Spark inlines a regular column's expression into every filter on that column. Generators are
    not inlined, so this wraps the expression in a single-row generator.
    """
    return F.explode(F.array(expr))
