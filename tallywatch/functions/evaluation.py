"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that it is evaluated only once per row.

    Predicate pushdown inlines a column's expression at every reference in a filter. The optimizer
    does not inline generators, so exploding a single-element array acts as a barrier.
    """
    return F.explode_outer(F.array(expr))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
