"""Helpers for operators built entirely from column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however many times ``body`` references it.

    Spark does not eliminate common subexpressions across conditional branches or lambda calls.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def one_based_indices(count: Column) -> Column:
    """Return the integers from 1 to ``count``, or an empty array if ``count`` is less than 1."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array())
