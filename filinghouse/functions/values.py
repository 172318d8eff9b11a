"""Null handling and arithmetic helpers shared across reports."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in col_names))


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def divide_if_positive(numerator: Column, divisor: Column) -> Column:
    """Return the ratio if the divisor is positive, otherwise null."""
    return F.when(divisor > 0, numerator / divisor)


def exact_sum(col_name: str) -> Column:
    """Aggregate: an exact sum, whatever the order of the rows. One beyond 64 bits is an error."""
    # Summing 22-bit chunks as integers is safe up to 2**41 rows and much faster than decimals.
    value = F.col(col_name).cast("long")
    radix = 1 << 22
    chunks = (
        F.shiftright(value, 22).bitwiseAND(radix - 1),
        value.bitwiseAND(radix - 1),
    )
    total = F.sum(F.shiftright(value, 44)).cast("decimal(19, 0)")
    for chunk in chunks:
        total = total * radix + F.sum(chunk)
    overflow = F.when(
        total.isNotNull(), F.raise_error(f"the sum of {col_name} is beyond 64 bits")
    )
    return F.coalesce(total.try_cast("long"), overflow)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))
