"""Calendar arithmetic on years and quarters."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def quarter_start() -> Column:
    """Return the first day of the row's ``year`` and ``quarter``."""
    return F.make_date("year", F.col("quarter") * 3 - 2, F.lit(1))


def quarter_end() -> Column:
    """Return the last day of the row's ``year`` and ``quarter``."""
    return F.last_day(F.make_date("year", F.col("quarter") * 3, F.lit(1)))


def quarter_index() -> Column:
    """Return a quarter index that is consecutive across year boundaries."""
    return F.col("year") * 4 + F.col("quarter")


def count_quarters(quarter: Column) -> Column:
    """Count a year's distinct quarters, using a bitmask aggregate to avoid a second shuffle."""
    return F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), quarter))).cast(
        "long"
    )


def previous_year_value(value: Column | str, year_window: WindowSpec) -> Column:
    """Return the value for the previous ``fiscal_year``, or null if that year is missing."""
    is_consecutive = F.lag("fiscal_year").over(year_window) + 1 == F.col("fiscal_year")
    return F.when(is_consecutive, F.lag(value).over(year_window))
