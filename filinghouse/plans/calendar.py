"""The date dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2100, 1, 1)
DAYS = (LAST_DAY - FIRST_DAY).days + 1

_SATURDAY = 5


def is_weekend(day: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(day) >= _SATURDAY


def date_dim(spark: SparkSession) -> DataFrame:
    """Build the date dimension with one row per day and ids starting at 1.

    Weeks are ISO weeks; fiscal years are calendar years.
    """
    day = F.date_add(F.lit(FIRST_DAY), F.col("id").cast("int"))
    return spark.range(DAYS, numPartitions=1).select(
        (F.col("id") + 1).alias("date_id"),
        day.alias("full_date"),
        F.year(day).alias("fiscal_year"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.weekofyear(day).alias("week"),
        F.dayofmonth(day).alias("day"),
        is_weekend(day).alias("is_weekend"),
    )


def with_period_start_date_id(
    df: DataFrame, dates: DataFrame, *period_cols: str
) -> DataFrame:
    """Add the ``date_id`` of each row's period start, or null if outside the date dimension."""
    period_starts = dates.groupBy(*period_cols).agg(F.min("date_id").alias("date_id"))
    # Safe to broadcast: the dimension spans 101 years (401 quarters) regardless of data volume.
    return df.join(F.broadcast(period_starts), list(period_cols), "left")
