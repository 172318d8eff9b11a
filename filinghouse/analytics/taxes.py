"""Totals and trends in the quarterly tax figures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filinghouse.analytics.filings import aggregate_quarterly_revenue
from filinghouse.functions.dates import quarter_index
from filinghouse.functions.values import divide_if_positive


def rollup(tax: DataFrame) -> DataFrame:
    """Roll up taxes, revenue and taxpayer counts by year, quarter and county, including totals."""
    dimensions = ("year", "quarter", "county")
    grain = F.get(
        F.lit(["county", "quarter", "year", "all"]), F.bit_count(F.grouping_id())
    )
    totals = tax.rollup(*dimensions).agg(
        grain.alias("grain"),
        F.count("*").alias("row_count"),
        F.count_distinct("reg_code").alias("entities"),
        F.sum("state_taxes").alias("state_taxes"),
        F.sum("employee_taxes").alias("labour_taxes"),
        F.sum("revenue").alias("revenue"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def compute_trailing_year_revenue(tax: DataFrame) -> DataFrame:
    """Compute each entity's trailing four-quarter revenue and year-over-year quarterly growth."""
    quarter_window = Window.partitionBy("reg_code").orderBy("quarter_number")
    trailing_window = quarter_window.rangeBetween(-3, 0)
    prev_year_window = quarter_window.rangeBetween(-4, -4)
    revenue = F.col("revenue")
    prev_year_revenue = F.col("revenue_year_ago")
    return (
        aggregate_quarterly_revenue(tax)
        .withColumn("quarter_number", quarter_index())
        .withColumns(
            {
                "trailing_quarters": F.count("*").over(trailing_window),
                "trailing_revenue": F.sum(revenue).over(trailing_window),
                "revenue_year_ago": F.max(revenue).over(prev_year_window),
            }
        )
        .withColumn(
            "growth", divide_if_positive(revenue - prev_year_revenue, prev_year_revenue)
        )
        .drop("quarter_number")
    )
