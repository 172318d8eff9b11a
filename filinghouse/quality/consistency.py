"""Consistency checks for financial figures and reporting periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filinghouse.analytics.filings import (
    select_key_figures,
    aggregate_quarterly_revenue,
)
from filinghouse.functions.dates import quarter_end, quarter_start
from filinghouse.functions.values import or_zero, all_not_null, integer_divide
from filinghouse.operators.joins import lookup_join
from filinghouse.schemas import MONEY


def find_unbalanced_sheets(financial: DataFrame, tolerance: int = 2) -> DataFrame:
    """Find reports whose total assets differ from their components or from liabilities plus equity.

    ``tolerance`` is in euros and allows for the cents dropped from each figure.
    """
    asset_cols = ["current_assets", "non_current_assets"]
    funding_cols = ["current_liabilities", "non_current_liabilities", "equity"]
    assets = F.col("assets")
    gaps = select_key_figures(financial, "assets", *asset_cols, *funding_cols).select(
        "report_id",
        assets,
        (assets - sum(map(or_zero, asset_cols))).alias("asset_gap"),
        (assets - sum(map(or_zero, funding_cols))).alias("funding_gap"),
    )
    return gaps.filter(
        (F.abs("asset_gap") > tolerance) | (F.abs("funding_gap") > tolerance)
    )


def find_period_anomalies(general: DataFrame) -> DataFrame:
    """Find reporting periods that are reversed, overlap an entity's earlier ones or leave a gap.

    A shared registry code can have any number of periods, which would skew a single window.
    Instead, one window covers an entity's distinct start dates and another covers the end dates
    for each start, so partition sizes are bounded by the number of calendar days.
    """
    period_keys = ["reg_code", "period_start", "period_end"]
    start_keys = ["reg_code", "period_start"]
    start = F.col("period_start")
    end = F.col("period_end")
    covered_until = F.col("covered_until")
    periods = general.filter(all_not_null(*period_keys)).select(*period_keys).distinct()
    valid_end = F.when(end >= start, end)

    prior_window = Window.partitionBy("reg_code").orderBy(start)
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
    starts = periods.groupBy(*start_keys).agg(F.max(valid_end).alias("last_end"))
    starts = starts.select(
        *start_keys, F.max("last_end").over(prior_window).alias("reached")
    )
    previous_end = F.lag(valid_end).over(Window.partitionBy(*start_keys).orderBy(end))

    anomaly_type = (
        F.when(end < start, "reversed")
        .when(start <= covered_until, "overlap")
        .when(F.datediff(start, covered_until) > 1, "gap")
    )
    anomaly_days = F.when(
        start <= covered_until, F.datediff(F.least(end, covered_until), start) + 1
    ).otherwise(F.datediff(start, covered_until) - 1)
    return (
        periods.join(starts, start_keys)
        .withColumn(
            "covered_until", F.when(end >= start, F.greatest("reached", previous_end))
        )
        .select(
            *period_keys,
            anomaly_type.alias("problem"),
            covered_until,
            anomaly_days.alias("days_off"),
        )
        .filter(all_not_null("problem"))
    )


def reconcile_revenue_with_tax(
    general: DataFrame, financial: DataFrame, tax: DataFrame
) -> DataFrame:
    """Compare each report's revenue with the revenue declared for tax in the quarters it covers.

    They agree if the difference is within 10% of the reported figure. Each entity's quarters are
    collected into a small array, which replaces the range join with a one-row lookup per report.
    """
    report_cols = ["report_id", "reg_code", "period_start", "period_end"]
    periods = general.filter(all_not_null(*report_cols)).select(*report_cols).distinct()
    revenues = select_key_figures(financial, "revenue").withColumnRenamed(
        "revenue", "report_revenue"
    )
    quarter = F.struct(
        quarter_start().alias("start"), quarter_end().alias("end"), "revenue"
    )
    tax_history = (
        aggregate_quarterly_revenue(tax)
        .groupBy("reg_code")
        .agg(F.collect_list(quarter).alias("all"))
    )

    covered_quarters = F.filter(
        "all",
        lambda q: (q["start"] >= F.col("period_start"))
        & (q["end"] <= F.col("period_end")),
    )
    tax_revenue = F.aggregate(
        "covered.revenue",
        F.lit(None).cast(MONEY),
        lambda total, revenue: F.coalesce(total + revenue, total, revenue),
    )
    difference = F.col("report_revenue") - F.col("tax_revenue")
    return (
        lookup_join(
            lookup_join(periods, revenues, "report_id", "inner"),
            tax_history,
            "reg_code",
        )
        .withColumn("covered", covered_quarters)
        .withColumn("tax_revenue", tax_revenue)
        .select(
            *report_cols,
            "report_revenue",
            or_zero(F.array_size("covered")).cast("long").alias("quarters_seen"),
            "tax_revenue",
            difference.alias("difference"),
            (F.abs(difference) <= integer_divide(F.abs("report_revenue"), 10)).alias(
                "agrees"
            ),
        )
    )


def find_revenue_outliers(
    tax: DataFrame, factor: int = 10, min_quarters: int = 6
) -> DataFrame:
    """Find quarters whose revenue exceeds ``factor`` times the entity's quarterly median."""
    entity_window = Window.partitionBy("reg_code")
    revenue = F.col("revenue")
    median = F.col("median_revenue")
    return (
        aggregate_quarterly_revenue(tax.filter(all_not_null("revenue")))
        .withColumn("median_revenue", F.median(revenue).over(entity_window))
        .withColumn("quarters_seen", F.count("*").over(entity_window))
        .filter(F.col("quarters_seen") >= min_quarters)
        .filter((median > 0) & (revenue > factor * median))
        .withColumn("ratio", revenue / median)
    )
