"""Forecast annual report revenue from the first three quarters of tax data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.analytics.audits import LAST_YEAR
from filinghouse.analytics.filings import get_filings_with_figures
from filinghouse.functions.audit import CURRENT_LIMITS, AuditLimits
from filinghouse.functions.values import all_not_null
from filinghouse.prediction.features import (
    ENTITY_YEAR,
    HORIZONS,
    LAST_EARLY_QUARTER,
    calendar_year_reports,
)
from filinghouse.prediction.linear import fit_least_squares
from filinghouse.scratch import cut_lineage


def forecast_revenue(
    tax: DataFrame,
    general: DataFrame,
    financial: DataFrame,
    test_year: int = LAST_YEAR,
    limits: AuditLimits = CURRENT_LIMITS,
) -> DataFrame:
    """Forecast a year's reported revenue with a model trained on prior years.

    The baseline is the annual run rate, 4/3 of Q1-Q3 revenue. It is inaccurate when a quarter is
    missing, duplicated in staging or inflated 100x by a data entry error, so the model learns a
    correction factor from how the individual quarters compare with their sum.
    """
    year = F.col("year")
    reported = (
        get_filings_with_figures(calendar_year_reports(general), financial, "revenue")
        .select("reg_code", F.col("fiscal_year").alias("year"), "revenue")
        .withColumnRenamed("revenue", "reported_revenue")
    )
    examples = cut_lineage(
        _aggregate_early_quarters(tax.filter(year <= test_year))
        .join(reported, ENTITY_YEAR)
        .filter((F.col("early_revenue") > 0) & (F.col("reported_revenue") > 0))
    )

    log_run_rate = F.log(F.col("early_revenue") / LAST_EARLY_QUARTER * 4)
    amounts = F.col("quarter_sizes")
    num_quarters = F.array_size("quarter_sizes")
    median = (
        amounts[F.shiftright(num_quarters - 1, 1)]
        + amounts[F.shiftright(num_quarters, 1)]
    ) / 2
    feature_cols = {
        "middle_quarter": F.log(median * 4) - log_run_rate,
        "smallest_quarter": F.log(amounts[0] * 4) - log_run_rate,
        "missing_quarters": F.log(LAST_EARLY_QUARTER / num_quarters),
    }
    log_correction = F.log("reported_revenue") - log_run_rate
    model = fit_least_squares(
        examples.filter(year < test_year), feature_cols, log_correction, regParam=0.01
    )

    forecast = F.exp(log_run_rate + model.score(feature_cols))
    return examples.filter(year == test_year).select(
        "reg_code",
        "early_revenue",
        "reported_revenue",
        forecast.alias("forecast"),
        (forecast > limits.revenue).alias("forecast_over"),
    )


def _aggregate_early_quarters(tax: DataFrame) -> DataFrame:
    """Return total Q1-Q3 revenue and sorted non-zero absolute quarterly amounts per entity-year."""
    quarter = F.col("quarter")
    revenue = F.col("revenue")
    amounts = [
        F.avg(F.when((quarter == q) & (revenue != 0), F.abs(revenue))) for q in HORIZONS
    ]
    return (
        tax.filter(all_not_null("reg_code") & (quarter <= LAST_EARLY_QUARTER))
        .groupBy(*ENTITY_YEAR)
        .agg(
            F.sum(revenue).alias("early_revenue"),
            F.sort_array(F.array_compact(F.array(*amounts))).alias("quarter_sizes"),
        )
    )
