"""Build entity-year features from early tax quarters, with labels from later annual reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinghouse.analytics.filings import aggregate_filings
from filinghouse.functions.dates import count_quarters
from filinghouse.functions.values import all_not_null

ENTITY_YEAR = ["reg_code", "year"]

# Q4 is excluded: the year has ended by then, so it is too late for an early warning.
LAST_EARLY_QUARTER = 3
HORIZONS = (1, 2, 3)


def get_open_year(tax: DataFrame) -> tuple[int, int]:
    """Return the latest tax year and its latest quarter, capped at ``LAST_EARLY_QUARTER``."""
    year, quarter = tax.agg(F.max(F.struct("year", "quarter"))).first()[0] or (0, 1)
    return year, min(quarter, LAST_EARLY_QUARTER)


def calendar_year_reports(general: DataFrame) -> DataFrame:
    """Filter to reports whose fiscal year ends on 31 December, so they align with tax quarters."""
    period_end = F.col("period_end")
    return general.filter(
        (F.year(period_end) == F.col("fiscal_year"))
        & (F.month(period_end) == 12)
        & (F.dayofmonth(period_end) == 31)
    )


def early_measures(tax: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Compute year-to-date measures per entity-year as of each quarter in ``horizons``.

    All horizons come from one aggregation, so the tax rows are read and shuffled once.
    """
    quarter = F.col("quarter")

    def aggregate_to_horizon(horizon: int) -> Column:
        def mask_later_quarters(name: str) -> Column:
            return F.when(quarter <= horizon, F.col(name))

        return F.struct(
            F.lit(horizon).alias("quarters_used"),
            F.sum(mask_later_quarters("revenue")).alias("revenue"),
            F.sum(mask_later_quarters("state_taxes")).alias("state_taxes"),
            F.sum(mask_later_quarters("employee_taxes")).alias("labour_taxes"),
            F.avg(mask_later_quarters("employees")).alias("mean_employees"),
            count_quarters(mask_later_quarters("quarter")).alias("quarters_seen"),
        )

    return (
        tax.filter(all_not_null("reg_code") & (quarter <= max(horizons)))
        .groupBy(*ENTITY_YEAR)
        .agg(F.array(*map(aggregate_to_horizon, horizons)).alias("views"))
        .select(*ENTITY_YEAR, F.inline("views"))
        .filter(all_not_null("quarters_seen"))
    )


def early_features(
    tax: DataFrame, general: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Join ``early_measures`` to the ``audited`` label, null if no calendar-year report matches."""
    labels = aggregate_filings(calendar_year_reports(general)).withColumnRenamed(
        "fiscal_year", "year"
    )
    return early_measures(tax, horizons).join(labels, ENTITY_YEAR, "left")


def examples(
    tax: DataFrame, general: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return the labelled rows of ``early_features``."""
    return early_features(tax, general, horizons).filter(all_not_null("audited"))
