"""Base aggregations at filing and quarter grain, shared by the analyses.

A filing covers all reports for one entity and fiscal year. Aggregating staged rows to filings
or quarters first collapses duplicate keys and leaves only a few rows even for the hottest
registry code, which avoids skew in downstream joins and windows by entity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.functions.audit import is_audited
from filinghouse.functions.values import all_not_null
from filinghouse.operators.joins import lookup_join
from filinghouse.operators.pivot import pivot_max
from filinghouse.plans.models import latest_tax_rows
from filinghouse.schemas import MEASURE_LABELS

FILING_KEYS = ("reg_code", "fiscal_year")


def aggregate_filings(general: DataFrame) -> DataFrame:
    """Return one row per entity and fiscal year, flagged ``audited`` if any report was audited."""
    reports = general.filter(all_not_null(*FILING_KEYS))
    return reports.groupBy(*FILING_KEYS).agg(F.bool_or(is_audited()).alias("audited"))


def select_key_figures(financial: DataFrame, *measures: str) -> DataFrame:
    """Pivot the given fact measures into columns, for reports that have at least one of them."""
    labels = {measure: MEASURE_LABELS[measure] for measure in measures}
    figures = financial.filter(
        all_not_null("report_id", "element_value")
        & F.col("element_eng").isin(*labels.values())
    )
    return pivot_max(figures, "report_id", "element_eng", "element_value", labels)


def get_filings_with_figures(
    general: DataFrame, financial: DataFrame, *measures: str
) -> DataFrame:
    """Return one row per filing with the maximum of each measure across its reports."""
    reports = general.filter(all_not_null(*FILING_KEYS)).withColumn(
        "audited", is_audited()
    )
    return (
        lookup_join(reports, select_key_figures(financial, *measures), "report_id")
        .groupBy(*FILING_KEYS)
        .agg(
            F.bool_or("audited").alias("audited"),
            *(F.max(m).alias(m) for m in measures)
        )
    )


def get_filings_with_size(general: DataFrame, financial: DataFrame) -> DataFrame:
    """Return filings with non-null revenue or assets, for comparison with the audit thresholds."""
    filings = get_filings_with_figures(general, financial, "revenue", "assets")
    return filings.filter(all_not_null("revenue") | all_not_null("assets"))


def with_activity(filings: DataFrame, tax: DataFrame) -> DataFrame:
    """Add each entity's latest ``name`` and field of activity, ``emtak``, to its filings."""
    latest = latest_tax_rows(tax).select("reg_code", "name", "emtak")
    return filings.join(latest, "reg_code", "left")


def aggregate_quarterly_revenue(tax: DataFrame) -> DataFrame:
    """Sum revenue per entity and quarter."""
    valid_tax = tax.filter(all_not_null("reg_code"))
    return valid_tax.groupBy("reg_code", "year", "quarter").agg(
        F.sum("revenue").alias("revenue")
    )
