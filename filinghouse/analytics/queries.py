"""Entry points that run each analysis with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from filinghouse.analytics import (
    activities,
    audits,
    english,
    entities,
    reports,
    sketches,
    taxes,
    thresholds,
    timeliness,
)
from filinghouse.sources.dataset import Dataset
from filinghouse.sources.warehouse import Warehouse


def audit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year trend in the number of audited entities."""
    return audits.audit_trend(Dataset(spark, data_dir).general)


def audit_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entities that enter, keep or leave audited status each year."""
    return audits.count_status_transitions(Dataset(spark, data_dir).general)


def first_audit_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audit retention for cohorts defined by first audited year."""
    return audits.compute_first_audit_cohorts(Dataset(spark, data_dir).general)


def audit_opinion_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each year's audited reports by audit type and decision."""
    return audits.count_audit_opinions(Dataset(spark, data_dir).general)


def audit_overview_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute audit counts by year, legal form and activity for a dashboard."""
    data = Dataset(spark, data_dir)
    return audits.build_overview_cube(data.general, data.tax)


def filing_delay_by_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare filing delays for audited and unaudited reports."""
    return timeliness.compute_filing_delays(Dataset(spark, data_dir).general)


def audit_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily audit backlog: pending, overdue and submitted reports."""
    return timeliness.compute_daily_backlog(Dataset(spark, data_dir).general)


def audit_counts_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final audited and unaudited filings per year, since recent years are incomplete."""
    return timeliness.estimate_final_filings(Dataset(spark, data_dir).general)


def filing_season_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weekly submissions, including weekend volume and daily peaks."""
    return timeliness.count_weekly_submissions(Dataset(spark, data_dir).general)


def missing_annual_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities that paid tax in a completed year but filed no report for it."""
    data = Dataset(spark, data_dir)
    return timeliness.find_missing_reports(data.general, data.tax)


def activity_audit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fields of activity by growth in audited share."""
    data = Dataset(spark, data_dir)
    return activities.rank_by_audit_share_growth(data.general, data.tax)


def audit_share_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the change in audited share into rate and mix effects per activity."""
    data = Dataset(spark, data_dir)
    return activities.decompose_audit_share_change(data.general, data.tax)


def activity_at_period_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each entity's activity as of the end of each reporting period."""
    data = Dataset(spark, data_dir)
    return activities.get_activity_at_period_end(data.general, data.tax)


def activity_financial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue, median revenue and growth per field of activity and year."""
    data = Dataset(spark, data_dir)
    return activities.financial_summary(data.general, data.financial, data.tax)


def top_entities_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten entities by revenue per field of activity and year."""
    data = Dataset(spark, data_dir)
    return activities.largest_entities(data.general, data.financial, data.tax)


def threshold_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entities above the audit thresholds per year and field of activity."""
    data = Dataset(spark, data_dir)
    return thresholds.count_filings_over_limits(data.general, data.financial, data.tax)


def threshold_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate thresholds by entities in scope, entities exempted and revenue covered."""
    data = Dataset(spark, data_dir)
    return thresholds.compare_scenarios(
        data.general, data.financial, data.audit_thresholds
    )


def inflation_threshold_creep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entities that exceed the audit thresholds only because of inflation."""
    data = Dataset(spark, data_dir)
    return thresholds.compute_inflation_creep(
        data.general, data.financial, data.tax, data.price_index
    )


def capacity_neutral_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the revenue threshold per year that would keep the number of audits constant."""
    data = Dataset(spark, data_dir)
    return thresholds.compute_capacity_neutral_limit(data.general, data.financial)


def unaudited_over_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entities that exceed the audit thresholds but filed no audited report."""
    data = Dataset(spark, data_dir)
    return thresholds.find_unaudited_over_limit(data.general, data.financial)


def threshold_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of entities just below and above each audit threshold."""
    data = Dataset(spark, data_dir)
    return thresholds.compute_bunching(data.general, data.financial)


def entities_with_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entities whose field of activity is known."""
    data = Dataset(spark, data_dir)
    return entities.get_entities_with_activity(data.general, data.tax)


def entity_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each entity's name, type and activity."""
    return entities.build_attribute_history(Dataset(spark, data_dir).tax)


def entity_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each entity's filings, audits and taxes."""
    data = Dataset(spark, data_dir)
    return entities.build_entity_overview(data.general, data.tax)


def reports_in_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the coded report columns using the glossary."""
    data = Dataset(spark, data_dir)
    return english.translate_reports(data.general, data.term_glossary)


def taxes_in_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the coded tax columns using the glossary."""
    data = Dataset(spark, data_dir)
    return english.translate_taxes(data.tax, data.term_glossary)


def untranslated_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the coded values missing from the glossary, with a row count for each."""
    data = Dataset(spark, data_dir)
    return english.find_missing_terms(data.general, data.tax, data.term_glossary)


def report_browse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize reports, entities and key figures into one table for browsing and export."""
    data = Dataset(spark, data_dir)
    return reports.browse_table(data.general, data.financial, data.tax)


def report_refiling_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every re-filed report back to its original."""
    return reports.resolve_refiling_chains(Dataset(spark, data_dir).general)


def quarterly_tax_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up taxes, revenue and taxpayer counts by year, quarter and county."""
    return taxes.rollup(Dataset(spark, data_dir).tax)


def tax_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's trailing four-quarter revenue and year-over-year quarterly growth."""
    return taxes.compute_trailing_year_revenue(Dataset(spark, data_dir).tax)


def approx_taxpayer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct taxpayers by activity and year from stored, mergeable sketches."""
    tax = Dataset(spark, data_dir).tax
    return sketches.estimate_taxpayer_counts(
        sketches.store_taxpayer_sketches(Warehouse.scratch(spark), tax)
    )


def approx_figure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each reported figure, as a guide for setting thresholds."""
    return sketches.estimate_figure_quantiles(Dataset(spark, data_dir).financial)
