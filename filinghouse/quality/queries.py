"""Data quality checks that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinghouse.operators.sets import union_all
from filinghouse.quality import consistency, coverage, deliveries, profile, repeats
from filinghouse.sources.dataset import Dataset
from filinghouse.sources.feeds import FEEDS, FINANCIAL, GENERAL, TAX, Feed


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column: null count, distinct count and range."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        _with_feed_name(
            profile.profile_columns(dataset.staged(feed)), feed, "table_name"
        )
        for feed in FEEDS
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry codes and report ids that account for at least 1% of a feed's rows."""
    dataset = Dataset(spark, data_dir)
    feed_keys = [(GENERAL, "reg_code"), (FINANCIAL, "report_id"), (TAX, "reg_code")]
    return union_all(
        _with_feed_name(profile.find_hot_keys(dataset.staged(feed), key), feed)
        for feed, key in feed_keys
    )


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports and entity quarters in staging, which inflate row counts."""
    dataset = Dataset(spark, data_dir)
    tax_duplicates = repeats.find_duplicate_keys(
        dataset.tax, ["reg_code", "year", "quarter"]
    )
    report_duplicates = repeats.find_duplicate_keys(dataset.general, ["report_id"])
    return union_all(
        _with_feed_name(duplicates.withColumnRenamed(feed.key, "business_key"), feed)
        for feed, duplicates in ((TAX, tax_duplicates), (GENERAL, report_duplicates))
    )


def conflicting_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports with conflicting values for the same label."""
    return repeats.conflicting_figures(Dataset(spark, data_dir).financial)


def tax_redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entities whose rows a redelivered tax file adds, removes or changes."""
    dataset = Dataset(spark, data_dir)
    return deliveries.tax_redelivery_changes(dataset.tax, dataset.feed_lines)


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before loading, find delivered files that are malformed or would remove staged rows."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        deliveries.check_file_health(dataset.staged(feed), dataset.feed_lines, feed)
        for feed in FEEDS
    )


def star_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts, accounting for the staged rows each model drops or duplicates."""
    dataset = Dataset(spark, data_dir)
    return coverage.row_reconciliation(dataset.general, dataset.financial, dataset.tax)


def unmatched_reports_and_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reports missing from the financial fact table, with the reason for each."""
    dataset = Dataset(spark, data_dir)
    return coverage.find_unmatched_reports(dataset.general, dataset.financial)


def element_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which element labels the fact table uses or misses due to a spelling mismatch."""
    return coverage.label_coverage(Dataset(spark, data_dir).financial)


def balance_sheet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose balance sheet does not balance."""
    return consistency.find_unbalanced_sheets(Dataset(spark, data_dir).financial)


def report_period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting periods that are reversed, overlap, or leave a gap."""
    return consistency.find_period_anomalies(Dataset(spark, data_dir).general)


def tax_vs_report_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each report's revenue with the revenue declared for tax over the same quarters."""
    dataset = Dataset(spark, data_dir)
    return consistency.reconcile_revenue_with_tax(
        dataset.general, dataset.financial, dataset.tax
    )


def tax_revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag quarters whose revenue is far above the entity's typical level."""
    return consistency.find_revenue_outliers(Dataset(spark, data_dir).tax)


def _with_feed_name(df: DataFrame, feed: Feed, column_name: str = "feed") -> DataFrame:
    return df.select(F.lit(feed.name).alias(column_name), "*")
