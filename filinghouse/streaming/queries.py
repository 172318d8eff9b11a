"""Queries that replay a full dataset through each streaming job in a scratch warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from filinghouse.ingest.parsing import classify_files
from filinghouse.ingest.staging import compute_file_totals
from filinghouse.sources.dataset import Dataset
from filinghouse.sources.feeds import FINANCIAL, GENERAL, TAX, Feed
from filinghouse.sources.warehouse import Warehouse
from filinghouse.streaming import jobs
from filinghouse.streaming.replay import replay_files, replay_rows


def stream_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files as they land and return the totals for each staged file."""
    warehouse = Warehouse.scratch(spark)
    replay_files(warehouse, Dataset(spark, data_dir).feed_lines)
    totals_df = classify_files(
        compute_file_totals(warehouse).withColumnRenamed("source_file", "object_key")
    )
    return totals_df.withColumnRenamed("object_key", "source_file").select(
        "source_file", "feed", "year", "quarter", "row_count", "amount_total"
    )


def stream_audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the audit count documents as reports arrive."""
    return _run_replay(spark, data_dir, jobs.documents, GENERAL)


def stream_entity_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each entity's latest attributes, even when rows arrive out of order."""
    return _run_replay(spark, data_dir, jobs.entities, GENERAL, TAX)


def stream_financial_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match financial figures to their reports as both arrive and upsert the key measures."""
    return _run_replay(spark, data_dir, jobs.report_measures, GENERAL, FINANCIAL)


def stream_monthly_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submitted, audited and late reports per month, ignoring duplicate rows."""
    return _run_replay(spark, data_dir, jobs.monthly_filings, GENERAL)


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as an entity's year-to-date revenue exceeds the audit threshold."""
    return _run_replay(spark, data_dir, jobs.alerts, TAX)


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[..., jobs.UpsertJob],
    *feeds: Feed
) -> DataFrame:
    return replay_rows(
        Warehouse.scratch(spark), Dataset(spark, data_dir), job_factory, feeds
    )
