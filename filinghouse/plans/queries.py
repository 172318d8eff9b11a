"""Entry points that run each warehouse job on a data directory in an isolated scratch warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinghouse.functions.values import or_zero
from filinghouse.ingest.parsing import delivered_rows
from filinghouse.ingest.staging import preview_staging, import_snapshots
from filinghouse.operators.changes import compare_snapshots
from filinghouse.operators.joins import lookup_join
from filinghouse.plans import incremental, models, publishing
from filinghouse.plans.calendar import date_dim
from filinghouse.plans.overview import activity_overview
from filinghouse.plans.refresh import control_totals, refresh_warehouse
from filinghouse.plans.star import (
    check_referential_integrity,
    rebuild_star,
    store_model,
)
from filinghouse.sources.dataset import Dataset
from filinghouse.sources.feeds import GENERAL, TAX
from filinghouse.sources.landing import scratch_landing
from filinghouse.sources.warehouse import Warehouse
from filinghouse.steps import run_concurrently


def monthly_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly refresh on the staged rows and the delivery, and return control totals."""
    warehouse = Warehouse.scratch(spark)
    data = Dataset(spark, data_dir)
    landing_folder, _ = run_concurrently(
        spark,
        [
            lambda: scratch_landing(data.feed_lines),
            lambda: import_snapshots(warehouse, data),
        ],
    )
    refresh_warehouse(warehouse, landing_folder, retry_delay_seconds=0)
    return control_totals(warehouse)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write all five star schema tables, and check referential integrity."""
    warehouse = Warehouse.scratch(spark)
    rebuild_star(warehouse, source=Dataset(spark, data_dir))
    return check_referential_integrity(warehouse)


def star_activity_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return report, audit and tax metrics by year and activity."""
    warehouse = Warehouse.scratch(spark)
    rebuild_star(warehouse, source=Dataset(spark, data_dir))
    return activity_overview(warehouse)


def entity_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entity dimension with the latest attributes of every entity in either feed."""
    warehouse = Warehouse.scratch(spark)
    data = Dataset(spark, data_dir)
    return store_model(
        warehouse, "entity_dim", models.entity_dim(data.general, data.tax)
    )


def fy_report_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report dimension and return it joined to each entity's registry code."""
    data = Dataset(spark, data_dir)
    return _store_and_join_reg_code(
        data, "fy_report_dim", models.fy_report_dim, data.general
    )


def tax_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarterly tax fact table and return it joined to each entity's registry code."""
    data = Dataset(spark, data_dir)
    return _store_and_join_reg_code(data, "tax_fact", models.tax_fact, data.tax)


def financial_performance_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the financial fact table with thirteen measure columns per report."""
    data = Dataset(spark, data_dir)
    fact = models.financial_performance_fact(
        data.financial, models.report_ids(data.general)
    )
    return store_model(Warehouse.scratch(spark), "financial_performance_fact", fact)


def publish_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly audit job and return the published documents."""
    warehouse = Warehouse.scratch(spark)
    publishing.publish_counts(warehouse, source=Dataset(spark, data_dir))
    return warehouse.documents.read()


def audit_counts_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export report counts by fiscal year and audit status to CSV, and read the export back."""
    counts = publishing.audit_counts(Dataset(spark, data_dir).general)
    return publishing.export_counts(Warehouse.scratch(spark), counts)


def audit_documents_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the counts before and after the delivery, and return each document's change type."""
    warehouse = Warehouse.scratch(spark)
    data = Dataset(spark, data_dir)
    snapshots = []
    for general in (
        data.general,
        preview_staging(data.general, data.feed_lines, GENERAL),
    ):
        documents = publishing.audit_documents(publishing.audit_counts(general))
        publishing.sync_documents(warehouse, documents)
        snapshots.append(warehouse.documents.read())
    return compare_snapshots(*snapshots, "_id").select(
        "_id", F.col("before.value").alias("previous_value"), "after.value", "action"
    )


def report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery's new and corrected reports, keeping one current row per report."""
    table = incremental.current_reports(Warehouse.scratch(spark))
    data = Dataset(spark, data_dir)
    incremental.merge_reports(table, data.general)
    before = table.read()
    incremental.merge_reports(table, delivered_rows(data.feed_lines, GENERAL))
    return compare_snapshots(before, table.read(), "report_id").select(
        "report_id", "after.*", "action"
    )


def entity_dim_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into the entity dimension, preserving existing surrogate keys."""
    table = incremental.current_entities(Warehouse.scratch(spark))
    data = Dataset(spark, data_dir)
    columns = ["reg_code", "entity_id", *models.ENTITY_ATTRIBUTES]
    incremental.merge_entities(table, data.general, data.tax)
    before = table.read().select(*columns)
    lines = data.feed_lines
    incremental.merge_entities(
        table, delivered_rows(lines, GENERAL), delivered_rows(lines, TAX)
    )
    return compare_snapshots(before, table.read().select(*columns), "reg_code").select(
        "reg_code",
        "after.entity_id",
        F.col("before.entity_id").alias("previous_entity_id"),
        *(f"after.{name}" for name in models.ENTITY_ATTRIBUTES),
        "action",
    )


def financial_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into the financial fact table and return the changed reports."""
    data = Dataset(spark, data_dir)
    table = incremental.current_financial_fact(Warehouse.scratch(spark))
    table.merge(
        models.financial_performance_fact(
            data.financial, models.report_ids(data.general)
        )
    )
    changes = incremental.merge_financial_fact(
        table, data.general, data.financial, data.feed_lines
    )
    return changes.select(
        "fy_report_id",
        "action",
        or_zero("before.rows").alias("rows_before"),
        or_zero("after.rows").alias("rows_after"),
        F.col("before.revenue").alias("revenue_before"),
        F.col("after.revenue").alias("revenue_after"),
        F.col("before.assets").alias("assets_before"),
        F.col("after.assets").alias("assets_after"),
    )


def _store_and_join_reg_code(
    data: Dataset, name: str, build_model: Callable[..., DataFrame], staged: DataFrame
) -> DataFrame:
    warehouse = Warehouse.scratch(data.spark)
    entities = store_model(
        warehouse, "entity_dim", models.entity_dim(data.general, data.tax)
    )
    stored = store_model(
        warehouse, name, build_model(staged, entities, date_dim(data.spark))
    )
    joined = lookup_join(stored, entities.select("entity_id", "reg_code"), "entity_id")
    return joined.select(*stored.columns, "reg_code")
