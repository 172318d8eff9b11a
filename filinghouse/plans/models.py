"""Transformations from staging data to the star schema's dimension and fact tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse import schemas
from filinghouse.functions.audit import is_audited
from filinghouse.functions.values import all_not_null
from filinghouse.operators.joins import lookup_join
from filinghouse.operators.keys import with_dense_id
from filinghouse.operators.latest import latest_per_key
from filinghouse.operators.pivot import pivot_max
from filinghouse.plans.calendar import with_period_start_date_id

# Entity attributes come from the latest row in each feed. The trailing columns are tie-breakers.
REPORT_RECENCY_ORDER = ("submission_date", "report_id", "legal_form", "status")
TAX_RECENCY_ORDER = ("year", "quarter", "name", "type", "emtak")

ENTITY_ATTRIBUTES = ("legal_form", "status", "name", "type", "emtak")


def rename_tax_attributes(tax: DataFrame) -> DataFrame:
    """Rename the tax feed's entity attribute columns to match the entity dimension."""
    return tax.withColumnsRenamed(
        {"entity_name": "name", "entity_type": "type", "emtak_field": "emtak"}
    )


def latest_reports(general: DataFrame) -> DataFrame:
    """Return the legal form and status from the latest report for each registry code."""
    return latest_per_key(general, ["reg_code"], REPORT_RECENCY_ORDER)


def latest_tax_rows(tax: DataFrame) -> DataFrame:
    """Return the latest quarter's name, type and field of activity for each registry code."""
    return latest_per_key(rename_tax_attributes(tax), ["reg_code"], TAX_RECENCY_ORDER)


def latest_attributes(general: DataFrame, tax: DataFrame) -> DataFrame:
    """Return every entity in either feed with its latest attributes from each.

    Rows with a null registry code form one entity per feed, as they cannot be matched across feeds.
    """
    return latest_reports(general).join(latest_tax_rows(tax), "reg_code", "full")


def entity_dim(general: DataFrame, tax: DataFrame, ordered: bool = False) -> DataFrame:
    """Build the entity dimension. ``ordered`` makes ids deterministic at the cost of a sort."""
    entities = latest_attributes(general, tax).select("reg_code", *ENTITY_ATTRIBUTES)
    return with_dense_id(
        entities, "entity_id", order_by=entities.columns if ordered else ()
    )


def fy_report_dim(
    general: DataFrame, entities: DataFrame, dates: DataFrame
) -> DataFrame:
    """Build the report dimension from staged reports with a registry code, keeping duplicates."""
    reports = with_period_start_date_id(
        _with_entity_id(general, entities), dates, "fiscal_year"
    )
    return (
        reports.withColumn("audited", is_audited())
        .withColumnsRenamed({"report_id": "fy_report_id", "date_id": "fiscal_year_id"})
        .select(*schemas.FY_REPORT_DIM.names)
    )


def report_ids(general: DataFrame) -> DataFrame:
    """Return the report dimension's ``fy_report_id`` column without building the dimension."""
    return general.filter(all_not_null("reg_code")).select(
        F.col("report_id").alias("fy_report_id")
    )


def report_measures(
    financial: DataFrame,
    reports: DataFrame,
    labels: Mapping[str, str] = schemas.MEASURE_LABELS,
) -> DataFrame:
    """Pivot line items into measure columns for each row of ``reports`` that has line items.

    If a report lists a measure more than once, the maximum is used. A report whose line items
    match none of ``labels`` is still returned, with null measures.
    """
    measures = pivot_max(financial, "report_id", "element_eng", "element_value", labels)
    measures = measures.withColumnRenamed("report_id", "fy_report_id")
    return lookup_join(
        reports.select("fy_report_id"), measures, "fy_report_id", "inner"
    )


def financial_performance_fact(
    financial: DataFrame,
    reports: DataFrame,
    labels: Mapping[str, str] = schemas.MEASURE_LABELS,
) -> DataFrame:
    """Build the financial fact table by adding a surrogate key to ``report_measures``."""
    return with_dense_id(
        report_measures(financial, reports, labels), "financial_performance_id"
    )


def tax_fact(tax: DataFrame, entities: DataFrame, dates: DataFrame) -> DataFrame:
    """Build the tax fact: one row per staged row with a registry code, dated by quarter start."""
    quarters = with_period_start_date_id(
        _with_entity_id(tax, entities), dates, "year", "quarter"
    )
    renamed = quarters.withColumnsRenamed(
        {"employee_taxes": "labour_taxes", "employees": "nr_employees"}
    )
    surrogate_key, *columns = schemas.TAX_FACT.names
    return with_dense_id(renamed.select(*columns), surrogate_key)


def _with_entity_id(df: DataFrame, entities: DataFrame) -> DataFrame:
    return lookup_join(
        df, entities.select("reg_code", "entity_id"), "reg_code", "inner"
    )
