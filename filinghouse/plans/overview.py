"""Dashboard overview query over the stored star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.operators.joins import lookup_join
from filinghouse.operators.sets import union_all
from filinghouse.schemas import STAR_TABLES
from filinghouse.sources.warehouse import Warehouse

_ENTITY_YEAR = ("entity_id", "year")


def activity_overview(warehouse: Warehouse) -> DataFrame:
    """Aggregate report and tax metrics by calendar year and field of activity.

    The two fact tables have different grains, and a report staged twice is duplicated in both
    its dimension and its fact table. To avoid fan-out, each fact table is aggregated by entity
    and year before they are combined. Rows outside the date dimension have a null year.
    """
    star = {name: warehouse.star(name).read() for name in STAR_TABLES}
    # Safe to broadcast: the date dimension has a fixed size.
    years = F.broadcast(star["date_dim"].select("date_id", "year"))

    revenues = (
        star["financial_performance_fact"]
        .groupBy("fy_report_id")
        .agg(F.max("revenue").alias("revenue"))
    )
    report_metrics = (
        lookup_join(star["fy_report_dim"], revenues, "fy_report_id")
        .join(years, F.col("fiscal_year_id") == F.col("date_id"), "left")
        .groupBy(*_ENTITY_YEAR)
        .agg(
            F.bool_or("audited").alias("audited"),
            F.max("revenue").alias("reported_revenue"),
        )
    )
    amount_cols = ("tax_revenue", "state_taxes", "labour_taxes")
    tax_metrics = (
        star["tax_fact"]
        .withColumnRenamed("revenue", "tax_revenue")
        .select("entity_id", "date_id", *amount_cols)
        .join(years, "date_id", "left")
        .groupBy(*_ENTITY_YEAR)
        .agg(
            F.lit(True).alias("paid_tax"),
            *(F.sum(name).alias(name) for name in amount_cols),
        )
    )
    return (
        union_all([report_metrics, tax_metrics])
        .join(star["entity_dim"], "entity_id")
        .groupBy("year", "emtak")
        .agg(
            F.count("audited").alias("filing_entities"),
            F.count_if("audited").alias("audited_entities"),
            F.sum("reported_revenue").alias("reported_revenue"),
            F.count("paid_tax").alias("taxpayers"),
            *(F.sum(name).alias(name) for name in amount_cols),
        )
    )
