"""Rebuild the star schema tables and check their referential integrity."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinghouse.functions.values import or_zero
from filinghouse.operators.joins import lookup_join
from filinghouse.operators.sets import union_all
from filinghouse.plans import models
from filinghouse.plans.calendar import date_dim
from filinghouse.scratch import cut_lineage
from filinghouse.sources.feeds import FEEDS
from filinghouse.sources.warehouse import StagingSource, Warehouse
from filinghouse.steps import run_concurrently, try_once


def create_staging_views(
    warehouse: Warehouse, source: StagingSource = "table"
) -> list[DataFrame]:
    """Create a ``staging_<feed>`` temp view for each feed and return the views in feed order."""
    views = []
    for feed in FEEDS:
        view_name = f"staging{warehouse.suffix}_{feed.name}"
        warehouse.read_staged(feed, source).createOrReplaceTempView(view_name)
        views.append(warehouse.spark.table(view_name))
    return views


def store_model(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a star schema table with ``df`` and read it back."""
    warehouse.write_model(name, df)
    return warehouse.star(name).read()


def rebuild_star(
    warehouse: Warehouse,
    source: StagingSource = "table",
    ordered_ids: bool = False,
    attempt: Callable = try_once,
) -> None:
    """Run a full refresh of the three dimension tables and two fact tables.

    Each model reads its dimensions from storage, so its foreign keys match the persisted ids.
    All five tables are always rebuilt, so a rerun recovers from an interrupted build.
    With ``ordered_ids``, entity ids are assigned in registry code order. ``attempt`` runs each
    named step; if it retries a write, the rows with already assigned ids are reused.
    """
    spark = warehouse.spark
    general, financial, tax = attempt(
        "reading staging", lambda: create_staging_views(warehouse, source)
    )

    def build_table(
        name: str, model: Callable[..., DataFrame], *inputs: object
    ) -> DataFrame:
        get_df = cache(partial(model, *inputs))
        return attempt(
            f"rebuilding {name}", lambda: store_model(warehouse, name, get_df())
        )

    dates, entities = run_concurrently(
        spark,
        [
            lambda: build_table("date_dim", date_dim, spark),
            lambda: build_table(
                "entity_dim", models.entity_dim, general, tax, ordered_ids
            ),
        ],
    )

    def build_report_tables() -> None:
        reports = build_table(
            "fy_report_dim", models.fy_report_dim, general, entities, dates
        )
        build_table(
            "financial_performance_fact",
            models.financial_performance_fact,
            financial,
            reports,
        )

    def build_tax_fact() -> None:
        build_table("tax_fact", models.tax_fact, tax, entities, dates)

    run_concurrently(spark, [build_report_tables, build_tax_fact])


def check_referential_integrity(warehouse: Warehouse) -> DataFrame:
    """Check the primary and foreign keys of each stored star schema table.

    Return one row per table with counts of total rows, distinct ids, distinct referenced registry
    codes, rows outside the date dimension's range, and rows with orphaned foreign keys.
    """
    dates = warehouse.star("date_dim").read()
    entities = warehouse.star("entity_dim").read()

    def flag_orphans(df: DataFrame) -> DataFrame:
        date_keys = dates.select("date_id", F.lit(True).alias("has_date"))
        entity_keys = entities.select(
            "entity_id", "reg_code", F.lit(True).alias("has_entity")
        )
        joined = lookup_join(df, entity_keys, "entity_id").join(
            F.broadcast(date_keys), "date_id", "left"
        )
        is_orphan = _is_orphan_key("entity_id", "has_entity") | _is_orphan_key(
            "date_id", "has_date"
        )
        return joined.withColumn("dangling", is_orphan)

    reports = (
        warehouse.star("fy_report_dim")
        .read()
        .withColumnRenamed("fiscal_year_id", "date_id")
    )
    taxes = flag_orphans(warehouse.star("tax_fact").read())
    entity_count = F.count_distinct("reg_code").alias("entities")
    count_exprs = {
        "row_count": F.count("*"),
        "undated_rows": F.count_if(F.col("date_id").isNull()),
        "dangling_rows": F.count_if("dangling"),
    }
    count_aggs = [expr.alias(name) for name, expr in count_exprs.items()]
    reports = cut_lineage(
        flag_orphans(reports).groupBy("fy_report_id", "reg_code").agg(*count_aggs)
    )
    sum_aggs = [or_zero(F.sum(name)).alias(name) for name in count_exprs]

    # Report ids may repeat on both sides, so join each to the other's distinct ids to avoid fan-out.
    facts = warehouse.star("financial_performance_fact").read()
    report_keys = (
        reports.select("fy_report_id").distinct().withColumn("has_report", F.lit(True))
    )
    matched_reports = lookup_join(
        reports, facts.select("fy_report_id").distinct(), "fy_report_id", "inner"
    )
    facts = lookup_join(facts, report_keys, "fy_report_id")
    row_count = count_aggs[0]
    orphan_count = F.count_if(_is_orphan_key("fy_report_id", "has_report"))

    table_metrics = [
        ("date_dim", dates.agg(row_count, _ids("date_id"))),
        ("entity_dim", entities.agg(row_count, _ids("entity_id"), entity_count)),
        ("fy_report_dim", reports.agg(_ids("fy_report_id"), entity_count, *sum_aggs)),
        ("tax_fact", taxes.agg(_ids("tax_data_id"), entity_count, *count_aggs)),
        ("financial_performance_fact", matched_reports.agg(entity_count)),
        (
            "financial_performance_fact",
            facts.agg(
                row_count,
                _ids("financial_performance_id"),
                orphan_count.alias("dangling_rows"),
            ),
        ),
    ]
    metrics = union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in table_metrics
    )
    return (
        metrics.groupBy("table_name")
        .agg(*(F.max(name).alias(name) for name in metrics.columns[1:]))
        .fillna({"dangling_rows": 0})
    )


def _ids(id_col: str) -> Column:
    return F.count_distinct(id_col).alias("distinct_ids")


def _is_orphan_key(key_col: str, match_col: str) -> Column:
    return F.col(key_col).isNotNull() & F.col(match_col).isNull()
