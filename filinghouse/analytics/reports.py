"""Views of the annual reports, one row per report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.analytics.filings import select_key_figures
from filinghouse.functions.audit import is_audited
from filinghouse.functions.values import or_zero, divide_if_positive, all_not_null
from filinghouse.operators.ancestry import find_roots
from filinghouse.operators.joins import lookup_join
from filinghouse.plans.models import latest_tax_rows
from filinghouse.scratch import cut_lineage


def browse_table(general: DataFrame, financial: DataFrame, tax: DataFrame) -> DataFrame:
    """Denormalize each staged report into one row with entity attributes, figures and ratios."""
    measures = ("revenue", "profit_loss", "assets", "equity")
    reports = general.filter(all_not_null("reg_code"))
    with_figures = lookup_join(
        reports, select_key_figures(financial, *measures), "report_id"
    )
    entities = latest_tax_rows(tax).select("reg_code", "name", "emtak")
    return lookup_join(with_figures, entities, "reg_code").select(
        F.col("report_id").alias("fy_report_id"),
        "reg_code",
        "fiscal_year",
        is_audited().alias("audited"),
        "name",
        "emtak",
        *measures,
        divide_if_positive(F.col("profit_loss"), F.col("revenue")).alias(
            "profit_margin"
        ),
        divide_if_positive(F.col("equity"), F.col("assets")).alias("equity_ratio"),
    )


def resolve_refiling_chains(general: DataFrame) -> DataFrame:
    """Resolve each report's parent and the original report at the root of its re-filing chain.

    If a report has several known parents, the highest ID is used. Chains with a cycle have no
    original. The root search runs only on re-filed reports, a small fraction of the total.
    """
    report_id = F.col("report_id")
    parent_id = F.col("parent_id")
    known_ids = general.filter(all_not_null("report_id")).select(report_id).distinct()
    parent_refs = general.select(
        report_id, F.col("filled_report_id").alias("parent_id")
    )
    edges = cut_lineage(
        lookup_join(
            parent_refs.filter(parent_id != report_id),
            known_ids.toDF("parent_id"),
            "parent_id",
            "inner",
        )
        .groupBy(report_id)
        .agg(F.max(parent_id).alias("parent_id"))
    )
    roots = find_roots(edges, "report_id", "parent_id")
    descendant_counts = roots.groupBy(F.col("root").alias("original_id")).count()

    is_original = parent_id.isNull()
    resolved = (
        known_ids.join(edges, "report_id", "left")
        .join(roots, "report_id", "left")
        .withColumn(
            "original_id", F.when(is_original, report_id).otherwise(F.col("root"))
        )
    )
    return lookup_join(resolved, descendant_counts, "original_id").select(
        report_id,
        parent_id,
        "original_id",
        F.when(is_original, 0).otherwise(F.col("depth")).cast("int").alias("depth"),
        F.when(all_not_null("original_id"), or_zero("count") + 1).alias("family_size"),
    )
