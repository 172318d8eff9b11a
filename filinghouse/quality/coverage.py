"""Coverage checks for records dropped or duplicated between staging and the star schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.functions.values import or_zero, all_not_null
from filinghouse.operators.sets import union_all
from filinghouse.schemas import MEASURE_LABELS


def row_reconciliation(
    general: DataFrame, financial: DataFrame, tax: DataFrame
) -> DataFrame:
    """Reconcile source and target counts for each model built from staged rows."""
    null_key_count = F.count_if(F.col("reg_code").isNull())
    row_level_counts = [
        df.agg(
            F.lit(model).alias("model"),
            F.count("*").alias("source_units"),
            null_key_count.alias("null_key_units"),
            F.lit(0).alias("unmatched_units"),
            F.lit(0).alias("extra_rows"),
            F.count("reg_code").alias("model_rows"),
        )
        for model, df in (("fy_report_dim", general), ("tax_fact", tax))
    ]
    match_count = F.col("coded_rows")
    reports_with_figures = _count_rows_per_report(general, financial).filter(
        F.col("figure_rows") > 0
    )
    report_level_counts = reports_with_figures.agg(
        F.lit("financial_performance_fact").alias("model"),
        F.count("*").alias("source_units"),
        F.count_if(F.col("report_id").isNull()).alias("null_key_units"),
        F.count_if(all_not_null("report_id") & (match_count == 0)).alias(
            "unmatched_units"
        ),
        (or_zero(F.sum(match_count)) - F.count_if(match_count > 0)).alias("extra_rows"),
        or_zero(F.sum(match_count)).alias("model_rows"),
    )
    return union_all([*row_level_counts, report_level_counts])


def find_unmatched_reports(general: DataFrame, financial: DataFrame) -> DataFrame:
    """Return report ids in either feed that the financial fact table excludes, with the reason."""
    reason = (
        F.when(F.col("report_rows") == 0, "no_report")
        .when(F.col("figure_rows") == 0, "no_figures")
        .when(F.col("coded_rows") == 0, "no_entity")
    )
    return (
        _count_rows_per_report(general, financial)
        .withColumn("problem", reason)
        .filter(all_not_null("report_id", "problem"))
        .select(
            "report_id",
            "problem",
            "report_rows",
            "figure_rows",
            "fiscal_year",
            "figure_year",
        )
    )


def label_coverage(
    financial: DataFrame,
    labels: Iterable[str] = MEASURE_LABELS.values(),
    max_edits: int = 2,
) -> DataFrame:
    """Report which figure labels map to the fact table each year, and fuzzy-match the rest."""
    label = F.col("element_eng")
    known_labels = list(labels)
    # With a threshold, levenshtein returns -1 above it and stays cheap even for very long strings.
    distances = F.transform(
        F.lit(known_labels),
        lambda candidate: F.struct(
            F.levenshtein(F.lower(label), F.lower(candidate), max_edits).alias("edits"),
            candidate.alias("label"),
        ),
    )
    closest_label = F.array_min(
        F.filter(distances, lambda candidate: candidate["edits"] >= 0)
    )["label"]
    return (
        financial.groupBy("year", label)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("report_id").alias("reports"),
        )
        .withColumn("mapped", label.isin(known_labels).eqNullSafe(True))
        .withColumn("near_label", F.when(~F.col("mapped"), closest_label))
    )


def _count_rows_per_report(general: DataFrame, financial: DataFrame) -> DataFrame:
    """Count rows per report id in both feeds, aggregating before the join to avoid fan-out."""
    report_counts = general.groupBy("report_id").agg(
        F.count("*").alias("report_rows"),
        F.count("reg_code").alias("coded_rows"),
        F.max("fiscal_year").alias("fiscal_year"),
    )
    figure_counts = financial.groupBy("report_id").agg(
        F.count("*").alias("figure_rows"), F.max("year").alias("figure_year")
    )
    joined = report_counts.join(figure_counts, "report_id", "full")
    return joined.fillna(0, ["report_rows", "coded_rows", "figure_rows"])
