"""Translate coded feed values into English using the analyst's glossary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinghouse.functions.values import all_not_null
from filinghouse.operators.joins import broadcast_if_small
from filinghouse.operators.sets import union_all
from filinghouse.sources.feeds import GENERAL, TAX

REPORT_CODED_COLUMNS = (
    "legal_form",
    "status",
    "consolidated",
    "audited",
    "report_category",
    "min_category",
    "audit_type",
    "audit_decision",
)
TAX_CODED_COLUMNS = ("entity_type", "sales_tax_reg", "emtak_field")


def translate(df: DataFrame, glossary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Translate coded values. Unmatched terms are left as is and counted in ``untranslated``."""
    terms = broadcast_if_small(glossary.select("source_term", "english_term"))
    translated = df.withColumn("untranslated", F.lit(0))
    for col_name in columns:
        is_unmatched = all_not_null(col_name) & F.col("english").isNull()
        translated = (
            translated.join(terms.toDF(col_name, "english"), col_name, "left")
            .withColumns(
                {
                    "untranslated": F.col("untranslated") + is_unmatched.cast("int"),
                    col_name: F.coalesce("english", col_name),
                }
            )
            .drop("english")
        )
    return translated.select(*df.columns, "untranslated")


def translate_reports(general: DataFrame, glossary: DataFrame) -> DataFrame:
    """Translate the coded report columns into English."""
    reports = general.select(
        "report_id", "reg_code", "fiscal_year", *REPORT_CODED_COLUMNS
    )
    return translate(reports, glossary, REPORT_CODED_COLUMNS)


def translate_taxes(tax: DataFrame, glossary: DataFrame) -> DataFrame:
    """Translate the coded tax columns into English, leaving entity names unchanged."""
    return translate(tax.drop("source_file"), glossary, TAX_CODED_COLUMNS)


def find_missing_terms(
    general: DataFrame, tax: DataFrame, glossary: DataFrame
) -> DataFrame:
    """Return the coded values missing from the glossary, with a row count for each.

    ``suggestion`` is the translation of a known term that differs only in case or padding.
    """
    sources = [(GENERAL, general, REPORT_CODED_COLUMNS), (TAX, tax, TAX_CODED_COLUMNS)]
    term_counts = union_all(
        df.unpivot([], list(columns), "column_name", "source_term")
        .filter(all_not_null("source_term"))
        .groupBy(F.lit(feed.name).alias("feed"), "column_name", "source_term")
        .agg(F.count("*").alias("row_count"))
        for feed, df, columns in sources
    )
    suggestions = glossary.groupBy(_normalize_term("source_term")).agg(
        F.min("english_term").alias("suggestion")
    )
    return (
        term_counts.join(glossary, "source_term", "left_anti")
        .select("*", _normalize_term("source_term"))
        .join(suggestions, "loose_term", "left")
        .select(*term_counts.columns, "suggestion")
    )


def _normalize_term(col_name: str) -> Column:
    return F.lower(F.trim(col_name)).alias("loose_term")
