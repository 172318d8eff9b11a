"""Entity attributes, history and summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filinghouse.functions.audit import is_audited
from filinghouse.functions.dates import count_quarters, quarter_start
from filinghouse.functions.values import all_not_null
from filinghouse.operators.latest import latest_per_key
from filinghouse.plans.models import (
    ENTITY_ATTRIBUTES,
    latest_attributes,
    rename_tax_attributes,
)


def get_entities_with_activity(general: DataFrame, tax: DataFrame) -> DataFrame:
    """Return entities with a known latest activity. ``described`` flags data from both feeds."""
    return (
        latest_attributes(general, tax)
        .filter(all_not_null("emtak"))
        .select(
            "reg_code",
            *ENTITY_ATTRIBUTES,
            all_not_null("name", "legal_form").alias("described"),
        )
    )


def build_attribute_history(tax: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each entity's name, type and activity.

    ``valid_to`` is exclusive, and null for the current version. Gaps do not close a version.
    """
    attributes = ("name", "type", "emtak")
    valid_tax = rename_tax_attributes(tax.filter(all_not_null("reg_code")))
    quarters = latest_per_key(valid_tax, ["reg_code", "year", "quarter"], attributes)

    entity_window = Window.partitionBy("reg_code")
    quarter_window = entity_window.orderBy("year", "quarter")
    values = F.struct(*attributes)
    position = F.col("position")
    version_starts = quarters.withColumns(
        {
            "is_start": ~values.eqNullSafe(F.lag(values).over(quarter_window)),
            "position": F.row_number().over(quarter_window),
            "past_last": F.count("*").over(entity_window) + 1,
        }
    ).filter("is_start")
    return version_starts.select(
        "reg_code",
        F.row_number().over(quarter_window).alias("version_no"),
        *attributes,
        quarter_start().alias("valid_from"),
        F.lead(quarter_start()).over(quarter_window).alias("valid_to"),
        (
            F.coalesce(F.lead(position).over(quarter_window), "past_last") - position
        ).alias("quarters_seen"),
    )


def build_entity_overview(general: DataFrame, tax: DataFrame) -> DataFrame:
    """Summarize each entity's feed coverage, filing and audit history, and taxes paid."""
    coverage = (
        F.when(F.col("tax_quarters").isNull(), "reports_only")
        .when(F.col("filed_years").isNull(), "tax_only")
        .otherwise("both")
    )
    joined = _aggregate_filing_history(general).join(
        _aggregate_tax_history(tax), "reg_code", "full"
    )
    return joined.select(
        "reg_code", coverage.alias("coverage"), *joined.columns[1:]
    ).fillna(0, ["filed_years", "audited_years", "longest_audit_run", "tax_quarters"])


def _aggregate_filing_history(general: DataFrame) -> DataFrame:
    year = F.col("fiscal_year")
    audit_year = F.col("audit_year")
    entity_years = (
        general.filter(all_not_null("reg_code"))
        .groupBy("reg_code", year)
        .agg(F.max(F.when(is_audited(), year)).cast("long").alias("audit_year"))
    )
    year_window = Window.partitionBy("reg_code").orderBy(year)
    is_run_start = ~F.lag(audit_year).over(year_window).eqNullSafe(audit_year - 1)
    return (
        entity_years.withColumn("run_start", F.when(is_run_start, audit_year))
        .withColumn("run_length", audit_year - F.max("run_start").over(year_window) + 1)
        .groupBy("reg_code")
        .agg(
            F.count(year).alias("filed_years"),
            F.min(year).alias("first_fiscal_year"),
            F.max(year).alias("last_fiscal_year"),
            F.count(audit_year).alias("audited_years"),
            F.max("run_length").alias("longest_audit_run"),
        )
    )


def _aggregate_tax_history(tax: DataFrame) -> DataFrame:
    yearly_totals = (
        tax.filter(all_not_null("reg_code"))
        .groupBy("reg_code", "year")
        .agg(
            count_quarters(F.col("quarter")).alias("tax_quarters"),
            F.sum("state_taxes").alias("state_taxes"),
            F.sum("employee_taxes").alias("labour_taxes"),
        )
    )
    return yearly_totals.groupBy("reg_code").agg(
        *(F.sum(c).alias(c) for c in yearly_totals.columns[2:])
    )
