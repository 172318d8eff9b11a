"""Audited entity counts and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinghouse.analytics.filings import FILING_KEYS, aggregate_filings, with_activity
from filinghouse.functions.audit import is_audited
from filinghouse.functions.dates import previous_year_value
from filinghouse.functions.values import all_not_null
from filinghouse.operators.latest import latest_per_key
from filinghouse.plans.models import latest_reports

# Range of fiscal years with complete filing data.
FIRST_YEAR, LAST_YEAR = 2016, 2023


def audit_trend(
    general: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Count filing and audited entities per fiscal year, with year-over-year changes."""
    yearly_counts = (
        aggregate_filings(
            general.filter(F.col("fiscal_year").between(first_year, last_year))
        )
        .groupBy("fiscal_year")
        .agg(
            F.count("*").alias("filing_entities"),
            F.count_if("audited").alias("audited_entities"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per year.
    year_window = Window.orderBy("fiscal_year")
    audited_count = F.col("audited_entities")
    share = F.col("audited_share")
    return yearly_counts.withColumn(
        "audited_share", audited_count / F.col("filing_entities")
    ).withColumns(
        {
            "audited_change": audited_count
            - previous_year_value(audited_count, year_window),
            "share_change": share - previous_year_value(share, year_window),
        }
    )


def count_status_transitions(
    general: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Count entities by previous-year and current-year status: audited, unaudited or absent."""
    year = F.col("fiscal_year")
    offset = F.col("shift")
    # Explode each report into its own year and the next, so one aggregation pairs adjacent years.
    transitions = (
        general.filter(
            all_not_null("reg_code") & year.between(first_year - 1, last_year)
        )
        .withColumn("shift", F.explode(F.lit([0, 1])))
        .withColumn("fiscal_year", year + offset)
        .filter(year.between(first_year, last_year))
        .groupBy(*FILING_KEYS)
        .agg(
            _audit_status(F.bool_or(F.when(offset == 1, is_audited()))).alias(
                "previous_state"
            ),
            _audit_status(F.bool_or(F.when(offset == 0, is_audited()))).alias(
                "current_state"
            ),
        )
    )
    prev_state_window = Window.partitionBy(year, "previous_state")
    return (
        transitions.groupBy(year, "previous_state", "current_state")
        .agg(F.count("*").alias("entities"))
        .withColumn(
            "share", F.col("entities") / F.sum("entities").over(prev_state_window)
        )
    )


def compute_first_audit_cohorts(general: DataFrame) -> DataFrame:
    """Group entities into cohorts by first audited year and compute yearly audit retention."""
    year = F.col("fiscal_year")
    audited_count = F.col("audited_entities")
    first_audit_year = F.min(F.when(F.col("audited"), year)).over(
        Window.partitionBy("reg_code")
    )
    cohort_counts = (
        aggregate_filings(general)
        .withColumn("cohort_year", first_audit_year)
        .filter(year >= F.col("cohort_year"))
        .groupBy("cohort_year", year)
        .agg(
            F.count("*").alias("filing_entities"),
            F.count_if("audited").alias("audited_entities"),
        )
    )
    # Every member is audited in the cohort year, so the maximum count equals the cohort size.
    cohort_size = F.max(audited_count).over(Window.partitionBy("cohort_year"))
    return cohort_counts.select(
        "cohort_year",
        year,
        cohort_size.alias("cohort_size"),
        "filing_entities",
        audited_count,
        (audited_count / cohort_size).alias("retention"),
    )


def count_audit_opinions(general: DataFrame) -> DataFrame:
    """Count audited reports by audit type and decision, using each filing's latest report."""
    order_cols = (
        "submission_date",
        "report_id",
        "audited",
        "audit_type",
        "audit_decision",
    )
    year_total = F.sum("reports").over(Window.partitionBy("fiscal_year"))
    return (
        latest_per_key(
            general.filter(all_not_null(*FILING_KEYS)), FILING_KEYS, order_cols
        )
        .filter(is_audited())
        .groupBy("fiscal_year", "audit_type", "audit_decision")
        .agg(F.count("*").alias("reports"))
        .withColumn("share_of_year", F.col("reports") / year_total)
    )


def build_overview_cube(general: DataFrame, tax: DataFrame) -> DataFrame:
    """Build a cube of filing and distinct entity counts by year, legal form and activity.

    An entity has one legal form, one activity and at most one filing per year. Distinct entities
    therefore equal the number of filings within a year, and of first filings across years. This
    gives exact distinct counts from plain sums, so the cube only expands pre-aggregated rows.
    """
    dimensions = ("fiscal_year", "legal_form", "emtak")
    year = F.col("fiscal_year")
    entity_window = Window.partitionBy("reg_code")
    flagged_filings = aggregate_filings(general).withColumns(
        {
            "is_first": year == F.min(year).over(entity_window),
            "is_first_audit": year
            == F.min(F.when(F.col("audited"), year)).over(entity_window),
        }
    )
    base_counts = (
        with_activity(flagged_filings, tax)
        .join(latest_reports(general).select("reg_code", "legal_form"), "reg_code")
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("all"),
            *(
                F.count_if(flag).alias(flag)
                for flag in ("audited", "is_first", "is_first_audit")
            ),
        )
    )

    def count_entities(per_year_col: str, all_years_col: str) -> Column:
        return F.when(F.grouping(year) == 0, F.sum(per_year_col)).otherwise(
            F.sum(all_years_col)
        )

    cube = base_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("all").alias("filings"),
        F.sum("audited").alias("audited_filings"),
        count_entities("all", "is_first").alias("entities"),
        count_entities("audited", "is_first_audit").alias("audited_entities"),
    )
    return cube.select("grouping_level", *cube.drop("grouping_level").columns)


def _audit_status(audited: Column) -> Column:
    return F.when(audited, "audited").when(~audited, "unaudited").otherwise("absent")
