"""Stateful aggregations over streams of staged rows.

Reports are corrected years later and old quarters arrive late, so no watermarks are used and
state never expires. Every aggregate is a sum, count or maximum, so results are independent of
arrival order, state per key has a fixed size, and each update contains the key's full value.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinghouse.functions.audit import (
    CURRENT_LIMITS,
    FILING_DEADLINE_DAYS,
    AuditLimits,
    is_audited,
)
from filinghouse.functions.values import or_zero, all_not_null
from filinghouse.operators.pivot import max_per_label
from filinghouse.operators.sets import union_all
from filinghouse.plans.models import (
    REPORT_RECENCY_ORDER,
    TAX_RECENCY_ORDER,
    rename_tax_attributes,
)
from filinghouse.prediction.features import LAST_EARLY_QUARTER
from filinghouse.schemas import MEASURE_LABELS

SUBMISSION_KEY = ("report_id", "submission_date")

_QUARTERS = (1, 2, 3, 4)
_KEY_MEASURES = ("revenue", "profit_loss", "equity", "assets")


def get_latest_entities(general: DataFrame, tax: DataFrame) -> DataFrame:
    """Return each entity's attributes from its latest report and tax quarter, by event time."""
    combined_df = union_all(
        [
            general.select("reg_code", F.struct(*REPORT_RECENCY_ORDER).alias("report")),
            rename_tax_attributes(tax).select(
                "reg_code", F.struct(*TAX_RECENCY_ORDER).alias("tax")
            ),
        ]
    )
    return (
        combined_df.filter(all_not_null("reg_code"))
        .groupBy("reg_code")
        .agg(F.max("report").alias("report"), F.max("tax").alias("tax"))
        .select(
            "reg_code",
            "report.legal_form",
            "report.status",
            F.col("report.submission_date").alias("last_submission"),
            "tax.name",
            "tax.type",
            "tax.emtak",
            F.col("tax.year").alias("tax_year"),
            F.col("tax.quarter").alias("tax_quarter"),
        )
    )


def match_reports(general: DataFrame, financial: DataFrame) -> DataFrame:
    """Return the key measures for reports present in both streams.

    A stream-stream join would buffer every row and fan out on duplicates. Aggregating the union
    keeps a single state row per report, which is emitted once both sides have arrived.
    """
    combined_df = union_all(
        [
            general.filter(all_not_null("reg_code")).select(
                "report_id", is_audited().alias("audited")
            ),
            financial.select("report_id", "element_eng", "element_value"),
        ]
    )
    labels = {measure: MEASURE_LABELS[measure] for measure in _KEY_MEASURES}
    return (
        combined_df.filter(all_not_null("report_id"))
        .groupBy(F.col("report_id").alias("fy_report_id"))
        .agg(
            F.count("audited").alias("report_rows"),
            F.count_if(F.col("audited").isNull()).alias("figure_rows"),
            F.bool_or("audited").alias("audited"),
            *max_per_label("element_eng", "element_value", labels),
        )
        .filter((F.col("report_rows") > 0) & (F.col("figure_rows") > 0))
    )


def aggregate_submissions(
    general: DataFrame, deadline_days: int = FILING_DEADLINE_DAYS
) -> DataFrame:
    """Aggregate by report and submission date, flagging whether any row was audited or filed late."""
    is_late = F.datediff("submission_date", "period_end") > deadline_days
    return (
        general.filter(all_not_null(*SUBMISSION_KEY))
        .groupBy(*SUBMISSION_KEY)
        .agg(F.bool_or(is_audited()).alias("audited"), F.bool_or(is_late).alias("late"))
    )


def count_monthly_submissions(submissions_df: DataFrame) -> DataFrame:
    """Count total, audited and late submissions per month from ``aggregate_submissions`` output."""
    return submissions_df.groupBy(submission_month_start()).agg(
        F.count("*").alias("submissions"),
        F.count_if("audited").alias("audited_submissions"),
        F.count_if("late").alias("late_submissions"),
    )


def submission_month_start() -> Column:
    """Return the first day of the submission month."""
    return F.trunc("submission_date", "month").alias("month_start")


def compute_revenue_alerts(
    tax: DataFrame, limits: AuditLimits = CURRENT_LIMITS
) -> DataFrame:
    """Find the first quarter in which each entity's year-to-date revenue exceeds the threshold.

    A negative correction can retract an alert, leaving ``alert_quarter`` null. Entity-years whose
    positive revenue total is within the threshold can never have had an alert and are excluded.
    """
    revenue = F.col("revenue")

    def sum_revenue_if(condition: Column) -> Column:
        return or_zero(F.sum(F.when(condition, revenue)))

    yearly_df = (
        tax.filter(all_not_null("reg_code"))
        .groupBy("reg_code", "year")
        .agg(
            sum_revenue_if(revenue > 0).alias("gross"),
            *(sum_revenue_if(F.col("quarter") == q).alias(f"q{q}") for q in _QUARTERS),
        )
    )
    ytd_by_quarter = dict(
        zip(_QUARTERS, accumulate(F.col(f"q{q}") for q in _QUARTERS), strict=True)
    )
    alert_quarter = F.coalesce(
        *(F.when(ytd > limits.revenue, q) for q, ytd in ytd_by_quarter.items())
    )
    revenue_at_alert = F.coalesce(
        *(F.when(ytd > limits.revenue, ytd) for ytd in ytd_by_quarter.values())
    )
    return yearly_df.filter(F.col("gross") > limits.revenue).select(
        "reg_code",
        "year",
        alert_quarter.alias("alert_quarter"),
        revenue_at_alert.alias("revenue_at_alert"),
        ytd_by_quarter[_QUARTERS[-1]].alias("year_revenue"),
        (alert_quarter <= LAST_EARLY_QUARTER).alias("early"),
    )
