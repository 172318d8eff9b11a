"""Filing timeliness metrics and missing report detection."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinghouse.analytics.audits import FIRST_YEAR, LAST_YEAR
from filinghouse.analytics.filings import FILING_KEYS, aggregate_filings
from filinghouse.functions.audit import FILING_DEADLINE_DAYS, is_audited
from filinghouse.functions.dates import count_quarters
from filinghouse.functions.values import or_zero, all_not_null
from filinghouse.plans.calendar import FIRST_DAY, date_dim, is_weekend

# The register's submission data is known to be complete through this date.
LATEST_CUTOFF = date(2024, 7, 31)


def compute_filing_delays(
    general: DataFrame, deadline_days: int = FILING_DEADLINE_DAYS
) -> DataFrame:
    """Summarize days from period end to first submission by fiscal year and audit status.

    Percentiles are exact, computed from a histogram with one row per distinct delay.
    """
    group_keys = ("fiscal_year", "audited")
    delay = F.col("delay")
    filing_count = F.col("count")
    histogram = (
        general.filter(all_not_null(*FILING_KEYS))
        .groupBy(*FILING_KEYS)
        .agg(
            F.bool_or(is_audited()).alias("audited"),
            F.min(F.datediff("submission_date", "period_end")).alias("delay"),
        )
        .groupBy(*group_keys, delay)
        .count()
    )
    dated_count = F.when(delay.isNotNull(), filing_count)
    window = Window.partitionBy(*group_keys)
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum(dated_count).over(window.orderBy(delay)),
            "total": F.sum(dated_count).over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("total") * percent, delay))

    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum(filing_count).alias("filings"),
        or_zero(F.sum(dated_count)).alias("dated_filings"),
        (F.sum(delay * filing_count) / F.sum(dated_count)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        or_zero(F.sum(F.when(delay > deadline_days, filing_count))).alias(
            "late_filings"
        ),
    )


def compute_daily_backlog(
    general: DataFrame, deadline_days: int = FILING_DEADLINE_DAYS
) -> DataFrame:
    """Count pending, overdue and submitted audited reports for each calendar day.

    To avoid exploding cases into daily rows, each case emits +1 on the day it opens and -1 on the
    day after it closes. A running sum over the fixed-size date dimension gives the backlog.
    """
    period_end = F.col("period_end")
    closed_on = F.col("closed_on")
    cases = (
        general.filter(
            is_audited() & all_not_null("reg_code", "period_end", "submission_date")
        )
        .groupBy("reg_code", period_end)
        .agg(F.min("submission_date").alias("closed_on"))
        .filter((closed_on > period_end) & (closed_on >= FIRST_DAY))
    )

    def build_event(
        day: Column, pending: int = 0, overdue: Column | int = 0, closing: int = 0
    ) -> Column:
        deltas = {"awaited": pending, "overdue": overdue, "closing": closing}
        event_date = F.greatest(day, F.lit(FIRST_DAY)).alias("full_date")
        return F.struct(
            event_date, *(F.lit(delta).alias(name) for name, delta in deltas.items())
        )

    late_flag = (F.datediff(closed_on, period_end) > deadline_days).cast("int")
    events = F.array(
        build_event(F.date_add(period_end, 1), pending=1),
        build_event(F.date_add(period_end, deadline_days + 1), overdue=late_flag),
        build_event(closed_on, closing=1),
        build_event(F.date_add(closed_on, 1), pending=-1, overdue=-late_flag),
    )
    daily_deltas = (
        cases.select(F.inline(events))
        .groupBy("full_date")
        .agg(*(F.sum(name).alias(name) for name in ("awaited", "overdue", "closing")))
    )
    running_window = Window.orderBy("full_date")
    return (
        date_dim(general.sparkSession)
        .join(daily_deltas, "full_date", "left")
        .select(
            "full_date",
            F.sum("awaited").over(running_window).alias("open_cases"),
            or_zero("closing").alias("closed_cases"),
            F.sum("overdue").over(running_window).alias("overdue_cases"),
        )
        .filter(F.col("open_cases") > 0)
    )


def count_weekly_submissions(general: DataFrame) -> DataFrame:
    """Count submissions per ISO week, including weekend totals and the busiest day.

    Reports are deduplicated per submission date, and implausible dates are not filtered out.
    Ties for the busiest day resolve to the latest date.
    """
    day = F.col("submission_date")
    submission_count = F.col("sent")
    daily_counts = (
        general.filter(all_not_null("report_id", "submission_date"))
        .groupBy("report_id", day)
        .agg(F.bool_or(is_audited()).alias("audited"))
        .groupBy(day)
        .agg(F.count("*").alias("sent"), F.count_if("audited").alias("audited"))
    )
    return daily_counts.groupBy(
        F.date_sub(day, F.weekday(day)).alias("week_start"),
        F.extract(F.lit("YEAROFWEEK"), day).alias("iso_year"),
        F.weekofyear(day).alias("week"),
    ).agg(
        F.sum(submission_count).alias("submissions"),
        F.sum("audited").alias("audited_submissions"),
        or_zero(F.sum(F.when(is_weekend(day), submission_count))).alias(
            "weekend_submissions"
        ),
        F.max_by(day, F.struct(submission_count, day)).alias("busiest_date"),
        F.max(submission_count).alias("busiest_date_submissions"),
    )


def estimate_final_filings(
    general: DataFrame,
    cutoff: date = LATEST_CUTOFF,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Estimate final filing counts by year and audit status from submissions up to a cutoff.

    Uses the chain-ladder method. A filing's age is the number of months from December of its
    fiscal year to its first submission. Age-to-age development factors come from the years
    observed at both ages, and each year's count is multiplied by its remaining factors.
    """
    year = F.col("fiscal_year")
    age = F.col("age")
    months_observed = F.col("months_observed")

    def age_in_months(day: Column) -> Column:
        return F.greatest(12 * (F.year(day) - year - 1) + F.month(day), F.lit(0))

    in_scope = year.between(first_year, last_year) & (
        F.col("submission_date") <= F.lit(cutoff)
    )
    counts_by_age = (
        general.filter(all_not_null("reg_code") & in_scope)
        .groupBy(*FILING_KEYS)
        .agg(
            F.bool_or(is_audited()).alias("audited"),
            F.min("submission_date").alias("first_sent"),
        )
        .groupBy(year, "audited", age_in_months(F.col("first_sent")).alias("age"))
        .agg(F.count("*").alias("filed"))
        .withColumn("months_observed", age_in_months(F.lit(cutoff)))
    )

    # The remaining data is small: at most one row per year, audit status, age and step.
    def cumulative_filings(max_age: Column) -> Column:
        return F.sum(F.when(age <= max_age, F.col("filed")))

    step = F.col("step")
    development_factors = (
        counts_by_age.withColumn(
            "step", F.explode(F.sequence(F.lit(0), months_observed))
        )
        .filter(step < months_observed)
        .groupBy("audited", step)
        .agg((cumulative_filings(step + 1) / cumulative_filings(step)).alias("growth"))
    )
    yearly_counts = counts_by_age.groupBy(year, "audited", months_observed).agg(
        F.sum("filed").alias("filed")
    )
    cumulative_factor = F.coalesce(
        F.product(F.when(step >= months_observed, F.col("growth"))), F.lit(1.0)
    )
    return (
        yearly_counts.join(development_factors, "audited", "left")
        .groupBy(*yearly_counts.columns)
        .agg(
            (F.col("filed") * cumulative_factor).alias("expected_final"),
            (1 / cumulative_factor).alias("completeness"),
        )
    )


def find_missing_reports(
    general: DataFrame, tax: DataFrame, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return the completed years in which an entity paid tax but has no report."""
    year = F.col("year")
    tax_activity = (
        tax.filter(all_not_null("reg_code") & (year <= last_year))
        .groupBy("reg_code", year)
        .agg(
            count_quarters(F.col("quarter")).alias("quarters_seen"),
            F.sum("revenue").alias("revenue"),
        )
    )
    filings = (
        aggregate_filings(general)
        .withColumnRenamed("fiscal_year", "year")
        .filter(year <= last_year)
    )
    filing = F.when(all_not_null("audited"), F.struct(year, "audited"))
    last_filing = F.max(filing).over(Window.partitionBy("reg_code").orderBy(year))
    return (
        tax_activity.join(filings, ["reg_code", "year"], "full")
        .withColumn("last_filing", last_filing)
        .filter(F.col("audited").isNull())
        .select(
            *tax_activity.columns,
            F.col("last_filing.year").alias("last_filed_year"),
            F.col("last_filing.audited").alias("last_was_audited"),
        )
    )
