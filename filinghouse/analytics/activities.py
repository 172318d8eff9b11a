"""Audit and revenue metrics by field of activity. Null activities form a separate group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinghouse.analytics.audits import FIRST_YEAR, LAST_YEAR
from filinghouse.analytics.filings import (
    aggregate_filings,
    get_filings_with_figures,
    with_activity,
)
from filinghouse.functions.audit import is_audited
from filinghouse.functions.dates import previous_year_value, quarter_start
from filinghouse.functions.values import divide_if_positive, all_not_null
from filinghouse.operators.joins import join_group_aggregates
from filinghouse.operators.ordered import exact_median, with_counts_below
from filinghouse.operators.sets import union_all
from filinghouse.plans.models import TAX_RECENCY_ORDER, rename_tax_attributes
from filinghouse.scratch import cut_lineage

_GROUP_KEYS = ("emtak", "fiscal_year")


def rank_by_audit_share_growth(
    general: DataFrame,
    tax: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return each activity's yearly audited share, ranked by growth from first to last year."""
    year = F.col("fiscal_year")
    change = F.col("period_change")
    shares = _compute_audited_shares(
        general.filter(year.between(first_year, last_year)), tax
    )

    def value_in_year(target_year: int, col_name: str) -> Column:
        return F.max(F.when(year == target_year, F.col(col_name))).over(
            Window.partitionBy("emtak")
        )

    # Round to nine decimals so that floating-point error does not break ties.
    rank_window = Window.partitionBy(year).orderBy(F.round(change, 9).desc_nulls_last())
    return (
        shares.withColumn(
            "period_change",
            value_in_year(last_year, "audited_share")
            - value_in_year(first_year, "audited_share"),
        )
        .withColumn(
            "impact_rank", F.when(change.isNotNull(), F.rank().over(rank_window))
        )
        .withColumn("impact_rank", value_in_year(last_year, "impact_rank"))
    )


def decompose_audit_share_change(
    general: DataFrame,
    tax: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Decompose the change in overall audited share between two years by activity.

    ``rate_effect`` comes from the change in the activity's audited share, and ``mix_effect``
    from the change in its share of all filings. Summed over all activities, they equal the total
    change (Kitagawa, 1955). An activity missing from either year has only a mix effect.
    """
    year = F.col("fiscal_year")

    def value_in_year(target_year: int, col_name: str) -> Column:
        return F.max(F.when(year == target_year, F.col(col_name)))

    activities = (
        _compute_audited_shares(general.filter(year.isin(first_year, last_year)), tax)
        .groupBy("emtak")
        .agg(
            value_in_year(first_year, "filings").alias("first_filings"),
            value_in_year(last_year, "filings").alias("last_filings"),
            value_in_year(first_year, "audited_share").alias("first_share"),
            value_in_year(last_year, "audited_share").alias("last_share"),
        )
        .fillna(0, ["first_filings", "last_filings"])
        .transform(cut_lineage)
    )
    old_weight, new_weight = (
        divide_if_positive(F.col(count_col), activities.agg(F.sum(count_col)).scalar())
        for count_col in ("first_filings", "last_filings")
    )
    old_share = F.coalesce("first_share", "last_share")
    new_share = F.coalesce("last_share", "first_share")
    return activities.withColumns(
        {
            "rate_effect": (new_share - old_share) * (old_weight + new_weight) / 2,
            "mix_effect": (new_weight - old_weight) * (old_share + new_share) / 2,
        }
    )


def get_activity_at_period_end(general: DataFrame, tax: DataFrame) -> DataFrame:
    """Return each entity's activity as of each reporting period end, and its latest activity.

    The as-of join unions period ends and quarters, each aggregated by entity and day, then
    forward-fills the latest quarter. This avoids joining every period to every quarter.
    """
    periods = (
        general.filter(all_not_null("reg_code", "period_end"))
        .groupBy("reg_code", F.col("period_end").alias("day"))
        .agg(F.bool_or(is_audited()).alias("audited"))
    )
    quarters = (
        rename_tax_attributes(tax.filter(all_not_null("reg_code")))
        .groupBy("reg_code", quarter_start().alias("day"))
        .agg(
            F.max(F.struct(*TAX_RECENCY_ORDER))
            .dropFields("name", "type")
            .alias("known")
        )
    )
    running_window = Window.partitionBy("reg_code").orderBy("day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    as_of, latest = F.col("then"), F.col("now")
    return (
        union_all([periods, quarters])
        .withColumns(
            {
                "then": F.max("known").over(running_window),
                "now": F.max("known").over(full_window),
            }
        )
        .filter(all_not_null("audited"))
        .select(
            "reg_code",
            F.col("day").alias("period_end"),
            "audited",
            as_of["year"].alias("tax_year"),
            as_of["quarter"].alias("tax_quarter"),
            as_of["emtak"].alias("emtak_then"),
            latest["emtak"].alias("emtak_now"),
            F.when(
                as_of.isNotNull(), ~as_of["emtak"].eqNullSafe(latest["emtak"])
            ).alias("changed"),
        )
    )


def financial_summary(
    general: DataFrame, financial: DataFrame, tax: DataFrame
) -> DataFrame:
    """Compute total and exact median revenue and continuing-entity growth per activity and year.

    A continuing entity is one that had positive revenue in the previous year.
    """
    revenue = F.col("revenue")
    prev_revenue = F.col("previous")
    year_window = Window.partitionBy("reg_code").orderBy("fiscal_year")
    revenue_filings = (
        get_filings_with_figures(general, financial, "revenue")
        .filter(all_not_null("revenue"))
        .withColumn(
            "previous", previous_year_value(F.when(revenue > 0, revenue), year_window)
        )
    )
    histogram = (
        with_activity(revenue_filings, tax)
        .groupBy(*_GROUP_KEYS, revenue)
        .agg(
            F.count("*").alias("size"),
            F.count(prev_revenue).alias("continuing"),
            F.sum(prev_revenue).alias("previous"),
        )
    )
    return (
        with_counts_below(histogram, _GROUP_KEYS, "revenue", ["size"])
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("size").alias("filings"),
            F.sum(revenue * F.col("size")).alias("total_revenue"),
            exact_median("revenue", "size").alias("median_revenue"),
            F.sum("continuing").alias("continuing"),
            (F.sum(revenue * F.col("continuing")) / F.sum(prev_revenue) - 1).alias(
                "growth"
            ),
        )
    )


def largest_entities(
    general: DataFrame, financial: DataFrame, tax: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top N entities by revenue per activity and year, with their revenue share.

    Spark applies the per-group limit within each task before the shuffle.
    """
    revenue = F.col("revenue")
    revenue_filings = get_filings_with_figures(general, financial, "revenue").filter(
        revenue > 0
    )
    revenue_filings = cut_lineage(with_activity(revenue_filings, tax))
    totals = revenue_filings.groupBy(*_GROUP_KEYS).agg(F.sum(revenue).alias("total"))
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(revenue.desc(), "reg_code")
    )
    top_entities = revenue_filings.withColumn("place", rank).filter(
        F.col("place") <= top_n
    )
    share = (revenue / F.col("total")).alias("revenue_share")
    return join_group_aggregates(top_entities, totals, _GROUP_KEYS).select(
        *_GROUP_KEYS, "place", "reg_code", "name", revenue, "audited", share
    )


def _compute_audited_shares(general: DataFrame, tax: DataFrame) -> DataFrame:
    return (
        with_activity(aggregate_filings(general), tax)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("filings"),
            F.count_if("audited").alias("audited_filings"),
        )
        .withColumn("audited_share", F.col("audited_filings") / F.col("filings"))
    )
