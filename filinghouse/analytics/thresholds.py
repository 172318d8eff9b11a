"""Impact analysis of current and alternative audit limits."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from filinghouse import schemas
from filinghouse.analytics.filings import (
    aggregate_filings,
    get_filings_with_figures,
    get_filings_with_size,
    with_activity,
)
from filinghouse.functions.audit import CURRENT_LIMITS, AuditLimits, is_audited
from filinghouse.functions.dates import previous_year_value
from filinghouse.functions.values import (
    or_zero,
    divide_if_positive,
    all_not_null,
    integer_divide,
)
from filinghouse.operators.joins import broadcast_if_small
from filinghouse.operators.ordered import value_at, with_counts_below
from filinghouse.operators.sets import union_all
from filinghouse.sources.literals import literal_rows

# The year the limits were last set, and the price index value for that year.
BASE_YEAR = 2017
BASE_INDEX_POINTS = 1000

_BANDS_PER_LIMIT = 20
_SCENARIOS_PER_PASS = 100


def count_filings_over_limits(
    general: DataFrame,
    financial: DataFrame,
    tax: DataFrame,
    limits: AuditLimits = CURRENT_LIMITS,
) -> DataFrame:
    """Count filings above the audit limits by fiscal year and activity code."""
    is_over_limit = limits.over_either()
    return (
        with_activity(get_filings_with_size(general, financial), tax)
        .groupBy("fiscal_year", "emtak")
        .agg(
            F.count("*").alias("filings"),
            F.count_if(limits.over_revenue()).alias("over_revenue"),
            F.count_if(limits.over_assets()).alias("over_assets"),
            F.count_if(is_over_limit).alias("over_either"),
            F.count_if(is_over_limit & F.col("audited")).alias("over_and_audited"),
        )
        .withColumn("exposed_share", F.col("over_either") / F.col("filings"))
    )


def compare_scenarios(
    general: DataFrame, financial: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Count filings that would become subject to or exempt from audit, by scenario and year.

    Scenarios are configuration, so they are inlined as literals in batches of bounded size. Each
    filing is evaluated against the whole batch within its partition; only the counts are shuffled.
    """
    filings = get_filings_with_size(general, financial)
    scenario_rows = scenarios.select(*schemas.AUDIT_THRESHOLDS.names).toLocalIterator()
    batches = list(batched(scenario_rows, _SCENARIOS_PER_PASS)) or [()]
    return union_all(_count_by_scenario(filings, batch) for batch in batches)


def compute_inflation_creep(
    general: DataFrame,
    financial: DataFrame,
    tax: DataFrame,
    prices: DataFrame,
    limits: AuditLimits = CURRENT_LIMITS,
) -> DataFrame:
    """Count filings that exceed the fixed limits but not the inflation-indexed limits."""

    def adjust_for_inflation(limit: int | Column) -> Column:
        # Flooring is safe: an integer exceeds a value if and only if it exceeds that value's floor.
        scaled = F.lit(limit).cast("decimal(19, 0)") * F.col("index_points")
        return F.floor(scaled / BASE_INDEX_POINTS).cast(schemas.MONEY)

    yearly_limits = prices.select(
        F.col("price_year").alias("fiscal_year"),
        adjust_for_inflation(limits.revenue).alias("revenue_limit"),
        adjust_for_inflation(limits.assets).alias("assets_limit"),
    )
    over_fixed = limits.over_either()
    over_indexed = _limits_from_columns().over_either()
    return (
        with_activity(get_filings_with_size(general, financial), tax)
        .join(broadcast_if_small(yearly_limits), "fiscal_year")
        .groupBy("fiscal_year", "emtak")
        .agg(
            F.count("*").alias("filings"),
            F.count_if(over_fixed).alias("over_fixed"),
            F.count_if(over_indexed).alias("over_indexed"),
            F.count_if(over_fixed & ~over_indexed).alias("crept_in"),
        )
        .withColumn(
            "crept_share", divide_if_positive(F.col("crept_in"), F.col("over_fixed"))
        )
    )


def compute_capacity_neutral_limit(
    general: DataFrame, financial: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute the yearly revenue limit that caps required audits at the base year's count."""
    base_audits = aggregate_filings(
        general.filter((F.col("fiscal_year") == base_year) & is_audited())
    )
    capacity = F.lit(base_audits.count()).cast("long")
    histogram = (
        get_filings_with_figures(general, financial, "revenue")
        .filter(all_not_null("revenue"))
        .groupBy("fiscal_year", "revenue")
        .agg(F.count("*").alias("size"))
    )
    # Rank, by ascending revenue, of the last filing that must remain exempt from audit.
    last_exempt_rank = F.col("size_total") - capacity
    count_above_limit = F.when(F.col("size_below") >= last_exempt_rank, F.col("size"))
    return (
        with_counts_below(histogram, ["fiscal_year"], "revenue", ["size"])
        .groupBy("fiscal_year")
        .agg(
            capacity.alias("capacity"),
            F.sum("size").alias("filings"),
            value_at(last_exempt_rank, "revenue", "size").alias("revenue_limit"),
            or_zero(F.sum(count_above_limit)).alias("over_filings"),
        )
    )


def find_unaudited_over_limit(
    general: DataFrame, financial: DataFrame, limits: AuditLimits = CURRENT_LIMITS
) -> DataFrame:
    """Return unaudited filings above a limit, with the previous year's limit and audit status."""
    year_window = Window.partitionBy("reg_code").orderBy("fiscal_year")
    reason = (
        F.when(limits.over_revenue() & limits.over_assets(), "both")
        .when(limits.over_revenue(), "revenue")
        .when(limits.over_assets(), "assets")
    )
    return (
        get_filings_with_figures(general, financial, "revenue", "assets")
        .withColumns(
            {
                "reason": reason,
                "previous_over": previous_year_value(limits.over_either(), year_window),
                "previous_audited": previous_year_value("audited", year_window),
            }
        )
        .filter(all_not_null("reason") & ~F.col("audited"))
        .drop("audited")
    )


def compute_bunching(
    general: DataFrame, financial: DataFrame, limits: AuditLimits = CURRENT_LIMITS
) -> DataFrame:
    """Compute filing counts and audited share in bands of 5% of each limit, up to twice the limit.

    Band 20 starts at the limit. Out-of-range values are clamped to the first or last band.
    """
    measures = {"revenue": limits.revenue, "assets": limits.assets}

    def assign_band(measure: str, limit: Column) -> Column:
        clamped = F.least(F.greatest(measure, F.lit(0)), limit * 2)
        band = F.when(
            all_not_null(measure), integer_divide(clamped * _BANDS_PER_LIMIT, limit)
        )
        return F.struct(F.lit(measure).alias("measure"), band.alias("band"))

    bands = F.array(
        *(
            assign_band(name, F.lit(limit).cast("long"))
            for name, limit in measures.items()
        )
    )
    banded_filings = get_filings_with_size(general, financial).select(
        F.inline(bands), "audited"
    )
    all_bands = general.sparkSession.range(
        2 * _BANDS_PER_LIMIT + 1, numPartitions=1
    ).select(
        F.explode(F.lit(list(measures))).alias("measure"), F.col("id").alias("band")
    )
    return (
        union_all([banded_filings.filter(all_not_null("band")), all_bands])
        .groupBy("measure", F.col("band").cast("int").alias("band"))
        .agg(
            F.count("audited").alias("filings"),
            F.count_if("audited").alias("audited_filings"),
        )
        .withColumn(
            "audited_share",
            divide_if_positive(F.col("audited_filings"), F.col("filings")),
        )
    )


def _limits_from_columns() -> AuditLimits:
    return AuditLimits(F.col("revenue_limit"), F.col("assets_limit"))


def _count_by_scenario(filings: DataFrame, scenario_rows: Sequence[Row]) -> DataFrame:
    is_over_limit = _limits_from_columns().over_either()
    audited = F.col("audited")
    positive_revenue = F.when(F.col("revenue") > 0, F.col("revenue"))
    return (
        filings.select(
            "*", F.inline(literal_rows(scenario_rows, schemas.AUDIT_THRESHOLDS))
        )
        .groupBy("scenario", "fiscal_year")
        .agg(
            F.count("*").alias("filings"),
            F.count_if(is_over_limit).alias("over_filings"),
            F.count_if(audited & ~is_over_limit).alias("released"),
            F.count_if(is_over_limit & ~audited).alias("newly_bound"),
            (
                or_zero(F.sum(F.when(is_over_limit, positive_revenue)))
                / F.sum(positive_revenue)
            ).alias("revenue_covered"),
        )
    )
