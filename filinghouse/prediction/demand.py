"""Forecast annual audit demand from the first quarters of tax data.

The ``score_open_year`` model predicts an audit conditional on a report being filed. Many taxpayers
never file, so summing its probabilities overstates demand. This module trains on all taxpayers
and labels non-filers as unaudited.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.analytics.filings import aggregate_filings
from filinghouse.operators.latest import latest_per_key
from filinghouse.operators.sets import union_all
from filinghouse.prediction.audit_model import train, with_probability
from filinghouse.prediction.features import ENTITY_YEAR, early_measures, get_open_year
from filinghouse.scratch import cut_lineage
from filinghouse.steps import run_concurrently

log = logging.getLogger(__name__)

_RECENCY_ORDER = ("quarter", "entity_name", "entity_type", "emtak_field")


def expected_audits(tax: DataFrame, general: DataFrame) -> DataFrame:
    """Forecast the latest year's audit count per activity, alongside the prior year's count."""
    year, horizon = get_open_year(tax)
    return aggregate_by_activity(
        _forecast(_taxpayer_years(tax, general, horizon), year), general
    )


def aggregate_by_activity(scores: DataFrame, general: DataFrame) -> DataFrame:
    """Sum entity-level ``probability`` by ``emtak`` and year.

    ``spread`` is the standard deviation of the audit count, assuming correct probabilities and
    independent entities. It does not account for model error.
    """
    probability = F.col("probability")
    prior_filings = aggregate_filings(general).withColumn(
        "year", F.col("fiscal_year").cast("long") + 1
    )
    return (
        scores.select(*ENTITY_YEAR, "emtak", probability)
        .join(prior_filings, ENTITY_YEAR, "left")
        .groupBy("emtak", "year")
        .agg(
            F.count("*").alias("entities"),
            F.sum(probability).alias("expected_audits"),
            F.sqrt(F.sum(probability * (1 - probability))).alias("spread"),
            F.count_if("audited").alias("audits_year_before"),
        )
    )


def backtest(
    tax: DataFrame,
    general: DataFrame,
    test_years: Sequence[int] = (2021, 2022),
    horizon: int = 2,
) -> DataFrame:
    """Compare forecast and actual audits per activity for completed years, and log the totals."""
    examples = _taxpayer_years(
        tax.filter(F.col("year") <= max(test_years)), general, horizon
    )
    forecast_tasks = [partial(_forecast, examples, year) for year in test_years]
    comparison = cut_lineage(
        union_all(run_concurrently(tax.sparkSession, forecast_tasks))
        .groupBy(F.col("year").alias("test_year"), "emtak")
        .agg(
            F.count("*").alias("entities"),
            F.count_if("audited").alias("actual_audits"),
            F.sum("probability").alias("expected_audits"),
        )
    )
    totals = comparison.groupBy("test_year").sum("actual_audits", "expected_audits")
    for year, actual, expected in sorted(totals.collect()):
        log.info(
            "%d had %d audits; the forecast was off by %+.0f",
            year,
            actual,
            expected - actual,
        )
    return comparison


def _taxpayer_years(tax: DataFrame, general: DataFrame, horizon: int) -> DataFrame:
    """Return each entity-year's measures and activity as of ``horizon``, with its audit label."""
    activities = latest_per_key(
        tax.filter(F.col("quarter") <= horizon), ENTITY_YEAR, _RECENCY_ORDER
    )
    labels = aggregate_filings(general).withColumnRenamed("fiscal_year", "year")
    return cut_lineage(
        early_measures(tax, [horizon])
        .join(
            activities.select(*ENTITY_YEAR, F.col("emtak_field").alias("emtak")),
            ENTITY_YEAR,
        )
        .join(labels, ENTITY_YEAR, "left")
        .fillna({"audited": False})
    )


def _forecast(examples: DataFrame, year: int) -> DataFrame:
    return with_probability(
        examples.filter(F.col("year") == year), train(examples, year)
    )
