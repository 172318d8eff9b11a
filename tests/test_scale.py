"""Query plan properties that the jobs rely on for large tables and skewed keys."""

import re

import pytest
from pyspark.sql import functions as F

from filinghouse.analytics import activities, audits, filings, reports
from filinghouse.ingest.parsing import delivered_rows, refused_lines
from filinghouse.ingest.staging import grouped_by_file
from filinghouse.operators.joins import lookup_join
from filinghouse.operators.ordered import with_counts_below
from filinghouse.plans import models
from filinghouse.sources.dataset import Dataset
from filinghouse.sources.feeds import FEEDS
from tests.support import get_executed_plan

NUM_ROWS = 120_000


@pytest.fixture
def data(spark, small_data):
    return Dataset(spark, small_data)


@pytest.fixture
def as_if_large(settings):
    """Lower Spark's size thresholds so that small tables are planned like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    df = spark.range(NUM_ROWS, numPartitions=16)
    return df.selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS key", "md5(string(id)) AS text"
    )


def max_partition_fraction(df):
    pandas_df = df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(pandas_df) == NUM_ROWS
    return pandas_df.task.value_counts(normalize=True).max()


def test_lookup_join_spreads_hot_key_across_partitions(as_if_large, skewed):
    key_counts_df = skewed.groupBy("key").count()
    assert max_partition_fraction(skewed.join(key_counts_df, "key")) > 1 / 3
    assert (
        max_partition_fraction(lookup_join(skewed, key_counts_df, "key", "inner")) < 0.1
    )


def test_large_file_is_split_across_write_tasks(as_if_large, skewed):
    assert max_partition_fraction(grouped_by_file(skewed, "key")) < 0.1


def test_single_group_with_narrow_value_range_is_ranked_in_parallel(spark, as_if_large):
    values_df = spark.range(10**9, 10**9 + NUM_ROWS).selectExpr(
        "'one group' AS key", "id", "1 AS size"
    )
    ranked_df = with_counts_below(values_df, ["key"], "id", ["size"])
    assert max_partition_fraction(ranked_df) < 0.2


def test_analyses_do_not_force_broadcast_of_large_tables(as_if_large, data):
    analyses = [
        reports.browse_table,
        activities.financial_summary,
        activities.largest_entities,
    ]
    for analysis in analyses:
        assert "Broadcast" not in get_executed_plan(
            analysis(data.general, data.financial, data.tax)
        )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
@pytest.mark.parametrize("parse", [delivered_rows, refused_lines])
def test_parsing_splits_each_line_once_without_shuffle(data, feed, parse):
    plan = get_executed_plan(parse(data.feed_lines, feed))
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan


def test_latest_rows_and_pivots_partially_aggregate_before_single_shuffle(data):
    for df in (
        models.latest_tax_rows(data.tax),
        filings.select_key_figures(data.financial, "assets"),
    ):
        _, before_shuffle = get_executed_plan(df).split("Exchange")
        assert "partial_max" in before_shuffle


def test_scans_use_predicate_pushdown_and_column_pruning(data, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(audits.audit_trend(data.general))
    assert (
        "GreaterThanOrEqual(fiscal_year,2016)"
        in re.search(r"PushedFilters: .*", plan)[0]
    )
    assert "ReadSchema: struct<reg_code:string,fiscal_year:int,audited:string>" in plan
    revenue_df = filings.select_key_figures(data.financial, "revenue")
    assert "EqualTo(element_eng,Revenue)" in get_executed_plan(revenue_df)
