"""Compare every query that has a plain SQL equivalent against that statement on DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from filinghouse.catalogue import QUERIES
from filinghouse.plans import models, queries
from filinghouse.plans.calendar import date_dim
from filinghouse.sources.dataset import Dataset
from filinghouse.statements import has_statement
from tests.support import (
    assert_contiguous_ids,
    assert_matches_statement,
    get_executed_plan,
)

DATA_FIXTURES = ["small_data", "messy_data"]


@pytest.fixture(params=DATA_FIXTURES)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since small queries are latency-bound."""

    def compare(name, data_dir):
        result = QUERIES[name](spark, data_dir)
        assert_matches_statement(result, name, data_dir)
        assert not re.search("Cartesian|NestedLoop|Python", get_executed_plan(result))

    tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    cases = [
        (test.callspec.params["name"], test.callspec.params["folder"]) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, folder): pool.submit(compare, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
@pytest.mark.parametrize("folder", DATA_FIXTURES)
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


def test_calendar(spark, empty_data):
    assert_matches_statement(date_dim(spark), "calendar_days", empty_data)


def test_entity_dimension(spark, data_dir):
    entities = queries.entity_dim(spark, data_dir)
    assert_contiguous_ids(entities, "entity_id")
    assert_matches_statement(entities.drop("entity_id"), "entity_attributes", data_dir)

    data = Dataset(spark, data_dir)
    ordered_entities = models.entity_dim(data.general, data.tax, ordered=True)
    assert_matches_statement(ordered_entities, "numbered_entities", data_dir)


def test_report_dimension(spark, data_dir):
    # Entity IDs are arbitrary, but are checked indirectly: each registry code is looked up by ID.
    reports = queries.fy_report_dim(spark, data_dir)
    assert_matches_statement(reports, "report_dim_rows", data_dir, ["entity_id"])


def test_tax_fact(spark, data_dir):
    fact = queries.tax_fact(spark, data_dir)
    assert_contiguous_ids(fact, "tax_data_id")
    assert_matches_statement(
        fact, "tax_fact_rows", data_dir, ["tax_data_id", "entity_id"]
    )


def test_financial_fact(spark, data_dir):
    fact = queries.financial_performance_fact(spark, data_dir)
    assert_contiguous_ids(fact, "financial_performance_id")
    assert_matches_statement(
        fact.drop("financial_performance_id"), "financial_fact_rows", data_dir
    )


def test_entity_merge_preserves_existing_ids_and_continues_sequence(spark, data_dir):
    merged_df = queries.entity_dim_merge(spark, data_dir)
    existing_df = merged_df.filter(F.col("action") != "inserted")
    assert_contiguous_ids(merged_df, "entity_id")
    assert_contiguous_ids(existing_df, "previous_entity_id")
    assert existing_df.filter("entity_id != previous_entity_id").isEmpty()
    assert merged_df.filter(
        "action = 'inserted' AND previous_entity_id IS NOT NULL"
    ).isEmpty()
    attributes_df = merged_df.drop("entity_id", "previous_entity_id")
    assert_matches_statement(attributes_df, "merged_entity_rows", data_dir)
