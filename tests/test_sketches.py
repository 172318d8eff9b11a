"""Compare sketch-based estimates with exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from filinghouse.analytics import queries, sketches
from filinghouse.statements import statement
from tests.support import connect_duckdb, sort_rows, collect_sorted


@pytest.fixture(params=["medium_data", "messy_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_taxpayer_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    exact_counts = sort_rows(
        connect_duckdb(data_dir).sql(statement("exact_taxpayer_counts")).fetchall()
    )
    assert collect_sorted(queries.approx_taxpayer_counts(spark, data_dir)) == [
        (*group, pytest.approx(taxpayers, rel=0.03, abs=1))
        for *group, taxpayers in exact_counts
    ]


def test_merges_large_overlapping_sketches(spark, warehouse):
    tax_df = spark.range(600_000).selectExpr(
        "string(id % 250000) AS reg_code",
        "string(id % 3) AS emtak_field",
        "int(2020 + id % 7) AS year",
    )
    counts_df = sketches.estimate_taxpayer_counts(
        sketches.store_taxpayer_sketches(warehouse, tax_df)
    )
    assert counts_df.filter("grain = 'all'").first().taxpayers == pytest.approx(
        250_000, rel=0.03
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(
        "SELECT year, element_eng, list(element_value ORDER BY element_value) "
        "FROM report_financial_data WHERE element_eng IS NOT NULL AND element_value IS NOT NULL "
        "GROUP BY ALL"
    )
    actual = collect_sorted(queries.approx_figure_quantiles(spark, data_dir))
    for row, (year, label, values) in zip(
        actual, sort_rows(groups.fetchall()), strict=True
    ):
        assert row[:5] == (year, label, len(values), values[0], values[-1])
        for quantile, estimate in zip(
            (0.25, 0.5, 0.75, 0.95, 0.99), row[5:], strict=True
        ):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 1 + len(values) / 1000
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )
