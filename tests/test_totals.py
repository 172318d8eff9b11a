"""Tests for control totals across the full 64-bit range of amounts."""

from filinghouse.functions.values import exact_sum
from tests.support import get_executed_plan, collect_sorted


def test_totals_are_exact_without_per_row_decimal_cast(spark):
    groups = [
        [2**63 - 1] * 3 + [-(2**63)] * 3,
        [-(2**63)],
        [2**62, 2**62 - 1],
        [-1, -(2**44)],
    ]
    rows = [
        (key, amount)
        for key, amounts in enumerate(groups)
        for amount in [*amounts, None]
    ]
    amounts_df = spark.createDataFrame([*rows, (9, None)], "key int, amount long")
    totals_df = amounts_df.groupBy("key").agg(exact_sum("amount"))
    assert collect_sorted(totals_df) == [*enumerate(map(sum, groups)), (9, None)]
    assert "decimal" not in get_executed_plan(totals_df).split("Exchange")[1]
