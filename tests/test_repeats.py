"""Tests for detecting conflicting figures in a table that spans many partitions."""

import random
import re

from filinghouse.quality import repeats
from filinghouse.sources.dataset import Dataset
from tests.support import (
    assert_matches_statement,
    get_executed_plan,
    make_records,
    write_dataset,
)


def test_partitions_scale_with_row_count_and_skewed_report_is_rebalanced(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    report_ids = [None, *["huge"] * 150, *map(str, range(450))]
    choices = [
        report_ids,
        [None, "Assets", "Revenue"],
        [None, -1, 2, 2**40],
        [None, "a", "b"],
        [1, 2, 3],
    ]
    rows = [tuple(map(rng.choice, choices)) for _ in range(3000)]
    rows += [("huge", "Agreed", 5, table_type, 1) for table_type in "aab"]
    records = make_records(
        "report_id element_eng element_value table_type year", *rows, source_file="f"
    )
    data_dir = write_dataset(tmp_path, report_financial_data=records)
    monkeypatch.setattr(repeats, "ROWS_PER_TASK", 100, raising=False)

    conflicts_df = repeats.conflicting_figures(Dataset(spark, data_dir).financial)
    assert_matches_statement(conflicts_df, "conflicting_figures", data_dir)
    plan = get_executed_plan(conflicts_df)
    assert max(map(int, re.findall(r"hashpartitioning\([^)]*, (\d+)\)", plan))) > 30
    assert "REBALANCE_PARTITIONS_BY_COL" in plan
