"""Tests for incrementally merging synthetic deliveries into the current tables."""

from unittest.mock import Mock

import pytest

from filinghouse.ingest.loader import Loader
from filinghouse.operators import joins
from filinghouse.plans import incremental, models
from filinghouse.sources.feeds import FINANCIAL, GENERAL, TAX
from tests.support import (
    make_csv_file,
    fail_on_call,
    get_executed_plan,
    df_from_dicts,
    make_lines_df,
    collect_sorted,
    write_files,
)


def make_reports_csv(*rows):
    return make_csv_file(GENERAL, "report_id reg_code submission_date status", *rows)


def make_revenues_csv(*rows):
    return make_csv_file(
        FINANCIAL, "report_id element_value", *rows, element_eng="Revenue"
    )


def names(*rows):
    return make_csv_file(TAX, "reg_code entity_name", *rows)


FIRST_DELIVERY = {
    "report_general_data/a.csv": make_reports_csv(
        ("r1", "A", "2023-06-01", "active"),
        ("r2", "B", "2023-06-01", "active"),
        ("r3", "B", "2022-06-01", "active"),
    ),
    "report_financial_data/2022_a.csv": make_revenues_csv(("r1", 100), ("r3", 300)),
    "report_financial_data/2023_a.csv": make_revenues_csv(("r1", 150), ("r2", 200)),
    "tax_data/2023_ii_kvartal.csv": names(("A", "Alder"), ("B", "Birch")),
}
SECOND_DELIVERY = {
    "report_general_data/b.csv": make_reports_csv(
        ("r1", "A", "2021-01-01", ""), ("r4", "0", "2024-06-01", "new")
    ),
    "report_financial_data/2023_a.csv": make_revenues_csv(("r4", 400)),
    "tax_data/2019_iv_kvartal.csv": names(("A", "Late")),
    "tax_data/2023_iii_kvartal.csv": names(("B", "Renamed")),
}


@pytest.mark.parametrize(
    ("owner", "step"), [(incremental, "merge_financial_fact"), (Loader, "record")]
)
def test_interrupted_merge_completes_on_retry(
    warehouse, tmp_path, monkeypatch, owner, step
):
    entities = incremental.current_entities(warehouse)
    fact = incremental.current_financial_fact(warehouse)
    landing = write_files(tmp_path / "landing", FIRST_DELIVERY)
    Loader(warehouse, landing).run()
    incremental.merge_delivery(warehouse, landing)
    entity_ids = dict(collect_sorted(entities.read(), "reg_code", "entity_id"))
    unchanged_rows = collect_sorted(fact.read().filter("fy_report_id = 'r3'"))

    write_files(landing, SECOND_DELIVERY)
    fail_on_call(monkeypatch, owner, step, calls={1})
    with pytest.raises(OSError):
        incremental.merge_delivery(warehouse, landing)
    incremental.merge_delivery(warehouse, landing, files_per_batch=3)

    assert collect_sorted(
        incremental.current_reports(warehouse).read(), "report_id", "status"
    ) == [
        ("r1", None),
        ("r2", "active"),
        ("r3", "active"),
        ("r4", "new"),
    ]
    assert collect_sorted(
        entities.read(), "reg_code", "entity_id", "status", "name"
    ) == [
        ("0", 3, "new", None),
        ("A", entity_ids["A"], "active", "Alder"),
        ("B", entity_ids["B"], "active", "Renamed"),
    ]
    revenue_rows = collect_sorted(fact.read(), "fy_report_id", "revenue")
    assert revenue_rows == [("r1", 100), ("r1", 100), ("r3", 300), ("r4", 400)]
    assert collect_sorted(fact.read().filter("fy_report_id = 'r3'")) == unchanged_rows
    assert fact.read().select("financial_performance_id").distinct().count() == len(
        revenue_rows
    )

    snapshots = warehouse.snapshots
    rebuilt_df = models.report_measures(
        snapshots.financial, models.report_ids(snapshots.general)
    )
    assert collect_sorted(
        fact.read().drop("financial_performance_id")
    ) == collect_sorted(rebuilt_df)


def test_pivot_input_is_not_shuffled_regardless_of_changed_report_count(
    spark, warehouse, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(incremental, "broadcast_if_small", _broadcast_only_files)
    monkeypatch.setattr(
        models, "report_measures", pivot_spy := Mock(wraps=models.report_measures)
    )
    fact = incremental.current_financial_fact(warehouse)
    staged_dfs = [
        df_from_dicts(spark, feed.schema, []) for feed in (GENERAL, FINANCIAL)
    ]
    incremental.merge_financial_fact(
        fact, *staged_dfs, make_lines_df(spark, FIRST_DELIVERY)
    )

    stored_rows = collect_sorted(fact.read(), "fy_report_id", "revenue")
    assert stored_rows == [("r1", 150), ("r2", 200), ("r3", 300)]
    assert "hashpartitioning(report_id" not in get_executed_plan(
        pivot_spy.call_args.args[0]
    )


def _broadcast_only_files(keys):
    return joins.broadcast_if_small(keys) if "source_file" in keys.columns else keys


def test_dense_bitmap_prefilter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 4)
    df = spark.range(2000).selectExpr("string(id) AS key")
    keys = df.filter("key LIKE '%07'")
    candidate_rows = collect_sorted(joins.prefilter_by_keys(df, keys, "key"))
    assert set(collect_sorted(keys)) < set(candidate_rows)
    assert len(candidate_rows) == len(set(candidate_rows)) < 400
