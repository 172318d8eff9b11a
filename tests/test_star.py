"""Star schema and monthly refresh tests, using synthetic data small enough to verify by hand."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from filinghouse.ingest.loader import Loader, load_feeds
from filinghouse.ingest.staging import export_snapshots, import_snapshots
from filinghouse.plans import models
from filinghouse.plans.calendar import date_dim
from filinghouse.plans.refresh import control_totals, refresh_warehouse
from filinghouse.plans.star import check_referential_integrity, rebuild_star
from filinghouse.schemas import STAR_TABLES
from filinghouse.sources.dataset import Dataset
from filinghouse.sources.feeds import TAX
from tests.support import (
    make_csv_line,
    fail_on_call,
    make_records,
    collect_sorted,
    write_dataset,
    write_files,
)

REPORT_ROWS = make_records(
    "report_id reg_code legal_form fiscal_year submission_date audited",
    ("r1", "A", "old", 2022, date(2023, 6, 1), "Ei"),
    ("r2", "A", "new", 2023, date(2024, 6, 1), "Jah"),
    ("r2", "A", "new", 2023, date(2024, 6, 1), "Jah"),
    ("r3", "A", "undated", 2023, None, "jah"),
    ("r4", "B", "only", 1999, None, None),
    ("r5", None, "keyless", 2023, date(2024, 1, 1), "Ei"),
    source_file="report_general_data/a.csv",
)
FINANCIAL_ROWS = make_records(
    "report_id element_eng element_value",
    ("r1", "Revenue", 100),
    ("r1", "Revenue", 150),
    ("r1", "TotalProfitLoss", -5),
    ("r1", "TotalProfitLoss", -9),
    ("r2", "Unlisted", 7),
    ("r5", "Assets", 2),
    ("r9", "Assets", 1),
    year=2023,
    source_file="report_financial_data/2023_a.csv",
)
TAX_ROWS = make_records(
    "reg_code entity_name year quarter revenue source_file",
    ("A", "A-old", 2022, 4, 10, "tax_data/2022_iv_kvartal.csv"),
    ("A", "A-new", 2023, 2, 20, "tax_data/2023_ii_kvartal.csv"),
    ("C", "C", 2100, 2, 30, "tax_data/2100_ii_kvartal.csv"),
    (None, "keyless", 2023, 2, 40, "tax_data/2023_ii_kvartal.csv"),
)
EXPECTED_KEY_STATS = [
    ("date_dim", 36526, 36526, None, None, 0),
    ("entity_dim", 5, 5, 3, None, 0),
    ("financial_performance_fact", 3, 3, 1, None, 0),
    ("fy_report_dim", 5, 4, 2, 1, 0),
    ("tax_fact", 3, 3, 2, 1, 0),
]


@pytest.fixture
def staged(spark, warehouse, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        report_general_data=REPORT_ROWS,
        report_financial_data=FINANCIAL_ROWS,
        tax_data=TAX_ROWS,
    )
    import_snapshots(warehouse, Dataset(spark, data_dir))
    return warehouse


@pytest.fixture
def landing(tmp_path):
    updated_lines = ["header", make_csv_line(TAX, reg_code="0", revenue="5.50")]
    return write_files(
        tmp_path / "landing", {"tax_data/2023_ii_kvartal.csv": updated_lines}
    )


@pytest.mark.parametrize("source", ["table", "snapshot"])
def test_models_contain_expected_rows(spark, staged, source):
    export_snapshots(staged)
    rebuild_star(staged, source, ordered_ids=True)

    def collect_model(name, *columns):
        return collect_sorted(staged.star(name).read(), *columns)

    assert collect_model(
        "entity_dim", "entity_id", "reg_code", "legal_form", "name"
    ) == [
        (1, None, None, "keyless"),
        (2, None, "keyless", None),
        (3, "A", "new", "A-new"),
        (4, "B", "only", None),
        (5, "C", None, "C"),
    ]
    assert collect_model(
        "fy_report_dim", "fy_report_id", "entity_id", "fiscal_year_id", "audited"
    ) == [
        ("r1", 3, 8037, False),
        ("r2", 3, 8402, True),
        ("r2", 3, 8402, True),
        ("r3", 3, 8402, False),
        ("r4", 4, None, False),
    ]
    assert collect_model(
        "financial_performance_fact", "fy_report_id", "revenue", "total_profit_loss"
    ) == [
        ("r1", 150, -5),
        ("r2", None, None),
        ("r2", None, None),
    ]
    assert collect_model("tax_fact", "entity_id", "date_id") == [
        (3, 8310),
        (3, 8492),
        (5, None),
    ]
    assert spark.table(f"staging{staged.suffix}_tax_data").count() == len(TAX_ROWS)


def test_partial_build_is_detected_and_repaired(staged, monkeypatch):
    rebuild_star(staged)
    entity_dim = staged.star("entity_dim")
    entity_dim.overwrite(
        entity_dim.read().withColumn("entity_id", -F.col("entity_id")).checkpoint()
    )
    dangling_counts = dict(
        collect_sorted(
            check_referential_integrity(staged), "table_name", "dangling_rows"
        )
    )
    assert (dangling_counts["fy_report_dim"], dangling_counts["tax_fact"]) == (5, 3)

    fail_on_call(monkeypatch, models, "tax_fact", calls={1})
    with pytest.raises(OSError):
        rebuild_star(staged)
    rebuild_star(staged)
    assert collect_sorted(check_referential_integrity(staged)) == EXPECTED_KEY_STATS


def test_refresh_retries_failed_step_and_is_idempotent(staged, landing, monkeypatch):
    fail_on_call(monkeypatch, Loader, "record", calls={1})
    for _ in range(2):
        refresh_warehouse(staged, landing, retry_delay_seconds=0)
        assert collect_sorted(control_totals(staged)) == [
            ("date_dim", 36526, None, None),
            ("entity_dim", 5, None, None),
            ("financial_performance_fact", 3, 150, None),
            ("fy_report_dim", 5, None, 2),
            ("report_financial_data", 7, 246, None),
            ("report_general_data", 6, None, 2),
            ("tax_data", 3, 45, None),
            ("tax_fact", 3, 45, None),
        ]


def test_failed_write_preserves_previous_model_and_snapshot(spark, staged):
    export_snapshots(staged, [TAX])
    staged.write_model("date_dim", date_dim(spark))
    failing_expr = F.when(F.col("year") < 2100, F.col("year")).otherwise(
        F.raise_error("lost")
    )
    with pytest.raises(Exception, match="lost"):
        staged.write_model("date_dim", date_dim(spark).withColumn("year", failing_expr))
    with pytest.raises(Exception, match="lost"):
        staged.write_snapshot(
            TAX, staged.staging(TAX).read().withColumn("year", failing_expr)
        )

    assert spark.read.parquet(staged.star("date_dim").location).count() == 36526
    assert collect_sorted(staged.snapshots.tax) == collect_sorted(
        staged.staging(TAX).read()
    )


def test_load_rewrites_snapshots_only_for_changed_tables(staged, landing):
    export_snapshots(staged)
    report_files = staged.snapshots.general.inputFiles()
    tax_files = staged.snapshots.tax.inputFiles()
    load_feeds(staged, landing)
    assert staged.snapshots.general.inputFiles() == report_files
    assert set(staged.snapshots.tax.inputFiles()).isdisjoint(tax_files)


def test_no_model_is_written_if_load_fails_twice(warehouse, landing, monkeypatch):
    fail_on_call(monkeypatch, Loader, "write", calls={1, 2})
    with pytest.raises(OSError):
        refresh_warehouse(warehouse, landing, retry_delay_seconds=0)
    assert not any(warehouse.star(name).is_stored() for name in STAR_TABLES)


def test_failed_writes_are_retried_independently_with_same_input(
    staged, landing, monkeypatch
):
    attempts_by_target = defaultdict(list)

    def fail_first_attempt(write_fn):
        def wrapper(target, df):
            attempts = attempts_by_target[getattr(target, "name", target)]
            attempts.append(df)
            if len(attempts) == 1:
                raise OSError("lost")
            write_fn(target, df)

        return wrapper

    for name in ("write_snapshot", "write_model"):
        monkeypatch.setattr(staged, name, fail_first_attempt(getattr(staged, name)))
    refresh_warehouse(staged, landing, retry_delay_seconds=0)
    assert [len(attempts) for attempts in attempts_by_target.values()] == [2] * 8
    assert all(
        attempts_by_target[name][0] is attempts_by_target[name][1]
        for name in STAR_TABLES
    )
    assert set(
        collect_sorted(check_referential_integrity(staged), "dangling_rows")
    ) == {(0,)}


def test_snapshots_use_zstd_unless_session_sets_codec(staged, settings):
    export_snapshots(staged, [TAX])
    assert {path.split(".")[-2] for path in staged.snapshots.tax.inputFiles()} == {
        "zstd"
    }
    settings({"spark.sql.parquet.compression.codec": "snappy"})
    staged.write_snapshot(TAX, staged.staging(TAX).read())
    assert {path.split(".")[-2] for path in staged.snapshots.tax.inputFiles()} == {
        "snappy"
    }
