"""End-to-end CLI tests, from synthetic CSV files to query results."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from filinghouse.catalogue import QUERIES
from filinghouse.cli import main
from filinghouse.plans.incremental import current_entities
from filinghouse.sources.feeds import FINANCIAL, GENERAL, TAX
from tests.support import (
    make_csv_file,
    make_records,
    collect_sorted,
    write_dataset,
    write_files,
)

DELIVERY = {
    "report_general_data/a.csv": make_csv_file(
        GENERAL, "report_id reg_code fiscal_year audited", ("r1", "A", 2023, "Jah")
    ),
    "report_financial_data/2023_a.csv": make_csv_file(
        FINANCIAL,
        "report_id element_eng element_value",
        ("r1", "Revenue", "2500000.75"),
    ),
    "tax_data/2023_i_kvartal.csv": make_csv_file(
        TAX, "reg_code emtak_field", ("A", "sawmills")
    ),
}


@pytest.fixture
def landing(tmp_path):
    return write_files(tmp_path / "landing", DELIVERY)


@pytest.fixture
def run(warehouse, capsys):
    """Provide a function that runs a CLI command on the test warehouse and returns its stdout."""

    def run_command(*args):
        assert (
            main([*args, "--warehouse", warehouse.root, f"--suffix={warehouse.suffix}"])
            == 0
        )
        return capsys.readouterr().out

    return run_command


def test_monthly_workflow_end_to_end(spark, warehouse, landing, run, tmp_path):
    assert "2500000" in run("refresh", "--landing", landing)
    assert "2023_audited_Jah" in run("publish")
    assert "sawmills" in run(
        "sql", f"SELECT * FROM star_schema{warehouse.suffix}.entity_dim"
    )
    assert "2023_audited_Jah" in run(
        "sql", f"SELECT * FROM published{warehouse.suffix}_aggregates"
    )
    assert "probability" in run("score", "--source", "snapshot")

    data_dir = warehouse.snapshots.folder
    output_dir = str(tmp_path / "result")
    query_args = [
        "query",
        "threshold_exposure",
        "--data",
        data_dir,
        "--output",
        output_dir,
    ]
    assert main(query_args) == 0
    assert collect_sorted(spark.read.parquet(output_dir)) == [
        (2023, "sawmills", 1, 1, 0, 1, 1, 1.0)
    ]
    assert main(query_args) == 1


def test_preview_shows_only_pending_files_without_loading(warehouse, landing, run):
    run("load", "--landing", landing, "--feed", TAX.name)
    write_files(landing, {"tax_data/2023_i_kvartal.csv": ["header"]})
    assert "emptied" in run("preview", "--landing", landing)
    assert warehouse.snapshots.feed_lines.count() == 5
    assert warehouse.staging(TAX).read().count() == 1

    run("load", "--landing", landing)
    assert ".csv" not in run("preview", "--landing", landing)


def test_dropped_table_is_rebuilt_from_archive(warehouse, landing, run, tmp_path):
    restore_dir = str(tmp_path / "restored")
    run("stream", "feeds", "--folder", landing)
    run("drop", "--feed", TAX.name)
    assert not warehouse.staging(TAX).is_stored()

    run("restore", "--landing", restore_dir, "--file", "2023_i_kvartal.csv")
    assert len(list(Path(restore_dir).rglob("*.csv"))) == 1
    run("rebuild", "--landing", restore_dir, "--feed", TAX.name)
    assert collect_sorted(warehouse.snapshots.tax, "reg_code", "emtak_field") == [
        ("A", "sawmills")
    ]


def test_new_process_can_undo_delivery_and_rebuild(warehouse, landing, run, tmp_path):
    def write_delivery(name, quarter):
        files = {
            f"tax_data/2023_{quarter}_kvartal.csv": make_csv_file(
                TAX, "reg_code", [name]
            )
        }
        return write_files(tmp_path / name, files)

    def run_in_new_process(*args):
        options = ["--warehouse", warehouse.root, f"--suffix={warehouse.suffix}"]
        environment = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
        command = [sys.executable, "-m", "filinghouse", *args, *options]
        subprocess.run(command, check=True, cwd=tmp_path, env=environment, timeout=900)

    run("load", "--landing", landing)
    run("load", "--landing", write_delivery("bad", "i"), "--delivery", "2", "--gate")
    assert collect_sorted(warehouse.snapshots.tax, "reg_code") == [("bad",)]
    run_in_new_process("undo", "--delivery", "2")
    assert collect_sorted(warehouse.snapshots.tax, "reg_code") == [("A",)]
    run_in_new_process(
        "rebuild", "--landing", write_delivery("good", "ii"), "--feed", TAX.name
    )
    assert collect_sorted(warehouse.snapshots.tax, "reg_code") == [("good",)]


def test_imported_rows_are_merged_modelled_and_streamed(
    warehouse, landing, run, tmp_path
):
    historical_rows = make_records(
        "reg_code year quarter revenue source_file", ("B", 2022, 1, 2**33, "b.csv")
    )
    run("import", "--data", write_dataset(tmp_path, tax_data=historical_rows))
    run("merge", "--landing", landing)
    assert collect_sorted(
        current_entities(warehouse).read(), "entity_id", "reg_code"
    ) == [
        (1, "B"),
        (2, "A"),
    ]
    assert "dangling_rows" in run("star", "--source", "snapshot")

    warehouse.snapshots.tax.write.parquet(str(tmp_path / "inbox" / TAX.name))
    assert str(2**33) in run("stream", "alerts", "--folder", str(tmp_path / "inbox"))


def test_user_errors_are_reported_without_traceback(spark, tmp_path, capsys):
    assert main(["query", "no_such_query", "--data", str(tmp_path)]) == 1
    assert "no_such_query" in capsys.readouterr().err
    assert main(["query", "audit_trend", "--data", str(tmp_path)]) == 1
    assert "report_general_data.parquet" in capsys.readouterr().err


def test_list_shows_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
