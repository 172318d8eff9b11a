"""Tests for streaming jobs with late data, restarts and replayed micro-batches."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from filinghouse.functions.audit import AuditLimits
from filinghouse.ingest.loader import LoadOptions
from filinghouse.sources.feeds import FINANCIAL, GENERAL, TAX
from filinghouse.sources.keyed import MAX_VERSIONS
from filinghouse.sources.landing import write_landing_files
from filinghouse.streaming import jobs
from tests.support import (
    backdate,
    make_csv_file,
    df_from_dicts,
    make_lines_df,
    make_records,
    collect_sorted,
    write_files,
)


class Inbox:
    """A streaming source directory that receives typed rows as Parquet files."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def send(self, feed, columns, *rows):
        df = df_from_dicts(self.spark, feed.schema, make_records(columns, *rows))
        existing_files = set(self.folder.rglob("*.parquet"))
        df.write.parquet(str(self.folder / feed.name), mode="append")
        # After a feed's first write, backdate new files so they look much older than those already read.
        if any(path.parent.name == feed.name for path in existing_files):
            backdate(set(self.folder.rglob("*.parquet")) - existing_files)

    def stream(self, feed, **options):
        (self.folder / feed.name).mkdir(parents=True, exist_ok=True)
        return jobs.read_feed_stream(self.spark, str(self.folder), feed, **options)


@pytest.fixture
def inbox(spark, tmp_path, settings):
    # Each partition opens its own state store, and two are enough to distribute the keys.
    settings({"spark.sql.shuffle.partitions": "2"})
    return Inbox(spark, tmp_path / "inbox")


def crash_and_resume(job):
    """Fail after a micro-batch is written but before it is committed to the checkpoint, then restart."""

    def write_then_fail(batch_df):
        job.write_batch(batch_df)
        raise OSError("cut off")

    with pytest.raises(StreamingQueryException, match="cut off"):
        replace(job, write_batch=write_then_fail).catch_up()
    job.catch_up()


def test_replayed_batch_is_not_double_counted(warehouse, inbox):
    job = jobs.documents(warehouse, inbox.stream(GENERAL))
    inbox.send(
        GENERAL, "fiscal_year audited", (2023, "Jah"), (2023, "Jah"), (None, None)
    )
    job.catch_up()
    inbox.send(GENERAL, "fiscal_year audited", (2023, "Jah"), (1900, "Ei"))
    crash_and_resume(job)
    assert collect_sorted(warehouse.documents.read()) == [
        ("1900_audited_Ei", "1"),
        ("2023_audited_Jah", "3"),
        ("_audited_", "1"),
    ]


def test_backlog_in_small_batches_stores_each_document_once(warehouse, inbox):
    for year in range(MAX_VERSIONS + 2):
        inbox.send(GENERAL, "fiscal_year", [year % 2])
    jobs.documents(warehouse, inbox.stream(GENERAL, bytes_per_batch=1)).catch_up()
    assert collect_sorted(warehouse.documents.read()) == [
        ("0_audited_", "9"),
        ("1_audited_", "9"),
    ]
    assert warehouse.spark.read.json(warehouse.documents.table.location).count() == 2


def test_late_row_does_not_overwrite_newer_record(warehouse, inbox):
    job = jobs.entities(warehouse, inbox.stream(GENERAL), inbox.stream(TAX))
    columns = "reg_code year quarter entity_name"
    inbox.send(TAX, columns, ("A", 2023, 2, None), ("B", 2023, 2, "Birch"))
    job.catch_up()
    inbox.send(TAX, columns, ("A", 2019, 4, "Late"), ("B", 2023, 3, "Renamed"))
    inbox.send(TAX, columns, (None, 2023, 3, "No code"))
    inbox.send(GENERAL, "reg_code status", ("A", "active"))
    job.catch_up()
    assert collect_sorted(
        job.table.read(), "reg_code", "status", "name", "tax_quarter"
    ) == [
        ("A", "active", None, 2),
        ("B", None, "Renamed", 3),
    ]


def test_measures_are_emitted_only_after_report_and_figures_arrive(warehouse, inbox):
    job = jobs.report_measures(
        warehouse, inbox.stream(GENERAL), inbox.stream(FINANCIAL)
    )
    report_columns = "report_id reg_code audited"
    figure_columns = "report_id element_eng element_value"
    inbox.send(GENERAL, report_columns, ("r1", "A", "Jah"), ("r3", None, "Jah"))
    inbox.send(FINANCIAL, figure_columns, ("r2", "Revenue", 9), ("r3", "Revenue", 1))
    job.catch_up()
    assert job.table.read().isEmpty()

    inbox.send(GENERAL, report_columns, ("r1", "A", "Ei"), ("r2", "B", None))
    inbox.send(FINANCIAL, figure_columns, ("r1", None, None), ("r2", "Revenue", 5))
    job.catch_up()
    assert collect_sorted(job.table.read().drop("profit_loss", "equity", "assets")) == [
        ("r1", 2, 1, True, None),
        ("r2", 1, 2, False, 9),
    ]


def test_redelivered_row_updates_monthly_stats_without_adding_submission(
    warehouse, inbox
):
    job = jobs.monthly_filings(warehouse, inbox.stream(GENERAL))
    columns = "report_id submission_date period_end audited"
    day = date(2023, 7, 3)
    inbox.send(
        GENERAL, columns, ("r1", day, None, "Ei"), ("r2", day, date(2023, 1, 1), "Ei")
    )
    job.catch_up()
    assert collect_sorted(job.table.read()) == [(date(2023, 7, 1), 2, 0, 0)]

    inbox.send(GENERAL, columns, *[("r1", day, date(2022, 12, 31), "Jah")] * 2)
    crash_and_resume(job)
    assert collect_sorted(job.table.read()) == [(date(2023, 7, 1), 2, 1, 1)]


def test_duplicate_rows_do_not_grow_state(warehouse, inbox):
    job = jobs.monthly_filings(warehouse, inbox.stream(GENERAL))
    state_sizes = []
    rows = [(f"r{i}", date(2023, 7, 3)) for i in range(5)]
    for batch_rows in (rows, rows[::-1] * 2):
        inbox.send(GENERAL, "report_id submission_date", *batch_rows)
        (query := job.start()).awaitTermination()
        state_sizes.append(
            sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        )
    assert state_sizes == [5, 5]


def test_late_rows_update_and_retract_alerts(warehouse, inbox):
    job = jobs.alerts(warehouse, inbox.stream(TAX), AuditLimits(revenue=100))
    columns = "reg_code year quarter revenue"
    inbox.send(
        TAX,
        columns,
        ("moved", 2023, 4, 101),
        ("gone", 2023, 2, 150),
        ("at", 2023, 1, 100),
    )
    job.catch_up()
    assert collect_sorted(job.table.read(), "reg_code", "early") == [
        ("gone", True),
        ("moved", False),
    ]

    inbox.send(TAX, columns, ("moved", 2023, 2, 120), ("moved", 2023, 3, -200))
    inbox.send(TAX, columns, ("gone", 2023, 1, -50))
    crash_and_resume(job)
    assert collect_sorted(job.table.read()) == [("moved", 2023, 2, 120, 21, True)]


def test_landing_files_are_loaded_exactly_once(warehouse, tmp_path, caplog):
    first_file, late_file, misnamed_file = (
        f"tax_data/{q}_kvartal.csv" for q in ("2024_i", "2019_iv", "2024_v")
    )
    landing_dir = write_files(
        tmp_path / "landing", {first_file: make_csv_file(TAX, "reg_code", ["A"], ["A"])}
    )
    jobs.build_feed_load_job(warehouse, landing_dir).catch_up()
    write_files(
        landing_dir,
        dict.fromkeys(
            [late_file, misnamed_file], make_csv_file(TAX, "reg_code", ["B"])
        ),
    )
    write_files(landing_dir, {"tax_data/backup.gz": b"made up: not a gzip file"})
    backdate([tmp_path / "landing" / late_file])
    crash_and_resume(jobs.build_feed_load_job(warehouse, landing_dir))

    staged_df = warehouse.staging(TAX).read()
    assert collect_sorted(staged_df, "reg_code", "year") == [
        ("A", 2024),
        ("A", 2024),
        ("B", 2019),
    ]
    assert misnamed_file in caplog.text


def test_loads_backlog_in_batches_and_includes_hidden_files(spark, warehouse, tmp_path):
    file_keys = [
        f"tax_data/{name}_kvartal.csv" for name in ("2024_i", "2024_ii", "_late/2019_i")
    ]
    lines = make_csv_file(TAX, "reg_code", *zip("ABCDE"))
    landing_dir = str(tmp_path / "landing")
    write_landing_files(
        make_lines_df(spark, dict.fromkeys(file_keys[:2], lines)),
        landing_dir,
        lines_per_piece=2,
    )
    job = jobs.build_feed_load_job(
        warehouse, landing_dir, LoadOptions(bytes_per_batch=1)
    )
    job.catch_up()
    assert warehouse.ledger.read().select("finished_at").distinct().count() == 2

    write_files(landing_dir, {file_keys[2]: lines})
    job.catch_up()
    row_counts_df = warehouse.staging(TAX).read().groupBy("source_file").count()
    assert collect_sorted(row_counts_df) == [(key, 5) for key in file_keys]


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, warehouse, inbox
):
    original_conf = spark.conf.getAll
    inbox.send(GENERAL, "fiscal_year", (2023,))
    query = jobs.documents(warehouse, inbox.stream(GENERAL)).start(every="1 second")
    try:
        query.processAllAvailable()
        metrics = query.recentProgress[0]["stateOperators"][0]["customMetrics"]
    finally:
        query.stop()
    assert any(name.startswith("rocksdb") for name in metrics)
    assert spark.conf.getAll == original_conf
