"""Tests for loading CSV files with no declared dialect. All files and defects are synthetic."""

import csv
import io
from datetime import date
from itertools import product

from filinghouse.functions.csv_fields import SEPARATORS
from filinghouse.ingest.dialects import detect_dialects
from filinghouse.ingest.loader import Loader, LoadOptions
from filinghouse.ingest.queries import load_unknown_dialect
from filinghouse.sources.feeds import FEEDS, GENERAL
from filinghouse.statements import statement
from tests.support import (
    connect_duckdb,
    sort_rows,
    make_lines_df,
    collect_sorted,
    write_files,
)

DATE_FORMATS = {
    "yyyy-MM-dd": "%Y-%m-%d",
    "dd.MM.yyyy": "%d.%m.%Y",
    "dd/MM/yyyy": "%d/%m/%Y",
    "MM/dd/yyyy": "%m/%d/%Y",
    "yyyy/MM/dd": "%Y/%m/%d",
    "dd-MM-yyyy": "%d-%m-%Y",
}
REPORTS = [
    {"report_id": "007", "status": 'a,b;c|d\t"e"', "period_end": date(2023, 2, 1)},
    {"report_id": "8", "status": None, "period_end": date(2023, 12, 31)},
]


def render_csv_lines(separator, has_header, date_format):
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, [field.name for field in GENERAL.csv_fields], delimiter=separator
    )
    if has_header:
        writer.writeheader()
    strftime_format = DATE_FORMATS[date_format]
    writer.writerows(
        row | {"period_end": row["period_end"].strftime(strftime_format)}
        for row in REPORTS
    )
    return [*("\N{BYTE ORDER MARK}" + buffer.getvalue()).splitlines(), "", "cut,short"]


def test_all_dialects_load_identical_rows(spark, warehouse, tmp_path):
    all_dialects = product(SEPARATORS, [True, False], DATE_FORMATS)
    dialects = {
        f"{GENERAL.name}/{n}.csv": dialect for n, dialect in enumerate(all_dialects)
    }
    files = {key: render_csv_lines(*dialect) for key, dialect in dialects.items()}

    detected = detect_dialects(make_lines_df(spark, files), [GENERAL])
    assert collect_sorted(detected) == sort_rows(
        (key, *dialect) for key, dialect in dialects.items()
    )

    landing = write_files(tmp_path / "landing", files)
    Loader(warehouse, landing, [GENERAL], LoadOptions(detect_dialect=True)).run()
    assert collect_sorted(
        warehouse.staging(GENERAL).read(), "source_file", *REPORTS[0]
    ) == sort_rows((key, *row.values()) for key in files for row in REPORTS)
    assert collect_sorted(warehouse.quarantine.read(), "line_text") == [
        ("cut,short",)
    ] * len(files)


def test_dialect_detection_uses_entire_file(spark):
    files = {
        "report_financial_data/2023_a.csv": ["a,b,c,d,e"] * 200
        + ["r|t|e|Assets|1"] * 201,
        "tax_data/2023_i_kvartal.csv": ["nothing fits"],
    }
    assert collect_sorted(detect_dialects(make_lines_df(spark, files))) == [
        ("report_financial_data/2023_a.csv", "|", True, None),
        ("tax_data/2023_i_kvartal.csv", ";", True, None),
    ]


def test_detected_separator_matches_csv_reader_on_third_party_extracts(
    spark, small_data
):
    lines = spark.read.parquet(f"{small_data}/dialect_lines.parquet")
    lines_by_key = lines.toPandas().groupby("object_key").line_text.agg(list)
    detected = collect_sorted(detect_dialects(lines), "object_key", "separator")
    assert len(detected) > 10
    for key, separator in detected:
        (field_count,) = (len(feed.csv_fields) for feed in FEEDS if feed.owns_file(key))
        match_counts = {
            sep: sum(
                len(next(csv.reader([text], delimiter=sep))) == field_count
                for text in lines_by_key[key]
            )
            for sep in SEPARATORS
        }
        assert match_counts[separator] == max(match_counts.values())


def test_detected_and_declared_dialects_give_same_load_totals(spark, small_data):
    declared_totals = connect_duckdb(small_data).sql(statement("delivered_file_totals"))
    expected = declared_totals.select(
        "source_file, row_count, data_lines - row_count, amount_total"
    )
    loaded_df = load_unknown_dialect(spark, small_data)
    columns = ["source_file", "loaded_rows", "rejected_lines", "amount_total"]
    assert collect_sorted(loaded_df, *columns) == sort_rows(expected.fetchall())
