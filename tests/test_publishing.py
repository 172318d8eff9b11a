"""Tests for publishing audit counts as a CSV export and as JSON documents."""

import csv
import json
from pathlib import Path

from filinghouse.plans import publishing
from filinghouse.sources.feeds import GENERAL
from tests.support import df_from_dicts, sort_rows, make_records, collect_sorted


def make_reports_df(spark, *rows):
    return df_from_dicts(
        spark,
        GENERAL.schema,
        make_records("fiscal_year audited", *rows, source_file="a.csv"),
    )


def read_published_documents(folder):
    lines = "".join(
        file.read_text() for file in Path(folder).rglob("*.json")
    ).splitlines()
    return sorted(map(json.loads, lines), key=lambda document: document["_id"])


def test_csv_export_preserves_special_characters_and_whitespace(
    spark, warehouse, tmp_path
):
    values = [
        "Jah",
        "Jah ",
        " Ei",
        'a "b", c',
        "\\",
        "two\nlines",
        "cr\r\nlf",
        "#",
        "null",
        None,
    ]
    counts_df = publishing.audit_counts(
        make_reports_df(spark, *((None, value) for value in values))
    )
    exported_df = publishing.export_counts(warehouse, counts_df)
    assert collect_sorted(exported_df) == sort_rows(
        (None, value, 1) for value in values
    )

    (file,) = tmp_path.rglob("*.csv")
    with file.open(newline="") as lines:
        assert {row["audited"] or None for row in csv.DictReader(lines)} == set(values)


def test_document_publishing_is_idempotent(spark, warehouse, tmp_path):
    table = warehouse.staging(GENERAL)
    table.overwrite(make_reports_df(spark, (2022, "Ei"), (2023, "Jah")))
    publishing.publish_counts(warehouse)

    table.overwrite(
        make_reports_df(
            spark, *[(2023, "Jah")] * 3, (1999, None), (1999, ""), (None, "Ei")
        )
    )
    for _ in range(2):
        publishing.publish_counts(warehouse)
        assert read_published_documents(tmp_path) == [
            {"_id": "1999_audited_", "value": "2"},
            {"_id": "2023_audited_Jah", "value": "3"},
            {"_id": "_audited_Ei", "value": "1"},
        ]


def test_documents_can_be_written_through_another_connector(spark, warehouse, tmp_path):
    for years in ([2022, 2023], [2023]):
        warehouse.staging(GENERAL).overwrite(
            make_reports_df(spark, *((year, "Jah") for year in years))
        )
        publishing.publish_counts(warehouse)
        publishing.copy_documents(warehouse, "json", {"path": str(tmp_path / "copy")})
    assert read_published_documents(tmp_path / "copy") == [
        {"_id": "2023_audited_Jah", "value": "1"}
    ]
