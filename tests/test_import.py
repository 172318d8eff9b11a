"""Tests for importing external snapshots into staging tables."""

from unittest.mock import Mock

import pytest

from filinghouse.ingest import staging
from filinghouse.sources.dataset import Dataset
from filinghouse.sources.feeds import TAX
from tests.support import make_records, collect_sorted, write_dataset


@pytest.mark.parametrize(("files", "shuffled"), [(5, False), (80, True)])
def test_import_shuffles_only_when_partition_spans_many_source_files(
    spark, warehouse, tmp_path, monkeypatch, files, shuffled
):
    interleaved_rows = [
        (str(number), f"tax_data/{number % files}.csv") for number in range(400)
    ]
    tax_records = make_records(
        "reg_code source_file", *interleaved_rows, year=2024, quarter=1
    )
    data = Dataset(spark, write_dataset(tmp_path, tax_data=tax_records))
    monkeypatch.setattr(
        staging, "grouped_by_file", grouping_spy := Mock(wraps=staging.grouped_by_file)
    )
    staging.import_snapshots(warehouse, data, [TAX])

    staged_df = warehouse.staging(TAX).read()
    assert collect_sorted(staged_df) == collect_sorted(data.tax)
    assert (grouping_spy.called, len(staged_df.inputFiles())) == (shuffled, files)
