"""Tests for landing zone file discovery and line numbering."""

import pytest

from filinghouse.ingest import queries
from filinghouse.sources.feeds import TAX
from filinghouse.sources.landing import (
    LandingZone,
    write_landing_files,
    scratch_landing,
)
from filinghouse.sources.raw_files import FileSplit
from filinghouse.steps import InputError
from tests.support import (
    make_csv_file,
    sort_rows,
    make_lines_df,
    make_line_records,
    collect_sorted,
    write_dataset,
    write_files,
)


def read_landing_folder(spark, folder, **options):
    landing = LandingZone(spark, str(folder), **options)
    with landing.read(landing.files()) as delivery:
        return collect_sorted(delivery.lines.drop("line_bytes")), delivery.keys


def to_line_tuples(files):
    return sort_rows(line.values() for line in make_line_records(files))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "tax_data/large.csv": [
            f"line {number} " + "x" * (number % 90) for number in range(3000)
        ],
        "tax_data/one long line.csv": ["first", "y" * 100_000, "", "last"],
        "deep/er/100% ä+b.csv": ["only"],
    }
    landing = LandingZone(spark, write_files(tmp_path, files), max_block_bytes=16_000)

    assert landing.lines(landing.files()).rdd.getNumPartitions() > 15
    assert read_landing_folder(spark, tmp_path, max_block_bytes=16_000) == (
        to_line_tuples(files),
        sorted(files),
    )


@pytest.mark.parametrize("content", [b"a\nbc\n\n\r\ndef", b"\n\n", b"abcdef\n", b"x"])
def test_each_line_is_read_once_for_any_split_size(tmp_path, content):
    (tmp_path / "a").write_bytes(content)
    for size in range(1, len(content) + 1):
        splits = [
            FileSplit(f"file:{tmp_path}/a", start, start + size)
            for start in range(0, len(content), size)
        ]
        lines = [line for split in splits for line in split.lines().to_pylist()]
        assert lines == content.splitlines(keepends=True)


def test_line_numbers_are_stable_after_cache_eviction(spark, tmp_path):
    files = {"large.csv": [f"line {number}" for number in range(3000)]}
    landing = LandingZone(spark, write_files(tmp_path, files), max_block_bytes=4096)
    with landing.read(landing.files()) as delivery:
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        assert collect_sorted(delivery.lines.drop("line_bytes")) == to_line_tuples(
            files
        )


def test_handles_crlf_and_missing_trailing_newline(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"one\r\n\r\nthree")
    assert read_landing_folder(spark, tmp_path)[0] == to_line_tuples(
        {"a.csv": ["one", "", "three"]}
    )


def test_multipart_files_round_trip(spark, tmp_path):
    bom = "\N{BYTE ORDER MARK}"
    files = {
        "tax_data/_ä+b%20:[c]*'=.csv": [
            f"{bom}header",
            "",
            f"{bom}x",
            " pad ",
            '"',
            "",
            "",
        ],
        "tax_data/sub/.csv": [""],
    }
    write_landing_files(
        make_lines_df(spark, files), str(tmp_path / "landing"), lines_per_piece=2
    )

    assert read_landing_folder(spark, tmp_path / "landing") == (
        to_line_tuples(files),
        sorted(files),
    )
    listed_files = LandingZone(spark, str(tmp_path / "landing")).files()
    assert sorted(len(file.pieces) for file in listed_files) == [1, 4]


def test_rejects_path_traversal_in_object_key(spark, tmp_path):
    with pytest.raises(Exception, match="not a path below"):
        write_landing_files(
            make_lines_df(spark, {"../a.csv": ["x"]}), str(tmp_path / "landing")
        )
    assert not (tmp_path / "a.csv").exists()


def test_missing_folder_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="does not exist"):
        LandingZone(spark, str(tmp_path / "nowhere"))


def test_gated_loads_split_large_file_from_later_delivery_into_parts(
    spark, tmp_path, monkeypatch
):
    # Synthetic delivery with a header and nine rows.
    key = "tax_data/2024_i_kvartal.csv"
    lines = make_csv_file(TAX, "reg_code", *zip("123456789"))
    line_records = [
        {
            "object_key": key,
            "delivery_no": 2,
            "line_no": line_no,
            "line_bytes": f"{line}\n".encode(),
        }
        for line_no, line in enumerate(lines, 1)
    ]
    landing_files = []

    def scratch_landing_spy(*args, **kwargs):
        folder = scratch_landing(*args, **kwargs)
        landing_files.extend(LandingZone(spark, folder).files())
        return folder

    monkeypatch.setattr(queries, "scratch_landing", scratch_landing_spy)
    monkeypatch.setattr(queries, "LINES_PER_PIECE", 4)
    verdicts_df = queries.gated_monthly_loads(
        spark, write_dataset(tmp_path, landing_lines=line_records)
    )
    assert [(file.object_key, len(file.pieces)) for file in landing_files] == [(key, 3)]
    assert collect_sorted(verdicts_df, "source_file", "good_lines", "rows_after") == [
        (key, 9, 9)
    ]
