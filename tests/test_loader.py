"""Tests for loading CSV files from disk, reruns and failure recovery. Data and defects are synthetic."""

from pathlib import Path

import pytest

from filinghouse.ingest.archive import (
    read_archived_lines,
    read_archived_version,
    restore_files,
)
from filinghouse.ingest.gate import Gate, get_rejected_files
from filinghouse.ingest.loader import (
    Loader,
    LoadOptions,
    drop_staging,
    load_feeds,
    preview_delivery,
    rebuild_staging,
)
from filinghouse.ingest.rollback import undo_delivery
from filinghouse.ingest.staging import iter_delivery_batches, stage_delivery
from filinghouse.sources.feeds import FINANCIAL, GENERAL, TAX
from filinghouse.sources.warehouse import Warehouse
from filinghouse.steps import InputError
from tests.support import (
    make_csv_file,
    fail_on_call,
    df_from_dicts,
    collect_sorted,
    write_files,
)

FIRST_FILE = "tax_data/2023_i_kvartal.csv"
SAME_NAME_FILE = "tax_data/lot 2/2023_i_kvartal.csv"
SECOND_FILE = "tax_data/tasutud_maksud_2023_II_kvartal.csv"
MISNAMED_FILE = "tax_data/2023_v_kvartal.csv"


def make_tax_csv(*reg_codes):
    return make_csv_file(TAX, "reg_code", *zip(reg_codes), revenue="10.99")


def staged(warehouse):
    return collect_sorted(warehouse.staging(TAX).read(), "reg_code", "source_file")


def load(warehouse, folder, delivery_no, files):
    landing = write_files(folder / str(delivery_no), files)
    Loader(warehouse, landing, options=LoadOptions(delivery_no=delivery_no)).run()


@pytest.fixture
def landing(tmp_path):
    files = {
        FIRST_FILE: [*make_tax_csv("a", "a"), "cut;short"],
        SAME_NAME_FILE: make_tax_csv("b"),
        SECOND_FILE: make_tax_csv("c"),
        MISNAMED_FILE: make_tax_csv("x"),
        "tax_data/notes.txt": make_tax_csv("y"),
    }
    return write_files(tmp_path / "landing", files)


EXPECTED_LOADED_ROWS = [
    ("a", FIRST_FILE),
    ("a", FIRST_FILE),
    ("b", SAME_NAME_FILE),
    ("c", SECOND_FILE),
]


def test_load_stages_archives_quarantines_and_exports(warehouse, landing, caplog):
    load_feeds(warehouse, landing)

    assert staged(warehouse) == EXPECTED_LOADED_ROWS
    assert collect_sorted(warehouse.snapshots.tax) == collect_sorted(
        warehouse.staging(TAX).read()
    )
    assert warehouse.snapshots.general.isEmpty()
    assert collect_sorted(warehouse.quarantine.read()) == [
        (FIRST_FILE, 4, TAX.name, "shape", None, "cut;short")
    ]
    assert collect_sorted(
        warehouse.archive.read().select("object_key").distinct()
    ) == list(zip(sorted([FIRST_FILE, SAME_NAME_FILE, SECOND_FILE, MISNAMED_FILE])))
    assert MISNAMED_FILE in caplog.text

    archived_df = read_archived_lines(warehouse, [TAX], "2023_i_kvartal.csv")
    assert collect_sorted(archived_df.groupBy("object_key").count()) == [
        (FIRST_FILE, 4),
        (SAME_NAME_FILE, 2),
    ]
    assert len(read_archived_version(warehouse, FIRST_FILE, 1).inputFiles()) == 1


def test_loads_unusually_named_and_empty_files(warehouse, tmp_path):
    names = [
        "_b.csv",
        ".b.csv",
        "_late/c.csv",
        "[a]*%25.csv",
        "/".join(["ü" * 120] * 5) + ".csv",
    ]
    keys = sorted(f"{GENERAL.name}/{name}" for name in names)
    landing = write_files(
        tmp_path / "in", dict.fromkeys(keys, make_csv_file(GENERAL, "status", ["x"]))
    )
    Loader(warehouse, landing).run()
    assert collect_sorted(warehouse.staging(GENERAL).read(), "source_file") == list(
        zip(keys)
    )

    write_files(landing, dict.fromkeys(keys[1:], b""))
    Loader(warehouse, landing).run()
    assert collect_sorted(warehouse.staging(GENERAL).read(), "source_file") == [
        (keys[0],)
    ]


def test_archive_restores_every_version_byte_for_byte(warehouse, tmp_path):
    _, valid_line, non_ascii_line = make_tax_csv("a", "ü")
    mixed_encoding_bytes = (
        b"\xef\xbb\xbfheader\r\n"
        + non_ascii_line.encode("cp1257")
        + b"\r\n\n"
        + valid_line.encode()
    )
    deliveries = {
        1: {FIRST_FILE: b"old\n", SECOND_FILE: b""},
        2: {FIRST_FILE: mixed_encoding_bytes},
    }
    for delivery_no, files in deliveries.items():
        load(warehouse, tmp_path, delivery_no, files)
    assert staged(warehouse) == [("a", FIRST_FILE)]
    assert collect_sorted(warehouse.quarantine.read(), "line_no", "reason") == [
        (2, "encoding")
    ]

    for delivery_no, files in (
        deliveries | {None: {FIRST_FILE: mixed_encoding_bytes, SECOND_FILE: b""}}
    ).items():
        folder = tmp_path / f"restored {delivery_no}"
        restore_files(
            read_archived_lines(warehouse, delivery_no=delivery_no), str(folder)
        )
        assert {path: path.read_bytes() for path in folder.rglob("*.csv")} == {
            Path(folder, key): content for key, content in files.items()
        }


def test_batched_preview_and_staging_match_full_load(warehouse, landing):
    preview_delivery(warehouse, landing, LoadOptions(files_per_batch=3))
    batches = list(
        iter_delivery_batches(warehouse.snapshots.feed_lines, files_per_batch=3)
    )
    assert [len(batch.keys) for batch in batches] == [3, 1]
    for batch in batches:
        stage_delivery(warehouse, batch)
    assert staged(warehouse) == EXPECTED_LOADED_ROWS


def test_quality_gate_rejections_persist_across_restart_and_rollback(
    warehouse, tmp_path, monkeypatch
):
    full_csv = make_tax_csv(*"0123456789")
    load(
        warehouse,
        tmp_path,
        1,
        dict.fromkeys([FIRST_FILE, SAME_NAME_FILE, SECOND_FILE], full_csv),
    )
    files = {
        FIRST_FILE: [*full_csv[:10], "cut"],
        SAME_NAME_FILE: [*full_csv[:9], "cut"],
        SECOND_FILE: full_csv[:8],
    }
    landing = write_files(tmp_path / "2", files)
    options = LoadOptions(delivery_no=2, gate=Gate())
    fail_on_call(monkeypatch, Loader, "record", calls={1})
    with pytest.raises(OSError):
        Loader(warehouse, landing, options=options).run()
    assert [Loader(warehouse, landing, options=options).run() for _ in range(2)] == [
        3,
        0,
    ]

    assert collect_sorted(
        warehouse.verdicts.read(), "verdict", "rows_before", "good_lines"
    ) == [
        ("damaged", 10, 8),
        ("loaded", 10, 9),
        ("shrunk", 10, 7),
    ]
    assert collect_sorted(get_rejected_files(warehouse), "object_key") == [
        (SAME_NAME_FILE,),
        (SECOND_FILE,),
    ]
    assert collect_sorted(warehouse.quarantine.read(), "object_key") == [(FIRST_FILE,)]
    rows_before = staged(warehouse)
    assert len(rows_before) == 29

    load(warehouse, tmp_path, 3, dict.fromkeys(files, b""))
    undo_delivery(warehouse, 3, LoadOptions(files_per_batch=2))
    assert staged(warehouse) == rows_before
    assert collect_sorted(warehouse.quarantine.read(), "object_key") == [(FIRST_FILE,)]
    with pytest.raises(InputError, match="closed"):
        load(warehouse, tmp_path, 3, {FIRST_FILE: full_csv})


def test_rollback_is_rejected_when_archive_cannot_restore_data(
    spark, warehouse, landing
):
    Loader(warehouse, landing).run()
    with pytest.raises(InputError, match="no delivery 7"):
        undo_delivery(warehouse, 7)
    warehouse.staging(TAX).append(
        df_from_dicts(spark, TAX.schema, [{"source_file": "imported.csv"}])
    )
    with pytest.raises(InputError, match="imported.csv"):
        undo_delivery(warehouse, 1)
    assert len(staged(warehouse)) == len(EXPECTED_LOADED_ROWS) + 1


def test_incremental_load_replaces_rows_of_changed_files_only(warehouse, landing):
    assert Loader(warehouse, landing).run() == 4
    assert Loader(warehouse, landing).run() == 0
    assert staged(warehouse) == EXPECTED_LOADED_ROWS

    write_files(landing, {FIRST_FILE: make_tax_csv("d"), SECOND_FILE: make_tax_csv()})
    assert Loader(warehouse, landing).run() == 2
    assert staged(warehouse) == [("b", SAME_NAME_FILE), ("d", FIRST_FILE)]
    assert warehouse.quarantine.read().isEmpty()
    assert read_archived_lines(warehouse, [TAX], "2023_i_kvartal.csv").count() == 4


def test_append_mode_keeps_both_file_versions(warehouse, landing):
    Loader(warehouse, landing).run()
    write_files(landing, {SECOND_FILE: make_tax_csv("c", "d")})
    Loader(warehouse, landing, options=LoadOptions(append=True)).run()
    assert staged(warehouse) == [
        *EXPECTED_LOADED_ROWS,
        ("c", SECOND_FILE),
        ("d", SECOND_FILE),
    ]


@pytest.mark.parametrize(
    ("options", "files_left"),
    [(LoadOptions(files_per_batch=2), 2), (LoadOptions(bytes_per_batch=1), 3)],
)
def test_retry_is_idempotent_after_failure_between_write_and_ledger_update(
    warehouse, landing, monkeypatch, options, files_left
):
    fail_on_call(monkeypatch, Loader, "record", calls={2})
    with pytest.raises(OSError):
        Loader(warehouse, landing, options=options).run()

    assert Loader(warehouse, landing).run() == files_left
    assert staged(warehouse) == EXPECTED_LOADED_ROWS
    assert warehouse.ledger.read().count() == 4


def test_file_truncated_during_load_leaves_staged_rows_intact(warehouse, landing):
    Loader(warehouse, landing).run()
    write_files(landing, {FIRST_FILE: make_tax_csv("d")})
    loader = Loader(warehouse, landing)
    assert loader.check_pending() == [FIRST_FILE]
    write_files(landing, {FIRST_FILE: []})
    with pytest.raises(FileNotFoundError, match=FIRST_FILE):
        loader.run()
    assert staged(warehouse) == EXPECTED_LOADED_ROWS


def test_strict_names_rejects_delivery_before_any_write(warehouse, landing):
    with pytest.raises(InputError, match=MISNAMED_FILE):
        load_feeds(warehouse, landing, options=LoadOptions(strict_names=True))
    assert not warehouse.staging(TAX).is_stored()
    assert not warehouse.archive.is_stored()


def test_rebuild_fully_refreshes_staging_for_target_feed(warehouse, landing, tmp_path):
    write_files(
        landing,
        {"report_general_data/a.csv": make_csv_file(GENERAL, "report_id", ["r1"])},
    )
    Loader(warehouse, landing).run()
    drop_staging(warehouse, FINANCIAL)

    rebuild_staging(
        warehouse, write_files(tmp_path / "good", {SECOND_FILE: make_tax_csv("c")}), TAX
    )
    assert staged(warehouse) == [("c", SECOND_FILE)]
    assert warehouse.staging(GENERAL).read().count() == 1
    assert read_archived_lines(warehouse, [TAX], "2023_i_kvartal.csv").count() == 6


def test_rejected_rebuild_leaves_staging_intact(warehouse, landing, tmp_path):
    Loader(warehouse, landing).run()
    with pytest.raises(InputError, match="does not exist"):
        rebuild_staging(warehouse, str(tmp_path / "typo"), TAX)
    with pytest.raises(InputError, match="misnamed"):
        rebuild_staging(warehouse, landing, TAX, LoadOptions(strict_names=True))
    assert staged(warehouse) == EXPECTED_LOADED_ROWS


def test_archive_replays_into_another_warehouse(spark, warehouse, landing, tmp_path):
    Loader(warehouse, landing).run()
    restore_files(read_archived_lines(warehouse), str(tmp_path / "restored"))
    replica = Warehouse(
        spark, str(tmp_path / "other"), f"{warehouse.suffix}_b", file_format="orc"
    )
    Loader(replica, str(tmp_path / "restored")).run()

    assert collect_sorted(replica.staging(TAX).read()) == collect_sorted(
        warehouse.staging(TAX).read()
    )
    assert collect_sorted(replica.archive.read()) == collect_sorted(
        warehouse.archive.read()
    )
    assert collect_sorted(replica.quarantine.read()) == collect_sorted(
        warehouse.quarantine.read()
    )
