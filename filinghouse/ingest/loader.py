"""Restartable, incremental load from a landing folder into staging."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse import schemas
from filinghouse.ingest.archive import FIRST_DELIVERY, archive_lines
from filinghouse.ingest.dialects import (
    use_per_file_dialect,
    detect_dialects,
    with_dialects,
)
from filinghouse.ingest.gate import FILE_VERSION_COLUMNS, LOADED, Gate, validate_files
from filinghouse.ingest.parsing import MISNAMED, READY
from filinghouse.ingest.staging import FILES_PER_BATCH, export_snapshots, stage_delivery
from filinghouse.operators.latest import latest_per_key
from filinghouse.scratch import new_scratch_folder
from filinghouse.sources.editions import replace_edition
from filinghouse.sources.feeds import FEEDS, Feed
from filinghouse.sources.landing import Delivery, LandedFile, LandingZone
from filinghouse.sources.paths import make_folder
from filinghouse.sources.warehouse import Warehouse
from filinghouse.steps import InputError, run_concurrently

log = logging.getLogger(__name__)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    Attributes:
        append: Keep the rows from a file's previous version. Unlike the default, this is not
            idempotent: a file is loaded twice if the job fails between writing and recording it.
        detect_dialect: Infer each file's separator, header and date format.
        strict_names: Fail the whole delivery if a file is misnamed, instead of skipping the file.
        files_per_batch: Maximum number of files per batch, which also bounds how many are
            reprocessed after a failure.
        bytes_per_batch: Size threshold at which a batch is closed. The batch's text is cached in
            executor memory and on disk while it is written.
        delivery_no: Delivery number used to archive and roll back the files. If omitted, they are
            treated as part of the latest delivery.
        gate: Quality thresholds. Files that fail them are archived but not staged.
    """

    append: bool = False
    detect_dialect: bool = False
    strict_names: bool = False
    files_per_batch: int = FILES_PER_BATCH
    bytes_per_batch: int = 2**40
    delivery_no: int | None = None
    gate: Gate | None = None


DEFAULT_OPTIONS = LoadOptions()


class Loader:
    """A single load run over the files present in the landing folder when it starts.

    Each batch is written first and then recorded in the ledger. Later runs skip recorded files
    unless their size or modification time has changed. All other files are rewritten, which
    overwrites any partial output from an interrupted run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        landing_folder: str,
        feeds: Sequence[Feed] = FEEDS,
        options: LoadOptions = DEFAULT_OPTIONS,
    ):
        self.warehouse = warehouse
        self.landing = LandingZone(warehouse.spark, landing_folder)
        self.feeds = feeds
        self.options = options

    def run(self) -> int:
        """Load all pending files and return the number processed."""
        pending = self.check_pending()
        for batch in self.batches():
            self.write(batch)
            self.record(batch)
        return len(pending)

    def check_pending(self) -> list[str]:
        """Report misnamed files and return the keys of all pending files."""
        if self.options.strict_names:
            self.refuse_misnamed()
        for key in self._pending:
            if not self._is_well_named(key):
                log.warning("misnamed file is archived but not loaded: %s", key)
        return list(self._pending)

    def refuse_misnamed(self) -> None:
        """Raise ``InputError`` if the landing folder contains a misnamed file."""
        for key in self._files:
            if not self._is_well_named(key):
                raise InputError(f"the delivery has misnamed files, such as {key}")

    def batches(self) -> Iterator[list[str]]:
        """Yield pending file keys, batched by the configured file count and size thresholds."""
        batch, batch_bytes = [], 0
        for key, file in self._pending.items():
            batch.append(key)
            batch_bytes += file.byte_count
            if (
                len(batch) == self.options.files_per_batch
                or batch_bytes >= self.options.bytes_per_batch
            ):
                yield batch
                batch, batch_bytes = [], 0
        if batch:
            yield batch

    def pending_lines(self) -> DataFrame:
        """Copy the lines of all pending files to shared scratch storage in batches and return them."""
        spark = self.warehouse.spark
        schema = schemas.FEED_LINES
        make_folder(spark, folder := new_scratch_folder(spark))
        for batch in self.batches():
            with self._read(batch) as delivery:
                delivery.lines.select(*schema.names).write.parquet(
                    folder, mode="append"
                )
        return spark.read.schema(schema).parquet(folder)

    def archive(self) -> None:
        """Archive the pending files without loading them. They remain pending."""
        for batch in self.batches():
            with self._read(batch) as delivery:
                archive_lines(
                    self.warehouse, delivery.lines, self.feeds, self._delivery_no
                )

    def write(self, keys: Sequence[str]) -> None:
        """Archive the given files and stage those that pass validation."""
        delivery_no = self._delivery_no
        with self._read(keys) as delivery:
            steps = [
                lambda: self._stage(delivery),
                lambda: archive_lines(
                    self.warehouse, delivery.lines, self.feeds, delivery_no
                ),
            ]
            run_concurrently(self.warehouse.spark, steps)

    def record(self, keys: Sequence[str]) -> None:
        """Mark the given files as processed in the ledger."""
        entries = self._editions(keys, self._delivery_no).coalesce(1)
        self.warehouse.ledger.append(
            entries.withColumn("finished_at", F.current_timestamp())
        )

    def _read(self, keys: Sequence[str]) -> AbstractContextManager[Delivery]:
        return self.landing.read([self._pending[key] for key in keys])

    def _stage(self, delivery: Delivery) -> None:
        delivery, feeds = resolve_dialects(delivery, self.feeds, self.options)
        if gate := self.options.gate:
            files = self._editions(delivery.keys, self._delivery_no).filter(
                F.col("status") == READY
            )
            verdicts = validate_files(self.warehouse, delivery, files, feeds, gate)
            accepted_keys = [
                key for key, verdict in verdicts.items() if verdict == LOADED
            ]
            for key in sorted(verdicts.keys() - accepted_keys):
                log.warning("%s file is archived but held back: %s", verdicts[key], key)
            delivery = Delivery(
                delivery.lines.filter(F.col("object_key").isin(accepted_keys)),
                accepted_keys,
            )
        stage_delivery(self.warehouse, delivery, feeds, self.options.append)

    def _is_well_named(self, key: str) -> bool:
        return any(feed.accepts_file(key) for feed in self.feeds)

    def _editions(self, keys: Sequence[str], delivery_no: int | None) -> DataFrame:
        """Build ledger rows from the listing metadata of the given files."""
        files = [self._files[key] for key in keys]
        statuses = [READY if self._is_well_named(key) else MISNAMED for key in keys]
        columns = {
            "object_key": pa.array(keys, pa.string()),
            "feed": pa.array([key.partition("/")[0] for key in keys], pa.string()),
            "status": pa.array(statuses, pa.string()),
            "byte_count": pa.array([file.byte_count for file in files], pa.int64()),
            "modified_at": pa.array(
                [file.modified_at for file in files], _TIMESTAMP_TYPE
            ),
            "delivery_no": pa.array([delivery_no] * len(keys), pa.int32()),
        }
        return self.warehouse.spark.createDataFrame(pa.table(columns))

    @cached_property
    def _files(self) -> dict[str, LandedFile]:
        """File names, sizes and modification times: only the listing any folder scan would hold."""
        return {
            file.object_key: file
            for file in self.landing.files()
            if any(feed.owns_file(file.object_key) for feed in self.feeds)
        }

    @cached_property
    def _pending(self) -> dict[str, LandedFile]:
        if not self.warehouse.ledger.is_stored():
            return self._files
        ledger = self.warehouse.ledger.read()
        delivery_no = self.options.delivery_no
        if delivery_no is not None:
            ledger = ledger.filter(F.col("delivery_no") == delivery_no)
        key_col, size_col, mtime_col, _ = FILE_VERSION_COLUMNS
        processed = latest_per_key(
            ledger, [key_col], ["finished_at", size_col, mtime_col]
        )
        pending = self._editions([*self._files], delivery_no).join(
            processed, [key_col, size_col, mtime_col], "anti"
        )
        return {
            key: self._files[key]
            for (key,) in sorted(pending.select(key_col).collect())
        }

    @cached_property
    def _delivery_no(self) -> int:
        """The validated delivery number for this run.

        An earlier delivery must not overwrite a later one, and a rolled-back number cannot be reused.
        """
        max_archived, max_rolled_back = (
            (
                table.read().agg(F.max("delivery_no")).first()[0]
                if table.is_stored()
                else None
            )
            for table in (self.warehouse.archive, self.warehouse.undone_deliveries)
        )
        min_allowed = max(max_archived or FIRST_DELIVERY, (max_rolled_back or 0) + 1)
        delivery_no = self.options.delivery_no
        if delivery_no is not None and delivery_no < min_allowed:
            raise InputError(
                f"delivery {delivery_no} is closed; use a number from {min_allowed} on"
            )
        return min_allowed if delivery_no is None else delivery_no


def resolve_dialects(
    delivery: Delivery, feeds: Sequence[Feed], options: LoadOptions
) -> tuple[Delivery, Sequence[Feed]]:
    """Return the delivery and feeds, configured with per-file dialects if detection is enabled."""
    if not options.detect_dialect:
        return delivery, feeds
    lines = with_dialects(delivery.lines, detect_dialects(delivery.lines, feeds))
    return replace(delivery, lines=lines), [
        use_per_file_dialect(feed) for feed in feeds
    ]


def load_feeds(
    warehouse: Warehouse,
    landing_folder: str,
    feeds: Sequence[Feed] = FEEDS,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Load the feeds' new and changed files into staging and refresh their snapshots."""
    file_count = Loader(warehouse, landing_folder, feeds, options).run()
    log.info("finished %d new or changed files", file_count)
    export_snapshots(warehouse, feeds)


def preview_delivery(
    warehouse: Warehouse, landing_folder: str, options: LoadOptions = DEFAULT_OPTIONS
) -> None:
    """Write the pending files' lines to the snapshot folder as ``feed_lines`` without loading them.

    The snapshot folder then contains all inputs for the delivery's checks and dry runs.
    """
    loader = Loader(warehouse, landing_folder, options=options)
    loader.check_pending()
    replace_edition(loader.pending_lines(), warehouse.snapshots.path("feed_lines"))


def drop_staging(warehouse: Warehouse, feed: Feed) -> None:
    """Drop a feed's staging table and clear its ledger entries so the next run reloads its files."""
    table = warehouse.staging(feed)
    table.check_droppable()
    # Clear the ledger first, so a failure between the two steps causes a reload rather than data loss.
    warehouse.ledger.empty_partitions([(feed.name,)])
    table.drop()


def rebuild_staging(
    warehouse: Warehouse,
    landing_folder: str,
    feed: Feed,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> None:
    """Recover from a bad load by dropping a feed's staging table and reloading all its files."""
    loader = Loader(warehouse, landing_folder, [feed], options)
    if options.strict_names:
        loader.refuse_misnamed()
    drop_staging(warehouse, feed)
    loader.run()
    export_snapshots(warehouse, [feed])
