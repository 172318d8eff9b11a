"""Write deliveries to the staging and quarantine tables, and export snapshots."""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.ingest.parsing import delivered_rows, get_ready_files, refused_lines
from filinghouse.operators.joins import broadcast_if_small
from filinghouse.operators.sets import union_all
from filinghouse.scratch import cut_lineage
from filinghouse.session import default_settings
from filinghouse.sources.dataset import Dataset
from filinghouse.sources.editions import CURRENT_EDITION
from filinghouse.sources.feeds import FEEDS, Feed
from filinghouse.sources.landing import Delivery
from filinghouse.sources.paths import path_exists, write_bytes
from filinghouse.sources.tables import file_partition_filter
from filinghouse.sources.warehouse import Warehouse
from filinghouse.steps import run_concurrently

FILES_PER_BATCH = 2000
# Maximum number of partitions a task writes concurrently, without sorting its rows by partition.
MAX_OPEN_FILES = 64


def stage_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    feeds: Sequence[Feed] = FEEDS,
    append: bool = False,
) -> None:
    """Write a delivery's well-formed lines to staging and its malformed lines to quarantine.

    Each file overwrites the rows from its previous version, even if the new version has no rows,
    so the write is idempotent. With ``append``, existing staging rows are kept instead.
    """
    matching_feeds = [
        feed for feed in feeds if any(map(feed.accepts_file, delivery.keys))
    ]
    if not matching_feeds:
        return
    predicate = file_partition_filter(
        key
        for feed in matching_feeds
        for key in delivery.keys
        if feed.accepts_file(key)
    )

    def stage_feed(feed: Feed) -> None:
        table = warehouse.staging(feed)
        rows = delivered_rows(delivery.lines, feed)
        if append:
            table.append(rows)
        else:
            table.replace_where(
                rows, file_partition_filter(filter(feed.accepts_file, delivery.keys))
            )

    def write_quarantine() -> None:
        rejected = union_all(
            refused_lines(delivery.lines, feed) for feed in matching_feeds
        )
        warehouse.quarantine.replace_where(rejected, predicate)

    run_concurrently(
        warehouse.spark,
        [write_quarantine, *(partial(stage_feed, feed) for feed in matching_feeds)],
    )


def preview_staging(staged: DataFrame, lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows a feed's staging table would contain after staging the delivery."""
    incoming_files = broadcast_if_small(cut_lineage(get_ready_files(lines, [feed])))
    unchanged_rows = staged.join(incoming_files, "source_file", "left_anti")
    return delivered_rows(lines, feed).unionByName(unchanged_rows)


def export_snapshots(warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS) -> None:
    """Overwrite each feed's Parquet snapshot with its full staging table, unless it is up to date.

    Every write produces new file names, so changes are detected by hashing the table's file names
    and recording the digest in the snapshot as a marker file.
    """
    spark = warehouse.spark

    def export_feed(feed: Feed) -> None:
        rows = warehouse.staging(feed).read()
        digest = hashlib.sha224(
            "\n".join(sorted(rows.inputFiles())).encode()
        ).hexdigest()
        marker_path = (
            f"{warehouse.snapshots.path(feed.name)}/{CURRENT_EDITION}/_copy_of_{digest}"
        )
        if not path_exists(spark, marker_path):
            warehouse.write_snapshot(feed, rows)
            write_bytes(spark, marker_path, b"")

    run_concurrently(spark, [partial(export_feed, feed) for feed in feeds])


def import_snapshots(
    warehouse: Warehouse, source: Dataset, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Overwrite the staging tables with externally loaded rows, partitioned by source file.

    Rows are written directly from their input partitions. They are shuffled and sorted only if a
    task would handle more than ``MAX_OPEN_FILES`` source files.
    """

    def import_feed(feed: Feed) -> None:
        rows = source.staged(feed)
        task_files = rows.select(
            F.spark_partition_id().alias("task"), "source_file"
        ).distinct()
        if (
            not task_files.groupBy("task")
            .count()
            .filter(F.col("count") > MAX_OPEN_FILES)
            .isEmpty()
        ):
            rows = grouped_by_file(rows, "source_file")
        warehouse.staging(feed).overwrite(rows)

    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES + 1)}
    with default_settings(warehouse.spark, writer_conf):
        run_concurrently(
            warehouse.spark, [partial(import_feed, feed) for feed in feeds]
        )


def compute_file_totals(
    warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return control totals per staged file: feed, source_file, row_count and amount_total."""
    return union_all(
        warehouse.staging(feed)
        .read()
        .groupBy(F.lit(feed.name).alias("feed"), "source_file")
        .agg(
            F.count("*").alias("row_count"), feed.control_total().alias("amount_total")
        )
        for feed in feeds
    )


def iter_delivery_batches(
    lines: DataFrame, files_per_batch: int = FILES_PER_BATCH
) -> Iterator[Delivery]:
    """Split numbered lines into batches of whole files and yield each batch as a ``Delivery``."""
    files = lines.select("object_key").distinct()
    for keys in batched((key for (key,) in files.toLocalIterator()), files_per_batch):
        batch = lines.filter(F.col("object_key").isin(*keys))
        yield Delivery(grouped_by_file(batch, "object_key"), list(keys))


def grouped_by_file(rows: DataFrame, file_column: str) -> DataFrame:
    """Rebalance rows by file to avoid every task writing to every output partition.

    Spark still splits a large file's rows across multiple tasks.
    """
    return rows.hint("rebalance", file_column)
