"""Dry-run loads of the delivery in a data folder.

Each query runs the production job in a scratch warehouse and returns its output, so a delivery can
be inspected before it is loaded into the live warehouse.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinghouse.functions.audit import is_audited
from filinghouse.functions.file_names import base_name
from filinghouse.functions.values import or_zero
from filinghouse.ingest import archive, parsing, staging
from filinghouse.ingest.dialects import (
    use_per_file_dialect,
    detect_dialects,
    with_dialects,
)
from filinghouse.ingest.gate import Gate
from filinghouse.ingest.loader import Loader, LoadOptions, load_feeds, rebuild_staging
from filinghouse.ingest.rollback import get_effective_versions, undo_delivery
from filinghouse.operators.sets import union_all
from filinghouse.scratch import cut_lineage, new_scratch_folder
from filinghouse.sources.dataset import Dataset
from filinghouse.sources.feeds import FEEDS, FINANCIAL, GENERAL, TAX, Feed
from filinghouse.sources.landing import (
    LINES_PER_PIECE,
    LandingZone,
    scratch_landing,
    with_line_text,
)
from filinghouse.sources.warehouse import Warehouse
from filinghouse.steps import run_concurrently


def feed_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered files with their feed, status, period and size."""
    files = (
        Dataset(spark, data_dir)
        .feed_lines.groupBy("object_key")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.octet_length("line_text") + 1).alias("byte_count"),
        )
    )
    return parsing.classify_files(files).select(
        "object_key", "feed", "status", "year", "quarter", "line_count", "byte_count"
    )


def raw_feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every feed file unchanged, for lineage and replay, and return the archived lines."""
    warehouse = Warehouse.scratch(spark)
    lines = staging.grouped_by_file(Dataset(spark, data_dir).feed_lines, "object_key")
    archive.archive_lines(warehouse, lines)
    file_name = base_name(F.col("object_key")).alias("file_name")
    archived = with_line_text(warehouse.archive.read())
    return archived.select("object_key", "line_no", "feed", file_name, "line_text")


def landing_archive_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each later delivery byte for byte, restore it, and return the restored files' digests."""
    warehouse = Warehouse.scratch(spark)
    landing_folders = _land_later_deliveries(Dataset(spark, data_dir))
    for delivery_no, folder in landing_folders.items():
        Loader(
            warehouse, folder, options=LoadOptions(delivery_no=delivery_no)
        ).archive()

    def restore_delivery(delivery_no: int) -> DataFrame:
        folder = new_scratch_folder(spark)
        archive.restore_files(
            archive.read_archived_lines(warehouse, delivery_no=delivery_no), folder
        )
        digests = archive.compute_file_digests(LandingZone(spark, folder))
        return digests.select(F.lit(delivery_no).alias("delivery_no"), "*")

    delivery_nos = landing_folders or [archive.FIRST_DELIVERY]
    return union_all(
        run_concurrently(spark, [partial(restore_delivery, n) for n in delivery_nos])
    )


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines and return them with their position and rejection reason."""
    warehouse = Warehouse.scratch(spark)
    lines = Dataset(spark, data_dir).feed_lines
    rejected = union_all(parsing.refused_lines(lines, feed) for feed in FEEDS)
    warehouse.quarantine.overwrite(staging.grouped_by_file(rejected, "object_key"))
    return warehouse.quarantine.read()


def load_report_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the annual report files and return their staging table."""
    return _load_single_feed(spark, data_dir, GENERAL)


def load_report_financial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the financial report files and return their staging table, with year and whole-euro amounts."""
    return _load_single_feed(spark, data_dir, FINANCIAL)


def load_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quarterly tax files and return their staging table, with year and quarter."""
    return _load_single_feed(spark, data_dir, TAX)


def load_unknown_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files using CSV dialect detection and return each file's dialect and load totals."""
    warehouse = Warehouse.scratch(spark)
    lines = Dataset(spark, data_dir).feed_lines
    dialects = detect_dialects(lines)
    for delivery in staging.iter_delivery_batches(lines):
        enriched_delivery = replace(
            delivery, lines=with_dialects(delivery.lines, dialects)
        )
        staging.stage_delivery(
            warehouse, enriched_delivery, [use_per_file_dialect(feed) for feed in FEEDS]
        )
    file_totals = staging.compute_file_totals(warehouse).withColumnRenamed(
        "source_file", "object_key"
    )
    rejected_counts = warehouse.quarantine.read().groupBy("object_key").count()
    return (
        parsing.classify_files(dialects)
        .join(file_totals, ["feed", "object_key"], "left")
        .join(rejected_counts, "object_key", "left")
        .select(
            F.col("object_key").alias("source_file"),
            "feed",
            "separator",
            "has_header",
            "date_format",
            or_zero("row_count").alias("loaded_rows"),
            or_zero("count").alias("rejected_lines"),
            "amount_total",
        )
    )


def staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tax staging table, append the delivery, and return rows from all file versions."""
    table = Warehouse.scratch(spark).staging(TAX)
    data = Dataset(spark, data_dir)
    for rows in (data.tax, parsing.delivered_rows(data.feed_lines, TAX)):
        table.append(staging.grouped_by_file(rows, "source_file"))
    return table.read()


def staging_reload_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivery to staging and report whether each file was kept, added or replaced."""
    warehouse = Warehouse.scratch(spark)
    data = Dataset(spark, data_dir)
    staging.import_snapshots(warehouse, data)
    join_keys = ["feed", "source_file"]
    counts_before = cut_lineage(
        staging.compute_file_totals(warehouse).select(
            *join_keys, F.col("row_count").alias("rows_before")
        )
    )
    for delivery in staging.iter_delivery_batches(data.feed_lines):
        staging.stage_delivery(warehouse, delivery)

    delivered_files = parsing.get_ready_files(data.feed_lines).withColumn(
        "delivered", F.lit(True)
    )
    action = (
        F.when(F.col("delivered").isNull(), "kept")
        .when(F.col("rows_before").isNull(), "added")
        .otherwise("replaced")
    )
    return (
        counts_before.join(delivered_files, join_keys, "full")
        .join(staging.compute_file_totals(warehouse), join_keys, "left")
        .select(
            *join_keys,
            action.alias("action"),
            or_zero("rows_before").alias("rows_before"),
            or_zero("row_count").alias("rows_after"),
            F.col("amount_total").alias("amount_after"),
        )
    )


def load_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load of the financial feed, restart it, and reconcile each file.

    The first run completes a third of the files and writes another third without recording them
    in the ledger, which is the worst-case failure point.
    """
    warehouse = Warehouse.scratch(spark)
    lines = Dataset(spark, data_dir).feed_lines
    landing_folder = _create_feed_landing(lines, FINANCIAL)
    interrupted_loader = Loader(warehouse, landing_folder, [FINANCIAL])
    pending = interrupted_loader.check_pending()
    unrecorded = pending[0::3]
    recorded = pending[1::3]
    interrupted_loader.write(recorded + unrecorded)
    interrupted_loader.record(recorded)
    Loader(warehouse, landing_folder, [FINANCIAL]).run()

    files = warehouse.ledger.read().filter(F.col("status") == parsing.READY)
    line_counts = (
        parsing.filter_data_lines(lines, FINANCIAL).groupBy("object_key").count()
    )
    data_lines = or_zero("count")
    loaded_rows = or_zero("row_count")
    return (
        files.join(line_counts, "object_key", "left")
        .withColumnRenamed("object_key", "source_file")
        .join(
            staging.compute_file_totals(warehouse, [FINANCIAL]), "source_file", "left"
        )
        .select(
            "source_file",
            FINANCIAL.period_of(F.col("source_file"))["year"].alias("year"),
            data_lines.alias("data_lines"),
            loaded_rows.alias("loaded_rows"),
            (data_lines - loaded_rows).alias("rejected_lines"),
            F.col("amount_total").alias("value_total"),
        )
    )


def staging_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staging tables as snapshots and return yearly totals of both for reconciliation."""
    warehouse = Warehouse.scratch(spark)
    staging.import_snapshots(warehouse, Dataset(spark, data_dir))
    staging.export_snapshots(warehouse)
    return union_all(
        _compute_yearly_totals(warehouse.read_staged(feed, source), feed).select(
            F.lit(feed.name).alias("feed"), F.lit(source).alias("source"), "*"
        )
        for feed in FEEDS
        for source in ("table", "snapshot")
    )


def staging_drop_and_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the report staging table, rebuild it from raw files, and compare counts by fiscal year."""
    warehouse = Warehouse.scratch(spark)
    data = Dataset(spark, data_dir)
    table = warehouse.staging(GENERAL)
    staging.import_snapshots(warehouse, data, [GENERAL])
    counts_before = cut_lineage(
        table.read().groupBy("fiscal_year").agg(F.count("*").alias("rows_before"))
    )

    rebuild_staging(warehouse, _create_feed_landing(data.feed_lines, GENERAL), GENERAL)
    counts_after = (
        table.read()
        .groupBy("fiscal_year")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_if(is_audited()).alias("audited_after"),
            F.count_distinct("source_file").alias("files_after"),
        )
    )
    combined = union_all([counts_before, counts_after])
    return combined.groupBy("fiscal_year").agg(
        *(or_zero(F.sum(name)).alias(name) for name in combined.columns[1:])
    )


def gated_monthly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries in order through the quality gate and return each file's verdict."""
    warehouse = Warehouse.scratch(spark)
    data = Dataset(spark, data_dir)
    first_folder, later_folders, _ = run_concurrently(
        spark,
        [
            lambda: scratch_landing(data.feed_lines),
            lambda: _land_later_deliveries(data, LINES_PER_PIECE),
            lambda: staging.import_snapshots(warehouse, data),
        ],
    )
    totals = []
    for delivery_no, folder in {
        archive.FIRST_DELIVERY: first_folder,
        **later_folders,
    }.items():
        Loader(
            warehouse, folder, options=LoadOptions(delivery_no=delivery_no, gate=Gate())
        ).run()
        file_totals = staging.compute_file_totals(warehouse).withColumn(
            "delivery_no", F.lit(delivery_no)
        )
        totals.append(cut_lineage(file_totals))

    join_keys = ["delivery_no", "source_file"]
    verdicts = warehouse.verdicts.read().withColumnRenamed("object_key", "source_file")
    return verdicts.join(union_all(totals), join_keys, "left").select(
        *join_keys,
        "rows_before",
        "data_lines",
        "good_lines",
        "verdict",
        or_zero("row_count").alias("rows_after"),
        F.col("amount_total").alias("amount_after"),
    )


def delivery_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the later deliveries, roll back the last, and compare per-file row counts before and after."""
    warehouse = Warehouse.scratch(spark)
    landing_folders = _land_later_deliveries(Dataset(spark, data_dir))
    files_loaded = 0
    for delivery_no, folder in landing_folders.items():
        files_loaded = Loader(
            warehouse, folder, options=LoadOptions(delivery_no=delivery_no)
        ).run()
    join_keys = ["source_file", "feed"]
    counts_before = cut_lineage(
        staging.compute_file_totals(warehouse).select(
            *join_keys, F.col("row_count").alias("rows_before")
        )
    )
    if files_loaded:
        undo_delivery(warehouse, max(landing_folders))

    files = warehouse.ledger.read().filter(F.col("status") == parsing.READY)
    return (
        files.select("object_key", "feed")
        .distinct()
        .join(get_effective_versions(warehouse), "object_key", "left")
        .withColumnRenamed("object_key", "source_file")
        .join(counts_before, join_keys, "left")
        .join(staging.compute_file_totals(warehouse), join_keys, "left")
        .select(
            *join_keys,
            or_zero("rows_before").alias("rows_before"),
            or_zero("row_count").alias("rows_after"),
            F.col("delivery_no").alias("restored_delivery"),
            F.col("amount_total").alias("amount_after"),
        )
    )


def _land_later_deliveries(
    data: Dataset, lines_per_piece: int | None = None
) -> dict[int, str]:
    """Write each delivery after the first to its own landing folder.

    Return the folders keyed by delivery number, in ascending order. Files are not split by default.
    """
    lines = data.landing_lines
    delivery_nos = sorted(
        n for (n,) in lines.select("delivery_no").distinct().collect()
    )

    def land_delivery(delivery_no: int) -> str:
        return scratch_landing(
            lines.filter(F.col("delivery_no") == delivery_no), lines_per_piece
        )

    return dict(
        zip(
            delivery_nos,
            run_concurrently(
                data.spark, [partial(land_delivery, n) for n in delivery_nos]
            ),
        )
    )


def _load_single_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load_feeds(
        warehouse,
        _create_feed_landing(Dataset(spark, data_dir).feed_lines, feed),
        [feed],
    )
    return warehouse.staging(feed).read()


def _create_feed_landing(lines: DataFrame, feed: Feed) -> str:
    """Create a landing folder with every file whose key starts with the feed name, loadable or not."""
    return scratch_landing(lines.filter(F.col("object_key").startswith(feed.name)))


def _compute_yearly_totals(rows: DataFrame, feed: Feed) -> DataFrame:
    year_col = "year" if "year" in feed.period else "fiscal_year"
    return rows.groupBy(F.col(year_col).alias("period_year")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(feed.key).alias("distinct_keys"),
        F.count_if(F.col(feed.amount or "submission_date").isNull()).alias(
            "null_values"
        ),
        feed.control_total().alias("amount_total"),
    )
