"""Streaming jobs that write to a warehouse.

Checkpoints are stored in the warehouse, so a restarted job resumes where it stopped.
Spark may reprocess the last micro-batch after a restart. This is safe because writes are
idempotent: each one replaces the full value of a key or file.
"""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filinghouse.functions.audit import CURRENT_LIMITS, AuditLimits
from filinghouse.ingest.loader import DEFAULT_OPTIONS, Loader, LoadOptions
from filinghouse.operators.joins import broadcast_if_small
from filinghouse.operators.sets import union_all
from filinghouse.plans.publishing import audit_counts, audit_documents
from filinghouse.schemas import BINARY, LONG, TEXT, TIMESTAMP, schema_of
from filinghouse.scratch import cut_lineage
from filinghouse.session import default_settings
from filinghouse.sources.feeds import Feed
from filinghouse.sources.keyed import MAX_VERSIONS, KeyedTable
from filinghouse.sources.landing import LandingZone
from filinghouse.sources.warehouse import Warehouse
from filinghouse.streaming import updates

# State grows with the number of entities and reports, so use RocksDB to keep it on disk, off-heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A streaming query captures the session config at startup, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()

# A backlog is processed in micro-batches of this size, with a checkpoint after each.
BYTES_PER_BATCH = 2**38

# By default Spark skips files a week older than the newest one, and moved files keep their mtime.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "3650000d"}
_BINARY_FILE_SCHEMA = schema_of(
    path=TEXT, modificationTime=TIMESTAMP, length=LONG, content=BINARY
)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch writer and checkpoint location."""

    rows: DataFrame
    write_batch: Callable[[DataFrame], None]
    progress_folder: str

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with an ``availableNow`` trigger, or an interval such as "1 minute"."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _QUERY_START_LOCK, default_settings(
            self.rows.sparkSession, _STATE_STORE_CONFIG
        ):
            return (
                self.rows.writeStream.outputMode("update")
                .foreachBatch(lambda batch_df, _: self.write_batch(batch_df))
                .option("checkpointLocation", self.progress_folder)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process all new data since the last checkpoint and block until done."""
        self.start().awaitTermination()


@dataclass(frozen=True)
class UpsertJob(StreamJob):
    """A streaming job that upserts into a target table."""

    table: KeyedTable


def read_feed_stream(
    spark: SparkSession,
    input_dir: str,
    feed: Feed,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a feed's typed rows from the Parquet files in ``<input_dir>/<feed>``."""
    reader = spark.readStream.schema(feed.schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.options(**_NO_FILE_AGE_LIMIT_OPTIONS).parquet(
        f"{input_dir}/{feed.name}"
    )


def build_feed_load_job(
    warehouse: Warehouse, landing_dir: str, options: LoadOptions = DEFAULT_OPTIONS
) -> StreamJob:
    """Build a job that archives and stages each feed file version once, as it lands.

    Unrecognised files are not opened. A backlog is batched according to ``options``, and each
    completed batch is recorded in the ledger. Spark's file source skips hidden files and files
    redelivered to the same path, so each trigger loads all pending files, and a rate source
    forces a trigger even when no new file is detected.
    """
    landing_path = LandingZone(warehouse.spark, landing_dir).folder
    reader = warehouse.spark.readStream.schema(_BINARY_FILE_SCHEMA).options(
        **_NO_FILE_AGE_LIMIT_OPTIONS
    )
    files_df = reader.load(
        landing_path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    heartbeat_df = warehouse.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    trigger_df = union_all([files_df.select("path"), heartbeat_df.select("value")])

    def load_pending_files(_: DataFrame) -> None:
        Loader(warehouse, landing_path, options=options).run()

    return StreamJob(
        trigger_df, load_pending_files, warehouse.folder("streams/feed_load")
    )


def documents(warehouse: Warehouse, general: DataFrame) -> UpsertJob:
    """Build a job that upserts audit count documents, keeping one version for plain JSON readers."""
    updates_df = audit_documents(audit_counts(general))
    return _build_upsert_job(warehouse, updates_df, warehouse.documents, max_versions=1)


def entities(warehouse: Warehouse, general: DataFrame, tax: DataFrame) -> UpsertJob:
    """Build a job that upserts each entity's latest attributes."""
    updates_df = updates.get_latest_entities(general, tax)
    return _build_upsert_job(
        warehouse,
        updates_df,
        _get_target_table(warehouse, "entity_latest", updates_df, ["reg_code"]),
    )


def report_measures(
    warehouse: Warehouse, general: DataFrame, financial: DataFrame
) -> UpsertJob:
    """Build a job that upserts each report's key measures, whichever feed arrives first."""
    updates_df = updates.match_reports(general, financial)
    table = _get_target_table(
        warehouse, "report_measures", updates_df, ["fy_report_id"]
    )
    return _build_upsert_job(warehouse, updates_df, table)


def monthly_filings(warehouse: Warehouse, general: DataFrame) -> UpsertJob:
    """Build a job that upserts monthly submission counts, correcting past months for late data.

    The state has one row per submission. These rows are also persisted to a table, which is
    used to recompute the months affected by each micro-batch.
    """
    updates_df = updates.aggregate_submissions(general)
    submissions_table = _get_target_table(
        warehouse, "submissions", updates_df, updates.SUBMISSION_KEY
    )
    monthly_table = _get_target_table(
        warehouse,
        "monthly_filings",
        updates.count_monthly_submissions(updates_df),
        ["month_start"],
    )
    submissions_job = _build_upsert_job(warehouse, updates_df, submissions_table)

    def update_monthly_counts(batch_df: DataFrame) -> None:
        batch_df = cut_lineage(batch_df)
        submissions_job.write_batch(batch_df)
        affected_months_df = broadcast_if_small(
            batch_df.select(updates.submission_month_start()).distinct()
        )
        submissions_df = submissions_table.read().select(
            "*", updates.submission_month_start()
        )
        monthly_table.merge(
            updates.count_monthly_submissions(
                submissions_df.join(affected_months_df, "month_start", "left_semi")
            )
        )
        monthly_table.compact()

    return UpsertJob(
        updates_df,
        update_monthly_counts,
        submissions_job.progress_folder,
        monthly_table,
    )


def alerts(
    warehouse: Warehouse, tax: DataFrame, limits: AuditLimits = CURRENT_LIMITS
) -> UpsertJob:
    """Build a job that upserts and retracts alerts for entity revenue above the audit threshold."""
    updates_df = updates.compute_revenue_alerts(tax, limits)
    table = _get_target_table(
        warehouse, "threshold_alerts", updates_df, ["reg_code", "year"]
    )
    return _build_upsert_job(
        warehouse, updates_df, table, delete_where=F.col("alert_quarter").isNull()
    )


def _get_target_table(
    warehouse: Warehouse, name: str, df: DataFrame, key_columns: Sequence[str]
) -> KeyedTable:
    schema = schema_of(**{field.name: field.dataType for field in df.schema})
    return warehouse.current(name, schema, key_columns)


def _build_upsert_job(
    warehouse: Warehouse,
    updates_df: DataFrame,
    table: KeyedTable,
    delete_where: Column | None = None,
    max_versions: int = MAX_VERSIONS,
) -> UpsertJob:
    def upsert_batch(batch_df: DataFrame) -> None:
        table.merge(batch_df, delete_where)
        table.compact(max_versions)

    return UpsertJob(
        updates_df, upsert_batch, warehouse.folder(f"streams/{table.table.name}"), table
    )
