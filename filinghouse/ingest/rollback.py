"""Roll back a delivery by rebuilding staging from the archive."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.functions.file_names import compute_file_id
from filinghouse.ingest.archive import list_archived_versions
from filinghouse.ingest.gate import get_rejected_files
from filinghouse.ingest.loader import DEFAULT_OPTIONS, LoadOptions, resolve_dialects
from filinghouse.ingest.staging import stage_delivery
from filinghouse.operators.sets import union_all
from filinghouse.scratch import cut_lineage
from filinghouse.sources.feeds import FEEDS
from filinghouse.sources.landing import Delivery, with_line_text
from filinghouse.sources.tables import FILE_ID
from filinghouse.sources.warehouse import Warehouse
from filinghouse.steps import InputError


def undo_delivery(
    warehouse: Warehouse, delivery_no: int, options: LoadOptions = DEFAULT_OPTIONS
) -> None:
    """Roll back a delivery from staging, using only data in the warehouse.

    Drops the staging and quarantine tables, then reloads each file from its latest version that
    was neither rejected nor rolled back. The archive is not modified, so the rollback is idempotent
    and safe to retry after a failure. Snapshots and models are updated at the next refresh. Raises
    ``InputError`` if staging has rows that cannot be restored from the archive, such as imported rows.
    """
    archived = cut_lineage(list_archived_versions(warehouse))
    is_target_delivery = F.col("delivery_no") == delivery_no
    if archived.filter(is_target_delivery).isEmpty():
        raise InputError(f"the archive has no delivery {delivery_no}")
    tables = [warehouse.staging(feed) for feed in FEEDS]
    for table in (*tables, warehouse.quarantine):
        table.check_droppable()
    staged_keys = union_all(
        table.read().select("source_file") for table in tables
    ).toDF("object_key")
    if (
        unarchived := staged_keys.distinct()
        .join(archived, "object_key", "left_anti")
        .first()
    ):
        raise InputError(
            f"staging has rows that the archive lacks, from {unarchived.object_key}"
        )

    rollback_log = warehouse.undone_deliveries
    if rollback_log.read().filter(is_target_delivery).isEmpty():
        entry = {"delivery_no": F.lit(delivery_no), "undone_at": F.current_timestamp()}
        rollback_log.append(
            warehouse.spark.range(1, numPartitions=1).withColumns(entry)
        )
    for table in (*tables, warehouse.quarantine):
        table.drop()

    for batch in batched(
        get_effective_versions(warehouse).toLocalIterator(), options.files_per_batch
    ):
        partitions = [
            f"{file_delivery_no}/{compute_file_id(key)}"
            for key, file_delivery_no in batch
        ]
        lines = warehouse.archive.read(
            F.concat_ws("/", "delivery_no", FILE_ID).isin(partitions)
        )
        delivery = Delivery(with_line_text(lines), [key for key, _ in batch])
        stage_delivery(warehouse, *resolve_dialects(delivery, FEEDS, options))


def get_effective_versions(warehouse: Warehouse) -> DataFrame:
    """Return the latest ``delivery_no`` per archived ``object_key`` that was not rejected or rolled back."""
    return (
        list_archived_versions(warehouse)
        .join(warehouse.undone_deliveries.read(), "delivery_no", "left_anti")
        .join(get_rejected_files(warehouse), ["delivery_no", "object_key"], "left_anti")
        .groupBy("object_key")
        .agg(F.max("delivery_no").alias("delivery_no"))
    )
