"""Quality gate that rejects delivered files with too many malformed lines or a large row count drop."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.ingest.parsing import filter_data_lines, refused_lines
from filinghouse.operators.latest import latest_per_key
from filinghouse.operators.sets import union_all
from filinghouse.sources.feeds import Feed
from filinghouse.sources.landing import Delivery
from filinghouse.sources.tables import file_partition_filter
from filinghouse.sources.warehouse import Warehouse

LOADED = "loaded"
DAMAGED = "damaged"
SHRUNK = "shrunk"

# Composite key that identifies one version of a file.
FILE_VERSION_COLUMNS = ["object_key", "byte_count", "modified_at", "delivery_no"]


@dataclass(frozen=True)
class Gate:
    """Per-file data quality thresholds. A file exactly at a threshold passes.

    Attributes:
        max_malformed_percent: Maximum percentage of malformed data lines. A file above it is
            marked damaged.
        min_kept_percent: Minimum valid line count, as a percentage of the file's currently staged
            rows. A file below it is marked shrunk.
    """

    max_malformed_percent: int = 10
    min_kept_percent: int = 80


def validate_files(
    warehouse: Warehouse,
    delivery: Delivery,
    files: DataFrame,
    feeds: Sequence[Feed],
    gate: Gate,
) -> dict[str, str]:
    """Apply the quality gate to ``files`` and return the verdicts by object key.

    ``files`` holds the versions of the delivery's validly named files. Verdicts are persisted
    before staging is modified and are never overwritten, so a restarted load does not compare a
    file against its own rows from the interrupted run.
    """
    dfs_by_metric = {
        "rows_before": (
            warehouse.staging(feed)
            .read(file_partition_filter(filter(feed.accepts_file, delivery.keys)))
            .select(F.col("source_file").alias("object_key"))
            for feed in feeds
        ),
        "data_lines": (filter_data_lines(delivery.lines, feed) for feed in feeds),
        "malformed": (refused_lines(delivery.lines, feed) for feed in feeds),
    }
    indicators = union_all(
        df.select("object_key", F.lit(1).alias(metric))
        for metric, dfs in dfs_by_metric.items()
        for df in dfs
    )
    counts = indicators.groupBy("object_key").agg(
        *(F.count(metric).alias(metric) for metric in dfs_by_metric)
    )

    rows_before, line_count, malformed_count = map(F.col, dfs_by_metric)
    verdict = (
        F.when(100 * malformed_count > gate.max_malformed_percent * line_count, DAMAGED)
        .when(
            100 * (line_count - malformed_count) < gate.min_kept_percent * rows_before,
            SHRUNK,
        )
        .otherwise(LOADED)
    )
    table = warehouse.verdicts
    table.append(
        files.join(table.read(), FILE_VERSION_COLUMNS, "left_anti")
        .join(counts, "object_key", "left")
        .fillna(0, list(dfs_by_metric))
        .withColumns({"good_lines": line_count - malformed_count, "verdict": verdict})
        .withColumn("judged_at", F.current_timestamp())
    )
    return dict(
        table.read()
        .join(files, FILE_VERSION_COLUMNS)
        .select("object_key", "verdict")
        .collect()
    )


def get_rejected_files(warehouse: Warehouse) -> DataFrame:
    """Return the ``delivery_no``, ``object_key`` and ``verdict`` of each rejected file."""
    key_columns = ["delivery_no", "object_key"]
    latest_verdicts = latest_per_key(
        warehouse.verdicts.read(), key_columns, ["judged_at", "verdict"]
    )
    return latest_verdicts.filter(F.col("verdict") != LOADED).drop("judged_at")
