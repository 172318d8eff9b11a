"""Raw archive that stores every version of every feed file, byte for byte."""

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.functions.file_names import base_name, top_folder
from filinghouse.operators.joins import lookup_join
from filinghouse.sources.feeds import FEEDS, Feed
from filinghouse.sources.landing import (
    LandingZone,
    write_landing_files,
    with_line_bytes,
)
from filinghouse.sources.paths import path_exists
from filinghouse.sources.raw_files import locate
from filinghouse.sources.tables import file_partition_filter
from filinghouse.sources.warehouse import Warehouse
from filinghouse.steps import InputError
from filinghouse.workers import distribute_package

FIRST_DELIVERY = 1

_READ_BYTES = 8 << 20


def archive_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    delivery_no: int = FIRST_DELIVERY,
) -> None:
    """Archive feed files, including misnamed ones, overwriting any copy from the same delivery."""
    key = F.col("object_key")
    is_feed_file = F.array_contains(F.array(*(feed.owns(key) for feed in feeds)), True)
    metadata_cols = {"feed": top_folder(key), "delivery_no": F.lit(delivery_no)}
    warehouse.archive.overwrite(
        with_line_bytes(lines).filter(is_feed_file).withColumns(metadata_cols)
    )


def list_archived_versions(warehouse: Warehouse) -> DataFrame:
    """List ``feed``, ``object_key`` and ``delivery_no`` for all archived files, even empty ones."""
    first_lines = warehouse.archive.read().filter(F.col("line_no") == 1)
    return first_lines.select("feed", "object_key", "delivery_no")


def read_archived_version(
    warehouse: Warehouse, key: str, delivery_no: int
) -> DataFrame:
    """Read one file's lines from one delivery. Partition pruning skips all other files."""
    return warehouse.archive.read(
        file_partition_filter([key]) & (F.col("delivery_no") == delivery_no)
    )


def read_archived_lines(
    warehouse: Warehouse,
    feeds: Sequence[Feed] = FEEDS,
    file_name: str | None = None,
    delivery_no: int | None = None,
) -> DataFrame:
    """Read archived lines for the given feeds, optionally filtered by file base name.

    Reads from ``delivery_no`` if given, otherwise from the latest version of each file.
    """
    predicate = F.col("feed").isin([feed.name for feed in feeds])
    if file_name:
        predicate &= base_name(F.col("object_key")) == file_name
    lines = warehouse.archive.read(predicate)
    if delivery_no is not None:
        return lines.filter(F.col("delivery_no") == delivery_no)
    versions = list_archived_versions(warehouse).filter(predicate)
    latest_versions = versions.groupBy("object_key").agg(
        F.max("delivery_no").alias("delivery_no")
    )
    return lookup_join(lines, latest_versions, latest_versions.columns, "inner").select(
        *lines.columns
    )


def restore_files(archived_lines: DataFrame, output_dir: str) -> None:
    """Reconstruct the original files from archived lines in a new directory."""
    if path_exists(archived_lines.sparkSession, output_dir):
        raise InputError(f"the folder to restore to already exists: {output_dir}")
    write_landing_files(archived_lines, output_dir, lines_per_piece=None)


def compute_file_digests(landing: LandingZone) -> DataFrame:
    """Compute ``byte_count`` and ``sha256`` per ``object_key``, reading files on the executors."""

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            digest, byte_count = hashlib.sha256(), 0
            for filesystem, path in map(locate, file.pop("uris")):
                with filesystem.open_input_stream(path, compression=None) as stream:
                    while chunk := stream.read(_READ_BYTES):
                        digest.update(chunk)
                        byte_count += len(chunk)
            record = file | {"byte_count": byte_count, "sha256": digest.hexdigest()}
            yield pa.RecordBatch.from_pylist([record])

    distribute_package(landing.spark)
    file_rows = [
        (file.object_key, [piece.uri for piece in file.pieces])
        for file in landing.files()
    ]
    files = landing.spark.createDataFrame(
        file_rows, "object_key string, uris array<string>"
    )
    return files.mapInArrow(
        hash_files, "object_key string, byte_count long, sha256 string"
    )
