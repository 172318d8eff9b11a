"""Overwrite a dataset so that a failed write leaves the previous data readable.

A static overwrite deletes the old files before writing. A dynamic partition overwrite writes first
and swaps the partition in on job commit, so all rows are written to a single partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.session import parquet_options
from filinghouse.sources.paths import path_exists, write_bytes

CURRENT_EDITION = "edition=current"

_SUPERSEDED = "_superseded"


def replace_edition(df: DataFrame, folder: str, file_format: str = "parquet") -> None:
    """Overwrite ``<folder>/edition=current`` with the given DataFrame."""
    spark = df.sparkSession
    partition_path = f"{folder}/{CURRENT_EDITION}"
    marker_path = f"{partition_path}/{_SUPERSEDED}"
    if not path_exists(spark, marker_path):
        write_bytes(spark, marker_path, b"")
    partition_col, value = CURRENT_EDITION.split("=")
    df.withColumn(partition_col, F.lit(value)).write.options(
        **parquet_options(spark)
    ).save(
        folder,
        file_format,
        "overwrite",
        partition_col,
        partitionOverwriteMode="dynamic",
    )
    # The marker is deleted with the old partition, so it remains only if the DataFrame was empty.
    if path_exists(spark, marker_path):
        df.limit(0).write.save(partition_path, file_format, "overwrite")
