"""Storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from filinghouse.session import default_settings, parquet_options
from filinghouse.steps import InputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Once a DataFrame is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if folder is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise InputError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="filinghouse-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/filinghouse-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, freezing its partitioning."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each new query's shuffle files once it finishes."""
    return default_settings(spark, _SHUFFLE_CLEANUP_CONF)


def materialize(rows: DataFrame, release_shuffles: bool = True) -> DataFrame:
    """Write the DataFrame to the shared folder as Parquet and read it back.

    Unlike a checkpoint, the copy is compressed and supports column pruning. Each task writes at
    most one file. ``release_shuffles`` changes a session-wide setting, so disable it when other
    steps run concurrently.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark)
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF if release_shuffles else {}):
        rows.write.options(maxRecordsPerFile=0, **parquet_options(spark)).parquet(
            folder
        )
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
